"""Valuation plans: price, share costs and cap the lines of a batch of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import CATEGORY_CEILINGS
from claimspark.functions.columns import nz, round_money
from claimspark.operators import pricing as P
from claimspark.operators.validation import claim_category
from claimspark.operators.folds import run_sorted_folds
from claimspark.operators.valuation import (
    FOLD_SCHEMA, TWO_WAY_SCHEMA, PolicyValuer, TwoWayValuer, policy_fold_step, two_way_fold_step)
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables


def priced_lines(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None,
                 verify_quantities: bool = False) -> DataFrame:
    """Lines to value: unrejected, with product and price origin, and their unit price."""
    if lines is None:
        lines = t.current_lines(claims)
    lines = P.live(lines).filter(F.col("product_id").isNotNull() & F.col("price_origin").isNotNull())
    return P.unit_prices(t, claims, lines, verify_quantities)


def valuation_inputs(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None,
                     context_lines: DataFrame | None = None, ledger: DataFrame | None = None,
                     verify_quantities: bool = False):
    """Everything the waterfall needs before budgets are spent.

    Returns ``(lines, context, terms, caps)``: priced lines with the ceiling
    exclusion flag, the policy context, the cost-sharing terms and the
    category caps, per (claim, policy).
    """
    if lines is None:
        lines = t.current_lines(claims)
    ctx_lines = context_lines if context_lines is not None else lines
    priced = priced_lines(t, claims, lines, verify_quantities)
    # The context and the terms have a row per claim and policy and are read in several joins: write them once.
    context = materialize(P.policy_context(t, claims, ctx_lines), "policy_context")
    terms = P.cost_sharing_terms(t, context, ledger)
    caps = P.claim_category_caps(t, context, claim_category(t, claims))
    dob = t.current("insurees").select("member_id", F.col("dob").alias("_dob"))
    members = claims.select("claim_id", "member_id").join(dob, "member_id", "left")
    with_d = priced.join(context.select("claim_id", "policy_id", "d"), ["claim_id", "policy_id"])
    flagged = P.ceiling_exclusions(t, with_d, context, members)
    return flagged, context, terms, caps


def value_independently(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The waterfall of each (claim, policy) against stored prior use only (window plan)."""
    flagged, context, terms, caps = valuation_inputs(t, claims, lines)
    cs = P.apply_cost_sharing(flagged, terms)
    cc = P.apply_category_ceiling(cs, caps)
    return P.apply_ceiling(cc, terms)


def without_replaced_rows(terms: DataFrame, claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Take the stored ledger rows of earlier batch claims out of the prior use in ``terms``.

    These rows are closed when their claim is valued, and the fold counts the
    new ones instead. A stored row counts for the member it names, as in the
    prior use, even where the claim now names another. Each (policy, claim)
    contributes a row per member to the running sums, so they are as wide as
    the fold's own groups.
    """
    batch = claims.select("claim_id", "member_id", "date_claimed")
    stored = (ledger.filter(F.col("validity_to").isNull()).join(batch.select("claim_id"), "claim_id", "left_semi")
              .select("policy_id", "claim_id", "member_id", *[nz(c).alias(c) for c in P.LEDGER_SUMS]))
    asked = terms.select("policy_id", "claim_id").join(batch, "claim_id").select(
        "policy_id", "claim_id", "member_id", *[F.lit(0).cast("decimal(18,2)").alias(c) for c in P.LEDGER_SUMS])
    rows = stored.unionByName(asked)

    def earlier(level: str, by: list[str]) -> DataFrame:
        """Sums over the stored rows of the claims before each one, per policy or per member of it."""
        window = Window.partitionBy(*by).orderBy("date_claimed", "claim_id").rowsBetween(Window.unboundedPreceding, -1)
        return (rows.groupBy(*by, "claim_id").agg(*[F.sum(c).alias(c) for c in P.LEDGER_SUMS])
                .join(batch.select("claim_id", "date_claimed"), "claim_id")
                .select("claim_id", *by, *[F.sum(c).over(window).alias(f"_{level}_{c}") for c in P.LEDGER_SUMS]))

    def replaced(kind: str, term: str) -> F.Column:
        scoped = F.lit(None)
        for level, scope in (("ins", "insuree"), ("pol", "policy")):
            for group in ("g", "ip", "op"):
                chosen = (F.col(f"{term}_scope") == scope) & (F.col(f"{term}_group") == group)
                scoped = F.coalesce(F.when(chosen, F.col(f"_{level}_{kind}_{group}")), scoped)
        return nz(scoped)

    own_member = earlier("ins", ["policy_id", "member_id"]).join(batch.select("claim_id", "member_id"), ["claim_id", "member_id"])
    return (terms.join(earlier("pol", ["policy_id"]), ["policy_id", "claim_id"], "left")
            .join(own_member.drop("member_id"), ["policy_id", "claim_id"], "left")
            .withColumns({"ded_prior": round_money(F.col("ded_prior") - replaced("ded", "ded")),
                          "ceiling_prior": round_money(F.col("ceiling_prior") - replaced("rem", "ceiling"))})
            .select(terms.columns))


FOLD_ORDER = ["date_claimed", "claim_id", "kind_order", "line_id"]


def lines_to_value(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None,
                   context_lines: DataFrame | None = None, ledger: DataFrame | None = None,
                   verify_quantities: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The batch's priced lines with the terms and prior use their policies start from.

    Returns ``(lines, terms, caps)``; the lines carry all that the fold per
    policy reads.
    """
    flagged, context, terms, caps = valuation_inputs(t, claims, lines, context_lines, ledger, verify_quantities)
    terms = materialize(without_replaced_rows(terms, claims, t.ledger if ledger is None else ledger), "terms")
    order = claims.select("claim_id", "date_claimed")
    x = (flagged.join(terms, ["claim_id", "policy_id"])
         .join(caps, ["claim_id", "policy_id"], "left")
         .drop("date_claimed").join(order, "claim_id")
         .withColumn("kind_order", P.kind_order()))
    x = x.select("policy_id", "claim_id", "date_claimed", "member_id", "kind_order", "line_id", "kind",
                 "qty_approved", "qty_provided", "unit_price", *(["unchecked_price"] if verify_quantities else []),
                 "limitation", "limitation_value", "excluded",
                 "price_origin", "deductible", "ded_prior", "ded_group", "ded_scope", "ceiling",
                 "ceiling_prior", "ceiling_group", "ceiling_scope", "hospital_visit",
                 nz("category_cap").alias("category_cap"))
    return x, terms, caps


def value_in_order(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None,
                   context_lines: DataFrame | None = None, ledger: DataFrame | None = None,
                   verify_quantities: bool = False) -> DataFrame:
    """The waterfall of a batch, claims sharing a policy valued in claim order (fold per policy)."""
    x, terms, caps = lines_to_value(t, claims, lines, context_lines, ledger, verify_quantities)
    valued = run_sorted_folds(x, ["policy_id"], "claim_id", FOLD_ORDER, PolicyValuer, policy_fold_step, FOLD_SCHEMA)
    out = valued.join(terms.select("claim_id", "policy_id", "member_id", "hospital_visit", "ceiling"),
                       ["claim_id", "policy_id"]).join(caps.select("claim_id", "policy_id", "category"),
                                                       ["claim_id", "policy_id"], "left")
    # The valued lines feed the ledger, the line amounts and the headers:
    # materialise them once in the shared checkpoint folder.
    return materialize(out, "valued_lines")


def package_check_impact(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """What each claim of a batch is approved with and without package checks, and how many lines change price.

    One pass per policy carries two sets of budgets side by side, so a claim
    without packages may change as well. Amounts are NULL where a claim has
    nothing to value.
    """
    x, _, _ = lines_to_value(t, claims, verify_quantities=True)
    valued = run_sorted_folds(x, ["policy_id"], "claim_id", FOLD_ORDER, TwoWayValuer, two_way_fold_step, TWO_WAY_SCHEMA)
    counted = lambda c: F.coalesce(F.sum(F.when(~F.col("excluded"), F.col(c))), F.lit(0))
    per_claim = valued.groupBy("claim_id").agg(
        round_money(counted("paid_unchecked")).alias("approved_now"), round_money(counted("paid")).alias("approved_checked"),
        F.count_if("repriced").cast("int").alias("repriced_lines"))
    return claims.select("claim_id").join(per_claim, "claim_id", "left").select(
        "claim_id", "approved_now", "approved_checked", F.coalesce("repriced_lines", F.lit(0)).alias("repriced_lines"))


def ledger_rows(valued: DataFrame) -> DataFrame:
    """One ledger row per (claim, policy): deducted and remunerated totals, IP or OP side, category totals."""
    hv = F.coalesce(F.col("hospital_visit"), F.lit(False))
    cat_cols = {"C": "rem_consult", "S": "rem_surgery", "D": "rem_delivery", "H": "rem_hospitalization",
                "A": "rem_antenatal"}
    agg = valued.groupBy("claim_id", "policy_id", "member_id", "hospital_visit", "category").agg(
        F.sum("deducted").alias("ded_g"),
        F.sum(F.when(~F.col("excluded"), F.col("paid")).otherwise(F.lit(0))).alias("rem_g"),
        F.sum("kept").alias("_kept"))
    out = agg.withColumns({
        "ded_ip": F.when(hv, F.col("ded_g")), "rem_ip": F.when(hv, F.col("rem_g")),
        "ded_op": F.when(~hv, F.col("ded_g")), "rem_op": F.when(~hv, F.col("rem_g")),
        **{col: F.when(F.col("category") == c, F.col("_kept")).otherwise(F.lit(0)) for c, col in cat_cols.items()},
    })
    money = ["ded_g", "rem_g", "ded_ip", "ded_op", "rem_ip", "rem_op", *cat_cols.values()]
    return out.select("claim_id", "policy_id", "member_id", *[round_money(c).alias(c) for c in money])


__all__ = ["priced_lines", "valuation_inputs", "value_independently", "value_in_order", "package_check_impact", "ledger_rows",
           "CATEGORY_CEILINGS"]
