"""Money reports: payments against premiums, their growth, cost levels and mismatches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.columns import eth_year, inpatient, nz, round_money
from claimspark.operators.amounts import live_lines
from claimspark.operators.pricing import cost_sharing_terms, policy_context
from claimspark.operators.validation import valid_policies
from claimspark.sources.tables import ClaimTables


def reconcile_claims(t: ClaimTables) -> DataFrame:
    """Valuated or reimbursed claims whose lines, ledger and header disagree on what was paid.

    ``issues`` names what is wrong: no ledger row, more in the ledger than on
    the lines (unless a line has a relative price, which is paid later), a
    header that equals neither sum, or two postings for one policy. The ledger
    may hold less than the lines, as lines outside ceilings are not posted.
    """
    claims = t.current_claims((16, 23)).select("claim_id", F.col("remunerated").alias("header_paid"))
    lines = live_lines(t, claims).groupBy("claim_id").agg(
        F.sum(nz("remunerated_amount")).alias("lines_paid"),
        F.max(F.coalesce(F.col("price_origin") == "R", F.lit(False))).alias("relative"))
    posted = (t.current("ledger").join(claims.select("claim_id"), "claim_id", "left_semi")
              .groupBy("claim_id", "policy_id").agg(F.sum(nz("rem_g")).alias("paid"), F.count(F.lit(1)).alias("rows"))
              .groupBy("claim_id").agg(F.sum("paid").alias("ledger_paid"), F.max("rows").alias("rows")))
    found = claims.join(lines, "claim_id", "left").join(posted, "claim_id", "left").select(
        "claim_id", round_money(nz("lines_paid")).alias("lines_paid"), round_money(nz("ledger_paid")).alias("ledger_paid"),
        "header_paid", "relative", "rows")
    header = F.col("header_paid")
    checks = {
        "no_ledger": F.col("rows").isNull(),
        "ledger_above_lines": (F.col("ledger_paid") > F.col("lines_paid")) & ~F.coalesce("relative", F.lit(False)),
        "header": (header != F.col("lines_paid")) & (header != F.col("ledger_paid")),
        "repeated_posting": F.col("rows") > 1,
    }
    issues = F.array_compact(F.array(*[F.when(wrong, name) for name, wrong in checks.items()]))
    return found.select("claim_id", "lines_paid", "ledger_paid", "header_paid", issues.alias("issues")).where(F.size("issues") > 0)


def claim_to_premium_ratio(t: ClaimTables) -> DataFrame:
    """Premiums and claim payments of active and expired policies, per product and Ethiopian year of their start.

    The ledger is summed per policy first, so a policy's premium counts once.
    """
    paid = t.current("ledger").groupBy("policy_id").agg(F.sum(nz("rem_g")).alias("paid"))
    out = (t.current("policies").where(F.col("status").isin(2, 8))
           .select("policy_id", "product_id", eth_year(F.col("start_date")).alias("cover_year"), "value")
           .join(paid, "policy_id", "left").groupBy("product_id", "cover_year")
           .agg(F.count(F.lit(1)).alias("policies"), round_money(F.sum(nz("value"))).alias("premium"),
                round_money(F.sum(nz("paid"))).alias("paid")))
    ratio = F.col("paid").cast("decimal(20,2)") * 100 / F.nullif(F.col("premium"), F.lit(0))
    return out.withColumn("pct", round_money(ratio))


def _month_number(when: str | Column) -> Column:
    return F.year(when) * 12 + F.month(when)


def claims_development(t: ClaimTables, first: dt.date, last: dt.date, until: dt.date) -> DataFrame:
    """Payments for each month's visits as the ledger showed them after 0, 1, 2 ... further months.

    Covers visits from ``first`` to ``last`` and ledger states up to the end
    of ``until``'s month. A posting counts from the month it was made until
    the month it was replaced. Each posting therefore changes the totals
    twice at most, and running sums over these changes give every month.
    """
    visits = (t.current_claims().where(F.col("date_from").between(F.lit(first), F.lit(last)))
              .select("claim_id", F.trunc("date_from", "month").alias("visit_month")))
    lag = lambda when: F.greatest(_month_number(when) - _month_number("visit_month"), F.lit(0))
    rows = (t.ledger.join(visits, "claim_id")
            .select("visit_month", "claim_id", lag("validity_from").alias("start"), lag("validity_to").alias("stop"),
                    F.col("validity_to").isNull().alias("open"), nz("rem_g").alias("amount"))
            .withColumn("stop", F.when(F.col("open"), F.lit(1 << 30)).otherwise(F.col("stop"))).where("start < stop")
            .groupBy("visit_month", "claim_id", "start", "stop").agg(F.sum("amount").alias("amount")))
    # A claim is counted while any of its postings is: overlapping stretches are joined.
    earlier = Window.partitionBy("visit_month", "claim_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("begin", F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    new = F.when(F.col("begin") < F.col("stop"), 1).otherwise(0)
    change = lambda at, amount, claims: F.struct(F.col(at).alias("lag"), amount.alias("amount"), claims.alias("claims"))
    none = F.lit(0).cast("decimal(28,2)")
    amount = F.col("amount").cast("decimal(28,2)")
    changes = (rows.select("visit_month", F.explode(F.array(
        change("start", amount, F.lit(0)), change("stop", (-amount).cast("decimal(28,2)"), F.lit(0)),
        change("begin", none, new), change("stop", none, -new))).alias("c"))
        .groupBy("visit_month", "c.lag").agg(F.sum("c.amount").alias("added"), F.sum("c.claims").alias("claims")))
    months = visits.select("visit_month").distinct().select("visit_month", F.explode(F.sequence(
        F.lit(0), _month_number(F.lit(until)) - _month_number("visit_month"))).alias("lag"))
    upto = Window.partitionBy("visit_month").orderBy("lag")
    return months.join(changes, ["visit_month", "lag"], "left").select(
        "visit_month", "lag", F.sum(nz("claims")).over(upto).cast("bigint").alias("claims"),
        round_money(F.sum(nz("added")).over(upto)).alias("paid"), round_money(nz("added")).alias("added"))


def facility_cost_index(t: ClaimTables) -> DataFrame:
    """Approved amounts of each current facility against the average for the same diagnoses.

    A claim is expected to cost the mean of all claims with its diagnosis and
    kind of stay. Claims are summed per facility, diagnosis and kind of stay
    first; the means come from these sums.
    """
    facilities = t.small("facilities", t.current("facilities").select("facility_id"))
    sums = (t.current_claims().where(F.col("approved").isNotNull()).join(facilities, "facility_id", "left_semi")
            .groupBy("facility_id", "icd_id", inpatient().alias("inpatient"))
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("approved").alias("actual")))
    alike = Window.partitionBy("icd_id", "inpatient")
    mean = F.sum("actual").over(alike).cast("double") / F.sum("claims").over(alike)
    out = sums.withColumn("expected", mean * F.col("claims")).groupBy("facility_id").agg(
        F.sum("claims").alias("claims"), round_money(F.sum("actual")).alias("actual"), F.sum("expected").alias("expected"))
    return out.withColumn("cost_index", F.col("actual").cast("double") / F.nullif(F.col("expected"), F.lit(0.0)))


def remaining_cover(t: ClaimTables, day: dt.date) -> DataFrame:
    """Deductible still to pay and ceiling still left for each member and policy covering them on ``day``.

    Judged as for a new outpatient visit on that day: each covered member
    stands for one such visit, to which no ledger row belongs. ``ceiling_left``
    is NULL where no ceiling applies.
    """
    visits = t.insuree_policies.where(F.col("member_id").isNotNull()).select(
        F.col("member_id").alias("claim_id"), "member_id", F.lit(None).cast("bigint").alias("facility_id"),
        F.lit(None).cast("string").alias("visit_type"), F.lit(day).alias("date_claimed"),
        F.lit(day).alias("date_from"), F.lit(day).alias("date_to")).distinct()
    context = policy_context(t, visits, valid_policies(t, visits, detail=True)).where(F.col("version_id").isNotNull())
    others = t.ledger.withColumn("claim_id", F.lit(None).cast("bigint"))
    terms = cost_sharing_terms(t, context.withColumn("hospital_visit", F.lit(False)), others)
    left = lambda whole, used: round_money(F.greatest(F.col(whole) - F.col(used), F.lit(0)))
    return terms.select("member_id", "policy_id", left("deductible", "ded_prior").alias("deductible_left"),
                        F.when(F.col("ceiling") != 0, left("ceiling", "ceiling_prior")).alias("ceiling_left"))
