"""Product assignment, unit prices and the valuation waterfall.

Valuation of a (claim, policy) runs over its lines in order (items,
services, labs, then line id): gross amount truncated to a whole number, the
fixed limit, a running deductible, co-insurance, the claim-category ceiling
and the policy ceiling. A running budget ``B`` is shared with
``take(x, B) = min(B, c) - min(B, c - x)`` where ``c`` is the running sum, so
every step is a window within one (claim, policy) - a small group - and never
a loop over lines. Budgets shared across claims are handled by
:mod:`claimspark.operators.valuation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import CATEGORY_CEILINGS
from claimspark.functions.columns import first_nonzero, inpatient, is_adult, nz, round_money, take, target_date
from claimspark.operators.validation import benefit_terms, covering_rows
from claimspark.sources.tables import ClaimTables

KIND_ORDER = {"item": 0, "service": 1, "lab": 2}


def kind_order() -> F.Column:
    return F.when(F.col("kind") == "item", 0).when(F.col("kind") == "service", 1).otherwise(2)


def line_window() -> Window:
    return (Window.partitionBy("claim_id", "policy_id").orderBy(kind_order(), "line_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def live(lines: DataFrame) -> DataFrame:
    return lines.filter(F.coalesce("rejection_reason", F.lit(0)) == 0)


# P1 ---------------------------------------------------------------------------

def product_candidates(t: ClaimTables, claims: DataFrame, lines: DataFrame,
                       cover_rows: DataFrame | None = None) -> DataFrame:
    """Best co-insurance (C) and fixed (F) benefit per line, by visit type and age group.

    Highest limit wins, NULL limits last, lowest policy id on ties.
    """
    cover_rows = cover_rows if cover_rows is not None else covering_rows(t, claims)
    rows = cover_rows.join(lines.select("line_id"), "line_id", "left_semi")
    vt = F.col("visit_type")
    lt = (F.when(vt == "E", F.col("limitation_type_e")).when(vt == "R", F.col("limitation_type_r"))
          .otherwise(F.col("limitation_type")))

    def pick(adult, child):
        return F.when(F.col("adult"), F.col(adult)).otherwise(F.col(child))

    lim = (F.when(vt == "E", pick("limit_adult_e", "limit_child_e"))
           .when(vt == "R", pick("limit_adult_r", "limit_child_r"))
           .otherwise(pick("limit_adult", "limit_child")))
    rows = rows.withColumns({"_lt": lt, "_lim": lim})

    def best(kind):
        key = F.struct(F.col("_lim").isNull().alias("n"), (-F.col("_lim")).alias("neg"),
                       F.col("policy_id").alias("policy_id"), F.col("product_id").alias("product_id"),
                       F.col("price_origin").alias("price_origin"), F.col("_lim").alias("lim"))
        return rows.filter(F.col("_lt") == kind).groupBy("line_id").agg(F.min(key).alias(kind))

    return best("C").join(best("F"), "line_id", "full")


def assign_products(t: ClaimTables, claims: DataFrame, lines: DataFrame | None = None,
                    cover_rows: DataFrame | None = None) -> DataFrame:
    """Choose per live line the covering product and policy with the better limit.

    With both a C and an F candidate, F wins when its amount is 0 or above
    the price, or when ``(1 - pct/100) x price > price - fixed``; else C.
    Price is the first non-zero of approved, adjusted and asked, else 0. Lines with
    neither get NULLs and reason 3.
    """
    if lines is None:
        lines = live(t.current_lines(claims))
    cand = product_candidates(t, claims, lines, cover_rows)
    price = F.coalesce(first_nonzero("price_approved", "price_adjusted", "price_asked"), F.lit(0))
    c_lim, f_lim = F.col("C.lim"), F.col("F.lim")
    f_wins = F.coalesce(
        (f_lim == 0) | (f_lim > price)
        | ((c_lim < 100) & ((F.lit(1) - c_lim / 100) * price > price - f_lim)), F.lit(False))
    win = (F.when(F.col("C").isNull() & F.col("F").isNull(), F.lit(None))
           .when(F.col("C").isNull(), F.lit("F")).when(F.col("F").isNull(), F.lit("C"))
           .when(f_wins, F.lit("F")).otherwise(F.lit("C")))
    out = lines.select("line_id", "claim_id", "price_approved", "price_adjusted", "price_asked").join(
        cand, "line_id", "left").withColumn("_win", win)

    def field(name):
        return F.when(F.col("_win") == "C", F.col(f"C.{name}")).when(F.col("_win") == "F", F.col(f"F.{name}"))

    return out.select(
        "line_id", "claim_id", field("policy_id").alias("policy_id"), field("product_id").alias("product_id"),
        field("price_origin").alias("price_origin"), F.col("_win").alias("limitation"),
        field("lim").cast("decimal(18,2)").alias("limitation_value"),
        F.when(F.col("_win").isNull(), 3).otherwise(0).alias("reason"),
    )


# P2 ---------------------------------------------------------------------------

def verify_packages(t: ClaimTables, claims: DataFrame | None = None) -> DataFrame:
    """Bundle (P) package lines whose components match the package definition.

    For items and services separately the component count must equal the
    part count, and every part present among the components must have a
    component with ``qty_displayed`` equal to the part quantity.
    """
    claims = claims if claims is not None else t.current_claims()
    pk = t.small("billables", t.current("billables").filter(F.col("package_type") == "P").select("catalog_id", "parts"))
    lines = t.current_lines(claims).filter(F.col("kind") == "service").join(pk, "catalog_id")
    comps = F.coalesce(F.col("components"), F.array())
    parts = F.coalesce(F.col("parts"), F.array())
    ok = F.lit(True)
    for kind in ("item", "service"):
        ok = ok & _package_kind_matches(comps, parts, kind)
    return lines.select("line_id", "claim_id", "catalog_id", ok.alias("matches"))


def _package_kind_matches(comps: F.Column, parts: F.Column, kind: str) -> F.Column:
    kc = F.filter(comps, lambda c: c["kind"] == kind)
    kp = F.filter(parts, lambda p: p["kind"] == kind)

    def part_ok(p):
        present = F.exists(kc, lambda c: c["catalog_id"] == p["catalog_id"])
        exact = F.exists(kc, lambda c: (c["catalog_id"] == p["catalog_id"]) & (c["qty_displayed"] == p["qty"]))
        return ~present | exact

    return (F.size(kc) == F.size(kp)) & F.coalesce(F.forall(kp, part_ok), F.lit(False))


# P3 ---------------------------------------------------------------------------

def _claim_dates(claims: DataFrame) -> DataFrame:
    return claims.select("claim_id", "member_id", "facility_id", "visit_type", "date_claimed",
                         target_date().alias("d"), inpatient().alias("inpatient"))


def unit_prices(t: ClaimTables, claims: DataFrame, lines: DataFrame, verify_quantities: bool = False) -> DataFrame:
    """Unit price per line: approved price; the asked price for claim origin (O); else a non-zero
    price-list override valid on the target date; else the catalogue price.

    With ``verify_quantities`` service lines without an approved price are
    checked as packages: a flat package of claim origin costs no more than
    its catalogue price, if it has one, and a bundle of any other origin that
    fails :func:`verify_packages` costs 0. ``unchecked_price`` then tells the
    price without these checks.
    """
    fac = t.small("facilities", t.current("facilities").select("facility_id", "item_price_list_id", "service_price_list_id",
                                               "lab_price_list_id"))
    ent = t.small("billables", t.current("billables").select("catalog_id", F.col("price").alias("_cat_price"),
                                              "package_type"))
    base = lines.join(_claim_dates(claims).select("claim_id", "facility_id", "d"), "claim_id").join(
        fac, "facility_id", "left").join(ent, "catalog_id", "left")
    plist = (F.when(F.col("kind") == "item", F.col("item_price_list_id"))
             .when(F.col("kind") == "service", F.col("service_price_list_id"))
             .otherwise(F.coalesce("lab_price_list_id", "service_price_list_id")))
    base = base.withColumns({"_plist": plist,
                             "_ekind": F.when(F.col("kind") == "item", "item").otherwise("service")})
    prices = t.small("price_entries", t.price_entries.select(
        F.col("price_list_id").alias("_plist"), F.col("kind").alias("_ekind"), "catalog_id", "price_id",
        "price_overrule", F.to_date("validity_from").alias("_pf"), F.to_date("validity_to").alias("_pt")))
    on = ["_plist", "_ekind", "catalog_id"]
    over = (base.select("line_id", "d", *on).join(prices, on)
            .filter((F.col("_pf") <= F.col("d")) & (F.col("_pt").isNull() | (F.col("_pt") >= F.col("d"))))
            .groupBy("line_id").agg(F.min(F.struct("price_id", "price_overrule")).alias("_o"))
            .select("line_id", F.col("_o.price_overrule").alias("_override")))
    out = base.join(over, "line_id", "left")
    price = F.coalesce(
        F.col("price_approved"),
        F.when(F.col("price_origin") == "O", F.col("price_asked")),
        F.nullif(F.col("_override"), F.lit(0)),
        F.col("_cat_price"),
    )
    if verify_quantities:
        pk = verify_packages(t, claims).select("line_id", F.col("matches").alias("_pk_ok"))
        out = out.join(pk, "line_id", "left").withColumn("unchecked_price", price.cast("decimal(18,2)"))
        checked = (F.col("kind") == "service") & F.col("price_approved").isNull()
        own = F.col("price_origin").eqNullSafe("O")
        dearer = (F.col("_cat_price") != 0) & (F.col("_cat_price") < first_nonzero("price_adjusted", "price_asked"))
        price = (F.when(checked & own & (F.col("package_type") == "F") & dearer, F.col("_cat_price"))
                 .when(checked & ~own & (F.col("package_type") == "P") & ~F.coalesce("_pk_ok", F.lit(False)), F.lit(0))
                 .otherwise(price))
    return out.withColumn("unit_price", price.cast("decimal(18,2)")).drop(
        "item_price_list_id", "service_price_list_id", "lab_price_list_id", "_plist", "_ekind", "_override",
        "_cat_price", "package_type", "_pk_ok", "facility_id", "d")


# P4 ---------------------------------------------------------------------------

def policy_context(t: ClaimTables, claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (claim, policy): the product version valid on the target date, members covered that day,
    and whether the visit counts as a hospital visit for the product's ceilings.
    """
    c = _claim_dates(claims)
    pairs = (lines.filter(F.col("policy_id").isNotNull()).select("claim_id", "policy_id", "product_id")
             .groupBy("claim_id", "policy_id").agg(F.min("product_id").alias("product_id"))
             .join(c, "claim_id"))
    versions = t.small("products", t.products.select(
        F.explode(F.array_compact(F.array("product_id", "legacy_id"))).alias("product_id"),
        F.col("product_id").alias("_vid"), F.to_date("validity_from").alias("_vf"),
        F.to_date("validity_to").alias("_vt"), "ceiling_interpretation"))
    ver = (pairs.select("claim_id", "policy_id", "product_id", "d").join(versions, "product_id")
           .filter((F.col("_vf") <= F.col("d")) & (F.col("_vt").isNull() | (F.col("_vt") >= F.col("d"))))
           .groupBy("claim_id", "policy_id").agg(F.min(F.struct("_vid", "ceiling_interpretation")).alias("_v"))
           .select("claim_id", "policy_id", F.col("_v._vid").alias("version_id"),
                   F.col("_v.ceiling_interpretation").alias("ceiling_interpretation")))
    links = t.current("insuree_policies").select("policy_id", "effective_date", "expiry_date")
    members = (pairs.select("claim_id", "policy_id", "d").join(links, "policy_id")
               .filter((F.col("effective_date") <= F.col("d")) & (F.col("d") <= F.col("expiry_date")))
               .groupBy("claim_id", "policy_id").agg(F.count(F.lit(1)).alias("members")))
    level = t.small("facilities", t.current("facilities").select("facility_id", "level"))
    out = (pairs.join(ver, ["claim_id", "policy_id"], "left").join(members, ["claim_id", "policy_id"], "left")
           .join(level, "facility_id", "left"))
    hospital = (F.when(F.col("ceiling_interpretation") == "I", F.col("inpatient"))
                .when(F.col("ceiling_interpretation") == "H", F.coalesce(F.col("level") == "H", F.lit(False)))
                .otherwise(F.lit(False)))
    return out.select("claim_id", "policy_id", "product_id", "version_id", "member_id", "d", "date_claimed",
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                      hospital.alias("hospital_visit"))


# P5 ---------------------------------------------------------------------------

LEDGER_SUMS = ["ded_g", "ded_ip", "ded_op", "rem_g", "rem_ip", "rem_op"]


def ledger_prior_use(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Posted amounts on each (claim, policy)'s policy by its member and by anyone, other claims only.

    Ledger rows are summed per (policy, member, claim) once, then per member
    and per policy; a claim's own rows are subtracted, so no claim is paired
    with the ledger rows of others.
    """
    cur = ledger.filter(F.col("validity_to").isNull())
    per = cur.groupBy("policy_id", "member_id", "claim_id").agg(
        *[F.sum(nz(c)).alias(c) for c in LEDGER_SUMS])
    pm = per.groupBy("policy_id", "member_id").agg(*[F.sum(c).alias(f"pm_{c}") for c in LEDGER_SUMS])
    pp = per.groupBy("policy_id").agg(*[F.sum(c).alias(f"pp_{c}") for c in LEDGER_SUMS])
    own_pm = per.select("policy_id", "member_id", "claim_id", *[F.col(c).alias(f"opm_{c}") for c in LEDGER_SUMS])
    own_p = per.groupBy("policy_id", "claim_id").agg(*[F.sum(c).alias(f"op_{c}") for c in LEDGER_SUMS])
    out = (pairs.join(pm, ["policy_id", "member_id"], "left").join(pp, "policy_id", "left")
           .join(own_pm, ["policy_id", "member_id", "claim_id"], "left")
           .join(own_p, ["policy_id", "claim_id"], "left"))
    cols = {}
    for c in LEDGER_SUMS:
        cols[f"ins_{c}"] = nz(f"pm_{c}") - nz(f"opm_{c}")
        cols[f"pol_{c}"] = nz(f"pp_{c}") - nz(f"op_{c}")
    out = out.withColumns(cols)
    drop = [f"{p}_{c}" for p in ("pm", "pp", "opm", "op") for c in LEDGER_SUMS]
    return out.drop(*drop)


def _pick_term(df: DataFrame, prefix: str, ledger_prefix: str, out: str) -> DataFrame:
    """Group and scope choice for deductibles (``ded``) or ceilings (``max``), as named columns.

    Adds ``{out}_group`` (g, ip or op), ``{out}_scope`` (treatment, insuree,
    policy or NULL), ``{out}_amount`` and ``{out}_prior``. Each stage refers
    to the previous one by name, keeping expressions small.
    """
    scopes = ("treatment", "insuree", "policy")
    gen_zero = F.lit(True)
    for sc in scopes:
        gen_zero = gen_zero & (nz(f"{prefix}_{sc}") == 0)
    hv = F.coalesce(F.col("hospital_visit"), F.lit(False))
    df = df.withColumn(f"{out}_group", F.when(~gen_zero, F.lit("g")).when(hv, F.lit("ip")).otherwise(F.lit("op")))
    g = F.col(f"{out}_group")
    df = df.withColumns({
        f"_{out}_{sc}": F.when(g == "g", nz(f"{prefix}_{sc}")).when(g == "ip", nz(f"{prefix}_ip_{sc}"))
        .otherwise(nz(f"{prefix}_op_{sc}"))
        for sc in scopes
    })
    df = df.withColumn(
        f"{out}_scope",
        F.when(F.col(f"_{out}_treatment") != 0, F.lit("treatment"))
        .when(F.col(f"_{out}_insuree") != 0, F.lit("insuree"))
        .when(F.col(f"_{out}_policy") != 0, F.lit("policy")).otherwise(F.lit(None).cast("string")))
    scope = F.col(f"{out}_scope")

    def prior_of(level):
        return (F.when(g == "g", F.col(f"{level}_{ledger_prefix}_g")).when(g == "ip", F.col(f"{level}_{ledger_prefix}_ip"))
                .otherwise(F.col(f"{level}_{ledger_prefix}_op")))

    return df.withColumns({
        f"{out}_amount": F.when(scope == "treatment", F.col(f"_{out}_treatment"))
        .when(scope == "insuree", F.col(f"_{out}_insuree"))
        .when(scope == "policy", F.col(f"_{out}_policy")).otherwise(F.lit(0)),
        f"{out}_prior": F.when(scope == "insuree", prior_of("ins")).when(scope == "policy", prior_of("pol"))
        .otherwise(F.lit(0)),
    }).drop(*[f"_{out}_{sc}" for sc in scopes])


def cost_sharing_terms(t: ClaimTables, context: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Deductible and ceiling of each (claim, policy) with their prior use.

    A general term beats an inpatient or outpatient one; within a group the
    first non-zero scope wins (treatment, member, policy). A policy ceiling
    grows with family size above the product's threshold, up to its hard
    maximum. Also returns the chosen group and scope, which the batch fold
    uses to add the use of earlier claims.
    """
    ledger = ledger if ledger is not None else t.ledger
    prods = t.small("products", t.products.drop("benefits", "validity_from", "validity_to", "legacy_id", "code",
                                                "name", "date_from", "date_to")
                    .withColumnRenamed("product_id", "version_id"))
    base = ledger_prior_use(ledger, context).join(prods, "version_id", "left")
    base = _pick_term(base, "ded", "ded", "ded")
    base = _pick_term(base, "max", "rem", "ceil")
    g = F.col("ceil_group")

    def by_g(gen, ip, op):
        return F.when(g == "g", nz(gen)).when(g == "ip", nz(ip)).otherwise(nz(op))

    base = base.withColumns({
        "_m_pol": by_g("max_policy", "max_ip_policy", "max_op_policy"),
        "_extra": by_g("max_policy_extra_member", "max_policy_extra_member_ip", "max_policy_extra_member_op"),
        "_hard": by_g("max_ceiling_policy", "max_ceiling_policy_ip", "max_ceiling_policy_op"),
    })
    thr = F.col("threshold")
    base = base.withColumn("_grown", F.when(F.col("_extra") != 0,
                                             F.col("_m_pol") + (F.col("members") - thr) * F.col("_extra"))
                           .otherwise(F.col("ceil_amount")))
    base = base.withColumn("_grown", F.when(F.col("_hard") != 0, F.least("_grown", "_hard")).otherwise(F.col("_grown")))
    ceiling = (F.when((F.col("_m_pol") != 0) & thr.isNotNull(),
                      F.when(F.col("members") <= thr, F.col("_m_pol")).otherwise(F.col("_grown")))
               .otherwise(F.col("ceil_amount")))
    return base.select(
        "claim_id", "policy_id", "member_id", "version_id", "hospital_visit", "members",
        round_money("ded_amount").alias("deductible"), round_money("ded_prior").alias("ded_prior"),
        round_money(ceiling).alias("ceiling"), round_money("ceil_prior").alias("ceiling_prior"),
        F.col("ded_group"), F.col("ded_scope"),
        F.col("ceil_group").alias("ceiling_group"), F.col("ceil_scope").alias("ceiling_scope"),
    )


# P6, P7, P8 -------------------------------------------------------------------

def apply_cost_sharing(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Gross value, fixed limit, running deductible within the (claim, policy), then co-insurance.

    ``lines`` carry unit_price, limitation, limitation_value and quantities;
    ``terms`` deductible and ded_prior per (claim, policy).
    """
    q = F.coalesce(F.nullif(F.col("qty_approved"), F.lit(0)), F.col("qty_provided"))
    gross = F.floor(q * F.coalesce(F.col("unit_price"), F.lit(0)))
    lv = nz("limitation_value")
    v1 = F.when((F.col("limitation") == "F") & (lv != 0), F.least(gross, q * lv)).otherwise(gross)
    x = lines.join(terms.select("claim_id", "policy_id", "deductible", "ded_prior"), ["claim_id", "policy_id"])
    x = x.withColumns({"q": q, "gross": gross.cast("decimal(30,6)"), "v1": v1.cast("decimal(30,6)")})
    budget = F.greatest(F.lit(0), nz("deductible") - nz("ded_prior"))
    x = x.withColumn("_c1", F.sum("v1").over(line_window()))
    deducted = take(F.col("v1"), budget, F.col("_c1"))
    x = x.withColumn("deducted_raw", deducted.cast("decimal(30,6)"))
    v2 = F.col("v1") - F.col("deducted_raw")
    value = F.when((F.col("limitation") == "C") & (lv != 0), v2 * lv / 100).otherwise(v2)
    return x.withColumns({"deducted": round_money("deducted_raw"), "value": round_money(value)}).drop(
        "_c1", "deducted_raw")


def claim_category_caps(t: ClaimTables, context: DataFrame, categories: DataFrame) -> DataFrame:
    """Category cap of each (claim, policy): the product version's cap for the claim's category."""
    fields = list(CATEGORY_CEILINGS.values())
    prods = t.small("products", t.products.select(F.col("product_id").alias("version_id"), *fields))
    caps = F.create_map(*[x for c, f in CATEGORY_CEILINGS.items() for x in (F.lit(c), F.col(f))])
    return (context.select("claim_id", "policy_id", "version_id").join(categories, "claim_id", "left")
            .join(prods, "version_id", "left")
            .select("claim_id", "policy_id", "category", nz(caps[F.col("category")]).alias("category_cap")))


def apply_category_ceiling(lines: DataFrame, caps: DataFrame) -> DataFrame:
    """Running cap of the claim's category over the values of its lines; 0 or NULL is no cap."""
    x = lines.join(caps, ["claim_id", "policy_id"], "left")
    cap = nz("category_cap")
    x = x.withColumn("_c2", F.sum("value").over(line_window()))
    kept = F.when(cap > 0, take(F.col("value"), cap, F.col("_c2"))).otherwise(F.col("value"))
    return x.withColumn("kept", round_money(kept)).withColumn(
        "category_excess", round_money(F.col("value") - F.col("kept"))).drop("_c2")


def ceiling_exclusions(t: ClaimTables, lines: DataFrame, context: DataFrame, members: DataFrame) -> DataFrame:
    """Flag lines whose benefit excludes them from the policy ceiling (B always, H hospital, N other visits)."""
    terms = benefit_terms(t).select(
        "product_id", F.col("kind").alias("_bkind"), "catalog_id", "ceiling_exclusion_adult",
        "ceiling_exclusion_child")
    x = (lines.withColumn("_bkind", F.when(F.col("kind") == "item", "item").otherwise("service"))
         .join(terms, ["product_id", "_bkind", "catalog_id"], "left")
         .join(context.select("claim_id", "policy_id", "hospital_visit"), ["claim_id", "policy_id"], "left")
         .join(members.select("claim_id", "_dob"), "claim_id", "left"))
    ex = F.when(is_adult("_dob", "d"), F.col("ceiling_exclusion_adult")).otherwise(F.col("ceiling_exclusion_child"))
    hv = F.coalesce(F.col("hospital_visit"), F.lit(False))
    excluded = (ex == "B") | ((ex == "H") & hv) | ((ex == "N") & ~hv)
    return x.withColumn("excluded", F.coalesce(excluded, F.lit(False))).drop(
        "_bkind", "ceiling_exclusion_adult", "ceiling_exclusion_child", "hospital_visit", "_dob")


def apply_ceiling(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Cap what non-excluded lines keep by what remains of the ceiling; excluded lines are paid in full."""
    x = lines.join(terms.select("claim_id", "policy_id", "ceiling", "ceiling_prior"), ["claim_id", "policy_id"])
    budget = F.greatest(F.lit(0), nz("ceiling") - nz("ceiling_prior"))
    counted = F.when(F.col("excluded"), F.lit(0)).otherwise(F.col("kept"))
    x = x.withColumn("_c3", F.sum(counted).over(line_window()))
    paid = (F.when(F.col("excluded") | (nz("ceiling") == 0), F.col("kept"))
            .otherwise(take(F.col("kept"), budget, F.col("_c3"))))
    return x.withColumn("paid", round_money(paid)).withColumn(
        "exceeded", round_money(F.col("kept") - F.col("paid"))).drop("_c3")
