"""Validation rules for entered claims, and the claim category.

Every check returns one row per checked line (or claim) with a reason code,
0 meaning passed. Checks against a member's earlier claims never pair each
line with every earlier line: earlier use is first aggregated per member,
entry and date (bucket or cover interval), and lines are joined to those
aggregates on equality keys.

Checked lines are the distinct current lines of the batch claims (by default
current claims in status 2). d is the claim's target date,
``coalesce(date_to, date_from)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import CATEGORY_LIMITS, CATEGORY_PRIORITY
from claimspark.functions.columns import inpatient, is_adult, target_date, valid_at
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables


def batch_claims(t: ClaimTables, statuses: tuple[int, ...] = (2,)) -> DataFrame:
    return t.current_claims(statuses)


def claim_context(claims: DataFrame) -> DataFrame:
    """Claim columns the rules use, with target date ``d`` and the inpatient flag."""
    return claims.select(
        "claim_id", "member_id", "facility_id", "date_from", "date_to", "date_claimed", "visit_type",
        target_date().alias("d"), inpatient().alias("inpatient"),
    )


def checked_lines(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Distinct current lines of the given claims, with the claim context."""
    return t.current_lines(claims).join(claim_context(claims), "claim_id")


def _current_entries(t: ClaimTables) -> DataFrame:
    return t.small("billables", t.current("billables"))


def _members(t: ClaimTables) -> DataFrame:
    return t.current("insurees").select("member_id", "dob", "gender", "family_id")


# V1 -------------------------------------------------------------------------

def claim_category(t: ClaimTables, claims: DataFrame | None = None) -> DataFrame:
    """Category of each claim by priority S, D, A, H, C, O, V from its service lines.

    Candidates are the categories of the current catalogue entries of its
    current service lines, plus H for an inpatient stay; V when none.
    """
    lines = t.current_lines(claims)
    claims = claims if claims is not None else t.current_claims()
    prio = F.array(*[F.lit(c) for c in CATEGORY_PRIORITY])
    cats = _current_entries(t).filter(F.col("category").isNotNull()).select(
        "catalog_id", F.array_position(prio, F.col("category")).alias("_rank"))
    per_claim = (
        lines.filter(F.col("kind") == "service").select("claim_id", "catalog_id")
        .join(cats, "catalog_id").filter(F.col("_rank") > 0)
        .groupBy("claim_id").agg(F.min("_rank").alias("_rank"))
    )
    h = F.lit(CATEGORY_PRIORITY.index("H") + 1)
    v = F.lit(CATEGORY_PRIORITY.index("V") + 1)
    out = claims.select("claim_id", inpatient().alias("_inp")).join(per_claim, "claim_id", "left")
    rank = F.least(F.coalesce("_rank", v), F.when(F.col("_inp"), h).otherwise(v))
    return out.select("claim_id", F.element_at(prio, rank.cast("int")).alias("category"))


# V2, V3, V4 -----------------------------------------------------------------

def valid_policies(t: ClaimTables, claims: DataFrame, detail: bool = False) -> DataFrame:
    """Policies covering each claim's member on the claim's target date.

    The member link and the policy row must both be valid at d and span it,
    and the policy must be active (2) or expired (8). With ``detail`` the
    chosen link and policy dates come along (lowest link id on ties).
    """
    c = claims.select("claim_id", "member_id", target_date().alias("d"))
    d = F.col("d")
    links = t.insuree_policies.select(
        "insuree_policy_id", "member_id", "policy_id", F.col("effective_date").alias("link_effective"),
        F.col("expiry_date").alias("link_expiry"), "validity_from", "validity_to")
    pol = t.policies.select(
        "policy_id", "product_id", "status", "stage", "start_date", "family_id",
        F.col("effective_date").alias("policy_effective"), F.col("expiry_date").alias("policy_expiry"),
        F.col("validity_from").alias("p_validity_from"), F.col("validity_to").alias("p_validity_to"))
    hit = (
        c.join(links, "member_id")
        .filter(valid_at(d) & (F.col("link_effective") <= d) & (d <= F.col("link_expiry")))
        .drop("validity_from", "validity_to")
        .join(pol, "policy_id")
        .filter(valid_at(d, "p_") & F.col("status").isin(2, 8)
                & (F.col("policy_effective") <= d) & (d <= F.col("policy_expiry")))
    )
    if not detail:
        return hit.select("claim_id", "policy_id").distinct()
    keep = ["insuree_policy_id", "product_id", "stage", "start_date", "link_effective", "link_expiry",
            "policy_effective", "policy_expiry"]
    best = hit.groupBy("claim_id", "policy_id").agg(F.min(F.struct(*keep)).alias("_b"))
    return best.select("claim_id", "policy_id", *[F.col(f"_b.{k}").alias(k) for k in keep])


def benefit_terms(t: ClaimTables) -> DataFrame:
    """Current benefits of current products, one row per (product, kind, catalogue entry)."""
    prods = t.current("products").select("product_id", F.explode("benefits").alias("b"))
    return t.small("products", prods.filter(F.col("b.validity_to").isNull()).select("product_id", "b.*")
                 .drop("validity_from", "validity_to"))


def covering_rows(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Checked lines joined to the benefits of every policy covering them.

    Only rows with a benefit; use :func:`covering_benefits` for the report
    that also lists uncovered lines with reason 3. Adds the age group at d,
    the cover interval ``effective``/``expiry`` and the ``rank`` of each row.
    """
    lines = (checked_lines(t, claims).drop("product_id", "policy_id", "price_origin")
             .join(_members(t).select("member_id", "dob"), "member_id", "left"))
    lines = lines.withColumn("adult", is_adult("dob", "d"))
    pols = valid_policies(t, claims, detail=True)
    terms = benefit_terms(t).withColumnRenamed("kind", "benefit_kind")
    rows = (
        lines.join(pols, "claim_id")
        .withColumn("benefit_kind", F.when(F.col("kind") == "item", "item").otherwise("service"))
        .join(terms, ["product_id", "benefit_kind", "catalog_id"])
        .withColumn("effective", F.greatest("policy_effective", "link_effective"))
        .withColumn("expiry", F.least("policy_expiry", "link_expiry"))
    )
    wait = F.coalesce(F.when(F.col("adult"), F.col("waiting_period_adult")).otherwise(F.col("waiting_period_child")),
                      F.lit(0))
    w = Window.partitionBy("line_id").orderBy(F.add_months("start_date", wait), "policy_id")
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def covering_benefits(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Per checked line, the benefit of every covering policy; uncovered lines get one row with reason 3."""
    rows = covering_rows(t, claims).select("line_id", "policy_id", "product_id", "benefit_id", "effective",
                                           "expiry", "stage", "rank", F.lit(0).alias("reason"))
    uncovered = (checked_lines(t, claims).select("line_id").join(rows.select("line_id"), "line_id", "left_anti")
                 .select("line_id", *[F.lit(None).cast(tp).alias(c) for c, tp in
                                      (("policy_id", "bigint"), ("product_id", "bigint"), ("benefit_id", "bigint"),
                                       ("effective", "date"), ("expiry", "date"), ("stage", "string"),
                                       ("rank", "int"))], F.lit(3).alias("reason")))
    return rows.unionByName(uncovered)


def claim_products(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Products assigned to a claim's lines, or of policies covering any of its lines."""
    assigned = t.current_lines(claims).filter(
        F.col("product_id").isNotNull()).select("claim_id", "product_id")
    covering = covering_rows(t, claims).select("claim_id", "product_id")
    return assigned.unionByName(covering).distinct()


# Claim-level checks -----------------------------------------------------------

def check_dates(claims: DataFrame) -> DataFrame:
    """Reason 9 when both visit dates are missing or the claim date precedes the visit."""
    bad = (F.col("date_from").isNull() & F.col("date_to").isNull()) | F.coalesce(
        F.col("date_claimed") < F.col("date_from"), F.lit(False))
    return claims.select("claim_id", F.when(bad, 9).otherwise(0).alias("reason"))


def check_member(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Error 7 for a member without a current row; 21 without policy or membership spanning the stay."""
    cur = t.current("insurees").select("member_id").distinct().withColumn("_has_member", F.lit(True))
    pol = valid_policies(t, claims).select("claim_id").distinct().withColumn("_has_policy", F.lit(True))
    c = claims.select("claim_id", "member_id", "date_from", target_date().alias("d"))
    links = t.current("insuree_policies").select("member_id", "effective_date", "expiry_date")
    spans = (c.join(links, "member_id")
             .filter((F.col("effective_date") <= F.col("date_from")) & (F.col("expiry_date") >= F.col("d")))
             .select("claim_id").distinct().withColumn("_has_link", F.lit(True)))
    out = c.join(cur, "member_id", "left").join(pol, "claim_id", "left").join(spans, "claim_id", "left")
    error = (F.when(F.col("_has_member").isNull(), 7)
             .when(F.col("_has_policy").isNull() & F.col("_has_link").isNull(), 21).otherwise(0))
    return out.select("claim_id", error.alias("error"),
                      F.when(error.isin(7, 21), 7).otherwise(0).alias("line_reason"))


# Line-level checks ------------------------------------------------------------

def add_catalog_reason(t: ClaimTables, lines: DataFrame, out: str = "r_catalog") -> DataFrame:
    """Reason 1 when the line's catalogue entry has no current row."""
    entries = _current_entries(t).select("catalog_id", F.lit(True).alias("_cat_ok"))
    return lines.join(entries, "catalog_id", "left").withColumn(
        out, F.when(F.col("_cat_ok"), 0).otherwise(1)).drop("_cat_ok")


def check_catalog(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Reason 1 when the line's catalogue entry has no current row."""
    return add_catalog_reason(t, checked_lines(t, claims), "reason").select("line_id", "reason")


def add_price_list_reason(t: ClaimTables, lines: DataFrame, out: str = "r_price") -> DataFrame:
    """Reason 2 unless the facility's current price list holds the entry on the target date.

    Items use the item list, services the service list, labs the lab list or
    the service list when the facility has none.
    """
    fac = t.small("facilities", t.current("facilities").select("facility_id", "item_price_list_id", "service_price_list_id",
                                               "lab_price_list_id"))
    lst = (F.when(F.col("kind") == "item", F.col("item_price_list_id"))
           .when(F.col("kind") == "service", F.col("service_price_list_id"))
           .otherwise(F.coalesce("lab_price_list_id", "service_price_list_id")))
    keyed = (lines.join(fac, "facility_id", "left").withColumn("_plist", lst)
             .withColumn("_ekind", F.when(F.col("kind") == "item", "item").otherwise("service"))
             .drop("item_price_list_id", "service_price_list_id", "lab_price_list_id"))
    prices = t.small("price_entries", t.price_entries.select(
        F.col("price_list_id").alias("_plist"), F.col("kind").alias("_ekind"), "catalog_id",
        F.to_date("validity_from").alias("_pf"), F.to_date("validity_to").alias("_pt")))
    on = ["_plist", "_ekind", "catalog_id"]
    hits = (keyed.select("line_id", "d", *on).join(prices, on)
            .filter((F.col("_pf") <= F.col("d")) & (F.col("_pt").isNull() | (F.col("_pt") >= F.col("d"))))
            .select("line_id").distinct().withColumn("_price_ok", F.lit(True)))
    return (keyed.join(hits, "line_id", "left")
            .withColumn(out, F.when(F.col("_price_ok"), 0).otherwise(2))
            .drop("_price_ok", "_plist", "_ekind"))


def check_price_list(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Reason 2 unless the facility's current price list holds the entry on the target date."""
    return add_price_list_reason(t, checked_lines(t, claims), "reason").select("line_id", "reason")


def add_care_type_reason(t: ClaimTables, lines: DataFrame, out: str = "r_care") -> DataFrame:
    """Reason 10 for inpatient care at an outpatient facility, or an entry of the wrong care type.

    A blank facility care type counts as both (B).
    """
    fac = t.small("facilities", t.current("facilities").select(
        "facility_id", F.when(F.col("care_type").isNull() | (F.trim("care_type") == ""), "B")
        .otherwise(F.col("care_type")).alias("_fac_care")))
    ent = _current_entries(t).select("catalog_id", F.col("care_type").alias("_entry_care"))
    joined = lines.join(fac, "facility_id", "left").join(ent, "catalog_id", "left")
    bad = (((F.col("_fac_care") == "O") & (F.col("inpatient") | (F.col("_entry_care") == "I")))
           | ((F.col("_fac_care") == "I") & (F.col("_entry_care") == "O")))
    ok = F.col("_fac_care").isNull() | F.col("_entry_care").isNull()
    return joined.withColumn(out, F.when(~ok & F.coalesce(bad, F.lit(False)), 10).otherwise(0)).drop(
        "_fac_care", "_entry_care")


def check_care_type(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Reason 10 for inpatient care at an outpatient facility, or an entry of the wrong care type."""
    return add_care_type_reason(t, checked_lines(t, claims), "reason").select("line_id", "reason")


def member_mask(gender: str | F.Column, adult: F.Column) -> F.Column:
    """Patient category bits: male 1, female 2, adult 4, minor 8."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return (F.when(g == "M", 1).when(g == "F", 2).otherwise(0) + F.when(adult, 4).otherwise(8)).cast("int")


def add_patient_reason(t: ClaimTables, lines: DataFrame, out: str = "r_patient") -> DataFrame:
    """Reason 4 unless the entry's mask is 0 or holds every bit of the member's mask.

    NULL when the member or the entry has no current row (the rule does not apply).
    """
    ent = _current_entries(t).select("catalog_id", F.col("patient_category").alias("_pcat"))
    mem = _members(t).select("member_id", F.col("dob").alias("_dob"), F.col("gender").alias("_gender"),
                             F.lit(True).alias("_mem_ok"))
    joined = lines.join(mem, "member_id", "left").join(ent, "catalog_id", "left")
    mask = member_mask("_gender", is_adult("_dob", "d"))
    ok = (F.col("_pcat") == 0) | (F.col("_pcat").bitwiseAND(mask) == mask)
    has_member = F.coalesce(F.col("_mem_ok"), F.lit(False))
    return joined.withColumn(
        out, F.when(has_member & F.col("_pcat").isNotNull(), F.when(ok, 0).otherwise(4))
    ).drop("_pcat", "_dob", "_gender", "_mem_ok")


def check_patient_category(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Reason 4 unless the entry's mask is 0 or holds every bit of the member's mask."""
    return (add_patient_reason(t, checked_lines(t, claims), "reason")
            .filter(F.col("reason").isNotNull()).select("line_id", "reason"))


def prior_live_lines(t: ClaimTables, claims: DataFrame | None = None) -> DataFrame:
    """Passed, unrejected current lines of prior claims, with member and target date.

    With ``claims``, only those of their members.
    """
    pc = claim_context(t.current_claims().filter(F.col("status") > 2)).select("claim_id", "member_id", "d")
    if claims is not None:
        pc = pc.join(claims.select("member_id"), "member_id", "left_semi")
    passed = (F.col("status") == 1) & (F.coalesce("rejection_reason", F.lit(0)) == 0)
    # Repeated deliveries are equal, so rejected lines can go before the rest are de-duplicated.
    lines = t.current("claim_lines").filter(passed).select("claim_id", "line_id", "catalog_id", "qty_approved", "qty_provided")
    return lines.join(pc, "claim_id").dropDuplicates(["claim_id", "line_id"]).drop("line_id")


def frequency_hits(lines: DataFrame, priors: DataFrame, frequencies: DataFrame | None = None) -> DataFrame:
    """Lines whose member had the same entry on a prior claim with target date in [d - f, d].

    ``lines`` has line_id, member_id, catalog_id, d and f (> 0); ``priors``
    has member_id, catalog_id and d. Prior dates are bucketed by f days, so a
    hit lies in the line's bucket (earliest prior date <= d) or the one
    before (latest prior date >= d - f). Each line meets at most two
    aggregated rows.
    """
    fs = frequencies if frequencies is not None else lines.select("catalog_id", "f").distinct()
    day = F.unix_date(F.col("d"))
    buckets = (
        priors.join(fs, "catalog_id")
        .withColumn("bucket", F.floor(day / F.col("f")))
        .groupBy("member_id", "catalog_id", "bucket")
        .agg(F.min("d").alias("first_d"), F.max("d").alias("last_d"))
    )
    keyed = lines.select("line_id", "member_id", "catalog_id", "d", "f",
                         F.floor(day / F.col("f")).alias("bucket"))
    same = (keyed.join(buckets, ["member_id", "catalog_id", "bucket"])
            .filter(F.col("first_d") <= F.col("d")).select("line_id"))
    before = (keyed.withColumn("bucket", F.col("bucket") - 1)
              .join(buckets, ["member_id", "catalog_id", "bucket"])
              .filter(F.col("last_d") >= F.date_sub(F.col("d"), F.col("f").cast("int"))).select("line_id"))
    return same.unionByName(before).distinct()


def add_frequency_reason(t: ClaimTables, lines: DataFrame, out: str = "r_freq", priors: DataFrame | None = None) -> DataFrame:
    """Reason 5 when the member had the same entry on a prior claim within the entry's frequency window.

    Adds the frequency ``f`` (days) as well; NULL or 0 skips the rule.
    ``priors`` may pass :func:`prior_live_lines` of the lines' members.
    """
    priors = priors if priors is not None else prior_live_lines(t)
    ent = _current_entries(t).select("catalog_id", F.col("frequency").alias("f"))
    withf = lines.join(ent, "catalog_id", "left")
    active = withf.filter(F.coalesce("f", F.lit(0)) > 0)
    # Entry frequencies come from the catalogue (a small, size-checked table):
    # broadcasting them keeps earlier lines from being shuffled by entry, where
    # one common entry would make a hot partition.
    freqs = t.small("billables", t.current("billables").filter(F.coalesce("frequency", F.lit(0)) > 0)
                    .select("catalog_id", F.col("frequency").alias("f")))
    hits = frequency_hits(active, priors, freqs).withColumn("_freq_hit", F.lit(True))
    return (withf.join(hits, "line_id", "left")
            .withColumn(out, F.when(F.col("_freq_hit"), 5).otherwise(0)).drop("_freq_hit"))


def check_frequency(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """Reason 5 when the member had the same entry on a prior claim within the entry's frequency window."""
    return add_frequency_reason(t, checked_lines(t, claims), "reason").select("line_id", "reason")


def check_waiting_period(t: ClaimTables, claims: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Reason 17 for a line given before the member's waiting period under a new policy has passed."""
    rows = rows if rows is not None else covering_rows(t, claims)
    w = F.when(F.col("adult"), F.col("waiting_period_adult")).otherwise(F.col("waiting_period_child"))
    start = F.col("link_effective")
    fails = ((F.coalesce(w, F.lit(0)) != 0)
             & ((F.col("stage") == "N") | (start > F.col("policy_effective")))
             & (F.col("d") < F.add_months(start, F.coalesce(w, F.lit(0)))))
    return rows.groupBy("line_id").agg(F.max(F.when(F.coalesce(fails, F.lit(False)), 17).otherwise(0))
                                       .alias("reason"))


def _interval_use(rows: DataFrame, keys: list[str], events: DataFrame, value: str) -> DataFrame:
    """Sum of ``value`` over events whose date lies in each row's [effective, expiry].

    Events are aggregated per key and date, and joined to the distinct cover
    intervals (few per member) rather than to every line.
    """
    per_day = events.groupBy(*keys, "d").agg(F.sum(value).alias("_v"))
    intervals = rows.select(*keys, "effective", "expiry").distinct()
    used = (intervals.join(per_day, keys)
            .filter((F.col("d") >= F.col("effective")) & (F.col("d") <= F.col("expiry")))
            .groupBy(*keys, "effective", "expiry").agg(F.sum("_v").alias("used")))
    return rows.join(used, [*keys, "effective", "expiry"], "left").withColumn("used", F.coalesce("used", F.lit(0)))


def quantity_rows(t: ClaimTables, rows: DataFrame, priors: DataFrame | None = None) -> DataFrame:
    """Covering rows with the count limit and earlier accepted use of the entry."""
    limit = F.when(F.col("adult"), F.col("limit_no_adult")).otherwise(F.col("limit_no_child"))
    priors = priors if priors is not None else prior_live_lines(t)
    events = priors.withColumn("_q", F.coalesce("qty_approved", "qty_provided"))
    out = _interval_use(rows.withColumn("limit", limit), ["member_id", "catalog_id"], events, "_q")
    return out.withColumn("q", F.coalesce("qty_approved", "qty_provided"))


def check_quantity_limit(t: ClaimTables, claims: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Cut quantities above the benefit's count limit to what remains, or reject with reason 16."""
    rows = rows if rows is not None else covering_rows(t, claims)
    q = quantity_rows(t, rows)
    active = F.col("limit").isNotNull() & (F.col("limit") >= 0)
    over = active & (F.col("used") + F.col("q") > F.col("limit"))
    left = F.col("limit") - F.col("used")
    q = q.withColumn("_fail", over & (left <= 0)).withColumn("_cut", F.when(over & (left > 0), left))
    return q.groupBy("line_id").agg(
        F.max(F.when(F.col("_fail"), 16).otherwise(0)).alias("reason"),
        F.min("_cut").alias("_cut"),
    ).select("line_id", "reason",
             F.when(F.col("reason") == 0, F.col("_cut")).cast("decimal(18,2)").alias("new_qty"))


def category_rows(t: ClaimTables, rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Covering rows with the claim category ``c``, its maximum, code and earlier claims of that category.

    Only service lines are limited; other rows get a NULL code.
    """
    prods = t.small("products", t.current("products").select("product_id", *[f for f, _ in CATEGORY_LIMITS.values()]))
    maxes = F.create_map(*[x for c, (f, _) in CATEGORY_LIMITS.items() for x in (F.lit(c), F.col(f))])
    codes = F.create_map(*[x for c, (_, code) in CATEGORY_LIMITS.items() for x in (F.lit(c), F.lit(code))])
    service = F.col("kind") == "service"
    r = (rows.join(categories.select("claim_id", F.col("category").alias("c")), "claim_id", "left")
         .join(prods, "product_id", "left")
         .withColumn("max", F.when(service, maxes[F.col("c")]))
         .withColumn("code", F.when(service, codes[F.col("c")]))
         .drop(*[f for f, _ in CATEGORY_LIMITS.values()]))
    pc = t.current_claims().filter(F.col("status") > 2).select(
        "member_id", F.coalesce("category", F.lit("V")).alias("c"), target_date().alias("d"),
        F.lit(1).alias("_n"))
    return _interval_use(r, ["member_id", "c"], pc, "_n").withColumnRenamed("used", "count")


def check_category_limit(t: ClaimTables, claims: DataFrame, rows: DataFrame | None = None,
                         categories: DataFrame | None = None) -> DataFrame:
    """Reason 11 to 15 or 19 when the member already used the product's maximum claims of the category."""
    rows = rows if rows is not None else covering_rows(t, claims)
    categories = categories if categories is not None else claim_category(t, claims)
    r = category_rows(t, rows, categories).filter(F.col("kind") == "service")
    fails = (F.col("code").isNotNull() & F.col("max").isNotNull() & (F.col("max") >= 0)
             & (F.col("count") > 0) & (F.col("count") >= F.col("max")))
    return r.groupBy("line_id").agg(F.max(F.when(fails, F.col("code")).otherwise(0)).alias("reason"))


# V15 --------------------------------------------------------------------------

def stateless_line_checks(t: ClaimTables, claims: DataFrame, priors: DataFrame | None = None) -> DataFrame:
    """Every order-independent result per checked line, in one plan.

    ``pre_reason`` is the kept stored reason, the claim-level stop (9 or 7),
    or the first of catalogue (1), price list (2), care type (10) and, for
    items and labs, patient category (4). Frequency against stored claims,
    the patient result and cover are left separate because their place in
    the order depends on the kind and on earlier batch claims.
    """
    lines = checked_lines(t, claims)
    dates = check_dates(claims).withColumnRenamed("reason", "r_dates")
    member = check_member(t, claims).select("claim_id", F.col("line_reason").alias("r_member"))
    lines = lines.join(dates, "claim_id").join(member, "claim_id")
    lines = add_catalog_reason(t, lines)
    lines = add_price_list_reason(t, lines)
    lines = add_care_type_reason(t, lines)
    lines = add_patient_reason(t, lines)
    lines = add_frequency_reason(t, lines, priors=priors)
    stored = F.coalesce("rejection_reason", F.lit(0))
    first = F.coalesce(
        F.nullif(stored, F.lit(0)), F.nullif(F.col("r_dates"), F.lit(0)), F.nullif(F.col("r_member"), F.lit(0)),
        F.nullif(F.col("r_catalog"), F.lit(0)), F.nullif(F.col("r_price"), F.lit(0)),
        F.nullif(F.col("r_care"), F.lit(0)), F.lit(0))
    return lines.withColumns({
        "pre_reason": first.cast("int"),
        "freq_stored": F.col("r_freq") == 5,
        "patient4": F.coalesce(F.col("r_patient") == 4, F.lit(False)),
        "q": F.coalesce("qty_approved", "qty_provided"),
    })


def stateless_row_checks(t: ClaimTables, claims: DataFrame, categories: DataFrame,
                         rows: DataFrame | None = None, priors: DataFrame | None = None) -> DataFrame:
    """Per covering row: waiting-period failure, count limit with stored use, category limit with stored count."""
    rows = rows if rows is not None else covering_rows(t, claims)
    w = F.when(F.col("adult"), F.col("waiting_period_adult")).otherwise(F.col("waiting_period_child"))
    wait_fail = ((F.coalesce(w, F.lit(0)) != 0)
                 & ((F.col("stage") == "N") | (F.col("link_effective") > F.col("policy_effective")))
                 & (F.col("d") < F.add_months("link_effective", F.coalesce(w, F.lit(0)))))
    rows = rows.withColumn("wait_fail", F.coalesce(wait_fail, F.lit(False)))
    q = quantity_rows(t, rows, priors).withColumnRenamed("used", "used_stored")
    q = category_rows(t, q, categories).withColumnsRenamed(
        {"max": "cat_max", "code": "cat_code", "count": "count_stored"})
    return q.select(
        "member_id", "line_id", "policy_id", "rank", "wait_fail", "limit", "used_stored", "effective", "expiry",
        "c", "cat_max", "cat_code", F.coalesce("count_stored", F.lit(0)).alias("count_stored"))


def validate_claims(t: ClaimTables, claims: DataFrame, require_products: bool = False,
                    candidates: DataFrame | None = None, validations_disabled: bool = False,
                    cover_rows: DataFrame | None = None, check_max: bool = False) -> DataFrame:
    """Judge every line of the batch claims and give claim verdicts.

    Returns one row per line: reason (0 passed), ``new_qty`` when a count
    limit cut the quantity, ``claim_ok`` (some line passed) and ``accepted``
    (the claim counts against the member's later claims; with
    ``require_products`` also every passed line must have a product
    candidate, given by ``candidates`` as line_id, has_candidate). With
    ``check_max`` a service beyond its category's limit rejects all lines of
    its claim, and ``new_qty`` is 0 for every rejected line.
    """
    from functools import partial

    from claimspark.operators.folds import LINE_FOLD_SCHEMA, MemberJudge, member_fold_step, run_sorted_folds

    if validations_disabled:
        lines = checked_lines(t, claims)
        return lines.select("claim_id", "line_id", "kind", F.lit(0).alias("reason"),
                            F.lit(None).cast("decimal(18,2)").alias("new_qty"), F.lit(True).alias("claim_ok"),
                            F.lit(True).alias("accepted"))
    lines, rows = validation_inputs(t, claims, candidates, cover_rows)
    cover = rows.groupBy("line_id").agg(F.collect_list(F.struct(
        "line_id", "rank", "wait_fail", "limit", "used_stored", "effective", "expiry", "c", "cat_max", "cat_code",
        "count_stored")).alias("cover"))
    lines = lines.join(cover, "line_id", "left")
    claim_wide = frozenset(code for _, code in CATEGORY_LIMITS.values()) if check_max else frozenset()
    return run_sorted_folds(lines, ["member_id"], "claim_id", ["date_claimed", "claim_id", "line_id"],
                            partial(MemberJudge, require_products, claim_wide), member_fold_step, LINE_FOLD_SCHEMA)


def validation_inputs(t: ClaimTables, claims: DataFrame, candidates: DataFrame | None = None,
                      cover_rows: DataFrame | None = None):
    """The order-independent inputs of :func:`validate_claims`: one row per line, one per covering row.

    ``cover_rows`` may pass :func:`covering_rows` of the same claims when the
    caller already computed them.
    """
    cover_rows = cover_rows if cover_rows is not None else covering_rows(t, claims)
    categories = claim_category(t, claims)
    # Both the frequency rule and the count limits read the members' earlier lines: write them once.
    priors = materialize(prior_live_lines(t, claims), "prior_lines")
    lines = stateless_line_checks(t, claims, priors).join(categories, "claim_id", "left")
    covered = cover_rows.select("line_id").distinct().withColumn("covered", F.lit(True))
    lines = lines.join(covered, "line_id", "left").withColumn("covered", F.coalesce("covered", F.lit(False)))
    if candidates is not None:
        lines = lines.join(candidates.select("line_id", "has_candidate"), "line_id", "left")
    else:
        lines = lines.withColumn("has_candidate", F.lit(True))
    lines = lines.withColumn("has_candidate", F.coalesce("has_candidate", F.lit(False)))
    lines = lines.select("member_id", "claim_id", "date_claimed", "line_id", "kind", "catalog_id", "d", "f",
                         "pre_reason", "freq_stored", "patient4", "covered", "has_candidate", "q", "category")
    rows = stateless_row_checks(t, claims, categories, cover_rows, priors)
    return lines, rows


def batch_frequency_check(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """The frequency rule over a whole batch in claim order, each member and entry on its own."""
    from claimspark.operators.folds import FREQUENCY_FOLD_SCHEMA, FrequencyJudge, frequency_fold_step, run_sorted_folds

    lines = add_frequency_reason(t, checked_lines(t, claims)).select(
        "member_id", "catalog_id", "claim_id", "date_claimed", "line_id", "d", "f",
        (F.col("r_freq") == 5).alias("freq_stored"))
    return run_sorted_folds(lines, ["member_id", "catalog_id"], "claim_id", ["date_claimed", "claim_id", "line_id"],
                            FrequencyJudge, frequency_fold_step, FREQUENCY_FOLD_SCHEMA)
