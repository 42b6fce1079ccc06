"""Reports: claims overview, a member's claim history, referrals and operational indicators.

Report rows come with the totals a printed report shows, aggregated at
their own grain (header sums over claims, line sums over lines), so a claim
with many lines never inflates a header total.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.columns import inpatient, round_money, target_date
from claimspark.functions.ranking import global_position
from claimspark.sources.tables import ClaimTables


@dataclass
class AreaFilter:
    """Facility, else district, else region (0 or None means all); optional status and product."""

    facility_id: int | None = None
    district_id: int | None = None
    region_id: int | None = None
    status: int | None = None
    product_id: int | None = None


class ReportParameterError(ValueError):
    """Report parameters that do not make sense."""


def _area(t: ClaimTables, claims: DataFrame, area: AreaFilter) -> DataFrame:
    if area.facility_id:
        return claims.filter(F.col("facility_id") == area.facility_id)
    fac = t.current("facilities")
    if area.district_id:
        fac = fac.filter(F.col("district_id") == area.district_id)
    elif area.region_id:
        fac = fac.filter(F.col("region_id") == area.region_id)
    else:
        return claims
    return claims.join(t.small("facilities", fac.select("facility_id")), "facility_id", "left_semi")


def _overview_lines(t: ClaimTables, claims: DataFrame, include_closed: bool) -> DataFrame:
    lines = t.claim_lines if include_closed else t.claim_lines.filter(F.col("validity_to").isNull())
    lines = (lines.filter(F.col("kind").isin("item", "service"))
             .join(claims.select("claim_id"), "claim_id", "left_semi")
             .dropDuplicates(["claim_id", "line_id"])
             .select("claim_id", "line_id", "kind", "catalog_id", "qty_approved", "qty_provided", "price_approved",
                     "price_asked", "remunerated_amount", "validity_to"))
    members = t.current("insurees").select("member_id", F.col("number").alias("member_number"))
    codes = t.small("billables", t.current("billables").select("catalog_id", F.col("code").alias("catalog_code")))
    head = claims.select("claim_id", "code", "date_claimed", "member_id", "status").join(members, "member_id", "left")
    qty = F.coalesce("qty_approved", "qty_provided")
    price = F.coalesce("price_approved", "price_asked")
    rows = (lines.join(codes, "catalog_id", "left").join(head, "claim_id")
            .select("claim_id", "code", "date_claimed", "member_number", "status", "kind", "line_id", "catalog_code",
                    qty.alias("qty"), price.alias("price"), round_money(qty * price).alias("line_approved"),
                    F.col("remunerated_amount").alias("line_paid"), F.col("validity_to").isNull().alias("line_current")))
    order = [F.col(c).asc_nulls_last() for c in ("date_claimed", "member_number", "code", "claim_id")] + [
        F.when(F.col("kind") == "item", 0).otherwise(1).asc(), F.col("catalog_code").asc_nulls_last(),
        F.col("line_id").asc()]
    ranked = global_position(rows, order)
    return ranked.select("position", *[c for c in rows.columns])


def overview_claims(t: ClaimTables, start: dt.date, end: dt.date, area: AreaFilter | None = None) -> DataFrame:
    """Current claims whose visit start or end lies in [start, end], under the area, status and product filters."""
    if start is None or end is None or start > end:
        raise ReportParameterError("the period needs a start on or before its end")
    area = area or AreaFilter()
    claims = t.current_claims().filter(F.col("date_to").between(start, end) | F.col("date_from").between(start, end))
    claims = _area(t, claims, area)
    if area.status:
        claims = claims.filter(F.col("status") == area.status)
    if area.product_id:
        with_product = t.current("claim_lines").filter(F.col("product_id") == area.product_id).select("claim_id")
        claims = claims.join(with_product, "claim_id", "left_semi")
    return claims


def claims_overview(t: ClaimTables, start: dt.date, end: dt.date, area: AreaFilter | None = None) -> DataFrame:
    """One row per current item or service line of the claims in the period, with line amounts and position."""
    return _overview_lines(t, overview_claims(t, start, end, area), include_closed=False).drop("line_current")


def overview_footer(t: ClaimTables, claims: DataFrame, rows: DataFrame) -> DataFrame:
    """Report totals: claim count and header sums over the claims; the paid sum over the listed lines."""
    head = claims.agg(F.count(F.lit(1)).alias("claims"), F.sum("claimed").alias("claimed"),
                      F.sum("approved").alias("approved"), F.sum("valuated").alias("adjusted")).withColumn("_one",
                                                                                                        F.lit(1))
    paid = rows.agg(F.sum("line_paid").alias("paid")).withColumn("_one", F.lit(1))
    return head.join(paid, "_one").drop("_one")


def busiest_member(t: ClaimTables) -> DataFrame:
    """The number of the current insuree holding the most current claims (lowest number on ties), as one row."""
    per = (t.current_claims().select("member_id")
           .join(t.current("insurees").select("member_id", "number"), "member_id")
           .groupBy("number").agg(F.count(F.lit(1)).alias("_n")))
    return per.agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("number").alias("number"))).alias("_b")).select(
        F.col("_b.number").alias("number"))


def claim_history(t: ClaimTables, member_numbers: DataFrame, start: dt.date, end: dt.date,
                  area: AreaFilter | None = None) -> DataFrame:
    """The overview for the members with the given numbers, closed lines of their claims included."""
    members = t.current("insurees").join(member_numbers.select("number"), "number", "left_semi").select("member_id")
    claims = overview_claims(t, start, end, area).join(members, "member_id", "left_semi")
    return _overview_lines(t, claims, include_closed=True)


def referral_report(t: ClaimTables, start: dt.date, end: dt.date, region_id: int = 0,
                    district_id: int = 0) -> DataFrame:
    """Per current dispensary or health centre: its claims in the period, and referral visits
    (visit type R) its registered members made at other facilities, outpatient and inpatient.

    A count with no claim is NULL. The area filter applies to both the listed
    and the treating facility.
    """
    fac = t.current("facilities")
    if district_id:
        fac = fac.filter(F.col("district_id") == district_id)
    elif region_id:
        fac = fac.filter(F.col("region_id") == region_id)
    listed = fac.filter(F.col("level").isin("D", "C")).select("facility_id", F.col("code").alias("facility_code"),
                                                             "district_id")
    claims = t.current_claims().filter(F.col("date_claimed").between(start, end))
    if district_id or region_id:
        claims = claims.join(t.small("facilities", fac.select("facility_id")), "facility_id", "left_semi")
    own = claims.groupBy("facility_id").agg(F.count(F.lit(1)).alias("claims"))
    home = t.current("insurees").select("member_id", F.col("facility_id").alias("home_id"))
    ref = (claims.filter(F.col("visit_type") == "R").select("member_id", "facility_id", "date_from", "date_to")
           .join(home, "member_id").filter(F.col("facility_id") != F.col("home_id"))
           .groupBy("home_id").agg(F.count_if(~inpatient()).alias("referred_op"),
                                   F.count_if(inpatient()).alias("referred_ip"))
           .withColumnRenamed("home_id", "facility_id"))
    return listed.join(own, "facility_id", "left").join(ref, "facility_id", "left").select(
        "facility_id", "facility_code", "district_id", F.nullif("claims", F.lit(0)).alias("claims"),
        F.nullif("referred_op", F.lit(0)).alias("referred_op"), F.nullif("referred_ip", F.lit(0)).alias("referred_ip"))


def operational_indicators(t: ClaimTables, year: int, region_id: int = 0, month: int = 0, quarter: int = 0,
                           area: AreaFilter | None = None) -> DataFrame:
    """Claims, rejected claims and paid amounts by month of visit, facility and product for a year.

    A claim's product is that of its first item line with one, else of its
    first service line. Paid sums the passed lines of valuated claims.
    Totals per facility, per month and overall come from a rollup; months and
    facilities without data get a ``NO_DATA`` row. Quarter overrides month.
    A claim counts only if, of its item lines and of its service lines, where
    it has any, one at least names no product or a current one.
    """
    if not 2010 <= year <= 2099:
        raise ReportParameterError("year must be between 2010 and 2099")
    months = list(range(3 * quarter - 2, 3 * quarter + 1)) if quarter else ([month] if month else list(range(1, 13)))
    area = area or AreaFilter(region_id=region_id or None)
    members = t.current("insurees").select("member_id")
    fac = t.current("facilities")
    if area.region_id:
        fac = fac.filter(F.col("region_id") == area.region_id)
    fac = fac.select("facility_id", F.col("code").alias("facility_code"), F.col("name").alias("facility_name"))
    claims = (t.current_claims().filter((F.year("date_from") == year) & F.month("date_from").isin(months))
              .join(members, "member_id", "left_semi").join(t.small("facilities", fac), "facility_id"))
    products = t.small("products", t.current("products").select("product_id", F.col("code").alias("product_code")))
    lines = t.current_lines(claims)
    open_product = F.col("product_id").isNull() | F.col("_open").isNotNull()
    closed = (lines.filter(F.col("kind").isin("item", "service"))
              .join(products.select("product_id", F.lit(True).alias("_open")), "product_id", "left")
              .groupBy("claim_id", "kind").agg(F.bool_or(open_product).alias("_ok")).filter("not _ok"))
    claims = claims.join(closed.select("claim_id"), "claim_id", "left_anti")
    first = (lines.filter(F.col("product_id").isNotNull() & F.col("kind").isin("item", "service"))
             .join(products.select("product_id"), "product_id", "left_semi")
             .groupBy("claim_id").agg(F.min(F.struct(F.when(F.col("kind") == "item", 0).otherwise(1).alias("k"),
                                                     "line_id", "product_id")).alias("_p"))
             .select("claim_id", F.col("_p.product_id").alias("product_id")))
    paid = (lines.filter(F.col("status") == 1).groupBy("claim_id")
            .agg(F.sum(F.coalesce("remunerated_amount", "price_valuated")).alias("_paid")))
    c = (claims.select("claim_id", "facility_id", "facility_code", "status", F.month("date_from").alias("month"))
         .join(first, "claim_id", "left").join(paid, "claim_id", "left"))
    agg = (c.rollup("month", "facility_id", "product_id")
           .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status") == 1).alias("rejected"),
                F.coalesce(F.sum(F.when(F.col("status") == 16, F.col("_paid"))), F.lit(0)).cast("decimal(18,2)")
                .alias("paid"), F.grouping_id().alias("_g")))
    # Detail rows need a product; totals count every claim.
    agg = agg.filter(~((F.col("_g") == 0) & F.col("product_id").isNull()))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "facility").when(
        F.col("_g") == 3, "month").otherwise("total")
    rows = agg.withColumn("row_kind", level).drop("_g")
    spine = fac.select("facility_id").withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    has = rows.filter(F.col("row_kind") == "detail").select("facility_id", "month").distinct()
    no_data = spine.join(has, ["facility_id", "month"], "left_anti").select(
        "month", "facility_id", F.lit(None).cast("bigint").alias("product_id"), F.lit(0).cast("bigint").alias("claims"),
        F.lit(0).cast("bigint").alias("rejected"), F.lit(0).cast("decimal(18,2)").alias("paid"),
        F.lit("NO_DATA").alias("row_kind"))
    return (rows.unionByName(no_data).join(fac.select("facility_id", "facility_code"), "facility_id", "left")
            .join(products, "product_id", "left")
            .select(F.lit(year).alias("year"), "month", "facility_id", "facility_code", "product_id", "product_code",
                    "row_kind", "claims", "rejected", "paid"))


__all__ = ["AreaFilter", "claims_overview", "overview_footer", "claim_history", "busiest_member",
           "referral_report", "operational_indicators", "target_date"]
