"""Reports for supervisors: double billing, readmissions, waiting claims and outbreaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.config import REJECTED
from claimspark.functions.columns import nz, round_money
from claimspark.operators.amounts import live_lines, with_line_amounts
from claimspark.sources.tables import ClaimTables


def _accepted(t: ClaimTables) -> DataFrame:
    return t.current_claims().filter(F.col("status") != REJECTED)


def double_billing(t: ClaimTables) -> DataFrame:
    """Entries that two claims of one patient bill for a shared day, with the smaller of both amounts.

    Claims meet by patient and day, then by entry, so no claim is compared
    with those of other patients or days.
    """
    last = F.greatest("date_from", F.coalesce("date_to", "date_from"))
    days = _accepted(t).select("member_id", "claim_id", "facility_id", F.explode(F.sequence("date_from", last)).alias("day"))
    other = days.select("member_id", "day", F.col("claim_id").alias("other_claim_id"), F.col("facility_id").alias("_other"))
    pairs = (days.join(other, ["member_id", "day"]).filter("claim_id < other_claim_id")
             .groupBy("claim_id", "other_claim_id", "member_id").agg(
                 F.min("day").alias("first_day"), F.bool_and(F.col("facility_id").eqNullSafe(F.col("_other"))).alias("same_facility")))
    billed = with_line_amounts(live_lines(t)).groupBy("claim_id", "catalog_id").agg(F.sum("approved").alias("amount"))
    twice = billed.select(F.col("claim_id").alias("other_claim_id"), "catalog_id", F.col("amount").alias("_amount"))
    return pairs.join(billed, "claim_id").join(twice, ["other_claim_id", "catalog_id"]).select(
        "claim_id", "other_claim_id", "catalog_id", "member_id", "first_day", "same_facility",
        round_money(F.least("amount", "_amount")).alias("at_risk"))


def readmissions(t: ClaimTables, within: int = 30) -> DataFrame:
    """Episodes of inpatient care per facility and year, and how many were followed by another one within some days.

    Stays of a patient that overlap or adjoin are one episode, which belongs
    to the facility of its last stay.
    """
    stays = _accepted(t).filter(F.col("date_to") > F.col("date_from")).select("member_id", "claim_id", "facility_id", "date_from", "date_to")
    in_order = Window.partitionBy("member_id").orderBy("date_from", "date_to", "claim_id")
    before = F.max("date_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.date_add(before, 1) >= F.col("date_from"), 0).otherwise(1)
    episodes = (stays.withColumn("_new", new).withColumn("episode", F.sum("_new").over(in_order)).groupBy("member_id", "episode")
                .agg(F.min("date_from").alias("start"), F.max(F.struct("date_to", "claim_id", "facility_id")).alias("last")))
    following = F.lead("start").over(Window.partitionBy("member_id").orderBy("episode"))
    back = F.coalesce(following <= F.date_add("last.date_to", within), F.lit(False))
    out = episodes.withColumn("back", back).groupBy(F.col("last.facility_id").alias("facility_id"), F.year("last.date_to").alias("year")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if("back").alias("readmitted"))
    return out.withColumn("pct", round_money(F.col("readmitted").cast("decimal(20,0)") * 100 / F.col("episodes")))


def processing_backlog(t: ClaimTables, first: dt.date, last: dt.date) -> DataFrame:
    """Claims of each facility that waited at the end of each month, by stage, with their amounts and ages.

    ``first`` and ``last`` are days in the first and last month. A claim waits
    from the day after it was claimed until it is processed. Claims that move
    alike are counted together before they are spread over months.
    """
    month_after = lambda c: F.add_months(F.trunc(c, "month"), 1)
    groups = _accepted(t).groupBy(
        "facility_id", "date_claimed", month_after("submit_stamp").alias("submitted"), F.to_date(F.trunc("process_stamp", "month")).alias("until")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(nz("claimed")).alias("amount"))
    begin = F.greatest(month_after("date_claimed"), month_after(F.lit(first)))
    end = F.least(F.coalesce("until", month_after(F.lit(last))), month_after(F.lit(last)))
    waiting = groups.filter(begin <= end).withColumn("at", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))))
    age = F.datediff("at", "date_claimed")
    return waiting.withColumns({
        "month": F.add_months("at", -1), "stage": F.when(F.col("submitted") <= F.col("at"), "process").otherwise("submit"), "age": age,
    }).groupBy("month", "facility_id", "stage").agg(
        F.sum("n").alias("claims"), round_money(F.sum("amount")).alias("claimed"), F.percentile("age", F.lit(0.5), F.col("n")).alias("median_days"),
        F.max("age").alias("oldest_days"))


def disease_alerts(t: ClaimTables, first: dt.date, weeks: int = 8, least: int = 3) -> DataFrame:
    """Weeks in which a district saw far more patients with a diagnosis than in the weeks before.

    An alert has at least ``least`` patients and more than the mean of the
    ``weeks`` before plus twice their standard deviation; weeks without
    patients count as 0. Both sides are compared as whole numbers.
    """
    districts = t.small("facilities", t.current("facilities").select("facility_id", "district_id"))
    cases = (t.current_claims().select("facility_id", "icd_id", "member_id", F.to_date(F.date_trunc("week", "date_from")).alias("week_start"))
             .join(districts, "facility_id").groupBy("district_id", "icd_id", "week_start").agg(F.count_distinct("member_id").alias("cases")))
    before = Window.partitionBy("district_id", "icd_id").orderBy("_week").rangeBetween(-weeks, -1)
    seen = cases.withColumn("_week", F.floor(F.unix_date("week_start") / 7)).withColumns({
        "_sum": nz(F.sum("cases").over(before)), "_squares": nz(F.sum(F.col("cases") * F.col("cases")).over(before))})
    above = F.col("cases") * weeks - F.col("_sum")
    far = (above > 0) & (above * above > (F.col("_squares") * weeks - F.col("_sum") * F.col("_sum")) * 4)
    return seen.filter((F.col("cases") >= least) & far & (F.col("week_start") >= F.lit(first))).select(
        "district_id", "icd_id", "week_start", "cases", (F.col("_sum") / weeks).alias("mean_before"))
