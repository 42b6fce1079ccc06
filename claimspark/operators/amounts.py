"""Line amounts, claim totals and summaries.

Two NULL conventions meet here. Stored amounts use SQL coalesce, where a
stored 0 is kept (:func:`line_amounts`); entry-time amounts skip zeros as
well (:func:`claimspark.operators.intake.entry_amounts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.columns import round_money
from claimspark.sources.tables import ClaimTables

def _zero():
    return F.lit(0).cast("decimal(18,2)")


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add ``approved``, ``adjusted`` and ``valuated`` line amounts, rounded to cents."""
    approved = (F.coalesce("price_approved", "price_adjusted", "price_asked", _zero())
                * F.coalesce("qty_approved", "qty_provided", _zero()))
    adjusted = F.col("qty_provided") * F.coalesce("price_adjusted", "price_asked", _zero())
    return lines.withColumns({
        "approved": round_money(approved),
        "adjusted": round_money(adjusted),
        "valuated": round_money(F.coalesce("price_valuated", _zero())),
    })


def line_amounts(t: ClaimTables) -> DataFrame:
    """Approved, adjusted and valuated amount of every current line."""
    return with_line_amounts(t.current_lines()).select("line_id", "claim_id", "approved", "adjusted", "valuated")


def claimed_totals(t: ClaimTables) -> DataFrame:
    """Claimed amount of each current claim recomputed from its live lines (legacy_id NULL)."""
    lines = (
        t.claim_lines.filter(F.col("legacy_id").isNull())
        .dropDuplicates(["claim_id", "line_id"])
        .groupBy("claim_id").agg(F.sum(F.col("price_asked") * F.col("qty_provided")).alias("claimed"))
    )
    return (
        t.current_claims().select("claim_id").join(lines, "claim_id", "left")
        .select("claim_id", round_money(F.coalesce("claimed", _zero())).alias("claimed"))
    )


def approved_totals(t: ClaimTables) -> DataFrame:
    """Adjusted and approved totals per current claim, by kind and overall.

    Each line is summed once; a rejected line, or any line of a rejected
    claim, adds nothing to approved.
    """
    claims = t.current_claims().select("claim_id", F.col("status").alias("claim_status"))
    lines = with_line_amounts(t.current_lines()).select("claim_id", "kind", "status", "approved", "adjusted")
    counted = F.col("approved") * F.when((F.col("status") == 2) | (F.col("claim_status") == 1), 0).otherwise(1)

    def by_kind(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, counted)), _zero())

    out = (
        claims.join(lines, "claim_id", "left")
        .groupBy("claim_id")
        .agg(
            F.coalesce(F.sum("adjusted"), _zero()).alias("adjusted"),
            by_kind("item").alias("approved_item"),
            by_kind("service").alias("approved_service"),
            by_kind("lab").alias("approved_lab"),
            F.coalesce(F.sum(counted), _zero()).alias("approved_total"),
        )
    )
    return out.select("claim_id", *[round_money(c).alias(c) for c in
                                    ["adjusted", "approved_item", "approved_service", "approved_lab",
                                     "approved_total"]])


def live_lines(t: ClaimTables, claims: DataFrame | None = None) -> DataFrame:
    """Current lines (of ``claims``, when given) not rejected by a rule or reviewer (reason 0 or NULL)."""
    return t.current_lines(claims).filter(F.coalesce("rejection_reason", F.lit(0)) == 0)


def remunerate_by_ratio(t: ClaimTables, selection: DataFrame, ratio: float) -> DataFrame:
    """Remunerated amount = ratio x approved amount for the live lines of the selected claims."""
    lines = with_line_amounts(live_lines(t, selection))
    return lines.select("line_id", round_money(F.col("approved") * F.lit(ratio).cast("decimal(10,6)"))
                        .alias("remunerated_amount"))


def roll_up_totals(t: ClaimTables, selection: DataFrame, field: str = "approved",
                   ratio: float = 1.0, extra: DataFrame | None = None) -> DataFrame:
    """Roll live line amounts up to the selected claim headers.

    ``field`` is ``approved`` (times ``ratio``), ``valuated`` or
    ``remunerated``; the last two add a per-claim ``extra`` (columns
    claim_id, extra) and move the claim to status 16.
    """
    lines = with_line_amounts(live_lines(t, selection))
    source = {"approved": F.col("approved"), "valuated": F.coalesce("price_valuated", _zero()),
              "remunerated": F.coalesce("remunerated_amount", _zero())}[field]
    sums = lines.groupBy("claim_id").agg(F.sum(source).alias("_sum"))
    sel = selection.select("claim_id", "status").join(sums, "claim_id", "left")
    total = F.coalesce("_sum", _zero())
    if field == "approved":
        return sel.select("claim_id", round_money(total * F.lit(ratio).cast("decimal(10,6)")).alias(field),
                          "status")
    if extra is not None:
        sel = sel.join(extra.select("claim_id", "extra"), "claim_id", "left")
        total = total + F.coalesce("extra", _zero())
    return sel.select("claim_id", round_money(total).alias(field), F.lit(16).alias("status"))


def status_counts(claims: DataFrame, statuses: list[int]) -> DataFrame:
    """Claims per requested status; statuses are de-duplicated and zero-filled."""
    spark = claims.sparkSession
    wanted = spark.createDataFrame([(int(s),) for s in sorted(set(statuses))], "status int")
    counts = claims.filter(F.col("status").isin(sorted(set(statuses)))).groupBy("status").count()
    return wanted.join(counts, "status", "left").select(
        "status", F.coalesce("count", F.lit(0)).cast("bigint").alias("claims"))


def facility_approved_summary(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count and approved total of status-16 claims per requested facility (zeros when none)."""
    per = (
        claims.filter(F.col("status") == 16).groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum(F.coalesce("approved", _zero())).alias("approved"))
    )
    return facilities.select("facility_id").distinct().join(per, "facility_id", "left").select(
        "facility_id", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("approved", _zero()).cast("decimal(18,2)").alias("approved"))


def batch_stats(t: ClaimTables) -> DataFrame:
    """Per processing run: claims by outcome and passed or rejected lines by kind."""
    claims = t.current_claims().filter(F.col("batch_run_id").isNotNull()).select(
        "claim_id", F.col("batch_run_id").alias("run_id"), "status")
    per_claim = (
        t.current_lines().groupBy("claim_id").agg(*[
            F.count_if((F.col("kind") == k) & (F.col("status") == s)).alias(f"{k}s_{n}")
            for n, s in (("passed", 1), ("rejected", 2)) for k in ("item", "service", "lab")
        ])
    )
    line_cols = [f"{k}s_{n}" for n in ("passed", "rejected") for k in ("item", "service", "lab")]
    return (
        claims.join(per_claim, "claim_id", "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("status") == 4).alias("checked"),
            F.count_if(F.col("status") == 8).alias("processed"),
            F.count_if(F.col("status") == 16).alias("valuated"),
            F.count_if(F.col("status") == 1).alias("rejected"),
            F.count_if(F.col("status") == 22).alias("flagged"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in line_cols],
        )
    )


def attachment_counts(t: ClaimTables) -> DataFrame:
    """Per current claim: all attachment rows, and the current ones."""
    per = t.claim_attachments.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_if(F.col("validity_to").isNull()).alias("current"))
    return t.current_claims().select("claim_id").join(per, "claim_id", "left").select(
        "claim_id", F.coalesce("all_rows", F.lit(0)).alias("all_rows"),
        F.coalesce("current", F.lit(0)).alias("current"))


def policy_prior_use(ledger: DataFrame) -> DataFrame:
    """Deducted and remunerated amounts already posted, per policy and member (current rows)."""
    cols = ["ded_g", "ded_ip", "ded_op", "rem_g", "rem_ip", "rem_op"]
    return (
        ledger.filter(F.col("validity_to").isNull())
        .groupBy("policy_id", "member_id")
        .agg(F.countDistinct("claim_id").alias("claims"),
             *[F.sum(F.coalesce(c, _zero())).cast("decimal(18,2)").alias(c) for c in cols])
    )
