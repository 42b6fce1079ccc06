"""Payment of relative-price claims from a fixed budget per batch run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import PROCESSED, VALUATED
from claimspark.functions.columns import nz, round_money
from claimspark.operators.amounts import live_lines, with_line_amounts
from claimspark.operators.versions import snapshot_history
from claimspark.plans.adjudication import new_line_versions, new_versions
from claimspark.sources.tables import ClaimTables

SHARE_DIGITS = 6  # decimals of a run's share, cut off so that the budget always suffices but for rounding


def run_shares(due: DataFrame, budget: Decimal) -> DataFrame:
    """The share of ``due(run_id, due)`` that ``budget`` covers, per run: 1 when it covers all."""
    parts = 10 ** SHARE_DIGITS
    runs = due.groupBy("run_id").agg(F.sum(nz("due")).cast("decimal(28,2)").alias("run_due"))
    # Whole cents, as a decimal quotient would be rounded.
    cut = F.expr(f"cast({int(budget * 100)} as decimal(25,0)) * {parts} div cast(run_due * 100 as decimal(30,0))")
    share = F.when(F.col("run_due") <= F.lit(budget), F.lit(Decimal(1))).otherwise(cut.cast("decimal(7,0)") / parts)
    return runs.select("run_id", "run_due", share.cast(f"decimal({SHARE_DIGITS + 1},{SHARE_DIGITS})").alias("ratio"))


def pay_batch_runs(t: ClaimTables, budget: Decimal, now: dt.datetime, payments: DataFrame | None = None) -> dict[str, DataFrame]:
    """Pay the processed claims of every batch run from ``budget``, all at the same share, and mark them valuated.

    A line is due its approved amount unless a rule or reviewer rejected it.
    ``payments`` are the records of earlier payments (run_id): their runs are
    paid already and left out, whatever state the claim tables are in.
    Returns the changed rows, the new records and a result row per claim.
    """
    claims = t.current_claims((PROCESSED,)).filter(F.col("batch_run_id").isNotNull()).withColumn("run_id", F.col("batch_run_id"))
    if payments is not None:
        claims = claims.join(payments.select("run_id"), "run_id", "left_anti")
    lines = with_line_amounts(live_lines(t, claims)).select("claim_id", "line_id", F.col("approved").alias("due"))
    due = lines.groupBy("claim_id").agg(F.sum("due").alias("due"))
    owed = claims.select("claim_id", "run_id").join(due, "claim_id", "left")
    shares = run_shares(owed, budget)
    ratios = owed.select("claim_id", "run_id").join(shares.select("run_id", "ratio"), "run_id")
    paid = lines.join(ratios, "claim_id").withColumn("remunerated_amount", round_money(F.col("ratio") * F.col("due")))
    totals = paid.groupBy("claim_id").agg(F.sum("due").alias("due"), F.sum("remunerated_amount").alias("remunerated"))
    res = ratios.join(totals, "claim_id", "left").select(
        "claim_id", "run_id", "ratio", round_money(nz("due")).alias("due"), round_money(nz("remunerated")).alias("remunerated"),
        F.lit(VALUATED).alias("status"))
    claim_copies, line_copies = snapshot_history(t.claims, t.claim_lines, claims, now)
    return {
        "claims": claim_copies.unionByName(new_versions(t.claims, res.select("claim_id", "remunerated", "status"), now)),
        "claim_lines": line_copies.unionByName(new_line_versions(
            t.current_lines(claims).select(*t.claim_lines.columns), paid.select("claim_id", "line_id", "remunerated_amount"), now)),
        "payments": shares.select("run_id", F.lit(now).cast("timestamp_ntz").alias("paid_at"),
                                  F.lit(budget).cast("decimal(18,2)").alias("budget"), "run_due", "ratio"),
        "result": res,
    }
