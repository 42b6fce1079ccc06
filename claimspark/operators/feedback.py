"""Patient feedback: officers are asked to visit patients, and their requests are closed once settled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import BYPASSED, DELIVERED, IDLE, NOT_SELECTED, SELECTED
from claimspark.operators.versions import fresh_ids, snapshot_history
from claimspark.operators.workflow import closed_prompts, delivered_surveys, new_claim_versions
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables


def asked_officers(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """The officer to ask for each claim (claim_id, officer_id, phone); claims without one are left out.

    Of the current officers with a phone who serve the village of the claim's
    member or of the member's family, the one with the lowest id. The member's
    own row may be closed.
    """
    members = t.insurees.select("member_id", "village_id", "family_location_id")
    villages = claims.select("claim_id", "member_id").join(members, "member_id").select(
        "claim_id", F.explode(F.array_distinct(F.array_compact(F.array("village_id", "family_location_id")))).alias("location_id"))
    # The lowest officer per village first, so a claim meets one row per village, not every officer there.
    lowest = (t.current("officers").filter(F.col("phone") != "").join(t.officer_villages, "officer_id")
              .groupBy("location_id").agg(F.min(F.struct("officer_id", "phone")).alias("_o")))
    return villages.join(lowest, "location_id").groupBy("claim_id").agg(F.min("_o").alias("_o")).select("claim_id", "_o.*")


def feedback_round(t: ClaimTables, selected: DataFrame, outcomes: DataFrame, answers: DataFrame, prompts: DataFrame,
                   feedback: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Select claims for feedback, ask an officer for each, and settle those with an outcome.

    ``outcomes`` (claim_id, feedback_status) says which were skipped (2),
    delivered (8) or bypassed (16) since; others keep waiting (4). ``answers``
    are the surveys, as in :func:`claimspark.operators.workflow.deliver_feedback`;
    those of claims that weren't delivered are left out. A claim without an
    officer stays unselected with error ``officer``. ``prompts`` and
    ``feedback`` are the tables so far: open prompts of selected claims are
    replaced. Returns changed rows and a result row per selected current claim.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    claims = t.current_claims().join(selected.select("claim_id").distinct(), "claim_id", "left_semi")
    settled = outcomes.filter(F.col("feedback_status").isin(NOT_SELECTED, DELIVERED, BYPASSED)).groupBy("claim_id").agg(
        F.max("feedback_status").alias("_outcome"))
    asked = materialize(claims.select("claim_id").join(asked_officers(t, claims), "claim_id", "left").join(settled, "claim_id", "left"), "feedback_round")
    found = asked.filter("officer_id is not null")
    opened = fresh_ids(found.select("claim_id", "officer_id", "phone", F.col("_outcome").isNotNull().alias("done")), prompts, "prompt_id").withColumns({
        "prompt_date": F.lit(now.date()), "validity_from": ts, "validity_to": F.when(F.col("done"), ts), "legacy_id": F.lit(None).cast("bigint")})
    status = F.coalesce("_outcome", F.lit(SELECTED))
    moved = found.select("claim_id", status.alias("feedback_status"), (status == DELIVERED).alias("feedback_available"))
    surveys = delivered_surveys(answers.join(moved.filter("feedback_available"), "claim_id", "left_semi"), feedback, now)
    copies, _ = snapshot_history(t.claims, t.claim_lines, moved, now)
    has = F.col("officer_id").isNotNull()
    return {
        "claims": copies.unionByName(new_claim_versions(t.claims, moved, now)),
        "prompts": closed_prompts(prompts, found, now).unionByName(opened.select(*prompts.columns)),
        "feedback": surveys,
        "result": asked.select("claim_id", F.when(has, status).otherwise(IDLE).alias("feedback_status"), "officer_id", "phone",
                               F.when(has, F.col("_outcome").isNull()).alias("prompt_open"), F.when(~has, "officer").alias("error")),
    }
