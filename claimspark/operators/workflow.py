"""Review workflow over batches of claims: transitions, flags, status changes, returns,
review and feedback marks, reviewer edits and run links.

Every change keeps history: the claim gets a closed copy and a new live
version with the same id (see :mod:`claimspark.operators.versions`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import BYPASSED, DEFAULT, DELIVERED, NOT_SELECTED, REJECTED, TRANSITIONS, Settings
from claimspark.functions.columns import round_money
from claimspark.operators.versions import fresh_ids, snapshot_history
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables


def _ts(now: dt.datetime) -> F.Column:
    return F.lit(now).cast("timestamp_ntz")


def transition_table(spark) -> DataFrame:
    """The allowed (from, to) status moves as a small table."""
    rows = [(a, b) for a, tos in TRANSITIONS.items() for b in tos]
    return spark.createDataFrame(rows, "from_status int, to_status int").withColumn("allowed", F.lit(True))


def check_transitions(requests: DataFrame, claims: DataFrame, rights: Sequence[int] | None = None) -> DataFrame:
    """Which requested moves (claim_id, to_status) the workflow allows from the claim's current status.

    ``rights`` lists the statuses the requester may act on; None means all.
    """
    cur = claims.filter(F.col("validity_to").isNull()).select("claim_id", F.col("status").alias("from_status"))
    edges = F.broadcast(transition_table(claims.sparkSession))
    out = requests.select("claim_id", "to_status").join(cur, "claim_id").join(edges, ["from_status", "to_status"],
                                                                             "left")
    allowed = F.coalesce("allowed", F.lit(False))
    if rights is not None:
        allowed = allowed & F.col("from_status").isin(list(rights))
    return out.select("claim_id", "from_status", "to_status", allowed.alias("allowed"))


def flag_frequent_visits(claims: DataFrame, check_ins: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Check-ins of the claim's member from ``date_from - 30`` days through the end of ``date_from``.

    Check-ins are counted once per id and per (member, day). Days are cut into
    blocks as long as a claim's window, so a claim meets the at most two
    blocks of its window by equality: a busy member never pairs every claim
    with every check-in, and no claim is sent around once a day.
    """
    days = cfg.frequent_visit_days
    block = lambda day: F.floor(F.unix_date(day) / F.lit(days + 1))
    per_day = (check_ins.dropDuplicates(["check_in_id"])
               .groupBy("member_id", F.to_date("check_in_at").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("block", block(F.col("day"))))
    first = F.date_sub("date_from", days)
    window = claims.select("claim_id", "member_id", first.alias("first"), F.col("date_from").alias("last"),
                           F.explode(F.sequence(block(first), block(F.col("date_from")))).alias("block"))
    counts = (window.join(per_day, ["member_id", "block"]).filter(F.col("day").between(F.col("first"), F.col("last")))
              .groupBy("claim_id").agg(F.sum("_n").alias("check_ins")))
    return claims.select("claim_id").join(counts, "claim_id", "left").select(
        "claim_id", F.coalesce("check_ins", F.lit(0)).cast("bigint").alias("check_ins"),
        (F.coalesce("check_ins", F.lit(0)) >= cfg.frequent_visit_count).alias("flagged"))


def flag_high_amounts(claims: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Claims whose claimed amount is strictly above the configured amount."""
    return claims.select("claim_id", F.coalesce(F.col("claimed") > F.lit(Decimal(cfg.flag_amount)), F.lit(False))
                         .alias("flagged"))


def judged_requests(requests: DataFrame, claims: DataFrame, rights: Sequence[int] | None = None) -> DataFrame:
    """Requested moves with their current status, of which at most one a claim is allowed.

    Of several moves that the workflow allows for one claim, the one to the
    lowest status wins and the others are refused. A repeated request counts
    once. Further columns of ``requests`` stay; their lowest values count.
    """
    extra = [c for c in requests.columns if c not in ("claim_id", "to_status")]
    once = requests.groupBy("claim_id", "to_status").agg(F.min(F.struct(F.lit(0).alias("_"), *extra)).alias("_r"))
    checked = check_transitions(once, claims, rights)
    first = checked.filter("allowed").groupBy("claim_id").agg(F.min("to_status").alias("_first"))
    return checked.join(first, "claim_id", "left").join(once, ["claim_id", "to_status"]).select(
        "claim_id", "from_status", "to_status", (F.col("allowed") & (F.col("to_status") == F.col("_first"))).alias("allowed"),
        *[F.col(f"_r.{c}").alias(c) for c in extra])


def change_status(requests: DataFrame, t: ClaimTables, now: dt.datetime, cfg: Settings = DEFAULT,
                  rights: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """Move claims under the transition table; a permitted move from 19 or 20 to 4 ends in 22
    (flagged) when the member checked in often or the claimed amount is high.

    Refused requests keep the old status; see :func:`judged_requests` for
    several requests of one claim. Returns the history copies and new
    versions of changed claims and one result row per request.
    """
    claims = t.current_claims()
    checked = judged_requests(requests.select("claim_id", "to_status"), t.claims, rights)
    subject = claims.join(checked.filter("allowed").select("claim_id"), "claim_id", "left_semi")
    visits = flag_frequent_visits(subject, t.check_ins, cfg).select("claim_id", F.col("flagged").alias("_fv"))
    high = flag_high_amounts(subject, cfg).select("claim_id", F.col("flagged").alias("_hi"))
    out = checked.join(visits, "claim_id", "left").join(high, "claim_id", "left")
    divert = (F.col("allowed") & F.col("from_status").isin(19, 20) & (F.col("to_status") == 4)
              & (F.coalesce("_fv", F.lit(False)) | F.coalesce("_hi", F.lit(False))))
    final = F.when(divert, F.lit(22)).when(F.col("allowed"), F.col("to_status")).otherwise(F.col("from_status"))
    res = out.select("claim_id", "from_status", final.cast("int").alias("to_status"), "allowed")
    moved = res.filter("allowed").select("claim_id", F.col("to_status").alias("status"))
    copies, _ = snapshot_history(t.claims, t.claim_lines, moved, now)
    return {"claims": copies.unionByName(new_claim_versions(t.claims, moved, now)), "result": res}


class Diversion(NamedTuple):
    """A caller's rule for a move: claims that meet ``condition`` end in ``ends_in`` instead."""

    from_status: int
    to_status: int
    condition: F.Column
    ends_in: int


def reject_claims(requests: DataFrame, t: ClaimTables, now: dt.datetime, diversions: Sequence[Diversion] = (),
                  rights: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """Reject claims with a code and a note, keeping history.

    ``requests`` has claim_id, code and note. One without a code is refused
    (error ``code``), as is a move that the workflow doesn't list (error
    ``transition``). ``diversions`` are read in order, their conditions on the
    columns of claims, and the first that fits a claim's move decides where it
    ends. Only claims that end rejected get the code and the note. Of several
    requests for one claim, the one with the lowest code counts. One result
    row per named current claim.
    """
    named = requests.groupBy("claim_id").agg(F.min_by(F.struct("code", "note"), F.struct(F.col("code").isNull(), "code", "note")).alias("_r"))
    moves = check_transitions(named.withColumn("to_status", F.lit(REJECTED)), t.claims, rights)
    asked = moves.join(named, "claim_id").join(t.current_claims().drop("status", "to_status", "from_status"), "claim_id")
    ends_in = F.lit(None).cast("int")
    for rule in reversed(diversions):
        fits = (F.col("from_status") == rule.from_status) & (F.col("to_status") == rule.to_status) & rule.condition
        ends_in = F.when(fits, rule.ends_in).otherwise(ends_in)
    error = F.when(F.col("_r.code").isNull(), "code").when(~F.col("allowed"), "transition")
    res = asked.withColumns({"error": error, "_ends": F.coalesce(ends_in, F.lit(REJECTED))}).withColumn(
        "new_status", F.when(F.col("error").isNull(), F.col("_ends")).otherwise(F.col("from_status")))
    rejected = F.col("error").isNull() & (F.col("new_status") == REJECTED)
    res = res.select("claim_id", "new_status",
                     F.when(rejected, F.col("_r.code")).otherwise(F.col("rejection_reason")).cast("int").alias("rejection_reason"),
                     F.when(rejected, F.col("_r.note")).otherwise(F.col("rejection_note")).alias("rejection_note"), "error")
    # Three outputs need the decisions: they are made once, not again in the tasks that sort whole claims.
    res = materialize(res, "rejections")
    moved = res.filter("error is null").select("claim_id", F.col("new_status").alias("status"), "rejection_reason", "rejection_note")
    copies, _ = snapshot_history(t.claims, t.claim_lines, moved, now)
    return {"claims": copies.unionByName(new_claim_versions(t.claims, moved, now)), "result": res}


def new_claim_versions(claims: DataFrame, updates: DataFrame, now: dt.datetime) -> DataFrame:
    """New live versions of claims with the columns of ``updates`` replaced."""
    cols = [c for c in updates.columns if c != "claim_id"]
    types = dict(claims.dtypes)
    base = claims.filter(F.col("validity_to").isNull()).drop(*cols).join(updates, "claim_id")
    return base.select(*[F.col(c).cast(types[c]).alias(c) if c in cols else F.col(c) for c in claims.columns]) \
        .withColumn("validity_from", _ts(now))


def return_claims(requests: DataFrame, t: ClaimTables, now: dt.datetime) -> dict[str, DataFrame]:
    """Return claims to the facility (17) or resubmit them (20), recording a return row.

    ``requests`` has claim_id, to_status and reason (0 on resubmission).
    Refused moves change nothing and add no return row; see
    :func:`judged_requests` for several requests of one claim.
    """
    checked = judged_requests(requests.select("claim_id", "to_status", "reason"), t.claims)
    res = checked.select(
        "claim_id", F.when(F.col("allowed"), F.col("to_status")).otherwise(F.col("from_status")).alias("new_status"),
        F.col("to_status").alias("return_type"), F.col("reason").cast("int").alias("reason"),
        F.when(F.col("allowed"), _ts(now)).alias("returned_at"), "allowed")
    moved = res.filter("allowed").select("claim_id", F.col("new_status").alias("status"))
    copies, _ = snapshot_history(t.claims, t.claim_lines, moved, now)
    returns = res.filter("allowed").select(
        F.xxhash64("claim_id", "returned_at").alias("return_id"), "claim_id", "returned_at", "return_type",
        F.col("reason").alias("predefined_reason"), F.lit(None).cast("string").alias("reason"))
    return {"claims": copies.unionByName(new_claim_versions(t.claims, moved, now)), "returns": returns,
            "result": res}


def mark_claims(t: ClaimTables, marks: DataFrame, now: dt.datetime, prompts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Set review or feedback statuses (select, skip, bypass, deliver), keeping history.

    ``marks`` has claim_id and any of review_status and feedback_status;
    NULL keeps the stored value. With the table of feedback ``prompts``, the
    open ones of claims whose feedback is now skipped, bypassed or delivered
    are closed.
    """
    cur = t.current_claims().select("claim_id", F.col("review_status").alias("_rs"),
                                    F.col("feedback_status").alias("_fs"))
    m = marks.join(cur, "claim_id")
    rs = F.coalesce(F.col("review_status"), F.col("_rs")) if "review_status" in marks.columns else F.col("_rs")
    fs = F.coalesce(F.col("feedback_status"), F.col("_fs")) if "feedback_status" in marks.columns else F.col("_fs")
    res = m.select("claim_id", rs.cast("int").alias("review_status"), fs.cast("int").alias("feedback_status"))
    copies, _ = snapshot_history(t.claims, t.claim_lines, res, now)
    changes = {"claims": copies.unionByName(new_claim_versions(t.claims, res, now)), "result": res}
    settled = res.filter(F.col("feedback_status").isin(NOT_SELECTED, DELIVERED, BYPASSED))
    return changes if prompts is None else changes | {"prompts": closed_prompts(prompts, settled, now)}


def review_selection(claims: DataFrame, amount: str = "10000.00") -> DataFrame:
    """The usual marking rule: checked claims awaiting review are selected when claimed is above
    ``amount`` and otherwise not selected; valuated claims selected for feedback are bypassed.
    """
    review = (claims.filter((F.col("status") == 4) & (F.col("review_status") == 1))
              .select("claim_id", F.when(F.coalesce(F.col("claimed") > F.lit(Decimal(amount)), F.lit(False)), 4)
                      .otherwise(2).alias("review_status"), F.lit(None).cast("int").alias("feedback_status")))
    feedback = (claims.filter((F.col("status") == 16) & (F.col("feedback_status") == 4))
                .select("claim_id", F.lit(None).cast("int").alias("review_status"),
                        F.lit(16).alias("feedback_status")))
    return review.unionByName(feedback)


SURVEY_FIELDS = ("officer_id", "assessment", "care_rendered", "payment_asked", "drug_prescribed", "drug_received")


def delivered_surveys(answers: DataFrame, feedback: DataFrame, now: dt.datetime) -> DataFrame:
    """The changed rows of ``feedback``: one new survey per answered claim, and its earlier ones closed.

    ``answers`` has claim_id and survey fields; a claim named twice keeps its
    lowest-ranked answer only.
    """
    fields = [c for c in SURVEY_FIELDS if c in answers.columns]
    one = answers.groupBy("claim_id").agg(F.min(F.struct(*fields)).alias("_a")).select("claim_id", "_a.*")
    closed = (feedback.filter(F.col("validity_to").isNull()).join(one.select("claim_id"), "claim_id", "left_semi")
              .withColumn("validity_to", _ts(now)).select(*feedback.columns))
    new = fresh_ids(one, feedback, "feedback_id")
    new = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(tp).alias(c) for c, tp in feedback.dtypes])
    return closed.unionByName(new.withColumns({"feedback_date": _ts(now), "validity_from": _ts(now)}))


def deliver_feedback(answers: DataFrame, t: ClaimTables, feedback: DataFrame, now: dt.datetime,
                     prompts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Upsert one survey per current claim, moving any earlier one to history, and mark feedback delivered.

    ``answers`` are those of :func:`delivered_surveys`. With the table of
    ``prompts``, the open ones of answered claims are closed.
    """
    answers = answers.join(t.current_claims().select("claim_id"), "claim_id", "left_semi")
    rows = delivered_surveys(answers, feedback, now)
    upd = answers.select("claim_id").distinct().select("claim_id", F.lit(8).alias("feedback_status"), F.lit(True).alias("feedback_available"))
    copies, _ = snapshot_history(t.claims, t.claim_lines, upd, now)
    surveys = rows.filter(F.col("validity_to").isNull()).groupBy("claim_id").agg(F.count(F.lit(1)).cast("int").alias("surveys"))
    changes = {"claims": copies.unionByName(new_claim_versions(t.claims, upd, now)), "feedback": rows,
               "result": upd.join(surveys, "claim_id")}
    return changes if prompts is None else changes | {"prompts": closed_prompts(prompts, upd, now)}


def closed_prompts(prompts: DataFrame, claims: DataFrame, now: dt.datetime) -> DataFrame:
    """The open feedback prompts of ``claims``, closed at ``now``."""
    return (prompts.filter(F.col("validity_to").isNull()).join(claims.select("claim_id"), "claim_id", "left_semi")
            .withColumn("validity_to", _ts(now)).select(*prompts.columns))


def edited_lines(t: ClaimTables, claims: DataFrame, edits: DataFrame, part_edits: DataFrame | None,
                 now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The current lines of ``claims`` with reviewers' edits applied, and of these the lines that were edited.

    ``edits`` has claim_id, line_id and any of price_approved, qty_approved,
    status, rejection_reason and justification. ``part_edits`` has line_id,
    component_id and any of qty_provided, qty_displayed and price_asked of a
    package's components. NULL keeps the stored value. Of several edits of one
    line or component, the lowest counts; edits of unknown ones change nothing.
    """
    cols = [c for c in ("price_approved", "qty_approved", "status", "rejection_reason", "justification") if c in edits.columns]
    types = dict(t.claim_lines.dtypes)
    lines = t.current_lines(claims)
    e = edits.groupBy("claim_id", "line_id").agg(F.min(F.struct(*cols)).alias("_e"))
    lines = lines.join(e, ["claim_id", "line_id"], "left")
    edited = F.col("_e").isNotNull()
    new = {c: F.coalesce(F.col(f"_e.{c}"), F.col(c)).cast(types[c]) for c in cols}
    if part_edits is not None:
        parts = [c for c in ("qty_provided", "qty_displayed", "price_asked") if c in part_edits.columns]
        one = part_edits.groupBy("line_id", "component_id").agg(F.min(F.struct(*parts)).alias("_p"))
        per_line = one.groupBy("line_id").agg(F.map_from_entries(F.collect_list(F.struct("component_id", "_p"))).alias("_parts"))
        lines = lines.join(per_line, "line_id", "left")

        def edited_part(part):
            to = F.col("_parts")[part["component_id"]]
            for c in parts:
                part = part.withField(c, F.coalesce(to[c], part[c]))
            return part

        known = F.exists("components", lambda c: F.map_contains_key("_parts", c["component_id"]))
        touched = F.coalesce(F.col("_parts").isNotNull() & known, F.lit(False))
        new["components"] = F.when(touched, F.transform("components", edited_part)).otherwise(F.col("components")).cast(
            types["components"])
        edited = edited | touched
    after = lines.withColumn("_edited", edited).withColumns(new).withColumn(
        "validity_from", F.when(F.col("_edited"), _ts(now)).otherwise(F.col("validity_from")))
    return after.select(*t.claim_lines.columns), after.filter("_edited").select(*t.claim_lines.columns)


def apply_reviews(edits: DataFrame, t: ClaimTables, now: dt.datetime) -> dict[str, DataFrame]:
    """Apply reviewers' line edits and recompute approved; a claim left with no passed line is rejected.

    ``edits`` are those of :func:`edited_lines`.
    """
    edited_claims = edits.select("claim_id").distinct()
    after, changed = edited_lines(t, edited_claims, edits, None, now)
    passed = after.filter((F.col("status") == 1) & (F.coalesce("rejection_reason", F.lit(0)) == 0))
    totals = passed.groupBy("claim_id").agg(
        F.sum(F.col("price_approved") * F.col("qty_approved")).alias("_a"), F.count(F.lit(1)).alias("_n"))
    res = edited_claims.join(totals, "claim_id", "left").select(
        "claim_id", F.when(F.col("_n").isNull(), 1).otherwise(4).alias("status"),
        F.when(F.col("_n").isNull(), 1).otherwise(0).alias("rejection_reason"),
        F.when(F.col("_n").isNotNull(), round_money(F.coalesce("_a", F.lit(0)))).alias("approved"))
    copies, line_copies = snapshot_history(t.claims, t.claim_lines, edited_claims, now)
    return {"claims": copies.unionByName(new_claim_versions(t.claims, res, now)),
            "claim_lines": line_copies.unionByName(changed), "result": res}


def audit_links(claims: DataFrame) -> DataFrame:
    """One (run, claim) row for each claim a processing run touched, history copies mapped to the live claim."""
    return (claims.filter(F.col("batch_run_id").isNotNull())
            .select(F.col("batch_run_id").alias("run_id"), F.coalesce("legacy_id", "claim_id").alias("claim_id"))
            .distinct())


def feedback_prompts(t: ClaimTables, selected: DataFrame, officers: DataFrame, officer_villages: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Ask an officer serving the patient's (or the family's) village to collect feedback.

    Picks the current officer with a phone and the lowest id; claims with no
    such officer get an error row and stay unselected.
    """
    members = t.current("insurees").select("member_id", "village_id", "family_location_id")
    c = selected.select("claim_id", "member_id").join(members, "member_id", "left")
    villages = c.select("claim_id", F.explode(F.array_compact(F.array("village_id", "family_location_id")))
                        .alias("location_id"))
    # The lowest officer per village first, so a claim meets one row per village, not every officer there.
    per_village = (officers.filter(F.col("validity_to").isNull() & (F.trim("phone") != ""))
                   .join(officer_villages, "officer_id").groupBy("location_id")
                   .agg(F.min(F.struct("officer_id", "phone")).alias("_v")))
    best = (villages.join(per_village, "location_id").groupBy("claim_id")
            .agg(F.min("_v").alias("_o")))
    return c.select("claim_id").join(best, "claim_id", "left").select(
        "claim_id", F.col("_o.officer_id").alias("officer_id"), F.col("_o.phone").alias("phone"),
        F.lit(now.date()).alias("prompt_date"),
        F.when(F.col("_o").isNull(), F.lit("no officer")).alias("error"))
