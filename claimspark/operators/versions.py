"""Versioned tables (slowly changing dimension, type 2).

The live row of an entity keeps its id with ``validity_to`` NULL; an old copy
gets a new id, a ``validity_to`` and ``legacy_id`` = the live id. A live row
whose ``validity_to`` is set was deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.ranking import global_position


def valid_rows(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Rows valid at moment ``at``; with no moment, the current rows."""
    if at is None:
        return df.filter(F.col("validity_to").isNull())
    a = F.lit(at).cast("timestamp_ntz")
    return df.filter((F.col("validity_from") <= a) & (F.col("validity_to").isNull() | (F.col("validity_to") >= a)))


def as_of_join(facts: DataFrame, fact_key: str, fact_date: str | F.Column, versions: DataFrame,
               version_id: str, keep: list[str], fact_id: str | None = None) -> DataFrame:
    """Attach to each fact the version of an entity valid on a date.

    Candidates are versions whose id or ``legacy_id`` equals ``fact_key``.
    A closed version with ``validity_from <= d <= validity_to`` is preferred,
    else the open version with ``validity_from <= d``; the lowest version id
    breaks ties. Dates are compared on their date part. The equality on the
    entity key keeps this an equi-join; the winner is a per-fact minimum, so
    no window or sort is needed. Returns the facts with ``version_id`` and the
    ``keep`` columns (NULL when nothing qualifies).
    """
    fact_id = fact_id or fact_key
    d = F.col(fact_date) if isinstance(fact_date, str) else fact_date
    f = facts.select(F.col(fact_id).alias("_fid"), F.col(fact_key).alias("_key"), d.alias("_d")).distinct()
    v = versions.select(
        F.explode(F.array_compact(F.array(F.col(version_id), F.col("legacy_id")))).alias("_key"),
        F.col(version_id).alias("_vid"), F.to_date("validity_from").alias("_vf"),
        F.to_date("validity_to").alias("_vt"), F.col("validity_to").isNull().alias("_open"),
        *[F.col(c).alias(f"_v_{c}") for c in keep],
    )
    closed_hit = (~F.col("_open")) & (F.col("_vf") <= F.col("_d")) & (F.col("_d") <= F.col("_vt"))
    open_hit = F.col("_open") & (F.col("_vf") <= F.col("_d"))
    best = (
        f.join(v, "_key")
        .filter(closed_hit | open_hit)
        .withColumn("_prio", F.when(closed_hit, 0).otherwise(1))
        .groupBy("_fid")
        .agg(F.min(F.struct("_prio", "_vid", *[f"_v_{c}" for c in keep])).alias("_best"))
        .select("_fid", F.col("_best._vid").alias("version_id"),
                *[F.col(f"_best._v_{c}").alias(c) for c in keep])
    )
    return facts.join(best.withColumnRenamed("_fid", fact_id), fact_id, "left")


def new_ids(df: DataFrame, id_col: str, table: DataFrame, table_id: str | None = None,
            out: str = "new_id") -> DataFrame:
    """Give each row of ``df`` an id unused in ``table``: ``max(table ids) + rank``.

    Ranks 1..n follow ``id_col`` and come from a distributed ranking (range
    partitions plus per-partition offsets), so ids stay dense however often
    history is written, and no single task ranks every row.
    """
    table_id = table_id or id_col
    hi = table.agg(F.coalesce(F.max(table_id), F.lit(0)).alias("_hi")).withColumn("_one", F.lit(1))
    ranked = global_position(df, [F.col(id_col).asc()], out="_rank")
    return (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(hi), "_one")
            .withColumn(out, F.col("_hi") + F.col("_rank")).drop("_one", "_hi", "_rank"))


def fresh_ids(rows: DataFrame, table: DataFrame, id_col: str, claims: DataFrame | None = None,
              group: str = "claim_id") -> DataFrame:
    """Ids for new rows of ``table``: ``max(table ids) + rank``, ranked by (claim, row contents).

    The ranking is distributed (see :func:`new_ids`). ``claims`` is kept for
    callers that pass it and is not needed.
    """
    order = [F.col(group).asc()] + [F.col(c).asc_nulls_first() for c in rows.columns
                                    if c not in (id_col, group) and not c.startswith("_")
                                    and dict(rows.dtypes)[c].split("<")[0] not in ("array", "struct", "map",
                                                                                  "binary")]
    hi = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_hi")).withColumn("_one", F.lit(1))
    base = rows.drop(id_col) if id_col in rows.columns else rows
    ranked = global_position(base, order, out="_rank")
    return (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(hi), "_one")
            .withColumn(id_col, F.col("_hi") + F.col("_rank")).drop("_one", "_hi", "_rank"))


def snapshot_history(claims: DataFrame, lines: DataFrame, selection: DataFrame, now: dt.datetime,
                     current_lines: DataFrame | None = None):
    """Copy selected current claims and their current lines to closed versions.

    Returns ``(claim_copies, line_copies)`` in the table layouts: each copy has
    a new id, ``validity_to = now`` and ``legacy_id`` = the live id; copied
    lines point at the copied claim. ``current_lines`` may pass the current
    lines of the selected claims, each once; ``selection`` then holds whole
    current claims.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    sel = selection.select("claim_id").distinct()
    live = selection if current_lines is not None else (
        claims.filter(F.col("validity_to").isNull()).join(sel, "claim_id", "left_semi"))
    claim_copies = new_ids(live, "claim_id", claims, out="_new_claim_id")
    mapping = claim_copies.select("claim_id", "_new_claim_id")
    claim_copies = (claim_copies.withColumn("legacy_id", F.col("claim_id"))
                    .withColumn("claim_id", F.col("_new_claim_id")).withColumn("validity_to", ts)
                    .drop("_new_claim_id").select(*claims.columns))
    cur_lines = current_lines if current_lines is not None else (
        lines.filter(F.col("validity_to").isNull()).join(sel, "claim_id", "left_semi")
        .dropDuplicates(["claim_id", "line_id"]))
    line_copies = new_ids(cur_lines, "line_id", lines, out="_new_line_id").join(mapping, "claim_id")
    line_copies = (line_copies.withColumn("legacy_id", F.col("line_id"))
                   .withColumn("line_id", F.col("_new_line_id")).withColumn("claim_id", F.col("_new_claim_id"))
                   .withColumn("validity_to", ts).drop("_new_line_id", "_new_claim_id").select(*lines.columns))
    return claim_copies, line_copies


def history_report(claim_copies: DataFrame, line_copies: DataFrame) -> DataFrame:
    """One row per history copy: kind, live id, new id, the copied claim it belongs to."""
    return claim_copies.select(
        F.lit("claim").alias("row_kind"), "legacy_id", F.col("claim_id").alias("new_id"),
        F.col("claim_id").alias("copy_claim_id"), "validity_to",
    ).unionByName(line_copies.select(
        F.lit("line").alias("row_kind"), "legacy_id", F.col("line_id").alias("new_id"),
        F.col("claim_id").alias("copy_claim_id"), "validity_to",
    ))


def soft_delete(df: DataFrame, id_col: str, ids: DataFrame, now: dt.datetime):
    """Close the current rows with the requested ids.

    Returns ``(report, closed)``: one report row per requested id with outcome
    'closed' or 'unknown' (no current row), and the closed rows themselves.
    """
    req = ids.select(F.col(id_col)).distinct()
    live = df.filter(F.col("validity_to").isNull())
    closed = live.join(req, id_col, "left_semi").withColumn("validity_to", F.lit(now).cast("timestamp_ntz"))
    hits = live.select(id_col).distinct().withColumn("_hit", F.lit(True))
    report = req.join(hits, id_col, "left").select(
        id_col, F.when(F.col("_hit"), "closed").otherwise("unknown").alias("outcome"))
    return report, closed


def replace_rows(table: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """The table with the current rows of ``changed`` keys replaced by ``changed``."""
    cur = table.filter(F.col("validity_to").isNull())
    old = table.filter(F.col("validity_to").isNotNull())
    kept = cur.join(changed.select(*key).distinct(), key, "left_anti")
    return old.unionByName(kept).unionByName(changed.select(*table.columns))


AUDITED = ("status", "category", "claimed", "approved", "rejection_reason", "review_status", "feedback_status")


def audit_trail(claims: DataFrame, fields: Sequence[str] = AUDITED) -> DataFrame:
    """Every change of ``fields`` between one version of a claim and the next, with its values before and after.

    Closed copies come in the order of ``validity_from``, then id, and the
    live row last. A deleted live row adds a row with the field ``deleted``.
    Values are text; NULL is a value like others.
    """
    live = F.col("legacy_id").isNull()
    history = Window.partitionBy("_live").orderBy("_last", "validity_from", "claim_id")
    text = [F.col(c).cast("string").alias(c) for c in fields]
    rows = claims.select("claim_id", F.coalesce("legacy_id", "claim_id").alias("_live"), live.alias("_last"), "validity_from", "validity_to", *text)
    rows = rows.withColumn("_before", F.lag(F.struct(*fields)).over(history))
    change = lambda field, at, old, new: F.struct(F.lit(field).alias("field"), at.alias("changed_at"), old.alias("old_value"), new.alias("new_value"))
    nothing = F.lit(None).cast("string")
    changes = [F.when(F.col("_before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")),
                      change(c, F.col("validity_from"), F.col(f"_before.{c}"), F.col(c))) for c in fields]
    deleted = F.when(F.col("_last") & F.col("validity_to").isNotNull(), change("deleted", F.col("validity_to"), nothing, nothing))
    return rows.select(F.col("_live").alias("claim_id"), F.col("claim_id").alias("version_id"),
                       F.explode(F.array_compact(F.array(*changes, deleted))).alias("c")).select("claim_id", "version_id", "c.*")
