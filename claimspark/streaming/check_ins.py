"""Streams of check-ins: daily visit counts per facility and frequent-visit flags.

Check-ins arrive in file order, some weeks late and some twice. Each
micro-batch (``foreachBatch``) first drops check-ins already stored (by id)
and appends the new ones to a de-duplicated event table; results for the
days or claims the batch touches are then recomputed from that table and
written as a new delta keyed by batch id. A run takes all waiting files as one
batch, so it reads stored check-ins back once, however many files came. A batch replayed after a restart
finds its ids already stored and rewrites the same delta, so nothing is lost
or counted twice, and late rows always land in their own day. The stream's
checkpoint lives in the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.schemas import TABLE_DDL
from claimspark.operators.workflow import flag_frequent_visits


def check_in_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Check-ins under ``source`` (a folder or file pattern) read as a stream, oldest files first.

    A batch takes all waiting files, or at most ``files_per_batch``.
    """
    stream = spark.readStream.schema(TABLE_DDL["check_ins"]).option("latestFirst", "false")
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _with_day(df: DataFrame) -> DataFrame:
    day = F.to_date("check_in_at")
    return df.withColumns({"day": day, "month": F.date_format(day, "yyyy-MM")})


def _new_events(batch: DataFrame, events_path: str) -> DataFrame:
    """The batch's check-ins not stored yet. A repeated delivery has the same time, hence the
    same month partition, so only the months the batch touches are read."""
    spark = batch.sparkSession
    fresh = _with_day(batch.dropDuplicates(["check_in_id"]))
    if _exists(spark, events_path):
        months = [r.month for r in fresh.select("month").distinct().collect()]
        stored = spark.read.parquet(events_path).filter(F.col("month").isin(months)).select("check_in_id", "month")
        fresh = fresh.join(stored, ["check_in_id", "month"], "left_anti")
    return fresh


def store_events(batch: DataFrame, batch_id: int, events_path: str) -> DataFrame:
    """Append the batch's unseen check-ins to the event table (partitioned by month);
    return the batch's rows, de-duplicated."""
    fresh = _new_events(batch, events_path)
    # Each month's rows meet before they are written, so a batch adds a few files to it, not one a task.
    fresh.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(events_path)
    return _with_day(batch.dropDuplicates(["check_in_id"]))


def latest(deltas: DataFrame, key: list[str]) -> DataFrame:
    """The row of every key from the last batch that wrote it; NULL is a key like any other."""
    others = [c for c in deltas.columns if c not in (*key, "batch_id")]
    return deltas.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("_last")).select(*key, "_last.*")


def visit_counts_batch(out: str):
    """foreachBatch handler keeping daily visit counts per facility."""
    events = os.path.join(out, "events")
    deltas = os.path.join(out, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = store_events(batch, batch_id, events)
        touched = rows.select("facility_id", "day").distinct()
        months = [r.month for r in rows.select("month").distinct().collect()]
        stored = spark.read.parquet(events).filter(F.col("month").isin(months))
        same = F.col("t.facility_id").eqNullSafe(F.col("s.facility_id")) & (F.col("t.day") == F.col("s.day"))
        counts = stored.alias("s").join(touched.alias("t"), same, "left_semi")
        agg = counts.groupBy("facility_id", "day").agg(
            F.countDistinct("check_in_id").alias("visits"), F.countDistinct("member_id").alias("members"))
        agg.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(deltas, f"batch-{batch_id:010d}"))

    return handle


def read_visit_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current daily counts: the latest delta of every (facility, day)."""
    return latest(spark.read.parquet(os.path.join(out, "counts", "*")), ["facility_id", "day"])


def run_visit_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Run the daily-count stream over all available input, then return the counts."""
    q = (check_in_stream(spark, source).writeStream.foreachBatch(visit_counts_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_visit_counts(spark, out)


def check_in_flags_batch(out: str, claims: DataFrame):
    """foreachBatch handler keeping the frequent-visit flag of the given claims up to date."""
    events = os.path.join(out, "events")
    deltas = os.path.join(out, "flags")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        members = store_events(batch, batch_id, events).select("member_id").distinct()
        stored = spark.read.parquet(events).join(members, "member_id", "left_semi")
        affected = claims.join(members, "member_id", "left_semi")
        flags = flag_frequent_visits(affected, stored)
        flags.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(deltas, f"batch-{batch_id:010d}"))

    return handle


def run_check_in_flags(spark: SparkSession, source: str, claims: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the flag stream over all available input; claims never touched keep 0 check-ins."""
    q = (check_in_stream(spark, source).writeStream.foreachBatch(check_in_flags_batch(out, claims))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    flags_path = os.path.join(out, "flags")
    base = claims.select("claim_id")
    if not _exists(spark, flags_path):
        return base.select("claim_id", F.lit(0).cast("bigint").alias("check_ins"), F.lit(False).alias("flagged"))
    flags = latest(spark.read.parquet(os.path.join(flags_path, "*")), ["claim_id"])
    return base.join(flags, "claim_id", "left").select(
        "claim_id", F.coalesce("check_ins", F.lit(0)).cast("bigint").alias("check_ins"),
        F.coalesce("flagged", F.lit(False)).alias("flagged"))
