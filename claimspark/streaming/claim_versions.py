"""Claim versions read as a stream and upserted into one current row per claim (by uuid).

Each micro-batch stores the versions it has not seen (by id and period), then
recomputes the target row of every uuid it touched from the stored
versions (a run takes all waiting files as one batch, so it reads those back
once): the live row (no ``legacy_id``) gives claim id and status, a set
``validity_to`` on it marks the claim deleted, and ``versions`` counts all
rows of the uuid. Closed copies never replace the live row. Because the
target rows are recomputed from stored versions, the result does not depend
on arrival order, and a batch replayed after a restart rewrites the same
delta (keyed by batch id).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.schemas import TABLE_DDL
from claimspark.streaming.check_ins import _exists, latest


BUCKETS = 64
VERSION = ["claim_id", "validity_from", "validity_to"]


def claim_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(TABLE_DDL["claims"]).parquet(source)


def merge_rows(versions: DataFrame) -> DataFrame:
    """Target rows from a set of versions: one per uuid with a live row."""
    live = F.when(F.col("legacy_id").isNull(), F.struct("validity_from", "validity_to", "claim_id", "status"))
    rows = versions.filter("uuid is not null").groupBy("uuid").agg(F.max(live).alias("_l"), F.countDistinct("claim_id").alias("versions"))
    return rows.filter("_l is not null").select(
        "uuid", F.col("_l.claim_id").alias("claim_id"), F.col("_l.status").alias("status"), "versions",
        F.col("_l.validity_to").isNotNull().alias("deleted"))


def merge_batch(out: str):
    stored_path = os.path.join(out, "versions")
    deltas = os.path.join(out, "target")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # All versions of a claim share its uuid, so they share a bucket: a batch
        # reads back only the buckets it touches.
        # A live row keeps its id when it changes, so a version is known by its period as well.
        fresh = batch.dropDuplicates(VERSION).withColumn("bucket", F.pmod(F.xxhash64("uuid"), F.lit(BUCKETS)))
        known = _exists(spark, stored_path)
        if known:
            buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
            stored = spark.read.parquet(stored_path).filter(F.col("bucket").isin(buckets))
            old = stored.select("bucket", *[F.col(c).alias(f"_{c}") for c in VERSION])
            same = [fresh[c].eqNullSafe(old[f"_{c}"]) for c in VERSION]
            fresh = fresh.join(old, [fresh["bucket"] == old["bucket"], *same], "left_anti")
        # Each bucket's rows meet before they are written, so a batch adds a few files to it, not one a task.
        fresh.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(stored_path)
        stored = spark.read.parquet(stored_path)
        if known:
            stored = stored.filter(F.col("bucket").isin(buckets)).join(batch.select("uuid").distinct(), "uuid", "left_semi")
        rows = merge_rows(stored)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(deltas, f"batch-{batch_id:010d}"))

    return handle


def read_target(spark: SparkSession, out: str) -> DataFrame:
    deltas = spark.read.parquet(os.path.join(out, "target", "*"))
    return latest(deltas, ["uuid"])


def merge_claim_versions(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Run the upsert stream over all available claim versions and return the target table."""
    q = (claim_stream(spark, source).writeStream.foreachBatch(merge_batch(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_target(spark, out)
