"""Dealing records to weighted shards by rendezvous hashing."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.ranking import group_position


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard whose score for ``key`` is highest.

    Every (key, shard) pair draws a uniform number u from its hash and scores
    -weight / ln(u), so a shard gets keys in proportion to its weight, and a
    key moves only if a new shard outscores, or its own shard leaves. Shards
    with weight 0 get nothing.
    """
    scores = []
    for shard, weight in weights.items():
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(int(shard)).alias("shard")))
    if not scores:
        raise ValueError("no shard has a positive weight")
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def deal(records: DataFrame, key: str, weights: Mapping[int, float], grown: Mapping[int, float] | None = None) -> DataFrame:
    """Add to each record its ``shard``, its ``slot`` there, and ``grown_shard`` under the weights ``grown``.

    Slots run from 0 without gaps in the order of the key within each shard;
    a shard is numbered over many tasks. Equal keys share a shard, in
    neighbouring slots. Records with a NULL key are kept: they count as one
    more key. An empty table gives no rows. Columns of ``records`` named
    shard, slot or grown_shard are replaced.
    """
    placed = records.withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int")})
    numbered = group_position(placed.drop("slot"), ["shard"], [F.col(key)], out="slot")
    return numbered.withColumn("slot", F.col("slot") - 1)


def document_shards(spark: SparkSession, path: str, shards: int = 8) -> DataFrame:
    """All documents dealt to equal shards, and where they go with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(os.path.join(path, "documents.parquet")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal(docs, "doc_id", dict.fromkeys(range(shards), 1.0), dict.fromkeys(range(shards + 1), 1.0))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
