"""Global and per-group positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.session import materialize

# monotonically_increasing_id keeps the row's index in its partition in the low 33 bits.
_INDEX_BITS = 33


def _ranged(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Write ``df`` once in range partitions on ``keys``, each row with its partition and index.

    Range limits are sampled anew whenever a frame is evaluated, so the
    partition numbers, the counts per partition and the rows must all come
    from one written copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()
    return materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("_row", row)
        .withColumn("_part", F.shiftright("_row", _INDEX_BITS).cast("int"))
        .withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))),
        "positions")


def global_position(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole frame.

    Rows are range-partitioned on the sort keys (the keys must end in a
    unique column so ranges split evenly), numbered within their range, and
    shifted by the number of rows in earlier ranges - a table with one row
    per partition. No task sees more than its range.
    """
    rows = _ranged(df, order, partitions)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_row") + F.col("_offset") + 1).cast("bigint")).drop("_part", "_row", "_offset"))


def group_position(df: DataFrame, groups: list[str], order: list[Column], out: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` within each group, without putting a group in one task.

    The same scheme as :func:`global_position`, per group: rows are
    range-partitioned on (groups, order), so a large group spreads over
    several ranges and is contiguous in each; a row's index after the group's
    first row in its range is shifted by the group's row count in earlier
    ranges. The offsets come from a table with one row per (range, group)
    that meets the rows by an equi-join.
    """
    rows = _ranged(df, [*[F.col(g) for g in groups], *order], partitions)
    sizes = rows.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    offsets = sizes.select("_part", *groups, (F.coalesce(F.sum("_size").over(
        Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)) - F.col("_first")).alias("_offset"))
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in ["_part", *groups]], "_offset")
    # Null-safe keys: rows of a NULL group are numbered like any other group.
    on = [rows[c].eqNullSafe(offsets[f"_o{c}"]) for c in ["_part", *groups]]
    return (rows.join(offsets, on)
            .withColumn(out, (F.col("_row") + F.col("_offset") + 1).cast("bigint"))
            .drop("_part", "_row", "_offset", *[f"_o{c}" for c in ["_part", *groups]]))
