"""Loading raw claim tables: declared schemas, quarantine of keyless rows, exact de-duplication."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.schemas import TABLE_DDL
from claimspark.sources.tables import read_table


def clean_table(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a table with its declared schema (failing on a mismatch); return (raw, quarantine, kept).

    Rows with a NULL first column go to quarantine; kept rows are the
    remaining rows with exact repeats (all columns, nested ones included)
    removed. Text is kept byte for byte.
    """
    raw = read_table(spark, path, name, check=True)
    key = raw.columns[0]
    bad = raw.filter(F.col(key).isNull())
    kept = raw.filter(F.col(key).isNotNull()).dropDuplicates()
    return raw, bad, kept


def load_claim_tables(spark: SparkSession, path: str, out: str, names: list[str] | None = None) -> DataFrame:
    """Clean every claim table under ``path`` into ``out/<table>`` (quarantine in ``out/_quarantine``).

    Returns one row per table with rows read, quarantined, kept and current.
    Counts are taken from the written tables, so each input is read once for
    writing and the report reads back the (smaller) results.
    """
    names = names or list(TABLE_DDL)
    reports = []
    for name in names:
        raw, bad, kept = clean_table(spark, path, name)
        kept.write.mode("overwrite").parquet(os.path.join(out, name))
        bad.write.mode("overwrite").parquet(os.path.join(out, "_quarantine", name))
        written = spark.read.parquet(os.path.join(out, name))
        current = (F.count_if(F.col("validity_to").isNull()) if "validity_to" in written.columns
                   else F.count(F.lit(1)))
        stats = written.agg(F.count(F.lit(1)).alias("rows_kept"), current.alias("current_rows"))
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        quarantined = spark.read.parquet(os.path.join(out, "_quarantine", name)).agg(
            F.count(F.lit(1)).alias("bad_rows"))
        reports.append(read.withColumn("_one", F.lit(1)).join(quarantined.withColumn("_one", F.lit(1)), "_one")
                       .join(stats.withColumn("_one", F.lit(1)), "_one")
                       .select(F.lit(name).alias("table_name"), "rows_read", "bad_rows", "rows_kept",
                               F.col("current_rows").cast("bigint").alias("current_rows")))
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df
