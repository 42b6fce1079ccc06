"""Writing step outputs so a stopped job resumes instead of redoing finished steps.

A step writes its changed rows (history copies, new versions, new rows) as
Parquet under its own folder and then a ``_DONE`` marker. A rerun finds the
marker and reads the rows back; a step stopped midway has no marker and is
computed again from the same inputs, overwriting its partial files, so
nothing is posted twice. Merged tables are the inputs with the changed rows
swapped in, evaluated lazily.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators.versions import replace_rows
from claimspark.sources.tables import ClaimTables


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def run_step(spark: SparkSession, folder: str, compute: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Compute and write a step's frames once; later runs read them back."""
    marker = os.path.join(folder, "_DONE")
    if not path_exists(spark, marker):
        frames = compute()
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(os.path.join(folder, name))
        spark.createDataFrame([(name,) for name in frames], "frame string").write.mode("overwrite").parquet(marker)
        names = list(frames)
    else:
        names = [row.frame for row in spark.read.parquet(marker).collect()]
    return {n: spark.read.parquet(os.path.join(folder, n)) for n in names}


KEYS = {"claims": ["claim_id"], "claim_lines": ["claim_id", "line_id"], "ledger": ["ledger_id"],
        "claim_attachments": ["attachment_id"]}


def merged(t: ClaimTables, changes: dict[str, DataFrame]) -> ClaimTables:
    """The table bundle with each step's changed rows applied."""
    frames = {}
    for name, key in KEYS.items():
        if name in changes:
            frames[name] = replace_rows(getattr(t, name), changes[name], key)
    result = t.with_tables(**frames)
    if "claim_lines" not in changes:
        return result
    changed = changes["claim_lines"]

    def lines_of(claims: DataFrame) -> DataFrame:
        """Other claims' lines go before the changed rows are swapped in, not after."""
        return replace_rows(t.lines_of(claims), changed.join(claims.select("claim_id"), "claim_id", "left_semi"), KEYS["claim_lines"])

    return result.with_lines_of(lines_of)
