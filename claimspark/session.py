"""Spark session helpers: the shared work folder and session defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("claimspark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="claimspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """A folder for a job's written tables, under the shared checkpoint folder.

    ``run`` names the run; a rerun with the same name finds its earlier
    output and can resume. Without one a new folder is used.
    """
    base = ensure_checkpoint_dir(spark)
    run = run or uuid.uuid4().hex[:12]
    return os.path.join(base, "claimspark", name, run)


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage of a frame that several outputs reuse, computing it a
    single time (a reliable checkpoint would compute it twice).
    """
    spark = df.sparkSession
    path = work_dir(spark, f"materialized/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
