"""Typed scans of the claim tables.

:class:`ClaimTables` reads each table lazily with its declared schema, so a
file whose columns or types differ fails the read instead of being coerced.
The helpers return the views most operators start from: current rows, and
claim lines de-duplicated by ``line_id`` (a line may be delivered twice).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions.joins import BROADCAST_LIMIT, estimated_bytes
from claimspark.schemas import OFFICER_DDL, TABLE_DDL

DECLARED = TABLE_DDL | OFFICER_DDL


class SchemaMismatch(ValueError):
    """A table file does not carry its declared columns and types."""


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<path>/<name>.parquet`` with the table's declared schema."""
    location = os.path.join(path, f"{name}.parquet")
    declared = DECLARED[name]
    if check:
        found = spark.read.parquet(location).schema
        expected = spark.read.schema(declared).parquet(location).schema
        got = [(f.name, f.dataType.simpleString()) for f in found.fields]
        want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
        if got != want:
            raise SchemaMismatch(f"{name}: file has {got}, declared {want}")
    return spark.read.schema(declared).parquet(location)


class ClaimTables:
    """The bundle of claim tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, path: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._fits: dict[str, bool] = {}
        self._batch_lines: DataFrame | None = None
        self._lines_of: Callable[[DataFrame], DataFrame] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name, check=False)
        return self._cache[name]

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """Broadcast ``df``, derived from table ``name``, when that whole table is small.

        A filter or projection is never larger than its table, so the size of
        the table (checked once per bundle) bounds every frame derived from
        it. Beyond the limit the frame is joined by shuffle instead.
        """
        if name not in self._fits:
            size = estimated_bytes(getattr(self, name))
            self._fits[name] = size is not None and size <= BROADCAST_LIMIT
        return F.broadcast(df) if self._fits[name] else df

    def with_tables(self, **frames: DataFrame) -> "ClaimTables":
        """A copy of the bundle with some tables replaced."""
        merged = dict(self._cache)
        merged.update(frames)
        return ClaimTables(self.spark, self.path, merged)

    def with_lines_of(self, lines_of: Callable[[DataFrame], DataFrame]) -> "ClaimTables":
        """A copy of the bundle that finds the lines of given claims by ``lines_of``."""
        copy = self.with_tables()
        copy._lines_of = lines_of
        return copy

    def with_batch_lines(self, lines: DataFrame) -> "ClaimTables":
        """A copy of the bundle for work on one batch of claims, whose :meth:`current_lines` are ``lines``.

        Plans ask for the lines of their batch many times; written once, they
        spare a scan and a de-duplication of the whole table each time.
        """
        copy = self.with_tables()
        copy._batch_lines = lines
        return copy

    # Views used throughout -------------------------------------------------

    def current(self, name: str) -> DataFrame:
        return getattr(self, name).filter(F.col("validity_to").isNull())

    def current_claims(self, statuses: tuple[int, ...] | None = None) -> DataFrame:
        df = self.current("claims")
        if statuses is not None:
            df = df.filter(F.col("status").isin(list(statuses)))
        return df

    def current_lines(self, claims: DataFrame | None = None) -> DataFrame:
        """Current claim lines, each ``line_id`` once; only those of ``claims`` when given.

        Repeated deliveries are equal in every column, so keeping one per
        (claim_id, line_id) is exact. Lines of other claims go before the
        rest are de-duplicated. Partitioning by claim_id lets the following
        per-claim joins and aggregates reuse the same shuffle.
        """
        if claims is not None and self._batch_lines is not None:
            return self._batch_lines.join(claims.select("claim_id"), "claim_id", "left_semi")
        if claims is None:
            lines = self.claim_lines.filter(F.col("validity_to").isNull())
            return lines.repartition("claim_id").dropDuplicates(["claim_id", "line_id"])
        # Lines hold nested columns, for which an aggregate would sort whole rows before and after
        # the shuffle; the first of equal rows is where row number and rank agree.
        order = Window.partitionBy("claim_id").orderBy("line_id")
        return (self.lines_of(claims).filter(F.col("validity_to").isNull())
                .withColumn("_first", F.row_number().over(order) == F.rank().over(order)).filter("_first").drop("_first"))

    def lines_of(self, claims: DataFrame) -> DataFrame:
        """All stored lines of the given claims."""
        if self._lines_of is not None:
            return self._lines_of(claims)
        return self.claim_lines.join(claims.select("claim_id"), "claim_id", "left_semi")

    def all_lines(self) -> DataFrame:
        """All line versions, each (line_id, validity_from) once."""
        return self.claim_lines.dropDuplicates(["claim_id", "line_id", "validity_from", "validity_to"])

    def check_ins_once(self) -> DataFrame:
        """Check-ins with repeated deliveries removed."""
        return self.check_ins.dropDuplicates(["check_in_id"])
