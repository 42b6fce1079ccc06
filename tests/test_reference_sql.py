"""Queries compared with their reference SQL, run by DuckDB over the same Parquet files."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from claimspark import jobs
from claimspark.reference_sql import QUERIES
from claimspark.schemas import TABLE_DDL


def _norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for name in TABLE_DDL:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small_dir, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    cur = duck.execute(QUERIES[name])
    cols = [d[0] for d in cur.description]
    expected = _rows(cur.fetchall())
    got = _rows(df.select(*cols).collect())
    assert got == expected
