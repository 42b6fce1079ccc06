"""Streams over many small files: one batch a run, few files written, and later files still update earlier results."""

import datetime as dt
import glob
import os

import pytest

from claimspark.streaming.check_ins import run_check_in_flags, run_visit_counts
from claimspark.streaming.claim_versions import merge_claim_versions


def check_in(number, day, member=1, facility=1):
    at = dt.datetime(2024, 3, day, 9)
    return {"check_in_id": number, "member_id": member, "facility_id": facility, "check_in_at": at, "received_at": at}


@pytest.fixture
def files(tmp_path, table_of):
    """Adds one file for each list of rows to the folder that is read."""
    source = str(tmp_path / "in")

    def add(name, *parts):
        for rows in parts:
            table_of(name, rows).coalesce(1).write.mode("append").parquet(source)
        return os.path.join(source, "*.parquet")

    return add


def test_waiting_check_ins_are_counted_in_one_batch(spark, files, tmp_path):
    out, kept = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    source = files("check_ins", *([check_in(n, 1 + n % 2), check_in(10 + n, 5, n, None)] for n in range(5)))
    day = lambda n: dt.date(2024, 3, n)
    counts = lambda: sorted((tuple(r) for r in run_visit_counts(spark, source, out, kept).collect()), key=str)
    assert counts() == sorted([(1, day(1), 3, 1), (1, day(2), 2, 1), (None, day(5), 5, 5)], key=str)
    assert len(os.listdir(os.path.join(out, "counts"))) == 1
    assert len(glob.glob(os.path.join(out, "events", "month=*", "*.parquet"))) == 1
    files("check_ins", [check_in(0, 1), check_in(20, 1, 2)], [check_in(21, 5, 0, None)])
    assert counts() == sorted([(1, day(1), 4, 2), (1, day(2), 2, 1), (None, day(5), 6, 5)], key=str)


def test_waiting_check_ins_flag_claims_in_one_batch(spark, table_of, files, tmp_path):
    out, kept = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    claims = table_of("claims", [{"claim_id": m, "member_id": m, "date_from": dt.date(2024, 3, 20)} for m in (1, 2, 3)])
    source = files("check_ins", [check_in(1, 1)], [check_in(2, 2)], [check_in(3, 3), check_in(4, 3, 2)])
    flags = lambda: sorted(tuple(r) for r in run_check_in_flags(spark, source, claims, out, kept).collect())
    assert flags() == [(1, 3, True), (2, 1, False), (3, 0, False)]
    assert len(os.listdir(os.path.join(out, "flags"))) == 1
    files("check_ins", [check_in(4, 3, 2), check_in(5, 4, 2)], [check_in(6, 20, 2)])
    assert flags() == [(1, 3, True), (2, 3, True), (3, 0, False)]


def test_waiting_claim_versions_are_merged_in_one_batch(spark, files, tmp_path):
    out, kept = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    row = lambda n, status, day: {"claim_id": n, "uuid": f"u{n}", "status": status, "validity_from": dt.datetime(2024, 1, day)}
    source = files("claims", *([row(n, 2, 1), row(n + 10, 2, 1)] for n in range(4)))
    merged = lambda: {r.claim_id: (r.uuid, r.status, r.versions, r.deleted) for r in merge_claim_versions(spark, source, out, kept).collect()}
    first = {n: (f"u{n}", 2, 1, False) for n in (0, 1, 2, 3, 10, 11, 12, 13)}
    assert merged() == first
    assert len(os.listdir(os.path.join(out, "target"))) == 1
    files("claims", [row(1, 4, 2)], [row(2, 8, 3)])
    assert merged() == first | {1: ("u1", 4, 1, False), 2: ("u2", 8, 1, False)}
