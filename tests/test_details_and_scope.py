"""Claim details with their returns and runs, and what a viewer may reach, on made-up rows."""

import datetime as dt

import pytest

from claimspark.operators.search import Viewer, claim_details, scope_by_claim
from claimspark.sources.tables import ClaimTables


@pytest.fixture
def bundle(spark, table_of):
    tables = {"claims": [{"claim_id": i, "uuid": f"u{i}", "facility_id": f} for i, f in ((1, 7), (2, 7), (3, 8), (4, None))],
              "facilities": [{"facility_id": 7, "district_id": 70}, {"facility_id": 8, "district_id": 80}],
              "claim_lines": [], "insurees": [], "claim_attachments": []}
    return ClaimTables(spark, "unused", {name: table_of(name, rows) for name, rows in tables.items()})


def test_details_list_returns_and_the_first_run(spark, bundle):
    day = lambda n: dt.datetime(2024, 1, n)
    returns = spark.createDataFrame(
        [(1, day(9), 17, 2), (1, day(3), 17, 1), (2, day(5), 20, 0)], "claim_id long, returned_at timestamp_ntz, return_type int, predefined_reason int")
    runs = spark.createDataFrame([(1, 5, 0), (1, 4, 0), (1, 2, 1), (3, 6, 1)], "claim_id long, run_id long, status int")
    found = {r.claim_id: ([tuple(x) for x in r.return_history], r.first_run) for r in claim_details(bundle, None, returns, runs).collect()}
    assert found == {1: ([(day(3), 17, 1), (day(9), 17, 2)], 4), 2: ([(day(5), 20, 0)], None), 3: ([], None), 4: ([], None)}


def test_requests_and_prompts_keep_to_the_claims_in_sight(spark, bundle):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (4, "d"), (9, "e")], "claim_id long, what string")
    grants = spark.createDataFrame([(80,), (80,)], "district_id long")
    seen = lambda viewer: sorted(r.what for r in scope_by_claim(bundle, viewer, rows).collect())
    assert seen(Viewer("technical")) == list("abcde")
    assert seen(Viewer("facility", facility_id=7)) == ["a", "b"]
    assert seen(Viewer("district", districts=grants)) == ["c"]
    assert seen(Viewer("anonymous")) == []
