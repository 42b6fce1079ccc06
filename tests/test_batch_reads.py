"""Plans over a batch read the line table a fixed few times, on made-up claims."""

import datetime as dt
from decimal import Decimal

import pytest
from claimspark.plans.store import merged
from claimspark.schemas import TABLE_DDL
from claimspark.sources.tables import ClaimTables

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture
def bundle(spark, table_of):
    claims = [{"claim_id": i, "status": 4 if i < 3 else 16, "date_from": dt.date(2024, 5, 1)} for i in range(1, 5)]
    lines = [{"line_id": 10 * i + k, "claim_id": i, "kind": "item", "catalog_id": 1, "status": 1, "qty_provided": Decimal(k)}
             for i in range(1, 5) for k in (1, 2)]
    rows = {name: [] for name in TABLE_DDL} | {"claims": claims, "claim_lines": lines + lines[:1]}
    return ClaimTables(spark, "unused", {name: table_of(name, found) for name, found in rows.items()})


def test_lines_of_given_claims_come_with_the_changes_swapped_in(bundle, table_of):
    changed = table_of("claim_lines", [
        {"line_id": 11, "claim_id": 1, "kind": "item", "qty_provided": Decimal(7)},
        {"line_id": 12, "claim_id": 1, "kind": "item", "validity_to": NOW},
        {"line_id": 31, "claim_id": 3, "kind": "item", "qty_provided": Decimal(8)}])
    after = merged(bundle, {"claim_lines": changed})
    found = after.current_lines(after.claims.filter("claim_id < 3")).collect()
    assert sorted((r.line_id, r.qty_provided) for r in found) == [(11, 7), (21, 1), (22, 2)]
