"""Delivered reviews, package checks and updated claim versions."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from claimspark import jobs
from claimspark.operators import pricing, workflow
from claimspark.plans import valuation
from claimspark.plans.store import merged
from claimspark.sources.tables import ClaimTables
from claimspark.streaming.claim_versions import merge_claim_versions

NOW = dt.datetime(2025, 1, 1)


def test_edits_reach_lines_and_package_parts(spark, table_of):
    part = lambda i, shown: {"component_id": i, "kind": "item", "catalog_id": i, "qty_provided": 9, "qty_displayed": shown, "price_asked": Decimal(2)}
    parts = [part(1, 1), part(2, 1)]
    lines = table_of("claim_lines", [{"line_id": i, "claim_id": 1, "status": 1, "qty_approved": Decimal(5), "components": c}
                                     for i, c in ((1, parts), (2, parts), (3, None), (4, []))])
    t = ClaimTables(spark, "unused", {"claim_lines": lines})
    edits = spark.createDataFrame([(1, 3, Decimal(7), None), (1, 4, None, 2), (1, 99, None, 2)],
                                  "claim_id long, line_id long, price_approved decimal(18,2), status int")
    part_edits = spark.createDataFrame([(1, 2, 8), (1, 55, 8), (3, 1, 8)], "line_id long, component_id long, qty_displayed int")
    after, changed = workflow.edited_lines(t, spark.createDataFrame([(1,)], "claim_id long"), edits, part_edits, NOW)
    found = {r.line_id: (r.price_approved, r.status, r.qty_approved, r.components and [p.qty_displayed for p in r.components]) for r in after.collect()}
    assert found == {1: (None, 1, 5, [1, 8]), 2: (None, 1, 5, [1, 1]), 3: (7, 1, 5, None), 4: (None, 2, 5, [])}
    assert {r.line_id: r.validity_from for r in changed.collect()} == {1: NOW, 3: NOW, 4: NOW}


def test_package_checks_change_service_prices_only(spark, table_of):
    flat, bundle = {"package_type": "F", "kind": "service"}, {"package_type": "P", "kind": "service", "parts": [{"kind": "item", "catalog_id": 9, "qty": 2}]}
    entries = [{"catalog_id": 1, "price": Decimal(50)} | flat, {"catalog_id": 2, "price": Decimal(0)} | flat, {"catalog_id": 3, "price": Decimal(30)} | bundle]
    delivered = [{"component_id": 1, "kind": "item", "catalog_id": 9, "qty_provided": 2, "qty_displayed": 2, "price_asked": Decimal(1)}]
    # catalogue entry, origin, price asked, other columns, and the unit prices without and with checks
    cases = [(1, "O", 80, {}, 80, 50), (1, "O", 80, {"price_adjusted": Decimal(40)}, 80, 80), (2, "O", 80, {}, 80, 80), (1, "P", 80, {}, 50, 50),
             (3, "P", 80, {}, 30, 0), (3, "R", 80, {}, 30, 0), (3, "O", 80, {}, 80, 80), (3, "P", 80, {"components": delivered}, 30, 30),
             (3, "P", 80, {"price_approved": Decimal(7)}, 7, 7), (1, "O", 80, {"kind": "lab"}, 80, 80)]
    lines = [{"line_id": i, "claim_id": 1, "kind": "service", "catalog_id": c, "price_origin": o, "price_asked": Decimal(p)} | more
             for i, (c, o, p, more, _, _) in enumerate(cases)]
    claims = table_of("claims", [{"claim_id": 1, "facility_id": 1, "date_from": dt.date(2024, 1, 1)}])
    t = ClaimTables(spark, "unused", {"claims": claims, "claim_lines": table_of("claim_lines", lines), "billables": table_of("billables", entries),
                                      "price_entries": table_of("price_entries", []), "facilities": table_of("facilities", [])})
    found = {r.line_id: (r.unchecked_price, r.unit_price) for r in pricing.unit_prices(t, claims, t.current_lines(claims), True).collect()}
    assert found == {i: (before, after) for i, (*_, before, after) in enumerate(cases)}


def test_unchecked_amounts_are_those_of_processing(spark, small_dir):
    t = ClaimTables(spark, small_dir)
    batch = t.current_claims((4,))
    processed = {r.claim_id: r.approved for r in jobs.process_claims(spark, small_dir).collect()}
    assert {r.claim_id: r.approved_now for r in valuation.package_check_impact(t, batch).collect()} == processed


def test_a_live_row_that_changes_replaces_its_earlier_state(spark, table_of, tmp_path):
    row = lambda status, day, **more: {"claim_id": 1, "uuid": "u", "status": status, "validity_from": dt.datetime(2024, 1, day)} | more
    turns = [[row(2, 1)], [row(4, 2), {"claim_id": 9, "uuid": "u", "status": 2, "legacy_id": 1, "validity_to": dt.datetime(2024, 1, 2)}],
             [row(4, 2, validity_to=dt.datetime(2024, 1, 5))]]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for number, rows in enumerate(turns):
        table_of("claims", rows).coalesce(1).write.mode("append").parquet(source)
        merged_rows = merge_claim_versions(spark, os.path.join(source, "*.parquet"), out, str(tmp_path / "checkpoint")).collect()
        assert [tuple(r) for r in merged_rows] == [("u", 1, 2 if number == 0 else 4, min(number + 1, 2), number == 2)]
