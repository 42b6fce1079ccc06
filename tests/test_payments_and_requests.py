"""Paying batch runs, status requests, rejections and claim entry on made-up claims."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimspark import jobs
from claimspark.operators import workflow
from claimspark.plans import payments
from claimspark.plans.store import merged
from claimspark.sources.tables import ClaimTables

NOW = dt.datetime(2025, 1, 1)
DAY = dt.date(2024, 5, 1)


@pytest.fixture
def bundle(spark, table_of):
    def make(**rows):
        needed = {"claims": [], "claim_lines": [], "check_ins": [], "billables": []} | rows
        return ClaimTables(spark, "unused", {name: table_of(name, found) for name, found in needed.items()})
    return make


def line(line_id, claim_id, price, **more):
    return {"line_id": line_id, "claim_id": claim_id, "kind": "item", "catalog_id": 1, "status": 1, "qty_provided": Decimal(1),
            "price_asked": Decimal(price)} | more


def current(table):
    return table.filter(F.col("validity_to").isNull())


def test_a_run_is_paid_in_equal_shares_and_only_once(bundle):
    claim = lambda i, run, **more: {"claim_id": i, "uuid": f"u{i}", "status": 8, "batch_run_id": run} | more
    t = bundle(
        claims=[claim(1, 10), claim(2, 10), claim(3, 11), claim(4, None), claim(5, 10, status=4), claim(6, 10)],
        claim_lines=[line(1, 1, "100.00"), line(1, 1, "100.00"), line(2, 1, "33.33"), line(3, 2, "166.67"),
                     line(4, 2, "900.00", rejection_reason=5), line(5, 3, "100.00"), line(6, 4, "5.00"), line(7, 5, "5.00")])
    changes = payments.pay_batch_runs(t, Decimal("100.00"), NOW)
    found = {r.claim_id: tuple(r)[1:] for r in changes["result"].collect()}
    third = Decimal("0.333333")
    assert found == {1: (10, third, Decimal("133.33"), Decimal("44.44"), 16), 2: (10, third, Decimal("166.67"), Decimal("55.56"), 16),
                     3: (11, Decimal(1), Decimal("100.00"), Decimal("100.00"), 16), 6: (10, third, Decimal(0), Decimal(0), 16)}
    after = merged(t, changes)
    assert {r.line_id: r.remunerated_amount for r in after.current_lines().collect() if r.remunerated_amount is not None} == {
        1: Decimal("33.33"), 2: Decimal("11.11"), 3: Decimal("55.56"), 5: Decimal("100.00")}
    assert {r.claim_id: r.status for r in after.current_claims().collect()} == {1: 16, 2: 16, 3: 16, 4: 8, 5: 4, 6: 16}
    assert after.claims.filter("legacy_id is not null and status = 8").count() == 4
    # Neither the changed tables nor the old ones with the records are paid again.
    assert payments.pay_batch_runs(after, Decimal("100.00"), NOW)["result"].count() == 0
    assert payments.pay_batch_runs(t, Decimal("100.00"), NOW, changes["payments"])["result"].count() == 0


def test_a_repeated_payment_run_reads_its_results_back(spark, small_dir):
    run = f"test-{dt.datetime.now():%H%M%S%f}"
    first = sorted(map(tuple, jobs.pay_batch_runs(spark, small_dir, run=run).collect()))
    assert first and first == sorted(map(tuple, jobs.pay_batch_runs(spark, small_dir, budget=Decimal(1), run=run).collect()))


def test_one_of_several_requests_moves_a_claim(spark, bundle):
    t = bundle(claims=[{"claim_id": i, "uuid": f"u{i}", "status": 19, "date_from": DAY, "member_id": 1} for i in (1, 2)])
    requests = spark.createDataFrame([(1, 21), (1, 17), (1, 17), (1, 8), (2, 21)], "claim_id long, to_status int")
    changes = workflow.change_status(requests, t, NOW)
    assert sorted(map(tuple, changes["result"].collect())) == [
        (1, 19, 17, True), (1, 19, 19, False), (1, 19, 19, False), (2, 19, 21, True)]
    assert sorted((r.claim_id, r.status) for r in current(changes["claims"]).collect()) == [(1, 17), (2, 21)]
    returned = workflow.return_claims(requests.withColumn("reason", F.col("to_status") + 1), t, NOW)
    assert sorted((r.claim_id, r.return_type, r.predefined_reason) for r in returned["returns"].collect()) == [(1, 17, 18), (2, 21, 22)]
    assert current(returned["claims"]).count() == 2


def test_rejections_need_a_code_and_follow_the_first_rule_that_fits(spark, bundle):
    claim = lambda i, status, **more: {"claim_id": i, "uuid": f"u{i}", "status": status, "rejection_reason": 0, "rejection_note": "old"} | more
    t = bundle(claims=[claim(1, 22), claim(2, 22, pre_authorization=True), claim(3, 4), claim(4, 21), claim(5, 21, visit_type="E"),
                       claim(6, 22, pre_authorization=True, visit_type="E")])
    requests = spark.createDataFrame([(i, None if i == 4 else 12, "too many") for i in range(1, 8)], "claim_id long, code int, note string")
    rules = [workflow.Diversion(22, 1, F.col("visit_type") == "E", 8), workflow.Diversion(22, 1, F.col("pre_authorization"), 18)]
    changes = workflow.reject_claims(requests, t, NOW, rules)
    assert {r.claim_id: tuple(r)[1:] for r in changes["result"].collect()} == {
        1: (1, 12, "too many", None), 2: (18, 0, "old", None), 3: (4, 0, "old", "transition"), 4: (21, 0, "old", "code"),
        5: (1, 12, "too many", None), 6: (8, 0, "old", None)}
    assert {r.claim_id: r.status for r in current(changes["claims"]).collect()} == {1: 1, 2: 18, 5: 1, 6: 8}
    assert changes["claims"].filter("legacy_id is not null").count() == 4


def test_rejections_are_decided_once_for_all_outputs(spark, bundle):
    t = bundle(claims=[{"claim_id": i, "uuid": f"u{i}", "status": 22} for i in (1, 2)])
    requests = spark.createDataFrame([(1, 12, "too many")], "claim_id long, code int, note string")
    result = workflow.reject_claims(requests, t, NOW)["result"]
    assert [tuple(r) for r in result.collect()] == [(1, 1, 12, "too many", None)]
    assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()
