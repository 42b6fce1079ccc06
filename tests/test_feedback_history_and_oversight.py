"""Feedback rounds, history copies, re-sent claims and supervisor reports on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimspark.operators import feedback, oversight, reports, versions, workflow
from claimspark.plans.store import merged
from claimspark.schemas import FEEDBACK_DDL, PROMPTS_DDL
from claimspark.sources.tables import ClaimTables

NOW = dt.datetime(2025, 1, 1)
D = dt.date


def bundle(spark, table_of, **tables):
    from claimspark.schemas import OFFICER_DDL

    made = {"claims": [], "claim_lines": [], "billables": []} | tables
    frames = {name: spark.createDataFrame(rows, OFFICER_DDL[name]) if name in OFFICER_DDL else table_of(name, rows) for name, rows in made.items()}
    return ClaimTables(spark, "unused", frames)


def test_a_feedback_round_asks_settles_and_closes(spark, table_of):
    officer = lambda i, phone, closed=None: (i, f"o{i}", "A", "B", phone, None, closed, None)
    t = bundle(spark, table_of,
               claims=[{"claim_id": i, "uuid": f"u{i}", "member_id": m, "feedback_status": 1} for i, m in enumerate((1, 1, 2, 2, 3, 4), 1)],
               insurees=[{"member_id": 1, "village_id": 10, "family_location_id": 11}, {"member_id": 2, "family_location_id": 11, "validity_to": NOW},
                         {"member_id": 3, "village_id": 12}, {"member_id": 4}],
               officers=[officer(1, ""), officer(2, "22"), officer(3, "33"), officer(4, "44", NOW)],
               officer_villages=[(1, 1, 10), (2, 3, 10), (3, 2, 11), (4, 4, 12), (5, 3, 10)])
    outcomes = spark.createDataFrame([(1, 4), (2, 2), (3, 8), (4, 16), (5, 8)], "claim_id long, feedback_status int")
    answers = spark.createDataFrame([(3, 5), (3, 4), (1, 1), (5, 1)], "claim_id long, assessment int")
    prompts = spark.createDataFrame([(7, 1, 9, "99", D(2024, 1, 1), None, None, None)], PROMPTS_DDL)
    changes = feedback.feedback_round(t, t.claims, outcomes, answers, prompts, spark.createDataFrame([], FEEDBACK_DDL), NOW)
    assert {r.claim_id: tuple(r)[1:] for r in changes["result"].collect()} == {
        1: (4, 2, "22", True, None), 2: (2, 2, "22", False, None), 3: (8, 2, "22", False, None), 4: (16, 2, "22", False, None),
        5: (1, None, None, None, "officer"), 6: (1, None, None, None, "officer")}
    written = changes["prompts"].collect()
    assert {(r.claim_id, r.officer_id, r.validity_to is None) for r in written} == {(1, 9, False), (1, 2, True), (2, 2, False), (3, 2, False), (4, 2, False)}
    assert len({r.prompt_id for r in written}) == 5
    assert [(r.claim_id, r.assessment) for r in changes["feedback"].collect()] == [(3, 4)]
    after = merged(t, changes).current_claims().collect()
    assert {r.claim_id: (r.feedback_status, r.feedback_available) for r in after} == {
        1: (4, False), 2: (2, False), 3: (8, True), 4: (16, False), 5: (1, None), 6: (1, None)}


def test_settled_feedback_closes_its_prompt(spark, table_of):
    t = bundle(spark, table_of, claims=[{"claim_id": i, "uuid": f"u{i}", "feedback_status": 4, "review_status": 1} for i in (1, 2, 3)])
    prompts = spark.createDataFrame([(i, i, 9, "99", D(2024, 1, 1), None, None, None) for i in (1, 2, 3)], PROMPTS_DDL)
    marks = spark.createDataFrame([(1, 16, None), (2, None, 4)], "claim_id long, feedback_status int, review_status int")
    assert [r.claim_id for r in workflow.mark_claims(t, marks, NOW, prompts)["prompts"].collect()] == [1]
    earlier = spark.createDataFrame([(5, 3, None, 1, None, None, None, None, None, None, None, None)], FEEDBACK_DDL)
    changes = workflow.deliver_feedback(spark.createDataFrame([(3, 2), (8, 2)], "claim_id long, assessment int"), t, earlier, NOW, prompts)
    assert [r.claim_id for r in changes["prompts"].collect()] == [3]
    assert sorted((r.feedback_id, r.assessment, r.validity_to) for r in changes["feedback"].collect()) == [(5, 1, NOW), (6, 2, None)]
    assert [tuple(r) for r in changes["result"].collect()] == [(3, 8, True, 1)]


def test_history_copies_and_deletions(spark, table_of):
    t = bundle(spark, table_of, claims=[{"claim_id": i, "uuid": f"u{i}", "status": 4, "legacy_id": None if i < 3 else 1, "validity_to": None if i < 3 else NOW}
                                        for i in (1, 2, 3)],
               claim_lines=[{"line_id": i, "claim_id": c} for i, c in ((1, 1), (1, 1), (2, 1), (3, 2))])
    claims, lines = versions.snapshot_history(t.claims, t.claim_lines, t.claims.filter("claim_id = 1"), NOW)
    assert [(r.claim_id, r.legacy_id, r.uuid, r.validity_to) for r in claims.collect()] == [(4, 1, "u1", NOW)]
    assert sorted((r.line_id, r.claim_id, r.legacy_id, r.validity_to) for r in lines.collect()) == [(4, 4, 1, NOW), (5, 4, 2, NOW)]
    report, closed = versions.soft_delete(t.claims, "claim_id", spark.createDataFrame([(1,), (1,), (3,), (9,)], "claim_id long"), NOW)
    assert sorted(map(tuple, report.collect())) == [(1, "closed"), (3, "unknown"), (9, "unknown")]
    assert [(r.claim_id, r.legacy_id, r.validity_to) for r in closed.collect()] == [(1, None, NOW)]


def test_audit_trail_tells_what_changed_between_versions(spark, table_of):
    day = lambda n: dt.datetime(2024, 1, n)
    version = lambda i, live, status, start, **more: {"claim_id": i, "legacy_id": live, "status": status, "validity_from": day(start)} | more
    claims = table_of("claims", [
        version(1, None, 16, 5, approved=Decimal("7.50"), validity_to=day(9)), version(8, 1, 2, 1, validity_to=day(3)), version(7, 1, 4, 3, validity_to=day(5)),
        version(2, None, 2, 1), version(5, 99, 2, 1), version(6, 99, 1, 2)])
    assert sorted(map(tuple, versions.audit_trail(claims).collect()), key=str) == [
        (1, 1, "approved", day(5), None, "7.50"), (1, 1, "deleted", day(9), None, None), (1, 1, "status", day(5), "4", "16"),
        (1, 7, "status", day(3), "2", "4"), (99, 6, "status", day(2), "2", "1")]


def test_claims_on_closed_products_only_are_no_indicator(spark, table_of):
    cases = {1: [("item", 1)], 2: [("item", 2)], 3: [("item", 2), ("item", 1)], 4: [("item", 1), ("service", 2)], 5: [("item", None)], 6: []}
    t = bundle(spark, table_of, claims=[{"claim_id": i, "facility_id": 1, "member_id": 1, "status": 4, "date_from": D(2024, 3, 1)} for i in cases],
               claim_lines=[{"line_id": 10 * i + n, "claim_id": i, "kind": k, "product_id": p} for i, found in cases.items() for n, (k, p) in enumerate(found)],
               insurees=[{"member_id": 1}], facilities=[{"facility_id": 1, "code": "H"}],
               products=[{"product_id": 1, "code": "open"}, {"product_id": 2, "code": "shut", "validity_to": NOW}])
    rows = {(r.row_kind, r.month): r.claims for r in reports.operational_indicators(t, 2024).filter("row_kind in ('detail', 'total')").collect()}
    assert rows == {("detail", 3): 2, ("total", None): 4}


def test_supervisor_reports(spark, table_of):
    claim = lambda i, member, facility, start, end, **more: {
        "claim_id": i, "member_id": member, "facility_id": facility, "status": 4, "date_from": start, "date_to": end, "icd_id": 5} | more
    t = bundle(spark, table_of, facilities=[{"facility_id": 1, "district_id": 3}],
               claims=[claim(1, 1, 1, D(2024, 1, 1), D(2024, 1, 5)), claim(2, 1, 2, D(2024, 1, 6), D(2024, 1, 8)), claim(3, 1, 1, D(2024, 2, 7), D(2024, 2, 9)),
                       claim(4, 1, 1, D(2024, 3, 11), D(2024, 3, 12)), claim(5, 1, 1, D(2024, 1, 4), None), claim(6, 2, 1, D(2024, 1, 4), None),
                       claim(7, 3, 1, D(2024, 1, 4), D(2023, 1, 1))],
               claim_lines=[{"line_id": i, "claim_id": c, "catalog_id": e, "price_asked": Decimal(p), "qty_provided": Decimal(1)}
                            for i, (c, e, p) in enumerate([(1, 9, 4), (1, 9, 4), (5, 9, 5), (5, 8, 5), (6, 9, 5), (2, 9, 5)])])
    assert [tuple(r) for r in oversight.double_billing(t).collect()] == [(1, 5, 9, 1, D(2024, 1, 4), True, Decimal("5.00"))]
    assert sorted(map(tuple, oversight.readmissions(t).collect())) == [(1, 2024, 2, 0, Decimal("0.00")), (2, 2024, 1, 1, Decimal("100.00"))]
    assert [tuple(r) for r in oversight.disease_alerts(t, D(2023, 1, 1)).collect()] == [(3, 5, D(2024, 1, 1), 3, 0.0)]
