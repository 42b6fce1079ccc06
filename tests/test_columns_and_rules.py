"""Column logic and single rules on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimspark.functions.columns import eth_month, eth_year, take
from claimspark.functions.ranking import global_position, group_position
from claimspark.operators import search as Q
from claimspark.operators import workflow as W


def test_ethiopian_period(spark):
    cases = [("2023-09-11", 2015, 13), ("2023-09-12", 2016, 1), ("2024-01-01", 2016, 4),
             ("2024-09-10", 2016, 13), ("2024-09-11", 2017, 1)]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string").select(F.to_date("d").alias("d"))
    got = df.select(eth_year(F.col("d")).alias("y"), eth_month(F.col("d")).alias("m")).collect()
    assert [(r.y, r.m) for r in got] == [(c[1], c[2]) for c in cases]


def test_take_splits_a_budget(spark):
    df = spark.createDataFrame([(100, 100), (300, 400), (400, 800)], "x int, c int")
    got = df.select(take(F.col("x"), F.lit(150), F.col("c")).alias("t")).collect()
    assert [r.t for r in got] == [100, 50, 0]


def test_json_containment_respects_types(spark):
    # Made-up extension texts, including a string "2", a non-object and unparsable text.
    rows = [(1, '{"scheme": {"tier": 2}, "x": 1}'), (2, '{"scheme": {"tier": "2"}}'), (3, '[1, 2]'),
            (4, '{"scheme": {"tier": 2.0}}'), (5, 'not json'), (6, None), (7, '{"scheme": {"tier": 3}}')]
    df = spark.createDataFrame(rows, "claim_id long, json_ext string")
    got = sorted(r.claim_id for r in Q.claims_matching_json(df, {"scheme": {"tier": 2}}).collect())
    assert got == [1, 4]


def test_visible_statuses(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 23), (4, 8)], "claim_id long, status int")
    assert sorted(r.claim_id for r in Q.visible_statuses(df, [2, 4, 16]).collect()) == [1, 2]
    assert [r.claim_id for r in Q.visible_statuses(df, [2, 4, 16], statuses=[23]).collect()] == [3]
    with pytest.raises(Q.StatusRequestError):
        Q.visible_statuses(df, [2, 4, 16], statuses=[8])
    with pytest.raises(Q.StatusRequestError):
        Q.visible_statuses(df, [2, 4, 16], status=2, statuses=[4])


def test_frequent_visits_window(spark):
    day = dt.date(2024, 3, 31)
    claims = spark.createDataFrame([(1, 7, day), (2, 8, day)], "claim_id long, member_id long, date_from date")
    ins = [(1, 7, dt.datetime(2024, 3, 31, 23, 59)), (2, 7, dt.datetime(2024, 3, 10)),
           (3, 7, dt.datetime(2024, 3, 1, 0, 0)), (3, 7, dt.datetime(2024, 3, 1, 0, 0)),
           (4, 8, dt.datetime(2024, 3, 31)), (5, 8, dt.datetime(2024, 3, 20)), (6, 8, dt.datetime(2024, 2, 29, 23))]
    check_ins = spark.createDataFrame(ins, "check_in_id long, member_id long, check_in_at timestamp_ntz")
    got = {r.claim_id: (r.check_ins, r.flagged) for r in W.flag_frequent_visits(claims, check_ins).collect()}
    assert got == {1: (3, True), 2: (2, False)}


def rows_made(df, kind):
    """How many rows the plan's nodes of one kind made while ``df`` was collected."""
    df.collect()
    nodes, made = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif "QueryStage" in name:
            nodes.append(node.plan())
        else:
            made += node.metrics().apply("numOutputRows").value() if name == kind else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return made


def test_frequent_visits_send_a_claim_at_most_twice(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(100)]
    claims = spark.createDataFrame([(n, n % 2, day) for n, day in enumerate(days)], "claim_id long, member_id long, date_from date")
    check_ins = spark.createDataFrame([(n, n % 2, dt.datetime.combine(day, dt.time(23))) for n, day in enumerate(days)],
                                      "check_in_id long, member_id long, check_in_at timestamp_ntz")
    flags = W.flag_frequent_visits(claims, check_ins)
    assert 100 <= rows_made(flags, "Generate") <= 200
    assert {r.claim_id: r.check_ins for r in flags.collect()} == {n: min(n, 30) // 2 + 1 for n in range(100)}


def test_high_amounts(spark):
    df = spark.createDataFrame([(1, Decimal("10000.00")), (2, Decimal("10000.01")), (3, None)],
                               "claim_id long, claimed decimal(18,2)")
    got = {r.claim_id: r.flagged for r in W.flag_high_amounts(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_transitions(spark):
    claims = spark.createDataFrame([(1, 2, None), (2, 19, None), (3, 16, None), (4, 8, None)],
                                   "claim_id long, status int, validity_to timestamp_ntz")
    req = spark.createDataFrame([(1, 19), (2, 4), (3, 23), (4, 16), (1, 4)], "claim_id long, to_status int")
    got = {(r.claim_id, r.to_status): r.allowed for r in W.check_transitions(req, claims).collect()}
    assert got == {(1, 19): True, (2, 4): True, (3, 23): True, (4, 16): False, (1, 4): False}


def test_global_position_matches_a_sort(spark):
    rows = [(i, (i * 7919) % 13, None if i % 5 == 0 else f"k{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, a int, b string")
    order = [F.col("a").asc(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    got = [r.id for r in global_position(df, order, partitions=4).orderBy("position").collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or "", r[0]))]
    assert got == expected


def test_group_position_matches_a_window_with_a_hot_group(spark):
    # Group 0 holds most rows, so it spans several range partitions; a null group and null order values too.
    rows = [(i, 0 if i % 4 else (None if i % 9 == 0 else i % 3 + 1), None if i % 11 == 0 else (i * 31) % 17)
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g int, a int")
    got = {r.id: r.position for r in group_position(df, ["g"], [F.col("a"), F.col("id")], partitions=5).collect()}
    w = Window.partitionBy("g").orderBy("a", "id")
    expected = {r.id: r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == expected and len(got) == len(rows)


def test_page_claims(spark):
    df = spark.createDataFrame([(i, Decimal(i % 7), dt.date(2024, 1, 1 + i % 20)) for i in range(1, 51)] +
                               [(99, None, dt.date(2024, 1, 1))], "claim_id long, claimed decimal(18,2), date_from date")
    page = Q.page_claims(df, ["-claimed", "date_from", "claim_id"], first=10, offset=40).orderBy("position").collect()
    assert [r.position for r in page] == list(range(41, 51))
    assert 99 not in [r.claim_id for r in page]
    assert all(r.total == 51 for r in page)
    last = Q.page_claims(df, ["-claimed", "date_from", "claim_id"], first=10, offset=50).collect()
    assert [(r.claim_id, r.position) for r in last] == [(99, 51)]


def test_feedback_prompts_pick_the_lowest_officer_with_a_phone(spark):
    from claimspark.sources.tables import ClaimTables

    # Made-up members, officers and villages for the test; village 10 has many officers.
    insurees = spark.createDataFrame(
        [(1, 10, 50, None), (2, None, 60, None), (3, 70, None, None), (4, 10, 10, dt.datetime(2024, 1, 1))],
        "member_id long, village_id long, family_location_id long, validity_to timestamp_ntz")
    officers = spark.createDataFrame(
        [(i, None if i == 5 else f"555-{i}", dt.datetime(2024, 1, 1) if i == 4 else None) for i in range(3, 30)] +
        [(2, "555-2", None)], "officer_id long, phone string, validity_to timestamp_ntz")
    villages = spark.createDataFrame(
        [(i, 10) for i in range(4, 30)] + [(2, 60), (3, 50)], "officer_id long, location_id long")
    selected = spark.createDataFrame([(100, 1), (101, 2), (102, 3), (103, 9)], "claim_id long, member_id long")
    t = ClaimTables(spark, "unused", {"insurees": insurees})
    now = dt.datetime(2024, 6, 1)
    got = {r.claim_id: (r.officer_id, r.phone, r.error)
           for r in W.feedback_prompts(t, selected, officers, villages, now).collect()}
    # Member 1 lives in village 10 (officers 4..29, 4 closed, 5 without phone) and family location 50 (officer 3).
    assert got == {100: (3, "555-3", None), 101: (2, "555-2", None), 102: (None, None, "no officer"),
                   103: (None, None, "no officer")}


def test_search_officers_ignores_case(spark):
    officers = spark.createDataFrame(
        [("E001", "Abebe", "Kebede"), ("X-ab", "Tesfaye", "Alemu"), ("E003", "Girma", "Haile")],
        "code string, last_name string, other_names string")
    assert sorted(r.code for r in Q.search_officers(officers, "AB").collect()) == ["E001", "X-ab"]
