"""What is left of a cover, on small made-up tables."""

import datetime as dt
from decimal import Decimal

from claimspark import jobs
from claimspark.operators.finance import remaining_cover
from claimspark.schemas import TABLE_DDL
from claimspark.sources.tables import ClaimTables

DAY, SINCE = dt.date(2024, 12, 31), dt.datetime(2024, 1, 1)


def frame(spark, name, *rows):
    schema = spark.createDataFrame([], TABLE_DDL[name]).schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_remaining_cover_counts_every_posting(spark):
    span = {"effective_date": dt.date(2024, 1, 1), "expiry_date": dt.date(2025, 1, 1), "validity_from": SINCE}
    post = {"member_id": 7, "validity_from": SINCE}
    t = ClaimTables(spark, "", {
        "insuree_policies": frame(spark, "insuree_policies", *[{"insuree_policy_id": p, "member_id": 7, "policy_id": p} | span for p in (1, 2, 3)]),
        "policies": frame(spark, "policies", *[{"policy_id": p, "product_id": p, "status": 2, "start_date": dt.date(2024, 1, 1)} | span for p in (1, 2, 3)]),
        "products": frame(spark, "products",
                          {"product_id": 1, "ded_insuree": Decimal(50), "max_insuree": Decimal(100), "validity_from": SINCE},
                          {"product_id": 2, "validity_from": SINCE},
                          {"product_id": 3, "validity_from": dt.datetime(2025, 6, 1)}),
        # The first posting's claim has the member's own number.
        "ledger": frame(spark, "ledger", {"ledger_id": 1, "policy_id": 1, "claim_id": 7, "ded_g": Decimal(20), "rem_g": Decimal(30)} | post,
                        {"ledger_id": 2, "policy_id": 1, "claim_id": 8, "ded_g": Decimal(40), "rem_g": Decimal(30)} | post),
        "facilities": frame(spark, "facilities"),
    })
    assert sorted(map(tuple, remaining_cover(t, DAY).collect())) == [(7, 1, Decimal(0), Decimal(40)), (7, 2, Decimal(0), None)]


def test_added_amounts_sum_to_paid(spark, small_dir):
    rows = jobs.claims_development(spark, small_dir).orderBy("visit_month", "lag").collect()
    total = {}
    for row in rows:
        total[row.visit_month] = total.get(row.visit_month, 0) + row.added
        assert total[row.visit_month] == row.paid
