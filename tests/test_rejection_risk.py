"""Risk of rejection, learned from claims made up for these tests."""

import datetime as dt
import random

import pytest

from claimspark.operators.risk import rejection_risk
from claimspark.schemas import TABLE_DDL
from claimspark.sources.tables import ClaimTables

SPLIT = dt.date(2024, 1, 1)


@pytest.fixture
def risks(table_of, spark):
    """Risks by claim for made-up claims; all other tables are empty."""
    def of(claims):
        t = ClaimTables(spark, "", {name: table_of(name, claims if name == "claims" else []) for name in TABLE_DDL})
        return {r.claim_id: r for r in rejection_risk(t, SPLIT).collect()}
    return of


def made_up(n, rejected, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        row = {"claim_id": i, "facility_id": rng.randrange(8), "icd_id": rng.randrange(60), "visit_type": rng.choice("EOR"),
               "date_from": dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(500))}
        row["date_claimed"] = row["date_from"] + dt.timedelta(days=rng.randrange(9))
        row["status"] = rng.choice([2, 4]) if i % 5 == 0 else 1 if rejected(row, rng) else rng.choice([8, 16, 23])
        rows.append(row)
    return rows


def test_a_facility_that_is_always_rejected_stands_out(risks):
    rows = made_up(1500, lambda row, rng: row["facility_id"] == 3)
    found = risks(rows)
    waiting = {r["claim_id"] for r in rows if r["status"] in (2, 4)}
    late = {r["claim_id"] for r in rows if r["date_claimed"] >= SPLIT} - waiting
    assert set(found) == waiting | late
    assert {c for c, r in found.items() if r.held_out} == late
    mean = lambda values: sum(values) / len(values)
    bad = mean([found[r["claim_id"]].risk for r in rows if r["claim_id"] in found and r["facility_id"] == 3])
    good = mean([found[r["claim_id"]].risk for r in rows if r["claim_id"] in found and r["facility_id"] != 3])
    assert bad - good >= 0.5


def test_chance_alone_teaches_nothing(risks):
    rows = made_up(2500, lambda row, rng: rng.random() < 0.2)
    found = risks(rows)
    outcome = {r["claim_id"]: float(r["status"] == 1) for r in rows if r["status"] not in (2, 4)}
    learned = [outcome[r["claim_id"]] for r in rows if r["claim_id"] in outcome and r["date_claimed"] < SPLIT]
    share = sum(learned) / len(learned)
    late = [c for c in found if found[c].held_out]
    error = lambda risk: sum((risk(c) - outcome[c]) ** 2 for c in late)
    assert error(lambda c: found[c].risk) <= 1.05 * error(lambda c: share)


def test_without_both_outcomes_all_risks_are_equal(risks):
    day = dt.date(2023, 5, 1)
    waiting = {"claim_id": 1, "status": 2}
    assert risks([waiting])[1].risk == 0.5
    assert risks([waiting, {"claim_id": 2, "status": 1, "date_claimed": day}])[1].risk == 1.0
    assert risks([waiting, {"claim_id": 2, "status": 16, "date_claimed": day}])[1].risk == 0.0
    assert risks([]) == {}
