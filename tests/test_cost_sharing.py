"""Cost-sharing terms on made-up products and ledger rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from claimspark.operators.pricing import cost_sharing_terms
from claimspark.schemas import TABLE_DDL
from claimspark.sources.tables import ClaimTables


def _products(spark, **values):
    schema = spark.createDataFrame([], TABLE_DDL["products"]).schema
    row = {f.name: None for f in schema.fields}
    row.update(product_id=1, code="P1", name="plan", ceiling_interpretation="I", benefits=[], **values)
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def _context(spark, members):
    rows = [(i, 10, 100 + i, 1, False, m) for i, m in enumerate(members)]
    return spark.createDataFrame(rows, "claim_id long, policy_id long, member_id long, version_id long, "
                                       "hospital_visit boolean, members long")


def test_policy_ceiling_grows_with_family_size(spark):
    products = _products(spark, threshold=4, max_policy=Decimal("1000"), max_policy_extra_member=Decimal("200"),
                         max_ceiling_policy=Decimal("1500"))
    t = ClaimTables(spark, "unused", {"products": products})
    ledger = spark.createDataFrame([], TABLE_DDL["ledger"])
    got = cost_sharing_terms(t, _context(spark, [4, 6, 8]), ledger).orderBy("claim_id").collect()
    assert [r.ceiling for r in got] == [Decimal("1000.00"), Decimal("1400.00"), Decimal("1500.00")]


def test_prior_use_leaves_out_the_claims_own_rows(spark):
    products = _products(spark, ded_policy=Decimal("300"), max_insuree=Decimal("5000"))
    t = ClaimTables(spark, "unused", {"products": products})
    schema = spark.createDataFrame([], TABLE_DDL["ledger"]).schema
    base = {f.name: None for f in schema.fields}
    rows = []
    # Made-up ledger: member 100 posted on two other claims, member 101 on one, the claim itself on one.
    for lid, member, claim, ded, rem in [(1, 100, 50, "40", "700"), (2, 100, 51, "10", "300"),
                                         (3, 101, 52, "25", "90"), (4, 100, 0, "99", "999")]:
        r = dict(base, ledger_id=lid, policy_id=10, member_id=member, claim_id=claim, ded_g=Decimal(ded),
                 rem_g=Decimal(rem))
        rows.append(tuple(r[f.name] for f in schema.fields))
    ledger = spark.createDataFrame(rows, schema).withColumn("validity_from", F.current_timestamp().cast("timestamp_ntz"))
    ctx = _context(spark, [3])
    got = cost_sharing_terms(t, ctx, ledger).collect()[0]
    assert (got.deductible, got.ded_prior) == (Decimal("300.00"), Decimal("75.00"))
    assert (got.ceiling, got.ceiling_prior) == (Decimal("5000.00"), Decimal("1000.00"))
