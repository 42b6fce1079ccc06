"""Positions at a size where range limits are sampled, code padding, imports and shared budgets."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimspark.functions.ranking import global_position, group_position
from claimspark.plans.valuation import without_replaced_rows
from claimspark.sources.exchange import import_claim_xml
from claimspark.sources.tables import ClaimTables


def test_positions_have_no_gaps_or_repeats(spark):
    n = 200_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("key"), (F.col("id") % 3).alias("g"), F.repeat(F.lit("wide"), 20).alias("pad"))
    found = global_position(rows, [F.col("key")]).agg(
        F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (n, 1, n)
    for row in group_position(rows, ["g"], [F.col("key")]).groupBy("g").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("top")).collect():
        assert row.n == row.d == row.top


def test_equal_imported_lines_both_stay_and_codes_keep_their_blanks(spark, small_dir):
    # A claim document made up for the test.
    item = "<Item><ItemCode>X1</ItemCode><ItemPrice>5</ItemPrice><ItemQuantity>1</ItemQuantity></Item>"
    text = f"<Claim><Details><ClaimCode>new-1 </ClaimCode><Total>10</Total></Details><Items>{item}{item}</Items></Claim>"
    checked, lines = import_claim_xml(spark.createDataFrame([(text,)], "xml string"), ClaimTables(spark, small_dir))
    assert checked.first().code == "new-1 "
    assert [(r.code, r.kind) for r in lines.collect()] == [("X1", "item")] * 2


def test_rows_that_a_batch_replaces_do_not_count_as_prior_use(spark):
    """A ceiling of 100, claims of 60 and 60, stored rows of 60 and 40: the second claim starts from nothing stored."""
    day = dt.date(2024, 5, 1)
    claims = spark.createDataFrame([(1, 7, day), (2, 7, day), (4, 8, day)], "claim_id long, member_id long, date_claimed date")
    sums = "ded_g decimal(18,2), ded_ip decimal(18,2), ded_op decimal(18,2), rem_g decimal(18,2), rem_ip decimal(18,2), rem_op decimal(18,2)"
    ledger = spark.createDataFrame(
        [(5, c, 7, None, None, None, None, Decimal(v), None, Decimal(v)) for c, v in ((1, 60), (2, 40), (3, 9))]
        # A row without a member never counted for one, so it isn't taken out either.
        + [(5, 1, None, None, None, None, None, Decimal(30), None, Decimal(30))],
        f"policy_id long, claim_id long, member_id long, validity_to timestamp_ntz, {sums}")
    terms = spark.createDataFrame(
        [(c, 5, Decimal(0), "g", None, Decimal(prior), "g", scope) for c, prior, scope in ((1, 49, "policy"), (2, 69, "insuree"), (4, 139, "policy"))],
        "claim_id long, policy_id long, ded_prior decimal(18,2), ded_group string, ded_scope string, "
        "ceiling_prior decimal(18,2), ceiling_group string, ceiling_scope string")
    found = {r.claim_id: r.ceiling_prior for r in without_replaced_rows(terms, claims, ledger).collect()}
    assert found == {1: 49, 2: 9, 4: 9}
