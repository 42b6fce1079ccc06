"""Batch plans on the smallest data set, against brute-force and window versions."""

import datetime as dt
import os

from pyspark.sql import functions as F
from claimspark.plans import valuation as PV
from claimspark.sources.tables import ClaimTables
from claimspark.streaming import check_ins as ST
from claimspark.streaming import claim_versions as CV
from claimspark.operators.workflow import flag_frequent_visits


def same_rows(a, b):
    cols = a.columns
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    ra = sorted((tuple(r) for r in a.select(*cols).collect()), key=key)
    rb = sorted((tuple(r) for r in b.select(*cols).collect()), key=key)
    return ra == rb


def test_ordered_valuation_equals_window_plan_on_unshared_policies(spark, small_dir):
    t = ClaimTables(spark, small_dir)
    batch = t.current_claims((4,))
    ordered = PV.value_in_order(t, batch)
    window = PV.value_independently(t, batch)
    shared = (ordered.select("policy_id", "claim_id").distinct().groupBy("policy_id").count()
              .filter("count > 1").select("policy_id"))
    cols = ["line_id", "deducted", "value", "kept", "paid", "exceeded"]
    a = ordered.join(shared, "policy_id", "left_anti").select(*cols)
    b = window.join(shared, "policy_id", "left_anti").select(*cols)
    assert a.count() > 0
    assert same_rows(a, b)


def test_stream_counts_equal_batch_counts(spark, small_dir, tmp_path):
    t = ClaimTables(spark, small_dir)
    got = ST.run_visit_counts(spark, os.path.join(small_dir, "check_ins*.parquet"), str(tmp_path / "o"),
                              str(tmp_path / "ck"))
    expected = (t.check_ins.dropDuplicates(["check_in_id"]).groupBy("facility_id", F.to_date("check_in_at").alias("day"))
                .agg(F.countDistinct("check_in_id").alias("visits"), F.countDistinct("member_id").alias("members")))
    assert same_rows(got, expected)
    # A restart on the same checkpoint reads nothing new and changes nothing.
    again = ST.run_visit_counts(spark, os.path.join(small_dir, "check_ins*.parquet"), str(tmp_path / "o"),
                                str(tmp_path / "ck"))
    assert same_rows(again, expected)


def test_stream_flags_equal_batch_flags(spark, small_dir, tmp_path):
    t = ClaimTables(spark, small_dir)
    claims = t.current_claims((19, 20))
    got = ST.run_check_in_flags(spark, os.path.join(small_dir, "check_ins*.parquet"), claims, str(tmp_path / "o"),
                                str(tmp_path / "ck"))
    expected = flag_frequent_visits(claims, t.check_ins)
    assert same_rows(got, expected)


def test_claim_version_merge_equals_batch_merge(spark, small_dir, tmp_path):
    t = ClaimTables(spark, small_dir)
    got = CV.merge_claim_versions(spark, os.path.join(small_dir, "claims*.parquet"), str(tmp_path / "o"),
                                  str(tmp_path / "ck"))
    expected = CV.merge_rows(t.claims)
    assert same_rows(got, expected)
