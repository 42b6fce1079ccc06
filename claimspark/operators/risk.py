"""Which waiting claims are likely to be rejected, learned from those decided before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.config import CHECKED, ENTERED, PROCESSED, REIMBURSED, REJECTED, VALUATED
from claimspark.functions.columns import target_date
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables

ACCEPTED = (PROCESSED, VALUATED, REIMBURSED)

GROUPS = ["facility", "level", "diagnosis", "visit_type", "care_type", "gender", "age"]
AMOUNTS = ["lines", "asked", "above_price", "delay"]


def entry_features(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """What is known of each claim at its entry: ``GROUPS`` as text, ``AMOUNTS`` on scales of about 1.

    Approved quantities and prices, line statuses and categories are written
    later and left out. What a claim lacks is NULL.
    """
    prices = t.small("billables", t.current("billables").select("catalog_id", F.col("price").alias("_price")))
    levels = t.small("facilities", t.current("facilities").select("facility_id", "level"))
    asked = F.col("price_asked") * F.col("qty_provided")
    bills = t.current_lines(claims).join(prices, "catalog_id", "left").groupBy("claim_id").agg(
        F.log1p(F.count(F.lit(1))).alias("lines"),
        (F.log1p(F.greatest(F.sum(asked), F.lit(0)).cast("double")) / 10).alias("asked"),
        F.avg((F.col("price_asked") > F.col("_price")).cast("int")).alias("above_price"))
    members = t.current("insurees").select("member_id", "dob", "gender")
    delay = F.greatest(F.datediff("date_claimed", target_date()), F.lit(0))
    return (claims.join(members, "member_id", "left").join(levels, "facility_id", "left").join(bills, "claim_id", "left")
            .select("claim_id", F.col("facility_id").cast("string").alias("facility"), "level",
                    F.col("icd_id").cast("string").alias("diagnosis"), "visit_type", "care_type", "gender",
                    F.floor(F.months_between(target_date(), "dob") / 120).cast("string").alias("age"),
                    "lines", "asked", "above_price", (F.log1p(delay) / 3).alias("delay")))


def rejection_risk(t: ClaimTables, held_out_from: dt.date, bins: int = 1 << 14, caution: float = 5.0) -> DataFrame:
    """The estimated chance of rejection of every waiting claim, and of decided ones held out to judge the estimates.

    A logistic model learns from the decided claims dated before
    ``held_out_from``. Facilities, diagnoses and other groups are hashed into
    ``bins`` features, so that the model stays as small however many there
    are. ``caution`` holds groups with few claims close to the average: it is
    the precision of a normal prior on each group's effect. Without both
    rejected and accepted claims to learn from, everyone's risk is the
    rejected share, or a half if there are none at all.

    Returns claim_id, held_out and risk.
    """
    status = F.col("status")
    claims = t.current_claims((ENTERED, CHECKED, REJECTED, *ACCEPTED))
    decided = ~status.isin(ENTERED, CHECKED)
    marks = claims.select("claim_id", F.when(decided, (status == REJECTED).cast("double")).alias("rejected"),
                          (decided & F.coalesce(F.col("date_claimed") >= F.lit(held_out_from), F.lit(False))).alias("held_out"))
    known = materialize(entry_features(t, claims).join(marks, "claim_id"), "entry_features")
    learned = known.where("rejected is not null and not held_out")
    asked = known.where("rejected is null or held_out")
    n, share = learned.agg(F.count(F.lit(1)), F.avg("rejected")).first()
    if share in (None, 0.0, 1.0):
        return asked.select("claim_id", "held_out", F.lit(0.5 if share is None else share).alias("risk"))
    hashed = FeatureHasher(inputCols=GROUPS + AMOUNTS, outputCol="features", numFeatures=bins)
    model = LogisticRegression(labelCol="rejected", regParam=caution / n, standardization=False).fit(hashed.transform(learned))
    return model.transform(hashed.transform(asked)).select(
        "claim_id", "held_out", vector_to_array("probability")[1].alias("risk"))
