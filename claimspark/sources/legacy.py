"""Claims and their lines from a database in its old layout: old names, and a table for each kind of line."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.schemas import TABLE_DDL

# Old column names by today's. Columns that the old tables lack are NULL.
VERSION_COLUMNS = {"validity_from": "ValidityFrom", "validity_to": "ValidityTo", "legacy_id": "LegacyID"}

CLAIM_COLUMNS = {
    "claim_id": "ClaimID", "uuid": "ClaimUUID", "code": "ClaimCode", "member_id": "InsureeID", "facility_id": "HFID",
    "admin_id": "ClaimAdminId", "status": "ClaimStatus", "category": "ClaimCategory", "date_from": "DateFrom",
    "date_to": "DateTo", "date_claimed": "DateClaimed", "date_processed": "DateProcessed", "icd_id": "ICDID",
    "icd_1_id": "ICDID1", "icd_2_id": "ICDID2", "icd_3_id": "ICDID3", "icd_4_id": "ICDID4", "visit_type": "VisitType",
    "care_type": "CareType", "claimed": "Claimed", "approved": "Approved", "reinsured": "Reinsured", "valuated": "Valuated",
    "remunerated": "Remunerated", "review_status": "ReviewStatus", "feedback_status": "FeedbackStatus",
    "approval_status": "ApprovalStatus", "rejection_reason": "RejectionReason", "rejection_note": "RejectionNote",
    "feedback_available": "Feedback", "pre_authorization": "pre_authorization", "restore_id": "RestoredClaim",
    "batch_run_id": "RunID", "refer_from_id": "ReferFrom", "refer_to_id": "ReferTo", "referral_date": "ReferralDate",
    "referral_code": "referral_code", "referral_reason": "ReferralReason", "follow_up_issued_date": "FollowUpIssuedDate",
    "submit_stamp": "SubmitStamp", "process_stamp": "ProcessStamp", "guarantee_id": "GuaranteeId",
    "explanation": "Explanation", "adjustment": "Adjustment", "patient_condition": "patient_condition", "json_ext": "JsonExt",
} | VERSION_COLUMNS

LINE_COLUMNS = {
    "claim_id": "ClaimID", "product_id": "ProdID", "policy_id": "PolicyID", "availability": "availability",
    "qty_provided": "QtyProvided", "qty_approved": "QtyApproved", "price_asked": "PriceAsked",
    "price_adjusted": "PriceAdjusted", "price_approved": "PriceApproved", "price_valuated": "PriceValuated",
    "limitation": "Limitation", "limitation_value": "LimitationValue", "price_origin": "PriceOrigin",
    "remunerated_amount": "RemuneratedAmount", "deductible_amount": "DeductableAmount",
    "exceed_ceiling_amount": "ExceedCeilingAmount", "exceed_ceiling_amount_category": "ExceedCeilingAmountCategory",
    "rejection_reason": "RejectionReason", "explanation": "Explanation", "justification": "Justification",
} | VERSION_COLUMNS

# Per kind of line: its table and the columns that only this table has.
LINE_TABLES = {
    "item": ("tblClaimItems", {"line_id": "ClaimItemID", "catalog_id": "ItemID", "status": "ClaimItemStatus"}),
    "service": ("tblClaimServices", {"line_id": "ClaimServiceID", "catalog_id": "ServiceID", "status": "ClaimServiceStatus"}),
    "lab": ("tblClaimLabServices", {
        "line_id": "ClaimLabServiceID", "catalog_id": "LabServiceID", "status": "ClaimLabServiceStatus", "lab_result": "LabResult",
        "specimen_type": "SpecimenType", "collection_date": "CollectionDate", "result_date": "ResultDate"}),
}

# Per kind of component of a service line: its table and columns.
COMPONENT_TABLES = {
    "item": ("tblClaimServicesItems", {
        "component_id": "idCsi", "line_id": "ClaimServiceID", "catalog_id": "ItemID", "qty_provided": "qty_provided",
        "qty_displayed": "qty_displayed", "price_asked": "price"}),
    "service": ("tblClaimServicesService", {
        "component_id": "idCss", "line_id": "claimServiceID", "catalog_id": "ServiceId", "qty_provided": "qty_provided",
        "qty_displayed": "qty_displayed", "price_asked": "price"}),
}


def read_renamed(spark: SparkSession, folder: str, table: str, columns: dict[str, str]) -> DataFrame:
    """A Parquet table with its columns under today's names; columns that the file lacks are NULL.

    Old databases differ in the case of column names, so names compare without it.
    """
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    stored = {c.lower(): c for c in rows.columns}
    return rows.select(*[(F.col(f"`{stored[old.lower()]}`") if old.lower() in stored else F.lit(None)).alias(new)
                         for new, old in columns.items()])


def _typed(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` under the declared columns and types of ``table``, missing columns NULL."""
    declared = rows.sparkSession.createDataFrame([], TABLE_DDL[table])
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(tp).alias(c) for c, tp in declared.dtypes])


def legacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """``tblClaim`` as the table of claims, all versions; rows delivered twice count once."""
    return _typed(read_renamed(spark, folder, "tblClaim", CLAIM_COLUMNS), "claims").dropDuplicates(["claim_id"])


def legacy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The three old line tables as one table of lines, all versions, services with their components.

    Each table numbers its own rows, so a line is known by kind and line_id.
    Rows and components delivered twice count once; the closed copies of a
    line may repeat the ids of its components.
    """
    parts = None
    for kind, (table, columns) in COMPONENT_TABLES.items():
        rows = read_renamed(spark, folder, table, columns).dropDuplicates(["line_id", "component_id"]).withColumn("kind", F.lit(kind))
        parts = rows if parts is None else parts.unionByName(rows)
    entry = F.struct("component_id", "kind", "catalog_id", "qty_provided", "qty_displayed", "price_asked")
    per_line = parts.groupBy("line_id").agg(F.sort_array(F.collect_list(entry)).alias("components"))
    lines = None
    for kind, (table, columns) in LINE_TABLES.items():
        rows = read_renamed(spark, folder, table, LINE_COLUMNS | columns).dropDuplicates(["line_id"]).withColumn("kind", F.lit(kind))
        if kind == "service":
            rows = rows.join(per_line, "line_id", "left")
        lines = rows if lines is None else lines.unionByName(rows, allowMissingColumns=True)
    return _typed(lines, "claim_lines")


def load_legacy_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Take over an old database: claims and lines in today's layout, and a summary row per line."""
    claims, lines = legacy_claims(spark, folder), legacy_lines(spark, folder)
    owners = claims.select("claim_id", "facility_id", F.col("status").alias("claim_status"))
    summary = lines.join(owners, "claim_id", "left").select(
        "kind", "line_id", "claim_id", "catalog_id", "facility_id", "claim_status", "deductible_amount", "specimen_type",
        F.size(F.coalesce("components", F.array())).alias("parts"))
    return {"claims": claims, "claim_lines": lines, "result": summary}
