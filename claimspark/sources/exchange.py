"""Claim exchange formats: XML documents from and to facilities, JSON statements, nested claim documents.

The XML format has one ``<Claim>`` element per claim with ``Details``
(dates as dd/MM/yyyy), ``Items``, ``Services`` and ``LabServices``; empty
optional fields, empty lists and zero prices are left out. Reading uses
Spark's XML support with a declared schema, so unreadable documents come
back as NULL rows instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.columns import round_money
from claimspark.operators.versions import fresh_ids, new_ids
from claimspark.session import materialize
from claimspark.sources.tables import ClaimTables

DATE_FORMAT = "dd/MM/yyyy"

# Element names of the exchange format, per line kind: list element, entry element.
LINE_ELEMENTS = {"item": ("Items", "Item"), "service": ("Services", "Service"), "lab": ("LabServices", "LabService")}

CLAIM_XML_SCHEMA = (
    "Details struct<ClaimDate:string, HFCode:string, ClaimAdmin:string, ClaimCode:string, CHFID:string, "
    "StartDate:string, EndDate:string, ICDCode:string, Comment:string, Total:string, ICDCode1:string, "
    "ICDCode2:string, ICDCode3:string, ICDCode4:string, VisitType:string, GuaranteeNo:string>, "
    + ", ".join(f"{lst} struct<{el}:array<struct<{el}Code:string, {el}Price:string, {el}Quantity:string>>>"
                for lst, el in LINE_ELEMENTS.values())
    + ", _corrupt_record string"
)


def _nonblank(c: F.Column) -> F.Column:
    return F.when(F.length(F.trim(c.cast("string"))) > 0, c.cast("string"))


def _entry_without_id(el: str):
    def entry(e):
        return F.struct(e[f"{el}Code"].alias(f"{el}Code"), e[f"{el}Price"].alias(f"{el}Price"),
                        e[f"{el}Quantity"].alias(f"{el}Quantity"))
    return entry


def claim_documents(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """The exchange structure of each claim: facility and member codes, dates, diagnoses and lines."""
    fac = t.small("facilities", t.current("facilities").select("facility_id", F.col("code").alias("_hf")))
    mem = t.current("insurees").select("member_id", F.col("number").alias("_chf"))
    codes = t.small("billables", t.current("billables").select("catalog_id", F.col("code").alias("_ccode")))
    lines = t.current_lines(claims).join(codes, "catalog_id", "left")
    per_kind = []
    for kind, (lst, el) in LINE_ELEMENTS.items():
        entry = F.struct(F.col("line_id"), F.col("_ccode").alias(f"{el}Code"),
                         F.when(F.col("price_asked") != 0, F.col("price_asked").cast("string")).alias(f"{el}Price"),
                         F.col("qty_provided").cast("string").alias(f"{el}Quantity"))
        per_kind.append(lines.filter(F.col("kind") == kind).groupBy("claim_id")
                        .agg(F.sort_array(F.collect_list(entry)).alias(f"_{kind}")))
    c = claims.join(fac, "facility_id", "left").join(mem, "member_id", "left")
    for p in per_kind:
        c = c.join(p, "claim_id", "left")
    details = F.struct(
        F.date_format("date_claimed", DATE_FORMAT).alias("ClaimDate"), F.col("_hf").alias("HFCode"),
        _nonblank(F.col("admin_id")).alias("ClaimAdmin"), F.col("code").alias("ClaimCode"),
        F.col("_chf").alias("CHFID"), F.date_format("date_from", DATE_FORMAT).alias("StartDate"),
        F.date_format("date_to", DATE_FORMAT).alias("EndDate"), F.col("icd_id").cast("string").alias("ICDCode"),
        _nonblank(F.col("explanation")).alias("Comment"), F.col("claimed").cast("string").alias("Total"),
        *[F.col(f"icd_{i}_id").cast("string").alias(f"ICDCode{i}") for i in range(1, 5)],
        _nonblank(F.col("visit_type")).alias("VisitType"), _nonblank(F.col("guarantee_id")).alias("GuaranteeNo"))
    lists = []
    for kind, (lst, el) in LINE_ELEMENTS.items():
        arr = F.transform(F.col(f"_{kind}"), _entry_without_id(el))
        lists.append(F.when(F.size(F.coalesce(f"_{kind}", F.array())) > 0, F.struct(arr.alias(el))).alias(lst))
    return c.select("claim_id", "code", F.struct(details.alias("Details"), *lists).alias("claim"))


def claim_xml(t: ClaimTables, claims: DataFrame) -> DataFrame:
    """One XML ``<Claim>`` text per claim (claim_id, code, xml)."""
    docs = claim_documents(t, claims)
    return docs.select("claim_id", "code", F.to_xml("claim", {"rowTag": "Claim"}).alias("xml"))


def export_claim_xml(t: ClaimTables, claims: DataFrame, path: str) -> DataFrame:
    """Write the claims as XML files (row tag ``Claim``) and return the documents."""
    docs = claim_documents(t, claims)
    docs.select("claim.*").write.mode("overwrite").format("xml").option("rowTag", "Claim").option(
        "rootTag", "Claims").save(path)
    return claim_xml(t, claims)


def parse_claim_xml(xml: DataFrame, column: str = "xml") -> DataFrame:
    """Parse ``<Claim>`` texts with the exchange schema into ``doc``; other columns stay.

    An unreadable text gives a ``doc`` with nothing but ``_corrupt_record``.
    """
    options = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"}
    parsed = xml.withColumn("doc", F.from_xml(F.col(column), CLAIM_XML_SCHEMA, options))
    damaged = F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull()
    fields = [F.when(~damaged, F.col(f"doc.{c}")).alias(c) for c in ("Details", *[lst for lst, _ in LINE_ELEMENTS.values()])]
    return parsed.withColumn("doc", F.struct(*fields, F.when(damaged, F.col(column)).alias("_corrupt_record"))).drop(column)


def read_claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``<Claim>`` element of the XML files in ``folder``, as text: file (its name) and xml.

    Files are cut at closing tags and never read whole. An element that lacks
    its own ends where the next one begins, so it spoils no other.
    """
    opening = r"<Claim[\s>]"
    parts = spark.read.text(folder, lineSep="</Claim>").select(
        F.col("_metadata.file_name").alias("file"), F.split("value", f"(?={opening})").alias("parts"))
    elements = parts.select("file", F.posexplode("parts").alias("at", "xml"), F.size("parts").alias("n"))
    closing = F.when(F.col("at") == F.col("n") - 1, "</Claim>").otherwise("")
    return elements.filter(F.col("xml").rlike(f"^{opening}")).select("file", F.concat("xml", closing).alias("xml"))


def import_claim_xml(xml: DataFrame, t: ClaimTables, column: str = "xml") -> tuple[DataFrame, DataFrame]:
    """Resolve imported claim documents against current rows.

    Returns per document its code, the lowest failing error (0 accepted):
    1 facility code unknown, 2 code already held or repeated in the input,
    3 member number unknown, 4 end before start, 6 zero or missing total,
    7 unknown item code, 8 unknown service code; -1 unreadable. Codes
    compare exactly; values that aren't dates or numbers count as missing.
    Also carries the resolved header and lines for writing, and the other
    columns of ``xml``.
    """
    carried = [c for c in xml.columns if c != column]
    # Written once, so that a document keeps its number in every frame derived from it.
    docs = materialize(parse_claim_xml(xml, column).select("doc.*", *carried).withColumn("_doc", F.monotonically_increasing_id()), "documents")
    d = docs.select("_doc", F.col("_corrupt_record").isNotNull().alias("_damaged"), *carried, "Details.*", *[F.col(f"{lst}.{el}").alias(f"_{kind}")
                                            for kind, (lst, el) in LINE_ELEMENTS.items()])
    fac = t.small("facilities", t.current("facilities").select(F.col("code").alias("HFCode"), "facility_id")
                  .dropDuplicates(["HFCode"]))
    mem = t.current("insurees").select(F.col("number").alias("CHFID"), "member_id").dropDuplicates(["CHFID"])
    held = t.current_claims().filter(F.col("code").isNotNull()).select(F.col("code").alias("ClaimCode")).distinct() \
        .withColumn("_held", F.lit(True))
    repeats = d.groupBy("ClaimCode").agg(F.count(F.lit(1)).alias("_copies"))
    entries = t.current("billables").select("kind", "code", "catalog_id")
    lines = d.select("_doc", F.explode(F.concat(
        F.transform(F.coalesce("_item", F.array()), lambda e: F.struct(
            F.lit("item").alias("kind"), e["ItemCode"].alias("code"), e["ItemPrice"].alias("price"),
            e["ItemQuantity"].alias("qty"))),
        F.transform(F.coalesce("_service", F.array()), lambda e: F.struct(
            F.lit("service").alias("kind"), e["ServiceCode"].alias("code"), e["ServicePrice"].alias("price"),
            e["ServiceQuantity"].alias("qty"))),
        F.transform(F.coalesce("_lab", F.array()), lambda e: F.struct(
            F.lit("lab").alias("kind"), e["LabServiceCode"].alias("code"), e["LabServicePrice"].alias("price"),
            e["LabServiceQuantity"].alias("qty"))))).alias("l")).select("_doc", "l.*")
    resolved = lines.withColumn("_ekind", F.when(F.col("kind") == "item", "item").otherwise("service")).join(
        t.small("billables", entries.select(F.col("kind").alias("_ekind"), "code", "catalog_id")),
        ["_ekind", "code"], "left")
    bad = resolved.groupBy("_doc").agg(
        F.bool_or((F.col("kind") == "item") & F.col("catalog_id").isNull()).alias("_bad_item"),
        F.bool_or((F.col("kind") != "item") & F.col("catalog_id").isNull()).alias("_bad_service"))
    day = lambda c: F.try_to_timestamp(F.col(c), F.lit(DATE_FORMAT)).cast("date")
    start, end = day("StartDate"), day("EndDate")
    total = F.col("Total").try_cast("decimal(18,2)")
    x = (d.join(fac, "HFCode", "left").join(mem, "CHFID", "left").join(held, "ClaimCode", "left")
         .join(repeats, "ClaimCode", "left").join(bad, "_doc", "left"))
    error = (F.when(F.col("_damaged"), -1)
             .when(F.col("facility_id").isNull(), 1)
             .when(F.coalesce("_held", F.lit(False)) | (F.col("_copies") > 1), 2)
             .when(F.col("member_id").isNull(), 3)
             .when(F.coalesce(end < start, F.lit(False)), 4)
             .when(F.coalesce(total, F.lit(0)) == 0, 6)
             .when(F.coalesce("_bad_item", F.lit(False)), 7)
             .when(F.coalesce("_bad_service", F.lit(False)), 8)
             .otherwise(0))
    return x.select("_doc", *carried, F.col("ClaimCode").alias("code"), error.alias("error"), "facility_id", "member_id",
                    start.alias("date_from"), end.alias("date_to"), day("ClaimDate").alias("date_claimed"),
                    F.col("ICDCode").try_cast("bigint").alias("icd_id"), total.alias("claimed"),
                    F.col("VisitType").alias("visit_type")), resolved


def imported_rows(t: ClaimTables, checked: DataFrame, resolved: DataFrame, now: dt.datetime):
    """New entered claims (status 2) and their lines (status 1) for the accepted documents."""
    ts = F.lit(now).cast("timestamp_ntz")
    ok = checked.filter(F.col("error") == 0)
    heads = new_ids(ok, "_doc", t.claims, "claim_id", out="claim_id")
    claims = heads.select(
        *[F.col(c) if c in heads.columns else F.lit(None).cast(tp).alias(c) for c, tp in t.claims.dtypes])
    claims = claims.withColumns({"uuid": F.md5(F.concat(F.lit("claim:"), F.col("claim_id").cast("string"))),
                                 "status": F.lit(2), "review_status": F.lit(1), "feedback_status": F.lit(1),
                                 "feedback_available": F.lit(False), "validity_from": ts})
    lines = resolved.join(heads.select("_doc", "claim_id"), "_doc").select(
        "claim_id", "kind", "catalog_id", F.col("qty").try_cast("decimal(18,2)").alias("qty_provided"),
        F.coalesce(F.col("price").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("price_asked"))
    lines = lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast(tp).alias(c)
                           for c, tp in t.claim_lines.dtypes])
    lines = fresh_ids(lines.drop("line_id"), t.claim_lines, "line_id", t.claims).withColumns(
        {"status": F.lit(1), "availability": F.lit(True), "validity_from": ts})
    return claims.select(*t.claims.columns), lines.select(*t.claim_lines.columns)


STATEMENT_LINE = "struct<line_id:bigint,catalog_code:string,qty_provided:decimal(18,2),price_asked:decimal(18,2)>"


def claim_statements(t: ClaimTables, claims: DataFrame | None = None) -> DataFrame:
    """One nested statement per current claim: facility, member, dates, diagnoses, claimed total and lines.

    Lines are grouped per claim and kind before the join, each list sorted by
    line id; a kind without lines gives an empty list.
    """
    claims = claims if claims is not None else t.current_claims()
    fac = t.small("facilities", t.current("facilities").select("facility_id", F.col("code").alias("facility_code")))
    mem = t.current("insurees").select("member_id", F.col("number").alias("member_number"))
    codes = t.small("billables", t.current("billables").select("catalog_id", F.col("code").alias("catalog_code")))
    lines = t.current_lines(claims).join(codes, "catalog_id", "left")
    entry = F.struct("line_id", "catalog_code", "qty_provided", "price_asked")
    per = lines.groupBy("claim_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("kind") == k, entry))).alias(f"{k}s") for k in ("item", "service", "lab")
    ])
    empty = F.array().cast(f"array<{STATEMENT_LINE}>")
    return (claims.join(fac, "facility_id", "left").join(mem, "member_id", "left").join(per, "claim_id", "left")
            .select("claim_id", "code", "facility_code", "member_number", "date_from", "date_to", "date_claimed",
                    F.array_compact(F.array("icd_id", "icd_1_id", "icd_2_id", "icd_3_id", "icd_4_id")).alias("icd_ids"),
                    "claimed", *[F.coalesce(f"{k}s", empty).alias(f"{k}s") for k in ("item", "service", "lab")]))


DOCUMENT_SCHEMA = (
    "uuid string, code string, member_id bigint, facility_id bigint, date_from date, date_to date, "
    "date_claimed date, icd_id bigint, claimed decimal(18,2), "
    "lines array<struct<line_id:bigint, kind:string, catalog_id:bigint, qty_provided:decimal(18,2), "
    "price_asked:decimal(18,2), components:array<struct<code:string, kind:string, qty_provided:double>>>>"
)


def flatten_claim_documents(docs: DataFrame, t: ClaimTables, column: str = "doc") -> dict[str, DataFrame]:
    """Split nested JSON claim documents into headers (status 2), lines (status 1) and components.

    Component codes resolve to the current catalogue entry with that code and
    kind; ``qty_displayed`` is the provided quantity with NULL or NaN as 0.
    """
    d = docs.select(F.from_json(F.col(column), DOCUMENT_SCHEMA).alias("d")).select("d.*")
    headers = d.drop("lines").withColumn("status", F.lit(2))
    lines = d.select(F.col("uuid").alias("claim_uuid"), F.explode(F.coalesce("lines", F.array())).alias("l")).select(
        "claim_uuid", "l.*").withColumn("status", F.lit(1))
    comps = lines.select("claim_uuid", "line_id", F.explode(F.coalesce("components", F.array())).alias("c")).select(
        "claim_uuid", "line_id", "c.*")
    entries = t.small("billables", t.current("billables").select("code", "kind", "catalog_id"))
    resolved = comps.join(entries, ["code", "kind"], "left").select(
        "claim_uuid", "line_id", "catalog_id",
        F.coalesce(F.nanvl(F.col("qty_provided"), F.lit(0.0)), F.lit(0.0)).cast("int").alias("qty_displayed"))
    return {"headers": headers, "lines": lines.drop("components"), "components": resolved}
