"""Attachment edits and files, folders of claim files and the old database layout, on made-up rows."""

import base64
import datetime as dt
import hashlib
import os
from decimal import Decimal

from pyspark.sql import functions as F

from claimspark.sources import attachments, exchange, legacy
from claimspark.sources.tables import ClaimTables

NOW = dt.datetime(2025, 1, 1)


def test_edited_attachments_keep_a_copy_under_an_unused_id(spark, table_of):
    row = lambda i, **more: {"attachment_id": i, "claim_id": 1, "general_type": "FILE", "type": "scan", "title": "old"} | more
    stored = table_of("claim_attachments", [
        row("a", type_id=7), row("a~4", type_id=3), row("b"), row("c", type="other"), row("d", general_type="file"), row("e", type=None),
        row("a~5", validity_to=dt.datetime(2024, 1, 1), type="other", type_id=1)])
    edits = spark.createDataFrame([(i, f"new {i}") for i in ("a", "a~4", "b", "c", "d", "e", "x")], "attachment_id string, title string")
    changes = attachments.edit_attachments(stored, edits, NOW)
    assert {r.attachment_id: tuple(r)[1:] for r in changes["result"].collect()} == {
        "a": (3, "new a", None), "a~4": (3, "new a~4", None), "b": (3, "new b", None), "c": (None, None, "type"),
        "d": (None, None, "general_type"), "e": (None, None, "type"), "x": (None, None, "unknown")}
    written = {r.attachment_id: (r.title, r.type_id, r.validity_to) for r in changes["claim_attachments"].collect()}
    assert written == {"a": ("new a", 3, None), "a~4": ("new a~4", 3, None), "b": ("new b", 3, None),
                       "a~6": ("old", 7, NOW), "a~4~1": ("old", 3, NOW), "b~1": ("old", None, NOW)}


def test_documents_become_files_that_read_back_whole(spark, table_of, tmp_path):
    payloads = {"a": b"made-up scan", "b": b"made-up scan", "c": b"", "_d": bytes(range(256)) * 300}
    row = lambda i, document, **more: {"attachment_id": i, "claim_id": 5, "general_type": "FILE", "url": "u", "document": document} | more
    good = [row(i, base64.b64encode(p).decode()) for i, p in payloads.items()]
    others = [row("bad", "%%%"), row("none", None), row("url", "QQ==", general_type="URL"), row("closed", "QQ==", validity_to=NOW)]
    root = tmp_path / "files"
    for _ in range(2):  # the second turn replaces every file by an equal one
        changes = attachments.store_attachment_files(table_of("claim_attachments", good + others), str(root), NOW)
        found = {r.attachment_id: (r.url, r.bytes, r.sha256) for r in changes["result"].collect()}
        assert found == {i: (f"2025/01/01/5/{i}", len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()}
        files = {os.path.relpath(os.path.join(at, name), root) for at, _, names in os.walk(root) for name in names}
        assert files == {url for url, *_ in found.values()}
    assert {(r.attachment_id, r.url, r.document) for r in changes["claim_attachments"].collect()} == {
        (i, f"2025/01/01/5/{i}", None) for i in payloads}


def test_damaged_claims_spoil_neither_their_file_nor_the_job(spark, table_of, tmp_path):
    # Claim files made up for the test, some of them deliberately damaged.
    claim = lambda code, **values: "<Claim><Details>" + "".join(
        f"<{k}>{v}</{k}>" for k, v in {"ClaimCode": code, "HFCode": "H1", "CHFID": "M1", "Total": "10", "StartDate": "01/02/2024",
                                       "EndDate": "02/02/2024"}.items() | values.items() if v is not None) + "</Details></Claim>"
    unclosed_details = claim("n1").replace("</Details>", "")
    unclosed_claim = claim("n2").replace("</Claim>", "")
    (tmp_path / "a.xml").write_text("<?xml version='1.0'?>\n<Claims>\n" + "\n".join([
        claim("one"), unclosed_details, claim(" two "), unclosed_claim, claim("twice")]) + "\n</Claims>\n")
    (tmp_path / "b.xml").write_text("<Claims>" + "".join([
        claim("twice"), claim(None), claim("icd", ICDCode="A09"), claim("held")]) + "</Claims>")
    (tmp_path / "c.xml").write_text("<Claims>" + claim("total").replace("<Total>10", "<Total>ten")
                                    + claim("day").replace("02/02/2024", "31/02/2024") + claim("nowhere").replace("H1", "H2") + "</Claims>")
    (tmp_path / "empty.xml").write_text("<Claims></Claims>")
    t = ClaimTables(spark, "unused", {
        "facilities": table_of("facilities", [{"facility_id": 1, "code": "H1"}]), "billables": table_of("billables", []),
        "insurees": table_of("insurees", [{"member_id": 1, "number": "M1"}]), "claim_lines": table_of("claim_lines", []),
        "claims": table_of("claims", [{"claim_id": 7, "code": "held"}])})
    checked, resolved = exchange.import_claim_xml(exchange.read_claim_files(spark, str(tmp_path)), t)
    found = sorted((r.file, r.code or "", r.error) for r in checked.collect())
    assert found == [("a.xml", "", -1), ("a.xml", "", -1), ("a.xml", " two ", 0), ("a.xml", "one", 0), ("a.xml", "twice", 2),
                     ("b.xml", "", 0), ("b.xml", "held", 2), ("b.xml", "icd", 0), ("b.xml", "twice", 2),
                     ("c.xml", "day", 0), ("c.xml", "nowhere", 1), ("c.xml", "total", 6)]
    claims, _ = exchange.imported_rows(t, checked, resolved, NOW)
    uuids = [r.uuid for r in claims.collect()]
    assert len(uuids) == 5 == len(set(uuids)) and None not in uuids


def test_old_tables_read_under_todays_names(spark, tmp_path):
    def write(name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / f"{name}.parquet"))

    write("tblClaim", [(1, 5, 16), (1, 5, 16)], "CLAIMID int, HFID int, ClaimStatus smallint")
    write("tblClaimItems", [(1, 1, 70, Decimal("1.5"))] * 2, "ClaimItemID int, ClaimID int, ItemID int, DeductableAmount decimal(18,2)")
    write("tblClaimServices", [(1, 1, 80), (2, 9, 81)], "ClaimServiceID int, ClaimID int, ServiceID int")
    write("tblClaimLabServices", [(1, 1, 90, "blood")], "ClaimLabServiceID int, ClaimID int, LabServiceID int, SpecimenType string")
    write("tblClaimServicesItems", [(1, 1, 70, 2), (2, 1, 71, 3), (2, 1, 71, 3)], "idCsi int, ClaimServiceID int, ItemID int, qty_provided int")
    write("tblClaimServicesService", [(1, 1, 82, 1)], "idCss int, claimServiceID int, ServiceId int, qty_provided int")
    loaded = legacy.load_legacy_tables(spark, str(tmp_path))
    assert {tuple(r) for r in loaded["result"].collect()} == {
        ("item", 1, 1, 70, 5, 16, Decimal("1.50"), None, 0), ("service", 1, 1, 80, 5, 16, None, None, 3),
        ("service", 2, 9, 81, None, None, None, None, 0), ("lab", 1, 1, 90, 5, 16, None, "blood", 0)}
    assert loaded["claim_lines"].count() == 4 and loaded["claims"].count() == 1
    parts = loaded["claim_lines"].filter(F.size("components") > 0).first().components
    assert [(p.component_id, p.kind, p.catalog_id, p.qty_provided) for p in parts] == [(1, "item", 70, 2), (1, "service", 82, 1), (2, "item", 71, 3)]
