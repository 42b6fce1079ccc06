"""Attachment intake and delivery on made-up rows."""

import base64
import datetime as dt

from claimspark.sources.attachments import export_attachments, ingest_attachments

ATT = ("attachment_id string, claim_id long, general_type string, url string, document string, mime string, "
       "filename string, validity_from timestamp_ntz, validity_to timestamp_ntz")


def test_intake_rules(spark):
    ok_doc = base64.b64encode(b"made-up scan bytes").decode()
    # Made-up attachments: a good file, a bad base64 text, an odd type spelling, URLs on and off the list.
    rows = [
        ("a1", 1, "FILE", None, ok_doc, "application/pdf", "s.pdf", None, None),
        ("a2", 1, "FILE", None, "not base64 !!", None, None, None, None),
        ("a3", 1, "file", None, ok_doc, None, None, None, None),
        ("a4", 1, "URL", "https://docs.clinic-net.test/x", None, None, None, None, None),
        ("a5", 1, "URL", "https://evil.example/clinic-net.test/x", None, None, None, None, None),
        ("a6", 1, "URL", "ftp://clinic-net.test/x", None, None, None, None, None),
        ("a7", 1, "URL", "https://clinic-net.test", None, None, None, None, None),
        ("a9", 1, "URL", "//clinic-net.test/x", None, None, None, None, None),
        ("a8", 2, "FILE", None, ok_doc, None, None, None, None),
    ]
    att = spark.createDataFrame(rows, ATT)
    claims = spark.createDataFrame([(1, None)], "claim_id long, validity_to timestamp_ntz")
    got = {r.attachment_id: r for r in ingest_attachments(att, claims, dt.datetime(2025, 1, 1),
                                                          ["clinic-net.test"]).collect()}
    assert set(got) == {"a1", "a2", "a3", "a4", "a5", "a6", "a7", "a9"}
    assert got["a1"].accepted and got["a1"].bytes == len(b"made-up scan bytes")
    assert got["a1"].storage_key == "2025/01/01/1/a1"
    assert [got[k].reason for k in ("a2", "a3", "a5", "a6", "a9")] == ["base64", "type", "domain", "url", "url"]
    assert got["a4"].accepted and got["a7"].accepted and got["a4"].storage_key is None


def test_delivery_marks_missing_payloads(spark):
    ok_doc = base64.b64encode(b"abc").decode()
    rows = [("a1", 1, "FILE", None, ok_doc, None, "f", None, None),
            ("a2", 1, "FILE", None, "%%%", "image/png", "g", None, None),
            ("a3", 1, "FILE", None, ok_doc, None, "h", None, dt.datetime(2024, 1, 1))]
    got = {r.attachment_id: r for r in export_attachments(spark.createDataFrame(rows, ATT)).collect()}
    assert set(got) == {"a1", "a2"}
    assert got["a1"].payload == b"abc" and got["a1"].mime == "application/x-binary" and not got["a1"].missing
    assert got["a2"].payload is None and got["a2"].missing and got["a2"].mime == "image/png"
