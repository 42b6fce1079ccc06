"""Claim attachments: intake of files and URLs, and delivery of payloads."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import materialize

DEFAULT_MIME = "application/x-binary"


def decoded(c: str | F.Column) -> F.Column:
    """Strictly base64-decoded bytes, NULL for NULL or invalid text."""
    return F.try_to_binary(F.col(c) if isinstance(c, str) else c, F.lit("base64"))


def host_allowed(host: F.Column, domains: list[str]) -> F.Column:
    """The URL host is an allowed domain or a subdomain of one (case-blind)."""
    h = F.lower(host)
    cond = F.lit(False)
    for d in domains:
        d = d.lower()
        cond = cond | (h == d) | h.endswith("." + d)
    return cond


def ingest_attachments(attachments: DataFrame, claims: DataFrame, now: dt.datetime,
                       allowed_domains: list[str]) -> DataFrame:
    """Judge current attachments of current claims: FILE or URL only, URL hosts on the allow-list,
    files valid base64; accepted files get a storage key ``yyyy/MM/dd/<claim>/<attachment>`` of the load date.
    """
    a = (attachments.filter(F.col("validity_to").isNull())
         .join(claims.filter(F.col("validity_to").isNull()).select("claim_id"), "claim_id", "left_semi"))
    scheme = F.lower(F.try_parse_url("url", F.lit("PROTOCOL")))
    host = F.try_parse_url("url", F.lit("HOST"))
    payload = decoded("document")
    is_url = F.col("general_type") == "URL"
    is_file = F.col("general_type") == "FILE"
    reason = (F.when(~(is_url | is_file), F.lit("type"))
              .when(is_url & ~F.coalesce(scheme.isin("http", "https") & (F.length(host) > 0), F.lit(False)), F.lit("url"))
              .when(is_url & ~host_allowed(host, allowed_domains), F.lit("domain"))
              .when(is_file & payload.isNull(), F.lit("base64")))
    key = storage_key(now)
    accepted = reason.isNull()
    return a.select(
        "attachment_id", "claim_id", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted & is_file, F.length(payload)).cast("int").alias("bytes"),
        F.when(accepted & is_file, key).alias("storage_key"),
        F.when(accepted & is_file, payload).alias("payload"))


def export_attachments(attachments: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Payload and MIME type of every current attachment; ``missing`` when there is none.

    ``files`` (attachment_id, payload) supplies payloads stored outside the
    table, e.g. read with ``spark.read.format("binaryFile")``.
    """
    a = attachments.filter(F.col("validity_to").isNull())
    payload = decoded("document")
    if files is not None:
        a = a.join(files.select("attachment_id", F.col("payload").alias("_file")), "attachment_id", "left")
        payload = F.coalesce(payload, F.col("_file"))
    return a.select("attachment_id", "filename", F.coalesce("mime", F.lit(DEFAULT_MIME)).alias("mime"),
                    payload.alias("payload"), payload.isNull().alias("missing"))


def attachment_types(attachments: DataFrame) -> DataFrame:
    """The attachment types in use: each pair of general_type and type with the lowest id it goes under."""
    known = attachments.filter(F.col("validity_to").isNull() & F.col("type").isNotNull() & F.col("type_id").isNotNull())
    return known.groupBy("general_type", "type").agg(F.min("type_id").alias("type_id"))


COPY_MARK = "~"  # between an attachment's id and the number of its closed copy


def closed_copies(attachments: DataFrame, edited: DataFrame, now: dt.datetime) -> DataFrame:
    """Closed copies of the current rows of ``edited`` under unused ids.

    Ids are text, so a copy takes its attachment's id, a mark and the number
    after the highest one used for that attachment so far.
    """
    parts = F.split("attachment_id", f"{COPY_MARK}(?=[0-9]{{1,9}}$)")
    used = (attachments.select(parts.alias("_p")).filter(F.size("_p") == 2)
            .groupBy(F.col("_p")[0].alias("attachment_id")).agg(F.max(F.col("_p")[1].cast("int")).alias("_last")))
    current = attachments.filter(F.col("validity_to").isNull()).join(edited.select("attachment_id"), "attachment_id", "left_semi")
    number = (F.coalesce("_last", F.lit(0)) + 1).cast("string")
    return current.join(used, "attachment_id", "left").withColumns({
        "attachment_id": F.concat("attachment_id", F.lit(COPY_MARK), number),
        "validity_to": F.lit(now).cast("timestamp_ntz")}).select(*attachments.columns)


def edit_attachments(attachments: DataFrame, edits: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Replace columns of current attachments by those sent, with the type looked up anew.

    ``edits`` has attachment_id and any other columns of the table but its
    validity; columns it lacks stay as stored. An edit is refused with error
    ``unknown`` (no such current attachment), ``general_type`` (neither FILE
    nor URL) or ``type`` (no attachment type of that name) and changes
    nothing. Names compare exactly. Of several edits of one attachment, the
    lowest counts. Returns the changed rows and one result row an attachment.
    """
    fields = [c for c in edits.columns if c != "attachment_id"]
    sent = edits.groupBy("attachment_id").agg(F.min(F.struct(F.lit(0).alias("_"), *fields)).alias("_new"))
    stored = attachments.filter(F.col("validity_to").isNull()).withColumn("_known", F.lit(True))
    new = sent.join(stored, "attachment_id", "left").withColumns({c: F.col(f"_new.{c}") for c in fields}).drop("_new", "type_id")
    new = new.join(attachment_types(attachments), ["general_type", "type"], "left")
    error = (F.when(F.col("_known").isNull(), "unknown")
             .when(~F.coalesce(F.col("general_type").isin("FILE", "URL"), F.lit(False)), "general_type")
             .when(F.col("type_id").isNull(), "type"))
    judged = materialize(new.withColumn("error", error), "edited_attachments")
    good = F.col("error").isNull()
    accepted = judged.filter(good).withColumn("validity_from", F.lit(now).cast("timestamp_ntz")).select(*attachments.columns)
    return {
        "claim_attachments": closed_copies(attachments, accepted, now).unionByName(accepted),
        "result": judged.select("attachment_id", F.when(good, F.col("type_id")).alias("type_id"),
                                F.when(good, F.col("title")).alias("title"), "error"),
    }


def storage_key(now: dt.datetime) -> F.Column:
    """Where an attachment loaded at ``now`` is filed: date, claim and attachment."""
    return F.concat_ws("/", F.lit(now.strftime("%Y/%m/%d")), F.col("claim_id").cast("string"), F.col("attachment_id"))


def _store(root: str):
    """The file system of ``root``, a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", root))


def write_files(payloads: DataFrame, root: str) -> DataFrame:
    """Write each row's ``payload`` as a file at ``url`` below ``root``; gives the rows without their payloads.

    Tasks write to a folder beside ``root`` and move a file to its place when
    it is complete, so a task that is stopped or repeated leaves no partial
    file below ``root``. ``root`` must be reachable from every executor.
    """

    def run(batches):
        store, base = _store(root)
        incoming = f"{base.rstrip('/')}-incoming"
        store.create_dir(incoming)
        for batch in batches:
            for url, payload in zip(batch.column("url").to_pylist(), batch.column("payload")):
                part, target = f"{incoming}/{uuid.uuid4().hex}", f"{base}/{url}"
                with store.open_output_stream(part) as out:
                    out.write(payload.as_buffer())
                store.create_dir(os.path.dirname(target))
                store.move(part, target)
            yield batch.select(["attachment_id", "url"])

    return materialize(payloads.select("attachment_id", "url", "payload").mapInArrow(run, "attachment_id string, url string"), "stored_files")


def read_files(stored: DataFrame, root: str) -> DataFrame:
    """The contents of the files that :func:`write_files` wrote: attachment_id, url and payload."""

    def run(batches):
        store, base = _store(root)
        for batch in batches:
            for row in range(len(batch)):
                with store.open_input_stream(f"{base}/{batch.column('url')[row].as_py()}") as file:
                    payload = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, payload], names=["attachment_id", "url", "payload"])

    return stored.select("attachment_id", "url").mapInArrow(run, "attachment_id string, url string, payload binary")


def store_attachment_files(attachments: DataFrame, root: str, now: dt.datetime) -> dict[str, DataFrame]:
    """Move attached documents out of the table into one file each below ``root``.

    Moved are current attachments of type FILE with valid base64, even an
    empty one. Their ``url`` becomes the file's path below ``root`` and their
    document NULL. The result tells each file's size and SHA-256 digest as
    read back. Repeated with the same ``now``, files are replaced by equal ones.
    """
    moved = attachments.filter(F.col("validity_to").isNull() & (F.col("general_type") == "FILE")).withColumns(
        {"payload": decoded("document"), "url": storage_key(now)}).filter("payload is not null")
    stored = write_files(moved, root)
    kept = attachments.drop("url").join(stored, "attachment_id").withColumn("document", F.lit(None).cast("string"))
    return {
        "claim_attachments": kept.filter(F.col("validity_to").isNull()).select(*attachments.columns),
        "result": read_files(stored, root).select(
            "attachment_id", "url", F.length("payload").cast("bigint").alias("bytes"), F.sha2("payload", 256).alias("sha256")),
    }
