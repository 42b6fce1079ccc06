"""Removing lines that many documents share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.joins import small
from claimspark.llm.batches import by_bytes, extended, with_columns
from claimspark.session import materialize

CHUNK = 1 << 16  # filter positions held in one row while filters are merged
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """A line without blanks at its ends, A-Z in lower case."""
    return line.strip(BLANKS).lower()


def long_keys(text: str | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text that have at least ``min_chars`` code points."""
    keys = {line_key(line) for line in (text or "").encode().split(b"\n") if len(line) >= min_chars}
    return {k for k in keys if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars)}


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter positions of each hash, one row a hash."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([hashes & mask, hashes >> np.uint64(64 - bits)], axis=1)


def repeat_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """A Bloom filter, as bits, of the long line keys that at least two rows of ``docs`` hold.

    Each task notes which positions its keys take in a filter of keys seen
    once, and which in one of keys seen twice. Where these lists meet, a
    position already taken in the first filter passes on to the second. Only
    the second, of ``2 ** bits`` bits, goes to the driver.
    """

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for t in batch.column("text") for k in long_keys(t.as_py(), min_chars)), np.uint64)
            hashes, counts = np.unique(hashes, return_counts=True)
            for times, own in ((1, hashes), (2, hashes[counts > 1])):
                at = np.unique(positions(own, bits))
                chunks, starts = np.unique(at // np.uint64(CHUNK), return_index=True)
                parts = np.split((at % np.uint64(CHUNK)).astype("<u2"), starts[1:]) if len(at) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks.astype(np.int32)), pa.array(np.full(len(chunks), times, np.int32)),
                     pa.array([p.tobytes() for p in parts], pa.binary())], names=["chunk", "times", "taken"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, times, taken in zip(*(batch.column(c).to_pylist() for c in ("chunk", "times", "taken"))):
                at = np.frombuffer(taken, "<u2")
                if chunk not in once:
                    once[chunk], twice[chunk] = np.zeros((2, CHUNK), bool)
                if times == 1:
                    twice[chunk][at] |= once[chunk][at]
                    once[chunk][at] = True
                else:
                    twice[chunk][at] = True
        for chunk, seen in twice.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(seen).tobytes()], pa.binary())],
                                             names=["chunk", "seen"])

    merged = (docs.select("text").mapInArrow(note, "chunk int, times int, taken binary")
              .repartition("chunk").mapInArrow(merge, "chunk int, seen binary"))
    found = np.zeros((max(1, (1 << bits) // CHUNK), CHUNK // 8), np.uint8)
    for row in merged.toLocalIterator():
        found[row.chunk] = np.frombuffer(row.seen, np.uint8)
    return found.ravel()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, bits: int = 26) -> DataFrame:
    """Take from ``docs(doc_id, text)`` the long lines that many documents share.

    A line whose key (see :func:`line_key`) has at least ``min_chars`` code
    points and occurs in at least ``min_docs`` documents stays only in the
    largest doc_id that holds it, with all its repeats there. Only lines that
    the filter of repeats suspects are shuffled, and these are counted by
    their whole key. The filter has ``2 ** bits`` bits at any input size: when
    it fills up more lines are shuffled, and the result stays the same.

    Returns every row of ``docs`` with the text that is left (a NULL text counts
    as one empty line), n_lines before and n_dropped. Columns of these names
    are replaced, and one named drops goes. Rows that
    share a doc_id count as one document; rows with a NULL doc_id keep all
    lines and count for nothing. An empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    known = docs.select("doc_id", "text").where("doc_id is not null")
    repeats = spark.sparkContext.broadcast(repeat_filter(known, min_chars, bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = [list(long_keys(t.as_py(), min_chars)) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
            keys = [k for own in found for k in own]
            at = positions(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)), bits).astype(np.int64)
            seen = (repeats.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, s in zip(keys, seen) if s], pa.binary()), batch.column("doc_id").take(pa.array(rows[seen]))],
                names=["key", "doc_id"])

    suspects = materialize(known.mapInArrow(suspect, f"key binary, doc_id {kind}"), "lines")
    # A line that very many documents hold would put all of them in one task of a shuffled join.
    shared = materialize(suspects.groupBy("key").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                         .where(F.col("n") >= min_docs), "shared_lines")
    drops = (suspects.join(small(shared), "key").where("doc_id <> keeper")
             .groupBy("doc_id").agg(F.collect_set("key").alias("drops")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("drops")):
                lines = (text.as_py() or "").encode().split(b"\n")
                gone = set(drop.as_py() or ())
                kept = [line for line in lines if line_key(line) not in gone] if gone else lines
                texts.append(b"\n".join(kept).decode())
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield with_columns(batch.drop_columns(["drops"]), {
                "text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    marked = docs.drop("drops").join(drops, "doc_id", "left")
    return marked.mapInArrow(strip, extended(marked.drop("drops").schema, "text string, n_lines bigint, n_dropped bigint"))


def documents_without_repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line counts of all documents, and the digest of what is left of each."""
    kept = drop_repeated_lines(spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
