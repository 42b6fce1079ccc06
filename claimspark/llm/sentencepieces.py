"""SentencePiece encoding with byte spans in the original text, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes, lists

SPACE = "▁"  # stands for a blank in pieces
MODEL_FILE = "piece_bpe_32k.model"


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (field number, value) pairs of a serialised protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements in a model's compiled character map, by source bytes.

    The map is a double-array trie (its size in bytes, then 32-bit units)
    followed by the replacement strings, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
    strings = compiled[4 + size:]
    base = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found = {}
    open_nodes = [(base(units[0]), b"")]
    while open_nodes:
        node, source = open_nodes.pop()
        for byte in range(1, 256):
            child = node ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                below = child ^ base(units[child])
                if units[child] >> 8 & 1:
                    start = units[below] & 0x7FFFFFFF
                    found[source + bytes([byte])] = strings[start:strings.index(b"\0", start)]
                open_nodes.append((below, source + bytes([byte])))
    return found


class Normaliser(NamedTuple):
    """What a model does to a text before it looks for pieces."""

    replacements: dict[bytes, bytes]
    dummy_prefix: bool
    squeeze_blanks: bool

    def sources(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of the normalised text, where its source starts and ends in ``text``.

        At every place the longest known prefix is replaced, else one
        character is kept. Blanks count as the three bytes of their sign.
        """
        if not text:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        data = np.frombuffer(text, np.uint8)
        begins = np.arange(len(data))
        ends = begins + 1
        if self.replacements:
            data, begins, ends = self._replaced(text)
        if self.squeeze_blanks:
            blank = data == 32
            inner = np.cumsum(~blank)
            keep = ~blank | (np.append(True, ~blank[:-1]) & (inner > 0) & (inner < (inner[-1] if len(inner) else 0)))
            data, begins, ends = data[keep], begins[keep], ends[keep]
        wide = np.where(data == 32, len(SPACE.encode()), 1)
        begins, ends = np.repeat(begins, wide), np.repeat(ends, wide)
        if self.dummy_prefix and len(data):
            first = np.full(len(SPACE.encode()), begins[0])
            begins, ends = np.append(first, begins), np.append(first, ends)
        return begins, ends

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        longest = max(map(len, self.replacements))
        heads = {source[0] for source in self.replacements}
        out, begins, ends, at = bytearray(), [], [], 0
        while at < len(text):
            taken, new = 0, b""
            if text[at] in heads:
                taken = next((n for n in range(min(longest, len(text) - at), 0, -1) if text[at:at + n] in self.replacements), 0)
                new = self.replacements.get(text[at:at + taken], b"")
            if not taken:
                taken = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at:at + taken]
                begins += range(at, at + len(new))
                ends += range(at + 1, at + len(new) + 1)
            else:
                begins += [at] * len(new)
                ends += [at + taken] * len(new)
            out += new
            at += taken
        return np.frombuffer(bytes(out), np.uint8), np.array(begins, np.int64), np.array(ends, np.int64)


class PieceCodec:
    """The library's encoder and decoder for one model, with spans."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(field for k, v in message_fields(model) if k == 3 for field in message_fields(v))
        self.normaliser = Normaliser(character_map(spec.get(2, b"")), bool(spec.get(3, 1)), bool(spec.get(4, 1)))
        self.unknown = self.processor.unk_id()
        self.widths = np.array([1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).encode())
                                for i in range(self.processor.get_piece_size())])

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every piece, as byte offsets in the UTF-8 text."""
        begins, ends = self.normaliser.sources(text.encode())
        widths = self.widths[ids]
        if self.unknown in ids:
            widths = np.array([len(p.encode()) if i == self.unknown else w for p, i, w in
                               zip(self.processor.encode(text, out_type=str), ids.tolist(), widths.tolist())])
        upto = np.cumsum(widths)
        return begins[upto - widths], ends[upto - 1]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the text of every row of ``docs(doc_id, text)`` and decode the ids again.

    Returns doc_id, ids, begins, ends (one entry a piece; the piece came from
    those bytes of the text) and decoded. No begin or end ids are added. A
    NULL text counts as empty and gives empty lists. Rows are independent:
    repeated rows and NULL ids stay, and an empty table gives no rows.
    Further columns are ignored. Texts are taken whole; a task holds a few
    megabytes of text, or one text, at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in by_bytes(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = codec.processor.encode(texts, num_threads=1)
            decoded = codec.processor.decode(found, num_threads=1)
            parts = [np.array(ids, np.int32) for ids in found]
            sizes = np.array([len(ids) for ids in parts])
            begins, ends = (np.concatenate(x) for x in zip(*map(codec.spans, texts, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(np.concatenate(parts), sizes, pa.int32()), lists(begins.astype(np.int32), sizes, pa.int32()),
                 lists(ends.astype(np.int32), sizes, pa.int32()), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "begins", "ends", "decoded"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string")


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding, and of the bytes that each piece came from."""
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    return encode_and_decode(docs, read_model()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.concat_ws(",", F.col("begins").cast("array<string>"), F.col("ends").cast("array<string>")), 256).alias("spans_sha256"))
