"""A compressed archive of token ids: adaptive range coding in independent blocks.

The archive is a Parquet table with one row per stripe of neighbouring
documents. A stripe's ids are cut into blocks of ``BLOCK`` ids. Each block
starts with an empty model, carries a checksum and can be decoded alone; the
blocks of a stripe are coded side by side, one vector lane each.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes, lists
from claimspark.llm.byte_words import ColumnEncoder
from claimspark.llm.units import UnitEncoder
from claimspark.session import materialize

BLOCK = 4096          # ids in a block
LANES = 768           # blocks that make up a stripe, coded side by side
SEEN_FROM = 64        # ids after which earlier ids of the block give the order-0 prediction
WORD = np.uint64(32)  # bits of an output word
LEAST = np.uint64(1 << 32)
WIDE_IDS = 1 << 20    # from this bound on, settled words are moved before a new id, too
VOCABULARY_FILE = "byte_bpe_50k.json"

STRIPES = ("part int, stripe int, doc_ids array<bigint>, sizes array<int>, "
           "counts array<int>, checksums array<bigint>, blocks array<binary>")


class RangeEncoder:
    """Range encoder with 32-bit output words, one lane a block."""

    def __init__(self, lanes: int, most: int):
        self.low = np.zeros(lanes, np.uint64)
        self.width = np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
        self.carry = np.zeros(lanes, bool)
        self.words = np.zeros((most + 2, lanes), np.uint32)
        self.carries, self.moved = np.zeros((2, most + 2, lanes), bool)
        self.row = 0

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        """Go on with the part of the range from ``start`` on."""
        self.low += start
        self.carry |= self.low < start
        self.width = width

    def settle(self) -> None:
        """Move a word out of each lane whose range has become narrow."""
        narrow = np.less(self.width, LEAST, out=self.moved[self.row])
        self._write()
        self.carry &= ~narrow
        shift = narrow * WORD
        self.low <<= shift
        self.width <<= shift

    def _write(self) -> None:
        np.right_shift(self.low, WORD, out=self.words[self.row], casting="unsafe")
        self.carries[self.row] = self.carry
        self.row += 1

    def finish(self) -> list[bytes]:
        for _ in range(2):
            self.moved[self.row] = True
            self._write()
            self.low <<= WORD
            self.carry[:] = False
        moved = self.moved.T
        flat, carry = self.words.T[moved], self.carries.T[moved]
        while carry.any():  # a carry belongs to the word before
            flat[:-1] += carry[1:]
            carry[:-1], carry[-1] = carry[1:] & (flat[:-1] == 0), False
        return [part.astype("<u4").tobytes() for part in np.split(flat, np.cumsum(moved.sum(axis=1))[:-1])]


class RangeDecoder:
    """Reads what :class:`RangeEncoder` wrote; ``code`` is the place within the range."""

    def __init__(self, blocks: list[bytes]):
        self.words = np.frombuffer(b"".join([*blocks, bytes(8)]), "<u4").astype(np.uint64)
        sizes = np.array([len(block) // 4 for block in blocks])
        self.at = np.cumsum(sizes) - sizes + 2
        self.code = self.words[self.at - 2] << WORD | self.words[self.at - 1]
        self.width = np.full(len(blocks), np.iinfo(np.uint64).max, np.uint64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self.code -= start
        self.width = width

    def settle(self) -> None:
        narrow = self.width < LEAST
        shift = narrow * WORD
        self.width <<= shift
        self.code <<= shift
        self.code |= self.words.take(self.at, mode="clip") * narrow
        self.at += narrow


class Mixture:
    """Predicts the next id of every lane from its last two, its last one and all earlier ids.

    Order 2 and order 1 each name the id that followed the same context
    before, with a confidence from 0 to 3. Order 0 gives ids by their counts
    in the block so far, renewed whenever the block has doubled. How much of
    the code range each order gets, and how much is left for new ids, is
    learned for each pair of confidences.
    """

    SLOT_BITS = 10
    SHARE_BITS, RATE = np.uint64(15), 5
    FIRST = np.array([0, 5461, 10923, 21845], np.int16)     # where the shares begin in an empty model
    # Where they would begin if one order were always right; each of the others keeps a little.
    GOALS = np.array([[0] + [64 * k if k <= order else (1 << 15) - 64 * (4 - k) for k in (1, 2, 3)] for order in range(4)], np.int16)
    RUN_BITS, ID_BITS = np.uint64(12), np.uint64(24)
    RUN = np.uint64((1 << 12) - 1)

    def __init__(self, lanes: int, bound: int):
        self.lanes, self.bound = lanes, np.uint64(bound)
        self.lane = np.arange(lanes)
        self.table = np.full(2 * lanes << self.SLOT_BITS, -4, np.int32)    # id * 4 + confidence
        self.tables = np.arange(2 * lanes, dtype=np.uint64).reshape(2, lanes) << np.uint64(self.SLOT_BITS)
        self.shares = np.tile(self.FIRST, (lanes * 16, 1)).view(np.int64).ravel()
        self.goals = self.GOALS.view(np.int64).ravel()
        self.context = np.zeros((2, lanes), np.uint64)
        self.starts = np.zeros((5, lanes), np.uint64)
        self.seen = np.full((lanes, 1), np.iinfo(np.uint64).max)           # id, start and length of its run
        self.begun, self.begun_bits = 1, np.uint64(0)

    def learn_counts(self, history: np.ndarray) -> None:
        """Sort each lane's ids so far; equal ids form one run, whose length is their count."""
        seen = np.sort(np.ascontiguousarray(history.T), axis=1)
        lanes, n = seen.shape
        places = np.arange(n, dtype=np.int16)
        new = np.ones((lanes, n + 1), bool)
        np.not_equal(seen[:, 1:], seen[:, :-1], out=new[:, 1:-1])
        first = np.maximum.accumulate(places * new[:, :-1], axis=1)
        last = np.minimum.accumulate(np.where(new[:, 1:], places, np.int16(n))[:, ::-1], axis=1)[:, ::-1]
        self.seen = seen.astype(np.uint64) << self.ID_BITS
        self.seen |= first.astype(np.uint64) << self.RUN_BITS
        self.seen |= (last - first + 1).astype(np.uint64)
        self.begun, self.begun_bits = n, np.uint64(n.bit_length() - 1)

    def find_counts(self, ahead: np.ndarray) -> np.ndarray:
        """An entry of ``seen`` for each id ahead: its own if it has one and no other id hides it."""
        places, table = np.arange(self.seen.shape[1]), np.zeros(1 << 16, np.int64)
        found = np.empty(ahead.shape, np.uint64)
        for lane, seen in enumerate(self.seen):
            table[(seen >> self.ID_BITS).view(np.int64) & len(table) - 1] = places
            found[:, lane] = seen.take(table.take(ahead[:, lane] & len(table) - 1))
        return found

    def look(self, width: np.ndarray) -> None:
        """Find both predictions and where each order's share of ``width`` starts."""
        slots = self.context * np.uint64(0x9E3779B97F4A7C15)
        slots >>= np.uint64(64 - self.SLOT_BITS)
        slots += self.tables
        self.slots = slots.view(np.int64)
        self.found = self.table.take(self.slots)
        self.named, self.trust = self.found >> 2, self.found & 3
        self.state = self.lane * 16 + (self.trust[0] * 4 + self.trust[1])
        self.now = self.shares.take(self.state)
        np.multiply(width >> self.SHARE_BITS, self.now.view(np.uint16).reshape(-1, 4).T, out=self.starts[:4])
        self.starts[4] = width

    def share(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the share of each lane's ``order``."""
        at = order * self.lanes + self.lane
        start = self.starts.take(at)
        return start, self.starts.take(at + self.lanes) - start

    def unit(self, width: np.ndarray, new: np.ndarray) -> np.ndarray:
        """The part of ``width`` for a single new id, or for one earlier id."""
        return np.where(new, width // self.bound, width >> self.begun_bits)

    def update(self, ids: np.ndarray, order: np.ndarray) -> None:
        goal, now = self.goals.take(order).view(np.int16), self.now.view(np.int16)
        goal -= now
        goal >>= self.RATE
        now += goal
        self.shares[self.state] = self.now
        kept = np.where(self.trust > 1, self.found & -4 | 1, ids.astype(np.int32) << 2)
        self.table[self.slots] = np.where(self.named == ids, self.found + (self.trust < 3), kept)
        self.context[0] = self.context[1] << WORD | ids.view(np.uint64)
        self.context[1] = ids.view(np.uint64)


def encode_blocks(ids: np.ndarray, bound: int) -> list[bytes]:
    """Code ``ids`` (a row a block, all below ``bound``)."""
    ids = np.ascontiguousarray(ids.T, np.int32)
    steps, lanes = ids.shape
    model, coder = Mixture(lanes, bound), RangeEncoder(lanes, steps * (1 + (bound > WIDE_IDS)))
    begun, counts = 0, np.broadcast_to(model.seen.T, (SEEN_FROM, lanes))
    for t in range(steps):
        if t >= SEEN_FROM and t & (t - 1) == 0:
            model.learn_counts(ids[:t])
            begun, counts = t, model.find_counts(ids[t:2 * t])
        model.look(coder.width)
        now, count = ids[t].astype(np.int64), counts[t - begun]
        own = now.view(np.uint64)
        known = count >> model.ID_BITS == own
        named = model.named == now
        order = np.where(named[0], 0, np.where(named[1], 1, 3 - known))
        coder.narrow(*model.share(order))
        if bound > WIDE_IDS:
            coder.settle()
        exact, new = order < 2, order == 3
        unit = model.unit(coder.width, new)
        start = np.where(new, own, count >> model.RUN_BITS & model.RUN)
        size = np.where(new, np.uint64(1), count & model.RUN)
        coder.narrow(unit * start * ~exact, np.where(exact, coder.width, unit * size))
        coder.settle()
        model.update(now, order)
    return coder.finish()


def decode_blocks(blocks: list[bytes], steps: int, bound: int) -> np.ndarray:
    """The ids of ``blocks``, each with ``steps`` ids."""
    lanes = len(blocks)
    model, coder = Mixture(lanes, bound), RangeDecoder(blocks)
    ids = np.zeros((steps, lanes), np.int32)
    for t in range(steps):
        if t >= SEEN_FROM and t & (t - 1) == 0:
            model.learn_counts(ids[:t])
        model.look(coder.width)
        order = (coder.code >= model.starts[1:4]).sum(axis=0)
        coder.narrow(*model.share(order))
        if bound > WIDE_IDS:
            coder.settle()
        exact, new = order < 2, order == 3
        unit = model.unit(coder.width, new)
        place = coder.code // unit
        count = model.seen.take(np.minimum(place, np.uint64(model.begun - 1)).view(np.int64) + model.lane * model.begun)
        start = np.where(new, place, count >> model.RUN_BITS & model.RUN)
        size = np.where(new, np.uint64(1), count & model.RUN)
        coder.narrow(unit * start * ~exact, np.where(exact, coder.width, unit * size))
        coder.settle()
        now = np.where(new, place, count >> model.ID_BITS).view(np.int64)
        now = np.where(exact, np.where(order == 0, model.named[0], model.named[1]), now)
        ids[t] = now
        model.update(now, order)
    return ids.T


def pack(ids: np.ndarray, bound: int) -> tuple[list[int], list[int], list[bytes]]:
    """Blocks of a stripe: their counts of ids, their bytes and the checksums of these."""
    steps = min(BLOCK, len(ids))
    rows = -(-len(ids) // steps)
    blocks = []
    for at, stop in _groups(rows):
        part = np.zeros((stop - at) * steps, np.int32)
        own = ids[at * steps:stop * steps]
        part[:len(own)] = own
        blocks += encode_blocks(part.reshape(-1, steps), bound)
    counts = [min(steps, len(ids) - row * steps) for row in range(rows)]
    checksums = [zlib.crc32(block) for block in blocks]
    return counts, checksums, blocks


def _groups(rows: int) -> list[tuple[int, int]]:
    """Cut ``rows`` blocks into equal groups of less than two times ``LANES``."""
    edges = np.linspace(0, rows, max(1, rows // LANES) + 1).astype(int).tolist()
    return list(zip(edges[:-1], edges[1:]))


def unpack(counts: list[int], checksums: list[int], blocks: list[bytes], bound: int) -> np.ndarray:
    """The ids of a stripe. Raises ValueError if a block doesn't match its checksum."""
    if [zlib.crc32(block) for block in blocks] != list(checksums):
        raise ValueError("a block of the archive is damaged")
    found = [np.zeros(0, np.uint32)]
    for at, stop in _groups(len(blocks)):
        rows = decode_blocks(blocks[at:stop], max(counts), bound)
        found += [row[:count].astype("<u4") for row, count in zip(rows, counts[at:stop])]
    return np.concatenate(found)


def byte_pair_encoder(vocabulary: str) -> UnitEncoder:
    """The byte-level tokenizer of a tokenizers file.

    Its split pattern always parts two words at the blank between them, and
    none of its special tokens, which texts may spell out, holds a blank.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return UnitEncoder(encode, re.compile(r"(?<=\S)(?= \S)"))


def write_archive(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write their ids as an archive in ascending doc_id order.

    Every document ends with ``end_id``; a NULL text counts as empty and has
    the end id alone. NULL ids come first, rows with equal ids stay, next to
    each other in no set order. An empty table gives an empty archive. Returns
    the written table of stripes, in which (part, stripe) is the order.
    """
    bound = id_bound(vocabulary, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, stripe, held, ids, sizes, doc_ids = TaskContext.get().partitionId(), 0, 0, [], [], []
        encoder = ColumnEncoder(vocabulary)

        def row() -> pa.RecordBatch:
            counts, checksums, blocks = pack(np.concatenate(ids), bound)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([stripe], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([counts], pa.list_(pa.int32())),
                pa.array([checksums], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                names=["part", "stripe", "doc_ids", "sizes", "counts", "checksums", "blocks"])

        for batch in by_bytes(batches):
            own, n = encoder.encode(batch.column("text"))
            ids.append(np.insert(own, np.cumsum(n), end_id))
            sizes.append((n + 1).astype(np.int32))
            doc_ids += batch.column("doc_id").to_pylist()
            held += len(ids[-1])
            if held >= BLOCK * LANES:
                yield row()
                stripe, held, ids, sizes, doc_ids = stripe + 1, 0, [], [], []
        if ids:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, STRIPES), "ids")


def id_bound(vocabulary: str, end_id: int) -> int:
    """One more than the largest id that can occur."""
    model = json.loads(vocabulary)
    return max(end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens", []))) + 1


def read_archive(archive: DataFrame, bound: int) -> DataFrame:
    """The documents of an archive: doc_id, start (ids of all documents before it) and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch.column(name)[row].as_py()
                sizes = np.array(get("sizes"), np.int64)
                ids = unpack(get("counts"), get("checksums"), get("blocks"), bound)
                yield pa.RecordBatch.from_arrays([
                    pa.array(get("doc_ids"), pa.int64()), pa.array(get("before") + np.cumsum(sizes) - sizes, pa.int64()),
                    lists(ids.astype(np.int32), sizes, pa.int32())], names=["doc_id", "start", "ids"])

    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)
    sized = archive.select("part", "stripe", total.alias("n"))
    before = lambda n, *by: F.coalesce(F.sum(n).over(
        Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("part").agg(F.sum("n").alias("n")).select("part", before("n", "part").alias("earlier"))
    starts = (sized.withColumn("within", before("n", "part", "stripe")).join(parts, "part")
              .select("part", "stripe", (F.col("earlier") + F.col("within")).alias("before")))
    return archive.join(starts, ["part", "stripe"]).mapInArrow(run, "doc_id bigint, start bigint, ids array<int>")


def id_checksums(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            flat = memoryview(ids.values.to_numpy().astype("<i4", copy=False))
            checks = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(checks, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def document_ids(spark: SparkSession, path: str) -> DataFrame:
    """Write the ids of all documents to an archive, read it back and describe each document's ids."""
    vocabulary = read_vocabulary()
    archive = write_archive(spark.read.parquet(os.path.join(path, "documents.parquet")), vocabulary)
    return id_checksums(read_archive(archive, id_bound(vocabulary, 0)))
