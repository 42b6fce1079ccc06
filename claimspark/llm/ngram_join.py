"""Linking near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions.joins import small
from claimspark.llm.batches import by_bytes, lists
from claimspark.llm.components import connected_components
from claimspark.session import materialize

KEYS = 32          # a pair that links shares none of its keys with probability 2 ** -KEYS at most
TILE = 2048        # sets compared in one task, at most
TILE_SHINGLES = 2_000_000  # and how many shingles these have, unless one set has more
BITS = 1024        # of a set's bitmap signature
MIX = np.uint64(0xBF58476D1CE4E5B9)
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, (2, KEYS * 8), np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * MIX
    return values ^ values >> np.uint64(29)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's runs of ``n`` words.

    Words are parted by ASCII blanks, A-Z in lower case. A text with fewer
    words has its whole sequence as one run; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    # A word's hash is the sum of its bytes, each scrambled with its place in the word.
    places = np.arange(len(data)) - np.repeat(starts, [len(w) + 1 for w in words])
    hashes = mixed(np.add.reduceat(mixed(data.astype(np.uint64) + (places.astype(np.uint64) + np.uint64(1) << np.uint64(8))), starts))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = mixed(runs * np.uint64(3) + hashes[k:k + len(runs)])
    return np.unique(runs)


def set_id(hashes: np.ndarray) -> int | None:
    """A 64-bit hash that stands for a whole set; None for an empty one."""
    if not len(hashes):
        return None
    both = np.array([np.bitwise_xor.reduce(mixed(hashes)), hashes.sum()], np.uint64)
    return int(mixed(both[:1] + mixed(both[1:])).view(np.int64)[0])


def tile_keys(hashes: np.ndarray, least: float) -> np.ndarray:
    """``KEYS`` hashes of a set, of which similar sets share some.

    A key combines so many minima of the set under different orders that two
    sets of Jaccard similarity ``least`` agree on it at least half the time.
    """
    width = max(1, min(8, int(math.log(0.5) / math.log(least)))) if least < 1 else 8
    minima = np.full(KEYS * width, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 512):
        part = (hashes[at:at + 512] ^ FACTORS[0, :len(minima), None]) * FACTORS[1, :len(minima), None]
        np.minimum(minima, part.min(axis=1), out=minima)
    keys = np.arange(KEYS, dtype=np.uint64)
    for column in minima.reshape(KEYS, width).T:
        keys = mixed(keys * np.uint64(3) + column)
    return keys


def bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[hashes % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.uint64)


def links_in_tile(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of one that it is joined to by links among ``sets``.

    Sets of fitting size are held against each other's bitmaps. A bit that one
    set has and the other lacks stands for a shingle that they don't share, so
    bit counts bound the overlap from above; only pairs that may still reach
    the threshold have their sorted hashes intersected. Sets that are joined
    already are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    maps = np.array([bitmap(s) for s in sets])
    root = np.arange(len(sets))
    left = np.argsort(-sizes, kind="stable")
    while len(left):
        seed, left = left[0], left[1:]
        reached = [seed]
        while reached and len(left):
            one = reached.pop()
            own, other = sizes[one], sizes[left]
            most = np.minimum(own - np.bitwise_count(maps[one] & ~maps[left]).sum(axis=1, dtype=np.int64),
                              other - np.bitwise_count(maps[left] & ~maps[one]).sum(axis=1, dtype=np.int64))
            near = np.flatnonzero(100 * most >= percent * (own + other - most))
            linked = []
            for k in near:
                other_set = sets[left[k]]
                place = np.minimum(np.searchsorted(sets[one], other_set), own - 1)
                both = int((sets[one][place] == other_set).sum())
                if 100 * both >= percent * (own + len(other_set) - both):
                    linked.append(k)
            root[left[linked]] = seed
            reached += left[linked].tolist()
            left = np.delete(left, linked)
    return root


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by links between similar texts.

    Two documents link when their sets of ``n``-word shingles share at least
    ``percent`` hundredths of their union. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach, for each row. Texts
    without words (or NULL) are linked with nothing. Rows that share a doc_id
    are each judged by their own text; a row with a NULL doc_id joins nothing
    to a component, but is told its component if another row has the same
    set. An empty table gives no rows. Further columns are ignored.

    Equal sets are handled once. Sets that may link share a hashed key, and
    candidate groups are the components of these shared keys. A group's sets
    meet in tiles: all together where they are few, else band by band of
    similar sizes, so no task holds more than a few tiles' sets and none
    returns more than one link for each.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_bytes(batches):
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), n)
                node = set_id(hashes)
                sizes.append(len(hashes))
                nodes.append(node)
                keys.append(np.zeros(0, np.uint64) if node is None or node in seen else tile_keys(hashes, percent / 100))
                seen.add(node)
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 lists(np.concatenate(keys).view(np.int64), np.array([len(k) for k in keys]), pa.int64())],
                names=["doc_id", "n_shingles", "node", "keys"])

    sets = materialize(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles bigint, node bigint, keys array<bigint>"), "sets")

    # A key's first node stands for it; all others with the key link to that one.
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    candidates = keyed.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(candidates)

    members = (sets.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
               .join(groups, "node").withColumn("band", F.floor(F.log("size") / -math.log(percent / 100 - 1e-9)).cast("int")))
    members = materialize(members, "members")
    bands = members.groupBy("component", "band").agg(
        F.greatest(F.count(F.lit(1)) / TILE, F.sum("size") / TILE_SHINGLES).alias("n"))
    parts = F.ceil("n").cast("int")
    whole = bands.groupBy("component").agg(F.sum("n").alias("all"))
    here = bands.select("component", "band", parts.alias("parts"))
    above = bands.select("component", (F.col("band") - 1).alias("band"), parts.alias("above"))
    below = bands.select("component", (F.col("band") + 1).alias("band"), parts.alias("below"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    upto = lambda count: F.when(F.coalesce(count, F.lit(0)) > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    # Tiles of a large group: pairs of parts within a band, and of parts in neighbouring bands.
    within = F.transform(upto(F.col("parts")), lambda k: F.struct(
        (F.col("band") * 2).alias("band"), F.least(k, F.col("part")).alias("i"), F.greatest(k, F.col("part")).alias("j")))
    upward = F.transform(upto(F.col("above")), lambda k: F.struct((F.col("band") * 2 + 1).alias("band"), F.col("part").alias("i"), k.alias("j")))
    downward = F.transform(upto(F.col("below")), lambda k: F.struct((F.col("band") * 2 - 1).alias("band"), k.alias("i"), F.col("part").alias("j")))
    together = F.array(F.struct(F.lit(-2).alias("band"), F.lit(0).alias("i"), F.lit(0).alias("j")))
    placed = (members.join(whole, "component").join(here, ["component", "band"])
              .join(above, ["component", "band"], "left").join(below, ["component", "band"], "left")
              .withColumn("part", part)
              .select("doc_id", "node", "component", F.explode(
                  F.when(F.col("all") <= 1, together).otherwise(F.concat(within, upward, downward))).alias("tile")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # Rows that share a doc_id all come; a set's own text is the one that gives its id.
        sets = {set_id(own): own for own in (shingle_set(t, n) for t in group["text"])}
        nodes = np.array([node for node in group["node"].unique() if node in sets], np.int64)
        root = links_in_tile([sets[node] for node in nodes.tolist()], percent)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"a": nodes[joined], "b": nodes[root[joined]]})

    links = (docs.select("doc_id", "text").join(placed, "doc_id").groupBy("component", "tile")
             .applyInPandas(compare, "a bigint, b bigint"))
    classes = connected_components(links)
    # Sets that several rows have, or that link to others, are named once each; these names then go to the rows.
    named = (sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
             .join(classes, "node", "left").where("rows > 1 or component is not null"))
    named = materialize(named, "named_sets")
    smallest = materialize(named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    names = materialize(named.join(small(smallest), "component", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")), "set_names")
    return sets.select("doc_id", "n_shingles", "node").join(small(names), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, path: str) -> DataFrame:
    """All documents with the component they form by sharing nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(os.path.join(path, "documents.parquet")), n=3, percent=90)
