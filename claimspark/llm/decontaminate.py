"""Finding benchmark items inside documents."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.joins import small
from claimspark.session import materialize

SHINGLE = 5       # words
CONTAINED = 0.8   # share of an item's shingles that a document must hold

# Characters of scripts that put no blanks between words. The range comes first as it rules out most text at once.
_UNSPACED = (r"[\u0E00-\x{3FFFF}&&[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
             r"\u30FC\uFF70]]")


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without blanks, every letter is a word."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, lengths: Sequence[int] = (SHINGLE,)) -> Column:
    """Hashes of all runs of so many words, for each of the ``lengths``, in order and with repeats.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    def runs(hashes: Column) -> Column:
        size = F.size(hashes)

        def of(n: int) -> Column:
            starts = F.slice(hashes, 1, F.greatest(size - (n - 1), F.least(size, F.lit(1))))
            return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]))

        return F.concat(*map(of, lengths))

    # A lambda's argument is computed once, an expression used inside one for every element.
    return F.get(F.transform(F.array(F.transform(words_of(text), lambda w: F.xxhash64(w))), runs), 0)


def item_sketches(items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(item_id, n_words, wanted, sketch) of every item that has words.

    ``wanted`` is the set of its shingles, ``sketch`` the least of them by
    hash. A text that lacks the whole sketch lacks more shingles than the
    threshold lets it, so the sketch grows with the item: short items take a
    few values, long ones more.
    """
    own = items.where("item_id is not null").select(
        "item_id", F.size(words_of(F.col("text"))).alias("n_words"),
        F.array_sort(F.array_distinct(shingles(F.col("text")))).alias("wanted"))
    # The small number keeps products such as 0.2 * 5 from ending just below a whole one.
    spare = F.floor(F.size("wanted") * F.lit(1 - contained) + F.lit(1e-9)).cast("int")
    return own.where(F.size("wanted") > 0).withColumn("sketch", F.slice("wanted", 1, spare + 1))


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED, least_words: int = 1) -> DataFrame:
    """The pairs of documents and benchmark items where the document holds the item.

    A document holds an item if at least ``contained`` of the item's distinct
    five-word shingles occur in it. Documents that share a value with an
    item's least-hash sketch are looked up first; then the shingles of these
    alone are compared in full. A document holds an item of one to four words
    if these words follow each other in it. No containment is missed.

    Such short items also turn up by chance: ``n_words`` tells them apart, and
    items of fewer than ``least_words`` words are not looked up.

    ``docs(doc_id, text)`` and ``items(item_id, text)`` may have further
    columns. Returns doc_id, item_id, n_words and n_shingles (of the item) and
    containment, one row a pair. Rows with a NULL id, NULL texts and texts
    without words match nothing; of rows with one id the best match counts.
    Empty tables give no rows.
    """
    sketches = materialize(item_sketches(items, contained).where(F.col("n_words") >= least_words), "sketches")
    is_short = F.col("n_words") < SHINGLE
    short = [r.n_words for r in sketches.where(is_short).select("n_words").distinct().collect()]
    # A short item is one shingle, so that a document with this value holds all of it.
    values = sketches.select("item_id", F.when(is_short, F.col("n_words")).alias("n_words"), F.explode("sketch").alias("value"))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    near = materialize(
        texts.select("doc_id", F.explode(shingles(F.col("text"), [SHINGLE, *short])).alias("value"))
        .join(small(values), "value").select("doc_id", "item_id", "n_words").distinct(), "candidates")
    whole = near.where("n_words is not null").select(
        "doc_id", "item_id", "n_words", F.lit(1).alias("n_shingles"), F.lit(1.0).alias("containment"))
    near = near.where("n_words is null").select("doc_id", "item_id")
    wanted = near.join(small(sketches.where(~is_short).select("item_id", "n_words", "wanted")), "item_id")
    held = (texts.join(small(near.select("doc_id").distinct()), "doc_id", "left_semi")
            .select("doc_id", shingles(F.col("text")).alias("held")))
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return (held.join(wanted, "doc_id")
            .select("doc_id", "item_id", "n_words", F.size("wanted").alias("n_shingles"), share.alias("containment"))
            .where(F.col("containment") >= contained)
            .union(whole)
            .groupBy("doc_id", "item_id")
            .agg(*[F.max(c).alias(c) for c in ("n_words", "n_shingles", "containment")]))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table, with the item."""
    read = lambda name: spark.read.parquet(os.path.join(path, f"{name}.parquet"))
    return find_items(read("documents"), read("benchmark"))
