"""Language identification by the nearest centroid of character n-grams."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.batches import by_bytes, extended, with_columns

DIMENSIONS = 1 << 13   # n-grams are hashed to so many columns
CLUSTERS = 4           # centroids for each language
SAMPLE = 400           # labelled texts that a language is learned from, at most
DOUBT = 0.005          # share of a language's own texts that may be rejected
CHANCE = 100           # n-grams at which chance keeps a text as far from its centroid as its language does
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of hashed runs of one to three characters, or None for a text without letters.

    Letters count in lower case; every run of other characters is one blank.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.unique(codes)
    letter = np.isin(codes, [c for c in kinds.tolist() if chr(c).isalpha()])
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    grams, hashed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, 4):
        hashed = (hashed[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        grams.append(hashed & np.uint32(DIMENSIONS - 1))
    return np.bincount(np.concatenate(grams), minlength=DIMENSIONS).astype(np.float32)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def likeness(cosines: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosines made comparable between lengths: a text of few n-grams is far from any centroid by chance."""
    return cosines * np.sqrt(1 + CHANCE / counts.sum(axis=1))


class Model(NamedTuple):
    """``centroids`` are unit vectors; ``reach`` is the least likeness at which one still counts."""

    weights: np.ndarray
    labels: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and its cosine, for each row of n-gram counts."""
        cosines = unit_rows(counts * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def clustered(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of the unit ``rows`` by k-means on cosines.

    Clusters of under a hundredth of the rows are left out: a few texts in
    another language would otherwise stand for this one.
    """
    centroids = rows[:1]
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.vstack([rows[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centroids)]))
    sizes = np.bincount((rows @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= len(rows) / 100]


def least_likeness(counts: np.ndarray, weights: np.ndarray, parts: int = 4) -> float:
    """The likeness that all but a share of ``DOUBT`` of a language's texts have to centroids learned without them."""
    rows = unit_rows(counts * weights)
    if len(rows) < 2:
        return 0.5
    part = np.arange(len(rows)) % parts
    cosines = np.zeros(len(rows))
    for k in np.unique(part):
        cosines[part == k] = (rows[part == k] @ clustered(rows[part != k], CLUSTERS).T).max(axis=1)
    found = likeness(cosines, counts)
    low = np.quantile(found, DOUBT, method="lower")
    # The lowest of a few texts is not yet the lowest there is.
    return float(low - (np.median(found) - low) * min(1, 10 / len(rows)))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labelled(key, text, label)``, using about ``sample`` texts of each label.

    The key only decides, by its hash, which rows of a frequent label are
    taken. Rows without a label or text teach nothing. N-gram weights come
    from the same sample; each label's centroids are fitted in a task of their
    own, and the driver gets only these.
    """
    rows = labelled.select("key", "text", "label").where("label is not null and text is not null")
    shares = rows.groupBy("label").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    taken = (rows.join(F.broadcast(shares), "label").where(drawn)
             .withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("key")))).where(F.col("n") <= sample))

    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(gram_counts, group["text"]) if c is not None]
        holding = (np.vstack([np.zeros(DIMENSIONS), *counts]) > 0).sum(axis=0).astype("<f4")
        return pd.DataFrame({"label": [group["label"].iloc[0]], "n": [len(counts)], "holding": [holding.tobytes()]})

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack([c for c in map(gram_counts, group["text"]) if c is not None])
        centroids = clustered(unit_rows(rows * weights), CLUSTERS)
        return pd.DataFrame({"label": group["label"].iloc[0], "reach": least_likeness(rows, weights), "centroid": [c.astype("<f4").tobytes() for c in centroids]})

    seen = taken.groupBy("label").applyInPandas(weigh, "label string, n bigint, holding binary").collect()
    holding = sum((np.frombuffer(r.holding, "<f4") for r in seen), np.zeros(DIMENSIONS, np.float32))
    weights = np.log((1 + sum(r.n for r in seen)) / (1 + holding)).astype(np.float32) + 1
    usable = taken.where(F.col("label").isin([r.label for r in seen if r.n]))
    found = sorted(usable.groupBy("label").applyInPandas(centre, "label string, reach double, centroid binary").collect())
    centroids = np.array([np.frombuffer(r.centroid, "<f4") for r in found], np.float32).reshape(-1, DIMENSIONS)
    return Model(weights, [r.label for r in found], centroids, np.array([r.reach for r in found]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of each row of ``docs``, from the whole text alone.

    Adds lang_pred, score (the cosine to the nearest centroid, 0 to 1) and
    rejected to the columns of ``docs``, in place of any so named. A text is
    rejected if it is less like that centroid than nearly all of the language's
    labelled texts are when they are left out of learning. A NULL text or one without letters
    gets ``und``, score 0, and is rejected, as is everything under a model
    that learned nothing. Repeated rows and NULL ids stay; an empty table gives
    no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1 << 20):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                counts = [gram_counts(t.as_py() or "") if model.labels else None for t in part.column("text")]
                known = np.array([c is not None for c in counts])
                labels, scores, rejected = np.full(len(part), UNKNOWN, object), np.zeros(len(part)), np.ones(len(part), bool)
                if known.any():
                    rows = np.vstack([c for c in counts if c is not None])
                    best, cosines = model.nearest(rows)
                    labels[known], scores[known] = np.array(model.labels, object)[best], cosines
                    rejected[known] = likeness(cosines, rows) < model.reach[best]
                yield with_columns(part, {"lang_pred": pa.array(labels, pa.string()), "score": pa.array(scores), "rejected": pa.array(rejected)})

    return docs.mapInArrow(run, extended(docs.schema, "lang_pred string, score double, rejected boolean"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_documents(docs: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out."""
    return fit(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The predicted language of all documents."""
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    return identify(docs.select("doc_id", "text"), fit_documents(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
