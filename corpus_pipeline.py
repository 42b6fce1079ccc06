"""From raw documents to token ids, in stages that are written and read again.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. Rows that no decision speaks against stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.joins import small
from claimspark.llm import decontaminate, language_id, line_dedup, ngram_join, sentencepieces
from claimspark.session import materialize


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` but for those with the given ids; rows with a NULL id stay."""
    return docs.join(small(materialize(doc_ids.distinct(), "dropped")), "doc_id", "left_anti")


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are close enough to a known language."""
    # The other columns travel in one, so that their names meet none of the operator's own.
    packed = docs.select("text", F.struct([c for c in docs.columns if c != "text"]).alias("others"))
    kept = language_id.identify(packed, language_id.fit_documents(docs)).where("not rejected")
    return kept.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that others share; a text that lost none stays as it was."""
    stripped = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(docs.columns).alias("before")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    before = F.col("before")
    return stripped.select([
        F.when(F.col("n_dropped") > 0, new[c]).otherwise(before[c]).alias(c) if c in new else before[c].alias(c)
        for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return without(docs, ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; items under five words, which also turn up by chance, drop none."""
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return without(docs, decontaminate.find_items(docs, items, least_words=decontaminate.SHINGLE).select("doc_id"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids with their places in the text, and the decoded text."""
    return sentencepieces.encode_and_decode(docs, sentencepieces.read_model())


STAGES = [
    ("language identification", identified_languages),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmark items", uncontaminated_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
