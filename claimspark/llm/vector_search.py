"""Approximate nearest neighbours with one small-world graph for each shard."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.session import materialize

SHARD = 8192      # vectors in a graph, about
LINKS = 16        # neighbours of a node; twice as many on the lowest layer
BEAM = 96         # candidates that a search keeps
BLOCK = 512       # queries searched together


class Graph(NamedTuple):
    """``points`` in order of falling level; ``layers``, from the lowest up, hold the neighbours
    of the first so many points, filled up with -1."""

    points: np.ndarray
    layers: list[np.ndarray]


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow links from ``start``, for all queries at once, keeping the ``width`` nearest found.

    Returns their indices and inner products, nearest first; -1 where fewer were reached.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column takes the filler -1
    seen[:, -1] = True
    found = np.full((len(queries), width), -1)
    nearness = np.full((len(queries), width), -np.inf, np.float32)
    found[:, 0], nearness[:, 0] = start, np.einsum("qd,qd->q", points[start], queries)
    seen[rows[:, 0], start] = True
    fresh = found >= 0
    while fresh.any():
        pick = np.argsort(np.where(fresh, -nearness, np.inf), axis=1)[:, :4]
        open_ = fresh[rows, pick]
        fresh[rows, pick] = False
        near = np.where(open_[:, :, None], links[found[rows, pick]], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        scores = np.where(near >= 0, np.einsum("qkd,qd->qk", points[near], queries), -np.inf)
        found, nearness = np.hstack([found, near]), np.hstack([nearness, scores])
        fresh = np.hstack([fresh, near >= 0])
        best = np.argsort(-nearness, axis=1, kind="stable")[:, :width]
        found, nearness, fresh = found[rows, best], nearness[rows, best], fresh[rows, best]
    return found, nearness


def descend(graph: Graph, queries: np.ndarray, down_to: int = 1) -> np.ndarray:
    """The entry point for each query below the layers from the top to ``down_to``."""
    at = np.zeros(len(queries), np.int64)
    for links in reversed(graph.layers[down_to:]):
        at = beam_search(graph.points[:len(links)], links, queries, at, 4)[0][:, 0]
    return at


def diverse(points: np.ndarray, own: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the candidates ``found`` (nearest first) for each point of ``own``.

    One that is nearer to a neighbour taken before than to the point itself
    is passed over, so that links also lead out of dense places; free places
    then go to the nearest of those passed over.
    """
    nearness = np.where(found >= 0, np.einsum("qkd,qd->qk", points[found], points[own]), -np.inf)
    taken = np.zeros(found.shape, bool)
    between = points[found] @ points[found].transpose(0, 2, 1)
    for k in range(found.shape[1]):
        covered = (taken & (between[:, k] > nearness[:, k, None])).any(axis=1)
        taken[:, k] = ~covered & (found[:, k] >= 0) & (taken.sum(axis=1) < most)
    order = np.argsort(~taken * 2 + (found < 0), axis=1, kind="stable")[:, :most]
    chosen = np.take_along_axis(found, order, 1)
    return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)


def nearest_first(points: np.ndarray, own: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Sort each row of candidates by nearness, without repeats and the point itself."""
    found = np.sort(np.where(found == own[:, None], -1, found), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    nearness = np.where(found >= 0, np.einsum("qkd,qd->qk", points[found], points[own]), -np.inf)
    return np.take_along_axis(found, np.argsort(-nearness, axis=1, kind="stable"), 1)


def build_graph(vectors: np.ndarray) -> tuple[Graph, np.ndarray]:
    """A hierarchical graph over distinct ``vectors``, and the order in which it holds them.

    A further dimension gives all points one length, so that the largest inner
    product is the nearest point. Layers are built from the top down; points
    enter in growing batches and are linked both ways.
    """
    lengths = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    points = np.hstack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]]).astype(np.float32)
    points /= np.float32(np.sqrt(lengths.max()))
    levels = (-np.log(1 - np.random.default_rng(len(vectors)).random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    points, levels = points[order], levels[order]
    graph = Graph(points, [])
    for level in range(levels[0], -1, -1):
        size, most = int((levels >= level).sum()), LINKS if level else 2 * LINKS
        links = np.full((size, most), -1)
        upper = Graph(points, [links, *graph.layers])
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(1, min(done // 2, 256), LINKS if not done else 0)))
            near = np.broadcast_to(new, (len(new), len(new)))
            if done:
                start = descend(upper, points[new])
                start[start >= done] = 0
                near = np.hstack([beam_search(points[:done], links[:done], points[new], start, BEAM)[0], near])
            near = nearest_first(points, new, near)[:, :2 * most]
            links[new] = diverse(points, new, near, most)
            # The same links backwards: what a point gets is weighed against what it has.
            source, target = np.repeat(new, most), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
            source, target = source[by], target[by]
            touched, first, counts = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, counts)
            gained = np.full((len(touched), most), -1)
            fits = place < most
            gained[np.repeat(np.arange(len(touched)), counts)[fits], place[fits]] = source[fits]
            for at in range(0, len(touched), BLOCK):
                some = touched[at:at + BLOCK]
                links[some] = diverse(points, some, nearest_first(points, some, np.hstack([links[some], gained[at:at + BLOCK]])), most)
            done = new[-1] + 1
        graph.layers.insert(0, links)
    return graph, order


def usable(vector: str) -> F.Column:
    """Whether a vector has numbers only, and not only zeros."""
    value = F.col(vector)
    return F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Write the graphs over all of ``vectors(vec_id, embedding)``: one row a shard.

    Equal vectors share a node. Of their ids a node keeps the ``k + 1``
    smallest, which are all that a search for ``k`` can return.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = materialize(
        vectors.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = max(1, round(nodes.count() / SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack(group["embedding"].to_numpy()).astype(np.float32)
        graph, order = build_graph(vectors)
        ids = [group["ids"].iloc[i] for i in order]
        return pd.DataFrame({
            "dims": [vectors.shape[1]], "shard": [group["shard"].iloc[0]], "vectors": [vectors[order].tobytes()],
            "ids": [np.concatenate(ids).astype("<i8").tobytes()], "copies": [np.array([len(i) for i in ids], "<i4").tobytes()],
            "sizes": [[len(x) for x in graph.layers]], "links": [b"".join(x.astype("<i4").tobytes() for x in graph.layers)]})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).withColumn("dims", F.size("embedding"))
    return materialize(dealt.groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard int, vectors binary, ids binary, copies binary, sizes array<int>, links binary"), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have vec_id and embedding; further columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, in double precision on the
    vectors as given; equal scores go to the smaller vec_id. A query never
    finds its own vec_id. Vectors that are NULL, zero, or hold NULL or
    non-finite numbers take no part, nor do NULL ids; repeated rows count
    once; vectors of another length than the query are not compared.

    Every shard's graph is searched with all queries, and the shards' answers
    are merged. The queries travel to the graphs in blocks: a task reads a
    graph once, then searches it with one block after the other, so that it
    holds one graph and one block. Only where there are fewer graphs than
    partitions do several tasks get a copy of the same graph.
    """
    clean = lambda table: table.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    index = build_index(clean(vectors), k)
    asked = clean(queries).distinct()
    blocks = max(1, -(-asked.count() // BLOCK))
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(-1)) + 1).first()[0]
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(blocks, -(-partitions // max(shards, 1)))
    each = lambda n: F.explode(F.slice(F.sequence(F.lit(0), F.lit(n)), 1, n))
    packed = (asked.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("flat"))
              .withColumns({"part": F.pmod("block", F.lit(parts)).cast("int"), "shard": each(shards)}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            dims = row["dims"]
            if row["vectors"] is not None:
                place = row["shard"], row["part"], dims
                own = np.frombuffer(row["vectors"], np.float32).reshape(-1, dims)
                ids, copies = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["copies"], "<i4")
                links, layers = np.frombuffer(row["links"], "<i4"), []
                for level, size in enumerate(row["sizes"]):
                    width = LINKS if level else 2 * LINKS
                    layers.append(links[:size * width].reshape(size, width))
                    links = links[size * width:]
                graph, starts = Graph(own, layers), np.cumsum(copies) - copies
                continue
            if place != (row["shard"], row["part"], dims):
                continue  # the shard holds no vectors of this length
            asked = np.array(row["flat"], np.float32).reshape(-1, dims)
            found = beam_search(own, layers[0], asked, descend(graph, asked), max(BEAM, 2 * k))[0][:, :k + 1]
            out = []
            for query_id, query, near in zip(row["query_ids"], asked, found):
                near = near[near >= 0]
                scores = np.repeat((own[near].astype(np.float64) * query.astype(np.float64)).sum(axis=1), copies[near])
                hits = np.concatenate([ids[starts[i]:starts[i] + copies[i]] for i in near.tolist()])
                best = [i for i in np.lexsort((hits, -scores)).tolist() if hits[i] != query_id][:k]
                out.append((np.full(len(best), query_id), hits[best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    # Within a partition each graph comes right before its blocks of queries, as it has no block number.
    dealt = (index.withColumn("part", each(parts)).unionByName(packed, allowMissingColumns=True)
             .repartition(partitions, "shard", "part").sortWithinPartitions("shard", "part", "dims", F.asc_nulls_first("block")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors to one in twenty of the embeddings."""
    vectors = spark.read.parquet(os.path.join(path, "embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
