"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)``: returns (node, component), one row per node with an edge.

    Two nodes carry the same component value exactly when a path joins them;
    the value is one of the component's own nodes. Edges with a NULL end and
    loops are ignored; an edge may repeat and have either direction.

    Each round every node takes as parent the neighbour (or itself) that comes
    first in a fixed hashed order, and edges are rewritten between parents.
    Edges shrink by a constant factor a round, a star of any size goes in two,
    and nothing but the row counts reaches the driver. Rounds are written to
    the checkpoint folder, so a lost executor repeats one round at most.
    """
    left = materialize(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct(), "edges")
    labels = None
    while not left.isEmpty():
        ends = left.union(left.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("node"))
        parents = materialize(
            ends.groupBy("a").agg(first.alias("first"))
            .select(F.col("a").alias("node"), F.least("first", own)["node"].alias("parent")), "parents")
        pa = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        pb = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        left = materialize(
            left.join(pa, "a").join(pb, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component"))
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
