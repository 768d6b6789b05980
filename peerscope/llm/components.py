"""Connected components of a graph that lies in a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import stored

# So many links, about a megabyte, are joined up by one task: more jobs would cost more than they share.
FEW_LINKS = 1 << 16


def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and to (one node of its group) for all nodes of the links in ``batches``."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            above[top(a)] = top(b)
    yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.int64()), pa.array(list(map(top, list(above))), pa.int64())],
                                     names=["node", "to"])


def moved(labels: DataFrame | None, moves: DataFrame) -> DataFrame:
    """``labels`` (node, component) after their components moved; without labels, the moves themselves."""
    if labels is None:
        return moves.select("node", F.col("to").alias("component"))
    return stored(labels.join(moves.select(F.col("node").alias("component"), "to"), "component", "left")
                  .select("node", F.coalesce("to", "component").alias("component")), "labels")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one node of its group) for every node of ``links`` (a, b).

    Each round every node moves to the neighbour, or itself, that comes first in an order
    drawn anew for the round, and the links are drawn between the nodes moved to.  The
    random order makes the graph shrink by a constant factor a round, also along chains, until
    a single task can hold the FEW_LINKS that are left.
    Minimums combine before the shuffle, so a node with very many links is no bottleneck.
    """
    spark = links.sparkSession
    labels = None
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    turn = 0
    while left := edges.count():
        if left <= FEW_LINKS:
            moves = stored(edges.coalesce(1).mapInArrow(joined_up, "node long, to long"), "moves")
            return moved(labels, moves)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64(F.lit(turn), "b").alias("at"), F.col("b"))
        own = F.struct(F.xxhash64(F.lit(turn), "a").alias("at"), F.col("a").alias("b"))
        moves = stored(both.groupBy("a").agg(F.min(order).alias("first"))
                       .select(F.col("a").alias("node"), F.least("first", own)["b"].alias("to")),
                       "moves")
        labels = moved(labels, moves)
        to_a = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        edges = stored(edges.join(to_a, "a").join(to_b, "b")
                       .select(F.least("new_a", "new_b").alias("a"),
                               F.greatest("new_a", "new_b").alias("b"))
                       .where("a != b").distinct(), "links")
        turn += 1
    return labels if labels is not None else spark.createDataFrame([], "node long, component long")
