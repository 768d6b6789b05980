"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that graph is cut
into parts of equal size that hold as many links as possible.  A small classifier learns to
tell a vector's part.  It places every vector of the table in its most probable part, and
sends each query to the few parts where its neighbours most likely are; how many is set on
the sample, so that the wanted share of true neighbours is reached.  There the inner products
with all vectors are computed.  The most probable part is searched first.  Of the others only
vectors that are at least as near as the last one kept there become rows.

Equal vectors are searched once: of a group of copies only the smallest ids can be among the
nearest.  Crowded parts are compared block by block, so no part has to fit in one task.

Defined cases: vectors that are null, zero, of another length than most, or that hold null or
non-finite numbers take no part; of rows with one id the smallest vector counts; equal scores
go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.tables import stored

# Vectors used to learn the parts, links for each, vectors in a part and most parts.
SAMPLE, LINKS, PART_ROWS, MOST_PARTS = 4096, 10, 400, 16
# Share of the sample's links that the searched parts must hold.
WANTED_RECALL = 0.98
# Vectors and queries compared in one task.
BLOCK = 8192


@dataclass
class Router:
    """A linear classifier of parts, and how many parts a query searches."""

    weights: np.ndarray
    searched: int = 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, the most probable first."""
        scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(np.column_stack([scaled, np.ones(len(scaled))]) @ self.weights), axis=1, kind="stable")


def neighbour_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector the places of those with the largest inner products, without itself."""
    links = min(links, len(vectors) - 1)
    found = []
    for start in range(0, len(vectors), 256):
        scores = vectors[start:start + 256] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, links: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into parts of about equal size with few links between them.

    Starts from repeated halving along the widest direction, then moves vectors to the part
    that most of their neighbours are in, those with most to gain first, while it has room.
    """
    order, label = [np.arange(len(vectors))], np.zeros(len(vectors), np.int64)
    while len(order) < parts:
        order.sort(key=len)
        group = order.pop()
        spread = vectors[group] - vectors[group].mean(axis=0)
        direction = np.linalg.eigh(spread.T @ spread)[1][:, -1]
        ranked = group[np.argsort(spread @ direction, kind="stable")]
        order += [ranked[:len(ranked) // 2], ranked[len(ranked) // 2:]]
    for number, group in enumerate(order):
        label[group] = number
    room, rows = int(np.ceil(1.1 * len(vectors) / parts)), np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(rows, links.shape[1]), label[links.ravel()]), 1)
        np.add.at(votes, (links.ravel(), np.repeat(label, links.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[rows, best] - votes[rows, label]
        sizes = np.bincount(label, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[label[row]] -= 1
                sizes[best[row]] += 1
                label[row] = best[row]
                moved += 1
        if not moved:
            break
    return label


def learn(sample: np.ndarray, parts: int) -> Router:
    """Cut the sample's neighbour graph, fit the classifier and set the searched parts."""
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)))
    links = neighbour_links(sample, LINKS)
    label = balanced_parts(sample, links, parts)
    # A vector should be found in its own part and in those of its neighbours.
    wanted = np.eye(parts)[label] * 0.5
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), links.shape[1]), label[links.ravel()]), 0.5 / links.shape[1])
    x = np.column_stack([sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones(len(sample))])
    router, rng = Router(np.zeros((x.shape[1], parts))), np.random.default_rng(3)
    mean, square, step = np.zeros_like(router.weights), np.zeros_like(router.weights), 0
    for _ in range(40):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            logits = x[rows] @ router.weights
            likely = np.exp(logits - logits.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            gradient = x[rows].T @ (likely - wanted[rows]) / len(rows) + 1e-5 * router.weights
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            router.weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    ranked = router.ranked(sample)
    place = np.argsort(ranked, axis=1)  # of each part in a vector's order
    needed = place[np.repeat(np.arange(len(sample)), links.shape[1]), ranked[links.ravel(), 0]]
    router.searched = int(np.quantile(needed, WANTED_RECALL, method="higher")) + 1
    return router


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each query, if they reach its ``least`` score: query, row and score."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "row": [], "score": []}).astype({"query": int, "row": int})
    rows = rows.sort_values("one")
    x, ids = np.array(rows["vector"].tolist(), float), rows["one"].to_numpy()
    found = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        q = np.array(part["vector"].tolist(), float)
        rough = q @ x.T
        least = np.partition(rough, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.inf)
        least = np.maximum(least, part["least"].to_numpy())
        slack = 1e-9 * np.abs(rough).max(axis=1)
        at, row = np.nonzero(rough >= (least - slack)[:, None])
        # Summed anew in one fixed order, so that equal vectors get equal scores.
        score = (q[at] * x[row]).sum(axis=1)
        order = np.lexsort((ids[row], -score, at))
        at, row, score = at[order], row[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        at, row, score = (v[rank < k] for v in (at, row, score))
        found.append(pd.DataFrame({"query": part["one"].to_numpy()[at], "row": ids[row], "score": score}))
    return pd.concat(found)


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """id and vector of the rows that take part."""
    sound = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (sound.where(F.size("vector") == (usual["size"] if usual else 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """query_id, rank, ``key`` and score: the ``k`` nearest rows found for each query.

    ``is_query`` is a condition on a column named id.
    """
    spark, kind = table.sparkSession, table.schema[key].dataType
    vectors = stored(usable_vectors(table, key, vector), "vectors")
    # Of equal vectors, a query sees at most the k smallest ids besides its own.
    by_id = Window.partitionBy("vector").orderBy("id")
    copies = (vectors.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    distinct = stored(copies.withColumn("one", F.col("ids")[0]), "vectors-distinct")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("one"), "one").limit(SAMPLE).select("vector").toPandas()
    parts = max(1, min(MOST_PARTS, total // PART_ROWS))
    router = learn(np.array(sample["vector"].tolist(), float), parts) if total else Router(np.zeros((1, 1)))
    shared = spark.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            ranked = shared.value.ranked(np.array(batch.tolist(), float))[:, :shared.value.searched]
            yield pd.Series(list(ranked.astype(np.int32)))

    routed = stored(distinct.select("one", "vector", route("vector").alias("_parts")), "vectors-routed")
    asked = vectors.where(is_query).join(distinct.select("vector", "one"), "vector").select("id", "one")
    asked = stored(asked, "vector-queries")
    queries = routed.join(asked.select("one").distinct(), "one", "left_semi") \
        .select(F.col("one").alias("one"), F.col("vector").alias("vector"), F.posexplode("_parts").alias("place", "part"))
    rows = routed.select("one", "vector", F.col("_parts")[0].alias("part"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "row")

    def search(queries: DataFrame) -> DataFrame:
        """The k + 1 best rows of each query's parts; both sides are dealt to blocks, and every two blocks meet."""
        blocks = (rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("_rows"))
                  .join(queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("_queries")), "part"))

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64("one"), F.col(own))
            return (side.join(F.broadcast(blocks), "part")  # at most MOST_PARTS rows
                    .withColumn(own, mine)
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

        at = ["part", "_rows", "_queries"]
        pairs = (dealt(queries, "_queries", "_rows").groupBy(*at)
                 .cogroup(dealt(rows, "_rows", "_queries").groupBy(*at))
                 .applyInPandas(lambda q, r: nearest_in_block(q, r, k + 1), "query long, row long, score double"))
        return pairs.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)

    nothing = F.lit(float("-inf"))
    first = stored(search(queries.where("place = 0").withColumn("least", nothing)), "vectors-nearest")
    reached = first.where(F.col("_n") == k + 1).select(F.col("query").alias("one"), F.col("score").alias("least"))
    others = search(queries.where("place > 0").join(reached, "one", "left").fillna(float("-inf"), ["least"]))
    closest = first.unionByName(others).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    listed = (closest.join(distinct.select(F.col("one").alias("row"), "ids"), "row")
              .select("query", "score", F.explode("ids").alias("id"))
              .withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= k + 1))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.select(F.col("id").alias("query_id"), F.col("one").alias("query")).join(listed, "query")
            .where("id != query_id").withColumn("rank", F.row_number().over(in_order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").cast(kind).alias(key), "score"))
