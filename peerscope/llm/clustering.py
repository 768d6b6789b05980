"""Exact k-means on integer vectors, sped up by Ptolemaic pivots.

For four points x, c, p and q of a Euclidean space, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

The pivots p and q are start centroids, taken in fixed pairs that lie far apart.  Every vector's
distances to them are worked out once and stored with it, so a round bounds its distance to
each centroid from a few stored numbers.  Bounds are rounded down by more than the error of
their arithmetic.  The centroid with the smallest bound is measured first, then only those
whose bound does not exceed the best distance found; all measured distances are exact integers.

Tasks send one row of sums for each centroid, so a cluster that holds most vectors is no
bottleneck, and the driver sees only the centroids.

Defined cases: vectors that are null, of another length, or that hold null or non-finite
components take no part; repeated rows count each; a tie goes to the centroid with the smaller
number; with fewer vectors than centroids each vector starts one; an empty table gives an empty
result.  Integers beyond 2 ** 27 are an error, since distances would not fit in 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import stored

# Most pairs of pivots; each costs two stored distances a vector.
MOST_PAIRS = 8
LARGEST = 1 << 27
ROWS = 8192


def integer_vectors(table: DataFrame, size: int, scale: int, key: str, vector: str) -> DataFrame:
    """_key and _x: floor(scale * component) of the vectors that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.size(vector) == size).where(finite).select(F.col(key).alias("_key"), whole.alias("_x"))


def first_vectors(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """The vectors whose keys, written behind ``seed``, have the smallest SHA-256 hashes."""
    digest = F.sha2(F.concat(F.lit(seed), F.col("_key").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "_x").limit(count).collect()
    return np.array([row["_x"] for row in rows], np.int64)


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = left - right
    return np.einsum("ij,ij->i", apart, apart)


def to_points(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every vector to every point."""
    return np.sqrt(np.stack([squared(vectors, p) for p in points], axis=1).astype(np.float64))


@dataclass
class Pivots:
    """Pairs of far-apart vectors, and the distance within each pair."""

    left: np.ndarray
    right: np.ndarray
    apart: np.ndarray

    @classmethod
    def among(cls, points: np.ndarray) -> Pivots:
        """Up to MOST_PAIRS pairs, the two points farthest apart first, no point twice."""
        distance, pairs = to_points(points, points), []
        while len(pairs) < MOST_PAIRS and distance.size and distance.max() > 0:
            a, b = np.unravel_index(distance.argmax(), distance.shape)
            pairs.append((a, b, distance[a, b]))
            distance[[a, b]] = distance[:, [a, b]] = 0
        a, b = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        return cls(points[a], points[b], np.array([p[2] for p in pairs]))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances to the left pivots, then to the right ones."""
        if not len(self.apart):
            return np.zeros((len(vectors), 0))
        return to_points(vectors, np.concatenate([self.left, self.right]))

    def bounds(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """What each vector's distance to each centroid is at least, from distances to the pivots."""
        pairs = len(self.apart)
        least = np.zeros((len(vectors), len(centroids)))
        for i in range(pairs):
            one = vectors[:, i, None] * centroids[None, :, pairs + i]
            other = vectors[:, pairs + i, None] * centroids[None, :, i]
            # Every factor is right to one part in 2 ** 52; 1e-14 is more than all errors together.
            np.maximum(least, (np.abs(one - other) - 1e-14 * (one + other)) / self.apart[i], out=least)
        return least * (1 - 1e-14)


def nearest_centroids(vectors: np.ndarray, distances: np.ndarray, centroids: np.ndarray,
                      pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's centroid, the exact squared distance, and how many distances were measured."""
    bounds = pivots.bounds(distances, pivots.distances(centroids))
    chosen = bounds.argmin(axis=1)
    best, measured = squared(vectors, centroids[chosen]), len(vectors)
    open_ = bounds <= np.sqrt(best.astype(np.float64))[:, None] * (1 + 1e-14)
    open_[np.arange(len(vectors)), chosen] = False
    for number in range(len(centroids)):
        rows = np.flatnonzero(open_[:, number])
        rows = rows[bounds[rows, number] <= np.sqrt(best[rows].astype(np.float64)) * (1 + 1e-14)]
        found, measured = squared(vectors[rows], centroids[number]), measured + len(rows)
        better = (found < best[rows]) | ((found == best[rows]) & (number < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = found[better], number
    return chosen, best, measured


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def with_pivot_distances(vectors: DataFrame, pivots: Pivots, size: int) -> DataFrame:
    """``vectors`` with _pivots: the distances to all pivots."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = _matrix(part.column("_x"), np.int64, size)
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"a component passes {LARGEST} once it is scaled")
                found = pivots.distances(x)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), part.column("_x"), pa.ListArray.from_arrays(offsets, found.ravel())],
                    names=["_key", "_x", "_pivots"])

    kind = vectors.schema["_key"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"_key {kind}, _x array<long>, _pivots array<double>")


def cluster_sums(vectors: DataFrame, centroids: np.ndarray, pivots: Pivots) -> DataFrame:
    """cluster, _count and _sums (componentwise) of the vectors nearest to each centroid."""
    number, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(number, np.int64), np.zeros((number, size), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = _matrix(part.column("_x"), np.int64, size)
                chosen = nearest_centroids(x, _matrix(part.column("_pivots"), np.float64, 2 * len(pivots.apart)),
                                           centroids, pivots)[0]
                count += np.bincount(chosen, minlength=number)
                np.add.at(sums, chosen, x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(number)), pa.array(count),
             pa.ListArray.from_arrays(np.arange(number + 1, dtype=np.int32) * size, sums.ravel())],
            names=["cluster", "_count", "_sums"])

    parts = vectors.mapInArrow(add, "cluster long, _count long, _sums array<long>")
    total = F.array(*[F.sum(F.col("_sums")[i].cast("decimal(38,0)")) for i in range(size)])
    return parts.groupBy("cluster").agg(F.sum("_count").alias("_count"), total.alias("_sums"))


def assigned(vectors: DataFrame, centroids: np.ndarray, pivots: Pivots) -> DataFrame:
    """_key, cluster and distance (squared) of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                chosen, best, _ = nearest_centroids(
                    _matrix(part.column("_x"), np.int64, centroids.shape[1]),
                    _matrix(part.column("_pivots"), np.float64, 2 * len(pivots.apart)), centroids, pivots)
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(chosen.astype(np.int32)),
                                                  pa.array(best)], names=["_key", "cluster", "distance"])

    kind = vectors.schema["_key"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"_key {kind}, cluster int, distance long")


def cluster_vectors(table: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: str = "1:", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    Components become integers, floor(``scale`` * x).  The start centroids are the vectors whose
    keys have the smallest hashes; each round moves every centroid that has vectors to the
    rounded-down mean of them.
    """
    spark, names = table.sparkSession, ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    whole = integer_vectors(table, size, scale, key, vector)
    centroids = first_vectors(whole, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{key} {whole.schema['_key'].dataType.simpleString()}, cluster int, "
                                         "distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    pivots = Pivots.among(centroids)
    vectors = stored(with_pivot_distances(whole, pivots, size), "vectors")
    for _ in range(rounds):
        moved = centroids.copy()
        for row in cluster_sums(vectors, centroids, pivots).where("_count > 0").collect():  # a row per centroid
            moved[row["cluster"]] = [int(total) // row["_count"] for total in row["_sums"]]
        centroids = moved
    found = stored(assigned(vectors, centroids, pivots), "clusters")
    inertia = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # a row per centroid
    about = [(number, total, sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
             for number, total in inertia.items()]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(F.col("_key").alias(key), *names)
