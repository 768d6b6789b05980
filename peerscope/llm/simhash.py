"""Near-duplicate documents by SimHash fingerprints.

A text becomes a 64-bit fingerprint: each shingle's hash votes on every bit.  Documents
whose fingerprints differ in few bits are linked, and each connected group gets one id.

Fingerprints within a radius r must agree on at least one of r + 1 bands of bits.  Each
distinct fingerprint goes to one bucket per band, and every bucket is compared within
itself.  The comparison is bit-sliced: a bucket stores bit plane after bit plane, 64
fingerprints to a word, so one XOR compares a bit of 64 pairs, and carry-save counters add
up the differing bits of all of them at once.  A row of pairs is abandoned once all of it
exceeds the radius.  A task reports a spanning set of the links it finds, never all pairs.

Equal fingerprints are compared once, and crowded buckets are split into tiles that are
compared pair by pair in tasks of their own, so no group has to fit in one task.

Defined cases: a null or wordless text has fingerprint zero and is linked like any other;
fewer words than a shingle holds make one shingle; repeated rows and ties share a group;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.components import connected_components
from peerscope.llm.tables import small_batches, stored

BITS = 64
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Aimed-at fingerprints in a bucket, and the most that one task compares with as many.
BUCKET_ROWS = 512
TILE_ROWS = 4096
# Bit planes compared between two looks for rows that can be abandoned.
PLANES_BETWEEN_CHECKS = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text: a bit is 1 if over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(set_bits.view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and _bits (the fingerprint as a signed long) of every row."""
    small_batches(documents)

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch), np.uint64,
                                len(batch))
            yield pd.Series(found.view(np.int64))

    return documents.select(F.col(key), bits(text).alias("_bits"))


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all values, 64 to a word, the last word padded."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_rows(left: np.ndarray, right: np.ndarray, radius: int,
               own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (into ``left``, into ``right``) whose values differ in at most ``radius`` bits.

    The number of differing bits is kept in carry-save counters, one word for 64 pairs and
    counter digit; a pair whose count passes the radius is marked as exceeded for good.
    ``own`` says that ``left`` lies in ``right`` from that index on; then only pairs with a
    later value count.
    """
    full, limit = np.uint64(2 ** 64 - 1), radius + 1
    planes, alive = _planes(right), np.arange(len(left))
    closed = np.ones((len(left), planes.shape[1] * 64), bool)
    closed[:, :len(right)] = False if own is None else \
        np.arange(len(right))[None, :] <= own + alive[:, None]
    over = np.packbits(closed, axis=1, bitorder="little").view(np.uint64)
    counter = [np.zeros_like(over) for _ in range(limit.bit_length())]
    flips = np.uint64(0) - ((left[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1))
    for bit in range(BITS):
        carry = planes[bit][None, :] ^ flips[alive, bit][:, None]
        reached = full
        for digit in range(len(counter)):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            reached = reached & (counter[digit] if limit >> digit & 1 else ~counter[digit])
        over |= reached
        if bit % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
            stays = (over != full).any(axis=1)
            if not stays.all():
                alive, over = alive[stays], over[stays]
                counter = [c[stays] for c in counter]
            if not len(alive):
                break
    rows, columns = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
    return alive[rows], columns


def spanning_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Links (value, value) that connect whatever close pairs connect, at most one per value.

    The pairs lie between ``left`` and ``right``, or within ``left`` if there is no right.
    """
    values = left if right is None else np.concatenate([left, right])
    label, shift = np.arange(len(values)), 0 if right is None else len(left)
    for start in range(0, len(left), BUCKET_ROWS):
        part = left[start:start + BUCKET_ROWS]
        a, b = close_rows(part, left if right is None else right, radius,
                          start if right is None else None)
        a, b = a + start, b + shift
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    moved = np.flatnonzero(label != np.arange(len(values)))
    return np.stack([values[moved], values[label[moved]]], axis=1)


def _compare(group: pd.DataFrame, between: bool, radius: int) -> pd.DataFrame:
    """Links inside a tile, or between two tiles (side 0 and side 1) of a bucket."""
    values, side = group["_bits"].to_numpy().view(np.uint64), group["_side"].to_numpy()
    links = spanning_links(values[side == 0], values[side == 1] if between else None, radius)
    return pd.DataFrame(links.view(np.int64), columns=["a", "b"])


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every pair of distinct _bits within ``radius`` bits."""
    bands = radius + 1
    total = distinct.count()
    widths = [BITS // bands + (i < BITS % bands) for i in range(bands)]
    used = min(min(widths), max(1, total // BUCKET_ROWS).bit_length())
    keys, low = [], 0
    for band, width in enumerate(widths):
        keys.append(F.shiftrightunsigned("_bits", low).bitwiseAND(2 ** used - 1) * bands + band)
        low += width
    banded = distinct.select("_bits", F.explode(F.array(*keys)).alias("_bucket"))
    crowded = (banded.groupBy("_bucket").count().where(F.col("count") > TILE_ROWS)
               .select("_bucket", F.ceil(F.col("count") / TILE_ROWS).alias("_tiles")))
    tiled = (banded.join(crowded, "_bucket", "left")
             .withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
             .withColumn("_tile", F.pmod(F.xxhash64("_bits"), F.col("_tiles"))))
    # Tile t meets itself and every later tile; side 0 is the earlier one.
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1), lambda other: F.struct(
        F.least(other, F.col("_tile")).alias("_low"),
        F.greatest(other, F.col("_tile")).alias("_high"),
        (F.col("_tile") > other).cast("int").alias("_side")))
    placed = tiled.select("_bits", "_bucket", F.explode(meets).alias("_at")) \
        .select("_bits", "_bucket", "_at.*")
    return (placed.groupBy("_bucket", "_low", "_high")
            .applyInPandas(lambda at, group: _compare(group, at[1] != at[2], radius),
                           "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, fingerprint (hex) and component_id: the smallest ``key`` in the group."""
    marked = stored(fingerprints(documents, shingle_words, key, text), "simhash")
    smallest = stored(marked.groupBy("_bits").agg(F.min(key).alias("_smallest")), "simhash-distinct")
    links = stored(close_links(smallest.select("_bits"), radius), "simhash-links")
    groups = connected_components(links)
    labelled = (smallest.join(groups.withColumnRenamed("node", "_bits"), "_bits", "left")
                .withColumn("_group", F.coalesce("component", "_bits")))
    ids = labelled.groupBy("_group").agg(F.min("_smallest").alias("component_id"))
    return (marked.join(labelled.join(ids, "_group").select("_bits", "component_id"), "_bits")
            .select(key, F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))
