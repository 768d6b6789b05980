"""Groups of documents whose sets of word shingles overlap almost wholly: a Jaccard similarity join.

Documents with equal sets form one class, and only classes are compared.  Each class's shingles
are ordered rare ones first.  Two sets with similarity t then share a shingle among the first
(1 - t) of each, so classes meet only under those prefix shingles.  Where they meet, they are
ruled out

- by length: the smaller set must reach t times the larger one,
- by position: the overlap is bounded by what stands behind the shared shingle and by those before
  it that other sets have too, and again by how many shingles the prefixes share,
- by difference: each shingle of a set flips one bit of its sketch, so two sets differ in at least as
  many shingles as bits.  Near copies just below the limit, of which a group of copies has a pair for
  every two members, are ruled out here, before the pair becomes a row.

What is left is verified on the texts, each pair once.  To join a group of near copies, not
all of its pairs are needed: first every class tries one partner a round, at first the one with
the most shingles that others have, as the text that all were made from.  That unites nearly all
of the group.  Then all remaining pairs between different groups are tried, so no link that
matters is lost.

Rare means holding a rare word.  The common words are counted over all texts, and those that
make up less than one in COMMON_WORDS of the counts are treated alike, which bounds the table.  The
order only decides how much there is to compare, never what is found.

Defined cases: a text of fewer words than a shingle has is one shingle; a null or wordless text is
empty and linked with nothing; repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.components import connected_components
from peerscope.llm.tables import small_batches, stored
from peerscope.llm.words import LOWER, mixed, runs, words

COMMON_WORDS = 1 << 18
# Bits of a set's sketch, and of another that sets of at least LONG_SET shingles have as well.
SKETCH_BITS, WIDE_BITS, LONG_SET = 512, 2048, 1000
# Rounds in which each class tries one partner.
PARTNER_ROUNDS = 2
# Columns of the second class of a pair.
OTHER = {"node": "b", "group": "other", "n": "m", "i": "j", "k": "l", "sketch": "sketch_b", "wide": "wide_b"}
SET = "_n long, _set_a long, _set_b long, _sketch array<long>, _wide array<long>, _prefix array<long>"


def shingles(text: bytes | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of a text, and the words' hashes."""
    found = words((text or b"").translate(LOWER))[2]
    return runs(found, max(1, min(size, len(found)))), found


def common_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words, sorted, and for each how common it is (1 to 63)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words((t or b"").translate(LOWER))[2] for t in batch.column(0).cast(pa.binary()).to_pylist()]
            if found:
                word, times = np.unique(np.concatenate(found), return_counts=True)
                often = times > 1  # a word seen once in megabytes of text is not common there
                yield pa.RecordBatch.from_arrays([pa.array(word[often].view(np.int64)), pa.array(times[often])],
                                                 names=["word", "times"])

    counts = stored(texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")),
                    "common-words")
    total = counts.agg(F.sum("times")).first()[0] or 0
    # At most COMMON_WORDS rows: each has that share of the total.
    rows = counts.where(F.col("times") * COMMON_WORDS >= F.lit(total)).toPandas()
    word = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return word[order], (1 + np.log2(np.maximum(1, rows["times"].to_numpy(np.int64)))).astype(np.uint64)[order]


def rare_first(text: bytes | None, size: int, common: np.ndarray, level: np.ndarray) -> np.ndarray:
    """A text's distinct shingles as numbers that sort rare ones first: how common the shingle's
    rarest word is, then the shingle's hash."""
    found, word = shingles(text, size)
    if not len(found):
        return found
    at = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
    known = np.where(common[at] == word, level[at], 0).astype(np.uint64) if len(common) else np.zeros_like(word)
    width = len(word) - len(found) + 1
    rarest = np.min([known[i:i + len(found)] for i in range(width)], axis=0)
    return np.unique(rarest << np.uint64(57) | found >> np.uint64(7))


def sketch(found: np.ndarray, size: int) -> np.ndarray:
    """``size`` bits as 64-bit numbers: whether an odd number of shingles falls on each."""
    times = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((times & 1).astype(np.uint8)).view(np.int64)


def document_sets(documents: DataFrame, percent: int, size: int, key: str, text: str) -> DataFrame:
    """_key, _text_a and _text_b (a key of the text) and SET of every document."""
    texts = documents.select(F.col(text).alias("_text"))
    common = documents.sparkSession.sparkContext.broadcast(common_words(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content in batch.column("_text").cast(pa.binary()).to_pylist():
                found = rare_first(content, size, *common.value)
                prefix = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                rows.append((len(found), int(mixed(found).sum(dtype=np.uint64).view(np.int64)),
                             int(mixed(found + np.uint64(99)).sum(dtype=np.uint64).view(np.int64)),
                             sketch(found, SKETCH_BITS), sketch(found, WIDE_BITS) if len(found) >= LONG_SET else [],
                             found[:prefix].view(np.int64)))
            number, a, b, bits, wide, prefix = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("_key", "_text_a", "_text_b")]
                + [pa.array(column, pa.int64()) for column in (number, a, b)]
                + [pa.array(column, pa.list_(pa.int64())) for column in (bits, wide, prefix)],
                names=["_key", "_text_a", "_text_b", "_n", "_set_a", "_set_b", "_sketch", "_wide", "_prefix"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("_key"), *text_keys(text), F.col(text).alias("_text"))
            .mapInArrow(describe, f"_key {kind}, _text_a long, _text_b long, {SET}"))


def text_keys(text: str) -> list[Column]:
    return [F.xxhash64(F.lit(i), F.col(text)).alias(name) for i, name in enumerate(["_text_a", "_text_b"])]


def bits_apart(one: str, other: str) -> Column:
    """In how many bits two sketches differ; none if only one set has such a sketch."""
    differing = F.zip_with(one, other, lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
    return F.aggregate(differing, F.lit(0), lambda x, y: x + y)


def may_match(percent: int) -> Column:
    """Length, positional and difference filter for a shingle that stands at ``i`` of ``n`` and ``j`` of ``m``.

    Before it stand ``k`` and ``l`` shingles that occur in other sets too."""
    n, m, i, j, k, l = (F.col(c) for c in "nmijkl")
    overlap = F.least(k, l) + F.least(n - i, m - j)
    apart = F.greatest(bits_apart("sketch", "sketch_b"), bits_apart("wide", "wide_b"))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (overlap * (100 + percent) >= (n + m) * percent)
            & ((n + m - apart) * (100 + percent) >= (n + m) * 2 * percent))


def partners(shared: DataFrame, percent: int, turn: int) -> DataFrame:
    """a and b: for every class at most one class of another group to be linked with.

    Each shingle's classes look to one of them, drawn anew in later turns; a class takes the
    partner that most of its shingles lead to.
    """
    order = F.xxhash64(F.lit(turn), "node") if turn else F.col("own")
    first = F.max(F.struct(order.alias("at"), "node", "group", "n", "i", "k", "sketch", "wide"))
    heads = shared.groupBy("shingle").agg(first.alias("h")).select(
        "shingle", *[F.col(f"h.{c}").alias(name) for c, name in OTHER.items()])
    votes = (shared.join(heads, "shingle").where(F.col("group") != F.col("other")).where(may_match(percent))
             .groupBy(F.col("node").alias("a"), "b").count())
    return votes.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")


def remaining_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """a and b: all pairs of classes of different groups that the filters leave."""
    other = shared.select("shingle", *[F.col(c).alias(name) for c, name in OTHER.items()])
    met = (shared.join(other, "shingle").where((F.col("group") < F.col("other")) & may_match(percent))
           .groupBy(F.col("node").alias("a"), "b", "n", "m").count())
    # Common shingles stand in both prefixes, or behind the prefix that ends first.
    behind = [F.ceil(F.col(size) * percent / 100) - 1 for size in "nm"]
    overlap = F.col("count") + F.greatest(*behind)
    return met.where(overlap * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Those of ``pairs`` whose texts are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = b"", np.zeros(0, np.uint64)
        for batch in batches:
            alike = []
            for one, other in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))):
                if other != last:  # pairs come sorted by b
                    last, kept = other, np.unique(shingles(other, size)[0])
                found = np.unique(shingles(one, size)[0])
                common = len(np.intersect1d(found, kept, assume_unique=True))
                alike.append(100 * common >= percent * (len(found) + len(kept) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def similar_documents(documents: DataFrame, percent: int = 80, shingle_words: int = 5, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id (the smallest ``key`` reachable by links) of every row.

    Documents are linked if they share ``percent`` or more of all shingles that they have together.
    """
    small_batches(documents)
    described = stored(document_sets(documents, percent, shingle_words, key, text), "document-sets")
    ids = ["_set_a", "_set_b", "_n"]
    classes = stored(described.where("_n > 0").groupBy(*ids).agg(
        F.min("_key").alias("_smallest"), F.min(F.struct("_text_a", "_text_b")).alias("_at"),
        F.first("_sketch").alias("_sketch"), F.first("_wide").alias("_wide"), F.first("_prefix").alias("_prefix"))
        .withColumn("node", F.monotonically_increasing_id()), "set-classes")
    entries = classes.select(F.posexplode("_prefix").alias("i", "shingle"), "node", F.col("_n").alias("n"))
    twice = entries.groupBy("shingle").agg(F.count("*").alias("_count")).where("_count > 1").select("shingle")
    own = Window.partitionBy("node")
    shared = stored(entries.join(twice, "shingle").withColumns({
        "k": F.row_number().over(own.orderBy("i")) - 1, "own": F.count("*").over(own)})
        .join(classes.select("node", F.col("_sketch").alias("sketch"), F.col("_wide").alias("wide")), "node"),
        "shared-shingles")
    wanted = shared.select("node").distinct().join(classes.select("node", "_at.*"), "node")
    texts = stored(documents.select(*text_keys(text), F.col(text).alias("text")).join(wanted, ["_text_a", "_text_b"])
                   .groupBy("node").agg(F.first("text").alias("text")), "compared-texts")

    spark = documents.sparkSession
    links = tried = spark.createDataFrame([], "a long, b long")
    groups, grouped = None, shared.withColumn("group", F.col("node"))
    for turn in range(PARTNER_ROUNDS + 1):
        last = turn == PARTNER_ROUNDS
        pairs = remaining_pairs(grouped, percent) if last else partners(grouped, percent, turn)
        new = pairs.join(tried, ["a", "b"], "left_anti").join(tried.toDF("b", "a"), ["a", "b"], "left_anti")
        pairs = stored(new, "candidate-pairs")
        found = stored(verified(pairs, texts, percent, shingle_words), "similar-pairs")
        links, tried = links.unionByName(found), tried.unionByName(pairs)
        if not found.isEmpty():
            groups = connected_components(links).select("node", F.col("component").alias("_group"))
            grouped = stored(shared.join(groups, "node", "left")
                             .select(*shared.columns, F.coalesce("_group", "node").alias("group")), "grouped-shingles")
    group = F.col("node") if groups is None else F.coalesce("_group", "node")
    placed = (classes if groups is None else classes.join(groups, "node", "left")).select(*ids, "_smallest", group.alias("_group"))
    smallest = placed.groupBy("_group").agg(F.min("_smallest").alias("component_id"))
    named = placed.join(smallest, "_group").select(*ids, "component_id")
    return (described.select("_key", *ids).join(named, ids, "left")
            .select(F.col("_key").alias(key), F.col("_n").alias("n_shingles"),
                    F.coalesce("component_id", "_key").alias("component_id")))
