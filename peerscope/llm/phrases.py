"""Collocations: phrases whose words stand together far more often than apart.

Counts follow the stripes pattern: each prefix keys a counter of the words that follow it.
Tasks build the stripes of their texts, and equal stripes are added up element by element.  That
one structure holds everything the scores need: its entries are the phrases with their counts,
the count of any part of a phrase is an entry too, and the largest entry of a phrase's own stripe
(or of those that end in it) says whether a longer phrase takes its place.  The merged
stripes lie in a table with a row per entry, so no task has to hold the stripe of a common word.

Most phrases of a corpus are rare, and are kept out of the stripes by a sieve: a bit map of fixed
size, set by frequent phrases.  These are found by counting hashes, word by word: a phrase can
only be frequent if its parts are, so longer ones are counted only where their parts pass the
sieve so far.  It may let a rare phrase pass, whose exact count then drops it; it never stops
a frequent one.

Defined cases: a null text is empty; a null language is ``und``; repeated rows count each; ties
in score and count are ordered by the phrase's bytes; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.tables import small_batches, stored
from peerscope.llm.words import joined, runs, words

# Small letters, and one sign for all that ends a piece of text.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
GAPS = np.isin(np.arange(256), np.frombuffer(b" \t\n", np.uint8))
# Bits of the sieve, and bytes of text counted at a time.
SIEVE_BITS, CHUNK = 1 << 25, 2 << 20
LONGEST = 4
STRIPES = "lang string, size int, prefix string, next array<string>, count array<long>"


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SIEVE_BITS.bit_length() + 1)).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(language, text): the pieces of the batch's texts, joined to about CHUNK bytes."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        text, start = (text or b"").translate(PIECES), 0
        while start < len(text):
            end = text.find(b"\n", start + CHUNK)
            held.setdefault(lang, []).append(text[start:] if end < 0 else text[start:end])
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
            start = len(text) if end < 0 else end
            if size[lang] >= CHUNK:
                yield lang, b"\n".join(held.pop(lang))
                size[lang] = 0
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _found(text: bytes, sizes: list[int], sieve: np.ndarray | None, part: int | None) -> Iterator[tuple]:
    """(size, first bytes, ends, starting words, hashes) of a text's phrases of each size.

    With a ``sieve``, only those all of whose parts of ``part`` words (by default, the whole phrase) pass.
    """
    first, last, hashes = words(text, GAPS)
    if not len(first):
        return
    piece = np.cumsum(np.frombuffer(text, np.uint8) == 10, dtype=np.int32)[first]
    for size in sizes:
        number = len(first) - size + 1
        if number < 1:
            continue
        usable = piece[:number] == piece[size - 1:]
        if sieve is not None:
            passes = sieve[_places(runs(hashes, part or size))]
            for shift in range(size - (part or size) + 1):
                usable &= passes[shift:shift + number]
        at = np.flatnonzero(usable)
        yield size, first, last, at, joined([hashes[at + shift] for shift in range(size)])


def add_to_sieve(texts: DataFrame, sizes: list[int], least: int, sieve: np.ndarray | None) -> np.ndarray:
    """``sieve`` with the bits of all phrases of ``sizes`` that occur ``least`` times or more.

    Longer phrases are counted only if their parts of one word less than the shortest of ``sizes`` pass.
    """
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in _chunks(batch):
                for *_, keys in _found(text, sizes, shared.value, sizes[0] - 1):
                    key, times = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times)], names=["key", "times"])

    frequent = texts.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")) \
        .where(F.col("times") >= least)
    place = F.shiftrightunsigned("key", 64 - SIEVE_BITS.bit_length() + 1)
    # As 64-bit words, of which there are SIEVE_BITS / 64 at most.
    rows = stored(frequent.select(F.floor(place / 64).alias("at"), (place % 64).cast("int").alias("bit"))
                  .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")), "phrase-sieve").toPandas()
    packed = np.zeros(SIEVE_BITS // 64, np.int64)
    packed[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    bits = np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)
    return bits if sieve is None else bits | sieve


def words_of(text: bytes, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The words of a text, which stand from ``first`` to ``last``."""
    letters = np.frombuffer(text, np.uint8)
    ends = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters[~GAPS[letters]])])


def stripes_of(lang: str, size: int, found: pa.Array, at: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """The stripes of a text's different phrases of ``size`` words, which start at the words ``at``."""
    parts = [found.take(pa.array(at + shift)) for shift in range(size)]
    prefix = (pc.binary_join_element_wise(*parts[:-1], " ") if size > 1 else pa.repeat("", len(at))).dictionary_encode()
    stripe = prefix.indices.to_numpy()
    order = np.argsort(stripe, kind="stable")
    number = len(prefix.dictionary)
    starts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(stripe, minlength=number))]), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.repeat(lang, number), pa.repeat(pa.scalar(size, pa.int32()), number), prefix.dictionary,
        pa.ListArray.from_arrays(starts, parts[-1].take(pa.array(order))),
        pa.ListArray.from_arrays(starts, pa.array(counts[order], pa.int64()))], names=["lang", "size", "prefix", "next", "count"])


def count_stripes(texts: DataFrame, least: int, sieve: np.ndarray) -> DataFrame:
    """lang, size, prefix, next and count of the phrases found ``least`` times or more.

    Single words have an empty prefix; the row without a next word has the count of all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _chunks(batch):
                for size, first, last, at, keys in _found(text, list(range(1, LONGEST + 1)), shared.value, None):
                    if size == 1:
                        found = words_of(text, first, last)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": [lang], "size": [1], "prefix": [""], "next": [[None]], "count": [[len(first)]]},
                            pa.schema([("lang", pa.string()), ("size", pa.int32()), ("prefix", pa.string()),
                                       ("next", pa.list_(pa.string())), ("count", pa.list_(pa.int64()))]))
                    _, one, counts = np.unique(keys, return_index=True, return_counts=True)
                    yield stripes_of(lang, size, found, at[one], counts)

    entries = texts.mapInArrow(stripes, STRIPES).select("lang", "size", "prefix", F.inline(F.arrays_zip("next", "count")))
    return stored(entries.groupBy("lang", "size", "prefix", "next").agg(F.sum("count").alias("count"))
                  .where((F.col("count") >= least) | F.col("next").isNull()), "stripes")


def phrase() -> Column:
    return F.when(F.col("size") == 1, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def exact(column: str) -> Column:
    """A count as a decimal, whose products cannot overflow."""
    return F.col(column).cast("decimal(20,0)")


def scored_phrases(entries: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of every phrase of several words, by its weakest cut."""
    counts = entries.select("lang", phrase().alias("phrase"), F.col("count").alias("a"))
    parts = F.split("phrase", " ")
    cuts = (counts.where(F.size(parts) > 1)
            .select("*", parts.alias("_words"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("_cut"))
            .select("lang", "phrase", "a", "_cut", F.concat_ws(" ", F.slice("_words", 1, F.col("_cut"))).alias("_first"),
                    F.concat_ws(" ", F.slice("_words", F.col("_cut") + 1, LONGEST)).alias("_rest")))
    first = counts.select("lang", F.col("phrase").alias("_first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("_rest"), F.col("a").alias("r"))
    # DIV divides whole numbers, without rounding.
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    return (cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).withColumn("score", score)
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "_cut", "l", "r")).alias("_weakest"))
            .select("lang", "phrase", "a", "_weakest.l", "_weakest.r", "_weakest.score"))


def mine_phrases(documents: DataFrame, least: int = 30, most: int = 2000, covered: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``most`` best phrases of two to four words: lang, rank, phrase, a, l, r, n, score.

    ``least``: occurrences a phrase needs.  ``covered``: a phrase goes if a longer one that holds
    it has this percentage of its occurrences.
    """
    small_batches(documents)
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    sieve = None
    for sizes in ([1], [2], list(range(3, LONGEST + 1))):
        sieve = add_to_sieve(texts, sizes, least, sieve)
    stripes = count_stripes(texts, least, sieve)
    entries = stripes.where("next IS NOT NULL")
    totals = stripes.where("next IS NULL").select("lang", F.col("count").alias("n"))
    # The longest count among a phrase's own stripe and the entries that end in it.
    without_first = F.regexp_replace(phrase(), "^[^ ]* ", "")
    grown = entries.where("size > 2")
    over = (grown.select("lang", F.col("prefix").alias("phrase"), "count")
            .unionByName(grown.select("lang", without_first.alias("phrase"), "count"))
            .groupBy("lang", "phrase").agg(F.max("count").alias("_longer")))
    kept = (scored_phrases(entries).join(over, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (exact("_longer") * 100 < exact("a") * covered)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
