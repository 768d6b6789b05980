"""Remove passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else goes; or every
word covered by ``length`` words that do, whatever white space parts them.  The search narrows
down where such strings can start, without sorting all suffixes:

1. Each possible start is given to an anchor: the place with the smallest hash among the
   short strings inside its window.  Equal windows have their anchor at the same place, so
   only starts whose anchor string occurs again stay in the search.
2. The starts of one anchor form a range.  All its windows share a core, and together they
   span a longer string.  If the core occurs once, no window of the range occurs again; if
   the whole span does, every window does.  Where a core occurs in different spans, one range
   of each span is split and both questions are asked of the parts, down to single windows.

All decisions are counts of 64-bit string hashes, which combine before the shuffle, so a
passage that a third of all documents share is no bottleneck.  Text moves only for the
documents with undecided ranges and for the final cut.

Defined cases: a null text is empty; texts shorter than ``length`` stay whole; repeated rows
are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import small_batches, stored
from peerscope.llm.words import words

# The sizes of the ranges of windows asked about after those that share an anchor.
RANGES = (16, 1)
# Window starts handled at a time in a long text; places in a slice fit in PLACE_BITS.
SLICE, PLACE_BITS = 1 << 19, 20
_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(0, 2 ** 64, 256, np.uint64)
BASE = 0x5851F42D4C957F2D


class Hashes:
    """Hashes of any substring of a text, from running sums."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = max(1 << 16, 2 * len(data))
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 2 ** 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = BYTE_CODES[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * self.powers[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """The hash of the bytes from ``start`` up to ``end``."""
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)


def symbols(text: str | None, by_words: bool) -> np.ndarray:
    """What windows are made of: the bytes of a text, or the hashes of its words."""
    data = (text or "").encode("utf-8", "replace")
    return words(data)[2] if by_words else np.frombuffer(data, np.uint8)


def anchor_windows(length: int) -> int:
    """Windows that compete for an anchor: the greatest power of two within two thirds of a window."""
    return 1 << (max(1, 2 * length // 3).bit_length() - 1)


def _slices(text: str | None, length: int, by_words: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(first place, symbols): slices of a text that hold SLICE window starts each."""
    data = symbols(text, by_words)
    for start in range(0, len(data) - length + 1, SLICE):
        yield start, data[start:start + SLICE + length - 1]


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor place, first and last window start, and the hashes of core and span, for each
    run of windows with one anchor."""
    competing = anchor_windows(length)
    hashes, short = Hashes(data), length - competing + 1
    places = len(data) - short + 1
    least = hashes.of(slice(0, places), slice(short, short + places))
    least &= np.uint64((2 ** 64 - 1) ^ (2 ** PLACE_BITS - 1))
    least |= np.arange(places, dtype=np.uint64)  # the first place wins a tie
    width = 1
    while width < competing:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    last = np.append(np.flatnonzero(least[1:] != least[:-1]), len(least) - 1)
    first = np.append(0, last[:-1] + 1)
    anchor = (least[last] & np.uint64(2 ** PLACE_BITS - 1)).astype(np.int64)
    return (anchor, first, last, hashes.of(anchor, anchor + short),
            hashes.of(first, last + length) ^ (anchor - first).astype(np.uint64))


COLUMNS = ["text_a", "text_b", "anchor", "first", "last", "core", "span"]
RANGE_ROWS = ", ".join(f"{c} long" for c in COLUMNS)


def _rows(keys: tuple[int, int], offset: int, anchor, first, last, core, span) -> np.ndarray:
    size = len(anchor)
    return np.stack([np.full(size, keys[0]), np.full(size, keys[1]), anchor + offset, first + offset,
                     last + offset, core.view(np.int64), span.view(np.int64)], axis=1)


def _frames(parts: Iterator[np.ndarray], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """The parts gathered to tables of about ``rows`` rows."""
    held, size = [np.zeros((0, len(COLUMNS)), np.int64)], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= rows:
            yield pd.DataFrame(np.concatenate(held), columns=COLUMNS)
            held, size = held[:1], 0
    yield pd.DataFrame(np.concatenate(held), columns=COLUMNS)


def _anchor_ranges(texts: DataFrame, length: int, by_words: bool) -> DataFrame:
    """The ranges of window starts of all texts."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(_rows((a, b), offset, *_anchored(data, length)) for batch in batches
                           for a, b, text in zip(batch["text_a"], batch["text_b"], batch["text"])
                           for offset, data in _slices(text, length, by_words))

    return texts.mapInPandas(ranges, RANGE_ROWS)


def _split_ranges(touched: DataFrame, size: int, length: int, by_words: bool) -> DataFrame:
    """The ranges of each text cut into parts of at most ``size`` starts, counted from the anchor."""
    def split_text(keys: tuple[int, int], text: str | None, anchor, first, last) -> Iterator[np.ndarray]:
        data, done = symbols(text, by_words), 0
        while done < len(first):  # as many ranges as lie in one slice of the text
            some = slice(done, max(done + 1, int(np.searchsorted(first, first[done] + SLICE))))
            done, begin = some.stop, first[some.start]
            hashes = Hashes(data[begin:last[some].max() + length])
            low, high = (anchor[some] - last[some]) // size, (anchor[some] - first[some]) // size
            number = high - low + 1
            at, start, end = (np.repeat(x[some], number) for x in (anchor, first, last))
            part = np.arange(len(at)) - np.repeat(np.cumsum(number) - number - low, number)
            nearest, farthest = at - part * size, at - part * size - size + 1
            start, end = np.maximum(farthest, start), np.minimum(nearest, end)
            # The core is that of the whole part, also where the range cuts the part off.
            core = hashes.of(nearest - begin, farthest + length - begin) ^ part.astype(np.uint64)
            span = hashes.of(start - begin, end + length - begin) ^ (at - start).astype(np.uint64)
            yield _rows(keys, 0, at, start, end, core, span)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(part for batch in batches for a, b, text, *ranges in batch.itertuples(index=False)
                           for part in split_text((a, b), text, *ranges))

    return touched.mapInPandas(split, RANGE_ROWS)


def repeated_ranges(texts: DataFrame, length: int, by_words: bool = False) -> DataFrame:
    """text_a, text_b, first and last: ranges of starts whose windows all occur elsewhere.

    ``texts`` has a row per document, with a 128-bit key of its text in text_a and text_b.
    """
    keys, place = ["text_a", "text_b"], ["anchor", "first", "last"]
    ranges, found = _anchor_ranges(texts, length, by_words), None
    sizes = [size for size in RANGES if size < anchor_windows(length)]  # no more than share an anchor
    for size in (*sizes, 0):
        ranges = stored(ranges, "repeat-ranges")
        spans = stored(ranges.groupBy("core", "span").agg(
            F.count("*").alias("_n"), F.min(F.struct(*keys, *place)).alias("_one")), "repeat-spans")
        again = (ranges.join(spans.where("_n > 1").select("core", "span"), ["core", "span"])
                 .select(*keys, "first", "last"))
        found = again if found is None else found.unionByName(again)
        if not size:
            return found
        # One range for each different span of a core that has several: what is undecided,
        # and what it may have in common with others.
        cores = spans.groupBy("core").count().where("count > 1").select("core")
        open_ranges = (spans.join(cores, "core").select("_one.*").groupBy(*keys)
                       .agg(F.sort_array(F.collect_list(F.struct("first", "last", "anchor"))).alias("_at"))
                       .select(*keys, *[F.col(f"_at.{c}").alias(c) for c in place]))
        touched = texts.join(open_ranges, keys)
        if size == sizes[0]:  # later steps need only these texts, and each of them once
            touched = stored(touched.groupBy(*keys).agg(*[F.first(c).alias(c) for c in ["text", *place]]),
                             "repeat-texts")
            texts = touched.select(*keys, "text")
        ranges = _split_ranges(touched.select(*keys, "text", *place), size, length, by_words)


def cut_ranges(text: str | None, first: list[int], last: list[int], length: int,
               by_words: bool = False) -> tuple[bytes, int, int]:
    """What is left of a text without its repeated windows, the bytes removed and the runs.

    ``first`` is sorted; it and ``last`` are the ends of ranges of window starts."""
    data = (text or "").encode("utf-8", "replace")
    begins, ends = first, [stop + length for stop in last]
    if by_words and first:
        start, stop, _ = words(data)
        begins, ends = start[first].tolist(), stop[np.array(last) + length - 1].tolist()
    kept, end, removed, runs = [], 0, 0, 0
    for begin, stop in zip(begins, ends):
        if begin > end or not runs:
            kept.append(data[end:begin])
            runs += 1
            end = begin
        removed += max(0, stop - end)
        end = max(end, stop)
    return b"".join([*kept, data[end:]]), removed, runs


def remove_repeats(documents: DataFrame, length: int = 400, text: str = "text",
                   keep_text: bool = True, by_words: bool = False) -> DataFrame:
    """``documents`` with _bytes, _removed, _runs and _sha256 (of the remaining bytes).

    ``length`` counts bytes, or words with ``by_words``.
    With ``keep_text`` the text is what remains; characters cut in two are left out.
    """
    small_batches(documents)
    keyed = documents.withColumns({
        "_a": F.xxhash64(F.lit(0), text), "_b": F.xxhash64(F.lit(1), text)})
    texts = keyed.select(F.col("_a").alias("text_a"), F.col("_b").alias("text_b"), F.col(text).alias("text"))
    ranges = (repeated_ranges(texts, length, by_words).groupBy("text_a", "text_b")
              .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_at"))
              .select(F.col("text_a").alias("_a"), F.col("text_b").alias("_b"),
                      F.col("_at.first").alias("_first"), F.col("_at.last").alias("_last")))
    kinds = "rest string, removed long, runs long, sha256 string"

    @F.pandas_udf(kinds)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, lasts in batches:
            rows = []
            for content, first, last in zip(texts, firsts, lasts):
                found = ([], []) if first is None else (first.tolist(), last.tolist())
                rest, removed, runs = cut_ranges(content, *found, length, by_words)
                rows.append((rest.decode("utf-8", "ignore") if keep_text else None, removed, runs,
                             hashlib.sha256(rest).hexdigest()))
            yield pd.DataFrame(rows, columns=["rest", "removed", "runs", "sha256"])

    # Else Spark cuts again for a filter on the result, in a second Python process per core.
    cut = cut.asNondeterministic()
    done = (keyed.join(ranges, ["_a", "_b"], "left").withColumn("_cut", cut(text, "_first", "_last"))
            .withColumns({"_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                          "_removed": F.col("_cut.removed"), "_runs": F.col("_cut.runs"),
                          "_sha256": F.col("_cut.sha256")}))
    if keep_text:
        done = done.withColumn(text, F.when(F.col("_removed") > 0, F.col("_cut.rest")).otherwise(F.col(text)))
    return done.select(*documents.columns, "_bytes", "_removed", "_runs", "_sha256")
