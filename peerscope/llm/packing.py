"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents of equal length are interchangeable, so the packing is worked out on the number of
pieces of each length: a table with as many rows as a sequence has tokens, whatever the
corpus size.  First, sets of lengths that provably dominate every other way to fill a
sequence are fixed for good (Martello and Toth's reduction); the rest is packed best-fit,
longest first.  Both steps work on whole runs of equal sequences.  Each piece then finds
its place by its number among the pieces of its length.

Defined cases: a null text is an empty document, which still has its end token; repeated
rows are packed each; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import running_start, small_batches, stored
from peerscope.llm.tokens import word_encoder


@dataclass(frozen=True)
class Placement:
    """``count`` pieces of ``length``, from number ``rank`` on, go to the sequences from
    ``sequence`` on, ``each`` of them side by side in a sequence from ``offset`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int
    each: int = 1


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths to fix, with how often; ``counts`` keeps what remains.

    A set with the longest piece dominates if the companions in any other feasible set can
    be exchanged for its own, each taking the place of one that is at least as long as what
    it replaces.  Some optimal packing then contains it.
    """
    fixed, sizes = [], sorted(counts)

    def largest(limit: int, without: tuple[int, ...] = ()) -> int:
        """The longest remaining piece of at most ``limit``; 0 if there is none."""
        at = bisect_left(sizes, limit + 1) - 1
        while at >= 0 and counts[sizes[at]] <= without.count(sizes[at]):
            at -= 1
        return sizes[at] if at >= 0 else 0

    for long in sorted(counts, reverse=True):
        while counts[long]:
            room = capacity - long
            partner = largest(room, (long,))
            if not partner:
                chosen = (long,)  # nothing else fits
            else:
                low = next(s for s in sizes if counts[s] > (s == long))
                half = largest(room // 2, (long,))
                if partner == room or 2 * low > room:
                    chosen = (long, partner)  # nothing fills more, or no third piece fits
                elif 3 * low > room and largest(room - partner, (long, partner)) >= half:
                    # At most two more fit, and the shorter of any two is at most ``half``.
                    chosen = (long, partner, largest(room - partner, (long, partner)))
                else:
                    break
            need = Counter(chosen)
            times = min(counts[length] // n for length, n in need.items())
            for length, n in need.items():
                counts[length] -= n * times
            fixed.append((chosen, times))
            while sizes and not counts[sizes[0]]:
                sizes.pop(0)
    return fixed


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go; ``counts`` has the number of each length."""
    rest, taken, placements, sequence = dict(counts), Counter(), [], 0

    def place(length: int, count: int, first: int, offset: int, each: int) -> None:
        placements.append(Placement(length, taken[length], count, first, offset, each))
        taken[length] += count

    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number)
    free: list[int] = []

    def leave(tokens: int, first: int, number: int) -> None:
        if tokens and number:
            if not room.get(tokens):
                room[tokens] = []
                insort(free, tokens)
            room[tokens].append((first, number))

    for lengths, times in dominating_sets(rest, capacity):
        offset = 0
        for length in lengths:
            place(length, times, sequence, offset, 1)
            offset += length
        leave(capacity - offset, sequence, times)
        sequence += times
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):  # the fullest sequences that still have room
                tokens = free[at]
                first, number = room[tokens].pop()
                if not room[tokens]:
                    free.pop(at)
            else:
                tokens, first, number = capacity, sequence, -(-left // (capacity // length))
                sequence += number
            each = min(tokens // length, left)
            used = min(number, left // each)
            place(length, used * each, first, capacity - tokens, each)
            leave(tokens - each * length, first, used)
            leave(tokens, first + used, number - used)
            left -= used * each
    return placements


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                     key: str = "doc_id", text: str = "text", memory_parts: int | None = None) -> DataFrame:
    """Every document as token ids and an end token, in pieces of at most ``capacity``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_path, memory_parts), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, ids in zip(batch["_key"], encoder.encode(batch["_text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((name, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["_key", "piece", "start", "length", "ids_crc32"])

    small_batches(documents)
    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .mapInPandas(cut, f"_key {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("_key", key))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   end_id: int = 1, key: str = "doc_id", text: str = "text",
                   memory_parts: int | None = None) -> DataFrame:
    """The pieces of all documents with sequence_id and offset.

    ``memory_parts`` bounds the words that a worker remembers: more is faster."""
    pieces = stored(tokenized_pieces(documents, tokenizer_path, capacity, end_id, key, text,
                                     memory_parts), "pieces")
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = {row["length"]: row["count"] for row in lengths}
    places = sorted(pack_lengths(counts, capacity), key=lambda p: (p.length, p.rank))
    table = np.array([(p.length, p.rank, p.sequence, p.offset, p.each) for p in places],
                     np.int64).reshape(-1, 5)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Numbers within a length stay below 2 ** 48.
        at = np.searchsorted((shared.value[:, 0] << 48) + shared.value[:, 1],
                             (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        _, first, sequence, offset, each = shared.value[at].T
        number = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + number // each,
                             "offset": offset + number % each * length.to_numpy()})

    numbered = running_start(pieces.withColumn("_one", F.lit(1)), "length",
                             [key, "piece", "ids_crc32"], "_one", sum(counts.values()), "_rank")
    return (numbered.withColumn("_at", place("length", "_rank"))
            .select(key, "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset"))
