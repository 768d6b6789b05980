"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models of letter sequences are counted from labelled texts, one from toxic and one from
ordinary ones; letters rather than words, so that inflected forms of a rare expression help
each other.  The evidence is the log-likelihood under the toxic model less that under the
ordinary one, divided by the length: once for the whole text, once for its most toxic
passage.  What a class has hardly seen falls back to the counts that both classes share, and these to
how many different letters stand before a shorter sequence, so it counts for neither.

Counts cover all labelled texts, are summed before they are shuffled, and stay in a table that
no machine holds as a whole, so a sequence seen once counts at any corpus size.  Texts are dealt
to blocks.  Each block asks once for every different sequence that it holds; the table's parts
answer with the evidence.  A part has all sequences with the same middle letters, which is all
that smoothing compares.  A calibration, fitted on labelled texts that the counts leave out,
gives a probability.

Defined cases: a null text is an empty one and has no evidence; unlabelled texts are scored
only; repeated rows are scored each; if a class has no labelled text, all scores are near
the share of toxic labels (0 without any label).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.llm.labelled import fit_logistic, labelled_texts
from peerscope.llm.tables import small_batches, stored

# Letters in a sequence and in a passage.
ORDER, PASSAGE = 5, 8
# About so many bytes of text make a block, and so many sequences a part of the counts.
BLOCK_BYTES, PART_SEQUENCES = 16 << 20, 8192
DISCOUNT = 0.75
# One labelled text in so many goes to the calibration, which uses so many of them at most.
CALIBRATION_PART, CALIBRATION_ROWS = 5, 20_000
# Letters without case; digits and bytes of other alphabets stay, all else is a space.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Letters handled at a time in a long text.
SLICE = 1 << 20


def sequences(text: str | None) -> Iterator[np.ndarray]:
    """The key of every sequence of ORDER letters, in slices of the text."""
    words = b" ".join((text or "").encode("utf-8", "replace").translate(LETTERS).split())
    letters = np.frombuffer(b" " + words + b" ", np.uint8)
    for start in range(0, len(letters) - ORDER + 1, SLICE):
        part = letters[start:start + SLICE + ORDER - 1].astype(np.int64)
        keys = np.zeros(len(part) - ORDER + 1, np.int64)
        for i in range(ORDER):
            keys = keys << 8 | part[i:len(part) - ORDER + 1 + i]
        yield keys


def count_sequences(labelled: DataFrame) -> DataFrame:
    """key, n0 and n1: how often ordinary and toxic texts hold each sequence."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                keys = [k << 1 | toxic for text, toxic in
                        zip(part["text"], part["label"]) for k in sequences(text)]
                found, times = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
                toxic = found & 1
                yield pd.DataFrame({"key": found >> 1, "n0": times * (1 - toxic), "n1": times * toxic})

    return (labelled.mapInPandas(count, "key long, n0 long, n1 long")
            .groupBy("key").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def part_of(keys: np.ndarray | Column, parts: int) -> np.ndarray | Column:
    """The part of the counts that a sequence belongs to, by its middle letters."""
    middle = (keys - keys % 256) % (1 << 8 * (ORDER - 1))
    return middle * 40503 % 1000003 % parts


def kneser_ney_evidence(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(last letter | letters before) under the toxic less that under the ordinary model,
    and the same for a last letter that neither class has seen after these letters.

    ``counts`` has a column for each class (ordinary, toxic).
    """
    def sums(groups: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        _, at = np.unique(groups, return_inverse=True)
        return [np.bincount(at, v)[at] for v in values]

    before, shorter = keys >> 8, keys & ((1 << 8 * (ORDER - 1)) - 1)
    one = np.ones(len(keys))
    contexts, = sums(shorter, one)  # different letters before the shorter sequence
    first = np.unique(shorter, return_index=True)[1]
    weight = np.zeros(len(keys))
    weight[first] = contexts[first]
    likely = contexts / sums(shorter >> 8, weight)[0]
    pooled = counts.sum(axis=1)
    models, left = [], []
    for n in (pooled, counts[:, 0], counts[:, 1]):
        total, kinds = sums(before, n, (n > 0).astype(float))
        seen = total > 0
        total = np.maximum(total, 1)
        base = models[0] if models else likely
        left.append(np.where(seen, DISCOUNT * kinds / total, 1))
        models.append(np.maximum(n - DISCOUNT, 0) / total + left[-1] * base)
    return np.log(models[2] / models[1]), np.log(left[2] / left[1])


def look_up(index: pd.Index, values: np.ndarray, wanted: np.ndarray, default: float | np.ndarray = 0.0) -> np.ndarray:
    """The value of each wanted key of the index, or the default."""
    at = index.get_indexer(wanted)
    return np.where(at >= 0, np.append(values, 0.0)[at], default)


def text_evidence(text: str | None, index: pd.Index, values: np.ndarray) -> tuple[float, float]:
    """Evidence per letter of the whole text, and of its most toxic passage.

    A text shorter than a passage is one passage; passages also cross the slices of a long text.
    """
    total, letters, most, before = 0.0, 0, 0.0, np.zeros(0)
    for keys in sequences(text):
        found = look_up(index, values, keys)
        total, letters = total + found.sum(), letters + len(found)
        joined = np.concatenate([before, found])
        sums = np.concatenate([[0.0], np.cumsum(joined)])
        width = min(PASSAGE, len(joined))
        most = max(most, float((sums[width:] - sums[:-width]).max()) / PASSAGE)
        before = joined[-(PASSAGE - 1):]
    return total / max(letters, 1), most


def evidence_of(documents: DataFrame, counts: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with _whole and _passage, the evidence by the counts of all sequences."""
    parts = counts.count() // PART_SEQUENCES + 1
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = (documents.withColumn("_block", F.pmod(F.xxhash64(key, text), F.lit(blocks)))
             .repartition(blocks, "_block"))

    def ask(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """The different sequences of a block, in one row for each part of the counts."""
        found = [np.zeros(0, np.int64)]
        for value in rows[text]:
            found += [pd.unique(keys) for keys in sequences(value.as_py())]
            if sum(map(len, found[1:])) > SLICE:
                found = [pd.unique(np.concatenate(found))]
        keys = np.unique(np.concatenate(found))
        part = part_of(keys, parts)
        order = np.argsort(part, kind="stable")
        names, starts = np.unique(part[order], return_index=True)
        return pa.table({"_block": pa.array([block[0].as_py()] * len(names), pa.int64()), "part": names,
                         "keys": pa.array([k.tobytes() for k in np.split(keys[order], starts[1:])][:len(names)],
                                          pa.binary())})

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        """The evidence of the sequences asked for, from one part of the counts."""
        keys = known["key"].to_numpy()
        seen, unseen = kneser_ney_evidence(keys, np.column_stack([known["n0"], known["n1"]]).astype(float))
        before, first = np.unique(keys >> 8, return_index=True)
        index, contexts = pd.Index(keys), pd.Index(before)
        values = []
        for value in asked["keys"]:
            wanted = np.frombuffer(value.as_py(), np.int64)
            values.append(look_up(index, seen, wanted, look_up(contexts, unseen[first], wanted >> 8))
                          .astype(np.float32).tobytes())
        return pa.table({"_block": asked["_block"], "keys": asked["keys"], "evidence": pa.array(values, pa.binary())})

    def weigh(rows: pa.Table, answers: pa.Table) -> pa.Table:
        index = pd.Index(np.frombuffer(b"".join(answers["keys"].to_pylist()), np.int64))
        values = np.frombuffer(b"".join(answers["evidence"].to_pylist()), np.float32).astype(float)
        found = np.array([text_evidence(t.as_py(), index, values) for t in rows[text]], float).reshape(-1, 2)
        return (rows.drop_columns(["_block"]).append_column("_whole", pa.array(found[:, 0]))
                .append_column("_passage", pa.array(found[:, 1])))

    asked = dealt.groupBy("_block").applyInArrow(ask, "_block long, part long, keys binary")
    answers = (counts.withColumn("part", part_of(F.col("key"), parts).cast("long")).groupBy("part")
               .cogroup(asked.groupBy("part")).applyInArrow(answer, "_block long, keys binary, evidence binary"))
    schema = documents.withColumns({"_whole": F.lit(0.0), "_passage": F.lit(0.0)}).schema
    return dealt.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(weigh, schema)


def calibrate(sample: DataFrame, counts: DataFrame, key: str) -> list[float]:
    """Weights of the two kinds of evidence, and a constant, from labelled texts."""
    held = stored(evidence_of(sample, counts, key, "text").select("label", "_whole", "_passage"),
                  "toxicity-evidence").toPandas()
    if not len(held):
        return [0.0, 0.0, 0.0]
    return fit_logistic(held[["_whole", "_passage"]].to_numpy(), held["label"].to_numpy()).tolist()


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with _score: how likely each text is toxic, learnt from the labels of
    the documents whose ``key`` is ``usable``."""
    small_batches(documents)
    labelled = labelled_texts(documents, labels, label, usable, key, text)
    classes = {row["label"] for row in labelled.select("label").distinct().collect()}
    if len(classes) < 2:
        return documents.withColumn("_score", F.lit(1 / (1 + math.exp(-30.0 if 1 in classes else 30.0))))
    part = F.pmod(F.xxhash64(key), F.lit(CALIBRATION_PART))
    counts = stored(count_sequences(labelled.where(part != 0)), "toxicity-counts")
    sample = labelled.where(part == 0).orderBy(F.xxhash64(F.lit(1), key)).limit(CALIBRATION_ROWS)
    whole, passage, constant = calibrate(stored(sample, "toxicity-calibration"), counts, key)
    return (evidence_of(documents, counts, key, text)
            .withColumn("_score", 1 / (1 + F.exp(-(F.col("_whole") * whole + F.col("_passage") * passage + constant))))
            .drop("_whole", "_passage"))
