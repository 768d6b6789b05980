"""Quality scores from random-indexing word vectors and a small neural network.

Each word has a fixed sparse random index vector, made from its hash, and its word vector is the
sum of the index vectors of its neighbours over the whole corpus: words used alike get alike
vectors, without any matrix to factorise.  The same is done for word forms (letter case, digits,
punctuation, length, and whether a word repeats the one before), of which there are few.  A text
is the mean of its word vectors beside that of its form vectors.  A network with one hidden layer
is fitted on labelled texts, and a temperature fitted on texts that the training leaves out
makes its outputs probabilities.

All vectors are counted over all documents.  Word vectors stay in a table that grows with the
vocabulary; texts are dealt to blocks, and each block fetches the vectors of its own words.  The
network trains on a bounded sample (TRAINING_ROWS) of the labelled documents.

Defined cases: a null text is an empty one and scores as a text without any word; repeated
rows are scored each; without labels all scores are 0.5, with one class near that label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.llm.labelled import labelled_texts
from peerscope.llm.tables import WORD, small_batches, stored

# Cells for word forms, size of a word vector, non-zero entries of an index vector.
FORMS, SIZE, NONZERO = 2048, 64, 6
HIDDEN, TRAINING_ROWS, CALIBRATION_PART = 32, 20_000, 5
AGAIN = FORMS - 1
SHAPES = bytes(97 if 97 <= c < 123 or c > 127 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c
               for c in range(256))
# Characters of a text that are turned to forms at a time.
SLICE = 1 << 20
# About so many words are summed at a time, and so many bytes of text make a block.
WORDS_AT_ONCE, BLOCK_BYTES = 1 << 19, 16 << 20
SUMS = [f"v{i}" for i in range(SIZE)]


def forms(text: str | None) -> Iterator[np.ndarray]:
    """The form cell of every word, in slices of the text."""
    data = (text or "").encode("utf-8", "replace")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        part = data[start:end] if end >= 0 else data[start:]
        start = end + 1 if end >= 0 else len(data)
        words = part.split()
        cells = np.fromiter(map(zlib.crc32, part.translate(SHAPES).split()), np.int64, len(words)) % AGAIN
        own = np.fromiter(map(hash, words), np.int64, len(words))
        cells[1:][own[1:] == own[:-1]] = AGAIN
        yield cells


def index_vectors() -> np.ndarray:
    """The fixed random index vector of each form: a few entries of 1 and -1."""
    rng, table = np.random.default_rng(11), np.zeros((FORMS, SIZE), np.int64)
    for row in table:
        row[rng.choice(SIZE, NONZERO, replace=False)] = rng.choice([-1, 1], NONZERO)
    return table


def form_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of each form, from its neighbours in all documents, scaled to length 1."""
    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(FORMS * FORMS, np.int64)
        for batch in batches:
            held, size = [], 0
            for cells in (c for t in batch["text"] for c in forms(t)):
                held.append(cells[:-1] * FORMS + cells[1:])
                size += len(cells)
                if size > SLICE:
                    np.add.at(pairs, np.concatenate(held), 1)
                    held, size = [], 0
            if held:
                np.add.at(pairs, np.concatenate(held), 1)
        follows = pairs.reshape(FORMS, FORMS)
        index = index_vectors().astype(float)  # sums stay exact: whole numbers below 2 ** 53
        sums = follows @ index + follows.T @ index
        form, place = np.nonzero(sums)
        yield pd.DataFrame({"form": form, "place": place, "value": sums[form, place].astype(np.int64)})

    summed = (documents.select(F.col(text).alias("text"))
              .mapInPandas(neighbours, "form long, place long, value long")
              .groupBy("form", "place").agg(F.sum("value").alias("value")).toPandas())
    table = np.zeros((FORMS, SIZE))  # FORMS * SIZE numbers, whatever the corpus size
    table[summed["form"].to_numpy(int), summed["place"].to_numpy(int)] = summed["value"].to_numpy(float)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def hashed_words(text: str) -> Column:
    """The hash of every word of a text, in order and without regard to case."""
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0)),
                       lambda word: F.xxhash64(word))


def neighbour_sums(words: np.ndarray, text: np.ndarray) -> pa.Table:
    """Each different word, and the sum of its neighbours' index vectors within a text."""
    at, different = pd.factorize(words)
    bits = different.astype(np.uint64)
    near = np.flatnonzero(text[1:] == text[:-1])
    own, other = np.concatenate([at[near], at[near + 1]]), np.concatenate([at[near + 1], at[near]])
    sums = np.zeros(len(different) * SIZE)
    for k in range(NONZERO):  # a place and a sign from seven bits of the hash
        entry = (bits >> np.uint64(7 * k)).astype(np.int64)
        sums += np.bincount(own * SIZE + (entry % SIZE)[other], (1 - 2 * (entry // SIZE % 2))[other], len(sums))
    sums = sums.astype(np.int64).reshape(-1, SIZE)
    return pa.table([pa.array(different), *map(pa.array, sums.T)], names=["word", *SUMS])


def word_vectors(documents: DataFrame, text: str = "text") -> DataFrame:
    """word (its hash) and vector, from its neighbours in all documents.

    Only a vector's direction is used, so its entries are stored as bytes, the largest as 127.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0
        for batch in batches:
            for row in range(len(batch)):
                words = batch["words"][row].values.to_numpy()
                held.append((words, np.full(len(words), texts)))
                size, texts = size + len(words), texts + 1
                if size > WORDS_AT_ONCE:
                    yield from neighbour_sums(*map(np.concatenate, zip(*held))).to_batches(10_000)
                    held, size = [], 0
        if size:
            yield from neighbour_sums(*map(np.concatenate, zip(*held))).to_batches(10_000)

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.column_stack([batch[name].to_numpy() for name in SUMS]).astype(float)
            entries = np.rint(sums * 127 / np.maximum(np.abs(sums).max(axis=1, keepdims=True), 1)).astype(np.int8)
            vectors = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * SIZE, pa.array(entries.ravel()))
            yield pa.RecordBatch.from_arrays([batch["word"], vectors], names=["word", "vector"])

    summed = (documents.select(hashed_words(text).alias("words"))
              .mapInArrow(neighbours, ", ".join(f"{name} long" for name in ["word", *SUMS]))
              .groupBy("word").agg(*[F.sum(name).alias(name) for name in SUMS]))
    return stored(summed.mapInArrow(as_bytes, "word long, vector array<tinyint>"), "word-vectors")


def with_words(documents: DataFrame, vectors: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with _words: the mean of the vectors of each text's words, scaled to length 1."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = (documents.withColumn("_block", F.pmod(F.xxhash64(key, text), F.lit(blocks)))
             .repartition(blocks, "_block").withColumn("_words", hashed_words(text)))

    def ask(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = pa.chunked_array([c.flatten() for c in rows["_words"].chunks], pa.int64()).unique()
        return pa.table({"_block": pa.array(np.full(len(words), block[0].as_py(), np.int64)), "word": words})

    def pool(rows: pa.Table, known: pa.Table) -> pa.Table:
        index = pd.Index(known["word"].to_numpy())
        entries = pa.chunked_array([c.flatten() for c in known["vector"].chunks], pa.int8())
        table = entries.to_numpy().reshape(-1, SIZE).astype(np.float32)
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
        means = np.zeros((len(rows), SIZE))
        for i, words in enumerate(rows["_words"]):
            at = index.get_indexer(words.values.to_numpy())
            for start in range(0, len(at), SLICE):
                means[i] += table[at[start:start + SLICE]].sum(axis=0, dtype=float) / len(at)
        kind = pa.list_(pa.field("element", pa.float64()))
        return rows.drop_columns(["_block", "_words"]).append_column("_words", pa.array(list(means), kind))

    asked = dealt.groupBy("_block").applyInArrow(ask, "_block long, word long")
    schema = documents.withColumn("_words", F.lit(None).cast("array<double>")).schema
    return (dealt.groupBy("_block").cogroup(asked.join(vectors, "word").groupBy("_block"))
            .applyInArrow(pool, schema))


@dataclass
class Network:
    """Layers of the network; ``scale`` standardises its input."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        return np.column_stack([np.tanh(x @ self.first), np.ones(len(x))]) @ self.second

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, held_back: np.ndarray, epochs: int = 60) -> Network:
    """Fit the layers by Adam, then the temperature on the ``held_back`` rows."""
    rng = np.random.default_rng(5)
    fitted, labels = x[~held_back], y[~held_back]
    centre = fitted.mean(axis=0) if len(fitted) else np.zeros(x.shape[1])
    scale = fitted.std(axis=0) + 1e-6 if len(fitted) else np.ones(x.shape[1])
    net = Network(centre, scale, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    inputs = np.column_stack([(fitted - centre) / scale, np.ones(len(fitted))])
    moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)], 0
    for _ in range(epochs if len(fitted) else 0):
        for rows in np.array_split(rng.permutation(len(fitted)), max(1, len(fitted) // 64)):
            a = inputs[rows]
            hidden = np.column_stack([np.tanh(a @ net.first), np.ones(len(rows))])
            error = 1 / (1 + np.exp(-np.clip(hidden @ net.second, -30, 30))) - labels[rows]
            back = error[:, None] * net.second[:-1] * (1 - hidden[:, :-1] ** 2)
            step += 1
            for weights, gradient, (mean, square) in zip(
                    (net.first, net.second), (a.T @ back / len(rows), hidden.T @ error / len(rows)), moments):
                gradient = gradient + 1e-4 * weights
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                weights -= 0.005 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if held_back.any():
        logits, truth = net.logits(x[held_back]), y[held_back]
        loss = {t: np.logaddexp(0, -np.where(truth == 1, logits, -logits) / t).mean()
                for t in np.geomspace(0.25, 10, 60)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def pool_text(text: str | None, vectors: np.ndarray) -> np.ndarray:
    counts = sum((np.bincount(cells, minlength=FORMS) for cells in forms(text)), np.zeros(FORMS))
    return counts @ vectors / max(1.0, counts.sum())


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with _score: how likely each text is of good quality, learnt from the
    labels of the documents whose ``key`` is ``usable``."""
    small_batches(documents)
    vectors, words = form_vectors(documents, text), word_vectors(documents, text)
    sample = (labelled_texts(documents, labels, label, usable, key, text)
              .orderBy(F.xxhash64(F.lit(2), key)).limit(TRAINING_ROWS)
              .withColumn("part", F.pmod(F.xxhash64(key), F.lit(CALIBRATION_PART))))
    known = with_words(stored(sample, "quality-sample"), words, key, "text")
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def form_means(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([pool_text(t, shared.value) for t in batch])

    known = stored(known.select(F.concat(form_means("text"), "_words").alias("x"), "label", "part"),
                   "quality-features").toPandas()
    x = np.array(known["x"].tolist(), float).reshape(-1, 2 * SIZE)
    net = train(x, known["label"].to_numpy(float), known["part"].to_numpy() == 0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, means in batches:
            features = [np.concatenate([pool_text(t, shared.value), m]) for t, m in zip(texts, means)]
            yield pd.Series(net.score(np.array(features, float).reshape(-1, 2 * SIZE)))

    return with_words(documents, words, key, text).withColumn("_score", score(text, "_words")).drop("_words")
