"""Write tokenised documents in training order, as binary files of fixed-length sequences.

Each task joins its documents' tokens, ended by an end token, and cuts them into sequences of
one length; only a task's last sequence is filled up.  A keyed Feistel permutation gives
every sequence its place in the training order: it permutes a power-of-four range, and
places beyond the last sequence are permuted again until they fall inside.  Tasks then write
ranges of places to files.  All sequences take the same number of bytes, so place n is at
byte (n mod sequences per file) * stride of its file, and a reader can resume anywhere.

Files are written under another name and then moved, so a task that runs again leaves one
complete file.  Defined cases: a null text is an empty document, which still has its end
token; repeated rows are written each; an empty table writes no file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.tables import small_batches, stored
from peerscope.llm.tokens import word_encoder

ROUNDS = 6
TOKEN = np.dtype("<u2")


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to ``places``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64(2 ** half - 1), places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 31 + turn) % 2 ** 32 + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def cut_sequences(documents: DataFrame, tokenizer_path: str, length: int, end_id: int, text: str) -> DataFrame:
    """task, number, tokens (of documents, not filling) and data (compressed ids)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, number = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        left = np.zeros(0, TOKEN)

        def rows(ids: np.ndarray, tokens: int) -> pd.DataFrame:
            data = [pa.compress(row.tobytes(), codec="zstd", asbytes=True) for row in ids.reshape(-1, length)]
            return pd.DataFrame({"task": task, "number": number + np.arange(len(data)),
                                 "tokens": tokens, "data": data})

        for batch in batches:
            end = np.array([end_id], "<u4").tobytes()
            for start in range(0, len(batch), 500):
                ids = np.frombuffer(b"".join(x + end for x in encoder.encode(batch["text"][start:start + 500])), "<u4")
                if len(ids) and ids.max() > np.iinfo(TOKEN).max:
                    raise ValueError("the tokenizer's ids do not fit in two bytes")
                left = np.concatenate([left, ids.astype(TOKEN)])
                full = len(left) // length * length
                if full:
                    yield rows(left[:full], length)
                    number, left = number + full // length, left[full:]
        if len(left):
            yield rows(np.concatenate([left, np.full(length - len(left), end_id, TOKEN)]), len(left))

    small_batches(documents)
    return (documents.select(F.col(text).alias("text"))
            .mapInPandas(cut, "task long, number long, tokens long, data binary"))


def write_in_order(documents: DataFrame, folder: str, tokenizer_path: str, length: int = 2048,
                   per_file: int = 8192, key: int = 1, end_id: int = 1, text: str = "text") -> DataFrame:
    """Write the files to ``folder`` (a shared one) and return their index.

    The index has place, file, offset (in bytes), tokens and crc32 for every sequence.
    """
    cut = stored(cut_sequences(documents, tokenizer_path, length, end_id, text), "sequences")
    tasks = cut.groupBy("task").agg(F.count("*").alias("_count"))  # a row per task
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tasks.withColumn("_first", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    total = cut.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, key))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        current, out, temporary = None, None, ""

        def close() -> None:
            out.close()
            files.move(temporary, f"{root}/{current:08d}.bin")

        for batch in batches:
            crcs = []
            for file, data in zip(batch["_file"], batch["data"]):
                if file != current:
                    if out:
                        close()
                    current, temporary = file, f"{root}/.{file:08d}-{uuid.uuid4().hex}"
                    out = files.open_output_stream(temporary)
                ids = pa.decompress(data, length * TOKEN.itemsize, codec="zstd", asbytes=True)
                crcs.append(zlib.crc32(ids))
                out.write(ids)
            yield pd.DataFrame({"place": batch["_place"], "file": [f"{f:08d}.bin" for f in batch["_file"]],
                                "offset": batch["_place"] % per_file * length * TOKEN.itemsize,
                                "tokens": batch["tokens"], "crc32": crcs})
        if out:
            close()

    placed = (cut.join(F.broadcast(firsts.select("task", "_first")), "task")  # a row per task
              .withColumn("_place", place(F.col("_first") + F.col("number")))
              .withColumn("_file", F.floor(F.col("_place") / per_file))
              .select("_file", "_place", "tokens", "data"))
    ordered = placed.repartitionByRange(max(1, -(-total // per_file)), "_file").sortWithinPartitions("_place")
    return stored(ordered.mapInPandas(write, "place long, file string, offset long, tokens long, crc32 long"),
                  "sequence-index")


def read_in_order(folder: str, first: int, count: int, length: int = 2048, per_file: int = 8192) -> np.ndarray:
    """``count`` sequences from place ``first`` on, a row each."""
    files, root = fs.FileSystem.from_uri(folder)
    stride, found = length * TOKEN.itemsize, []
    while count > 0:
        here = min(count, per_file - first % per_file)
        with files.open_input_file(f"{root}/{first // per_file:08d}.bin") as source:
            source.seek(first % per_file * stride)
            found.append(np.frombuffer(source.read(here * stride), TOKEN).reshape(-1, length))
        if len(found[-1]) < here:
            break
        first, count = first + here, count - here
    return np.concatenate(found) if found else np.zeros((0, length), TOKEN)
