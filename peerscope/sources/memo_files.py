"""Memo sink: one Latin-1 text file per memo, written by the tasks that hold the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

WRITTEN_SCHEMA = "memo_id string, file_path string, bytes bigint"


def write_memo_files(memos: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/<memo_id>.txt`` for each row of (memo_id, memo_text); lazy.

    ``folder`` must be storage every executor can reach, as a path or a URI; a scheme that
    cannot be written to is an error.  A retried task rewrites the same names, so a lost
    executor cannot leave duplicates.  Returns one row per file.
    """
    target = folder.rstrip("/")
    if target.startswith("file:"):
        target = "/" + target[len("file:"):].lstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(target)
        files.create_dir(root, recursive=True)
        for batch in batches:
            paths, sizes = [], []
            for memo_id, text in zip(batch["memo_id"], batch["memo_text"]):
                data = (text or "").encode("latin-1")
                with files.open_output_stream(f"{root}/{memo_id}.txt") as out:
                    out.write(data)
                paths.append(f"{target}/{memo_id}.txt")
                sizes.append(len(data))
            yield pd.DataFrame({"memo_id": batch["memo_id"], "file_path": paths, "bytes": sizes})

    return memos.select("memo_id", "memo_text").mapInPandas(write, WRITTEN_SCHEMA)
