"""Token counts of whole texts.

Most words of a text are single tokens of the vocabulary.  Which vocabulary strings encode
alone as one token is proved once, when a worker loads the tokenizer; those words count 1
by a look-up, and only the rest are merged.  Defined cases: a null or empty text has no
bytes and no tokens; repeated rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import small_batches
from peerscope.llm.tokens import piece_counter


def count_tokens(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with n_bytes (UTF-8) and n_tokens in place of the text."""
    small_batches(documents)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model_path)
        for batch in texts:
            yield pd.Series(counter.count(batch), dtype="int64")

    kept = [c for c in documents.columns if c not in (text, "n_bytes", "n_tokens")]
    return documents.select(
        *kept, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"))
