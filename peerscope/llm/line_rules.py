"""Rule-based quality verdicts, with boilerplate lines found across documents.

Each text is measured on its own: words, symbols, repeated lines and repeated three-word
sequences.  Then its lines are compared with those of other documents of the same host: a
line that a good share of its different documents hold is boilerplate, however large the host.  A document that consists
mostly of boilerplate is depleted and rejected; others keep their verdict.

Everything runs as Spark expressions.  Lines travel as hashes; counts of different
documents combine before the shuffle.  Exact copies count as one document.

Defined cases: a null text has no words; a null host is a host of its own; repeated rows get
equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscope.llm.tables import WORD, group_key, stored

SYMBOLS = "[^#*$%&|<>]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A line is boilerplate if more documents of the host hold it than this share.  The number only
# keeps a line that a few documents happen to share from counting on a tiny host.
MOST_DOCUMENTS, MOST_SHARE = 4, 0.01
# The least share of words that must remain without boilerplate.
LEAST_REMAINING = 0.5


def _once(value: Column) -> Column:
    """A one-row explode: the value becomes a column and is computed once."""
    return F.explode(F.array(value))


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add _n_words, _word_chars, _n_symbols, _n_dup_lines, _n_repeat_words and _lines.

    _lines has a hash and the number of words of each line that has a word.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    with_words = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(WORD))
    lines = F.transform(with_words, lambda line: F.struct(
        F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WHITE_SPACE, " ")))).alias("line"),
        F.regexp_count(line, F.lit(WORD)).alias("words")))
    frame = (documents
             .withColumn("_words", _once(F.regexp_extract_all(content, F.lit(WORD), F.lit(0))))
             .withColumns({
                 "_n_words": F.size("_words").cast("long"),
                 "_word_chars": F.length(F.regexp_replace(content, WHITE_SPACE, "")).cast("long"),
                 "_n_symbols": F.length(F.regexp_replace(content, SYMBOLS, "")).cast("long"),
                 "_n_dup_lines": (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long"),
                 "_lines": lines}))
    # A sequence is its hash with its place in the low bits, so sorting brings equal ones together.
    bits = F.ceil(F.log2(F.col("_n_words") + 1)).cast("int")
    places = F.when(F.col("_n_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)) \
        .otherwise(F.array().cast("array<int>"))
    keys = F.transform(places, lambda i: F.call_function("shiftleft", F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits"))
        .bitwiseOR(i.cast("long")))
    frame = frame.withColumn("_bits", bits).withColumn("_keys", _once(F.sort_array(keys)))

    def same(key: Column, other: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", key.bitwiseXOR(other), F.col("_bits")) == 0,
                          F.lit(False))

    again = F.filter("_keys", lambda key, i: same(key, F.get("_keys", i - 1)) | same(key, F.get("_keys", i + 1)))
    place = F.transform(again, lambda key: key.bitwiseAND(F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1))
    # Each place covers three words; the state is (words covered, end of the last cover).
    zero = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(F.sort_array(place), zero, lambda state, at: F.struct(
        (state["covered"] + at + 3 - F.greatest(at, state["end"])).alias("covered"), (at + 3).alias("end")))
    return frame.withColumn("_n_repeat_words", covered["covered"]).drop("_words", "_keys", "_bits")


def judge(documents: DataFrame, host: str = "source", text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns by default) with the measures, _base_failed, _remaining (the
    share of words outside boilerplate lines) and _kept."""
    carried = documents.columns if keep is None else keep
    marked = documents.select(*carried, F.col(text).alias("_text"), group_key(host).alias("_host"),
                              F.xxhash64(text).alias("_content"))
    rows = stored(measured(marked, "_text").drop("_text"), "line-measures")
    lines = rows.select("_host", "_content", F.explode("_lines").alias("_at")).select("_host", "_content", "_at.*")
    hosts = rows.groupBy("_host").agg(F.count_distinct("_content").alias("_documents"))
    common = (lines.groupBy("_host", "line").agg(F.count_distinct("_content").alias("_holders"))
              .where(F.col("_holders") > MOST_DOCUMENTS).join(hosts, "_host")
              .where(F.col("_holders") > MOST_SHARE * F.col("_documents")).select("_host", "line"))
    # Copies add up alike in both sums, so their ratio is that of one copy.
    gone = (lines.join(common.withColumn("_common", F.lit(1)), ["_host", "line"], "left")
            .groupBy("_host", "_content")
            .agg((F.sum(F.col("words") * F.coalesce("_common", F.lit(0))) / F.sum("words")).alias("_gone"))
            .where("_gone > 0"))
    failed = (F.col("_n_words") < 50) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))
    return (rows.join(gone, ["_host", "_content"], "left")
            .withColumn("_remaining", 1 - F.coalesce("_gone", F.lit(0.0)))
            .withColumn("_base_failed", failed)
            .withColumn("_kept", ~F.col("_base_failed") & (F.col("_remaining") >= LEAST_REMAINING))
            .drop("_host", "_content", "_lines", "_gone"))
