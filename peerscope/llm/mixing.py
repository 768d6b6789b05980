"""Mix document sources to target weights, block by block.

The words of each source form one long stream, cut into blocks of a fixed number of words.
Every output shard draws how many blocks it takes from each source (a multinomial draw).
The slots of a source are numbered through all shards, and a pseudorandom permutation of
the source's block indexes turns a slot number into a block; a source that is taken more
than once gets a new permutation for each pass.  Blocks and slots meet in a join on the
block index.  The mix is worked out on sizes alone; texts are shuffled once, to be cut.

Defined cases: a null text has no words; a null source is a source of its own; documents
without words take no part; repeated rows are documents of their own; an empty table gives
an empty mix.  Column names that start with an underscore are reserved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.tables import WORD, group_key, running_start, stored

# Rounds of the index permutation; each swaps about half of all pairs of indexes.
PERMUTATION_ROUNDS = 12
# Block slots that one task numbers and permutes.
SLOTS_PER_TASK = 100_000


# A 128-bit hash of a document's key and text.
ROW = ["_row_a", "_row_b"]


@dataclass(frozen=True)
class Mix:
    """``documents``: the kept columns, _row_a and _row_b (hashes of key and text), _source,
    _size (words) and _start (first word's place in its source).  ``sources``: _source, _rank, source_size, weight, target, blocks
    and quota (block slots).  ``spans``: the mixed words, one row for each part of a
    document in a taken block: shard, place (order inside the shard), _source, _start,
    round, first (word of the document) and words."""

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame


def _row(key: str, text: str) -> list[Column]:
    return [F.xxhash64(F.lit(i), key, text).alias(name) for i, name in enumerate(ROW)]


def fill_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with source_size and weight.

    ``share`` times all words is dealt by weight.  A target stops at ``max_repeats`` times
    the source's size and the excess goes to the others by weight, until none is above.
    Sorted by how soon a source fills up, the full ones come first, so running sums solve
    this in one pass.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (sources
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_ratio", F.col("_cap") / F.col("weight"))
            .withColumn("_wanted", F.sum("source_size").over(everything) * F.lit(share))
            .withColumn("_before", F.coalesce(F.sum("_cap").over(by_ratio), F.lit(0.0)))
            .withColumn("_left", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0)))
            .withColumn("_full", F.col("_before") + F.col("_ratio") * F.col("_left")
                        <= F.col("_wanted"))
            .withColumn("_level", (F.col("_wanted") - F.sum(F.when(F.col("_full"), F.col("_cap"))
                                                            .otherwise(0.0)).over(everything))
                        / F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything))
            .withColumn("target", F.when(F.col("_full"), F.col("_cap"))
                        .otherwise(F.col("_level") * F.col("weight")))
            .drop("_cap", "_ratio", "_wanted", "_before", "_left", "_full", "_level"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, chosen by ``key``, applied to ``index``.

    In each round an index and its mirror image about a pseudorandom point are swapped or
    left, as a hash of the larger one says.  That is a permutation for any size.
    """
    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        stays = F.xxhash64(*key, turn, F.greatest(x, mirror)) % 2 == 0
        return F.when(stays, x).otherwise(mirror)

    turns = F.array(*[F.lit(i) for i in range(PERMUTATION_ROUNDS)])
    return F.aggregate(turns, index.cast("long"), swap)


def _slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """One row per taken block: shard, _rank (of the source) and slot (its number there).

    ``sources`` has a row per source, as many as there are weights, so its quotas fit in an
    expression.
    """
    spark = sources.sparkSession
    quotas = [(row["_rank"], row["quota"]) for row in
              sources.select("_rank", "quota").orderBy("_rank").collect()]
    total = sum(quota for _, quota in quotas)
    shards = max(1, -(-total // shard_blocks))
    ends, end = [], 0
    for _, quota in quotas:
        ends.append(end := end + quota)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(max(1, total)))
    source = F.size(F.filter(F.array(*[F.lit(x).cast("long") for x in ends]), lambda x: x <= draw))
    drawn = (spark.range(total)
             .select((F.col("id") / shard_blocks).cast("long").alias("shard"),
                     (source + 1).alias("_rank"))
             .groupBy("shard", "_rank").count())
    before = Window.partitionBy("_rank").orderBy("shard")
    numbered = drawn.withColumn("_first", F.sum("count").over(before) - F.col("count"))
    taken = (numbered.join(sources.select("_rank", "quota"), "_rank")
             .withColumn("_last", F.least(F.col("_first") + F.col("count"), F.col("quota")) - 1)
             .where("_first <= _last")
             .repartition(max(1, total // SLOTS_PER_TASK), "shard", "_rank")
             .select("shard", "_rank", F.explode(F.sequence("_first", "_last")).alias("slot")))
    # Draws miss a quota by about its square root: more than the quota was not taken above,
    # and what is missing goes to shards at random.
    missing = (sources.join(drawn.groupBy("_rank").agg(F.sum("count").alias("_drawn")), "_rank",
                            "left")
               .withColumn("_drawn", F.coalesce("_drawn", F.lit(0)))
               .where("_drawn < quota")
               .select("_rank", F.explode(F.sequence("_drawn", F.col("quota") - 1)).alias("slot"))
               .select(F.pmod(F.xxhash64(F.lit(seed), "_rank", "slot"), F.lit(shards))
                       .alias("shard"), "_rank", "slot"))
    return taken.unionByName(missing)


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5,
                max_repeats: int = 2, block_words: int = 128, shard_blocks: int = 8192,
                seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
                keep: list[str] | None = None) -> Mix:
    """Mix the sources of ``documents`` in proportion to ``weights``.

    Sources in code-point order, null last, get the weights in turn, starting over when
    they run out.  The mix takes ``share`` times all words, and no word more than
    ``max_repeats`` times.  ``keep`` names the columns to carry along (all but the text
    by default).
    """
    carried = [c for c in documents.columns if c != text] if keep is None else keep
    sizes = stored(documents.select(
        *carried, *_row(key, text), group_key(source).alias("_source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_size")), "mix-sizes")
    placed = stored(running_start(sizes, "_source", ROW, "_size", sizes.count(), "_start"), "mix-documents")

    ranked = Window.orderBy(F.col("_source") == "null", "_source")
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (placed.groupBy("_source").agg(F.sum("_size").alias("source_size"))
               .withColumn("_rank", F.row_number().over(ranked))
               .withColumn("weight", in_turn[(F.col("_rank") - 1) % len(weights)]))
    sources = (fill_targets(sources, share, max_repeats)
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("quota", F.when(F.col("source_size") > 0, F.least(
                   F.round(F.col("target") * F.col("blocks") / F.col("source_size")),
                   F.col("blocks") * max_repeats)).otherwise(0).cast("long")))
    sources = stored(sources, "mix-sources")

    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    blocks = (_slots(sources, shard_blocks, seed)
              .join(sources.select("_rank", "_source", "blocks"), "_rank")
              .select("shard", F.xxhash64(F.lit(seed), "_source", "slot").alias("place"),
                      "_source", turn.alias("round"),
                      permuted(at, F.col("blocks"), F.lit(seed), F.col("_source"), turn)
                      .alias("_block")))
    end = F.col("_start") + F.col("_size")
    parts = (placed.where("_size > 0")
             .select("_source", "_start", "_size", F.explode(F.sequence(
                 F.floor(F.col("_start") / block_words), F.floor((end - 1) / block_words)))
                 .alias("_block"))
             .withColumn("first", F.greatest(F.col("_block") * block_words, "_start")
                         - F.col("_start"))
             .withColumn("words", F.least((F.col("_block") + 1) * block_words, end)
                         - F.col("_start") - F.col("first")))
    spans = parts.join(blocks, ["_source", "_block"]).drop("_block", "_size")
    return Mix(placed, sources, spans)


def taken_words(mix: Mix) -> DataFrame:
    """``mix.documents`` with source_size, target and taken: the words the mix takes."""
    taken = mix.spans.groupBy("_source", "_start").agg(F.sum("words").alias("_taken"))
    return (mix.documents.join(taken, ["_source", "_start"], "left")
            .join(mix.sources.select("_source", "source_size", "target"), "_source")
            .withColumn("taken", F.when(F.col("_size") > 0, F.coalesce("_taken", F.lit(0)))
                        .otherwise(0).cast("long"))
            .drop("_taken"))


def mixed_documents(mix: Mix, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix of ``documents`` as documents: a row for each unbroken run of words taken in
    one round, with the columns that the mix kept and the text.

    A document taken whole keeps its text byte for byte; a shorter run keeps the white
    space between its words.  Other columns are repeated.
    """
    before = Window.partitionBy("_source", "_start", "round").orderBy("first") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (mix.spans.withColumn("_run", F.col("first") + F.col("words")
                                 - F.sum("words").over(before))
            .groupBy("_source", "_start", "round", "_run")
            .agg(F.min("first").alias("first"), F.sum("words").alias("words"))
            .groupBy("_source", "_start")
            .agg(F.sort_array(F.collect_list(F.struct("round", "first", "words"))).alias("_runs")))
    # Repeated rows share one text.
    same = Window.partitionBy(*ROW).orderBy(*ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    texts = (documents.select(*_row(key, text), F.col(text).alias("_text"))
             .withColumn("_copy", F.count("*").over(same)).where("_copy = 1"))
    joined = mix.documents.where("_size > 0").join(runs, ["_source", "_start"]).join(texts, ROW)
    broken = F.exists("_runs", lambda run: run["words"] < F.col("_size"))
    # The one-row explode keeps the word list a column, so it is made once per document.
    words = F.explode(F.array(F.when(broken, F.regexp_extract_all(
        "_text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0)))))
    piece = F.transform("_runs", lambda run: F.when(run["words"] == F.col("_size"), F.col("_text"))
                        .otherwise(F.array_join(F.slice("_words", (run["first"] + 1).cast("int"),
                                                        run["words"].cast("int")), "")))
    kept = [c for c in mix.documents.columns if not c.startswith("_")]
    return (joined.withColumn("_words", words).select(*kept, F.explode(piece).alias(text))
            .select(*[c for c in documents.columns if c == text or c in kept]))
