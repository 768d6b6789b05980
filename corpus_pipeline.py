"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the source tables) and returns documents with
the same columns; the last one returns the packed pieces.  ``run`` applies all stages, each
on what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.llm import jobs, mixing, packing, repeats, simhash, toxicity
from peerscope.llm.tables import WORD, read_table, stored

# Documents from this score on are dropped as toxic.
TOXIC_FROM = 0.7
# Words that a worker remembers the tokens of.  Workers outlive a stage, and so does this.
WORDS_REMEMBERED = 200_000


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    scored = toxicity.score_toxicity(documents, read_table(spark, root, "labels"), F.lit(True))
    return scored.where(F.col("_score") < TOXIC_FROM).select(*documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    keyed = documents.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(*documents.columns).alias("row")))
    groups = simhash.near_duplicates(keyed, shingle_words=3, radius=2, key="_key")
    chosen = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    same_row = Window.partitionBy("_key").orderBy("_key")
    return (keyed.join(chosen, "_key", "left_semi").withColumn("_copy", F.row_number().over(same_row))
            .where("_copy = 1").select(*documents.columns))


def cut_repeated_text(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents without passages of over 50 words that occur elsewhere; those left without a word go."""
    cut = repeats.remove_repeats(documents, length=51, by_words=True)
    return (cut.where((F.col("_removed") == 0) | F.col("text").rlike(WORD))
            .withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(*documents.columns))


def mix_to_weights(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for."""
    mix = mixing.mix_sources(documents, jobs.SOURCE_WEIGHTS, block_words=1024)
    return (mixing.mixed_documents(mix, documents).withColumn("n_chars", F.length("text").cast("long"))
            .select(*documents.columns))


def pack(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token pieces packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(documents, jobs.tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1,
                                  memory_parts=WORDS_REMEMBERED)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the ``documents`` table of ``root``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), f"pipeline-{name.replace(' ', '-')}")
    return documents
