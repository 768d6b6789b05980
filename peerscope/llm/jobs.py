"""The training-data jobs over the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm import (clustering, jaccard, line_rules, mixing, neighbours, packing, phrases, quality, repeats,
                           simhash, token_counts, toxicity, training_order)
from peerscope.llm.tables import read_table
from peerscope.session import new_work_folder

# Weights that the sources get in turn, in code-point order.
SOURCE_WEIGHTS = [3, 1, 2]


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix of the sources takes."""
    documents = read_table(spark, root, "documents")
    mix = mixing.mix_sources(documents, SOURCE_WEIGHTS, keep=["doc_id"])
    return mixing.taken_words(mix).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", "taken")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, radius=2)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it passes the 4096-token limit."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(documents, tokenizer("piece_bpe_32k.model"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"),
                                  tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)


def _remainder(parts: int) -> Column:
    """What deals the documents to learning and held-out parts."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a third of the documents is held out of learning."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"),
                                     read_table(spark, root, "labels"), _remainder(3) != 1)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= 0.7).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 400 bytes that also occur elsewhere."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, length=400, keep_text=False).select(
        "doc_id", F.col("_bytes").alias("n_bytes"), F.col("_removed").alias("n_removed"),
        F.col("_runs").alias("n_spans"), F.col("_sha256").alias("kept_sha256"))


def line_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based measures of each document, and whether it is kept."""
    judged = line_rules.judge(read_table(spark, root, "documents"), keep=["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col(f"_{name}").alias(name) for name in names])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality; a fifth is held out of learning."""
    scored = quality.score_quality(read_table(spark, root, "documents").select("doc_id", "text"),
                                   read_table(spark, root, "labels"), _remainder(5) != 0)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth vector."""
    found = neighbours.nearest(read_table(spark, root, "embeddings"), F.col("id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def training_files(spark: SparkSession, root: str) -> DataFrame:
    """Index of the documents' token sequences, written to files in training order."""
    return training_order.write_in_order(read_table(spark, root, "documents"),
                                         new_work_folder(spark, "training-order"), tokenizer("word_bpe_49k.json"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector of 64 components, among 16 found by three rounds of k-means."""
    return clustering.cluster_vectors(read_table(spark, root, "embeddings"), clusters=16, rounds=3, size=64, scale=64)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share nine tenths of their three-word shingles."""
    return jaccard.similar_documents(read_table(spark, root, "documents"), percent=90, shingle_words=3)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of each language."""
    return phrases.mine_phrases(read_table(spark, root, "documents"), least=30, most=2000, covered=80)
