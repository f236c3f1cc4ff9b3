"""Queries over the documents and embeddings tables; each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.llm import (
    alignment, backoff, batches, digest_index, jaccard, line_store, maxscore, mixing, ordinal, packing, phrases, repetition, token_counts, token_files,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{table}.parquet"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 2,048 tokens."""
    return token_counts.token_counts(read(spark, root, "documents"))


def check_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.quality_rules(read(spark, root, "documents"))


def weighted_sizes(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Source, size in words and quality weight of each document, to choose documents by.

    A document graded good counts double, a bad one half.
    """
    graded = read(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("grade"))
    quality = F.when(F.col("grade") == 1, 2.0).when(F.col("grade") == 0, 0.5).otherwise(1.0)
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return sizes.join(graded, "doc_id", "left").withColumn("quality", quality)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 3, 1, 2 takes."""
    mixed = mixing.mix_sources(weighted_sizes(spark, root, read(spark, root, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document and whether it is worth keeping."""
    docs = read(spark, root, "documents")
    return ordinal.grade_documents(docs, ordinal.fit(docs, document_grades(spark, root)))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return read(spark, root, "labels").select("doc_id", grade.alias("grade"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, root, "documents")).drop("ids")


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary files, then list what the files hold."""
    folder = batches.new_folder(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents"), folder)
    listed = batches.stored(token_files.read_token_files(spark, folder).drop("ids"), "token-list")
    return token_files.with_global_start(listed)


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines each document loses because at least three documents share them."""
    cleaned = line_store.drop_shared_lines(read(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return jaccard.similar_documents(read(spark, root, "documents"), n=3, percent=90)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector id."""
    vectors = read(spark, root, "embeddings")
    return maxscore.top_products(vectors.filter("vec_id % 20 = 0"), vectors)


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Mean log probability of each document's words, given the pairs of all documents."""
    return backoff.score_documents(read(spark, root, "documents"))


def keep_first_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, white space aside."""
    marked = digest_index.exact_copies(read(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.mine_phrases(read(spark, root, "documents"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.align_documents(read(spark, root, "documents"))
