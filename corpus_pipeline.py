"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with their
columns; the last returns where the documents' tokens lie in the training sequences.
``run`` writes each stage's result to the shared folder, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.llm import batches, jaccard, line_store, mixing, ordinal, packing, queries


# Stages attach what they decide by this key, as ids may be null or stand on several texts.
ROW = "xxhash64(doc_id, text)"


def _rows(docs: DataFrame) -> DataFrame:
    """Texts with their row key in place of the id."""
    return docs.select(F.expr(ROW).alias("doc_id"), "text")


def _chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of docs whose key is among the chosen ones, with the key as ``_row``."""
    return docs.withColumn("_row", F.expr(ROW)).join(chosen.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier expects to be good."""
    model = ordinal.fit(docs, queries.document_grades(spark, sf_dir))
    return _chosen(docs, ordinal.grade_documents(_rows(docs), model).filter("kept")).drop("_row")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    cleaned = line_store.drop_shared_lines(_rows(docs)).filter("n_dropped > 0").dropDuplicates(["doc_id"])
    cleaned = cleaned.select(F.col("doc_id").alias("_row"), F.col("text").alias("_text"))
    joined = docs.withColumn("_row", F.expr(ROW)).join(cleaned, "_row", "left")
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    columns = [F.when(F.col("_text").isNotNull(), changed[c]).otherwise(docs[c]).alias(c) if c in changed else docs[c] for c in docs.columns]
    return joined.select(*columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, chosen by its row key; repeated rows count once."""
    first = jaccard.similar_documents(_rows(docs)).filter("doc_id = component_id")
    return _chosen(docs, first).dropDuplicates(["_row"]).drop("_row")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, good ones preferred."""
    named = docs.withColumn("doc_id", F.coalesce("doc_id", F.expr(ROW)))
    copies = mixing.mix_sources(queries.weighted_sizes(spark, sf_dir, named)).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.filter("_copies > 0").withColumnRenamed("doc_id", "_id")
    joined = docs.join(copies, F.coalesce("doc_id", F.expr(ROW)) == F.col("_id"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_copy),
    ("source mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents`` of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = batches.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
