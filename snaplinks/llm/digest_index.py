"""Exact deduplication against an index of text digests that grows with every load.

The index is a table bucketed and sorted by digest, with one row per text ever kept.  New
documents are reduced to digests, and a sort-merge anti-join finds those the index lacks;
only the small side is shuffled, as the buckets lie in join order already.  The missing
ones are appended.  Loading the same documents again changes nothing and gives the same
verdicts, so a load that was interrupted is simply repeated.
"""

from __future__ import annotations

import os

import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.llm.batches import new_folder, stored

# A group of copies that holds more than one in so many documents counts as common.  There are
# fewer common groups than this number, so that every task can hold them.
COMMON_SHARE = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space are single spaces; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256))


class DigestIndex:
    """Digests of all texts kept so far, in a folder of its own.

    buckets: parts of the index; fixed when the index is made, the session's number of
    shuffle partitions unless given.  Opening an existing folder keeps its number.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 0):
        self.spark = spark
        layout, rows = os.path.join(folder, "layout"), os.path.join(folder, "digests")
        try:
            buckets = spark.read.schema("buckets int").parquet(layout).first()["buckets"]
        except AnalysisException:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
        self.table = f"digests_{xxhash.xxh3_64_hexdigest(folder)}"
        place = rows.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def kept(self) -> DataFrame:
        """One row per text in the index: digest and keep_id, the document that stays."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add new documents; returns which of them stay.

        docs: doc_id and text; other columns are ignored.  Returns one row per document:
        doc_id, keep_id (the document that stays for its text), group_size (documents of
        this load with the text), kept and digest.  Of equal texts that are new to the
        index the smallest id stays; otherwise the one in the index.  Rows that agree in id
        and text are one document.  A null id stays only where no other id has the text.
        """
        rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_digest(docs["text"]).alias("digest"))
        rows = stored(rows.distinct(), "digests")
        groups = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
        new = groups.select("digest", "keep_id").hint("merge").join(self.kept(), "digest", "left_anti")
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        stay = stored(groups.drop("keep_id").hint("merge").join(self.kept(), "digest"), "stay")

        least = rows.count() // COMMON_SHARE
        common, others = stay.filter(F.col("group_size") > least), stay.filter(F.col("group_size") <= least)
        marked = rows.join(F.broadcast(common), "digest", "left")
        found = marked.filter("group_size is not null")
        rest = marked.filter("group_size is null").select("doc_id", "digest").join(others, "digest")
        both = found.unionByName(rest)
        return both.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``DigestIndex.add`` of documents to a new index."""
    return DigestIndex(docs.sparkSession, new_folder(docs.sparkSession, "digest-index")).add(docs)
