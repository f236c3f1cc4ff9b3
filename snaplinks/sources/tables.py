"""Readers for the stored tables.

Every job takes the folder that holds the tables (``root``) and reads each table as
``<root>/<name>.parquet``.  Readers select only the columns the jobs use so that
Parquet column pruning applies; filters added later are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_COLUMNS = (
    "url", "insert_time", "xpath", "datatype", "group_lv1", "group_lv2", "sub_xpath",
    "value", "written_at",
)
SNAPSHOT_COLUMNS = (
    "snap_id", "url", "site", "insert_time", "captured_at", "arrived_at", "http_status", "html",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_facts(spark: SparkSession, root: str) -> DataFrame:
    """Raw crawler facts, one row per write (repeats and late rows included)."""
    return read_table(spark, root, "page_facts").select(*FACT_COLUMNS)


def page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Delivered page captures, as delivered (re-deliveries and failures included)."""
    return read_table(spark, root, "page_snapshots").select(*SNAPSHOT_COLUMNS)


def fact_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures of pages whose facts are stored as well, as delivered."""
    return read_table(spark, root, "fact_captures").select(*SNAPSHOT_COLUMNS)


def class_rules(spark: SparkSession, root: str) -> DataFrame:
    """Section rules in file order: rule_id, group_lv1, group_lv2, class_name."""
    return read_table(spark, root, "class_rules").select(
        F.col("rule_id").cast("int"), "group_lv1", "group_lv2", "class_name"
    )


def tag_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes to extract per tag: tag, attr_pos, datatype."""
    return read_table(spark, root, "tag_attributes").select(
        "tag", F.col("attr_pos").cast("int"), "datatype"
    )


def page_routes(spark: SparkSession, root: str) -> DataFrame:
    """Page types by URL pattern: route_id, page_type, pattern, table_name."""
    return read_table(spark, root, "page_routes").select(
        F.col("route_id").cast("int"), "page_type", "pattern", "table_name"
    )


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What the link loader recorded as loaded."""
    return read_table(spark, root, "load_ledger").select(
        "entry_id", "url", "insert_time", "target", "status", "loaded_at"
    )


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless three-column rule file (group_lv1, group_lv2, class_name).

    Line order becomes ``rule_id`` from 1, empty fields stay ``''`` and the word
    ``Error`` in the class column means "no usable class" (null).  The file is read
    whole so the line number is exact; rule files are small hand-kept config.
    """
    lines = (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n")).alias("pos", "line"))
        .where(F.length("line") > 0)
    )
    parsed = lines.select(
        (F.col("pos") + 1).cast("int").alias("rule_id"),
        F.from_csv("line", "group_lv1 STRING, group_lv2 STRING, class_name STRING").alias("r"),
    )
    return parsed.select(
        "rule_id",
        F.coalesce("r.group_lv1", F.lit("")).alias("group_lv1"),
        F.coalesce("r.group_lv2", F.lit("")).alias("group_lv2"),
        F.when(F.col("r.class_name") == "Error", F.lit(None).cast("string"))
        .otherwise(F.coalesce("r.class_name", F.lit("")))
        .alias("class_name"),
    )


def snapshot_facts(spark: SparkSession, root: str, insert_time: str) -> DataFrame:
    """All stored facts of one snapshot hour; the filter is pushed into the scan."""
    return page_facts(spark, root).where(F.col("insert_time") == F.lit(insert_time))


def read_html_files(spark: SparkSession, pattern: str, captured_at: str | None = None) -> DataFrame:
    """Page captures from HTML files, one document per file: (url, insert_time, html).

    The file path stands for the page address; the snapshot key is the hour of
    ``captured_at`` (an ISO time, UTC) or, by default, of the file's modification time.
    """
    from snaplinks.functions.urls import hour_key

    df = spark.read.format("binaryFile").load(pattern)
    ts = F.to_timestamp(F.lit(captured_at)) if captured_at else F.col("modificationTime")
    return df.select(
        F.col("path").alias("url"),
        hour_key(ts).alias("insert_time"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )


def attribute_config(spark: SparkSession, mapping: dict[str, list[str]]) -> DataFrame:
    """The per-tag attribute table from a mapping {tag: [attribute, ...]} in list order."""
    rows = [(tag, i + 1, dt) for tag, dts in mapping.items() for i, dt in enumerate(dts)]
    return spark.createDataFrame(rows, "tag STRING, attr_pos INT, datatype STRING")
