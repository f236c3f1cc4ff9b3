"""Shared inputs of the jobs: current facts and classified facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplinks.operators.classify import classify
from snaplinks.operators.facts import merge_facts
from snaplinks.sources import tables


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """page_facts merged to one current row per (url, insert_time, xpath, datatype)."""
    return merge_facts(tables.page_facts(spark, root))


def classified_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current facts, cleaned and classified, with the winning rule ids."""
    return classify(current_facts(spark, root), tables.class_rules(spark, root))


def snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """(url, insert_time) of every stored fact row; repeats are removed by the users."""
    return tables.page_facts(spark, root).select("url", "insert_time")
