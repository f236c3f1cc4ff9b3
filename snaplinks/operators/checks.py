"""Checks of the hand-kept config tables, run when they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.config import KNOWN_DATATYPES, SKIPPED_TAGS


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per (rule_id, reason) for each check a section rule fails."""
    g1, g2, cls = F.col("group_lv1"), F.col("group_lv2"), F.col("class_name")
    exact = g1 != ""
    rules = rules.withColumn("_n_same", F.sum(exact.cast("int")).over(Window.partitionBy("group_lv1")))
    n_same = F.col("_n_same")
    blank = r"(?U)^\s|\s$"  # any Unicode white space
    steps = F.concat(F.split(g1, "/"), F.split(g2, "/"))
    skipped = F.array(*[F.lit(t) for t in SKIPPED_TAGS])
    names = F.transform(steps, lambda s: F.substring_index(s, "[", 1))
    has_skipped = F.exists(names, lambda n: F.array_contains(skipped, n))
    reasons = F.array_compact(
        F.array(
            F.when(exact & (n_same > 1), F.lit("duplicate_exact")),
            F.when((g1 != "") & (g2 != ""), F.lit("both_set")),
            F.when((g1 == "") & (g2 == ""), F.lit("empty_rule")),
            F.when(g1.rlike(blank) | g2.rlike(blank), F.lit("blank_edge")),
            F.when(has_skipped, F.lit("skipped_tag")),
            F.when(cls.isNull() | (cls == ""), F.lit("no_class")),
        )
    )
    return rules.select("rule_id", F.explode(reasons).alias("reason")).distinct()


def validate_attribute_config(attrs: DataFrame) -> DataFrame:
    """One row per (tag, attr_pos, reason) for each check an attribute row fails."""
    per_tag = Window.partitionBy("tag")
    attrs = attrs.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy("tag", "datatype")).alias("_n_dt"),
        F.count(F.lit(1)).over(Window.partitionBy("tag", "attr_pos")).alias("_n_pos"),
        F.count(F.lit(1)).over(per_tag).alias("_n_rows"),
        F.min("attr_pos").over(per_tag).alias("_mn"),
        F.max("attr_pos").over(per_tag).alias("_mx"),
        F.size(F.collect_set("attr_pos").over(per_tag)).alias("_nd"),
    )
    n_dt, n_pos, n_rows = F.col("_n_dt"), F.col("_n_pos"), F.col("_n_rows")
    positions_ok = (F.col("_mn") == 1) & (F.col("_mx") == n_rows) & (F.col("_nd") == n_rows)
    reasons = F.array_compact(
        F.array(
            F.when(n_dt > 1, F.lit("duplicate_datatype")),
            F.when(n_pos > 1, F.lit("duplicate_position")),
            F.when(~F.coalesce(positions_ok, F.lit(False)), F.lit("position_gap")),
            F.when(~F.coalesce(F.col("datatype").isin(*KNOWN_DATATYPES), F.lit(False)), F.lit("unknown_datatype")),
            F.when(~F.coalesce(F.col("tag").rlike(r"^[a-z][a-z0-9-]*\z"), F.lit(False)), F.lit("bad_tag")),
        )
    )
    return attrs.select("tag", "attr_pos", F.explode(reasons).alias("reason")).distinct()
