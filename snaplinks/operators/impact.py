"""Compare what is stored with what other rules or a new extraction would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.operators.classify import classify
from snaplinks.operators.common import broadcast_if_small
from snaplinks.operators.facts import clean_facts

SNAP = ["url", "insert_time"]
FACT_KEY = [*SNAP, "xpath", "datatype"]
CHANGE = ["group_lv1", "old_branch", "old_class", "new_branch", "new_class"]


def _classes(paths: DataFrame, rules: DataFrame, version: str) -> DataFrame:
    """Branch and class of each distinct (group_lv1, xpath) under one rule table."""
    others = ("url", "insert_time", "datatype", "group_lv2", "sub_xpath", "value")
    found = classify(paths.select("*", *(F.lit(None).cast("string").alias(c) for c in others)), rules, clean=False)
    kind = F.when(F.col("branch") == "menu", F.col("sub_class")).otherwise(F.col("class_name"))
    return found.select("group_lv1", "xpath", F.col("branch").alias(f"{version}_branch"), F.coalesce(kind, F.lit("")).alias(f"{version}_class"))


def rule_change_impact(facts: DataFrame, rules: DataFrame, proposed: DataFrame) -> DataFrame:
    """Facts that change their branch or class when ``proposed`` replaces ``rules``.

    facts: current facts.  One row per block and change, with the facts, snapshots and pages
    that it touches.  Rules see only a fact's path, so each distinct path is classified once
    under either table, and only the facts of changed paths are read again.
    """
    facts = clean_facts(facts)
    paths = facts.select("group_lv1", "xpath").distinct()
    both = _classes(paths, rules, "old").join(_classes(paths, proposed, "new"), ["group_lv1", "xpath"])
    changed = both.where("old_branch <> new_branch or old_class <> new_class")
    touched = facts.select(*SNAP, "group_lv1", "xpath").join(broadcast_if_small(changed), ["group_lv1", "xpath"])
    per_snapshot = touched.groupBy(*CHANGE, *SNAP).agg(F.count(F.lit(1)).alias("n"))
    return per_snapshot.groupBy(*CHANGE).agg(
        F.sum("n").alias("n_facts"), F.count(F.lit(1)).alias("n_snapshots"), F.count_distinct("url").alias("n_urls")
    )


def extraction_agreement(extracted: DataFrame, stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How far extracted facts agree with stored ones, for each of the given snapshots.

    Both sides hold one row per (url, insert_time, xpath, datatype).  ``snapshots`` are those
    with a document; the ones without stored facts are left out.  Null equals null only.
    """
    has = F.lit(True)
    known = stored.join(snapshots.select(*SNAP).distinct(), SNAP, "left_semi")
    new = extracted.select(*FACT_KEY, F.col("value").alias("new"), has.alias("is_new"))
    old = known.select(*FACT_KEY, F.col("value").alias("old"), has.alias("is_old"))
    both = F.col("is_new").isNotNull() & F.col("is_old").isNotNull()
    same = F.col("new").eqNullSafe(F.col("old"))
    counts = new.join(old, FACT_KEY, "full").groupBy(*SNAP).agg(
        F.count_if(both & same).alias("n_equal"),
        F.count_if(both & ~same).alias("n_changed"),
        F.count_if(F.col("is_old").isNull()).alias("n_only_extracted"),
        F.count_if(F.col("is_new").isNull()).alias("n_only_stored"),
    )
    total = F.col("n_equal") + F.col("n_changed") + F.col("n_only_extracted") + F.col("n_only_stored")
    with_stored = F.col("n_equal") + F.col("n_changed") + F.col("n_only_stored") > 0
    return counts.where(with_stored).withColumn("agreement", F.col("n_equal") / total)
