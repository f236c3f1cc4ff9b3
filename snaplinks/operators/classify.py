"""Assign facts to page sections with the hand-kept rule table.

A rule with a non-empty ``group_lv1`` is an exact rule: it names the block whose
stored group_lv1 equals it.  A rule with an empty group_lv1 and a non-empty
group_lv2 is a fragment rule: it names every fact whose path contains the fragment
anywhere.  When several rules apply, the one with the largest rule_id (the later
line of the rule file) wins.  Facts with a fragment class form the menu branch,
the rest the main (section) branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.config import CONFIG_INLINE_LIMIT
from snaplinks.operators.common import ConfigTooLarge, bounded_rows, broadcast_if_small
from snaplinks.operators.facts import clean_facts

CLASSIFIED_COLUMNS = (
    "url", "insert_time", "xpath", "datatype", "group_lv1", "group_lv2", "sub_xpath", "value",
    "class_name", "sub_class", "branch",
)


def exact_rules(rules: DataFrame) -> DataFrame:
    """One row per block path: the class of the exact rule with the largest rule_id."""
    return (
        rules.where(F.col("group_lv1") != "")
        .groupBy("group_lv1")
        .agg(F.max(F.struct("rule_id", "class_name")).alias("r"))
        .select("group_lv1", F.col("r.rule_id").alias("class_rule_id"), F.col("r.class_name").alias("class_name"))
    )


def fragment_rules(rules: DataFrame) -> DataFrame:
    return rules.where((F.col("group_lv1") == "") & (F.col("group_lv2") != "")).select(
        "rule_id", F.col("group_lv2").alias("fragment"), "class_name"
    )


def _inline_fragment_match(facts: DataFrame, frags: list) -> DataFrame:
    # Rules in descending rule_id so the first match is the winner.
    frags = sorted(frags, key=lambda r: -r["rule_id"])
    arr = F.array(
        *[
            F.struct(
                F.lit(r["rule_id"]).cast("int").alias("id"),
                F.lit(r["fragment"]).alias("frag"),
                F.lit(r["class_name"]).cast("string").alias("cls"),
            )
            for r in frags
        ]
    ) if frags else F.array().cast("array<struct<id:int,frag:string,cls:string>>")
    hit = F.get(F.filter(arr, lambda r: F.instr(F.col("xpath"), r["frag"]) > 0), 0)
    return facts.withColumn("_hit", hit).select(
        "*", F.col("_hit.id").alias("sub_rule_id"), F.col("_hit.cls").alias("sub_class")
    ).drop("_hit")


def _joined_fragment_match(facts: DataFrame, frags: DataFrame) -> DataFrame:
    # Large rule tables: match each distinct path once, then join the winning rule by path.
    hits = (
        facts.select("xpath").distinct()
        .join(broadcast_if_small(frags), F.instr(F.col("xpath"), F.col("fragment")) > 0)
        .groupBy("xpath")
        .agg(F.max(F.struct("rule_id", "class_name")).alias("h"))
    )
    return facts.join(hits, "xpath", "left").select(
        *facts.columns, F.col("h.rule_id").alias("sub_rule_id"), F.col("h.class_name").alias("sub_class")
    )


def classify(facts: DataFrame, rules: DataFrame, clean: bool = True) -> DataFrame:
    """Classified facts with class_name, sub_class, branch and the winning rule ids.

    ``facts`` are current facts (see merge_facts); with ``clean`` they are first
    cleaned.  The exact rules join as a broadcast hash join once proven small; the
    fragment rules are inlined as a literal array when proven small, so matching
    stays inside whole-stage code generation with no join and no shuffle.
    """
    f = clean_facts(facts) if clean else facts
    ex = broadcast_if_small(exact_rules(rules))
    f = f.join(ex, "group_lv1", "left")
    frag_df = fragment_rules(rules)
    try:
        frags = [r.asDict() for r in bounded_rows(frag_df, CONFIG_INLINE_LIMIT)]
        f = _inline_fragment_match(f, frags)
    except ConfigTooLarge:
        f = _joined_fragment_match(f, frag_df)
    return f.withColumn(
        "branch", F.when(F.col("sub_class").isNotNull(), F.lit("menu")).otherwise(F.lit("main"))
    ).select(*CLASSIFIED_COLUMNS, "class_rule_id", "sub_rule_id")


def classified_view(classified: DataFrame) -> DataFrame:
    """The public columns of classified facts."""
    return classified.select(*CLASSIFIED_COLUMNS)
