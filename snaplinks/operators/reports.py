"""Reports over classified facts: section logs, headings, rule coverage, images, hover candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.config import HOVER_TAGS, MAIN_DATATYPES
from snaplinks.functions.paths import last_tag
from snaplinks.operators.common import snapshots_with_neighbours

SNAPSHOT = ["url", "insert_time"]


def main_rows(classified: DataFrame) -> DataFrame:
    """Section-branch facts of the types the link table uses."""
    return classified.where((F.col("branch") == "main") & F.col("datatype").isin(*MAIN_DATATYPES))


def unmatched_rows(classified: DataFrame) -> DataFrame:
    """Section facts no rule classifies; the value is not logged."""
    m = main_rows(classified)
    return m.where(F.col("class_name").isNull() | (F.col("class_name") == "")).select(
        "url", "insert_time", "group_lv1", "group_lv2", "xpath"
    )


def ignored_rows(classified: DataFrame, ignore_word: str = "Ignore") -> DataFrame:
    """Section facts whose block is marked with the ignore word, with their values."""
    m = main_rows(classified)
    return m.where(F.col("class_name") == F.lit(ignore_word)).select(
        "url", "insert_time", "group_lv1", "group_lv2", "xpath", "value"
    )


def lazy_candidates(raw: DataFrame, menu_path: str | None = None) -> DataFrame:
    """Paths that may reveal more content when hovered: last tag div/li/ui/span or under a menu."""
    lt = last_tag("xpath")
    cond = lt.isin(*HOVER_TAGS)
    if menu_path is not None:
        cond = cond | (F.instr(F.col("xpath"), F.lit(menu_path)) > 0)
    return raw.select(*SNAPSHOT, "xpath").distinct().where(cond).select(*SNAPSHOT, "xpath", lt.alias("last_tag"))


def section_headings(classified: DataFrame, ignore_word: str = "Ignore") -> DataFrame:
    """Heading facts (sub_xpath ending in h3 or h4) of classified section blocks."""
    c = F.col("class_name")
    return classified.where(
        (F.col("branch") == "main")
        & F.col("datatype").isin("text", "innerHTML")
        & c.isNotNull() & (c != "") & (c != F.lit(ignore_word))
        & (F.col("sub_xpath").endswith("h3") | F.col("sub_xpath").endswith("h4"))
    ).select("url", "insert_time", "class_name", "xpath", "datatype", "value")


def image_alt_audit(current: DataFrame) -> DataFrame:
    """Per snapshot: images, and images without usable alternative text."""
    img = current.where(last_tag("xpath") == "img")
    per = img.groupBy(*SNAPSHOT, "xpath").agg(
        F.max(
            (F.col("datatype") == "alt")
            & F.col("value").isNotNull()
            & ~F.col("value").rlike(r"^[\s\p{Z}\x{85}\x{feff}]*$")
        ).alias("ok")
    )
    return per.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).cast("long").alias("n_images"),
        F.sum((~F.coalesce(F.col("ok"), F.lit(False))).cast("long")).alias("n_missing_alt"),
    )


def rule_coverage(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: facts, snapshots and pages it classifies, and when it last did."""
    credits = classified.select(F.col("class_rule_id").alias("rule_id"), *SNAPSHOT).where("rule_id is not null").unionByName(
        classified.select(F.col("sub_rule_id").alias("rule_id"), *SNAPSHOT).where("rule_id is not null")
    )
    agg = credits.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_facts"),
        F.count_distinct("url", "insert_time").cast("long").alias("n_snapshots"),
        F.count_distinct("url").cast("long").alias("n_urls"),
        F.max("insert_time").alias("last_seen"),
    )
    kind = (
        F.when(F.col("group_lv1") != "", F.lit("exact"))
        .when(F.col("group_lv2") != "", F.lit("fragment"))
        .otherwise(F.lit("none"))
    )
    return rules.select("rule_id", kind.alias("kind"), "class_name").join(agg, "rule_id", "left").select(
        "rule_id", "kind", "class_name",
        F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"),
        F.coalesce("n_snapshots", F.lit(0)).cast("long").alias("n_snapshots"),
        F.coalesce("n_urls", F.lit(0)).cast("long").alias("n_urls"),
        "last_seen",
    )


def shifted_block_rules(classified: DataFrame, keys: DataFrame, ignore_word: str = "Ignore", min_score: float = 0.5) -> DataFrame:
    """Suggest a class for each unmatched block from a ruled block that vanished.

    Candidate pairs are found by joining link sets on (url, href), so only blocks
    sharing a link are ever paired; a pair sharing none scores 0 and cannot qualify.
    """
    m = classified.where(F.col("branch") == "main")
    c = F.col("class_name")
    blocks = m.groupBy(*SNAPSHOT, "group_lv1").agg(F.first(c, ignorenulls=True).alias("class_name"))
    links = m.where(F.col("datatype") == "href").select(*SNAPSHOT, "group_lv1", F.col("value").alias("href")).distinct()
    sizes = links.groupBy(*SNAPSHOT, "group_lv1").agg(F.count(F.lit(1)).alias("n"))
    snaps = snapshots_with_neighbours(keys).where(F.col("prev_insert_time").isNotNull())

    unmatched = blocks.where(c.isNull() | (c == "")).select(*SNAPSHOT, "group_lv1")
    ruled = blocks.where(c.isNotNull() & (c != "") & (c != F.lit(ignore_word)))
    # Ruled blocks of the previous snapshot, re-keyed to the later snapshot, that
    # are absent from the later snapshot.
    old = ruled.join(
        snaps.select("url", F.col("prev_insert_time").alias("insert_time"), F.col("insert_time").alias("later")),
        SNAPSHOT,
    ).select("url", F.col("later").alias("insert_time"), F.col("group_lv1").alias("old_group_lv1"), "class_name",
             F.col("insert_time").alias("old_insert_time"))
    present = blocks.select(*SNAPSHOT, F.col("group_lv1").alias("old_group_lv1"))
    vanished = old.join(present, SNAPSHOT + ["old_group_lv1"], "left_anti")

    b_links = links.join(unmatched, SNAPSHOT + ["group_lv1"])
    a_links = links.select(
        "url", F.col("insert_time").alias("old_insert_time"), F.col("group_lv1").alias("old_group_lv1"), "href"
    ).join(vanished, ["url", "old_insert_time", "old_group_lv1"])
    inter = b_links.join(a_links, ["url", "insert_time", "href"]).groupBy(
        *SNAPSHOT, "group_lv1", "old_group_lv1", "old_insert_time", "class_name"
    ).agg(F.count(F.lit(1)).alias("n_shared"))
    nb = sizes.select(*SNAPSHOT, "group_lv1", F.col("n").alias("nb"))
    na = sizes.select("url", F.col("insert_time").alias("old_insert_time"), F.col("group_lv1").alias("old_group_lv1"), F.col("n").alias("na"))
    scored = inter.join(nb, SNAPSHOT + ["group_lv1"]).join(na, ["url", "old_insert_time", "old_group_lv1"]).withColumn(
        "score", (F.col("n_shared") / (F.col("na") + F.col("nb") - F.col("n_shared"))).cast("double")
    ).where(F.col("score") >= min_score)
    # Highest score, ties to the least old block path, as one partial aggregate.
    pick = scored.groupBy(*SNAPSHOT, "group_lv1").agg(
        F.min_by(
            F.struct("old_group_lv1", "class_name", "score"),
            F.struct(F.negative("score"), F.col("old_group_lv1")),
        ).alias("p")
    )
    return pick.select(
        *SNAPSHOT, "group_lv1", F.col("p.old_group_lv1").alias("old_group_lv1"), F.col("p.class_name").alias("class_name"),
        F.col("p.score").alias("score"),
    )
