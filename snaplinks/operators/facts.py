"""Fact-store operators: merge late and repeated writes, clean, classify, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions import paths as P
from snaplinks.functions.urls import hour_start
from snaplinks.operators.common import broadcast_if_small

FACT_KEY = ("url", "insert_time", "xpath", "datatype")
FACT_COLUMNS = (
    "url", "insert_time", "xpath", "datatype", "group_lv1", "group_lv2", "sub_xpath", "value",
    "written_at",
)


def merge_facts(raw: DataFrame) -> DataFrame:
    """Current facts: per (url, insert_time, xpath, datatype) the latest write.

    The latest ``written_at`` wins, then the greatest value (null lowest), then the
    greatest group columns, so identical repeats collapse and the result does not
    depend on row order or on how the input was split into batches.  ``max`` over a
    struct is a partial aggregate, so repeats collapse before the shuffle.
    """
    best = F.max(
        F.struct(
            F.col("written_at").alias("w"), F.col("value").alias("v"),
            F.col("group_lv1").alias("g1"), F.col("group_lv2").alias("g2"),
            F.col("sub_xpath").alias("sx"),
        )
    ).alias("b")
    return raw.groupBy(*FACT_KEY).agg(best).select(
        *FACT_KEY,
        F.col("b.g1").alias("group_lv1"), F.col("b.g2").alias("group_lv2"),
        F.col("b.sx").alias("sub_xpath"), F.col("b.v").alias("value"),
        F.col("b.w").alias("written_at"),
    ).select(*FACT_COLUMNS)


def clean_facts(facts: DataFrame) -> DataFrame:
    """Drop facts without a value, with a ``javascript`` value, or of type ``src``."""
    v = F.col("value")
    return facts.where(
        v.isNotNull() & (v != "") & ~v.contains("javascript") & (F.col("datatype") != "src")
    )


def derived_groups(facts: DataFrame) -> DataFrame:
    """Add ``exp_group_lv1/lv2/sub_xpath``: the groups the path itself implies."""
    g = P.path_groups("xpath")
    return facts.withColumn("_g", g).select(
        "*",
        F.col("_g.group_lv1").alias("exp_group_lv1"),
        F.col("_g.group_lv2").alias("exp_group_lv2"),
        F.col("_g.sub_xpath").alias("exp_sub_xpath"),
    ).drop("_g")


def stale_groups(df: DataFrame) -> F.Column:
    """True when stored group columns differ from the derived ones (needs derived_groups)."""
    return ~(
        F.col("group_lv1").eqNullSafe(F.col("exp_group_lv1"))
        & F.col("group_lv2").eqNullSafe(F.col("exp_group_lv2"))
        & F.col("sub_xpath").eqNullSafe(F.col("exp_sub_xpath"))
    )


def verify_fact_groups(raw: DataFrame) -> DataFrame:
    """Stored facts whose group columns disagree with their path, per snapshot path."""
    d = derived_groups(raw).where(stale_groups(raw))
    return d.groupBy("url", "insert_time", "xpath").agg(
        F.min(F.struct("group_lv1", "group_lv2", "sub_xpath")).alias("s"),
        F.first("exp_group_lv1").alias("expected_group_lv1"),
        F.first("exp_group_lv2").alias("expected_group_lv2"),
        F.first("exp_sub_xpath").alias("expected_sub_xpath"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "url", "insert_time", "xpath",
        F.col("s.group_lv1").alias("stored_group_lv1"),
        F.col("s.group_lv2").alias("stored_group_lv2"),
        F.col("s.sub_xpath").alias("stored_sub_xpath"),
        "expected_group_lv1", "expected_group_lv2", "expected_sub_xpath", "n_rows",
    )


def duplicate_facts(raw: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct keys, extra writes and keys whose writes disagree."""
    per_key = raw.groupBy("url", "insert_time", "xpath", "datatype").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"),
    )
    return (
        per_key.groupBy("url", "insert_time")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.sum((F.col("n_values") >= 2).cast("long")).alias("n_conflicts"),
        )
        .select(
            "url", "insert_time", F.col("n_rows").cast("long"), F.col("n_keys").cast("long"),
            (F.col("n_rows") - F.col("n_keys")).cast("long").alias("n_extra"),
            F.col("n_conflicts").cast("long"),
        )
        .where(F.col("n_extra") > 0)
    )


BAD_XPATH_OK = r"^[a-z][a-z0-9-]*(\[([2-9]|[1-9][0-9]+)\])?(/[a-z][a-z0-9-]*(\[([2-9]|[1-9][0-9]+)\])?)*\z"


def quarantine_checks(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every raw fact row with an array ``reasons`` of the checks it fails.

    Checks: a real ``yyyyMMddHH00`` hour key, a datatype some tag is configured to
    extract, a well-formed path, and stored groups equal to those the path implies.
    """
    known = attributes.select("datatype").distinct().withColumn("_known", F.lit(True))
    t = F.col("insert_time")
    good_time = t.rlike(r"^[0-9]{10}00\z") & hour_start(t).isNotNull()
    d = derived_groups(raw).join(broadcast_if_small(known), "datatype", "left")
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(good_time, F.lit(False)), F.lit("bad_insert_time")),
            F.when(F.col("_known").isNull(), F.lit("unknown_datatype")),
            F.when(~F.coalesce(F.col("xpath").rlike(BAD_XPATH_OK), F.lit(False)), F.lit("bad_xpath")),
            F.when(stale_groups(d), F.lit("stale_groups")),
        )
    )
    return d.select(*FACT_COLUMNS, reasons.alias("reasons"))


def quarantine_facts(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per raw fact row and failed check, with the reason."""
    return quarantine_checks(raw, attributes).select(
        *FACT_COLUMNS, F.explode("reasons").alias("reason")
    )
