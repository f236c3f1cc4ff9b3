"""Snapshot bookkeeping: pending, latest, quality gate, load status and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions.urls import hour_start

SNAPSHOT = ["url", "insert_time"]


def snapshot_counts(raw: DataFrame) -> DataFrame:
    """Rows per snapshot, repeats included."""
    return raw.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).cast("long").alias("n_facts"))


def pending_snapshots(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Snapshots without an 'ok' load of the links output, with their fact counts."""
    done = ledger.where((F.col("target") == "links") & (F.col("status") == "ok")).select(*SNAPSHOT).distinct()
    return snapshot_counts(raw).join(done, SNAPSHOT, "left_anti")


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Each url's newest snapshot and its fact count (a partial max per url: skew-safe)."""
    return (
        snapshot_counts(raw)
        .groupBy("url")
        .agg(F.max(F.struct("insert_time", "n_facts")).alias("m"))
        .select("url", F.col("m.insert_time").alias("insert_time"), F.col("m.n_facts").alias("n_facts"))
    )


def latest_keys(raw: DataFrame) -> DataFrame:
    return raw.groupBy("url").agg(F.max("insert_time").alias("insert_time"))


def snapshot_quality(raw: DataFrame, min_facts: int = 7000, marker: str | None = None) -> DataFrame:
    """Gate snapshots: too few distinct facts, or no href containing the marker."""
    per_key = raw.groupBy(*SNAPSHOT, "xpath", "datatype").agg(
        (
            F.max((F.col("datatype") == "href") & F.col("value").contains(marker)).alias("hit")
            if marker is not None
            else F.lit(None).cast("boolean").alias("hit")
        )
    )
    agg = per_key.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).cast("long").alias("n_facts"),
        (F.coalesce(F.max("hit"), F.lit(False)) if marker is not None else F.lit(None).cast("boolean")).alias("has_marker"),
    )
    status = (
        F.when(F.col("n_facts") < F.lit(min_facts), F.lit("too_few"))
        .when(F.col("has_marker") == F.lit(False), F.lit("no_marker"))
        .otherwise(F.lit("ok"))
    )
    return agg.select(*SNAPSHOT, "n_facts", "has_marker", status.alias("status"))


def _status_rank():
    s = F.col("status")
    return F.when(s == "ok", 3).when(s == "partial", 2).when(s == "failed", 1).otherwise(0)


def load_status(ledger: DataFrame) -> DataFrame:
    """Current load state per snapshot and output: the latest ledger row wins."""
    g = ledger.groupBy("url", "insert_time", "target").agg(
        F.max(F.struct(F.col("loaded_at"), _status_rank().alias("rk"), F.col("status"))).alias("m"),
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return g.select(
        "url", "insert_time", "target", F.col("m.status").alias("status"), "attempts", "last_loaded_at",
        (~F.coalesce(F.col("m.status") == "ok", F.lit(False))).alias("needs_reload"),
    )


def late_facts(raw: DataFrame, grace_hours: float = 1.0) -> DataFrame:
    """Snapshots whose facts were written after their hour ended plus a grace period."""
    end = hour_start("insert_time") + F.expr("INTERVAL 1 HOUR")
    d = raw.select(*SNAPSHOT, "written_at", end.alias("hour_end"))
    grace_us = int(grace_hours * 3600 * 1_000_000)
    late = (F.unix_micros("written_at") > F.unix_micros("hour_end") + F.lit(grace_us))
    g = d.groupBy(*SNAPSHOT).agg(
        F.sum(late.cast("long")).alias("n_late"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.max("written_at").alias("mw"),
        F.first("hour_end").alias("he"),
    )
    return g.where(F.col("n_late") > 0).select(
        *SNAPSHOT, F.col("n_late").cast("long"), "n_rows",
        ((F.unix_micros("mw") - F.unix_micros("he")) / F.lit(3.6e9)).alias("max_delay_hours"),
    )


def capture_gaps(raw: DataFrame, min_gap_hours: int = 24) -> DataFrame:
    """Consecutive snapshots of a url at least ``min_gap_hours`` apart."""
    from snaplinks.operators.common import snapshots_with_neighbours

    s = snapshots_with_neighbours(raw.select(*SNAPSHOT)).where(F.col("next_insert_time").isNotNull())
    hours = (
        (F.unix_seconds(hour_start("next_insert_time")) - F.unix_seconds(hour_start("insert_time"))) / 3600
    ).cast("long")
    return s.select(
        "url", F.col("insert_time").alias("gap_start"), F.col("next_insert_time").alias("gap_end"),
        hours.alias("gap_hours"),
    ).where(F.col("gap_hours") >= min_gap_hours)
