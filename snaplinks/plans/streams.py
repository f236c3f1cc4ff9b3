"""Streaming jobs over the stored tables, run over everything available now.

Each job keeps its checkpoint and sink below the session's shared checkpoint folder,
named after the job and the input folder, so a rerun resumes from the checkpoint and
reads back the same sink: nothing is lost or processed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.operators.pages import dedupe_snapshots
from snaplinks.plans import links as L
from snaplinks.session import job_folder, source_tag
from snaplinks.sources import tables as T
from snaplinks.sources.store import SnapshotStore
from snaplinks.streaming import streams as ST

SNAP = ["url", "insert_time"]


def _dirs(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    base = job_folder(spark, job, source_tag(root))
    return os.path.join(base, "checkpoint"), os.path.join(base, "sink")


def stream_dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every capture exactly once, from the capture stream."""
    ck, sink = _dirs(spark, "stream_dedupe_snapshots", root)
    ST.run_to_parquet(ST.dedupe_captures(ST.read_stream(spark, T.table_path(root, "page_snapshots"))), sink, ck)
    return spark.read.parquet(sink).select(*ST.CAPTURE_COLUMNS)


def stream_markup_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per defective capture, from the capture stream."""
    ck, sink = _dirs(spark, "stream_markup_alerts", root)
    ST.run_to_parquet(ST.markup_alerts(ST.read_stream(spark, T.table_path(root, "page_snapshots"))), sink, ck)
    return spark.read.parquet(sink).select("snap_id", "url", "insert_time", "empty", "no_body_close", "unclosed_p", "defective")


def stream_capture_counts(spark: SparkSession, root: str, lateness_hours: int = 24) -> DataFrame:
    """Captures per site and hour: windows the stream has finalized, then, because the
    input table ends, the windows still open at its end."""
    ck, sink = _dirs(spark, "stream_capture_counts", root)
    ST.run_to_parquet(ST.capture_counts(ST.read_stream(spark, T.table_path(root, "page_snapshots")), lateness_hours), sink, ck)
    closed = spark.read.parquet(sink).select("site", "window_start", "n_captures", "n_ok")
    everything = ST.capture_counts(T.page_snapshots(spark, root), lateness_hours)
    still_open = everything.join(closed.select("site", "window_start"), ["site", "window_start"], "left_anti")
    return closed.unionByName(still_open)


def stream_fact_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The current fact table maintained from the fact stream."""
    ck, sink = _dirs(spark, "stream_fact_ingest", root)
    store = ST.FactStore(spark, sink)
    ST.ingest_facts(ST.read_stream(spark, T.table_path(root, "page_facts")), store, ck)
    return store.current()


def stream_new_blocks(spark: SparkSession, root: str) -> DataFrame:
    """First sighting of every unnamed block per page, from the fact stream."""
    ck, sink = _dirs(spark, "stream_new_blocks", root)
    ST.new_block_alerts(ST.read_stream(spark, T.table_path(root, "page_facts")), T.class_rules(spark, root), sink, ck)
    return ST.read_sightings(spark, sink)


def stream_link_changes(spark: SparkSession, root: str) -> DataFrame:
    """Link changes kept current as facts stream in."""
    ck, sink = _dirs(spark, "stream_link_changes", root)
    facts = ST.FactStore(spark, os.path.join(sink, "facts"))
    changes = SnapshotStore(spark, os.path.join(sink, "changes"))
    ST.link_change_upkeep(ST.read_stream(spark, T.table_path(root, "page_facts")), T.class_rules(spark, root), facts, changes, ck)
    from pyspark.sql import types as TY

    schema = TY.StructType([TY.StructField(c, TY.StringType()) for c in ("url", "insert_time", "prev_insert_time", "href", "change")])
    return changes.current("changes", schema).select("url", "insert_time", "prev_insert_time", "href", "change")


def stream_refresh_links(spark: SparkSession, root: str, landing: str, store: SnapshotStore, checkpoint: str) -> SnapshotStore:
    """Turn each newly landed capture into link tables, once.

    Every micro-batch is deduplicated to one capture per snapshot; a snapshot is
    loaded when it is new, or reloaded when the batch brings a newer capture of it
    than the one loaded, through the store's atomic commit.
    """
    attrs, rules, routes = T.tag_attributes(spark, root), T.class_rules(spark, root), T.page_routes(spark, root)
    parts = L.extraction_partitions(spark)

    def handle(b: DataFrame, batch_id: int) -> None:
        pages = dedupe_snapshots(b, parts)
        loaded = store.current("captures", None) if _has(store, "captures") else None
        if loaded is not None:
            newer = pages.join(
                loaded.select(*SNAP, F.col("captured_at").alias("old_at"), F.col("snap_id").alias("old_id")), SNAP, "left"
            ).where(
                F.col("old_at").isNull() | (F.struct("captured_at", "snap_id") > F.struct("old_at", "old_id"))
            ).select(*pages.columns)
            pages = newer
        pages = pages.repartition(parts, *reversed(SNAP))
        if pages.limit(1).count() == 0:
            return
        tabs = L.link_tables_from_pages(pages, attrs, rules, routes)
        outputs = {k: tabs[k] for k in ("links", "unmatched", "ignored", "errors")}
        outputs["captures"] = pages.select("snap_id", *SNAP, "captured_at")
        store.load(outputs, pages.select(*SNAP))

    ST.run_batches(ST.read_stream(spark, landing), handle, checkpoint)
    return store


def _has(store: SnapshotStore, target: str) -> bool:
    from snaplinks.sources.store import _exists

    return _exists(store.spark, os.path.join(store.path, "rows", target))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Link tables kept current from the capture stream; returns the visible links."""
    ck, sink = _dirs(spark, "incremental_refresh", root)
    store = stream_refresh_links(spark, root, T.table_path(root, "page_snapshots"), SnapshotStore(spark, sink), ck)
    return store.current("links").select(*L.LINK_COLUMNS)
