"""Streaming jobs: capture dedupe, markup alerts, capture counts, fact ingest,
new-block alerts, link-change upkeep and incremental link refresh.

Each job is a transformation of a streaming DataFrame plus a runner that writes to
a sink with a checkpoint, so a stopped job resumes where it left off.  The same
transformations accept static DataFrames, which is how the tests compare a stream
with the batch job over the same rows.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.config import MAIN_DATATYPES
from snaplinks.operators.classify import classify, exact_rules, fragment_rules
from snaplinks.operators.common import broadcast_if_small
from snaplinks.operators.facts import merge_facts
from snaplinks.operators.history import link_changes
from snaplinks.operators.pages import defect_flags
from snaplinks.sources.store import SnapshotStore, _exists, read_partitioned

SNAP = ["url", "insert_time"]
CAPTURE_COLUMNS = ("snap_id", "url", "site", "insert_time", "captured_at", "arrived_at", "http_status", "html")


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, or over a single file by glob."""
    schema = spark.read.parquet(path).schema
    src = path
    if os.path.isfile(path):
        d, name = os.path.split(path)
        src = os.path.join(d, "{" + name + "}")
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(src)


def run_to_parquet(df: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run a stream over everything available now into a Parquet sink, then stop."""
    q = (
        df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(sink)
    )
    q.awaitTermination()


def run_batches(df: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Run a stream over everything available now, handing each micro-batch to ``handler``."""
    q = (
        df.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


# Capture streams -------------------------------------------------------------------

def dedupe_captures(captures: DataFrame) -> DataFrame:
    """Each capture once per snap_id, however often and late it is re-delivered.

    Re-deliveries can come arbitrarily late, so the seen snap_ids stay in state (a
    long per capture; use the RocksDB state store for large volumes).
    """
    return captures.dropDuplicates(["snap_id"]).select(*CAPTURE_COLUMNS)


def markup_alerts(captures: DataFrame) -> DataFrame:
    """One alert per defective 200 capture, judged as in markup_defects."""
    c = captures.where(F.col("http_status") == 200).dropDuplicates(["snap_id"])
    return c.select("snap_id", "url", "insert_time", *defect_flags(F.col("html"))).where("defective")


def capture_counts(captures: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Distinct captures and 200 captures per site and UTC capture hour.

    A row counts only when it arrives at most ``lateness_hours`` after its hour ends.
    On a stream the watermark trails the newest capture time by one hour plus the
    lateness: once it passes a window's end, any later row of that window arrived too
    late to count, so the window is final and is emitted once.  Re-deliveries have
    equal snap_id and capture time and are dropped while their window is open.
    """
    win = F.window("captured_at", "1 hour")
    c = captures
    if captures.isStreaming:
        c = c.withWatermark("captured_at", f"{lateness_hours + 1} hours")
    c = c.withColumn("window_start", win.start)
    c = c.where(F.col("arrived_at") <= F.col("window_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS"))
    c = c.dropDuplicates(["snap_id", "captured_at"])
    g = c.groupBy("site", win.alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("n_captures"),
        F.sum((F.col("http_status") == 200).cast("long")).cast("long").alias("n_ok"),
    )
    return g.select("site", F.col("w.start").alias("window_start"), "n_captures", "n_ok")


# Fact streams ----------------------------------------------------------------------

def new_block_rows(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows judged on themselves to belong to a section block no rule names."""
    v = F.col("value")
    ok = v.isNotNull() & (v != "") & ~v.contains("javascript") & F.col("datatype").isin(*MAIN_DATATYPES)
    fragments = broadcast_if_small(fragment_rules(rules).select("fragment").distinct())
    ex = broadcast_if_small(exact_rules(rules).select("group_lv1", "class_name"))
    f = facts.where(ok).join(fragments, F.instr("xpath", F.col("fragment")) > 0, "left_anti").join(ex, "group_lv1", "left")
    return f.where(F.col("class_name").isNull() | (F.col("class_name") == "")).select(
        "url", "group_lv1", "insert_time", "written_at"
    )


def first_sightings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url", "group_lv1").agg(
        F.min("insert_time").alias("first_seen"), F.min("written_at").alias("first_written")
    )


class FactStore:
    """Raw fact batches appended by insert_time; readers merge them on read.

    Merging is idempotent and order-free (the latest write wins), so replaying a
    micro-batch after a failure appends rows the merge already collapses: the
    current table never holds a key twice, and no file is ever rewritten.  Rows carry
    their micro-batch id; a small index of (url, insert_time) keys is appended
    alongside, so a job can find a page's snapshots without scanning the facts.

    ``compact`` merges the capture hours that got rows since their last compaction, each
    into a new base, and records the last batch that it covers.  Readers take the newest
    base of an hour plus its later batches, so a late batch costs only its own hours.
    Nothing is deleted.
    """

    COLUMNS = ("url", "insert_time", "xpath", "datatype", "group_lv1", "group_lv2", "sub_xpath", "value", "written_at")

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def _index_path(self) -> str:
        return self.path + "_keys"

    def append(self, batch: DataFrame, batch_id: int = 0) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        # Rebalancing brings an hour's rows together, so that it gets few files.
        numbered.hint("rebalance", "insert_time").write.mode("append").partitionBy("insert_time").parquet(self.path)
        numbered.select(*SNAP, "batch_id").distinct().write.mode("append").parquet(self._index_path)

    def _bases(self) -> DataFrame:
        """The newest base of each compacted hour: hour, upto (the last batch it covers) and base."""
        if not _exists(self.spark, self.path + "_bases/done"):
            return self.spark.createDataFrame([], "hour string, upto long, base string")
        done = self.spark.read.parquet(self.path + "_bases/done")
        return done.groupBy("hour").agg(F.max(F.struct("upto", "made_at", "base")).alias("b")).select("hour", "b.upto", "b.base")

    def raw(self, hours: list[str] | None = None) -> DataFrame:
        """Rows to merge: each hour's newest base plus its later batches, optionally of
        some capture hours only (pruned to those partitions)."""
        bases = self._bases()
        later = read_partitioned(self.spark, self.path).join(bases, F.col("insert_time") == F.col("hour"), "left")
        r = later.where("upto is null or batch_id > upto").select(*self.COLUMNS)
        if _exists(self.spark, self.path + "_bases/rows"):
            merged = read_partitioned(self.spark, self.path + "_bases/rows", ("insert_time", "in_base"))
            newest = (F.col("insert_time") == F.col("hour")) & (F.col("in_base") == F.col("base"))
            r = r.unionByName(merged.join(bases, newest, "left_semi").select(*self.COLUMNS))
        return r if hours is None else r.where(F.col("insert_time").isin(*hours))

    def keys(self) -> DataFrame:
        return self.spark.read.parquet(self._index_path).select(*SNAP).distinct()

    def current(self) -> DataFrame:
        return merge_facts(self.raw())

    def compact(self) -> list[str]:
        """Merge the hours with rows since their last compaction; returns these hours."""
        written = self.spark.read.parquet(self._index_path).groupBy(F.col("insert_time").alias("hour")).agg(F.max("batch_id").alias("last"))
        behind = written.join(self._bases(), "hour", "left").where("hour <> '' and (upto is null or last > upto)")
        # One row per capture hour.
        hours = {r["hour"]: r["last"] for r in behind.collect()}
        if hours:
            base, now = uuid.uuid4().hex, datetime.now(timezone.utc).replace(tzinfo=None)
            merged = merge_facts(self.raw(list(hours))).withColumn("in_base", F.lit(base))
            merged.hint("rebalance", "insert_time").write.mode("append").partitionBy("insert_time", "in_base").parquet(self.path + "_bases/rows")
            done = self.spark.createDataFrame([(h, upto, base, now) for h, upto in hours.items()], "hour string, upto long, base string, made_at timestamp")
            done.coalesce(1).write.mode("append").parquet(self.path + "_bases/done")
        return sorted(hours)


def ingest_facts(stream: DataFrame, store: FactStore, checkpoint: str, compact_every: int = 50) -> None:
    """Append every micro-batch of raw facts to the store, compacting it every
    ``compact_every`` batches so that reads cover a base and a few recent batches."""

    def handle(b: DataFrame, batch_id: int) -> None:
        store.append(b, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    run_batches(stream, handle, checkpoint)


def new_block_alerts(stream: DataFrame, rules: DataFrame, sink: str, checkpoint: str) -> None:
    """Upsert first sightings of unnamed blocks; each batch appends changed minima."""
    agg = first_sightings(new_block_rows(stream, rules))

    def handle(b: DataFrame, _i: int) -> None:
        b.write.mode("append").parquet(sink)

    run_batches(agg, handle, checkpoint, mode="update")


def read_sightings(spark: SparkSession, sink: str) -> DataFrame:
    """Current first sightings: the least values over every emitted update."""
    s = spark.read.parquet(sink)
    return s.groupBy("url", "group_lv1").agg(F.min("first_seen").alias("first_seen"), F.min("first_written").alias("first_written"))


def link_change_upkeep(
    stream: DataFrame, rules: DataFrame, facts: FactStore, changes: SnapshotStore, checkpoint: str, compact_every: int = 50
) -> None:
    """Keep link changes current as facts stream in.

    Each micro-batch is appended to the fact store; the snapshots it touches, and each
    one's next snapshot (whose previous snapshot may now be a late arrival), are
    recomputed from the merged facts of those snapshots and their previous ones, and
    committed to the change store, replacing their earlier rows.
    """
    from snaplinks.operators.common import snapshots_with_neighbours

    def handle(b: DataFrame, batch_id: int) -> None:
        b = b.persist()
        facts.append(b, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            facts.compact()
        touched = b.select(*SNAP).distinct()
        keys = facts.keys().join(touched.select("url").distinct(), "url", "left_semi")
        nb = snapshots_with_neighbours(keys).persist()
        later = nb.join(touched, SNAP, "left_semi").where(F.col("next_insert_time").isNotNull()).select(
            "url", F.col("next_insert_time").alias("insert_time")
        )
        affected = touched.unionByName(later).distinct()
        prev = nb.join(affected, SNAP, "left_semi").where(F.col("prev_insert_time").isNotNull()).select(
            "url", F.col("prev_insert_time").alias("insert_time")
        )
        needed = affected.unionByName(prev).distinct().persist()
        # The capture hours involved: at most two per touched snapshot.
        hours = [r["insert_time"] for r in needed.select("insert_time").distinct().collect()]
        raw = facts.raw(hours).join(needed, SNAP, "left_semi")
        c = classify(merge_facts(raw), rules)
        hrefs = c.where(F.col("datatype") == "href").select(*SNAP, F.col("value").alias("href"))
        out = link_changes(hrefs, keys).join(affected, SNAP, "left_semi")
        changes.load({"changes": out}, affected)
        for d in (needed, nb, b):
            d.unpersist()

    run_batches(stream, handle, checkpoint)
