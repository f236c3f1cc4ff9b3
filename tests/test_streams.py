"""Streaming jobs equal their batch counterparts, for one batch and for many."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snaplinks.operators import history as H
from snaplinks.operators.classify import classify
from snaplinks.operators.facts import merge_facts
from snaplinks.plans import links as L
from snaplinks.plans import streams as S
from snaplinks.sources import tables as T
from snaplinks.sources.store import SnapshotStore
from snaplinks.streaming import streams as ST
from tests.compare import rows_of


def same(a, b):
    assert sorted(rows_of(a)) == sorted(rows_of(b, a.columns))


def landing_split(spark, df, order_col, n_files):
    """Write rows to a fresh landing folder as n files in ``order_col`` order."""
    d = tempfile.mkdtemp(prefix="landing-")
    w = df.withColumn("_b", F.ntile(n_files).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for i in range(1, n_files + 1):
        w.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(d, f"part{i:03d}"))
    return d


def files_of(d):
    return [os.path.join(d, x) for x in sorted(os.listdir(d))]


def test_capture_counts_any_batch_split(spark, sf001):
    caps = T.page_snapshots(spark, sf001)
    batch = ST.capture_counts(caps)
    same(S.stream_capture_counts(spark, sf001), batch)
    land = landing_split(spark, caps, "arrived_at", 6)
    ck, sink = tempfile.mkdtemp(), tempfile.mkdtemp()
    stream = spark.readStream.schema(caps.schema).option("maxFilesPerTrigger", 1).parquet(land + "/*")
    ST.run_to_parquet(ST.capture_counts(stream), sink + "/out", ck)
    closed = spark.read.parquet(sink + "/out")
    # Every window the stream finalized equals the batch count.
    assert set(rows_of(closed)) <= set(rows_of(batch, closed.columns))


def test_fact_ingest_and_new_blocks_any_batch_split(spark, sf001):
    facts = T.page_facts(spark, sf001)
    same(S.stream_fact_ingest(spark, sf001), merge_facts(facts))
    rules = T.class_rules(spark, sf001)
    batch_blocks = ST.first_sightings(ST.new_block_rows(facts, rules))
    same(S.stream_new_blocks(spark, sf001), batch_blocks)
    land = landing_split(spark, facts, "written_at", 5)
    stream = spark.readStream.schema(facts.schema).option("maxFilesPerTrigger", 1).parquet(land + "/*")
    store = ST.FactStore(spark, tempfile.mkdtemp() + "/facts")
    ST.ingest_facts(stream, store, tempfile.mkdtemp(), compact_every=2)
    same(store.current(), merge_facts(facts))


def test_link_changes_stream_equals_batch(spark, sf001):
    facts = T.page_facts(spark, sf001)
    rules = T.class_rules(spark, sf001)
    c = classify(merge_facts(facts), rules)
    hrefs = c.where("datatype = 'href'").select("url", "insert_time", F.col("value").alias("href"))
    batch = H.link_changes(hrefs, facts.select("url", "insert_time"))
    same(S.stream_link_changes(spark, sf001), batch)
    land = landing_split(spark, facts, "written_at", 4)
    stream = spark.readStream.schema(facts.schema).option("maxFilesPerTrigger", 1).parquet(land + "/*")
    base = tempfile.mkdtemp()
    fs, ch = ST.FactStore(spark, base + "/facts"), SnapshotStore(spark, base + "/changes")
    ST.link_change_upkeep(stream, rules, fs, ch, base + "/ck")
    same(ch.current("changes").select(*batch.columns), batch)


def test_incremental_refresh_equals_flagship(spark, sf001):
    got = S.incremental_refresh(spark, sf001)
    same(got, L.page_links(spark, sf001))
    again = S.incremental_refresh(spark, sf001)
    same(again, got)


@pytest.mark.parametrize("name", ["stream_dedupe_snapshots", "stream_markup_alerts", "stream_capture_counts", "stream_new_blocks"])
def test_stream_matches_sql(spark, sf001, name):
    from snaplinks.plans import facts_sql, links_sql
    from tests.compare import assert_same, duck

    sql = getattr(links_sql, name.upper() + "_SQL", None) or getattr(facts_sql, name.upper() + "_SQL")
    cols, rows = duck(sf001, sql)
    assert_same(getattr(S, name)(spark, sf001), cols, rows, name)


def test_fact_store_compaction_keeps_the_current_table(spark, sf001):
    facts = T.page_facts(spark, sf001)
    land = landing_split(spark, facts, "written_at", 4)
    store = ST.FactStore(spark, tempfile.mkdtemp() + "/facts")
    files = files_of(land)
    for i, f in enumerate(files[:2]):
        store.append(spark.read.parquet(f), i)
    store.compact()
    for i, f in enumerate(files[2:], start=2):
        store.append(spark.read.parquet(f), i)
    # A replayed batch changes nothing.
    store.append(spark.read.parquet(files[3]), 3)
    same(store.current(), merge_facts(facts))
    store.compact()
    same(store.current(), merge_facts(facts))


def test_compaction_touches_only_hours_with_new_rows(spark):
    # Made-up facts: the last batch corrects one of the first hour's.
    schema = ", ".join(f"{c} string" for c in ST.FactStore.COLUMNS[:-1]) + ", written_at timestamp"

    def batch(*rows):
        return spark.createDataFrame([("u", h, x, "text", "", "", "", v, datetime(2026, 1, d)) for h, x, v, d in rows], schema)

    store = ST.FactStore(spark, tempfile.mkdtemp() + "/facts")
    store.append(batch(("202601010000", "a", "old", 1), ("202601010000", "b", "kept", 1), ("202601020000", "a", "next", 2)), 0)
    assert store.compact() == ["202601010000", "202601020000"] and store.compact() == []
    store.append(batch(("202601010000", "a", "new", 3)), 1)
    for hours in (["202601010000"], []):
        assert {(r.insert_time[7], r.xpath, r.value) for r in store.current().collect()} == {("1", "a", "new"), ("1", "b", "kept"), ("2", "a", "next")}
        assert store.compact() == hours
    assert store.raw(["202601010000"]).count() == 2


def test_fact_store_writes_one_file_an_hour(spark, sf001, tmp_path):
    store = ST.FactStore(spark, str(tmp_path / "facts"))
    facts = T.page_facts(spark, sf001)
    store.append(facts.repartition(6))
    hours = list((tmp_path / "facts").glob("insert_time=*"))
    assert hours and all(len(list(hour.glob("*.parquet"))) == 1 for hour in hours)
    assert store.raw().count() == facts.count()
