"""Link store loads: once per snapshot, atomic reloads, resumable backfill, exports."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from snaplinks.plans import links as L
from snaplinks.plans import loads


def test_load_counts_match_tables_and_rerun_adds_nothing(spark, sf001):
    counts = {(r.url, r.insert_time, r.target): r.n_rows for r in loads.load_counts(spark, sf001).collect()}
    tabs = L.page_link_tables(spark, sf001)
    for target in ("links", "unmatched", "ignored", "errors"):
        exp = {(r.url, r.insert_time): r.n for r in tabs[target].groupBy("url", "insert_time").agg(F.count("*").alias("n")).collect()}
        for k, n in exp.items():
            assert counts[(k[0], k[1], target)] == n, (target, k)
    again = {(r.url, r.insert_time, r.target): r.n_rows for r in loads.load_counts(spark, sf001).collect()}
    assert again == counts


def test_replace_touches_only_chosen_snapshots(spark, sf001):
    before = loads.replace_snapshot_links(spark, sf001, spark.createDataFrame([], "url string, insert_time string"))
    b = sorted(map(tuple, before.collect()))
    assert b == sorted(map(tuple, L.stored_links(spark, sf001).collect()))
    chosen = before.select("url", "insert_time").distinct().limit(2)
    after = loads.replace_snapshot_links(spark, sf001, chosen)
    assert sorted(map(tuple, after.collect())) == b


def test_backfill_is_resumable(spark, sf001):
    a = sorted(map(tuple, loads.backfill_links(spark, sf001).collect()))
    assert a == sorted(map(tuple, L.stored_links(spark, sf001).collect()))
    again = sorted(map(tuple, loads.backfill_links(spark, sf001).collect()))
    assert again == a


def test_backfill_loads_snapshots_without_a_real_hour(spark, sf001, tmp_path):
    root = str(tmp_path)
    for table in ("class_rules", "page_routes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    facts = spark.read.parquet(f"{sf001}/page_facts.parquet")
    times = [r.insert_time for r in L.stored_links(spark, sf001).select("insert_time").distinct().orderBy("insert_time").limit(3).collect()]
    # Made up for the test: one hour on 30 February, and one missing.
    hour = F.when(F.col("insert_time") == times[0], "202602301200").when(F.col("insert_time") != times[1], F.col("insert_time"))
    facts.filter(F.col("insert_time").isin(times)).withColumn("insert_time", hour).write.parquet(f"{root}/page_facts.parquet")
    got = loads.backfill_links(spark, root).collect()
    assert {r.insert_time for r in got} == {"202602301200", None, times[2]}
    assert sorted(map(repr, got)) == sorted(map(repr, L.stored_links(spark, root).collect()))


def _facts_of_two_months(spark, sf001, root):
    # Made up for the test: the same pages stored in two more months.
    for table in ("class_rules", "page_routes", "load_ledger"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    facts = spark.read.parquet(f"{sf001}/page_facts.parquet")
    first = facts.agg(F.min("insert_time")).first()[0]
    facts = facts.filter(F.col("insert_time") == first)
    months = [facts.withColumn("insert_time", F.lit(hour)) for hour in ("202601010000", "202603010000", "202606010000")]
    months[0].union(months[1]).union(months[2]).write.parquet(f"{root}/page_facts.parquet")


def _count_calls(monkeypatch):
    calls, classified = [], L.stored_classified
    monkeypatch.setattr(L, "stored_classified", lambda *a, **k: calls.append(a) or classified(*a, **k))
    return calls


def test_backfill_reads_the_facts_once_for_all_slices(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path)
    _facts_of_two_months(spark, sf001, root)
    expected = sorted(map(repr, L.stored_links(spark, root).collect()))
    calls = _count_calls(monkeypatch)
    assert sorted(map(repr, loads.backfill_links(spark, root).collect())) == expected
    assert len(calls) == 1
    loads.backfill_links(spark, root)
    assert len(calls) == 1


def test_reload_without_new_snapshots_reads_only_the_chosen(spark, sf001, tmp_path, monkeypatch):
    root = str(tmp_path)
    _facts_of_two_months(spark, sf001, root)
    chosen = spark.createDataFrame([], "url string, insert_time string")
    calls = _count_calls(monkeypatch)
    before = sorted(map(repr, loads.replace_snapshot_links(spark, root, chosen).collect()))
    assert len(calls) == 1
    assert sorted(map(repr, loads.replace_snapshot_links(spark, root, chosen).collect())) == before
    assert len(calls) == 1


def test_more_facts_get_more_partitions(spark, sf001, monkeypatch):
    monkeypatch.setattr(L, "FACTS_PER_TASK", 100)
    n_facts = spark.read.parquet(f"{sf001}/page_facts.parquet").count()
    assert L.stored_classified(spark, sf001).rdd.getNumPartitions() == -(-n_facts // 100)


def test_export_writes_few_files_a_folder(spark, sf001):
    exported = loads.export_links_csv(spark, sf001).collect()
    for row in exported:
        assert len(list(Path(row.folder.removeprefix("file:")).glob("*.csv"))) == 1


def test_audit_documents_round_trip(spark, sf001):
    docs = loads.audit_json(spark, sf001)
    row = docs.where(F.col("pivot_table") == "menu").first()
    d = json.loads(row.detail)
    assert d["columns"][0] == "insert_time" and len(d["index"]) == len(d["data"])
    assert all(r[0] == row.insert_time for r in d["data"])
    n_menu = L.stored_links(spark, sf001).where("branch = 'menu'").select("url", "insert_time").distinct().count()
    assert docs.where(F.col("pivot_table") == "menu").count() == n_menu


def test_export_csv_counts(spark, sf001):
    e = {(r.insert_time, r.branch): r.n_rows for r in loads.export_links_csv(spark, sf001).collect()}
    links = L.stored_links(spark, sf001)
    exp = {(r.insert_time, r.branch): r.n for r in links.groupBy("insert_time", "branch").agg(F.count("*").alias("n")).collect()}
    assert e == exp
