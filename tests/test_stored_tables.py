"""Jobs that keep a table: one stored copy after reruns, late facts replace, nothing is lost."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from snaplinks.plans import facts, links, loads
from snaplinks.sources import tables as T
from snaplinks.sources.store import source_versions
from tests.compare import rows_of

COMPUTED = {
    "merge_late_facts": (facts.merge_late_facts, "current_facts", "facts"),
    "menu_links": (links.menu_links, "menu_table", "menu"),
    "unmatched_rows": (facts.unmatched_rows, "unmatched_log", "unmatched"),
    "ignored_rows": (facts.ignored_rows, "ignored_log", "ignored"),
    "dedupe_snapshots": (links.dedupe_snapshots, "documents", "documents"),
    "extraction_errors": (links.extraction_errors, "extraction_errors", "errors"),
    "quarantine_facts": (facts.quarantine_facts, "checked_facts", "quarantine"),
}


@pytest.fixture(scope="module")
def tables(spark, odd):
    """A folder of its own with the small tables, so that a test may add rows."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("page_facts", "page_snapshots", "class_rules", "tag_attributes"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def stored_rows(spark, root, job, target):
    """All rows in the files, of whatever load."""
    return spark.read.parquet(loads._store(spark, job, root)._rows_path(target))


@pytest.mark.parametrize("name", COMPUTED)
def test_rerun_keeps_one_copy(spark, tables, name):
    compute, job, target = COMPUTED[name]
    expected = sorted(rows_of(compute(spark, tables)), key=repr)
    for _ in range(2):
        kept = getattr(loads, name)(spark, tables)
        assert kept.columns == compute(spark, tables).columns
        assert sorted(rows_of(kept), key=repr) == expected
        assert stored_rows(spark, tables, job, target).count() == len(expected)


def test_audit_rerun_keeps_one_copy(spark, tables):
    first = sorted(rows_of(loads.audit_json(spark, tables)))
    assert first and sorted(rows_of(loads.audit_json(spark, tables))) == first
    assert stored_rows(spark, tables, "audit_table", "audit").count() == len(first)


def test_late_fact_replaces_only_its_snapshot(spark, tables):
    before = loads.merge_late_facts(spark, tables)
    size = before.count()
    chosen = before.filter("value is not null").orderBy("url", "insert_time", "xpath", "datatype").first()
    # Made up for the test: a correction written a day later.
    late = before.filter(F.struct("url", "insert_time", "xpath", "datatype") == F.struct(*map(F.lit, chosen[:4])))
    late = late.withColumn("value", F.lit("corrected")).withColumn("written_at", F.expr("written_at + interval 1 day"))
    late.select(*T.page_facts(spark, tables).columns).write.mode("append").parquet(T.table_path(tables, "page_facts"))
    spark.catalog.clearCache()
    after = loads.merge_late_facts(spark, tables)
    assert after.count() == size
    assert sorted(rows_of(after), key=repr) == sorted(rows_of(facts.merge_late_facts(spark, tables)), key=repr)
    assert after.filter("value = 'corrected'").count() == 1
    rows = stored_rows(spark, tables, "current_facts", "facts")
    again = rows.groupBy("url", "insert_time").agg(F.count_distinct("load_id").alias("n")).filter("n > 1").count()
    assert again == 1


def test_pages_spread_over_all_partitions(spark, sf001):
    assert links.captured_pages(spark, sf001).rdd.getNumPartitions() == links.extraction_partitions(spark)


def test_unchanged_files_are_not_read_again(spark, tables, monkeypatch):
    first = sorted(rows_of(loads.merge_late_facts(spark, tables)), key=repr)
    read = []
    monkeypatch.setattr(loads, "source_versions", lambda *rows: read.append(1) or source_versions(*rows))
    assert sorted(rows_of(loads.merge_late_facts(spark, tables)), key=repr) == first and not read
    # The same rows in one more file: they are looked at, but change nothing.
    T.page_facts(spark, tables).limit(3).write.mode("append").parquet(T.table_path(tables, "page_facts"))
    spark.catalog.clearCache()
    assert sorted(rows_of(loads.merge_late_facts(spark, tables)), key=repr) == first and read == [1]
    assert sorted(rows_of(loads.merge_late_facts(spark, tables)), key=repr) == first and read == [1]
