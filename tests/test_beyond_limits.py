"""Cases that once lay beyond a fixed limit, all made up here."""

from pyspark.sql import functions as F
from snaplinks.functions.paths import natural_key
from snaplinks.session import job_folder
from snaplinks.sources.store import SnapshotStore


def test_long_digit_runs_sort_by_value(spark):
    paths = ["a[2]", "a[9]", "a[99999999999999999999]", "a[123456789012345678901]", "a[1234567890123456789012345]", "b"]
    df = spark.createDataFrame([(p,) for p in reversed(paths)], "p string")
    assert [r.p for r in df.orderBy(natural_key("p")).collect()] == paths


def test_a_stopped_load_is_never_seen(spark):
    store = SnapshotStore(spark, job_folder(spark, "test", "stopped-load"))
    snaps = spark.createDataFrame([("u", "202601010000")], "url string, insert_time string")
    first, second = (snaps.withColumn("href", F.lit(h)) for h in ("a", "b"))
    # Rows of an attempt that stopped before its commit.
    first.withColumn("load_id", F.lit("stopped")).write.partitionBy("insert_time").parquet(store._rows_path("links"))
    store.load({"links": first}, snaps)
    assert [r.href for r in store.current("links").collect()] == ["a"]
    store.load({"links": second}, snaps)
    assert [r.href for r in store.current("links").collect()] == ["b"]
    assert [r.n_rows for r in store.counts().collect()] == [1]
