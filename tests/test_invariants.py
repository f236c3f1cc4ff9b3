"""Invariants of the link jobs and checks of the flagship's physical plan."""

import contextlib
import io

from pyspark.sql import functions as F

from snaplinks.config import MAIN_DATATYPES
from snaplinks.operators.section import kept_main_rows
from snaplinks.plans import links as L
from snaplinks.plans.store import classified_facts
from snaplinks.sources import tables as T
from tests.compare import rows_of


def test_result_ignores_partition_count(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(rows_of(L.page_links(spark, sf001)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(rows_of(L.page_links(spark, sf001)))
    assert a == b


def test_main_rows_split_into_logs_and_kept(spark, sf001):
    c = classified_facts(spark, sf001)
    main = c.where((F.col("branch") == "main") & F.col("datatype").isin(*MAIN_DATATYPES)).count()
    from snaplinks.operators.reports import ignored_rows, unmatched_rows

    assert main == unmatched_rows(c).count() + ignored_rows(c).count() + kept_main_rows(c).count()


def test_flagship_plan_has_no_cartesian_or_python(spark, sf001):
    tabs = L.page_link_tables(spark, sf001)
    for name in ("links", "unmatched", "ignored", "errors"):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            tabs[name].explain()
        plan = buf.getvalue()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
        # Every window of the branches is partitioned by the snapshot.
        for spec in plan.split("windowspecdefinition(")[1:]:
            assert spec.startswith("url#"), spec[:80]


def test_extract_store_link_equals_flagship(spark, sf001):
    import os
    import tempfile

    tmp = tempfile.mkdtemp(prefix="facts-root-")
    L.extract_facts(spark, sf001).write.parquet(os.path.join(tmp, "page_facts.parquet"))
    for name in ("class_rules", "tag_attributes", "page_routes"):
        T.read_table(spark, sf001, name).write.parquet(os.path.join(tmp, f"{name}.parquet"))
    via_store = sorted(rows_of(L.stored_links(spark, tmp)))
    assert via_store == sorted(rows_of(L.page_links(spark, sf001)))
