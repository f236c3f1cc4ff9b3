"""Readers and writers."""

import os
import tempfile

from snaplinks.operators.facts import merge_facts
from snaplinks.sources import tables as T
from snaplinks.sources.sinks import write_facts
from snaplinks.sources.store import read_partitioned


def test_rules_csv_keeps_line_order_and_error_word(spark):
    d = tempfile.mkdtemp()
    p = os.path.join(d, "rules.csv")
    with open(p, "w", encoding="utf-8") as f:
        f.write(",nav/ul/li/,menu_1\ndiv,,Ignore\ndiv[2]/div,,Error\ndiv[3],,banner\n")
    rows = [tuple(r) for r in T.read_rules_csv(spark, p).orderBy("rule_id").collect()]
    assert rows == [
        (1, "", "nav/ul/li/", "menu_1"), (2, "div", "", "Ignore"), (3, "div[2]/div", "", None), (4, "div[3]", "", "banner"),
    ]


def test_attribute_config_from_mapping(spark):
    df = T.attribute_config(spark, {"img": ["alt", "src", "title"], "a": ["innerHTML", "href", "text"]})
    assert sorted(map(tuple, df.collect())) == sorted(
        [("img", 1, "alt"), ("img", 2, "src"), ("img", 3, "title"), ("a", 1, "innerHTML"), ("a", 2, "href"), ("a", 3, "text")]
    )


def test_html_files_and_snapshot_scan(spark, sf001):
    d = tempfile.mkdtemp()
    with open(os.path.join(d, "home.html"), "w", encoding="utf-8") as f:
        f.write("<html><body><p>x</p></body></html>")
    pages = T.read_html_files(spark, os.path.join(d, "*.html"), "2026-01-01T09:30:00Z").collect()
    assert len(pages) == 1 and pages[0].insert_time == "202601010900" and "<p>x</p>" in pages[0].html
    t = T.page_facts(spark, sf001).first().insert_time
    assert {r.insert_time for r in T.snapshot_facts(spark, sf001, t).select("insert_time").distinct().collect()} == {t}


def test_fact_writer_round_trip(spark, sf001):
    raw = T.page_facts(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(), "facts")
    write_facts(raw, out)
    write_facts(raw, out)
    back = merge_facts(read_partitioned(spark, out).select(*raw.columns))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, merge_facts(raw).collect()))


def test_command_line_lists_the_jobs():
    from snaplinks.__main__ import jobs

    names = jobs()
    for n in ("page_links", "menu_links", "merge_late_facts", "link_changes", "stream_fact_ingest", "backfill_links"):
        assert n in names
    assert "captured_facts" not in names


def test_views_answer_sql(spark, sf001):
    from snaplinks.plans import links as L
    from snaplinks.plans.views import register_views

    names = register_views(spark, sf001, {"menu_links": L.menu_links})
    assert "page_facts" in names and "menu_links" in names
    n = spark.sql("SELECT count(*) AS n FROM menu_links WHERE pivot_class = '全站分類'").first().n
    assert n == L.menu_links(spark, sf001).count()
