"""Sketch, sample, similarity and graph jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaplinks.plans import analytics as jobs
from snaplinks.plans.analytics_sql import SQL_BY_JOB
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, root)
    cols, rows = duck(root, SQL_BY_JOB[name])
    assert_same(df, cols, rows, f"{name}@{scale}")


def test_approx_distinct_within_bounds(spark, sf001):
    from snaplinks.plans.facts_sql import CLASSIFIED_CTE

    got = {(r.host, r.day): r.approx_hrefs for r in jobs.approx_distinct_hrefs(spark, sf001).collect()}
    _, rows = duck(sf001, "WITH " + CLASSIFIED_CTE + """
        SELECT regexp_extract(url, '://([^/]*)', 1), substr(insert_time, 1, 8), count(DISTINCT value)
        FROM classified WHERE datatype = 'href' GROUP BY 1, 2""")
    exact = {(h, d): n for h, d, n in rows}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.1 * n


def test_review_sample_is_reproducible_and_covers_hosts(spark, sf001):
    a = jobs.review_sample(spark, sf001, 0.3, 11)
    b = jobs.review_sample(spark, sf001, 0.3, 11)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    assert len({r[0:2] for r in ra}) == len(ra)
    from snaplinks.sources import tables as T
    from snaplinks.functions.urls import host_of

    hosts = {r.h for r in T.page_facts(spark, sf001).select(host_of("url").alias("h")).distinct().collect()}
    assert {r[2] for r in ra} == hosts
    counts = {(r.url, r.insert_time): r.n for r in T.page_facts(spark, sf001).groupBy("url", "insert_time").agg(F.count("*").alias("n")).collect()}
    for r in ra:
        assert counts[(r[0], r[1])] == r[3]


def test_near_duplicates_found_exactly(spark, sf001):
    # Invented snapshots: copies of one stored snapshot with a growing number of
    # values changed, so their similarities spread around the threshold.
    from snaplinks.operators.facts import merge_facts
    from snaplinks.operators.sketches import near_duplicate_snapshots
    from snaplinks.sources import tables as T

    cur = merge_facts(T.page_facts(spark, sf001))
    url, t0 = cur.groupBy("url", "insert_time").count().orderBy(F.desc("count")).first()[:2]
    base = cur.where((F.col("url") == url) & (F.col("insert_time") == t0)).orderBy("xpath", "datatype").collect()
    rows = []
    for k in range(8):
        for i, r in enumerate(base):
            v = r.value if i % 8 >= k else f"changed-{k}-{i}"
            rows.append((url, f"2099010{k}0000", r.xpath, r.datatype, v))
    df = spark.createDataFrame(rows, "url string, insert_time string, xpath string, datatype string, value string")
    got = {(r.insert_time_a, r.insert_time_b): r.similarity for r in near_duplicate_snapshots(df, 0.5).collect()}
    sets = {}
    for u, t, x, d, v in rows:
        sets.setdefault(t, set()).add((x, d, v))
    want = {}
    ts = sorted(sets)
    for i, a in enumerate(ts):
        for b in ts[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.5:
                want[(a, b)] = j
    assert got.keys() == want.keys()
    for k, j in want.items():
        assert abs(got[k] - j) < 1e-9
