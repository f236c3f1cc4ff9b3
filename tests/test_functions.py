"""Column expressions and order helpers against plain Python statements of the rules."""

import re
from functools import cmp_to_key

from hypothesis import given, settings
from hypothesis import strategies as st

from snaplinks.functions import paths as P
from snaplinks.operators.ordering import run_counter

CONTENT = ("a", "form", "h2", "h3", "h4", "img", "li", "p", "span", "ul")


def natural_cmp(a, b):
    ra, rb = re.findall(r"\d+|\D+", a), re.findall(r"\d+|\D+", b)
    for x, y in zip(ra, rb):
        if x.isdigit() and y.isdigit():
            if int(x) != int(y):
                return -1 if int(x) < int(y) else 1
        elif x != y:
            return -1 if x < y else 1
    return (len(ra) > len(rb)) - (len(ra) < len(rb))


def groups(xpath):
    steps = xpath.split("/")
    first = next((i for i in range(1, len(steps)) if steps[i].startswith(CONTENT)), None)
    if first is None:
        return xpath, "", ""
    lv1 = "/".join(steps[:first])
    last = None
    for i in range(1, len(steps) - 1):
        if steps[i].split("[")[0] in ("li", "ul") and steps[i + 1].startswith(CONTENT):
            last = i
    if last is None:
        return lv1, "", xpath[len(lv1) + 1:]
    lv2 = "/".join(steps[: last + 1])
    return lv1, lv2, xpath[len(lv2):]


step = st.builds(
    lambda n, i: n + (f"[{i}]" if i > 1 else ""),
    st.sampled_from(["div", "ul", "li", "a", "img", "span", "p", "h3", "article", "nav", "h1", "form", "section"]),
    st.integers(1, 12),
)
paths = st.lists(step, min_size=1, max_size=7).map("/".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(paths, min_size=1, max_size=25, unique=True))
def test_natural_order(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "xpath string")
    got = [r.xpath for r in df.orderBy(P.natural_key("xpath"), "xpath").collect()]
    want = sorted(xs, key=cmp_to_key(lambda a, b: natural_cmp(a, b) or (a > b) - (a < b)))
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.lists(paths, min_size=1, max_size=25))
def test_path_groups(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "xpath string")
    got = [(r.xpath, (r.g.group_lv1, r.g.group_lv2, r.g.sub_xpath)) for r in df.select("xpath", P.path_groups("xpath").alias("g")).collect()]
    for x, g in got:
        assert g == groups(x), x


def run_counter_loop(rows):
    out, prev = [], None
    for r in rows:
        if prev is None or (r[0], r[1]) != (prev[0], prev[1]):
            n = 1
        elif r[2] != prev[2]:
            n += 1
        out.append(n)
        prev = r
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("AB"), st.sampled_from(["g", "h"]), st.sampled_from(["p", "q", "r"])), min_size=1, max_size=30))
def test_run_counter(spark, rows):
    data = [("u", "t", i, c, g, x) for i, (c, g, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "url string, insert_time string, ord int, c string, g string, xpath string")
    got = [r.n for r in run_counter(df, ["url", "insert_time"], ["c", "g"], ["ord"], "n").orderBy("ord").collect()]
    assert got == run_counter_loop(rows)


def test_run_counter_is_not_a_rank(spark):
    rows = [("A", "g", "p"), ("A", "g", "p"), ("A", "g", "q"), ("B", "g", "r"), ("A", "g", "s"), ("A", "g", "t")]
    data = [("u", "t", i, c, g, x) for i, (c, g, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "url string, insert_time string, ord int, c string, g string, xpath string")
    got = [r.n for r in run_counter(df, ["url", "insert_time"], ["c", "g"], ["ord"], "n").orderBy("ord").collect()]
    assert got == [1, 1, 2, 1, 1, 2]
