"""Section names, the effect of changed rules, and extraction against stored facts; all rows made up here."""

import re
from collections import Counter

from pyspark.sql import functions as F

from snaplinks.operators import routes
from snaplinks.operators.classify import classify
from snaplinks.operators.history import promotion_periods
from snaplinks.operators.impact import extraction_agreement
from snaplinks.operators.section import section_names
from snaplinks.plans import facts, links, loads
from snaplinks.sources import tables as T
from tests.compare import rows_of

U, H = "https://a.example/", "202601010000"


def test_sections_take_the_names_shown(spark):
    rows = [  # xpath, datatype, group_lv2, sub_xpath, value, class_name
        ("a/h3", "text", "", "h3", "Sale", "banner"), ("a/ul/li[2]/a", "href", "a/ul/li[2]", "/a", "/two?x=1", "banner"),
        ("a/ul/li[10]/a", "href", "a/ul/li[10]", "/a", "/ten", "banner"), ("a/ul/li[10]/a", "text", "a/ul/li[10]", "/a", "/ten", "banner"),
        ("a/ul/li[10]/a/img", "alt", "a/ul/li[10]", "/a/img", "Ten", "banner"), ("a/ul/li[10]/a/img", "href", "a/ul/li[10]", "/a/img", "/img", "banner"),
        ("b/h4", "text", "", "h4", "Tabs", "t連結"), ("b/p", "text", "", "p", "one", "t連結"), ("b/p[2]", "text", "", "p[2]", "two", "t連結"),
        ("c/p", "text", "", "p", "panel", "t連結_2"), ("d/p", "text", "", "p", "plain", "u連結_3"), ("e/p", "text", "", "p", "gone", "Ignore"),
        ("f/h3", "text", "", "h3", "", "empty"), ("f/p", "text", "", "p", "kept", "empty"),
        ("g/h3", "text", "", "h3", "G1", "twice"), ("g/h4", "text", "", "h4", "G2", "twice"), ("g/p", "text", "", "p", "v", "twice"),
    ]
    df = spark.createDataFrame([(U, H, *r, "main") for r in rows], "url string, insert_time string, xpath string, datatype string, group_lv2 string, sub_xpath string, value string, class_name string, branch string")
    got = [tuple(r)[2:] for r in section_names(df.withColumn("group_lv1", F.lit("x"))).orderBy("pos").collect()]
    assert [(r[0], r[2], r[4], r[5], r[6]) for r in got] == [
        (1, "Sale", "a/ul/li[2]/a", "href", "/two"), (2, "Sale", "a/ul/li[10]/a", "href", "/ten"),
        (3, "Sale", "a/ul/li[10]/a", "text", "Ten"), (4, "Sale", "a/ul/li[10]/a", "href", "/img"),
        (5, "Tabs_2", "b/p", "text", "one"), (6, "Tabs_3", "b/p[2]", "text", "two"), (7, "Tabs_2", "c/p", "text", "panel"),
        (8, "u連結_3", "d/p", "text", "plain"), (9, "empty", "f/p", "text", "kept"), (10, "G1", "g/p", "text", "v"), (11, "G2", "g/p", "text", "v"),
    ]


def test_rule_changes_touch_the_facts_they_reclassify(spark, odd):
    rules = T.class_rules(spark, odd)
    assert facts.rule_change_impact(spark, odd, rules).count() == 0
    assert facts.rule_change_impact(spark, odd, rules.withColumn("rule_id", F.col("rule_id") * 3 + 7)).count() == 0
    proposed = rules.where("rule_id % 2 = 0")
    old = facts.classified_facts(spark, odd)
    new = classify(facts.current_facts(spark, odd), proposed)

    def classes(df):
        return {(r.url, r.insert_time, r.xpath, r.datatype): (r.group_lv1, r.branch, (r.sub_class if r.branch == "menu" else r.class_name) or "") for r in df.collect()}

    before, after, want = classes(old), classes(new), {}
    for key, (block, *was) in before.items():
        if was != list(after[key][1:]):
            want.setdefault((block, *was, *after[key][1:]), []).append(key)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in facts.rule_change_impact(spark, odd, proposed).collect()}
    assert want and got == {k: (len(v), len({x[:2] for x in v}), len({x[0] for x in v})) for k, v in want.items()}


def test_agreement_counts_every_fact_once(spark):
    schema = "url string, insert_time string, xpath string, datatype string, value string"
    new = [(U, H, "a", "text", "x"), (U, H, "b", "text", None), (U, H, "c", "text", ""), (U, H, "d", "text", "x"), ("new", H, "a", "text", "x")]
    old = [(U, H, "a", "text", "x"), (U, H, "b", "text", None), (U, H, "c", "text", None), (U, H, "e", "text", "x"), ("bare", H, "a", "text", "x"), ("none", H, "a", "text", "x")]
    snaps = spark.createDataFrame([(U, H), ("new", H), ("bare", H)], "url string, insert_time string")
    got = extraction_agreement(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema), snaps)
    assert {tuple(r) for r in got.collect()} == {(U, H, 2, 1, 1, 1, 0.4), ("bare", H, 0, 0, 0, 1, 0.0)}


def test_side_tables_hold_what_the_link_table_lacks(spark, odd):
    tables = links.page_link_tables(spark, odd)
    for _ in range(2):
        got = Counter(rows_of(loads.page_side_tables(spark, odd)))
    want = Counter()
    for target in ("unmatched", "ignored", "errors"):
        for r in tables[target].collect():
            r = r.asDict()
            want[r["url"], r["insert_time"], target, r.get("group_lv1"), r.get("group_lv2"), r["xpath"], r.get("value")] += 1
    assert got == want


def test_many_routes_give_the_same_types(spark, monkeypatch):
    patterns = [r"^https://a\.example/item/%d(/|$)" % i for i in range(6000)]
    patterns += [r"^https://a\.example/$", r"/(x|y)-page", r"colou?rs/[(a]b{0,2}end", r"(?i)UPPER", r"\.html$", r"\\d", r"item/5"]
    table = spark.createDataFrame([(i, f"t{i}", p) for i, p in enumerate(patterns)], "route_id int, page_type string, pattern string")
    urls = ["https://a.example/item/17", "https://a.example/item/5999/z", "https://a.example/item/17x", "https://a.example/", "b/x-page", "colors/(bbend", "upper", "x.html", "xhtml", r"a\d", "item/5", "", "short", None]
    df = spark.createDataFrame([(u,) for u in urls + urls[:3]], "url string")
    many = {r.url: r.page_type for r in routes.route_pages(df, table).collect()}
    few = table.where("route_id not between 18 and 5998")
    monkeypatch.setattr(routes, "CONFIG_INLINE_LIMIT", 10_000)
    assert many == {r.url: r.page_type for r in routes.route_pages(df, few).collect()}
    assert many["https://a.example/item/5999/z"] == "t5999" and many["colors/(bbend"] == "t6002" and len(many) == len(urls)


def test_values_with_line_feeds(spark, odd):
    from snaplinks.operators.checks import validate_attribute_config
    from snaplinks.operators.facts import quarantine_checks

    row = T.page_facts(spark, odd).where("value is not null").limit(1).withColumns({"xpath": F.lit("div\n"), "insert_time": F.lit(H)})
    assert "bad_xpath" in quarantine_checks(row, T.tag_attributes(spark, odd)).first().reasons
    tags = spark.createDataFrame([("a\n", 1, "text")], "tag string, attr_pos int, datatype string")
    assert [r.reason for r in validate_attribute_config(tags).collect()] == ["bad_tag"]


def test_promotions_end_when_a_snapshot_lacks_them(spark):
    shown = [(1, "s", "x", 3), (1, "s", "y", 5), (2, "s", "x", 1), (4, "s", "x", 9), (4, "s", "y", 2), (4, "t", "x", 1)]
    named = spark.createDataFrame([(U, f"2026010{d}0000", p, s, "href", v) for d, s, v, p in shown], "url string, insert_time string, pos long, section string, datatype string, value string")
    named = named.unionByName(named.limit(1).withColumns({"datatype": F.lit("text"), "pos": F.lit(0)}))
    keys = spark.createDataFrame([(U, f"2026010{d}0000") for d in (1, 2, 3, 4, 4)], "url string, insert_time string")
    got = {(r.section, r.target, r.shown_from[7], r.shown_to[7], r.n_snapshots, r.best_place) for r in promotion_periods(named, keys).collect()}
    assert got == {("s", "x", "1", "2", 2, 1), ("s", "y", "1", "1", 1, 2), ("s", "x", "4", "4", 1, 2), ("s", "y", "4", "4", 1, 1), ("t", "x", "4", "4", 1, 1)}


def test_catalogue_equals_a_plain_count(spark, odd):
    rows = [r.asDict() for r in facts.classified_facts(spark, odd).collect()]
    held, seen, names = {}, {}, {}
    for r in rows:
        path = re.sub(r"/img(\[\d+\])?$", "", r["xpath"]) if r["datatype"] == "alt" else r["xpath"]
        if r["datatype"] == "text" or path != r["xpath"]:
            held.setdefault((r["url"], r["insert_time"], path), set()).add(r["value"].strip())
    for r in rows:
        target = re.split("[?#]", r["value"])[0]
        if r["datatype"] == "href" and target:
            key = r["url"], r["insert_time"]
            seen.setdefault(target, set()).add(key)
            for caption in held.get((*key, r["xpath"]), set()) - {""}:
                names.setdefault(target, {}).setdefault(caption, set()).add(key)
    want = {}
    for target, keys in seen.items():
        name = min(names.get(target, {None: []}).items(), key=lambda x: (-len(x[1]), x[0]))[0]
        want[target] = (name, min(k[1] for k in keys), max(k[1] for k in keys), len(keys), len({k[0] for k in keys}))
    got = loads.link_catalogue(spark, odd).collect()
    assert {r.target: (r.name, *tuple(r)[3:]) for r in got} == want and len(got) == len(want)


def test_exported_values_with_line_feeds_count_once(spark, monkeypatch):
    row = (U, H, "home_page", "menu", "c", "", 1, "https://a.example/x||", 'one\n"two", \\\r\nthree||')
    made = spark.createDataFrame([row, row], "url string, insert_time string, page_type string, branch string, pivot_class string, group_lv2 string, key_gp2 long, href string, text string")
    monkeypatch.setattr(links, "stored_links", lambda spark, root: made)
    assert [r.n_rows for r in loads.export_links_csv(spark, "unused").collect()] == [2]
