"""Quarantine and config checks on invented tables that trigger every reason."""

import os
import tempfile
from datetime import datetime

from snaplinks.plans import facts as jobs
from snaplinks.plans.facts_sql import QUARANTINE_FACTS_SQL, VALIDATE_ATTRIBUTE_CONFIG_SQL, VALIDATE_RULES_SQL
from tests.compare import assert_same, duck

FACT_SCHEMA = (
    "url string, insert_time string, xpath string, datatype string, group_lv1 string, group_lv2 string, "
    "sub_xpath string, value string, written_at timestamp"
)


def write_root(spark, tables):
    root = tempfile.mkdtemp(prefix="checks-root-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_quarantine_reasons(spark):
    # Invented fact rows: each breaks one rule (or none).
    w = datetime(2026, 1, 1, 10, 0, 0)
    u = "https://www.shop.example/"
    facts = [
        (u, "202601011000", "div/ul/li[2]/a", "href", "div", "div/ul/li[2]", "/a", "x", w),
        (u, "202602300000", "div/ul/li[2]/a", "href", "div", "div/ul/li[2]", "/a", "x", w),
        (u, "2026010110", "div", "text", "div", "", "", "x", w),
        (u, "202601011030", "div", "text", "div", "", "", "x", w),
        (u, "202601012400", "div", "text", "div", "", "", "x", w),
        (u, "202601011000", "div[1]/p", "text", "div[1]", "", "p", "x", w),
        (u, "202601011000", "div[02]/p", "text", "div[02]", "", "p", "x", w),
        (u, "202601011000", "Div/p", "text", "Div", "", "p", "x", w),
        (u, "202601011000", "div/", "text", "div/", "", "", "x", w),
        (u, "202601011000", "promo-card/h3", "text", "promo-card/h3", "", "", "x", w),
        (u, "202601011000", "div/p", "Text", "div", "", "p", "x", w),
        (u, "202601011000", "div/ul/li/a", "href", "div/ul/li/a", "", "", None, w),
        (u, "202601011000", "div/ul/li/a", "href", "div/ul/li/a", "", "", None, w),
    ]
    attrs = [("a", 1, "href"), ("p", 1, "text"), ("h3", 1, "text"), ("div", 1, "text")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "tag_attributes": (attrs, "tag string, attr_pos int, datatype string"),
    })
    got = jobs.quarantine_facts(spark, root)
    reasons = {r.reason for r in got.collect()}
    assert reasons == {"bad_insert_time", "bad_xpath", "unknown_datatype", "stale_groups"}
    cols, rows = duck(root, QUARANTINE_FACTS_SQL)
    assert_same(got, cols, rows, "quarantine")


def test_rule_and_attribute_checks(spark):
    rules = [
        (1, "", "nav/ul/li/", "m1"), (2, "", "", "empty"), (3, "div", "", "a"), (4, "div", "", "b"),
        (5, " div[2]", "", "c"), (6, "div[3]", "div[3]/ul/", "d"), (7, "div[4]/strong", "", "e"),
        (8, "div[5]", "", None), (9, "div[6]", "", ""), (10, "", "nav/em/", "f"),
    ]
    attrs = [
        ("a", 1, "href"), ("a", 2, "href"), ("img", 1, "alt"), ("img", 3, "src"),
        ("p", 1, "text"), ("p", 1, "Text"), ("Span", 1, "text"), ("ui", 1, "value"),
    ]
    root = write_root(spark, {
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
        "tag_attributes": (attrs, "tag string, attr_pos int, datatype string"),
    })
    r = jobs.validate_rules(spark, root)
    assert {x.reason for x in r.collect()} == {
        "empty_rule", "duplicate_exact", "blank_edge", "both_set", "skipped_tag", "no_class",
    }
    assert_same(r, *duck(root, VALIDATE_RULES_SQL), "rules")
    a = jobs.validate_attribute_config(spark, root)
    assert {x.reason for x in a.collect()} == {
        "duplicate_datatype", "duplicate_position", "position_gap", "unknown_datatype", "bad_tag",
    }
    assert_same(a, *duck(root, VALIDATE_ATTRIBUTE_CONFIG_SQL), "attributes")


def test_link_and_timing_reports_on_edge_rows(spark):
    from snaplinks.plans.facts_sql import SQL_BY_JOB

    # Invented facts of one page at three hours, with awkward links and write times.
    u = "https://www.shop.example/"
    hrefs = [
        "https://WWW.Shop.example/a?utm=1&utm=2&&=x&ref#frag",
        "https://cdn.other.example:8080/x#y?z",
        "javascript:void(0)",
        "/relative?x=1",
        "https://www.shop.example/web/sys_cat/X?loc=1",
        "https://event.shop.example/crosscat/show/A1",
    ]
    facts = []
    times = {"202601010000": datetime(2026, 1, 1, 2, 0, 0), "202601020000": datetime(2026, 1, 2, 2, 0, 0, 1),
             "202601020500": datetime(2026, 1, 2, 5, 30)}
    for k, (t, w) in enumerate(times.items()):
        for i, h in enumerate(hrefs[k:]):
            x = f"div/ul/li[{i + 2}]/a"
            facts.append((u, t, x, "href", "div", f"div/ul/li[{i + 2}]", "/a", h, w))
            facts.append((u, t, x, "text", "div", f"div/ul/li[{i + 2}]", "/a", f"t{i}", w))
    rules = [(1, "div", "", "box")]
    routes = [(1, "home_page", "^https://www\\.[a-z]+\\.example/?$", None),
              (2, "cross_act", "^https://event\\.[a-z]+\\.example/crosscat/", "t1"),
              (3, "classify", "^https://www\\.[a-z]+\\.example/web/", "t2")]
    snaps = [(1, u, "www.shop.example", "202601010000", w, w, 200, "<html></html>")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
        "page_routes": (routes, "route_id int, page_type string, pattern string, table_name string"),
        "page_snapshots": (snaps, "snap_id bigint, url string, site string, insert_time string, captured_at timestamp, arrived_at timestamp, http_status int, html string"),
    })
    for name in ("outbound_hosts", "link_query_params", "link_targets_by_type", "capture_gaps", "late_facts",
                 "crawl_frontier", "link_changes", "fact_changes", "link_lifetimes"):
        df = getattr(jobs, name)(spark, root)
        cols, rows = duck(root, SQL_BY_JOB[name])
        assert_same(df, cols, rows, name)
        assert df.count() > 0, name


def test_menu_links_on_edge_rows(spark):
    from snaplinks.plans import links as L
    from snaplinks.plans.links_sql import MENU_LINKS_SQL

    # Invented menus: two classes share the label "A"; a third has no caption at its
    # shallowest depth; item paths need numeric order; one item has only text.
    u, t, w = "https://www.shop.example/", "202601010000", datetime(2026, 1, 1, 0, 5)
    rows = [
        ("nav/ul/li/a", "innerHTML", "A"), ("nav/ul/li/a", "href", "https://www.shop.example/a"),
        ("nav/ul/li/a", "text", "A"), ("nav/ul/li/span", "text", "A"),
        ("nav/ul/li/ul/li[10]/a", "innerHTML", "Ten"), ("nav/ul/li/ul/li[10]/a", "href", "https://www.shop.example/10"),
        ("nav/ul/li/ul/li[2]/a", "innerHTML", "Two"), ("nav/ul/li/ul/li[2]/a", "href", "https://www.shop.example/2"),
        ("nav/ul/li/ul/li[3]/a", "text", "Three only"),
        ("nav/ul/li[2]/a", "innerHTML", "A"), ("nav/ul/li[2]/a", "href", "https://www.shop.example/a2"),
        ("nav/ul/li[3]/span", "text", "No caption"), ("nav/ul/li[3]/ul/li/a", "innerHTML", "Deep"),
        ("nav/ul/li[3]/ul/li/a", "href", "https://www.shop.example/deep"),
    ]
    facts = [(u, t, x, d, "nav", "", "", v, w) for x, d, v in rows]
    rules = [(1, "", "nav/ul/li/", "m1"), (2, "", "nav/ul/li[2]/", "m2"), (3, "", "nav/ul/li[3]/", "m3")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
    })
    got = L.menu_links(spark, root)
    assert_same(got, *duck(root, MENU_LINKS_SQL), "menu_links")
    items = sorted((r.group_lv2, r.key_gp2, r.href, r.text) for r in got.collect())
    # Natural path order across both "A" menus: li/a, li/ul/li[2], li/ul/li[3] (text
    # only, so both cells empty), li/ul/li[10], then the second menu's li[2]/a; the
    # span repeating "A" is dropped and the menu without caption is left out.
    assert items == [
        ("A", 1, "https://www.shop.example/a||", "A||"),
        ("A", 2, "https://www.shop.example/2||", "Two||"),
        ("A", 3, "", ""),
        ("A", 4, "https://www.shop.example/10||", "Ten||"),
        ("A", 5, "https://www.shop.example/a2||", "A||"),
    ]


def test_value_history_on_edge_rows(spark):
    from snaplinks.plans.facts_sql import FACT_VALUE_HISTORY_SQL

    # Invented history of one path: a value, a gap, the same value again, a null,
    # then a change that lasts to the url's last snapshot.
    u, x = "https://www.shop.example/", "div/p"
    w = datetime(2026, 1, 1)
    seq = [("202601010000", "a"), ("202601010100", "a"), ("202601010300", "a"), ("202601010400", None),
           ("202601010500", None), ("202601010600", "b")]
    facts = [(u, t, x, "text", "div", "", "p", v, w) for t, v in seq]
    facts.append((u, "202601010200", "div/h3", "text", "div", "", "h3", "gap", w))
    root = write_root(spark, {"page_facts": (facts, FACT_SCHEMA)})
    got = jobs.fact_value_history(spark, root)
    assert_same(got, *duck(root, FACT_VALUE_HISTORY_SQL), "fact_value_history")
    runs = sorted((r.valid_from, r.valid_to, r.value) for r in got.where("xpath = 'div/p'").collect())
    assert runs == [
        ("202601010000", "202601010200", "a"),
        ("202601010300", "202601010400", "a"),
        ("202601010400", "202601010600", None),
        ("202601010600", None, "b"),
    ]


def test_ledger_ties_and_key_mismatches(spark):
    from snaplinks.plans.facts_sql import LOAD_STATUS_SQL, PENDING_SNAPSHOTS_SQL

    # Invented ledger: equal load times with different statuses, a failed load after
    # an ok one, a partial load, and keys that differ only by a trailing slash.
    u, w = "https://www.shop.example/", datetime(2026, 1, 1, 1)
    facts = [(u, t, "div", "text", "div", "", "", "x", w) for t in ("202601010000", "202601010100", "202601010200", "202601010300")]
    facts.append((u.rstrip("/"), "202601010000", "div", "text", "div", "", "", "x", w))
    ledger = [
        (1, u, "202601010000", "links", "failed", w), (2, u, "202601010000", "links", "ok", w),
        (3, u, "202601010100", "links", "ok", w), (4, u, "202601010100", "links", "failed", datetime(2026, 1, 1, 2)),
        (5, u, "202601010200", "links", "partial", w), (6, u, "202601010300", "unmatched", "ok", w),
        (7, u, "209901010000", "links", "ok", w),
    ]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "load_ledger": (ledger, "entry_id bigint, url string, insert_time string, target string, status string, loaded_at timestamp"),
    })
    st = jobs.load_status(spark, root)
    assert_same(st, *duck(root, LOAD_STATUS_SQL), "load_status")
    by = {(r.insert_time, r.target): (r.status, r.attempts, r.needs_reload) for r in st.collect()}
    assert by[("202601010000", "links")] == ("ok", 2, False)
    assert by[("202601010100", "links")] == ("failed", 2, True)
    pend = jobs.pending_snapshots(spark, root)
    assert_same(pend, *duck(root, PENDING_SNAPSHOTS_SQL), "pending")
    assert {(r.url, r.insert_time) for r in pend.collect()} == {
        (u, "202601010200"), (u, "202601010300"), (u.rstrip("/"), "202601010000"),
    }


def test_image_alt_audit_on_edge_rows(spark):
    from snaplinks.plans.facts_sql import IMAGE_ALT_AUDIT_SQL

    # Invented images: alt of ideographic and no-break spaces only, null alt, no alt
    # row, a real alt padded with an ideographic space, and a later write fixing one.
    u, t = "https://www.shop.example/", "202601010000"
    w1, w2 = datetime(2026, 1, 1, 0, 1), datetime(2026, 1, 1, 0, 2)
    facts = [
        (u, t, "div/a/img", "alt", "div", "", "a/img", "　  ", w1),
        (u, t, "div/a[2]/img", "alt", "div", "", "a[2]/img", None, w1),
        (u, t, "div/a[3]/img", "src", "div", "", "a[3]/img", "https://x.example/i.png", w1),
        (u, t, "div/a[4]/img[2]", "alt", "div", "", "a[4]/img[2]", "　Sale", w1),
        (u, t, "div/a[5]/img", "alt", "div", "", "a[5]/img", "", w1),
        (u, t, "div/a[5]/img", "alt", "div", "", "a[5]/img", "Fixed", w2),
        (u, t, "div/a[6]/imgx", "alt", "div", "", "a[6]/imgx", "", w1),
    ]
    root = write_root(spark, {"page_facts": (facts, FACT_SCHEMA)})
    got = jobs.image_alt_audit(spark, root)
    assert_same(got, *duck(root, IMAGE_ALT_AUDIT_SQL), "image_alt_audit")
    r = got.first()
    assert (r.n_images, r.n_missing_alt) == (5, 3)


def test_quality_gate_with_marker_and_conflicting_repeats(spark):
    from snaplinks.plans.facts_sql import DUPLICATE_FACTS_SQL

    # Invented snapshots: one with the marker link, one without, one too small; and
    # repeated writes where a null and a value conflict.
    u, w = "https://www.shop.example/", datetime(2026, 1, 1, 1)
    f = []
    for t, link in (("202601010000", "https://www.shop.example/fans"), ("202601010100", "https://www.shop.example/x")):
        for i in range(3):
            f.append((u, t, f"div/ul/li[{i + 2}]/a", "href", "div", f"div/ul/li[{i + 2}]", "/a", link if i == 0 else f"/p{i}", w))
            f.append((u, t, f"div/ul/li[{i + 2}]/a", "text", "div", f"div/ul/li[{i + 2}]", "/a", f"t{i}", w))
    f.append((u, "202601010200", "div", "text", "div", "", "", "x", w))
    f.append((u, "202601010200", "div", "text", "div", "", "", None, w))
    f.append((u, "202601010200", "div", "text", "div", "", "", "x", w))
    root = write_root(spark, {"page_facts": (f, FACT_SCHEMA)})
    q = {r.insert_time: (r.n_facts, r.has_marker, r.status) for r in jobs.snapshot_quality(spark, root, 2, "/fans").collect()}
    assert q == {
        "202601010000": (6, True, "ok"),
        "202601010100": (6, False, "no_marker"),
        "202601010200": (1, False, "too_few"),
    }
    d = jobs.duplicate_facts(spark, root)
    assert_same(d, *duck(root, DUPLICATE_FACTS_SQL), "duplicate_facts")
    assert [(r.n_rows, r.n_keys, r.n_extra, r.n_conflicts) for r in d.collect()] == [(3, 1, 2, 1)]


def test_click_depth_with_cycles_and_self_links(spark):
    from snaplinks.plans import analytics
    from snaplinks.plans.analytics_sql import SITE_CLICK_DEPTH_SQL

    # Invented link graph: home -> a -> b -> a (cycle), b -> b (self-link), a link with
    # a query string, and a page nobody links to.
    home, a, b, c = ("https://www.shop.example/", "https://www.shop.example/web/a",
                     "https://www.shop.example/web/b", "https://www.shop.example/web/c")
    w, t = datetime(2026, 1, 1, 1), "202601010000"
    edges = [(home, a + "?loc=1"), (a, b), (b, a), (b, b + "#top")]
    facts = [(src, t, f"div/ul/li[{i + 2}]/a", "href", "div", f"div/ul/li[{i + 2}]", "/a", dst, w) for i, (src, dst) in enumerate(edges)]
    facts.append((c, t, "div", "text", "div", "", "", "x", w))
    rules = [(1, "div", "", "box")]
    routes = [(1, "home_page", "^https://www\\.[a-z]+\\.example/?$", None), (2, "classify", "^https://www\\.[a-z]+\\.example/web/", "t")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
        "page_routes": (routes, "route_id int, page_type string, pattern string, table_name string"),
    })
    got = analytics.site_click_depth(spark, root)
    assert_same(got, *duck(root, SITE_CLICK_DEPTH_SQL), "site_click_depth")
    assert {(r.url, r.depth) for r in got.collect()} == {(home, 0), (a, 1), (b, 2)}


def test_merge_ties_and_late_writes(spark):
    from snaplinks.plans.facts_sql import MERGE_LATE_FACTS_SQL

    # Invented writes of two keys: equal write times with a null and a value; a later
    # write that differs only by a leading blank; exact repeats.
    u, t = "https://www.shop.example/", "202601010000"
    w1, w2 = datetime(2026, 1, 1, 0, 1), datetime(2026, 1, 1, 0, 9)
    facts = [
        (u, t, "div/p", "text", "div", "", "p", None, w1),
        (u, t, "div/p", "text", "div", "", "p", "a", w1),
        (u, t, "div/p", "text", "div", "", "p", "a", w1),
        (u, t, "div/ul/li/a", "href", "div", "div/ul/li", "/a", "https://x.example/A", w1),
        (u, t, "div/ul/li/a", "href", "div", "div/ul/li", "/a", " https://x.example/A", w2),
    ]
    root = write_root(spark, {"page_facts": (facts, FACT_SCHEMA)})
    got = jobs.merge_late_facts(spark, root)
    assert_same(got, *duck(root, MERGE_LATE_FACTS_SQL), "merge_late_facts")
    assert {(r.xpath, r.value) for r in got.collect()} == {("div/p", "a"), ("div/ul/li/a", " https://x.example/A")}


def test_link_changes_across_an_empty_link_set(spark):
    from snaplinks.plans.facts_sql import LINK_CHANGES_SQL

    # Invented page whose middle snapshot carries no links at all.
    u, w = "https://www.shop.example/", datetime(2026, 1, 1, 3)
    facts = [
        (u, "202601010000", "div/ul/li/a", "href", "div", "div/ul/li", "/a", "https://x.example/1", w),
        (u, "202601010000", "div/ul/li[2]/a", "href", "div", "div/ul/li[2]", "/a", "https://x.example/2", w),
        (u, "202601010100", "div/p", "text", "div", "", "p", "no links", w),
        (u, "202601010200", "div/ul/li/a", "href", "div", "div/ul/li", "/a", "https://x.example/1", w),
    ]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": ([(1, "div", "", "box")], "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
    })
    got = jobs.link_changes(spark, root)
    assert_same(got, *duck(root, LINK_CHANGES_SQL), "link_changes")
    assert sorted((r.insert_time, r.href, r.change) for r in got.collect()) == [
        ("202601010100", "https://x.example/1", "removed"),
        ("202601010100", "https://x.example/2", "removed"),
        ("202601010200", "https://x.example/1", "added"),
    ]


def test_section_headings_on_edge_rows(spark):
    from snaplinks.plans.facts_sql import SECTION_HEADINGS_SQL

    # Invented headings: plain h3 and h4, h3[2] and h3/a (not headings), a heading in
    # an ignored block, one whose text and markup differ, and one in a menu.
    u, t, w = "https://www.shop.example/", "202601010000", datetime(2026, 1, 1, 0, 5)
    rows = [
        ("div[2]/h3", "text", "div[2]", "", "h3", "Top"), ("div[2]/h3", "innerHTML", "div[2]", "", "h3", "<b>Top</b>"),
        ("div[2]/h4", "text", "div[2]", "", "h4", "Sub"), ("div[2]/h3[2]", "text", "div[2]", "", "h3[2]", "Second"),
        ("div[2]/h3/a", "text", "div[2]", "", "h3/a", "Linked"), ("div/h3", "text", "div", "", "h3", "Ignored"),
        ("nav/ul/li/h3", "text", "nav", "nav/ul/li", "/h3", "Menu"),
    ]
    facts = [(u, t, x, d, g1, g2, sx, v, w) for x, d, g1, g2, sx, v in rows]
    rules = [(1, "div[2]", "", "box"), (2, "div", "", "Ignore"), (3, "", "nav/ul/li/", "m")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
    })
    got = jobs.section_headings(spark, root)
    assert_same(got, *duck(root, SECTION_HEADINGS_SQL), "section_headings")
    assert sorted((r.xpath, r.datatype, r.value) for r in got.collect()) == [
        ("div[2]/h3", "innerHTML", "<b>Top</b>"), ("div[2]/h3", "text", "Top"), ("div[2]/h4", "text", "Sub"),
    ]


def test_verify_groups_with_several_stale_triples(spark):
    from snaplinks.plans.facts_sql import VERIFY_FACT_GROUPS_SQL

    # Invented rows of one path: correct groups, and two different stale triples.
    u, t, w = "https://www.shop.example/", "202601010000", datetime(2026, 1, 1, 0, 5)
    x = "div[4]/div/ul/li[2]/a"
    facts = [
        (u, t, x, "href", "div[4]/div", "div[4]/div/ul/li[2]", "/a", "v", w),
        (u, t, x, "text", x, "", "", "v", w),
        (u, t, x, "text", x, "", "", "v", w),
        (u, t, x, "innerHTML", "div[4]", "div[4]/div/ul", "/li[2]/a", "v", w),
    ]
    root = write_root(spark, {"page_facts": (facts, FACT_SCHEMA)})
    got = jobs.verify_fact_groups(spark, root)
    assert_same(got, *duck(root, VERIFY_FACT_GROUPS_SQL), "verify_fact_groups")
    r = got.first()
    assert (r.stored_group_lv1, r.stored_group_lv2, r.n_rows) == ("div[4]", "div[4]/div/ul", 3)
    assert (r.expected_group_lv1, r.expected_group_lv2, r.expected_sub_xpath) == ("div[4]/div", "div[4]/div/ul/li[2]", "/a")


def test_rule_coverage_ties_and_overlaps(spark):
    from snaplinks.plans.facts_sql import RULE_COVERAGE_SQL

    # Invented rules: two exact rules for one block (the later wins), two overlapping
    # fragments (the later wins), a rule that matches nothing, and an empty rule.
    u, w = "https://www.shop.example/", datetime(2026, 1, 1, 0, 5)
    facts = [
        (u, t, "div/ul/li/a", "href", "div", "div/ul/li", "/a", "https://x.example/1", w)
        for t in ("202601010000", "202601010100")
    ] + [(u, "202601010000", "div/p", "text", "div", "", "p", "x", w)]
    rules = [(1, "div", "", "a"), (2, "div", "", "b"), (3, "", "div/ul/", "m"), (4, "", "div/ul/li/", "n"),
             (5, "span", "", "c"), (6, "", "", "none")]
    root = write_root(spark, {
        "page_facts": (facts, FACT_SCHEMA),
        "class_rules": (rules, "rule_id int, group_lv1 string, group_lv2 string, class_name string"),
    })
    got = jobs.rule_coverage(spark, root)
    assert_same(got, *duck(root, RULE_COVERAGE_SQL), "rule_coverage")
    by = {r.rule_id: (r.kind, r.n_facts, r.n_snapshots) for r in got.collect()}
    assert by == {1: ("exact", 0, 0), 2: ("exact", 3, 2), 3: ("fragment", 0, 0), 4: ("fragment", 2, 2),
                  5: ("exact", 0, 0), 6: ("none", 0, 0)}


def test_markup_defects_on_edge_captures(spark):
    from snaplinks.plans import links as L
    from snaplinks.plans.links_sql import MARKUP_DEFECTS_SQL

    # Invented captures with awkward markup; one is delivered twice.
    u, t, w = "https://www.shop.example/", "202601010000", datetime(2026, 1, 1, 0, 5)
    docs = [
        (1, "<HTML><BODY><P>a<P>b</p></BODY></HTML>", 200),
        (2, "<body><pre>x</pre><p>y</p><!-- </body> --></html>", 200),
        (3, "<body><p>x</p><script>document.write('</body>')</script>", 200),
        (4, None, 200),
        (5, "", 200),
        (6, "<body>error</body>", 503),
        (7, "<body><p class='a'>x<p/></body>", 200),
        (7, "<body><p class='a'>x<p/></body>", 200),
    ]
    caps = [(i, u, "www.shop.example", t, w, w, s, h) for i, h, s in docs]
    root = write_root(spark, {"page_snapshots": (caps, "snap_id bigint, url string, site string, insert_time string, captured_at timestamp, arrived_at timestamp, http_status int, html string")})
    got = L.markup_defects(spark, root)
    assert_same(got, *duck(root, MARKUP_DEFECTS_SQL), "markup_defects")
    by = {r.snap_id: (r.empty, r.no_body_close, r.unclosed_p, r.defective) for r in got.collect()}
    assert by == {
        1: (False, False, 1, True), 2: (False, True, 0, True), 3: (False, True, 0, True),
        4: (True, False, 0, True), 5: (True, False, 0, True), 7: (False, False, 2, True),
    }


def test_dedupe_snapshots_on_edge_captures(spark):
    from snaplinks.plans import links as L
    from snaplinks.plans.links_sql import DEDUPE_SNAPSHOTS_SQL

    # Invented captures of one page and hour, plus a page whose only body failed.
    u, v, t = "https://www.shop.example/", "https://www.shop.example/web/x", "202601010000"
    a, b, c = datetime(2026, 1, 1, 0, 10), datetime(2026, 1, 1, 0, 20), datetime(2026, 1, 1, 0, 30)
    caps = [
        (1, u, "s", t, a, a, 200, "<body>one</body>"),
        (2, u, "s", t, b, b, 200, "<body>two</body>"),
        (3, u, "s", t, b, c, 200, "<body>three</body>"),
        (3, u, "s", t, b, c, 200, "<body>three</body>"),
        (4, u, "s", t, c, c, 500, "<body>err</body>"),
        (5, u, "s", t, c, c, 200, ""),
        (6, v, "s", t, a, a, 404, "<body>missing</body>"),
    ]
    root = write_root(spark, {"page_snapshots": (caps, "snap_id bigint, url string, site string, insert_time string, captured_at timestamp, arrived_at timestamp, http_status int, html string")})
    got = L.dedupe_snapshots(spark, root)
    assert_same(got, *duck(root, DEDUPE_SNAPSHOTS_SQL), "dedupe_snapshots")
    assert [(r.url, r.snap_id) for r in got.collect()] == [(u, 3)]


def test_capture_counts_at_the_lateness_boundary(spark):
    from datetime import timedelta

    from snaplinks.plans import streams as S
    from snaplinks.plans.links_sql import STREAM_CAPTURE_COUNTS_SQL

    # Invented captures of one hour: on time, exactly at the allowance, one
    # microsecond past it, a re-delivery, and a failure.
    u, t = "https://www.shop.example/", "202601010000"
    cap = datetime(2026, 1, 1, 0, 30)
    limit = datetime(2026, 1, 2, 1, 0)
    caps = [
        (1, u, "s", t, cap, cap, 200, "<body></body>"),
        (2, u, "s", t, cap, limit, 200, "<body></body>"),
        (3, u, "s", t, cap, limit + timedelta(microseconds=1), 200, "<body></body>"),
        (1, u, "s", t, cap, cap + timedelta(hours=2), 200, "<body></body>"),
        (4, u, "s", t, cap, cap, 503, None),
    ]
    root = write_root(spark, {"page_snapshots": (caps, "snap_id bigint, url string, site string, insert_time string, captured_at timestamp, arrived_at timestamp, http_status int, html string")})
    got = S.stream_capture_counts(spark, root)
    assert_same(got, *duck(root, STREAM_CAPTURE_COUNTS_SQL), "capture_counts")
    assert [(r.n_captures, r.n_ok) for r in got.collect()] == [(3, 2)]
