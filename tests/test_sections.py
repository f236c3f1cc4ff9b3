"""Edge behaviour of the section and menu branches on small invented facts."""

from pyspark.sql import functions as F

from snaplinks.config import LinkParams
from snaplinks.functions.paths import path_groups
from snaplinks.operators.classify import classify
from snaplinks.operators.menu import menu_links
from snaplinks.operators.section import section_links

URL, T0 = "https://shop.example/", "202601010000"
PARAMS = LinkParams(menu_class="menu", tab_marker="link")


def facts(spark, rows):
    df = spark.createDataFrame([(URL, T0, x, d, v) for x, d, v in rows], "url string, insert_time string, xpath string, datatype string, value string")
    g = path_groups("xpath")
    return df.select("url", "insert_time", "xpath", "datatype", g["group_lv1"].alias("group_lv1"),
                     g["group_lv2"].alias("group_lv2"), g["sub_xpath"].alias("sub_xpath"), "value",
                     F.lit(None).cast("timestamp").alias("written_at"))


def rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id int, group_lv1 string, group_lv2 string, class_name string")


def links(spark, fact_rows, rule_rows):
    c = classify(facts(spark, fact_rows), rules(spark, rule_rows))
    out = menu_links(c, PARAMS).unionByName(section_links(c, PARAMS))
    return sorted((r.pivot_class, r.group_lv2, r.key_gp2, r.href, r.text) for r in out.collect())


def test_second_image_alt_joins_its_anchor(spark):
    got = links(spark, [
        ("div/p/a", "href", "https://shop.example/x"),
        ("div/p/a/img[2]", "alt", "Second"),
    ], [(1, "div", "", "banner")])
    assert got == [("banner", "", 1, "https://shop.example/x||", "Second||")]


def test_several_headings_copy_the_class(spark):
    got = links(spark, [
        ("div/h3", "text", "One"),
        ("div/h4", "text", "Two"),
        ("div/ul/li/a", "href", "https://shop.example/a"),
    ], [(1, "div", "", "box")])
    assert got == [("One", "div/ul/li", 1, "https://shop.example/a||", ""), ("Two", "div/ul/li", 1, "https://shop.example/a||", "")]


def test_strip_without_heading_pairs_with_panels(spark):
    got = links(spark, [
        ("div/div/ul/li/div", "text", "TabA"),
        ("div/div/ul/li[2]/div", "text", "TabB"),
        ("div/div[2]/ul/li/a", "href", "https://shop.example/a"),
        ("div/div[3]/ul/li/a", "href", "https://shop.example/b"),
    ], [(1, "div/div", "", "tabs_link"), (2, "div/div[2]", "", "tabs_link_1"), (3, "div/div[3]", "", "tabs_link_2")])
    assert got == [
        ("tabs_link_1", "div/div/ul", 1, "https://shop.example/a||", "TabA||"),
        ("tabs_link_2", "div/div/ul", 1, "https://shop.example/b||", "TabB||"),
    ]


def test_menu_without_label_is_dropped(spark):
    got = links(spark, [
        ("nav/ul/li/div/a", "href", "https://shop.example/deep"),
        ("nav/ul/li/div/a", "innerHTML", "Deep"),
        ("nav/ul/li/span", "text", "Title only"),
        ("nav/ul/li[2]/a", "href", "https://shop.example/b"),
        ("nav/ul/li[2]/a", "innerHTML", "B"),
    ], [(1, "", "nav/ul/li/", "m1"), (2, "", "nav/ul/li[2]/", "m2")])
    assert got == [("menu", "B", 1, "https://shop.example/b||", "B||")]


def test_empty_input_gives_empty_tables(spark):
    assert links(spark, [], [(1, "div", "", "box")]) == []
