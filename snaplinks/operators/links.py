"""Link analytics over classified facts: hosts, targets, query parameters, frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions.urls import cut_query, host_of, link_host, query_string
from snaplinks.operators.routes import with_page_type

SNAPSHOT = ["url", "insert_time"]


def href_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("datatype") == "href").select(
        "url", "insert_time", "xpath", F.col("value").alias("href")
    )


def outbound_hosts(classified: DataFrame) -> DataFrame:
    """Per snapshot and linked host: distinct links, and whether the host is the page's own."""
    h = href_rows(classified).where(F.col("href").contains("://"))
    h = h.select(*SNAPSHOT, "href", link_host("href").alias("host"), link_host("url").alias("own"))
    return h.groupBy(*SNAPSHOT, "host").agg(
        F.count_distinct("href").cast("long").alias("n_links"),
        F.first(F.col("host") == F.col("own")).alias("internal"),
    )


def link_targets_by_type(classified: DataFrame, routes: DataFrame) -> DataFrame:
    """Per snapshot and page type of the target: distinct targets and distinct links."""
    h = href_rows(classified).withColumn("target", cut_query("href"))
    h = with_page_type(h, routes, "target", "unknown")
    return h.groupBy(*SNAPSHOT, "page_type").agg(
        F.count_distinct("target").cast("long").alias("n_targets"),
        F.count_distinct("href").cast("long").alias("n_links"),
    )


def crawl_frontier(classified: DataFrame, known_urls: DataFrame, routes: DataFrame) -> DataFrame:
    """Linked pages of configured types never captured: first link time and source count."""
    h = href_rows(classified).withColumn("target", cut_query("href"))
    t = h.groupBy("target").agg(
        F.min("insert_time").alias("first_seen"),
        F.count_distinct("url").cast("long").alias("n_sources"),
    )
    t = with_page_type(t, routes, "target", "unknown").where(F.col("page_type") != "unknown")
    known = known_urls.select(F.col("url").alias("target")).distinct()
    return t.join(known, "target", "left_anti").select("target", "page_type", "first_seen", "n_sources")


def link_query_params(classified: DataFrame) -> DataFrame:
    """Per snapshot and query parameter name: distinct links carrying it."""
    h = href_rows(classified).where(F.col("href").contains("?"))
    p = h.select(*SNAPSHOT, "href", F.explode(F.split(query_string("href"), "&")).alias("param"))
    p = p.select(*SNAPSHOT, "href", F.substring_index("param", "=", 1).alias("name")).where(F.col("name") != "")
    return p.groupBy(*SNAPSHOT, "name").agg(F.count_distinct("href").cast("long").alias("n_links"))


def site_daily_summary(raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Per host and day: snapshots, urls, stored rows and distinct links."""
    day = F.substring("insert_time", 1, 8)
    base = raw.select(host_of("url").alias("host"), day.alias("day"), "url", "insert_time")
    vol = base.groupBy("host", "day").agg(
        F.count_distinct("url", "insert_time").cast("long").alias("n_snapshots"),
        F.count_distinct("url").cast("long").alias("n_urls"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )
    links = (
        href_rows(classified)
        .select(host_of("url").alias("host"), day.alias("day"), "href")
        .groupBy("host", "day")
        .agg(F.count_distinct("href").cast("long").alias("n_hrefs"))
    )
    return vol.join(links, ["host", "day"], "left").select(
        "host", "day", "n_snapshots", "n_urls", "n_rows", F.coalesce("n_hrefs", F.lit(0)).cast("long").alias("n_hrefs")
    )


_IMAGE_STEP = r"/img(\[[0-9]+\])?\z"


def link_catalogue(classified: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per link target: its usual caption, page type, first and last sighting and reach.

    A link's captions are its own text and the alt texts of the images directly inside it,
    without white space at the ends.  The name is the caption found in the most snapshots,
    the least of equally frequent ones.
    """
    rows = classified.where(F.col("datatype").isin("href", "text") | ((F.col("datatype") == "alt") & F.col("xpath").rlike(_IMAGE_STEP)))
    link = F.when(F.col("datatype") == "alt", F.regexp_replace("xpath", _IMAGE_STEP, "")).otherwise(F.col("xpath"))
    is_link = F.col("datatype") == "href"
    caption = F.nullif(F.regexp_replace("value", r"(?U)^\s+|\s+\z", ""), F.lit(""))
    # A link and its captions share one path, so one grouping brings them together.
    links = rows.groupBy(*SNAPSHOT, link.alias("link")).agg(
        F.max(F.when(is_link, cut_query("value"))).alias("target"), F.collect_set(F.when(~is_link, caption)).alias("captions")
    ).where("target <> ''")
    seen = links.groupBy("target", *SNAPSHOT).agg(F.array_distinct(F.flatten(F.collect_set("captions"))).alias("captions"))
    reach = seen.groupBy("target").agg(
        F.min("insert_time").alias("first_seen"), F.max("insert_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"), F.count_distinct("url").alias("n_urls"),
    )
    uses = seen.select("target", F.explode("captions").alias("caption")).groupBy("target", "caption").agg(F.count(F.lit(1)).alias("n"))
    names = uses.groupBy("target").agg(F.min(F.struct(-F.col("n"), "caption"))["caption"].alias("name"))
    typed = with_page_type(reach.join(names, "target", "left"), routes, "target", "unknown")
    return typed.select("target", "name", "page_type", "first_seen", "last_seen", "n_snapshots", "n_urls")
