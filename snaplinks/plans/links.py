"""Link jobs: menu and section link tables from stored facts or from captured pages.

The fact-store jobs merge raw facts by key (with map-side combining) and partition
the merged facts by snapshot once; the classification (broadcast and inlined rules)
and every window of the branches then run on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.config import DEFAULT_LINK_PARAMS, LinkParams
from snaplinks.operators import extract as X
from snaplinks.operators import history as H
from snaplinks.operators import impact as I
from snaplinks.operators import reports as S
from snaplinks.operators.classify import classify
from snaplinks.operators.facts import merge_facts
from snaplinks.operators.menu import menu_links as _menu_links
from snaplinks.operators.pages import dedupe_snapshots as _dedupe
from snaplinks.operators.routes import with_page_type
from snaplinks.operators.section import section_links as _section_links
from snaplinks.operators.section import section_names as _section_names
from snaplinks.session import materialize
from snaplinks.sources import tables as T
from snaplinks.sources.store import of_snapshots

SNAP = ["url", "insert_time"]
# Facts of one task when its snapshots are sorted in memory, a few times over.
FACTS_PER_TASK = 200_000
LINK_COLUMNS = ("url", "insert_time", "page_type", "branch", "pivot_class", "group_lv2", "key_gp2", "href", "text")


def by_snapshot(facts: DataFrame, n_facts: int) -> DataFrame:
    """Facts with each snapshot in one partition; more facts get more partitions, not larger ones."""
    needed = -(-n_facts // FACTS_PER_TASK)
    if needed <= int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return facts.repartition(*SNAP)
    return facts.repartition(needed, *SNAP)


def stored_classified(
    spark: SparkSession, root: str, snapshots: DataFrame | None = None, hours: tuple[str, str] | None = None
) -> DataFrame:
    """Classified current facts, partitioned by snapshot.

    ``hours`` (first, last) keeps capture hours in that closed range; the filter is
    pushed into the scan, so a fact table partitioned by insert_time is pruned.
    ``snapshots`` keeps only the listed (url, insert_time).
    """
    raw = T.page_facts(spark, root)
    n_facts = raw.count()  # from the file footers
    if hours is not None:
        raw = raw.where((F.col("insert_time") >= F.lit(hours[0])) & (F.col("insert_time") <= F.lit(hours[1])))
    if snapshots is not None:
        raw = of_snapshots(raw, snapshots)
    # Merge first: repeated writes of a fact collapse on the map side, so even a
    # fact written a million times never lands whole in one task; the merged facts
    # (a few thousand per snapshot) are then partitioned by snapshot once.
    current = by_snapshot(merge_facts(raw), n_facts)
    return classify(current, T.class_rules(spark, root))


def link_table(classified: DataFrame, routes: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    """Both branches in one table with the page type of each snapshot's url."""
    menu = _menu_links(classified, params).withColumn("branch", F.lit("menu"))
    sec = _section_links(classified, params).withColumn("branch", F.lit("section"))
    u = menu.unionByName(sec)
    return with_page_type(u, routes, "url").select(*LINK_COLUMNS)


def menu_links(spark: SparkSession, root: str) -> DataFrame:
    """Menu items of every stored snapshot with label, item number, link and caption."""
    return _menu_links(stored_classified(spark, root))


def section_links(spark: SparkSession, root: str) -> DataFrame:
    """Section items of every stored snapshot, named from headings and tabs."""
    return _section_links(stored_classified(spark, root))


def menu_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Each menu label of each page over time."""
    return H.menu_label_history(menu_links(spark, root))


def links_as_of(spark: SparkSession, root: str, as_of: str = "202604010000") -> DataFrame:
    """Menu links of each page's latest snapshot at or before ``as_of``."""
    keys = H.links_as_of_keys(T.page_facts(spark, root).select(*SNAP), as_of)
    return _menu_links(stored_classified(spark, root, keys, hours=("", as_of)))


def latest_snapshot_links(spark: SparkSession, root: str) -> DataFrame:
    """Full link table for each page's newest stored snapshot only."""
    keys = T.page_facts(spark, root).groupBy("url").agg(F.max("insert_time").alias("insert_time"))
    return link_table(stored_classified(spark, root, keys), T.page_routes(spark, root))


def stored_links(spark: SparkSession, root: str) -> DataFrame:
    """Full link table of every stored snapshot."""
    return link_table(stored_classified(spark, root), T.page_routes(spark, root))


def extraction_partitions(spark: SparkSession) -> int:
    """Partitions for page extraction: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def captured_pages(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated captures, partitioned by snapshot for extraction."""
    return _dedupe(T.page_snapshots(spark, root), extraction_partitions(spark))


def captured_facts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Facts and error paths extracted from the deduplicated page captures."""
    pages = captured_pages(spark, root)
    return X.extract_facts(pages, T.tag_attributes(spark, root))


def link_tables_from_pages(
    pages: DataFrame, attrs: DataFrame, rules: DataFrame, routes: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS
) -> dict[str, DataFrame]:
    """Links, unmatched, ignored, errors and facts of deduplicated pages.

    ``pages`` should lie spread over the cluster (see captured_pages).  Extraction is
    materialized once (checkpoint in the shared folder), so the branches and side tables
    read it instead of reading the pages again, and a lost executor costs a re-read.  The classified facts are repartitioned by
    snapshot once; both branches' windows use that partitioning.
    """
    lf = materialize(X.leaf_facts(X.leaf_table(pages), attrs))
    facts = X.facts_only(lf).repartition(*SNAP)
    c = classify(facts, rules)
    return {
        "links": link_table(c, routes, params),
        "unmatched": S.unmatched_rows(c),
        "ignored": S.ignored_rows(c, params.ignore_word),
        "errors": X.errors_only(lf),
        "facts": X.facts_only(lf),
    }


def page_link_tables(spark: SparkSession, root: str, params: LinkParams = DEFAULT_LINK_PARAMS) -> dict[str, DataFrame]:
    """The flagship job over the stored captures: links and side tables."""
    return link_tables_from_pages(
        captured_pages(spark, root), T.tag_attributes(spark, root), T.class_rules(spark, root),
        T.page_routes(spark, root), params,
    )


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Classified menu and section links of every captured page snapshot."""
    return page_link_tables(spark, root)["links"]


def extract_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of every captured page (the error paths are in extraction_errors)."""
    return captured_facts(spark, root)[0]


def extraction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Leaf paths of captured pages whose tag has no configured attributes."""
    return captured_facts(spark, root)[1]


def extraction_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot held as a document and as stored facts, how far extraction gives the stored facts."""
    pages = _dedupe(T.fact_captures(spark, root), extraction_partitions(spark))
    extracted, _ = X.extract_facts(pages, T.tag_attributes(spark, root))
    return I.extraction_agreement(extracted, merge_facts(T.page_facts(spark, root)), pages)


def section_names(spark: SparkSession, root: str) -> DataFrame:
    """Every stored section fact with the name its section shows on the page."""
    return _section_names(stored_classified(spark, root))


def promotion_periods(spark: SparkSession, root: str) -> DataFrame:
    """What each page promoted in which section, from when to when."""
    return H.promotion_periods(section_names(spark, root), T.page_facts(spark, root).select(*SNAP))


def leaf_paths(spark: SparkSession, root: str) -> DataFrame:
    """Leaf element paths of every deduplicated capture."""
    return X.leaf_paths(captured_pages(spark, root))


def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One usable document per page and hour."""
    return _dedupe(T.page_snapshots(spark, root))


def markup_defects(spark: SparkSession, root: str) -> DataFrame:
    """Empty, truncated and unclosed-paragraph flags per 200 capture."""
    from snaplinks.operators.pages import markup_defects as _md

    return _md(T.page_snapshots(spark, root))
