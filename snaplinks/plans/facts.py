"""Jobs over the fact store: merge, classify, rank, validate and bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.functions import paths as P
from snaplinks.operators import facts as FO
from snaplinks.operators import history as H
from snaplinks.operators import impact
from snaplinks.operators import links as L
from snaplinks.operators import reports as S
from snaplinks.operators import snapshots as SN
from snaplinks.operators.checks import validate_attribute_config as _validate_attrs
from snaplinks.operators.checks import validate_rules as _validate_rules
from snaplinks.operators.classify import classified_view
from snaplinks.operators.ordering import natural_rank as _natural_rank
from snaplinks.operators.routes import route_pages as _route_pages
from snaplinks.plans.store import classified_facts, current_facts, snapshot_keys
from snaplinks.sources import tables as T


def merge_late_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current fact table: the latest write per snapshot, path and attribute."""
    return current_facts(spark, root)


def classify_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current facts with block class, menu class and branch."""
    return classified_view(classified_facts(spark, root))


def natural_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's distinct paths ranked from 0 in natural order."""
    return _natural_rank(T.page_facts(spark, root))


def path_groups(spark: SparkSession, root: str) -> DataFrame:
    """Block, list-item and remainder parts of every distinct stored path."""
    x = T.page_facts(spark, root).select("xpath").distinct()
    return x.select("xpath", P.path_groups("xpath").alias("g")).select("xpath", "g.*")


def verify_fact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts whose group columns disagree with their path."""
    return FO.verify_fact_groups(T.page_facts(spark, root))


def duplicate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, extra writes and keys whose writes disagree."""
    return FO.duplicate_facts(T.page_facts(spark, root))


def lazy_candidates(spark: SparkSession, root: str, menu_path: str | None = None) -> DataFrame:
    """Paths that may reveal more content on hover."""
    return S.lazy_candidates(T.page_facts(spark, root), menu_path)


def unmatched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Section facts no rule classifies."""
    return S.unmatched_rows(classified_facts(spark, root))


def ignored_rows(spark: SparkSession, root: str, ignore_word: str = "Ignore") -> DataFrame:
    """Section facts of blocks marked Ignore, with values."""
    return S.ignored_rows(classified_facts(spark, root), ignore_word)


def quarantine_facts(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact rows failing a validity check, one row per failed check."""
    return FO.quarantine_facts(T.page_facts(spark, root), T.tag_attributes(spark, root))


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots without a successful links load."""
    return SN.pending_snapshots(T.page_facts(spark, root), T.load_ledger(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each page's newest stored snapshot."""
    return SN.latest_snapshot(T.page_facts(spark, root))


def snapshot_quality(spark: SparkSession, root: str, min_facts: int = 7000, marker: str | None = None) -> DataFrame:
    """Quality gate per stored snapshot."""
    return SN.snapshot_quality(T.page_facts(spark, root), min_facts, marker)


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the section rule table."""
    return _validate_rules(T.class_rules(spark, root))


def validate_attribute_config(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the per-tag attribute table."""
    return _validate_attrs(T.tag_attributes(spark, root))


def route_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page type of every known page address."""
    urls = T.page_facts(spark, root).select("url").unionByName(T.page_snapshots(spark, root).select("url"))
    return _route_pages(urls, T.page_routes(spark, root))


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """Current load state per snapshot and output."""
    return SN.load_status(T.load_ledger(spark, root))


def late_facts(spark: SparkSession, root: str, grace_hours: float = 1.0) -> DataFrame:
    """Snapshots whose facts kept arriving after their hour."""
    return SN.late_facts(T.page_facts(spark, root), grace_hours)


def capture_gaps(spark: SparkSession, root: str, min_gap_hours: int = 24) -> DataFrame:
    """Long gaps between consecutive snapshots of a page."""
    return SN.capture_gaps(T.page_facts(spark, root), min_gap_hours)


def link_changes(spark: SparkSession, root: str) -> DataFrame:
    """Links added or removed between a page's consecutive snapshots."""
    c = classified_facts(spark, root)
    hrefs = c.where(F.col("datatype") == "href").select("url", "insert_time", F.col("value").alias("href"))
    return H.link_changes(hrefs, snapshot_keys(spark, root))


def link_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of every link of every page."""
    return H.link_lifetimes(classified_facts(spark, root))


def top_persistent_links(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each page's links carried in the most snapshots."""
    return H.top_persistent_links(H.link_lifetimes(classified_facts(spark, root)), k)


def new_block_report(spark: SparkSession, root: str) -> DataFrame:
    """Unnamed page blocks per page: since when and how big."""
    return H.new_block_report(S.unmatched_rows(classified_facts(spark, root)))


def page_structure_drift(spark: SparkSession, root: str) -> DataFrame:
    """Path-set change of each snapshot against the previous one."""
    return H.page_structure_drift(T.page_facts(spark, root))


def fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Values added, removed or changed between consecutive snapshots."""
    return H.fact_changes(current_facts(spark, root), snapshot_keys(spark, root))


def fact_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every attribute value."""
    return H.fact_value_history(current_facts(spark, root), snapshot_keys(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Facts, snapshots and pages each rule classifies."""
    return S.rule_coverage(classified_facts(spark, root), T.class_rules(spark, root))


def rule_change_impact(spark: SparkSession, root: str, proposed: DataFrame | None = None) -> DataFrame:
    """Stored facts whose class or branch a proposed rule table would change.

    By default the present rules are proposed without those that fail a check.
    """
    rules = T.class_rules(spark, root)
    if proposed is None:
        proposed = rules.join(_validate_rules(rules), "rule_id", "left_anti")
    return impact.rule_change_impact(current_facts(spark, root), rules, proposed)


def outbound_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Linked hosts per snapshot."""
    return L.outbound_hosts(classified_facts(spark, root))


def link_targets_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct link targets per snapshot and page type."""
    return L.link_targets_by_type(classified_facts(spark, root), T.page_routes(spark, root))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Linked pages of configured types never captured."""
    known = T.page_facts(spark, root).select("url").unionByName(T.page_snapshots(spark, root).select("url"))
    return L.crawl_frontier(classified_facts(spark, root), known, T.page_routes(spark, root))


def link_query_params(spark: SparkSession, root: str) -> DataFrame:
    """Query parameter names carried by links per snapshot."""
    return L.link_query_params(classified_facts(spark, root))


def image_alt_audit(spark: SparkSession, root: str) -> DataFrame:
    """Images and images without alt text per snapshot."""
    return S.image_alt_audit(current_facts(spark, root))


def section_headings(spark: SparkSession, root: str) -> DataFrame:
    """Headings that name classified sections."""
    return S.section_headings(classified_facts(spark, root))


def shifted_block_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule suggestions for unmatched blocks that replace a vanished ruled block."""
    return S.shifted_block_rules(classified_facts(spark, root), snapshot_keys(spark, root))


def site_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per host."""
    return L.site_daily_summary(T.page_facts(spark, root), classified_facts(spark, root))
