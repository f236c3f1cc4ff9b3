"""Sketch, sampling, similarity and graph jobs over the fact store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplinks.operators import graph as G
from snaplinks.operators import sketches as K
from snaplinks.operators.routes import route_pages
from snaplinks.plans.store import classified_facts, current_facts
from snaplinks.sources import tables as T


def approx_distinct_hrefs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct links per host and day."""
    return K.approx_distinct_hrefs(classified_facts(spark, root))


def snapshot_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of snapshot sizes per page."""
    return K.snapshot_size_quantiles(T.page_facts(spark, root))


def frequent_hrefs(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Links present in a large share of all snapshots."""
    return K.frequent_hrefs(classified_facts(spark, root), T.page_facts(spark, root), phi)


def review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible host-stratified sample of snapshots."""
    return K.review_sample(T.page_facts(spark, root), fraction, seed)


def near_duplicate_snapshots(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of nearly identical snapshots of the same page."""
    return K.near_duplicate_snapshots(current_facts(spark, root), threshold)


def site_click_depth(spark: SparkSession, root: str) -> DataFrame:
    """Clicks from the nearest home page to every reachable captured page."""
    nodes = T.page_facts(spark, root).select("url").distinct()
    routes = T.page_routes(spark, root)
    roots = route_pages(nodes, routes).where("page_type = 'home_page'").select("url")
    edges = G.link_edges(classified_facts(spark, root), nodes)
    return G.click_depth(edges, roots)


def block_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Proposed classes for unmatched blocks, learned from the named ones."""
    from snaplinks.operators.blocks import block_class_model as _model

    return _model(classified_facts(spark, root))


def cluster_new_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Recurring unmatched blocks grouped so that one rule covers each group."""
    from snaplinks.operators.blocks import cluster_new_blocks as _clusters

    return _clusters(classified_facts(spark, root))
