"""Register the stored tables and the lazy jobs as temporary views for SQL users.

    register_views(spark, root)
    spark.sql("SELECT group_lv2, count(*) FROM menu_links GROUP BY group_lv2")

Only jobs that stay lazy are registered; jobs that checkpoint, write stores or run
streams (the flagship, loads, backfills, exports, stream jobs) are run explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from snaplinks.plans import analytics, facts, links
from snaplinks.sources import tables as T

TABLES = ("page_snapshots", "page_facts", "load_ledger", "class_rules", "tag_attributes", "page_routes")

LAZY_JOBS = {
    "menu_links": links.menu_links,
    "section_links": links.section_links,
    "section_names": links.section_names,
    "promotion_periods": links.promotion_periods,
    "latest_snapshot_links": links.latest_snapshot_links,
    "menu_label_history": links.menu_label_history,
    "leaf_paths": links.leaf_paths,
    "extract_facts": links.extract_facts,
    "extraction_errors": links.extraction_errors,
    "dedupe_snapshots": links.dedupe_snapshots,
    "markup_defects": links.markup_defects,
    "merge_late_facts": facts.merge_late_facts,
    "classify_facts": facts.classify_facts,
    "unmatched_rows": facts.unmatched_rows,
    "ignored_rows": facts.ignored_rows,
    "pending_snapshots": facts.pending_snapshots,
    "latest_snapshot": facts.latest_snapshot,
    "load_status": facts.load_status,
    "link_changes": facts.link_changes,
    "link_lifetimes": facts.link_lifetimes,
    "fact_changes": facts.fact_changes,
    "fact_value_history": facts.fact_value_history,
    "rule_coverage": facts.rule_coverage,
    "rule_change_impact": facts.rule_change_impact,
    "validate_rules": facts.validate_rules,
    "site_daily_summary": facts.site_daily_summary,
    "approx_distinct_hrefs": analytics.approx_distinct_hrefs,
    "snapshot_size_quantiles": analytics.snapshot_size_quantiles,
}


def register_views(spark: SparkSession, root: str, jobs: dict | None = None) -> list[str]:
    """Create temporary views for the tables under ``root`` and for lazy jobs."""
    names = []
    for t in TABLES:
        T.read_table(spark, root, t).createOrReplaceTempView(t)
        names.append(t)
    for name, fn in (jobs or LAZY_JOBS).items():
        fn(spark, root).createOrReplaceTempView(name)
        names.append(name)
    return names
