"""Loading link results: the link store, reloads, backfills, exports and audits.

Outputs go below the session's shared checkpoint folder (``spark.checkpoint.dir``),
in a folder named after the job and the input folder, so a rerun of a job finds its
own earlier state and resumes instead of repeating work.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplinks.functions.urls import hour_start
from snaplinks.operators import reports
from snaplinks.operators.audit import audit_documents
from snaplinks.operators.classify import classify
from snaplinks.operators.extract import errors_only, extract_facts, facts_only, leaf_facts, leaf_table
from snaplinks.operators.facts import FACT_COLUMNS, merge_facts, quarantine_checks
from snaplinks.operators.facts import quarantine_facts as failed_facts
from snaplinks.operators.links import link_catalogue as catalogue
from snaplinks.operators.menu import menu_links as menu_table
from snaplinks.operators.menu import menu_rows
from snaplinks.operators.pages import dedupe_snapshots as one_per_snapshot
from snaplinks.operators.section import section_rows
from snaplinks.operators.snapshots import load_status
from snaplinks.plans import links as L
from snaplinks.session import job_folder, materialize, source_tag
from snaplinks.sources import tables as T
from snaplinks.sources.store import SnapshotStore, of_snapshots, source_versions

SNAP = ["url", "insert_time"]


def _store(spark: SparkSession, job: str, root: str) -> SnapshotStore:
    return SnapshotStore(spark, job_folder(spark, job, source_tag(root)))


def load_page_links(spark: SparkSession, root: str, store: SnapshotStore | None = None) -> SnapshotStore:
    """Run the flagship job and load links, unmatched, ignored and errors once per snapshot."""
    store = store or _store(spark, "page_link_store", root)
    tabs = L.page_link_tables(spark, root)
    snaps = tabs["facts"].select(*SNAP).unionByName(tabs["errors"].select(*SNAP)).distinct()
    outputs = {k: tabs[k] for k in ("links", "unmatched", "ignored", "errors")}
    store.load_once(outputs, snaps, guard_target="links")
    return store


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per snapshot in each output table after a load of the flagship job."""
    return load_page_links(spark, root).counts()


def _staged_facts(spark: SparkSession, root: str, snapshots: DataFrame, slice_hours: int | None = None) -> DataFrame:
    """Classified facts of the listed snapshots, written once for all outputs made from them.

    Column ``slice`` numbers ranges of ``slice_hours`` capture hours; the table is
    partitioned by it, so that reading a slice reads no other.
    """
    folder = job_folder(spark, "staged_facts", uuid.uuid4().hex)
    facts = L.stored_classified(spark, root, snapshots).withColumn("slice", _slice(slice_hours))
    facts.write.partitionBy("slice").parquet(folder)
    return spark.read.schema(facts.schema).parquet(folder)


def _slice(hours: int | None) -> Column:
    number = F.floor(F.unix_seconds(hour_start("insert_time")) / 3600 / hours) if hours else F.lit(0)
    return number.cast("long")


def _stored_outputs(spark: SparkSession, root: str, staged: DataFrame) -> dict[str, DataFrame]:
    c = L.by_snapshot(staged.drop("slice"), staged.count())
    return {
        "links": L.link_table(c, T.page_routes(spark, root)),
        "unmatched": reports.unmatched_rows(c),
        "ignored": reports.ignored_rows(c),
    }


def replace_snapshot_links(spark: SparkSession, root: str, snapshots: DataFrame | None = None) -> DataFrame:
    """Reload chosen snapshots into the stored link tables, replacing their rows atomically.

    The store is first loaded with every stored snapshot not loaded yet.  The chosen
    snapshots (by default those whose last links load in the load ledger is not 'ok')
    are then recomputed and committed as a new load; readers switch to the new rows
    at the commit, and all other snapshots keep their rows.  Returns the visible links.
    """

    def load(listed: DataFrame) -> None:
        chosen = materialize(listed)  # one choice for all outputs, even where its query may choose anew
        if not chosen.isEmpty():
            store.load(_stored_outputs(spark, root, _staged_facts(spark, root, chosen)), chosen)

    store = _store(spark, "stored_link_store", root)
    all_snaps = T.page_facts(spark, root).select(*SNAP).distinct()
    load(store.missing(all_snaps, "links"))
    if snapshots is None:
        st = load_status(T.load_ledger(spark, root))
        snapshots = st.where((F.col("target") == "links") & F.col("needs_reload")).select(*SNAP).join(all_snaps, SNAP, "left_semi")
    load(snapshots)
    return store.current("links").select(*L.LINK_COLUMNS)


def backfill_links(spark: SparkSession, root: str, slice_hours: int = 720) -> DataFrame:
    """Load the stored-fact link job over all stored snapshots in hour slices, resumably.

    Slices are consecutive ranges of ``slice_hours`` capture hours.  Each slice is
    loaded once (snapshots already committed are skipped), so a stopped backfill
    resumes with the first unfinished slice.  Snapshots whose insert_time is no real hour
    form a slice of their own.  The facts of all unfinished slices are read and classified
    in one pass, so their number does not multiply it.  The slice loop runs on the driver
    over slice numbers only; all work inside a slice is a Spark job.
    """
    store = _store(spark, "backfill_link_store", root)
    keys = T.page_facts(spark, root).select(*SNAP).distinct()
    new = materialize(store.missing(keys, "links").withColumn("slice", _slice(slice_hours)))
    slices = [r["slice"] for r in new.select("slice").distinct().orderBy("slice").collect()]
    staged = _staged_facts(spark, root, new, slice_hours) if slices else None
    for number in slices:
        of_slice = F.col("slice").eqNullSafe(F.lit(number))
        store.load(_stored_outputs(spark, root, staged.where(of_slice)), new.where(of_slice).select(*SNAP))
    return store.current("links").select(*L.LINK_COLUMNS)


def export_links_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each snapshot's links as CSV, one folder per snapshot hour and branch.

    Each run writes a new export folder; returns the rows written per hour and branch,
    read back from the files.
    """
    out = job_folder(spark, "links_csv", uuid.uuid4().hex[:12])
    # Rebalancing brings a folder's rows together, so that it gets few files.
    links = L.stored_links(spark, root).hint("rebalance", "insert_time", "branch")
    links.write.partitionBy("insert_time", "branch").options(header=True, escape='"').csv(out)
    back = (
        spark.read.options(header=True, escape='"', multiLine=True, basePath=out)
        .schema("url STRING, page_type STRING, pivot_class STRING, group_lv2 STRING, key_gp2 BIGINT, href STRING, text STRING, insert_time STRING, branch STRING")
        .csv(out)
    )
    return back.groupBy("insert_time", "branch").agg(F.count(F.lit(1)).cast("long").alias("n_rows")).withColumn(
        "folder", F.concat(F.lit(out + "/insert_time="), F.col("insert_time"), F.lit("/branch="), F.col("branch"))
    )


def audit_json(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's pre-pivot rows per stored snapshot as one JSON document, kept in a table."""

    def make(new: DataFrame) -> dict[str, DataFrame]:
        c = L.stored_classified(spark, root, new)
        menu = audit_documents(
            menu_rows(c), "menu", ["insert_time", "xpath", "datatype", "value", "sub_class", "label", "key_gp2"], ["key_gp2", "xpath", "datatype"]
        )
        sec = audit_documents(
            section_rows(c), "section",
            ["insert_time", "xpath", "datatype", "value", "class_name", "group_lv2", "sub_url", "pivot_class", "pivot_group_lv2", "key_gp2"],
            ["ord", "hord"],
        )
        return {"audit": menu.unionByName(sec)}

    store = _store(spark, "audit_table", root)
    store.refresh(make, lambda: _fact_versions(spark, root), "audit", _paths(root, "page_facts", "class_rules"))
    return store.current("audit", _text_schema("url", "insert_time", "pivot_table", "detail"))


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _paths(root: str, *tables: str) -> list[str]:
    return [T.table_path(root, name) for name in tables]


def _fact_versions(spark: SparkSession, root: str) -> DataFrame:
    return source_versions(T.page_facts(spark, root), T.class_rules(spark, root))


def merge_late_facts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the table of current facts: a late write replaces the fact that it corrects."""
    raw = T.page_facts(spark, root)
    store = _store(spark, "current_facts", root)
    store.refresh(lambda new: {"facts": merge_facts(of_snapshots(raw, new))}, lambda: source_versions(raw), "facts", _paths(root, "page_facts"))
    return store.current("facts", raw.select(*FACT_COLUMNS).schema)


def quarantine_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load facts that pass every check into a clean table, the others into quarantine.

    Returns the quarantined rows, one for each failed check.
    """
    raw, attributes = T.page_facts(spark, root), T.tag_attributes(spark, root)

    def make(new: DataFrame) -> dict[str, DataFrame]:
        checked = quarantine_checks(of_snapshots(raw, new), attributes)
        failed = checked.select(*FACT_COLUMNS, F.explode("reasons").alias("reason"))
        return {"clean": checked.filter(F.size("reasons") == 0).drop("reasons"), "quarantine": failed}

    _store(spark, "checked_facts", root).refresh(make, lambda: source_versions(raw, attributes), "clean", _paths(root, "page_facts", "tag_attributes"))
    return failed_facts(raw, attributes)


def menu_links(spark: SparkSession, root: str) -> DataFrame:
    """Load the menu items of every stored snapshot, each snapshot once."""
    store = _store(spark, "menu_table", root)
    store.refresh(lambda new: {"menu": menu_table(L.stored_classified(spark, root, new))}, lambda: _fact_versions(spark, root), "menu", _paths(root, "page_facts", "class_rules"))
    return store.current("menu", L.menu_links(spark, root).schema)


def unmatched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log the section facts that no rule classifies, once per snapshot."""
    store = _store(spark, "unmatched_log", root)
    store.refresh(lambda new: {"unmatched": reports.unmatched_rows(L.stored_classified(spark, root, new))}, lambda: _fact_versions(spark, root), "unmatched", _paths(root, "page_facts", "class_rules"))
    return store.current("unmatched", _text_schema("url", "insert_time", "group_lv1", "group_lv2", "xpath"))


def ignored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log the section facts of ignored blocks, once per snapshot."""
    store = _store(spark, "ignored_log", root)
    store.refresh(lambda new: {"ignored": reports.ignored_rows(L.stored_classified(spark, root, new))}, lambda: _fact_versions(spark, root), "ignored", _paths(root, "page_facts", "class_rules"))
    return store.current("ignored", _text_schema("url", "insert_time", "group_lv1", "group_lv2", "xpath", "value"))


def _capture_versions(captures: DataFrame, *config: DataFrame) -> DataFrame:
    # A delivery id stands for its document, so that the documents need not be read.
    return source_versions(captures.drop("html"), *config)


def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Keep a table of one usable document per page and hour."""
    captures = T.page_snapshots(spark, root)
    store = _store(spark, "documents", root)
    store.refresh(lambda new: {"documents": one_per_snapshot(of_snapshots(captures, new))}, lambda: _capture_versions(captures), "documents", _paths(root, "page_snapshots"))
    return store.current("documents", one_per_snapshot(captures).schema)


def extraction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Log leaf paths whose tag has no configured attributes, once per captured snapshot."""
    captures, attributes = T.page_snapshots(spark, root), T.tag_attributes(spark, root)

    def make(new: DataFrame) -> dict[str, DataFrame]:
        pages = one_per_snapshot(of_snapshots(captures, new), L.extraction_partitions(spark))
        return {"errors": extract_facts(pages, attributes)[1]}

    store = _store(spark, "extraction_errors", root)
    store.refresh(make, lambda: _capture_versions(captures, attributes), "errors", _paths(root, "page_snapshots", "tag_attributes"))
    return store.current("errors", _text_schema("url", "insert_time", "xpath"))


def page_side_tables(spark: SparkSession, root: str) -> DataFrame:
    """Log what the flagship job leaves out of captured pages, each kind in its own table.

    Returns all of them: target is ``unmatched`` (facts that no rule names), ``ignored`` (facts
    of ignored blocks, with values) or ``errors`` (paths that yield nothing).
    """
    captures, attributes, rules = T.page_snapshots(spark, root), T.tag_attributes(spark, root), T.class_rules(spark, root)

    def make(new: DataFrame) -> dict[str, DataFrame]:
        pages = one_per_snapshot(of_snapshots(captures, new), L.extraction_partitions(spark))
        leaves = materialize(leaf_facts(leaf_table(pages), attributes))
        c = classify(facts_only(leaves), rules)
        return {"unmatched": reports.unmatched_rows(c), "ignored": reports.ignored_rows(c), "errors": errors_only(leaves)}

    store = _store(spark, "page_side_tables", root)
    store.refresh(make, lambda: _capture_versions(captures, attributes, rules), "unmatched", _paths(root, "page_snapshots", "tag_attributes", "class_rules"))
    blocks = ("group_lv1", "group_lv2")
    columns = {"unmatched": (*SNAP, *blocks, "xpath"), "ignored": (*SNAP, *blocks, "xpath", "value"), "errors": (*SNAP, "xpath")}
    kept = []
    for target, names in columns.items():
        rows = store.current(target, _text_schema(*names)).withColumn("target", F.lit(target))
        kept.append(rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in (*SNAP, "target", *blocks, "xpath", "value"))))
    return functools.reduce(DataFrame.unionAll, kept)


def link_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue of everything the stored pages link to, as a new table in each run."""
    folder = job_folder(spark, "link_catalogue", uuid.uuid4().hex)
    found = catalogue(L.stored_classified(spark, root), T.page_routes(spark, root))
    found.write.parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)
