"""Changes across a page's consecutive snapshots, and lifetimes of links and values.

A url's snapshots are its distinct insert_time values in time order; a snapshot's
previous one is the url's greatest earlier key.  Set differences between a snapshot
and its previous one are computed without pairing rows: each member of the earlier
set is re-keyed to the later snapshot, both sides are unioned, and one aggregation
per (snapshot, member) tells which side it came from.  That is one shuffle with
map-side combine, and it never joins a snapshot's rows with another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.operators.common import snapshots_with_neighbours

SNAPSHOT = ["url", "insert_time"]


def _both_sides(members: DataFrame, snaps: DataFrame, member_cols: list[str], carry: list[str] = ()) -> DataFrame:
    """Per (url, later snapshot, member): flags for presence now and in the previous one.

    ``members`` has (url, insert_time, *member_cols, *carry).  Carried columns are
    returned as structs ``cur`` and ``prev`` (null when absent on that side).
    """
    nxt = snaps.select("url", "insert_time", "next_insert_time")
    payload = F.struct(*carry) if carry else F.lit(True)
    cur = members.select("url", "insert_time", *member_cols, payload.alias("cur"))
    prev = (
        members.join(nxt, SNAPSHOT)
        .where(F.col("next_insert_time").isNotNull())
        .select("url", F.col("next_insert_time").alias("insert_time"), *member_cols, payload.alias("prev"))
    )
    cur_type = cur.schema["cur"].dataType
    cur = cur.withColumn("prev", F.lit(None).cast(prev.schema["prev"].dataType))
    prev = prev.withColumn("cur", F.lit(None).cast(cur_type)).select(*cur.columns)
    u = cur.unionByName(prev)
    return u.groupBy("url", "insert_time", *member_cols).agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )


def link_changes(hrefs: DataFrame, keys: DataFrame) -> DataFrame:
    """Links added to or removed from each snapshot relative to the previous one.

    ``hrefs``: (url, insert_time, href) rows of cleaned current facts; ``keys``:
    (url, insert_time) of every stored snapshot, which defines the previous one.
    """
    snaps = snapshots_with_neighbours(keys)
    members = hrefs.select("url", "insert_time", "href").distinct()
    both = _both_sides(members, snaps, ["href"])
    with_prev = snaps.where(F.col("prev_insert_time").isNotNull()).select(*SNAPSHOT, "prev_insert_time")
    changed = both.where(F.col("cur").isNull() | F.col("prev").isNull())
    return changed.join(with_prev, SNAPSHOT).select(
        "url", "insert_time", "prev_insert_time", "href",
        F.when(F.col("prev").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def page_structure_drift(raw: DataFrame) -> DataFrame:
    """Per snapshot: paths now, added and removed since the previous one, and Jaccard."""
    snaps = snapshots_with_neighbours(raw.select(*SNAPSHOT))
    members = raw.select("url", "insert_time", "xpath").distinct()
    both = _both_sides(members, snaps, ["xpath"])
    agg = both.groupBy(*SNAPSHOT).agg(
        F.sum(F.col("cur").isNotNull().cast("long")).alias("n_paths"),
        F.sum((F.col("cur").isNotNull() & F.col("prev").isNull()).cast("long")).alias("n_added"),
        F.sum((F.col("cur").isNull() & F.col("prev").isNotNull()).cast("long")).alias("n_removed"),
        F.sum((F.col("cur").isNotNull() & F.col("prev").isNotNull()).cast("long")).alias("n_shared"),
        F.count(F.lit(1)).alias("n_union"),
    )
    with_prev = snaps.where(F.col("prev_insert_time").isNotNull()).select(*SNAPSHOT, "prev_insert_time")
    return agg.join(with_prev, SNAPSHOT).select(
        "url", "insert_time", "prev_insert_time", "n_paths", "n_added", "n_removed",
        (F.col("n_shared") / F.col("n_union")).cast("double").alias("jaccard"),
    )


def fact_changes(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Attribute values added, removed or changed between consecutive snapshots."""
    snaps = snapshots_with_neighbours(keys)
    members = current.select("url", "insert_time", "xpath", "datatype", "value")
    both = _both_sides(members, snaps, ["xpath", "datatype"], carry=["value"])
    with_prev = snaps.where(F.col("prev_insert_time").isNotNull()).select(*SNAPSHOT, "prev_insert_time")
    change = (
        F.when(F.col("prev").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(~F.col("cur.value").eqNullSafe(F.col("prev.value")), F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(with_prev, SNAPSHOT)
        .select(
            "url", "insert_time", "prev_insert_time", "xpath", "datatype", "change",
            F.col("prev.value").alias("old_value"), F.col("cur.value").alias("new_value"),
        )
    )


def fact_value_history(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Validity intervals of every (url, xpath, datatype) value across snapshots.

    A version is a maximal run of consecutive snapshots of the url holding the pair
    with the same value; it is valid from its first snapshot until the url's next
    snapshot after the run (null when the run reaches the url's last snapshot).
    The window runs per (url, xpath, datatype), so one busy page spreads over tasks.
    """
    snaps = snapshots_with_neighbours(keys)
    d = current.join(snaps.select(*SNAPSHOT, "snap_no"), SNAPSHOT)
    w = Window.partitionBy("url", "xpath", "datatype").orderBy("snap_no")
    brk = (
        (F.lag("snap_no").over(w) != F.col("snap_no") - 1)
        | ~F.lag("value").over(w).eqNullSafe(F.col("value"))
    )
    d = d.withColumn("_b", F.coalesce(brk, F.lit(True)).cast("int"))
    d = d.withColumn("_run", F.sum("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = d.groupBy("url", "xpath", "datatype", "_run").agg(
        F.min("insert_time").alias("valid_from"),
        F.max("snap_no").alias("_last"),
        F.first("value").alias("value"),
    )
    nxt = snaps.select("url", (F.col("snap_no") - 1).alias("_last"), F.col("insert_time").alias("valid_to"))
    return runs.join(nxt, ["url", "_last"], "left").select(
        "url", "xpath", "datatype", "valid_from", "valid_to", "value"
    )


def link_lifetimes(classified: DataFrame) -> DataFrame:
    """For every (url, href): first and last snapshot, snapshots and paths carrying it."""
    h = classified.where(F.col("datatype") == "href").select("url", F.col("value").alias("href"), "insert_time", "xpath")
    return h.groupBy("url", "href").agg(
        F.min("insert_time").alias("first_seen"),
        F.max("insert_time").alias("last_seen"),
        F.count_distinct("insert_time").cast("long").alias("n_snapshots"),
        F.count_distinct("xpath").cast("long").alias("n_paths"),
    )


def top_persistent_links(lifetimes_df: DataFrame, k: int = 10) -> DataFrame:
    """Each url's k links seen in the most snapshots (ties by href).

    ``row_number() <= k`` is planned as a window group limit, which keeps at most k
    rows per url on each map task before the shuffle.
    """
    w = Window.partitionBy("url").orderBy(F.col("n_snapshots").desc(), F.col("href").asc())
    return (
        lifetimes_df.select("url", "href", "n_snapshots", F.row_number().over(w).cast("long").alias("rank"))
        .where(F.col("rank") <= k)
        .select("url", "rank", "href", "n_snapshots")
    )


def menu_label_history(menu: DataFrame) -> DataFrame:
    return menu.groupBy("url", "group_lv2").agg(
        F.min("insert_time").alias("first_seen"),
        F.max("insert_time").alias("last_seen"),
        F.count_distinct("insert_time").cast("long").alias("n_snapshots"),
        F.max("key_gp2").cast("long").alias("max_items"),
    )


def new_block_report(unmatched: DataFrame) -> DataFrame:
    return unmatched.groupBy("url", "group_lv1").agg(
        F.min("insert_time").alias("first_seen"),
        F.max("insert_time").alias("last_seen"),
        F.count_distinct("insert_time").cast("long").alias("n_snapshots"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("xpath").alias("sample_xpath"),
    )


def links_as_of_keys(keys: DataFrame, as_of: str) -> DataFrame:
    """Each url's greatest snapshot key not after ``as_of``."""
    return keys.where(F.col("insert_time") <= F.lit(as_of)).groupBy("url").agg(F.max("insert_time").alias("insert_time"))


def promotion_periods(named: DataFrame, keys: DataFrame) -> DataFrame:
    """From when to when each page showed a link in a named section, and its best place there.

    named: rows of ``section_names``; keys: (url, insert_time) of all stored snapshots.  A
    period is a run of consecutive snapshots of the page; a link that returns starts a new one.
    """
    place = F.row_number().over(Window.partitionBy("url", "insert_time", "section").orderBy("pos"))
    shown = named.where(F.col("datatype") == "href").withColumn("place", place)
    per_snapshot = shown.groupBy("url", "insert_time", "section", F.col("value").alias("target")).agg(F.min("place").alias("place"))
    numbered = per_snapshot.join(snapshots_with_neighbours(keys).select("url", "insert_time", "snap_no"), ["url", "insert_time"])
    link = ["url", "section", "target"]
    run = F.col("snap_no") - F.row_number().over(Window.partitionBy(*link).orderBy("snap_no"))
    return numbered.withColumn("run", run).groupBy(*link, "run").agg(
        F.min("insert_time").alias("shown_from"), F.max("insert_time").alias("shown_to"),
        F.count(F.lit(1)).alias("n_snapshots"), F.min("place").cast("long").alias("best_place"),
    ).drop("run")
