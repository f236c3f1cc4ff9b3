"""Section branch: non-menu blocks of each snapshot, named and pivoted to items.

Steps, all within one snapshot and in an explicit row order ``ord`` (natural path
order, then datatype):

1. Drop rows without a class and rows of ignored blocks (they go to the logs).
2. An image's alt row moves to its parent path when the parent has a row of its own.
3. innerHTML and alt become text; values of the split datatypes are cut at '?'.
4. Keep the first row of each (class, value); number items with the run counter over
   (class, group_lv2).
5. Heading rows (sub_xpath ending in h3 or h4) name their class and are removed; a
   class with several headings has its rows once per heading.
6. Tab strips (classes containing the tab marker) become '<heading>_<item>'; their
   panels '<strip>_<n>' become '<strip heading>_<n>', so a tab and its panel share a
   section.  A strip without a heading uses its class name as the heading.
7. Keep the first row of each (section, value); in a section with as many distinct
   values as datatypes (and more than one), every row takes the section's least
   group_lv2, which puts a caption and its link on one item; renumber and pivot.

Lookups of another key (a parent path, a parent class) use a window partitioned by
a "probe" column, so no step joins the snapshot with itself or shuffles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.config import DEFAULT_LINK_PARAMS, MAIN_DATATYPES, LinkParams
from snaplinks.functions.paths import natural_key, parent_path
from snaplinks.functions.urls import split_query
from snaplinks.operators.menu import ordered_cell
from snaplinks.operators.ordering import first_per_group, run_counter

SNAP = ["url", "insert_time"]
SECTION_COLUMNS = ("url", "insert_time", "pivot_class", "group_lv2", "key_gp2", "href", "text")
_SUFFIX = r"_[0-9]+$"


def kept_main_rows(classified: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    c = F.col("class_name")
    return classified.where(
        (F.col("branch") == "main") & F.col("datatype").isin(*MAIN_DATATYPES)
        & c.isNotNull() & (c != "") & (c != F.lit(params.ignore_word))
    ).select(*SNAP, "xpath", "datatype", "group_lv1", "group_lv2", "sub_xpath", "value", "class_name")


def section_rows(classified: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    """Section rows with pivot_class, pivot group and item number, before the pivot."""
    m = kept_main_rows(classified, params)
    w_doc = Window.partitionBy(*SNAP).orderBy(natural_key("xpath"), "xpath", "datatype")
    m = m.withColumn("ord", F.row_number().over(w_doc))

    # An alt row moves to its parent path when that path has rows of its own.
    is_alt = F.col("datatype") == "alt"
    m = m.withColumn("_probe", F.when(is_alt, parent_path("xpath")).otherwise(F.col("xpath")))
    has_parent = F.max((~is_alt).cast("int")).over(Window.partitionBy(*SNAP, "_probe")) == 1
    m = m.withColumn("xpath", F.when(is_alt & has_parent, F.col("_probe")).otherwise(F.col("xpath"))).drop("_probe")

    m = m.withColumn("datatype", F.when(F.col("datatype").isin("innerHTML", "alt"), F.lit("text")).otherwise(F.col("datatype")))
    head, tail = split_query("value")
    cut = F.col("datatype").isin(*params.split_datatypes)
    m = m.withColumn("sub_url", F.when(cut, tail).otherwise(F.lit(""))).withColumn(
        "value", F.when(cut, head).otherwise(F.col("value"))
    )

    m = m.withColumn("_rn", F.row_number().over(Window.partitionBy(*SNAP, "class_name", "value").orderBy("ord")))
    m = m.where("_rn = 1").drop("_rn")
    m = run_counter(m, SNAP, ["class_name", "group_lv2"], ["ord"], "item_no")

    is_head = F.col("sub_xpath").rlike(params.heading_pattern)
    m = m.withColumn("is_heading", is_head)
    w_class = Window.partitionBy(*SNAP, "class_name")
    m = m.withColumn("own_heads", F.array_sort(F.collect_list(F.when(is_head, F.struct("ord", "value"))).over(w_class)))
    has_marker = F.col("class_name").contains(params.tab_marker)
    has_own = F.size("own_heads") > 0
    is_panel = has_marker & ~has_own & F.col("class_name").rlike(_SUFFIX)
    m = m.withColumn("_is_panel", is_panel).withColumn(
        "_probe", F.when(F.col("_is_panel"), F.regexp_replace("class_name", _SUFFIX, "")).otherwise(F.col("class_name"))
    )
    first_head = F.min(F.when(F.col("is_heading") & (F.col("class_name") == F.col("_probe")), F.struct("ord", "value")))
    m = m.withColumn("_parent_head", first_head.over(Window.partitionBy(*SNAP, "_probe")).getField("value"))

    rows = m.where(~F.col("is_heading")).select(
        "*", F.explode_outer("own_heads").alias("_h")
    ).withColumn("heading", F.col("_h.value")).withColumn("hord", F.coalesce(F.col("_h.ord"), F.lit(0)))
    suffix = F.substring_index(F.col("class_name"), "_", -1)
    n = F.col("item_no").cast("string")
    pivot_class = (
        F.when(has_marker & F.col("heading").isNotNull(), F.concat("heading", F.lit("_"), n))
        .when(F.col("_is_panel") & F.col("_parent_head").isNotNull(), F.concat("_parent_head", F.lit("_"), suffix))
        .when(has_marker & ~F.col("_is_panel"), F.concat("class_name", F.lit("_"), n))
        .when(F.col("heading").isNotNull(), F.col("heading"))
        .otherwise(F.col("class_name"))
    )
    rows = rows.withColumn("pivot_class", pivot_class).drop("_h", "own_heads", "_probe", "_parent_head", "_is_panel")

    rows = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*SNAP, "pivot_class", "value").orderBy("ord", "hord"))
    ).where("_rn = 1").drop("_rn")
    w_sec = Window.partitionBy(*SNAP, "pivot_class")
    n_values = F.size(F.collect_set("value").over(w_sec))
    n_types = F.size(F.collect_set("datatype").over(w_sec))
    least_g2 = F.min("group_lv2").over(w_sec)
    rows = rows.withColumn("_q", (n_values == n_types) & (n_values > 1)).withColumn("_least", least_g2)
    rows = rows.withColumn(
        "pivot_group_lv2",
        F.when(F.col("_q") & (F.col("_least") != ""), F.col("_least")).otherwise(F.col("group_lv2")),
    ).drop("_q", "_least")
    return run_counter(rows, SNAP, ["pivot_class", "pivot_group_lv2"], ["ord", "hord"], "key_gp2")


def section_names(classified: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    """Every classified section fact with the name its section shows on the page.

    All rows on the path of an image with alt text move to its parent path, if that has
    rows.  Headings name the rows of their class, once per heading; an empty heading leaves
    the class name.  In a tab strip the item number follows the heading, and a panel
    ``<strip>_<n>`` takes the first heading of its strip.  ``pos`` numbers a snapshot's
    rows in page order.
    """
    m = kept_main_rows(classified, params)
    m = m.withColumn("ord", F.row_number().over(Window.partitionBy(*SNAP).orderBy(natural_key("xpath"), "xpath", "datatype")))
    # Each row stands for its own path; one that may move also asks for the parent path.
    m = m.withColumn("_alt", F.max(F.col("datatype") == "alt").over(Window.partitionBy(*SNAP, "xpath")))
    own, parent = (F.struct(path.alias("path"), F.lit(there).alias("there")) for path, there in ((F.col("xpath"), True), (parent_path("xpath"), False)))
    m = m.select("*", F.explode(F.when(F.col("_alt"), F.array(own, parent)).otherwise(F.array(own))).alias("_p"))
    m = m.withColumn("_there", F.max("_p.there").over(Window.partitionBy(*SNAP, "_p.path")))
    m = m.where(F.col("_alt") != F.col("_p.there")).withColumn("xpath", F.when(F.col("_there"), F.col("_p.path")).otherwise(F.col("xpath")))
    m = m.drop("_alt", "_p", "_there")

    text = F.when(F.col("datatype").isin("innerHTML", "alt"), "text").otherwise(F.col("datatype"))
    m = m.withColumn("datatype", text).withColumn("value", split_query("value")[0])
    m = first_per_group(m, [*SNAP, "class_name", "value"], ["ord"])
    m = run_counter(m, SNAP, ["class_name", "group_lv2"], ["ord"], "n")

    heading = F.when(F.col("sub_xpath").rlike(params.heading_pattern), F.struct("ord", "value"))
    m = m.withColumn("_own", heading).withColumn("_heads", F.array_sort(F.collect_list("_own").over(Window.partitionBy(*SNAP, "class_name"))))
    # A panel without headings looks at its strip's.
    in_strip = F.col("class_name").contains(params.tab_marker)
    is_panel = in_strip & (F.size("_heads") == 0) & F.col("class_name").rlike(_SUFFIX)
    m = m.withColumn("_strip", F.when(is_panel, F.regexp_replace("class_name", _SUFFIX, "")).otherwise(F.col("class_name")))
    m = m.withColumn("_first", F.min("_own").over(Window.partitionBy(*SNAP, "_strip"))["value"])

    rows = m.where("_own is null").select("*", F.explode_outer("_heads").alias("_head"))
    name = F.nullif("_head.value", F.lit(""))
    panel = F.when(F.col("_strip") != F.col("class_name"), F.concat(F.nullif("_first", F.lit("")), F.regexp_extract("class_name", _SUFFIX, 0)))
    named = F.when(in_strip, F.coalesce(F.concat(name, F.lit("_"), "n"), panel)).otherwise(name)
    rows = rows.select(*SNAP, "ord", F.coalesce("_head.ord", F.lit(0)).alias("_h"), "class_name", F.coalesce(named, "class_name").alias("section"), "group_lv2", "xpath", "datatype", "value")
    rows = first_per_group(rows, [*SNAP, "section", "value"], ["ord", "_h"])
    pos = F.row_number().over(Window.partitionBy(*SNAP).orderBy("ord", "_h")).cast("long")
    return rows.select(*SNAP, pos.alias("pos"), "class_name", "section", "group_lv2", "xpath", "datatype", "value")


def pivot_sections(rows: DataFrame) -> DataFrame:
    g = rows.groupBy(*SNAP, "pivot_class", F.col("pivot_group_lv2").alias("group_lv2"), "key_gp2").agg(
        ordered_cell("href", ["ord", "hord"]).alias("href"), ordered_cell("text", ["ord", "hord"]).alias("text")
    )
    return g.select(*SECTION_COLUMNS)


def section_links(classified: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    """One row per (snapshot, section, group, item) with its links and texts, each + '||'."""
    return pivot_sections(section_rows(classified, params))
