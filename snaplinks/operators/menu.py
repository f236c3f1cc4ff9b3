"""Menu branch: navigation menu items of each snapshot, pivoted to one row per item.

Menu facts are classified facts with a fragment class (sub_class).  Within a menu
(snapshot and sub_class) repeated values are thinned: a path holding a single fact
whose value recurs in the menu is dropped, and where a path repeats a value only its
innerHTML row stays (both judged on counts taken before either filter).  The menu's
label joins its shallowest innerHTML values with '_' in plain path order; items are
numbered per label in natural path order; each item pivots to its link and caption.
Every window is partitioned by the snapshot plus more columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.config import CELL_SEP, DEFAULT_LINK_PARAMS, MENU_DATATYPES, LinkParams
from snaplinks.functions.paths import natural_key, path_depth

SNAP = ["url", "insert_time"]
MENU_COLUMNS = ("url", "insert_time", "pivot_class", "group_lv2", "key_gp2", "href", "text")


def menu_rows(classified: DataFrame) -> DataFrame:
    """Menu facts with their label and item number, before the pivot."""
    m = classified.where((F.col("branch") == "menu") & F.col("datatype").isin(*MENU_DATATYPES)).select(
        *SNAP, "xpath", "datatype", "value", "sub_class"
    )
    m = m.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy(*SNAP, "xpath", "value")).alias("cnt_value"),
        F.count(F.lit(1)).over(Window.partitionBy(*SNAP, "xpath")).alias("cnt_xpath"),
        F.count(F.lit(1)).over(Window.partitionBy(*SNAP, "sub_class", "value")).alias("cnt_group_value"),
    )
    m = m.where(~((F.col("cnt_group_value") >= 2) & (F.col("cnt_xpath") == 1)))
    m = m.where((F.col("cnt_value") == 1) | (F.col("datatype") == "innerHTML"))
    w_menu = Window.partitionBy(*SNAP, "sub_class")
    m = m.withColumn("depth", path_depth("xpath")).withColumn("min_depth", F.min("depth").over(w_menu))
    item = F.when((F.col("depth") == F.col("min_depth")) & (F.col("datatype") == "innerHTML"), F.struct("xpath", "value"))
    m = m.withColumn("_lab", F.array_sort(F.collect_list(item).over(w_menu)))
    label = F.when(F.size("_lab") > 0, F.array_join(F.transform("_lab", lambda s: s["value"]), "_"))
    m = m.withColumn("label", label).where(F.col("label").isNotNull()).drop("_lab")
    w_item = Window.partitionBy(*SNAP, "label").orderBy(natural_key("xpath"), "xpath")
    return m.withColumn("key_gp2", F.dense_rank().over(w_item).cast("long"))


def ordered_cell(datatype: str, order: list[str]) -> F.Column:
    """Values of one datatype, each followed by '||', concatenated in ``order``; '' if none."""
    item = F.when(
        F.col("datatype") == datatype,
        F.struct(*[F.col(c) for c in order], F.concat("value", F.lit(CELL_SEP)).alias("v")),
    )
    return F.array_join(F.array_sort(F.collect_list(item)).getField("v"), "")


def pivot_menu(rows: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    def cell(dt):
        return ordered_cell(dt, ["xpath"])

    g = rows.groupBy(*SNAP, F.col("label").alias("group_lv2"), "key_gp2").agg(
        cell("href").alias("href"), cell("innerHTML").alias("text")
    )
    return g.select(*SNAP, F.lit(params.menu_class).alias("pivot_class"), "group_lv2", "key_gp2", "href", "text")


def menu_links(classified: DataFrame, params: LinkParams = DEFAULT_LINK_PARAMS) -> DataFrame:
    """One row per (snapshot, menu label, item): the item's link and caption, each + '||'."""
    return pivot_menu(menu_rows(classified), params).select(*MENU_COLUMNS)
