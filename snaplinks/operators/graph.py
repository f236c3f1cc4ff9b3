"""Link graph of captured pages: click depth from home pages by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions.urls import cut_query
from snaplinks.session import materialize


def link_edges(classified: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges between known pages, over links of any snapshot."""
    e = classified.where(F.col("datatype") == "href").select(F.col("url").alias("src"), cut_query("value").alias("dst"))
    e = e.distinct()
    return e.join(nodes.select(F.col("url").alias("dst")).distinct(), "dst").select("src", "dst")


def click_depth(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Least number of edges from any root to each reachable node: (url, depth).

    Each round joins the newest frontier to the edges and keeps nodes not reached
    before.  The loop runs on the driver once per depth level (a scalar count per
    level), never over data; every round's result is checkpointed in the shared
    folder so lineage stays short and a lost executor re-reads one round.
    """
    reached = materialize(roots.select("url").distinct().withColumn("depth", F.lit(0).cast("long")))
    frontier = reached
    d = 0
    while True:
        d += 1
        nxt = (
            frontier.select(F.col("url").alias("src")).join(edges, "src")
            .select(F.col("dst").alias("url")).distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(d).cast("long"))
        )
        nxt = materialize(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(nxt))
        frontier = nxt
    return reached
