"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.llm.batches import Scratch, map_arrow

# Links that a task joins in memory at a time.
HELD = 200_000


def _stars(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Each node of some links with the smallest node that these links reach."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for part in links:
        for u, v in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            one, other = root(u), root(v)
            if one != other:
                above[max(one, other)] = min(one, other)
    nodes = list(above)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(list(map(root, nodes)), pa.int64())], ["u", "v"])


def _contract(edges: DataFrame) -> DataFrame:
    """Join what the links within each task connect, a bounded number of links at a time."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in parts:
            held.append(part)
            n += part.num_rows
            if n >= HELD:
                yield _stars(held)
                held, n = [], 0
        yield _stars(held)

    return map_arrow(edges, run, "u long, v long")


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them; v is below u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(others).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from every linked node.

    links: two columns of longs, in either order; null ends and links of a node to itself
    are ignored.  Returns node and component for each node that is not itself the smallest
    of its component.  No group is gathered: tasks join what their own links connect, then
    minima are aggregated and joined back until nothing is left to join.  The result is a
    table of ``scratch``.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v")
    edges = scratch.stored(_contract(edges), "links")
    while not _settled(edges):
        edges = scratch.stored(_small_star(_large_star(_contract(edges))), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
