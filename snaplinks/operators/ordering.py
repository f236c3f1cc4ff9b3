"""Order-dependent helpers: natural rank, first row per group and the run counter.

Row order carries meaning in the link jobs (items are numbered in path order), and
Spark keeps no row order, so every helper takes an explicit order column and works
within one snapshot (url, insert_time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.functions.paths import natural_key

SNAPSHOT = ["url", "insert_time"]


def natural_rank(facts: DataFrame, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Rank each snapshot's distinct paths from 0 in natural order (li[2] before li[10])."""
    paths = facts.select(*scope, "xpath").distinct()
    w = Window.partitionBy(*scope).orderBy(natural_key("xpath"), "xpath")
    return paths.select(*scope, "xpath", (F.row_number().over(w) - 1).cast("long").alias("rank"))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each group in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def run_counter(
    df: DataFrame, scope: Sequence[str], group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows within runs of equal ``group`` values, walking ``order`` in ``scope``.

    The counter is 1 on a row whose group columns differ from the previous row's,
    rises by one when the path differs from the previous row's, and holds when it
    does not.  A group that comes back later starts again at 1, which is why this is
    not a dense rank: a running sum of group breaks gives a run id, and a running sum
    of path changes within the run gives the counter.
    """
    w = Window.partitionBy(*scope).orderBy(*order)
    prev_same_group = F.lit(True)
    for g in group:
        prev_same_group = prev_same_group & F.lag(F.col(g)).over(w).eqNullSafe(F.col(g))
    first = F.row_number().over(w) == 1
    brk = (first | ~prev_same_group).cast("int")
    path_change = (~F.lag(F.col("xpath")).over(w).eqNullSafe(F.col("xpath"))).cast("int")
    d = df.withColumn("_brk", brk).withColumn("_pc", F.when(F.col("_brk") == 1, 1).otherwise(path_change))
    d = d.withColumn("_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy(*scope, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn(name, F.sum("_pc").over(wr).cast("long")).drop("_brk", "_pc", "_run")
