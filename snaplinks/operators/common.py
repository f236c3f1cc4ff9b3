"""Helpers shared by the operators: size-checked config joins and snapshot order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.config import CONFIG_BROADCAST_LIMIT, CONFIG_INLINE_LIMIT

SNAPSHOT = ("url", "insert_time")


class ConfigTooLarge(ValueError):
    pass


def bounded_rows(df: DataFrame, limit: int = CONFIG_INLINE_LIMIT) -> list:
    """Collect a small config table, after proving it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ConfigTooLarge(f"config table has more than {limit} rows")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = CONFIG_BROADCAST_LIMIT) -> DataFrame:
    """Broadcast a config table when it is proven small; otherwise leave it to a shuffle join."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def first_match(conditions: list[tuple[Column, Column]], default: Column | None = None) -> Column:
    """Value of the first true condition, in list order."""
    if not conditions:
        return default if default is not None else F.lit(None)
    expr = None
    for cond, val in conditions:
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(default) if default is not None else expr


def snapshots_with_neighbours(keys: DataFrame) -> DataFrame:
    """Distinct snapshots of each url with the previous and next snapshot keys.

    ``keys`` holds (url, insert_time) rows, repeats allowed.  The window runs over
    one url's distinct snapshot keys only (one row per capture hour), never over facts.
    """
    snaps = keys.select(*SNAPSHOT).distinct()
    w = Window.partitionBy("url").orderBy("insert_time")
    return snaps.select(
        "url",
        "insert_time",
        F.lag("insert_time").over(w).alias("prev_insert_time"),
        F.lead("insert_time").over(w).alias("next_insert_time"),
        F.row_number().over(w).alias("snap_no"),
    )
