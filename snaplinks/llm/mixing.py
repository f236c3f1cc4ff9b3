"""Mix document sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight (Efraimidis and
Spirakis): the smaller the key, the earlier it is chosen.  A source whose target holds
its whole text once or more repeats in complete epochs; the rest of the target is filled
in key order up to the token budget.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.llm.batches import stored

WORDS = r"[^\x20\x09-\x0D]+"
# Documents of one source that share a sorting task.
DOCS_PER_BUCKET = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target: its weight's part of all sizes, at most ``most`` times its own.

    What a capped source cannot take is shared again among the others by weight.  Sources
    are capped in the order of size to weight, so the level at which the rest is shared
    follows from running sums.  One row per source passes through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    every = Window.partitionBy()
    upto = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = totals.withColumn("weight", weight.cast("double")).withColumn("ratio", most * F.col("source_size") / F.col("weight"))
    before = ranked.select(
        "*",
        (share * F.sum("source_size").over(every)).alias("budget"),
        F.sum("weight").over(every).alias("all_weight"),
        F.coalesce(F.sum("source_size").over(upto), F.lit(0)).alias("capped_size"),
        F.coalesce(F.sum("weight").over(upto), F.lit(0.0)).alias("capped_weight"),
    )
    level = (F.col("budget") - most * F.col("capped_size")) / (F.col("all_weight") - F.col("capped_weight"))
    levels = before.withColumn("level", level)
    shared = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(every)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(shared * F.col("weight"), most * F.col("source_size")))
    return levels.select("source", "source_size", "n_docs", target.cast("double").alias("target"))


def _filled(left: DataFrame, room: Column) -> DataFrame:
    """Mark, in key order within each source, the documents whose running size fits its room.

    A source is cut into buckets of ascending keys, so that no task sorts a whole source:
    bucket totals are summed first, then the documents inside each bucket.
    """
    bucketed = left.withColumn("_room", room)
    totals = bucketed.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    joined = bucketed.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn("_fits", F.col("_offset") + F.sum("size").over(inside) <= F.col("_room")).drop("_s", "_b", "_offset", "_room")


def mix_sources(
    sizes: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    passes: int = 3,
) -> DataFrame:
    """How often the mix takes each document, so that sources reach their target sizes.

    sizes: doc_id, source, size and quality (a positive weight; null counts as 1); other
    columns are ignored.  weights go to the sources in code-point order, null last, and
    repeat.  share: size of the mix against all sizes.  most: largest number of times a
    source is taken.  Returns one row per row of sizes: doc_id, source, size, source_size,
    target and copies.  Whole documents are taken: after the first pass in key order,
    further passes fill what room is left with documents that still fit.  Equal inputs
    give equal results.  A document of size 0 is copied with the complete epochs.
    """
    rows = sizes.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        F.greatest(F.coalesce(F.col("quality"), F.lit(1.0)).cast("double"), F.lit(1e-6)).alias("quality"),
    )
    rows = stored(rows, "mix-sizes")
    targets = source_targets(rows, weights, share, most).select(F.col("source").alias("_name"), "source_size", "n_docs", "target")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    keyed = joined.select(
        "*",
        epochs.alias("_epochs"),
        (-F.log(uniform) / F.col("quality")).alias("_key"),
    ).withColumn("_left", F.col("target") - F.col("_epochs") * F.col("source_size"))
    # Ascending in the key and about even for weights near 1.
    bucket = F.floor((1 - F.exp(-F.col("_key"))) * F.ceil(F.col("n_docs") / DOCS_PER_BUCKET)).cast("long")
    state = keyed.withColumn("_bucket", bucket).withColumn("_taken", F.lit(False))
    for _ in range(passes):
        state = stored(state, "mix-pass")
        used = state.groupBy("source").agg(F.sum(F.when(F.col("_taken"), F.col("size")).otherwise(0)).alias("_used"))
        used = used.select(F.col("source").alias("_name"), "_used")
        open_ = state.join(used, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
        free = F.col("_left") - F.col("_used")
        fits = ~F.col("_taken") & (F.col("size") > 0) & (F.col("size") <= free)
        rest = open_.filter(~fits).drop("_used")
        chosen = _filled(open_.filter(fits), free).withColumn("_taken", F.col("_fits")).drop("_fits", "_used")
        state = rest.unionByName(chosen)
    copies = F.col("_epochs") + F.col("_taken").cast("long")
    return state.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
