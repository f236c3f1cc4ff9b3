"""Approximate and sampled summaries that stay cheap at any scale.

Every summary here is a partial (map-side) aggregation or a hash-based per-row
decision, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions.urls import host_of

SNAP = ["url", "insert_time"]


def approx_distinct_hrefs(classified: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct links per host and day from mergeable HLL sketches.

    With lg_k 12 the relative standard error is about 1.6%; small groups stay in the
    sketch's exact coupon mode, so their counts are exact.  Sketches merge, so daily
    sketches can be stored and rolled up to any period without rescanning facts.
    """
    h = classified.where(F.col("datatype") == "href").select(
        host_of("url").alias("host"), F.substring("insert_time", 1, 8).alias("day"), F.col("value").alias("href")
    )
    return h.groupBy("host", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("href", lg_k)).cast("double").alias("approx_hrefs")
    )


def snapshot_size_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per url: number of snapshots and the median and 90th percentile of their sizes."""
    sizes = raw.groupBy(*SNAP).agg(F.count(F.lit(1)).alias("n"))
    g = sizes.groupBy("url").agg(
        F.count(F.lit(1)).cast("long").alias("n_snapshots"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("p"),
    )
    return g.select("url", "n_snapshots", F.col("p")[0].cast("long").alias("p50"), F.col("p")[1].cast("long").alias("p90"))


def frequent_hrefs(classified: DataFrame, snapshots: DataFrame, phi: float = 0.01) -> DataFrame:
    """Links present in at least ``phi`` of all snapshots, with their snapshot counts.

    Counts are exact: distinct (href, snapshot) pairs, then a partial count per href;
    a link in a third of all snapshots is still spread over many tasks by the first
    aggregation.  ``snapshots`` gives N, the number of distinct snapshots.
    """
    n = snapshots.select(*SNAP).distinct().count()
    pairs = classified.where(F.col("datatype") == "href").select(F.col("value").alias("href"), *SNAP).distinct()
    counts = pairs.groupBy("href").agg(F.count(F.lit(1)).cast("long").alias("n_snapshots"))
    return counts.where(F.col("n_snapshots") >= F.lit(phi * n))


def _unit_hash(*cols, seed: int) -> F.Column:
    """A uniform number in [0, 1) from the columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def review_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Stratified reproducible sample of snapshots: each one with probability ``fraction``,
    plus one snapshot for every host that got none.

    The draw is a hash of the snapshot key and the seed, so the same seed and input give
    the same rows on any cluster.  The per-host fallback is a partial ``min_by``, so a
    host with a third of all snapshots is not gathered into one task.
    """
    snaps = raw.groupBy(*SNAP).agg(F.count(F.lit(1)).cast("long").alias("n_facts"))
    snaps = snaps.select(*SNAP, host_of("url").alias("host"), "n_facts", _unit_hash("url", "insert_time", seed=seed).alias("u"))
    snaps = snaps.withColumn("selected", F.col("u") < F.lit(fraction))
    chosen = snaps.where("selected").select(*SNAP, "host", "n_facts")
    per_host = snaps.groupBy("host").agg(
        F.max("selected").alias("any_selected"),
        F.min_by(F.struct(*SNAP, "n_facts"), F.col("u")).alias("pick"),
    )
    fallback = per_host.where(~F.col("any_selected")).select(
        F.col("pick.url").alias("url"), F.col("pick.insert_time").alias("insert_time"), "host", F.col("pick.n_facts").alias("n_facts")
    )
    return chosen.unionByName(fallback)


def near_duplicate_snapshots(
    current: DataFrame, threshold: float = 0.8, num_hashes: int = 64, rows_per_band: int = 2
) -> DataFrame:
    """Pairs of snapshots of one url whose fact sets have Jaccard index >= threshold.

    Candidates come from MinHash banding: one hash per (xpath, datatype, value) fact
    (null a value of its own), one-permutation MinHash into ``num_hashes`` buckets,
    and bands of ``rows_per_band`` buckets.  Two snapshots are paired only when some
    band matches exactly, so dissimilar snapshots are never paired; with 32 bands of 2
    a pair at Jaccard 0.8 is missed with probability about 1e-14.  Each candidate's
    similarity is then computed exactly from the two sets of fact hashes, and only
    pairs at or above the threshold are reported.
    """
    fact = F.xxhash64("xpath", "datatype", F.coalesce(F.col("value"), F.lit("\u0000null")), F.col("value").isNull())
    f = current.select(*SNAP, fact.alias("h"))
    b = f.select(*SNAP, "h", F.pmod("h", F.lit(num_hashes)).alias("bucket"))
    mins = b.groupBy(*SNAP, "bucket").agg(F.min("h").alias("m"))
    bands = mins.select(*SNAP, (F.col("bucket") / rows_per_band).cast("int").alias("band"), "bucket", "m")
    band_keys = bands.groupBy(*SNAP, "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("bucket", "m")))).alias("bh")
    )
    a = band_keys.select("url", F.col("insert_time").alias("insert_time_a"), "band", "bh")
    c = band_keys.select("url", F.col("insert_time").alias("insert_time_b"), "band", "bh")
    cand = a.join(c, ["url", "band", "bh"]).where(F.col("insert_time_a") < F.col("insert_time_b")).select(
        "url", "insert_time_a", "insert_time_b"
    ).distinct()
    sets = f.groupBy(*SNAP).agg(F.array_sort(F.collect_set("h")).alias("hs"))
    sa = sets.select("url", F.col("insert_time").alias("insert_time_a"), F.col("hs").alias("ha"))
    sb = sets.select("url", F.col("insert_time").alias("insert_time_b"), F.col("hs").alias("hb"))
    p = cand.join(sa, ["url", "insert_time_a"]).join(sb, ["url", "insert_time_b"])
    inter = F.size(F.array_intersect("ha", "hb"))
    sim = inter / (F.size("ha") + F.size("hb") - inter)
    return p.select("url", "insert_time_a", "insert_time_b", sim.cast("double").alias("similarity")).where(
        F.col("similarity") >= F.lit(threshold)
    )
