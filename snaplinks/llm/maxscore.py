"""Exact search for the highest inner products, by the bounds of MaxScore.

Vectors become integers and are packed into shards; a component is a term and a shard's
largest and smallest values of it bound what the term can add to a score.  For each query,
the terms with the largest bounds are essential: the others alone cannot reach the current
threshold.  Essential terms are added up for all vectors of a shard, the others are probed
only for vectors that can still enter the result.  The shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.llm.batches import map_arrow, stored

SHARD = 1 << 15
# Vectors of a shard that are searched first, to find a threshold for the rest.
FIRST = 2048
# Terms probed between two looks at which vectors are still competitive.
PROBED = 6


def _packed(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """Vectors as integers, up to ``size`` in a row, in ascending order of id."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for part in parts:
            ids, lists = part.column(0).to_numpy(), part.column(1)
            widths = np.diff(lists.offsets.to_numpy())
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            table = np.zeros((len(ids), max(widths, default=0)))
            table[np.arange(table.shape[1])[None, :] < widths[:, None]] = values
            order = np.argsort(ids, kind="stable")
            for i in range(0, len(ids), size):
                rows = order[i : i + size]
                arrays = [[shard], [table.shape[1]], [ids[rows].astype("<i8").tobytes()], [table[rows].astype("<f8").tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, t) for a, t in zip(arrays, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["shard", "width", "ids", "vectors"],
                )
                shard += 1

    return map_arrow(vectors, run, "shard long, width int, ids binary, vectors binary")


def _unpacked(ids: pa.Scalar, vectors: pa.Scalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids.as_buffer(), "<i8")
    return found, np.frombuffer(vectors.as_buffer(), "<f8").reshape(len(found), width)


def search_shard(query: np.ndarray, own: int, ids: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """The k best (score, id) of a shard for one query, ties to the smaller id.

    terms: the shard's values by component, vectors in ascending order of id; low and high:
    the smallest and largest value of each component.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0.0]])  # most that the terms from here on add
    gains = np.concatenate([np.cumsum(np.maximum(bounds[order], 0)[::-1])[::-1], [0.0]])
    best_ids, best, threshold = np.zeros(0, np.int64), np.zeros(0), -np.inf
    for start, stop in ((0, FIRST), (FIRST, len(ids))):
        if start >= len(ids):
            break
        essential = int(np.argmax(gains <= threshold)) if threshold > 0 else len(order)
        chosen = order[:essential]
        scores = query[chosen] @ terms[chosen, start:stop]
        alive = np.arange(start, min(stop, len(ids)))
        done = essential
        while True:
            near = scores + rest[done] > threshold
            alive, scores = alive[near], scores[near]
            if done == len(order) or not len(alive):
                break
            probed = order[done : done + PROBED]
            scores = scores + query[probed] @ terms[np.ix_(probed, alive)]
            done += len(probed)
        other = ids[alive] != own
        best, best_ids = np.concatenate([best, scores[other]]), np.concatenate([best_ids, ids[alive[other]]])
        if len(best) > k:
            least = np.partition(best, len(best) - k)[len(best) - k]
            near = best >= least
            best, best_ids = best[near], best_ids[near]
        first = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[first], best_ids[first]
        if len(best) == k:
            threshold = best[-1]
    return best, best_ids


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """For each query the k vectors with the highest inner product of integer vectors.

    queries, vectors: vec_id and embedding; other columns are ignored.  Components become
    floor(scale * x); scores must stay below 2**53.  Vectors that are null or hold a null
    or non-finite component, and rows without id, take no part; a shorter vector counts as
    filled up with zeros.  A query is not compared with vectors of its own id.  Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    """
    finite = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    usable = [d.select(F.col("vec_id").cast("long"), "embedding").filter(finite) for d in (queries, vectors)]
    blocks, shards = (stored(_packed(d, scale, size), "vectors") for d, size in zip(usable, (SHARD // 16, SHARD)))
    lanes = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = shards.withColumn("lane", F.pmod(F.xxhash64("shard"), lanes))
    # Every lane with shards gets all queries.
    asked = blocks.select(F.col("width").alias("_width"), F.col("ids").alias("_ids"), F.col("vectors").alias("_vectors"))
    asked = asked.crossJoin(F.broadcast(shards.select("lane").distinct()))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for width, ids, values, own_width, own_ids, own_values in zip(*part.columns):
                found, table = _unpacked(ids, values, width.as_py())
                own, asking = _unpacked(own_ids, own_values, own_width.as_py())
                shared = min(table.shape[1], asking.shape[1])
                terms = np.ascontiguousarray(table[:, :shared].T)
                low, high = terms.min(axis=1), terms.max(axis=1)
                made = [search_shard(q[:shared], i, found, terms, low, high, k) for i, q in zip(own.tolist(), asking)]
                arrays = [
                    pa.array(np.repeat(own, [len(m[0]) for m in made])),
                    pa.array(np.concatenate([m[1] for m in made])),
                    pa.array(np.concatenate([m[0] for m in made]).astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    # The copies for all lanes are far larger than the stored queries, so they are never broadcast.
    pairs = shards.join(asked.hint("merge"), "lane").select("width", "ids", "vectors", "_width", "_ids", "_vectors")
    found = map_arrow(pairs, run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
