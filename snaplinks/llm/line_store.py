"""Remove lines that many documents share, with a store that can forget documents again.

The exact side of the store is a log of references: one row per document and line key,
+1 when the document is added and -1 when it is deleted.  Its sums give the documents that
hold a line.  Lines held often enough to be dropped also stand in cuckoo filters, one per
shard of the key space, which follow the counts by insertions and deletions.  Documents
are tested against the filters first; only lines that may be repeated are looked up in the
exact counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplinks.llm.batches import LOWER, id_and_text, map_arrow, new_folder
from snaplinks.llm.cuckoo import CuckooFilter

REFERENCES = "doc_id long, shard int, key long, tail long, delta int"
FILTERS = "version int, shard int, filter binary"
# Filters are handed to the tasks up to this size; beyond it all lines are looked up exactly.
FILTER_BYTES = 64 << 20


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, in lower case (A-Z)."""
    return line.strip().translate(LOWER)


def key_hashes(keys: list[bytes]) -> np.ndarray:
    """128 bits per key, as two unsigned 64-bit columns."""
    digests = b"".join(map(xxhash.xxh3_128_digest, keys))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


class LineStore:
    """The lines of added documents, in a folder of its own.

    shards: parts of the key space, each with one filter; as many as the session has
    shuffle partitions unless given.  min_chars: shortest key that
    counts, in characters.  min_docs: documents that must hold a line before it is dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 0, min_chars: int = 20, min_docs: int = 3):
        self.spark, self.folder = spark, folder
        self.shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.min_chars, self.min_docs = min_chars, min_docs
        self.version = 0
        self.spark.createDataFrame([], REFERENCES).write.parquet(self._references())
        self.spark.createDataFrame([], FILTERS).write.parquet(self._filters())

    def _references(self) -> str:
        return os.path.join(self.folder, "references")

    def _filters(self, version: int = 0) -> str:
        return os.path.join(self.folder, f"filters-{version}")

    def _lines(self, docs: DataFrame, delta: int) -> DataFrame:
        """One row per document and distinct key; a document without id holds none."""
        shards, least = self.shards, self.min_chars

        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                owners, keys = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    distinct = {line_key(line) for line in text.as_py().split(b"\n") if len(line) >= least}
                    long = [k for k in distinct if len(k) >= least and len(k.decode("utf-8", "replace")) >= least]
                    owners += [doc_id] * len(long)
                    keys += long
                hashes = key_hashes(keys)
                arrays = [
                    pa.array(owners, pa.int64()),
                    pa.array((hashes[:, 0] % np.uint64(shards)).astype(np.int32)),
                    pa.array(hashes[:, 0].view(np.int64)),
                    pa.array(hashes[:, 1].view(np.int64)),
                    pa.array(np.full(len(keys), delta, np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "shard", "key", "tail", "delta"])

        return map_arrow(id_and_text(docs).filter("doc_id is not null"), run, REFERENCES)

    def repeated(self) -> DataFrame:
        """Exact counts of the lines to drop: shard, key, tail, n_docs and last_doc."""
        log = self.spark.read.schema(REFERENCES).parquet(self._references())
        held = log.groupBy("shard", "key", "tail", "doc_id").agg(F.sum("delta").alias("n")).filter("n > 0")
        counts = held.groupBy("shard", "key", "tail").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        return counts.filter(F.col("n_docs") >= self.min_docs)

    def _change(self, docs: DataFrame, delta: int) -> None:
        before = self.repeated().select("shard", "key", "tail") if self.version else None
        if before is not None:
            folder = os.path.join(self.folder, f"repeated-{self.version}")
            before.write.parquet(folder)
            before = self.spark.read.parquet(folder)
        self._lines(docs, delta).write.mode("append").parquet(self._references())
        now = self.repeated().select("shard", "key", F.lit(1).alias("change"), "tail")
        if before is not None:
            both = now.unionByName(before.withColumn("change", F.lit(-1)))
            now = both.groupBy("shard", "key", "tail").agg(F.sum("change").alias("change"))
        changes = now.select("shard", "key", F.col("change").cast("int").alias("change"))
        version = self.version + 1

        def updated(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            keys = new["key"].to_numpy(np.int64).view(np.uint64)
            added, gone = keys[new["change"] > 0], keys[new["change"] < 0]
            held = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else None
            if held:
                for k in gone.tolist():
                    held.delete(k)
            # A filter that is too full for the added keys is made anew, larger, from all repeated keys.
            if not held or not all(map(held.insert, added.tolist())):
                held = CuckooFilter.of(keys[new["change"] >= 0])
            return pd.DataFrame({"version": [version], "shard": [key[0]], "filter": [held.to_bytes()]})

        old = self.spark.read.schema(FILTERS).parquet(self._filters(self.version))
        made = old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(updated, FILTERS)
        made.write.parquet(self._filters(version))
        self.version = version

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents (doc_id and text); each id is added once."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Forget documents that were added with the same text."""
        self._change(docs, -1)

    def _known(self) -> dict[int, bytes] | None:
        """The filters by shard, or None if they are too large for every task."""
        made = self.spark.read.schema(FILTERS).parquet(self._filters(self.version))
        size = made.agg(F.sum(F.octet_length("filter"))).first()[0]
        if size is not None and size > FILTER_BYTES:
            return None
        return {r.shard: bytes(r.filter) for r in made.collect()}

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents without the lines that ``min_docs`` or more stored documents hold.

        Such a line stays only in the stored document with the largest id.  Returns one row
        per row of docs: doc_id, n_lines, n_dropped and text (the other lines, joined by a
        line feed).  A null or empty text is one empty line.  A document without id keeps
        none of the repeated lines.
        """
        known, shards, least = self._known(), self.shards, self.min_chars

        def candidates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {s: CuckooFilter.from_bytes(f) for s, f in (known or {}).items()}
            for part in parts:
                owners, found = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    keys = {line_key(line) for line in text.as_py().split(b"\n") if len(line) >= least}
                    hashes = key_hashes(list(keys))
                    if known is not None:
                        maybe = np.zeros(len(hashes), bool)
                        places = hashes[:, 0] % np.uint64(shards)
                        for shard in set(places.tolist()) & filters.keys():
                            here = places == shard
                            maybe[here] = filters[shard].holds(hashes[here, 0])
                        hashes = hashes[maybe]
                    owners += [doc_id] * len(hashes)
                    found.append(hashes)
                hashes = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
                arrays = [pa.array(owners, pa.int64()), *(pa.array(hashes[:, i].copy().view(np.int64)) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "key", "tail"])

        def cleaned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                lines, dropped, texts = [], [], []
                for text, drop in zip(part.column("text"), part.column("drop")):
                    split, gone = text.as_py().split(b"\n"), {(d["key"], d["tail"]) for d in drop.as_py() or ()}
                    kept = split
                    if gone:
                        hashes = key_hashes([line_key(line) for line in split]).view(np.int64).tolist()
                        kept = [line for line, key in zip(split, hashes) if tuple(key) not in gone]
                    lines.append(len(split)), dropped.append(len(split) - len(kept)), texts.append(b"\n".join(kept))
                arrays = [part.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_lines", "n_dropped", "text"])

        texts = id_and_text(docs)
        maybe = map_arrow(texts, candidates, "doc_id long, key long, tail long")
        dropped = maybe.join(self.repeated().drop("shard"), ["key", "tail"]).filter("doc_id is null or doc_id != last_doc")
        drops = dropped.groupBy("doc_id").agg(F.collect_set(F.struct("key", "tail")).alias("drop")).withColumnRenamed("doc_id", "_id")
        joined = texts.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "drop")
        result = map_arrow(joined, cleaned, "doc_id long, n_lines long, n_dropped long, text binary")
        return result.withColumn("text", F.col("text").cast("string"))


def drop_shared_lines(docs: DataFrame, **settings) -> DataFrame:
    """``LineStore.clean`` of documents against themselves, with a new store."""
    store = LineStore(docs.sparkSession, new_folder(docs.sparkSession, "line-store"), **settings)
    store.add(docs)
    return store.clean(docs)
