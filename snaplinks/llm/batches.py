"""Helpers for Arrow-batched work on whole texts."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import snaplinks
from snaplinks.session import job_folder

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@functools.cache
def _ship_package(application: str, add: Callable[[str], None]) -> None:
    home = os.path.dirname(os.path.dirname(os.path.abspath(snaplinks.__file__)))
    base = os.path.join(tempfile.mkdtemp(prefix="snaplinks-package-"), "snaplinks")
    add(shutil.make_archive(base, "zip", home, "snaplinks"))


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package, which Spark hands to the executors first.

    Workers live on after a task, so each task returns the memory it no longer uses.
    """

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(parts)
        pa.default_memory_pool().release_unused()

    context = df.sparkSession.sparkContext
    _ship_package(context.applicationId, context.addPyFile)
    return df.mapInArrow(task, schema)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id as a long and the text as UTF-8 bytes; a null text becomes empty."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col].cast("binary"), F.lit(b"").cast("binary")).alias("text"),
    )


def map_documents(
    texts: DataFrame, make: Callable[[], Callable[[bytes], tuple]], schema: str, fields: list[pa.Field]
) -> DataFrame:
    """One output row per document: its id and what ``make()(text)`` returns.

    ``make`` runs once per task, so that it can set up what the task's documents share.
    """
    out = pa.schema([pa.field("doc_id", pa.int64()), *fields])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for part in parts:
            rows = [of(text.as_py()) for text in part.column(1)]
            columns = list(zip(*rows)) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, fields))], schema=out
            )

    return map_arrow(texts, run, f"doc_id long, {schema}")


def batch_slices(rows: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of (id, text) rows with about ``size`` bytes of text in all, one row at least."""
    ends = np.cumsum(pc.binary_length(rows.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield rows.slice(start, stop - start)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of bounded size, one text at least."""
    return (rows.column(1) for rows in batch_slices(pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])))


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's place among them, and where texts begin.

    An empty word may stand at either end of a text.
    """
    split = pc.ascii_split_whitespace(texts.view(pa.string()))
    coded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy(), offsets


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A rolling polynomial hash of every window of ``n`` consecutive words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:count].copy()
    for i in range(1, n):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += hashes[i : i + count]
    return mix(rolled)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, in the shared checkpoint folder."""
    return job_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def _write(df: DataFrame, folder: str) -> None:
    """Write a table and drop its shuffle files at once, as later steps read the table."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(cleanup, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    folder = new_folder(df.sparkSession, name)
    _write(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Scratch:
    """Tables that a job stores for itself and removes at its end.

    Whatever is read after the ``with`` block has to be stored outside.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``stored``, until the end of the block."""
        folder = new_folder(self.spark, name)
        self.folders.append(folder)
        _write(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def __exit__(self, *error) -> None:
        context = self.spark.sparkContext
        for folder in self.folders:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
