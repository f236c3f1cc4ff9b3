"""Token ids in compact binary files: frequent ids take one byte.

Ids are replaced by their rank in the block, most frequent first, and written in a
byte-aligned variable-length code whose control bytes are kept apart from the data: each
control byte holds the lengths of four values, so that reading is a table lookup.

A file is a run of blocks that can be read on their own.  A block is a header of five
little-endian 64-bit integers (format mark, documents, token ids, distinct token ids, data
bytes), the documents' ids, the number of token ids of each document, the distinct token
ids by rank (32 bits each), the control bytes, the data bytes and a line feed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplinks.llm.batches import batch_slices, id_and_text, map_arrow
from snaplinks.llm.vocabulary import encoder, read_tokenizer

MARK = 0x31444954_4B4E5253
# Bytes of text in a block, about.
BLOCK = 8 << 20
NULL_ID = np.iinfo(np.int64).min

# By control byte, the lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])[None, :] & 3).astype(np.uint8) + np.uint8(1)


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    extra = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte in (1, 2, 3):
        extra[: len(values)] += values >= 1 << 8 * byte
    control = extra[0::4] | extra[1::4] << 2 | extra[2::4] << 4 | extra[3::4] << 6
    lengths = extra[: len(values)] + np.uint8(1)
    ends = np.cumsum(lengths, dtype=np.int64)
    starts, data = ends - lengths, np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    data[starts] = values.astype(np.uint8)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        data[starts[longer] + byte] = values[longer] >> np.uint32(8 * byte)
    return control, data


def expand(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The integers that ``compress`` was given."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    values = data[starts].astype("<u4")
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= data[starts[longer] + byte].astype("<u4") << np.uint32(8 * byte)
    return values


def block(doc_ids: list[int | None], parts: list[np.ndarray]) -> bytes:
    """The documents with these ids and token ids, as one block."""
    tokens = np.concatenate(parts)
    counts = np.bincount(tokens)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), "<u4")
    ranks[order] = np.arange(len(order))
    control, data = compress(ranks[tokens])
    ids = np.array([NULL_ID if i is None else i for i in doc_ids], "<i8")
    header = np.array([MARK, len(ids), len(tokens), len(order), len(data)], "<i8")
    sizes = np.array(list(map(len, parts)), "<i8")
    return b"".join(a.tobytes() for a in (header, ids, sizes, order.astype("<u4"), control, data))


def read_blocks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of token ids and all token ids, block by block."""
    at = 0

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        mark, docs, count, distinct, size = take(5, "<i8").tolist()
        if mark != MARK:
            raise ValueError("not a token file")
        ids, sizes, order = take(docs, "<i8"), take(docs, "<i8"), take(distinct, "<u4")
        yield ids, sizes, order[expand(take(-(-count // 4), "u1"), take(size, "u1"), count)]
        at += 1


def write_token_files(docs: DataFrame, folder: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Write all documents' token ids to ``folder``, in ascending order of doc_id (null first).

    docs: doc_id and text; other columns are ignored.  Each document is its token ids and
    ``end_id``; a null or empty text is only that.
    """
    definition = read_tokenizer(tokenizer)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for part in parts:
            for rows in batch_slices(part, BLOCK):
                made = block(rows.column(0).to_pylist(), encode(rows.column(1), end_id))
                yield pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["block"])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer stores the bytes as they are and adds one line feed to each row.
    map_arrow(ordered, run, "block binary").select(F.col("block").cast("string").alias("value")).write.text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 and ids.

    ids are little-endian unsigned 32-bit integers.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path, content in zip(part.column(0).to_pylist(), part.column(1)):
                before = 0
                for doc_ids, sizes, ids in read_blocks(memoryview(content.as_buffer())):
                    ends = np.cumsum(sizes)
                    found = [ids[e - n : e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                    columns = {
                        "path": pa.array([path] * len(found)),
                        "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == NULL_ID),
                        "start": pa.array(before + ends - sizes),
                        "n_tokens": pa.array(sizes),
                        "ids_crc32": pa.array([zlib.crc32(i) for i in found], pa.int64()),
                        "ids": pa.array(found, pa.binary()),
                    }
                    before += len(ids)
                    yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    schema = "path string, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    return map_arrow(files, run, schema)


def with_global_start(read: DataFrame) -> DataFrame:
    """Turn starts within a file into starts within all files, which are named in order."""
    totals = read.groupBy("path").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("path", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return read.join(before, "path").withColumn("start", F.col("start") + F.col("_before")).drop("path", "_before")
