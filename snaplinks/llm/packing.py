"""Pack documents, in their order, into token sequences of bounded length.

The tokens of a task's documents form one stream.  Dynamic programming chooses where to
cut it: a window holds at most the sequence length, costs its padding, and pays a penalty
if it ends inside a document, less at a sentence end than elsewhere.  The best previous
cut of each position is the minimum over a sliding window, kept in a monotone queue, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snaplinks.llm.batches import batch_slices, id_and_text, map_arrow
from snaplinks.llm.vocabulary import encoder, read_tokenizer

SENTENCE_PENALTY = 4
WORD_PENALTY = 16
# Distance between possible cuts where no sentence ends.
STRIDE = 64
# Tokens planned at a time; the last window moves on to the next plan.
PLANNED = 1 << 20

PIECES = pa.schema(
    [
        pa.field("doc_id", pa.int64()),
        pa.field("start", pa.int64()),
        pa.field("length", pa.int64()),
        pa.field("ids_crc32", pa.int64()),
        pa.field("doc_tokens", pa.int64()),
        pa.field("sequence_id", pa.int64()),
        pa.field("offset", pa.int64()),
        pa.field("ids", pa.list_(pa.int32())),
    ]
)


@functools.lru_cache(maxsize=2)
def sentence_ends(definition: str) -> np.ndarray:
    """By token id, whether the token holds a mark that ends a sentence."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 2, bool)
    ends[[i for token, i in vocabulary.items() if set(token) & set(".!?")]] = True
    return ends


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions where the stream may be cut, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[STRIDE::STRIDE] = WORD_PENALTY
    penalty[1:][ends[np.minimum(ids, len(ends) - 1)]] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    penalty[0] = penalty[-1] = 0
    cuts = np.flatnonzero(penalty >= 0)
    return cuts, penalty[cuts]


def best_cuts(cuts: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The cuts of least padding plus penalties, with windows of at most ``size``.

    cuts starts at 0, ends at the stream's end and has no gap above ``size``.
    """
    positions = cuts.tolist()
    previous = [0] * len(positions)
    # A window from i to j costs size - (position j - position i): cost i + position i decides.
    queue = deque([(0, 0, 0)])
    for j, penalty in enumerate(penalties.tolist()[1:], 1):
        position = positions[j]
        while queue[0][1] < position - size:
            queue.popleft()
        value, _, previous[j] = queue[0]
        value += size + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, j))
    chosen, j = [], len(positions) - 1
    while j:
        chosen.append(positions[j])
        j = previous[j]
    return chosen[::-1]


class Packer:
    """Packs the documents of one task; keeps no more than one plan and one document."""

    def __init__(self, size: int, ends: np.ndarray, first_sequence: int):
        self.size, self.ends, self.sequence = size, ends, first_sequence
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, tokens before, all tokens, ids
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all finished windows; without ``last``, the final window stays."""
        if not self.docs:
            return
        ids = np.concatenate([d[3] for d in self.docs])
        doc_ends = np.cumsum([len(d[3]) for d in self.docs])
        chosen = best_cuts(*possible_cuts(ids, doc_ends, self.ends), self.size)
        if not last:
            chosen.pop()
        bounds = iter(chosen)
        bound, offset, at, left = next(bounds, None), 0, 0, []
        for doc_id, start, total, part in self.docs:
            done = 0
            while bound is not None and done < len(part):
                length = min(len(part) - done, bound - at)
                piece = part[done : done + length]
                yield doc_id, start + done, length, zlib.crc32(piece), total, self.sequence, offset, piece
                done, at, offset = done + length, at + length, offset + length
                if at == bound:
                    bound, offset, self.sequence = next(bounds, None), 0, self.sequence + 1
            if done < len(part):
                left.append((doc_id, start + done, total, part[done:]))
        self.docs, self.held = left, sum(len(d[3]) for d in left)


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every document's tokens once.

    docs: doc_id and text; other columns are ignored.  Each document is its tokens and
    ``end_id``; a null or empty text is only that.  Returns one row per piece: doc_id,
    start (tokens of its document before it), length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit integers), doc_tokens, sequence_id, offset (place in the
    sequence, from 0 without gaps) and ids.  Documents keep the order of their input
    partition, whose last sequence may be short; nothing is shuffled.
    """
    definition = read_tokenizer(tokenizer)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        packer = Packer(size, sentence_ends(definition), TaskContext.get().partitionId() << 33)

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*packer.pack(last)))
            if columns:
                lengths = np.array([len(p) for p in columns[-1]])
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(columns[-1]).astype(np.int32)))
                arrays = [pa.array(c, f.type) for c, f in zip(columns[:-1], PIECES)]
                yield pa.RecordBatch.from_arrays([*arrays, ids], schema=PIECES)

        for part in parts:
            for rows in batch_slices(part):
                for doc_id, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1), end_id)):
                    packer.add(doc_id, ids)
                    if packer.held >= PLANNED:
                        yield from packed(False)
        yield from packed(True)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    return map_arrow(id_and_text(docs), run, schema)
