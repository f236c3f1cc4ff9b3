"""Token counts of whole texts by byte-pair merging, without producing token ids.

The number of tokens of a word is its number of symbols minus the merges that apply.
Merging keeps the symbols in a linked list and the adjacent pairs in a heap by rank:
the lowest-ranked pair is merged first, the leftmost of equals, until none is left.
A word of n bytes takes O(n log n), whatever its length.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snaplinks.llm.batches import distinct_words, id_and_text, map_arrow, text_slices
from snaplinks.llm.vocabulary import KNOWN_WORDS, PieceSplitter, ignores_space, load, read_tokenizer


class MergeCounter:
    """Counts the tokens a byte-level BPE tokenizer makes of a text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("token counts need a byte-level BPE tokenizer")
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.whole_words = model.get("ignore_merges", False)
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left] << 32 | self.ids[right]] = (rank, self.ids[left + right])
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        tokenizer = load(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.by_word = ignores_space(tokenizer)
        self.splitter = PieceSplitter(definition)
        self.known: dict[bytes, int] = {}
        self.pieces: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Tokens of one pre-token: its symbols minus the merges that apply."""
        if self.whole_words and piece + self.suffix in self.ids:
            return 1
        symbols = [self.ids[c] for c in piece[:-1]] + [self.ids[piece[-1] + self.suffix]]
        count = len(symbols)
        after = [*range(1, count), -1]
        before = list(range(-1, count - 1))
        merges = self.merges
        heap = []
        for i in range(count - 1):
            if found := merges.get(symbols[i] << 32 | symbols[i + 1]):
                heap.append((found[0], i))
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j < 0:
                continue
            found = merges.get(symbols[i] << 32 | symbols[j])
            if not found or found[0] != rank:
                continue  # one of the two symbols has been merged since
            symbols[i], symbols[j] = found[1], -1
            count -= 1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get(symbols[i] << 32 | symbols[k]):
                    heapq.heappush(heap, (found[0], i))
            if (h := before[i]) >= 0 and (found := merges.get(symbols[h] << 32 | symbols[i])):
                heapq.heappush(heap, (found[0], h))
        return count

    def plain(self, text: str) -> int:
        """Tokens of a text that holds no added token."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return self.of_pieces([piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(text)])

    def of_pieces(self, pieces: Iterable[str]) -> int:
        total = 0
        for piece in pieces:
            n = self.pieces.get(piece)
            if n is None:
                if len(self.pieces) >= KNOWN_WORDS:
                    self.pieces.clear()
                n = self.pieces[piece] = self.merged(piece)
            total += n
        return total

    def _count(self, text: bytes) -> int:
        string = text.decode("utf-8", "replace")
        if not self.added or not self.added.search(string):
            return self.plain(string)
        parts = self.added.split(string)
        return len(parts) - 1 + sum(self.plain(p) for p in parts if p)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a binary array."""
        if not self.by_word:
            return np.array([self._count(text) for text in texts.to_pylist()], np.int64)
        totals = [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            words, places, offsets = distinct_words(part)
            found = list(map(self.known.get, words))
            if None in found:
                self._learn([word for word, n in zip(words, found) if n is None])
                found = [self.known[word] if n is None else n for word, n in zip(words, found)]
            sums = np.concatenate([[0], np.cumsum(np.array(found, np.int64)[places])])
            totals.append(sums[offsets[1:]] - sums[offsets[:-1]])
        return np.concatenate(totals)

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in words:
            pieces = self.splitter.pieces(word)
            self.known[word] = self._count(word) if pieces is None else self.of_pieces(map(self.splitter.shown, pieces))


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> MergeCounter:
    """The worker's counter; it stays for later tasks."""
    return MergeCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document.

    docs: doc_id and text; other columns are ignored.  tokenizer: path of a byte-level
    BPE ``.json`` file.  Returns doc_id, n_bytes, n_tokens and over_limit, one row per
    row of docs; a null or empty text has no bytes and no tokens.
    """
    definition = read_tokenizer(tokenizer)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition).count
        for part in parts:
            n = count(part.column(1))
            arrays = [part.column(0), pc.binary_length(part.column(1)).cast(pa.int64()), pa.array(n), pa.array(n > limit)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_arrow(id_and_text(docs), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
