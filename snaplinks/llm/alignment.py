"""Align the tokens of two tokenizers that read the same text.

Tokens of both sides cover byte ranges of the text.  Every token points to the token that
reaches farthest right among those it overlaps, itself included; doubling these pointers
until they rest takes each token to the last token of its group, which labels the group.

Both tokenizers end a token before a blank that follows a visible character.  A text thus
splits into units there, and each distinct unit is aligned once per task.

How often two token ids are linked in all documents is counted in a table.  The most
frequent pairs are handed to every task; the others are joined to the documents that have
them.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.llm.batches import batch_slices, id_and_text, map_arrow, stored
from snaplinks.llm.vocabulary import byte_characters, load, read_tokenizer

CUT = re.compile(r"(?<=\S)(?= )")
# Units a task remembers; beyond them it starts afresh.
KNOWN_UNITS = 250_000
# Bytes of text that a task splits at once.
SLICE = 2 << 20
COUNTS, SUMS = ["n_a", "n_b", "n_groups", "n_links"], ["n_best", "count_sum"]


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The label of each token's group, for tokens of two sides that cover the same bytes.

    Both arguments ascend.  Tokens of side a come first in the result; a label is the place
    of the group's last token of side a.
    """
    right_of_a = np.searchsorted(b_ends, a_ends)
    own = np.arange(len(a_ends))
    reach = np.where(b_ends[right_of_a] > a_ends, len(a_ends) + right_of_a, own)
    reach = np.concatenate([reach, np.searchsorted(a_ends, b_ends)])
    while True:
        farther = reach[reach]
        if np.array_equal(farther, reach):
            return reach
        reach = farther


def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places of a-tokens and b-tokens whose bytes overlap, in order."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    each = np.searchsorted(b_ends, a_ends) - first + 1
    starts = np.cumsum(each) - each
    return np.repeat(np.arange(len(a_ends)), each), np.arange(each.sum()) + np.repeat(first - starts, each)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several runs, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Aligned units of texts, in arrays that have one entry per known unit."""

    def __init__(self, definition: str, model: bytes):
        self.a = load(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        back = {c: bytes([b]) for b, c in byte_characters().items()}
        added = {t["id"]: t["content"].encode() for t in json.loads(definition)["added_tokens"]}
        self.a_bytes = [added.get(i) or b"".join(back[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # How each token is written, within its side of a group and at the end of it.
        sides = ((self.a_bytes, "|"), (self.b_bytes, ";"))
        self.names = [f"{i}{mark}" for side, end in sides for i in range(len(side)) for mark in (",", end)]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, 4), np.int64)  # tokens of a and b, groups, links; -1 where the texts differ
        self.pairs = np.zeros(0, np.int64)  # a id * size of b + b id of every link, unit after unit
        self.starts = np.zeros(0, np.int64)
        self.spelled: list[str] = []

    def _learn(self, units: list[str]) -> None:
        """Encode and align new units, together where their text splits into them again."""
        apart = [u for u in units if u[-1].isspace() or "▁" in u]
        batches = [[u for u in units if u not in set(apart)]] + [[u] for u in apart]
        good, wrong = [], []
        while batches:
            batch = batches.pop()
            if batch:
                text = "".join(batch)
                a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
                # This tokenizer puts the first blank before the text by itself, but not before an empty one.
                b = self.b.encode(text[1:], num_threads=1) or [self.b.piece_to_id("▁")]
                whole = text.encode("utf-8", "replace")
                if all(b"".join([t[i] for i in ids]) == whole for t, ids in ((self.a_bytes, a), (self.b_bytes, b))):
                    good.append((batch, a, b))
                elif len(batch) > 1:
                    batches += [[u] for u in batch]
                else:
                    wrong += batch
        if good:
            batches, a, b = zip(*good)
            self._keep(list(chain(*batches)), *(np.fromiter(chain(*ids), np.int64) for ids in (a, b)))
        self.known.update(zip(wrong, range(len(self.known), len(self.known) + len(wrong))))
        self.counts = np.concatenate([self.counts, np.tile([-1, 0, 0, 0], (len(wrong), 1))])
        self.starts = np.concatenate([self.starts, np.full(len(wrong), len(self.pairs))])
        self.spelled += [""] * len(wrong)

    def _keep(self, units: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Align the tokens of consecutive units, and note what each of them has."""
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        unit_ends = np.cumsum([len(u.encode("utf-8", "replace")) for u in units])
        labels = groups_of(a_ends, b_ends)
        lasts = np.unique(labels)
        left, right = linked(a_ends, b_ends)
        ends = [np.searchsorted(e, unit_ends, "right") for e in (a_ends, b_ends, a_ends[lasts], a_ends[left])]
        sizes = np.stack([np.diff(e, prepend=0) for e in ends], axis=1)
        self.starts = np.concatenate([self.starts, len(self.pairs) + ends[3] - sizes[:, 3]])
        self.counts = np.concatenate([self.counts, sizes])
        self.pairs = np.concatenate([self.pairs, a[left] * len(self.b_bytes) + b[right]])
        # Spell the tokens in groups, those of side a first; the last one of a side ends it.
        group = 2 * np.searchsorted(lasts, labels)
        group[len(a) :] += 1
        order = np.argsort(group, kind="stable")
        ends_side = np.append(np.diff(group[order]) > 0, True)
        tokens = (2 * np.concatenate([a, b + len(self.a_bytes)])[order] + ends_side).tolist()
        cuts, names = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist(), self.names
        self.spelled += ["".join([names[t] for t in tokens[i:j]]) for i, j in zip([0, *cuts], cuts)]

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The known unit at each place of some texts, and where each text begins; an empty text has none."""
        split = [CUT.split(" " + t.decode("utf-8", "replace")) if t else [] for t in texts]
        if len(self.known) > KNOWN_UNITS:
            self.clear()
        new = {u for units in split for u in units if u not in self.known}
        if new:
            self._learn(sorted(new))
        known = self.known
        places = np.array([known[u] for units in split for u in units], np.int64)
        return places, np.concatenate([[0], np.cumsum(list(map(len, split)), dtype=np.int64)])


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner; it stays for later tasks."""
    return Aligner(definition, model)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def align_texts(texts: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tokens, groups and links of each text, with its distinct pairs of ids and their links.

    Also gives a row with links a key of its own (``row``), as its id may be null or repeated.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = aligner(definition, model)
        for rows in (r for part in parts for r in batch_slices(part, SLICE)):
            units, offsets = of.units(rows.column(1).to_pylist())
            wrong = _sums((of.counts[units, 0] < 0).astype(np.int64), offsets) > 0
            sums = _sums(of.counts[units], offsets)
            sums[wrong] = 0
            spelled, names = of.spelled, units.tolist()
            hashes = [
                "" if bad or i == j else hashlib.sha256("".join([spelled[u] for u in names[i:j]])[:-1].encode()).hexdigest()
                for bad, i, j in zip(wrong.tolist(), offsets.tolist(), offsets[1:].tolist())
            ]
            sizes = of.counts[units, 3] * ~np.repeat(wrong, np.diff(offsets))
            links = np.repeat(np.arange(len(sums)) << 32, sums[:, 3]) | of.pairs[_runs(of.starts[units], sizes)]
            links, times = np.unique(links, return_counts=True)
            bounds = pa.array(np.searchsorted(links, np.arange(len(sums) + 1) << 32), pa.int32())
            arrays = [
                rows.column(0),
                *(pa.array(sums[:, i]) for i in range(4)),
                pa.array(hashes, pa.string()),
                pa.array([uuid.uuid4().bytes if n else None for n in sums[:, 3]], pa.binary()),
                pa.ListArray.from_arrays(bounds, pa.array(links.astype(np.uint32).view(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *COUNTS, "groups_sha256", "row", "pairs", "times"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, row binary, pairs array<int>, times array<int>"
    return map_arrow(texts, run, schema)


def count_pairs(aligned: DataFrame, second_vocabulary: int) -> DataFrame:
    """How many links of all texts join each pair of ids: pair, n and best.

    best is true if no other pair with the same id of the second tokenizer has more links.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            pairs, place = np.unique(part.column(0).flatten().to_numpy(), return_inverse=True)
            n = np.bincount(place, part.column(1).flatten().to_numpy(), len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counted = map_arrow(aligned.select("pairs", "times"), run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = stored(counted.withColumn("b", F.col("pair").cast("long").bitwiseAND(0xFFFFFFFF) % second_vocabulary), "pairs")
    # One row per id of the second vocabulary at most.
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    return counted.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_documents(
    docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None, frequent_pairs: int = 1 << 19
) -> DataFrame:
    """Groups and links between the tokens of a byte-level and a sentencepiece tokenizer.

    docs: doc_id and text; other columns are ignored.  Both tokenizers are paths and default
    to files in TOKENIZER_DIR.  Every task holds the counts of the pairs with more than one
    in ``frequent_pairs`` of all links, which are fewer than that.  Returns one row per row
    of docs: doc_id; n_a and n_b, its tokens; n_groups; n_links; n_best, the links that no
    other with the same b id exceeds in all documents; count_sum, the links' counts in all
    documents; and groups_sha256.  A null or empty text, and one that a tokenizer does not
    spell the same, has no tokens.
    """
    definition = read_tokenizer(byte_tokenizer, "byte_bpe_50k.json")
    with open(piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = stored(align_texts(id_and_text(docs), definition, model), "aligned")
    second = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    pairs = stored(count_pairs(aligned, second), "pair-counts")
    least = (pairs.agg(F.sum("n")).first()[0] or 0) // frequent_pairs
    top = pairs.filter(F.col("n") > least).orderBy("pair").toArrow()
    # One more entry, which no pair equals, keeps the table from being empty.
    common = np.append(top.column("pair").to_numpy().astype(np.int64), 1 << 40)
    values = np.append(np.stack([top.column(c).to_numpy().astype(np.int64) for c in ("best", "n")], axis=1), [[0, 0]], axis=0)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            links, times = (part.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(part.column("pairs")).to_numpy(), dtype=np.int64)])
            at = np.searchsorted(common, links)
            hit = common[at] == links
            sums = _sums(values[at] * (hit * times)[:, None], offsets)
            # The other links are looked up in the table.
            bounds = pa.array(np.concatenate([[0], np.cumsum(~hit)])[offsets], pa.int32())
            late = [pa.ListArray.from_arrays(bounds, pa.array(x[~hit])) for x in (links, times)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *(pa.array(sums[:, i]) for i in (0, 1)), *late], [*names, *SUMS, "pairs", "times"])

    names = aligned.columns[:-2]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema[:-2])
    summed = map_arrow(aligned, run, f"{schema}, {', '.join(f'{c} long' for c in SUMS)}, pairs array<int>, times array<int>")
    if least:
        summed = stored(summed, "summed")
        asked = summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
        found = asked.join(pairs.filter(F.col("n") <= least), F.col("pairs") == F.col("pair"))
        late = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("_n_best"), F.sum(F.col("n") * F.col("times")).alias("_count_sum"))
        summed = summed.join(late, "row", "left")
        summed = summed.withColumns({c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in SUMS})
    return summed.select("doc_id", *COUNTS, *SUMS, "groups_sha256")
