"""How likely each document is under a word-pair language model of the whole corpus.

A word is scored by stupid backoff: the share of its pair among the pairs that begin with
the word before, or, for a pair that the corpus hardly has, a fraction of the word's own
share.  Every word has a count of its own: those of the most frequent words are held by
every task, all others stay in a table that is divided among the tasks by word.

Pairs are exploded and sent to the task that counts them: there every occurrence meets its
pair's count, and the scores are summed per document.  A pair goes to the task that holds
the count of its rare word; one of two rare words goes to both words' tasks, and the task
with the count that the score needs adds it; one without goes by a hash of the pair.  A row
carries all pairs of a batch of documents for one task.  Pairs of two very frequent words
would pile up in one task; their counts form a small table that every task has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.llm.batches import batch_slices, distinct_words, id_and_text, map_arrow, mix, stored, word_hashes

# Pairs of so many most frequent words are counted in a table of their own.
FREQUENT = 512
# A task's pairs are counted in memory, so there are as many tasks as keep them near this number.
TASK_PAIRS = 1 << 22


@dataclass(frozen=True)
class BackoffParams:
    """vocabulary: most frequent words, whose counts every task holds; it does not change
    the scores.  backoff: factor of a word's own share.  least: occurrences a pair needs to
    be used.
    """

    vocabulary: int = 1 << 17
    backoff: float = 0.4
    least: int = 2


def word_ids(words: list[bytes]) -> np.ndarray:
    """A negative number for each word, from its hash."""
    return (word_hashes(words) | np.uint64(1 << 63)).view(np.int64)


@dataclass(frozen=True)
class WordCounts:
    """The most frequent words by id, ascending; their ranks; their counts by rank; and the
    number of running words in all.
    """

    ids: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    total: int

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of some texts, ascending, each word's place among them, and
        where each text begins.  A frequent word stands as its rank, a rare one as its id.
        """
        words, places, offsets = distinct_words(texts)
        found = word_ids(words)
        if len(self.ids):
            at = np.minimum(np.searchsorted(self.ids, found), len(self.ids) - 1)
            found = np.where(self.ids[at] == found, self.ranks[at], found)
        kinds, place = np.unique(found, return_inverse=True)
        real = np.array([bool(w) for w in words], bool)[places]
        return kinds, place[places[real]], np.concatenate([[0], np.cumsum(real)])[offsets]


def count_words(texts: DataFrame, params: BackoffParams) -> tuple[WordCounts, DataFrame]:
    """Counts of the most frequent words, and a table of all others: word and n."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows in batch_slices(part):
                words, places, _ = distinct_words(rows.column(1))
                counts = np.bincount(places, minlength=len(words)) * np.array(list(map(bool, words)), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word_ids(words)), pa.array(counts)], ["word", "n"])

    counted = map_arrow(texts, run, "word long, n long").filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    top = counted.orderBy(F.desc("n"), "word").limit(params.vocabulary).toArrow()
    ids, n = top.column("word").to_numpy(), top.column("n").to_numpy()
    rare = counted
    if len(n):
        last_n, last_word = int(n[-1]), int(ids[-1])
        rare = counted.filter((F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("word") > last_word)))
    ranks = np.argsort(ids)
    return WordCounts(ids[ranks], ranks, n.astype(np.float64), total), rare


def count_frequent_pairs(texts: DataFrame, words: WordCounts) -> np.ndarray:
    """How often each two of the most frequent words follow each other."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENT * FREQUENT, np.int64)
        for part in parts:
            for rows in batch_slices(part):
                kinds, places, offsets = words.of(rows.column(1))
                ranks = kinds[places]
                inside = np.ones(len(ranks), bool)
                inside[offsets[:-1][offsets[:-1] < len(ranks)]] = False
                frequent = (ranks >= 0) & (ranks < FREQUENT)
                both = frequent[1:] & frequent[:-1] & inside[1:]
                counts += np.bincount(ranks[:-1][both] * FREQUENT + ranks[1:][both], minlength=len(counts))
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], ["pair", "n"])

    found = map_arrow(texts, run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(FREQUENT * FREQUENT)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table


def score_documents(docs: DataFrame, params: BackoffParams = BackoffParams()) -> DataFrame:
    """Mean log probability of each document's words under the model of all documents.

    docs: doc_id and text; other columns are ignored.  Words are runs of characters other
    than ASCII white space.  The first word of a text is scored by its own share.  Returns
    one row per row of docs: doc_id, n_words and log_score, which is null for a null text
    or one without words.
    """
    texts = id_and_text(docs)
    words, rare = count_words(texts, params)
    frequent = count_frequent_pairs(texts, words)
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), words.total // TASK_PAIRS)
    counts, total, least = words.counts, words.total, params.least
    # Stands before the first word of a text.
    start = len(counts)

    def scores(before: np.ndarray, pairs: np.ndarray, count_before: np.ndarray, count_word: np.ndarray) -> np.ndarray:
        alone = np.where(before == start, 0, np.log(params.backoff)) + np.log(count_word) - np.log(total)
        return np.where((pairs >= least) & (before != start), np.log(np.maximum(pairs, 1)) - np.log(count_before), alone)

    def exploded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for part in parts:
            for rows in batch_slices(part):
                kinds, places, offsets = words.of(rows.column(1))
                n = np.diff(offsets)
                owner = np.repeat(np.arange(len(n)), n)
                kinds = np.append(kinds, start)
                place_before = np.roll(places, 1)
                place_before[offsets[:-1][n > 0]] = len(kinds) - 1
                before, word = kinds[place_before], kinds[places]
                first = before == start
                common = (word >= 0) & (first | (before >= 0) & (before < FREQUENT) & (word < FREQUENT))
                b, w = before[common], word[common]
                known = np.append(counts, 1.0)
                seen = frequent[np.where(b == start, 0, b * FREQUENT + w)]
                here = np.zeros(len(word))
                here[common] = scores(b, seen, known[b], known[w])
                rest = ~common
                keys, times = np.unique((place_before[rest] * len(kinds) + places[rest]) * len(n) + owner[rest], return_counts=True)
                pairs, owners = np.divmod(keys, len(n))
                before, word = (kinds[p] for p in np.divmod(pairs, len(kinds)))
                by_pair = (mix(before * len(counts) + word) % np.uint64(tasks)).astype(np.int64)
                task = np.where(word < 0, word % tasks, np.where(before < 0, before % tasks, by_pair))
                again = np.flatnonzero((word < 0) & (before < 0) & (before % tasks != task))
                task = np.concatenate([task, before[again] % tasks])
                place = np.concatenate([np.arange(len(keys)), again])
                order = np.argsort(task, kind="stable")
                bounds = np.searchsorted(task[order], np.arange(tasks + 1)).tolist()
                # The first row carries the documents themselves, so it is there even without pairs.
                used = [t for t in range(tasks) if t == 0 or bounds[t] < bounds[t + 1]]
                cut = [place[order[bounds[t] : bounds[t + 1]]] for t in used]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int32()),
                        pa.array([batch] * len(used), pa.int64()),
                        pa.array([np.diff(before[c], prepend=0).tobytes() for c in cut], pa.binary()),
                        pa.array([word[c].tobytes() for c in cut], pa.binary()),
                        pa.array([owners[c].astype(np.uint32).tobytes() for c in cut], pa.binary()),
                        pa.array([times[c].astype(np.uint32).tobytes() for c in cut], pa.binary()),
                        pa.array([rows.column(0).to_pylist(), *[None] * (len(used) - 1)], pa.list_(pa.int64())),
                        pa.array([n.tolist(), *[None] * (len(used) - 1)], pa.list_(pa.int64())),
                        pa.array([np.bincount(owner, here, len(n)).tobytes(), *[b""] * (len(used) - 1)], pa.binary()),
                    ],
                    ["task", "batch", "befores", "words", "owners", "times", "doc_ids", "n_words", "sums"],
                )
                batch += 1

    def counted(group: pa.Table, held: pa.Table) -> pa.Table:
        """Scores of one task's pairs, summed by document in each batch."""
        if not group.num_rows:
            return group.select(["batch", "doc_ids", "n_words", "sums"])
        before = np.concatenate([np.cumsum(np.frombuffer(b, np.int64)) for b in group.column("befores").to_pylist()])
        word = np.concatenate([np.frombuffer(b, np.int64) for b in group.column("words").to_pylist()])
        owners = [np.frombuffer(b, np.uint32) for b in group.column("owners").to_pylist()]
        times = [np.frombuffer(b, np.uint32) for b in group.column("times").to_pylist()]
        kept, at = np.unique(mix(before) * np.uint64(3) + mix(word), return_inverse=True)
        n = np.bincount(at, np.concatenate(times), len(kept))
        befores, words = np.zeros((2, len(kept)), np.int64)
        befores[at], words[at] = before, word
        order = np.argsort(held.column("word").to_numpy())
        # Frequent words by rank, a place for the start, the task's rare words, and one for those of other tasks.
        ids = held.column("word").to_numpy()[order]
        all_counts = np.concatenate([counts, [1.0], held.column("n").to_numpy()[order], [np.nan]])

        def count(kinds: np.ndarray) -> np.ndarray:
            place = np.searchsorted(ids, kinds)
            place[np.append(ids, 0)[place] != kinds] = len(ids)
            return all_counts[np.where(kinds < 0, start + 1 + place, kinds)]

        each = np.nan_to_num(scores(befores, n, count(befores), count(words)), nan=0.0)
        begin, sums = 0, []
        for owner, often, own in zip(owners, times, group.column("sums").to_pylist()):
            found = np.bincount(owner, each[at[begin : begin + len(owner)]] * often)
            begin += len(owner)
            mine = np.frombuffer(own, np.float64)
            longest = np.zeros(max(len(found), len(mine)))
            longest[: len(found)] += found
            longest[: len(mine)] += mine
            sums.append(longest.tobytes())
        return pa.table({"batch": group.column("batch"), "doc_ids": group.column("doc_ids"), "n_words": group.column("n_words"), "sums": pa.array(sums, pa.binary())})

    def summed(group: pa.Table) -> pa.Table:
        ids, n = (next(v for v in group.column(c).to_pylist() if v is not None) for c in ("doc_ids", "n_words"))
        sums = np.zeros(len(ids))
        for part in group.column("sums").to_pylist():
            found = np.frombuffer(part, np.float64)
            sums[: len(found)] += found
        n = np.array(n, np.int64)
        score = pa.array(sums / np.maximum(n, 1), mask=n == 0)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": n, "log_score": score})

    pairs = map_arrow(
        texts, exploded,
        "task int, batch long, befores binary, words binary, owners binary, times binary, doc_ids array<long>, n_words array<long>, sums binary",
    )
    held = rare.select(F.pmod("word", F.lit(tasks)).cast("int").alias("task"), "word", "n")
    partial = pairs.groupBy("task").cogroup(held.groupBy("task")).applyInArrow(counted, "batch long, doc_ids array<long>, n_words array<long>, sums binary")
    return partial.groupBy("batch").applyInArrow(summed, "doc_id long, n_words long, log_score double")
