"""Phrases whose words occur together far more often than apart.

The phrases of a batch of documents are sorted and built into an acyclic automaton: each
path spells a phrase by its words, and its last state holds how often the phrase occurs.
Automata are cut by ranges of hashed prefixes; all automata of a range are united in one
task, which adds up equal paths.  A prefix counts as often as all windows that begin with
it, so one window of four words per place in the text also counts phrases of three.
Phrases that occur often enough are then composed with the automaton of their possible
parts, which reads off how often each part occurs.

Three passes keep the automata small: words are counted first, then pairs of frequent
words, then longer phrases made of frequent pairs, cut by three words, as the windows that
begin with one common pair may be many.  What is frequent is handed on in a bit
table of fixed size.  It may let a rare phrase through, which is dropped when it is
counted, but never stops a frequent one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.llm.batches import LOWER, distinct_words, map_arrow, mix, stored, word_hashes

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
# A byte that no UTF-8 text has, alone between blanks, ends a piece.
STOP = b"\xff"
PIECES = bytes(STOP[0] if b in SEPARATORS else c for b, c in enumerate(LOWER))
LONGEST = 4
FILTER_BITS = 26
# Automata are cut so that the windows of a range stay near this number.
RANGE_WINDOWS = 1 << 18
WORDS = [f"w{i}" for i in range(LONGEST)]
Columns = list[np.ndarray]


class CountAutomaton:
    """Phrases of equal length as sorted paths; shorter ones are filled up with zeros.

    labels[d] has the word that leads to each state at depth d, children[d] the number of
    states that follow it, and counts the occurrences at the last depth.
    """

    def __init__(self, labels: Columns, children: Columns, counts: np.ndarray):
        self.labels, self.children, self.counts = labels, children, counts

    @classmethod
    def of(cls, words: Columns, counts: np.ndarray) -> CountAutomaton:
        """Build the automaton of phrases in any order; the counts of equal ones are added."""
        order = np.lexsort(words[::-1])
        words, counts = [w[order] for w in words], counts[order]
        new, starts = np.zeros(len(counts), bool), []
        new[:1] = True
        for w in words:
            new[1:] |= w[1:] != w[:-1]
            starts.append(np.flatnonzero(new))
        ends = [np.searchsorted(after, np.append(at[1:], len(counts))) for at, after in zip(starts, starts[1:])]
        sums = np.add.reduceat(counts, starts[-1]) if len(counts) else counts
        return cls([w[at] for w, at in zip(words, starts)], [np.diff(e, prepend=0) for e in ends], sums)

    def paths(self) -> tuple[Columns, np.ndarray]:
        """All phrases in order, one column for each word, and their counts."""
        words = self.labels[-1:]
        each = np.ones(len(self.counts), np.int64)
        for labels, children in zip(self.labels[-2::-1], self.children[::-1]):
            bounds = np.concatenate([[0], np.cumsum(children, dtype=np.int64)])
            total = np.concatenate([[0], np.cumsum(each)])
            each = total[bounds[1:]] - total[bounds[:-1]]
            words = [np.repeat(labels, each), *words]
        return words, self.counts

    def prefixes(self, shortest: int) -> Iterator[tuple[Columns, np.ndarray]]:
        """The prefixes of ``shortest`` words and more, by length, with the sums of what they begin."""
        words, counts = self.paths()
        before = np.zeros(len(counts), bool)
        before[:1] = True
        for depth, column in enumerate(words):
            before[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(before)
            if depth + 1 >= shortest and len(starts):
                real = column[starts] != 0
                rest = [np.zeros(int(real.sum()), np.uint64)] * (len(words) - depth - 1)
                yield [w[starts][real] for w in words[: depth + 1]] + rest, np.add.reduceat(counts, starts)[real]

    def look_up(self, words: Columns) -> np.ndarray:
        """Compose with a list of phrases: how often each occurs, 0 for those without a path."""
        low, high = np.zeros(len(words[0]), np.int64), np.full(len(words[0]), len(self.labels[0]))
        for depth, wanted in enumerate(words):
            labels, last = self.labels[depth], high.copy()
            while (low < high).any():
                middle = (low + high) // 2
                below = (low < high) & (labels[np.minimum(middle, len(labels) - 1)] < wanted)
                low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
            found = low < last
            found[found] = labels[low[found]] == wanted[found]
            if depth < len(self.children):
                bounds = np.concatenate([[0], np.cumsum(self.children[depth], dtype=np.int64)])
                state = np.where(found, low, 0)
                low, high = bounds[state] * found, bounds[np.minimum(state + 1, len(bounds) - 1)] * found
        return np.where(found, self.counts[np.where(found, low, 0)], 0) if len(self.counts) else np.zeros(len(low), np.int64)

    def branches(self) -> list[pa.Array]:
        """One row per first word: the word, then what follows it as lists of labels, children and counts."""
        bounds, labels, rest = np.arange(len(self.labels[0]) + 1), [], []
        for depth, children in enumerate(self.children):
            bounds = np.concatenate([[0], np.cumsum(children, dtype=np.int64)])[bounds]
            last = depth + 1 == len(self.children)
            below = self.counts if last else self.children[depth + 1]
            offsets = pa.array(bounds, pa.int32())
            labels.append(pa.ListArray.from_arrays(offsets, pa.array(self.labels[depth + 1].view(np.int64))))
            rest.append(pa.ListArray.from_arrays(offsets, pa.array(below.astype(np.int32))))
        return [pa.array(self.labels[0].astype(np.int32)), *labels, *rest]


def united(branches: list[pa.RecordBatch]) -> CountAutomaton:
    """One automaton with the paths of all given branches, the counts of equal ones added."""
    lists = [np.concatenate([b.column(i).flatten().to_numpy() for b in branches]) for i in range(1, branches[0].num_columns)]
    length = len(lists) // 2
    # Automata side by side are one whose first states are in no order.
    beside = CountAutomaton([w.view(np.uint64) for w in lists[:length]], lists[length:-1], lists[-1].astype(np.int64))
    return CountAutomaton.of(*beside.paths())


def by_range(parts: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each range, of rows sorted by range."""
    held_rows: list[pa.RecordBatch] = []
    last = None
    for part in parts:
        ranges = part.column(0).to_numpy()
        cuts = (np.flatnonzero(np.diff(ranges)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(ranges)] if len(ranges) else []):
            if held_rows and ranges[start] != last:
                yield held_rows
                held_rows = []
            held_rows.append(part.slice(start, stop - start))
            last = ranges[start]
    if held_rows:
        yield held_rows


def prefix_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def frequent_bits(hashes: DataFrame) -> np.ndarray:
    """A bit table that holds every given hash (column ``hash``), at most 8 MB in size."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bits = hashes.select((place / 32).cast("int").alias("word"), F.expr("1L << cast(shiftrightunsigned(hash, 38) % 32 as int)").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return table


def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bit table may hold."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"].cast("binary"), F.lit(b"").cast("binary")).alias("text")
    return docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), text)


def _slices(parts: Iterator[pa.RecordBatch], size: int = 3 << 20) -> Iterator[tuple[list[bytes], list[str], Columns]]:
    """Runs of texts: their distinct words, their languages, and per place the word, the
    language's place and the number of words from there to the end of the piece."""
    for part in parts:
        texts, langs = part.column("text").to_pylist(), part.column("lang").to_pylist()
        ends, start = np.cumsum(list(map(len, texts)), dtype=np.int64), 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
            pieces = [t.translate(PIECES).replace(STOP, b" \xff ") + b" \xff" for t in texts[start:stop]]
            words, places, offsets = distinct_words(pa.array(pieces, pa.binary()))
            names, lang = np.unique(langs[start:stop], return_inverse=True)
            lang = np.repeat(lang, np.diff(offsets))
            real = np.array([w != b"" for w in words], bool)[places]
            places, lang = places[real], lang[real]
            ends_piece = np.flatnonzero(np.array([w == STOP for w in words], bool)[places])
            left = ends_piece[np.searchsorted(ends_piece, np.arange(len(places)))] - np.arange(len(places))
            yield words, names.tolist(), [places, lang, left]
            start = stop


def _symbols(words: list[bytes], langs: list[str], places: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A 64-bit symbol for each word of a language, never 0."""
    of_lang = word_hashes([name.encode() for name in langs])
    return mix(word_hashes(words)[places] ^ mix(of_lang + np.uint64(1))[lang]) | np.uint64(1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word of each language occurs: symbol, lang, word and n."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, (places, lang, left) in _slices(parts):
            kinds, n = np.unique((lang * len(words) + places)[left > 0], return_counts=True)
            lang, places = np.divmod(kinds, max(len(words), 1))
            arrays = [
                pa.array(_symbols(words, langs, places, lang).view(np.int64)),
                pa.array(np.array(langs, object)[lang], pa.string()),
                pa.array([words[i] for i in places.tolist()], pa.binary()),
                pa.array(n.astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["symbol", "lang", "word", "n"])

    rows = map_arrow(texts, run, "symbol long, lang string, word binary, n long")
    return rows.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def count_windows(texts: DataFrame, frequent: np.ndarray, shortest: int, longest: int, ranges: int, least: int) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words that occur at least ``least`` times: w0 to w3 and n.

    frequent: bit table of words for phrases of two words, of pairs for longer ones; phrases
    that hold others are left out.
    """

    def windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, (places, lang, left) in _slices(parts):
            symbols = np.append(_symbols(words, langs, places, lang), np.zeros(longest, np.uint64))
            # Whether a word and the next one may lie in a frequent phrase together.
            joined = np.append(left > 1, np.zeros(longest, bool))
            if shortest == 2:
                single = held(frequent, symbols)
                joined[:-1] &= single[:-1] & single[1:]
            else:
                joined[:-1] &= held(frequent, prefix_hash(symbols[:-1], symbols[1:]))
            at = np.flatnonzero(joined)
            for i in range(1, shortest - 1):
                at = at[joined[at + i]]
            columns, whole = [symbols[at + i] for i in range(shortest)], np.ones(len(at), bool)
            for i in range(shortest, longest):
                whole &= joined[at + i - 1]
                columns.append(np.where(whole, symbols[at + i], np.uint64(0)))
            place = ((functools.reduce(prefix_hash, columns[:shortest]) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(CountAutomaton.of([place, *columns], np.ones(len(at), np.int64)).branches(), shard)

    def union(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_range(parts):
            for columns, n in united(rows).prefixes(shortest):
                keep = n >= least
                columns = [c[keep].view(np.int64) for c in columns] + [np.zeros(keep.sum(), np.int64)] * (LONGEST - longest)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n[keep])], [*WORDS, "n"])

    shard = ["range", *WORDS[:longest], *(f"below{i}" for i in range(longest))]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(shard, ["int"] + ["array<long>"] * longest + ["array<int>"] * longest))
    shards = map_arrow(texts, windows, schema).repartition("range").sortWithinPartitions("range")
    return map_arrow(shards, union, f"{', '.join(f'{w} long' for w in WORDS)}, n long")


def _part(start: int, stop: int) -> list:
    """The words of a phrase from one place to another, filled up with zeros."""
    return [F.col(w).alias(f"p{i}") for i, w in enumerate(WORDS[start:stop])] + [F.lit(0).cast("long").alias(f"p{i}") for i in range(stop - start, LONGEST)]


def _length() -> Column:
    """The number of words of a phrase."""
    return functools.reduce(Column.__add__, ((F.col(w) != 0).cast("int") for w in WORDS))


def count_parts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """How often both sides of every cut of each phrase occur: w0 ..., n, cut, l and r.

    phrases: w0 to w3 (0 where shorter) and n; words: symbol and n.
    """
    zero = F.lit(0).cast("long")
    singles = words.select(F.col("symbol").alias("p0"), *(zero.alias(f"p{i}") for i in range(1, LONGEST)), "n")
    known = phrases.select(*_part(0, LONGEST), "n").unionByName(singles)
    cuts = [(size, cut) for size in range(2, LONGEST + 1) for cut in range(1, size)]
    sides = F.array(*(
        F.struct(F.lit(size).alias("size"), F.lit(cut).alias("cut"), F.lit(side).alias("side"), F.struct(*_part(i, j)).alias("part"))
        for size, cut in cuts
        for side, i, j in (("l", 0, cut), ("r", cut, size))
    ))
    asked = phrases.withColumn("side", F.explode(F.filter(sides, lambda s: s["size"] == _length())))
    asked = asked.select(*WORDS, "n", "side.cut", "side.side", "side.part.*")
    # Single words are parts of many phrases: each is asked for in several tasks.
    spread, single = 16, F.col("p1") == 0
    copies = F.when(single, F.sequence(zero, F.lit(spread - 1).cast("long"))).otherwise(F.array(zero))
    known = known.withColumn("salt", F.explode(copies)).select("salt", *(f"p{i}" for i in range(LONGEST)), "n")
    asked = asked.withColumn("salt", F.when(single, F.pmod(F.xxhash64(*WORDS), F.lit(spread))).otherwise(zero))
    both = known.select("*", *(F.lit(None).cast("long").alias(w) for w in WORDS), F.lit(0).alias("cut"), F.lit("").alias("side"))
    both = both.unionByName(asked)
    parts, names = ["salt", *(f"p{i}" for i in range(LONGEST))], [*WORDS, "n", "cut", "side"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_parts: list[pa.RecordBatch] = []
        automaton = None
        for batch in batches:
            is_part = pc.equal(batch.column("cut"), 0)
            held_parts.append(batch.filter(is_part))
            asked = batch.filter(pc.invert(is_part))
            if asked.num_rows:
                if automaton is None:  # the parts come first
                    rows = pa.Table.from_batches(held_parts)
                    automaton = CountAutomaton.of([rows.column(p).to_numpy().view(np.uint64) for p in parts], rows.column("n").to_numpy())
                found = automaton.look_up([asked.column(p).to_numpy().view(np.uint64) for p in parts])
                yield pa.RecordBatch.from_arrays([*(asked.column(c) for c in names), pa.array(found)], [*names, "found"])

    spread_rows = both.repartition(*parts).sortWithinPartitions("cut")
    schema = ", ".join(f"{w} long" for w in WORDS) + ", n long, cut int, side string, found long"
    found = map_arrow(spread_rows, compose, schema)
    one = {s: F.max(F.when(F.col("side") == s, F.col("found"))).alias(s) for s in "lr"}
    return found.groupBy(*WORDS, "n", "cut").agg(*one.values())


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that most deserve to be read as one, per language.

    docs: text and lang (null: ``und``); other columns are ignored.  Texts are cut into
    pieces at punctuation and line ends, and pieces into words at blanks and tabs, with A-Z
    in lower case; null and empty texts have none.  A phrase that occurs a times scores
    2,000,000 * a / (l + r), rounded down, where l and r are the occurrences of its two sides
    at the cut that gives the lowest score, the first of equal ones.  Phrases that occur
    less than ``least`` times are left out, as are those of which ``covered`` percent lie in
    one longer phrase.  Returns the ``top`` phrases of each language: lang, rank, phrase, a,
    l, r, n (the language's running words) and score; ties go to the more frequent phrase,
    then to the first by its bytes.
    """
    texts = _texts(docs)
    counted = stored(count_words(texts), "words")
    totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    running = totals.agg(F.sum("total")).first()[0] or 0
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shuffles, running // RANGE_WINDOWS)
    words = counted.filter(F.col("n") >= least)
    pairs = stored(count_windows(texts, frequent_bits(words.select(F.col("symbol").alias("hash"))), 2, 2, ranges, least), "phrases")
    pair_bits = frequent_bits(map_arrow(pairs, _pair_hashes, "hash long"))
    phrases = pairs.unionByName(stored(count_windows(texts, pair_bits, 3, LONGEST, ranges, least), "phrases"))

    cuts = count_parts(phrases, words.select("symbol", "n"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(n as decimal(19,0)) div cast(l + r as decimal(19,0))")
    scored = cuts.withColumn("score", score).groupBy(*WORDS, "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = [(i, j) for i in range(LONGEST) for j in range(i + 2, LONGEST + 1) if j - i < LONGEST]
    within = F.array(*(F.struct(*_part(i, j), F.lit(j).alias("end"), F.lit(j - i).alias("size")) for i, j in inner))
    within = F.filter(within, lambda p: (p["end"] <= _length()) & (p["size"] < _length()))
    longer = phrases.select("n", F.explode(within).alias("p")).groupBy(*(F.col(f"p.p{i}").alias(w) for i, w in enumerate(WORDS))).agg(F.max("n").alias("longer"))
    free = scored.join(longer, WORDS, "left").filter(f"longer is null or 100 * cast(longer as decimal(20,0)) < {covered} * cast(n as decimal(20,0))")

    names = words.select("symbol", "lang", F.col("word").cast("string").alias("word"))
    free = free.join(names.select(F.col("symbol").alias("w0"), "lang", F.col("word").alias("s0")), "w0")
    by_score = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"))
    best = stored(free.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top), "best")
    for i in range(1, LONGEST):
        best = best.join(names.select(F.col("symbol").alias(f"w{i}"), F.col("word").alias(f"s{i}")), f"w{i}", "left")
    best = best.withColumn("phrase", F.concat_ws(" ", *(f"s{i}" for i in range(LONGEST))))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), F.col("phrase").cast("binary"))
    best = best.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", "rank", "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("total").alias("n"), "best.score")


def _pair_hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        one, other = (part.column(w).to_numpy().view(np.uint64) for w in WORDS[:2])
        yield pa.RecordBatch.from_arrays([pa.array(prefix_hash(one, other).view(np.int64))], ["hash"])
