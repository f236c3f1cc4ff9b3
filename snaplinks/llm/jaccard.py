"""Groups of documents whose sets of word n-grams are similar, found without missing any.

Sets of similar size are compared through signatures: the domain of n-grams is cut into
parts by a hash, and each signature covers a subset of the parts.  Two sets of a size band
that reach the similarity differ in so few n-grams that at least one subset is equal in
both, so they share its signature.  The parts come in groups of three, and every two of a
group make a subset: with more than k / 2 groups, one group holds at most one of k
differences, which spoils one part and leaves the subset of the other two.

Equal sets count as one node throughout, whatever the number of their copies.  Nodes that
share a signature meet the smallest node that has it.  Each node is first compared with the
smallest node it met within reach: bit sketches tell that, as their distance never exceeds
that of the sets.  Nodes that met the same smallest node and still lie in several components
are then all compared across these components: on sketches, within reach on finer sketches
that grow with the sets, as large sets fill the others, and what is left on the sets.
Only links that join two components are returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplinks.llm.batches import Scratch, batch_slices, distinct_words, id_and_text, map_arrow, mix, stored, text_slices, window_hashes, word_hashes
from snaplinks.llm.components import components

SKETCH_BITS = 2048
# Nodes that are compared with each other in one task; larger groups are cut into blocks,
# and every two blocks meet.
BLOCK = 1024
# Nodes whose signatures a task remembers to have sent, so that copies are sent once.
SEEN = 100_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as ascending hashes; a shorter text is one n-gram.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    for part in text_slices(texts):
        words, places, offsets = distinct_words(pc.ascii_lower(part.view(pa.string())).view(pa.binary()))
        if b"" in words:
            real = places != words.index(b"")
            offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
            places = places[real]
        hashes = word_hashes(words)[places]
        windows = window_hashes(hashes, n)
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            if b - a >= n:
                yield np.unique(windows[a : b - n + 1])
            elif b > a:
                yield window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield windows[:0]


class Signatures:
    """Signatures of sets for a similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]  # first size of each band
        while self.edges[-1] < 1 << 40:  # a similar set lies in the same band or a neighbour
            self.edges.append(int(self.edges[-1] * max(1.25, 100 / percent)) + 1)

    def differences(self, total: int) -> int:
        """Most elements that two sets of ``total`` elements in all may not share."""
        return total * (100 - self.percent) // (100 + self.percent)

    def groups(self, band: int, most: int) -> tuple[int, int]:
        """Groups of parts for up to ``most`` differences, and how many of them are spare.

        A subset of two empty parts is equal in sets that have nothing in common.  Each spare
        group holds one more subset that similar sets share, so a set with no more groups with
        such subsets than spare ones need not send these; the others send all.
        """
        needed = most // 2 + 1
        bare = 3 * needed * math.exp(-2 * self.edges[band] / (3 * needed))
        spare = int(2 * bare + 0.9)
        return needed + spare, spare

    def of(self, grams: np.ndarray) -> np.ndarray:
        """The set's signatures in its band and, if a similar set may be there, the next."""
        size = len(grams)
        band = int(np.searchsorted(self.edges, size, "right")) - 1
        bands = [band]
        if 100 * size >= self.percent * self.edges[band + 1]:
            bands.append(band + 1)
        spread, made = mix(grams), [np.zeros(0, np.uint64)]
        for band in bands:
            most = self.differences(2 * (self.edges[band + 1] - 1))
            if most == 0:
                continue  # only equal sets are similar here
            groups, spare = self.groups(band, most)
            part = (spread % np.uint64(3 * groups)).astype(np.int64)
            sums = np.zeros(3 * groups, np.uint64)
            np.add.at(sums, part, grams * spread)
            sums = sums.reshape(-1, 3)
            pairs = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
            tags = np.arange(3 * groups, dtype=np.uint64) + np.uint64(band << 40)
            signatures = mix(mix(pairs.reshape(-1)) + mix(tags))
            filled = np.bincount(part, minlength=3 * groups).reshape(-1, 3) > 0
            bare = filled.sum(axis=1)[:, None] == filled
            if bare.any(axis=1).sum() <= spare:
                signatures = signatures[~bare.reshape(-1)]
            made.append(signatures)
        return np.concatenate(made)


def sketch(grams: np.ndarray, size: int = SKETCH_BITS) -> bytes:
    """Parities of the set's elements by hash, in ``size`` bits; one more element flips one bit."""
    bits = np.bincount((mix(grams) >> np.uint64(7)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def fine_sketch(grams: np.ndarray) -> bytes:
    """A sketch of at least two bits for each element, in a power of two."""
    return sketch(grams, max(SKETCH_BITS, 1 << (2 * len(grams)).bit_length()))


def node_of(grams: np.ndarray) -> int | None:
    """A 64-bit fingerprint of a set; None for the empty set."""
    if not len(grams):
        return None
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def slices(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bound what a task holds."""
    return (rows for part in parts for rows in batch_slices(part, 4 << 20))


def _nodes(texts: DataFrame, n: int) -> DataFrame:
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            sets = [(len(grams), node_of(grams)) for grams in ngram_sets(part.column(1), n)]
            sizes, nodes = zip(*sets) if sets else ((), ())
            columns = [part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_shingles", "node"])

    return map_arrow(texts, run, "doc_id long, row long, n_shingles long, node long")


def _met(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs of the smallest node that has a signature (a) and another one that has it (b)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, seen = Signatures(percent), set()
        for part in slices(parts):
            if len(seen) > SEEN:
                seen.clear()
            found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for grams in ngram_sets(part.column(1), n):
                node = node_of(grams)
                if node is not None and node not in seen:
                    seen.add(node)
                    found.append(signatures.of(grams))
                    owners.append(np.full(len(found[-1]), node))
            arrays = [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))]
            yield pa.RecordBatch.from_arrays(arrays, ["signature", "node"])

    rows = map_arrow(texts.select("doc_id", "text"), run, "signature long, node long")
    least = F.min("node").over(Window.partitionBy("signature"))
    return rows.select(least.alias("a"), F.col("node").alias("b")).filter("a != b").distinct()


def _sets(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The n-grams and sketches of each wanted node, read from one document of each."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            sets = list(ngram_sets(part.column(1), n))
            columns = [
                pa.array(list(map(node_of, sets)), pa.int64()),
                pa.array(list(map(len, sets)), pa.int64()),
                pa.array(list(map(sketch, sets)), pa.binary()),
                pa.array(list(map(fine_sketch, sets)), pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "sketch", "fine", "grams"])

    rows = texts.join(wanted, "row", "left_semi").dropDuplicates(["row"]).select("row", "text")
    return map_arrow(rows, run, "node long, size long, sketch binary, fine binary, grams binary")


def alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` / 100 of their union."""
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Sketches as rows of a matrix, folded to the size of the shortest, which keeps them parities."""
    sizes = pc.binary_length(column).to_numpy()
    words = int(sizes.min()) // 8 if len(sizes) else SKETCH_BITS // 64
    folded = np.empty((len(sizes), words), np.uint64)
    for size in np.unique(sizes):
        same = sizes == size
        parts = np.frombuffer(b"".join(column.filter(pa.array(same)).to_pylist()), np.uint64)
        folded[same] = np.bitwise_xor.reduce(parts.reshape(-1, size // 8 // words, words), axis=1)
    return folded


def _within_reach(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule out the similarity."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            apart = np.bitwise_count(_sketches(part.column("x")) ^ _sketches(part.column("y"))).sum(axis=1, dtype=np.int64)
            total = part.column("m").to_numpy() + part.column("n").to_numpy()
            yield part.filter(pa.array(apart <= total * (100 - percent) // (100 + percent))).select(["a", "b"])

    one = sets.select(F.col("node").alias("a"), F.col("sketch").alias("x"), F.col("size").alias("m"))
    other = sets.select(F.col("node").alias("b"), F.col("sketch").alias("y"), F.col("size").alias("n"))
    return map_arrow(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y", "m", "n"), run, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sides = zip(part.column(2), part.column(3))
            keep = [alike(*(np.frombuffer(side.as_buffer(), np.uint64) for side in pair), percent) for pair in sides]
            yield part.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    one = sets.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    return map_arrow(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y"), run, "a long, b long")


def _candidates(group: pa.Table, parts: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a group with later rows of other components within reach, nearest first.

    With two different blocks i and j, only nodes of different blocks are compared.  The
    caller may change ``parts``, the components, in between.
    """
    sizes, blocks = group.column("size").to_numpy(), group.column("block").to_numpy()
    cross = group.column("i")[0].as_py() != group.column("j")[0].as_py()
    bits = _sketches(group.column("sketch"))
    for i in range(group.num_rows - 1):
        later = np.flatnonzero((parts[i + 1 :] != parts[i]) & ((blocks[i + 1 :] != blocks[i]) == cross)) + i + 1
        apart = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = apart <= (sizes[later] + sizes[i]) * (100 - percent) // (100 + percent)
        if near.any():
            yield i, later[near][np.argsort(apart[near], kind="stable")]


def _undecided(group: pa.Table, percent: int) -> pa.Table:
    """The rows of a group that are within reach of a row of another component."""
    keep = np.zeros(group.num_rows, bool)
    for i, near in _candidates(group, group.column("component").to_numpy(), percent):
        keep[i] = keep[near] = True
    return group.filter(pa.array(keep))


def _joining_links(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of components that similar nodes of a group join, one for each join."""
    own = group.column("component").to_numpy()
    parts, sets, links = own.copy(), group.column("grams").to_pylist(), []
    for i, near in _candidates(group, parts, percent):
        one = np.frombuffer(sets[i], np.uint64)
        for j in near.tolist():
            if parts[j] != parts[i] and alike(one, np.frombuffer(sets[j], np.uint64), percent):
                links.append((int(own[i]), int(own[j])))
                parts[parts == parts[j]] = parts[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _by_group(rows: DataFrame, keys: list[str], of: Callable[[pa.Table, int], pa.Table], percent: int, schema: str) -> DataFrame:
    """Apply ``of`` to the rows of each key; many small groups share a call of the worker."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for part in parts:
            columns = np.stack([part.column(c).to_numpy().astype(np.int64) for c in keys])
            starts = np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)])).tolist()
            for start, stop in zip(starts, [*starts[1:], part.num_rows]):
                if (now := tuple(columns[:, start].tolist())) != key:
                    if held:
                        yield from of(pa.Table.from_batches(held), percent).to_batches()
                    held, key = [], now
                held.append(part.slice(start, stop - start))
        if held:
            yield from of(pa.Table.from_batches(held), percent).to_batches()

    return map_arrow(rows.repartition(*keys).sortWithinPartitions(*keys), run, schema)


def _open_links(met: DataFrame, sets: DataFrame, joined: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of components with similar nodes, among the nodes that met the same smallest node.

    In a large group, nodes of its largest component meet only the blocks of the others.
    """
    rows = met.select(F.col("a").alias("first"), F.col("b").alias("node"))
    rows = rows.unionByName(rows.select("first", F.col("first").alias("node")).distinct())
    labelled = rows.join(joined, "node", "left").select("first", "node", F.coalesce("component", "node").alias("component"))
    labelled = scratch.stored(labelled, "met")
    counts = labelled.groupBy("first", "component").agg(F.count("*").alias("n"))
    groups = counts.groupBy("first").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main")).filter("all > main.n")
    small = F.col("all") <= BLOCK
    groups = groups.select(
        "first",
        F.col("main.component").alias("main"),
        F.when(small, 1).otherwise(F.ceil((F.col("all") - F.col("main.n")) / BLOCK)).cast("int").alias("inner"),
        F.when(small, 0).otherwise(F.ceil(F.col("main.n") / BLOCK)).cast("int").alias("outer"),
    )
    place, apart = F.xxhash64("node"), (F.col("component") == F.col("main")) & (F.col("outer") > 0)
    block = F.when(apart, F.col("inner") + F.pmod(place, F.greatest("outer", F.lit(1)))).otherwise(F.pmod(place, "inner"))
    others = F.sequence(F.lit(0), F.col("inner") - 1 + F.when(apart, 0).otherwise(F.col("outer")))
    rows = labelled.join(groups, "first").select("first", "node", "component", block.cast("int").alias("block"), F.explode(others).alias("other"))
    rows = rows.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")
    keys, columns = ["first", "i", "j"], ["first", "i", "j", "block", "node", "component", "size", "sketch"]
    schema = "first long, i int, j int, block int, node long, component long, size long, sketch binary"
    compared = rows.join(sets.select("node", "size", "sketch"), "node").select(*columns)
    undecided = scratch.stored(_by_group(compared, keys, _undecided, percent, schema), "undecided")
    finer = undecided.drop("sketch").join(sets.select("node", F.col("fine").alias("sketch")), "node").select(*columns)
    undecided = scratch.stored(_by_group(finer, keys, _undecided, percent, schema), "undecided")
    whole = undecided.join(sets.select("node", "grams"), "node").select(*columns, "grams")
    return _by_group(whole, keys, _joining_links, percent, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    docs: doc_id and text; other columns are ignored.  Two documents are linked if their
    sets share at least ``percent`` / 100 of their union.  Returns one row per row of docs:
    doc_id, n_shingles (size of its set) and component_id (the smallest doc_id that links
    reach from it, its own included).  A text of fewer than n words is a single n-gram; a
    null text or one without words has none and is linked with nothing.  Sets are compared
    by 64-bit hashes.  Null ids take part in groups but name none while another id can.
    """
    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    nodes = stored(_nodes(texts, n), "nodes")
    with Scratch(docs.sparkSession) as scratch:
        met = scratch.stored(_met(texts, n, percent), "pairs")
        used = met.select(F.col("a").alias("node")).unionByName(met.select(F.col("b").alias("node"))).distinct()
        wanted = nodes.groupBy("node").agg(F.min("row").alias("row")).join(used, "node", "left_semi").select("row")
        sets = scratch.stored(_sets(texts, scratch.stored(wanted, "wanted"), n), "sets")
        near = scratch.stored(_within_reach(met, sets, percent).groupBy("b").agg(F.min("a").alias("a")), "near")
        joined = components(_similar(near, sets, percent), scratch)
        wider = components(_open_links(met, sets, joined, percent, scratch), scratch)
        # One row per node first, so that copies in large numbers meet only one small row.
        owners = nodes.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(joined, "node", "left")
        owners = owners.withColumn("component", F.coalesce("component", "node"))
        wider = wider.select(F.col("node").alias("component"), F.col("component").alias("whole"))
        owners = owners.join(wider, "component", "left").select("node", "doc_id", F.coalesce("whole", "component").alias("component"))
        owners = scratch.stored(owners, "owners")
        first = owners.groupBy("component").agg(F.min("doc_id").alias("first"))
        named = stored(owners.join(first, "component").select("node", "first"), "named")
    return nodes.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
