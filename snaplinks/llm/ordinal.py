"""Document quality as an ordinal regression on graded ratings.

A text's score is the sum of shared weights over its hashed words, word shapes and its
repetition level.  Ordered thresholds cut the score into grades: the probability that a
document reaches grade j or better is the logistic function of score minus threshold j.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.llm.batches import id_and_text, map_arrow, map_documents
from snaplinks.llm.vocabulary import KNOWN_WORDS

SHAPE = bytes(
    65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.S)
EDGES = b".,;:!?\"'()"


@dataclass(frozen=True)
class OrdinalParams:
    """buckets: hashed features.  sample: labelled documents used for fitting, at most.
    support: documents of the sample that must hold a feature for it to get a weight.
    """

    buckets: int = 1 << 18
    sample: int = 20_000
    support: int = 8
    epochs: int = 60
    rate: float = 0.1
    decay: float = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better and so on, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


class Features:
    """The distinct hashed features of a text."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.known: dict[bytes, tuple[int, int]] = {}

    def _word(self, word: bytes) -> tuple[int, int]:
        shape = RUNS.sub(rb"\1+", word.translate(SHAPE))
        return zlib.crc32(word.strip(EDGES).lower()) % self.buckets, zlib.crc32(shape, 1) % self.buckets

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        distinct = set(words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = distinct
        for word in new:
            self.known[word] = self._word(word)
        found = {i for word in distinct for i in self.known[word]}
        level = int(8 * len(distinct) / len(words)) if words else -1
        found.add(zlib.crc32(b"distinct %d %d" % (level, min(len(words), 4000).bit_length()), 2) % self.buckets)
        return np.fromiter(found, np.int32, len(found))


def fit(docs: DataFrame, grades: DataFrame, params: OrdinalParams = OrdinalParams()) -> OrdinalModel:
    """Fit weights and thresholds on a bounded sample of rated documents.

    grades: doc_id and grade (0 is worst; grades must be consecutive).  Null ids or grades
    are ignored, of repeated ids the lowest grade counts.  Without any rating every
    document gets the middle score.
    """
    rated = grades.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(params.sample)
    buckets = params.buckets

    def run(parts):
        features = Features(buckets)
        for part in parts:
            found = pa.array([features.of(t.as_py()) for t in part.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("grade"), found], ["grade", "features"])

    rows = id_and_text(docs).join(F.broadcast(sample), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    table = map_arrow(rows, run, "grade int, features array<int>").toArrow()
    if not table.num_rows:
        return OrdinalModel(np.zeros(buckets, np.float32), np.zeros(1))
    lists = table.column("features").combine_chunks()
    columns = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return _descend(table.column("grade").to_numpy(), row, columns, params)


def _descend(grade: np.ndarray, row: np.ndarray, column: np.ndarray, params: OrdinalParams) -> OrdinalModel:
    """Gradient descent with Adam's step sizes on the cumulative-link likelihood."""
    n, levels = len(grade), max(int(grade.max()), 1)
    held = np.bincount(column, minlength=params.buckets) >= params.support
    row, column = row[held[column]], column[held[column]]
    used, column = np.unique(column, return_inverse=True)
    weights, thresholds = np.zeros(len(used)), np.linspace(-1.0, 0.0, levels) if levels > 1 else np.zeros(1)
    first, second = np.zeros(len(used) + levels), np.zeros(len(used) + levels)
    reached = grade[:, None] >= np.arange(1, levels + 1)[None, :]
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, params.epochs + 1):
        scores = np.bincount(row, weights[column], n)
        tails = np.column_stack([np.ones(n), logistic(scores[:, None] - thresholds[None, :]), np.zeros(n)])
        slopes = tails * (1 - tails)
        at = np.arange(n)
        likely = np.maximum(tails[at, grade] - tails[at, grade + 1], 1e-9)
        by_score = -(slopes[at, grade] - slopes[at, grade + 1]) / likely
        by_threshold = np.array(
            [(slopes[:, j] * ((grade == j) * 1.0 - (grade == j - 1)) / likely).sum() for j in range(1, levels + 1)]
        )
        gradient = np.concatenate([np.bincount(column, by_score[row], len(used)), by_threshold]) / n
        gradient[: len(used)] += params.decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = params.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights -= move[: len(used)]
        thresholds = np.sort(thresholds - move[len(used) :])
    shared = np.zeros(params.buckets, np.float32)
    shared[used] = weights
    return OrdinalModel(shared, thresholds)


def grade_documents(docs: DataFrame, model: OrdinalModel, keep_grade: int = 2, least: float = 0.5) -> DataFrame:
    """Expected grade of every document and the probability that it reaches ``keep_grade``.

    Returns doc_id, expected_grade, tail_probability and kept (a tail probability of at
    least ``least``), one row per row of docs.  A null or empty text is scored as a text
    without words.
    """
    buckets, tail = len(model.weights), min(keep_grade, len(model.thresholds)) - 1

    def make():
        features = Features(buckets)

        def of(text: bytes) -> tuple:
            tails = model.tails(np.array([model.weights[features.of(text)].sum(dtype=np.float64)]))[0]
            return float(tails.sum()), float(tails[tail]), bool(tails[tail] >= least)

        return of

    fields = [pa.field("expected_grade", pa.float64()), pa.field("tail_probability", pa.float64()), pa.field("kept", pa.bool_())]
    return map_documents(id_and_text(docs), make, "expected_grade double, tail_probability double, kept boolean", fields)
