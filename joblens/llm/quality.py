"""Grading texts by ordinal regression on rated examples.

Ratings are ordered grades: 0 toxic, 1 poor, 2 good. A cumulative-link model
gives every hashed feature of a text one weight, shared by all grades, and puts
ordered thresholds on the sum: the chance of a grade above ``k`` is
``sigmoid(sum - threshold[k])``. It yields an expected grade for ranking and
the chance of the top grade for selection.

The model is fitted on at most ``sample`` rated texts, drawn by a hash of their
id; applying it reads every text in full.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import table, text_of

GRADES = 3
SAMPLE = 12_000
BITS = 20
# Words that a worker remembers at most, at some 150 bytes each.
WORDS = 300_000
# Features in fewer rated texts than this tell nothing about others.
LEAST_TEXTS = 3
# A text is rejected when its chance of the top grade is below this.
KEEP = 0.2


def _word(word: str) -> int:
    """Three hashed features of a word, then a bit for a shouted one and a bit for one that ends in signs."""
    plain = word.strip(".,;:!?\"'()").lower()
    whole, *starts = (zlib.crc32(x.encode()) >> (32 - BITS) for x in (plain, *(f"^{plain[:n]}" for n in (4, 5) if len(plain) > n)))
    four, five = (*starts, whole, whole)[:2]
    signs = not word[-1].isalnum() and not word[-2:-1].isalnum()
    return whole | four << BITS | five << 2 * BITS | (word.isupper() and len(word) > 1) << 3 * BITS | signs << 3 * BITS + 1


class _Words(dict):
    """Words met so far, each as one number: workers outlive the step that grades, and what they remember with them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS:
            self.clear()
        self[word] = found = _word(word)
        return found


_words = _Words()


def features(text: str) -> np.ndarray:
    """Hashed features: words, word starts, and how much of the text is shouted, repeated or marked with signs."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint32)
    counts = Counter(words)
    known, times = np.fromiter(map(_words.__getitem__, counts), np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
    n, ids = len(words), (1 << BITS) - 1
    shares = {
        "caps": int((times * (known >> 3 * BITS & 1)).sum()),
        "signs": int((times * (known >> 3 * BITS + 1)).sum()),
        "again": sum(map(eq, words, islice(words, 1, None))),
        "same": n - len(counts),
    }
    levels = [zlib.crc32(f"#{k}{step}".encode()) >> (32 - BITS) for k, v in shares.items() for step in range(1, 1 + 10 * v // n)]
    return np.unique(np.concatenate([known & ids, known >> BITS & ids, known >> 2 * BITS & ids, np.array(levels, np.int64)])).astype(np.uint32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """The chance of a grade above each threshold."""
        return _sigmoid(self.weights[features(text)].sum() - self.thresholds)


def fit(texts: list[np.ndarray], grades: np.ndarray, steps: int = 120, decay: float = 1e-3, rate: float = 0.08) -> Model:
    """Maximum likelihood with a penalty on weights, by Adam over all texts.

    Without any rated text every text counts as good.
    """
    weights, n = np.zeros(1 << BITS, np.float32), len(texts)
    if not n:
        return Model(weights, np.full(GRADES - 1, -30.0))
    used, column = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    often = np.bincount(column)[column] >= LEAST_TEXTS
    column, row = column[often], row[often]
    # Common grades would drown rare ones.
    share = np.bincount(grades, minlength=GRADES) / n
    weight = 1 / np.sqrt(np.maximum(share[grades], 1e-3))
    weight /= weight.sum()
    # Thresholds are a first one and positive gaps, so they stay in order.
    value = np.zeros(len(used) + GRADES - 1)
    value[len(used)] = -2.0
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        gaps = np.exp(value[len(used) + 1 :])
        edges = np.concatenate([[np.inf], -(value[len(used)] + np.concatenate([[0], np.cumsum(gaps)])), [-np.inf]])
        total = np.bincount(row, value[: len(used)][column], minlength=n)
        high, low = _sigmoid(total + edges[grades]), _sigmoid(total + edges[grades + 1])
        # d log(high - low) by the sum, and by either edge.
        chance = np.maximum(high - low, 1e-9)
        by_high, by_low = -weight * high * (1 - high) / chance, weight * low * (1 - low) / chance
        by_edge = np.bincount(grades, by_high, GRADES + 1) + np.bincount(grades + 1, by_low, GRADES + 1)
        slope = np.concatenate([np.bincount(column, (by_high + by_low)[row], len(used)) + decay * value[: len(used)],
                                [-by_edge[1:-1].sum()], -np.cumsum(by_edge[2:-1][::-1])[::-1] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[used] = value[: len(used)]
    return Model(weights, value[len(used)] + np.concatenate([[0], np.cumsum(np.exp(value[len(used) + 1 :]))]))


def rated(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` of labels with ``quality`` and ``toxic``; the lowest of repeated ratings counts."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return (labels.select("doc_id", grade.alias("grade")).dropna()
            .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")))


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` rated documents."""
    chosen = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "grade")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["features", "grade"])

    # Repeated documents add rows to the sample, so it is bounded once more.
    rows = texts.mapInArrow(hashed, "features binary, grade int").limit(sample).collect()
    rows.sort()
    return fit([np.frombuffer(r.features, np.uint32) for r in rows], np.array([r.grade for r in rows], int))


def grade(docs: DataFrame, model: Model, keep: float = KEEP) -> DataFrame:
    """``doc_id, expected_grade, p_good, kept`` of every row.

    Null and empty texts have no features and are graded by the thresholds
    alone. Repeated rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", text_of().alias("text"))
    shared = spark.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([shared.value.above(t.as_py()) for t in batch.column(1)]).reshape(-1, GRADES - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= keep)],
                names=["doc_id", "expected_grade", "p_good", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(graded, f"doc_id {kind}, expected_grade double, p_good double, kept boolean")


def only_good(docs: DataFrame, model: Model, keep: float = KEEP) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a chance of at least ``keep`` to be good."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.above(t.as_py() or "")[-1] >= keep for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def document_grades(spark, tables_dir: str) -> DataFrame:
    """Every document graded by a model of the rated ones."""
    docs = table(spark, tables_dir, "documents")
    return grade(docs, train(docs, rated(table(spark, tables_dir, "labels"))))
