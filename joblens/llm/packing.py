"""Packing documents into training sequences by cutting-stock column generation.

Every document is tokenized once. Whole sequences are cut off its front; what
remains is one shorter piece. The histogram of piece lengths (a few hundred
classes, whatever the number of documents) is all that the planner sees: a
linear program chooses how often to use each pattern of lengths, new patterns
are priced by a knapsack over the program's prices, and the rounded patterns
are handed to the pieces by their rank within their length class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from joblens.llm.bpe import codec, default_vocabulary
from joblens.llm.tables import fixed, table, text_of

SEQUENCE = 2048
END_ID = 1
# Lengths are planned in steps of this many tokens; a piece pads at most STEP - 1.
STEP = 4
# The linear program ends when it is proven this close to its optimum.
GAP = 2e-3


def pieces(docs: DataFrame, sequence: int = SEQUENCE, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    path = vocabulary or default_vocabulary()
    rows = docs.select("doc_id", text_of().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(path).encode
        for batch in batches:
            at, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                for k in range(0, n, sequence):
                    part = ids[4 * k : 4 * (k + sequence)]
                    at.append(i)
                    start.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    total.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


@dataclass
class Plan:
    """Runs of ranks: pieces of ``size`` ranked from ``rank`` on fill sequences from ``first`` on, ``each`` to a sequence."""

    size: np.ndarray
    rank: np.ndarray
    first: np.ndarray
    each: np.ndarray


def _best_pattern(value: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the room (unbounded knapsack); sizes ascend."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for r in range(1, room + 1):
        best[r] = best[r - 1]
        if k := fits[r]:
            gain = value[:k] + best[r - sizes[:k]]
            i = int(gain.argmax())
            if gain[i] > best[r] + 1e-12:
                best[r], last[r] = gain[i], i
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return float(best[room]), pattern


def _fullest(sizes: np.ndarray, some: np.ndarray, room: int) -> np.ndarray:
    """The largest of ``some`` classes once, and what fills the rest best, larger pieces first."""
    pattern = np.zeros(len(sizes))
    pattern[some[-1]] = 1
    fit = some[sizes[some] <= room - sizes[some[-1]]]
    if len(fit):
        pattern[fit] += _best_pattern(sizes[fit] * (1 + 1e-6 * sizes[fit]), sizes[fit], room - sizes[some[-1]])[1]
    return pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination. The planner runs in the driver, where BLAS threads
    can hang once the process has started others, so it calls no BLAS routine."""
    m = len(matrix)
    work = np.hstack([matrix, np.eye(m)])
    for k in range(m):
        pivot = k + int(np.abs(work[k:, k]).argmax())
        work[[k, pivot]] = work[[pivot, k]]
        work[k] /= work[k, k]
        rows = np.flatnonzero(work[:, k])
        rows = rows[rows != k]
        work[rows] -= work[rows, k][:, None] * work[k]
    return work[:, m:]


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """The matrix-vector product, without BLAS as well."""
    return np.einsum("ij,j->i", matrix, vector)


def solve(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each, by column generation."""
    m = len(sizes)
    # The first patterns each use up one class, so they form a triangular basis.
    patterns, left, some = np.zeros((m, m)), demand.astype(float), np.arange(m)
    while len(some):
        pattern = _fullest(sizes, some, room)
        ratio = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        left = np.maximum(left - pattern * ratio[out], 0)
        some = some[some != out]
    bound = float(demand @ sizes) / room
    for turn in range(20 * m):
        if turn % 50 == 0:
            inverse = _inverse(patterns)
        use = np.maximum(_times(inverse, demand), 0)
        prices = inverse.sum(axis=0)
        worth, pattern = _best_pattern(prices, sizes, room)
        bound = max(bound, use.sum() / worth)
        if use.sum() <= bound * (1 + GAP):
            break
        step = _times(inverse, pattern)
        ratio = np.where(step > 1e-7, use / np.where(step > 1e-7, step, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return patterns, use


def _fill(sizes: np.ndarray, left: np.ndarray, room: int) -> Iterator[np.ndarray]:
    """The pieces that rounding left over: the largest first into each sequence, then what fills it best."""
    left = left.copy()
    while left.any():
        pattern, free = np.zeros(len(sizes), int), room
        while len(some := np.flatnonzero((left > 0) & (sizes <= free))):
            best = np.minimum(_fullest(sizes, some, free).astype(int), left)
            pattern += best
            left -= best
            free -= int(best @ sizes)
        yield pattern


def plan(histogram: dict[int, int], room: int) -> Plan:
    """The packing plan for so many pieces of each size (both in steps)."""
    sizes = np.array(sorted(histogram), int)
    left = np.array([histogram[s] for s in sizes.tolist()], int)
    chosen: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        patterns, use = solve(sizes, left.astype(float), room)
        for pattern, times in zip(patterns.T.astype(int), np.floor(use + 1e-9).astype(int), strict=True):
            if times:
                times = min(times, int((left[pattern > 0] // pattern[pattern > 0]).min()))
            if times:
                chosen.append((pattern, times))
                left = left - pattern * times
        chosen += [(pattern, 1) for pattern in _fill(sizes, left, room)]
    ranks, first, runs = np.zeros(len(sizes), int), 0, []
    for pattern, times in chosen:
        for k in np.flatnonzero(pattern):
            runs.append((sizes[k], ranks[k], first, pattern[k]))
            ranks[k] += pattern[k] * times
        first += times
    return Plan(*(np.array(x, np.int64) for x in zip(*sorted(runs), strict=True))) if runs else Plan(*[np.zeros(0, np.int64)] * 4)


def pack(docs: DataFrame, sequence: int = SEQUENCE, vocabulary: str | None = None) -> DataFrame:
    """Every document of ``docs`` cut into pieces and placed in sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``, one row per piece. A document is its token ids and the end id 1,
    so a null or empty text is a piece of one token. Repeated rows are packed
    each for itself; other columns are ignored; no rows give no pieces.
    """
    room = sequence // STEP
    cut = fixed(pieces(docs, sequence, vocabulary).withColumn("size", F.ceil(F.col("length") / STEP).cast("long")))
    histogram = {r["size"]: r["count"] for r in cut.groupBy("size").count().collect()}
    layout = plan(histogram, room)

    # Ranks within a length class, which may hold most pieces: ranked in even
    # parts, then moved up by the number of pieces in the parts before.
    parts = 1 + isqrt(sum(histogram.values()))
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    by_part = Window.partitionBy("size", "part")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = (dealt.groupBy("size", "part").count()
             .select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    ranked = (dealt.withColumn("rank", F.row_number().over(by_part.orderBy("doc_id", "start", "ids_crc32")) - 1)
              .join(moved, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before")))

    @F.pandas_udf("bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.Series:
        span = int(max(layout.rank.max(initial=0), rank.max() if len(rank) else 0)) + 1
        run = np.searchsorted(layout.size * span + layout.rank, size.to_numpy() * span + rank.to_numpy(), side="right") - 1
        return pd.Series(layout.first[run] + (rank.to_numpy() - layout.rank[run]) // layout.each[run])

    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranked.withColumn("sequence_id", place("size", "rank"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")))


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(table(spark, tables_dir, "documents"))
