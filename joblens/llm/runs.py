"""Periodic runs: stretches where a text keeps repeating the same words.

A run has a smallest period q (words q apart are equal), is at least four
periods and six words long, and can't be extended. Short periods are found by
comparing the words with themselves at every short lag. Longer ones are found
by scale: at scale s, every stretch of s words is named by its content, and each
window keeps the place of its least name. In a run with a period between s/2
and s the windows repeat, so two neighbouring minimizers of equal name lie one
period apart. Such pairs are seeds, extended to both sides as far as the period
holds. Names of scale 2s come from pairs of names of scale s, so nothing rests
on hashes.

Documents are searched many at a time, laid end to end in one array.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
REPEATS = 4
SHORTEST = 6
# Periods up to this are found by lag, longer ones by scale; a power of two.
LAGS = 8
# Words that are searched together; a longer document is searched alone.
TOGETHER = 1 << 18

Run = tuple[int, int, int]


def _least(period: int) -> int:
    return max(SHORTEST, REPEATS * period)


def _primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no shorter period than ``period`` holds where that one does: such a one would divide it."""
    two = words[start : start + 2 * period]
    return not any(period % d == 0 and (two[d:] == two[:-d]).all() for d in range(1, period // 2 + 1))


def _by_lag(words: np.ndarray, period: int) -> Iterator[Run]:
    """Start, length and period of the runs of one short period."""
    if len(words) <= period:
        return
    breaks = np.flatnonzero(words[period:] != words[:-period])
    ends = np.append(breaks, len(words) - period)
    starts = np.append(0, breaks + 1)
    for k in np.flatnonzero(ends - starts + period >= _least(period)).tolist():
        if _primitive(words, int(starts[k]), period):
            yield int(starts[k]), int(ends[k] - starts[k]) + period, period


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal, compared in growing blocks."""
    at, size, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = a[at : min(at + size, n)] != b[at : min(at + size, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return n


def _minimizers(names: np.ndarray, width: int) -> np.ndarray:
    """The places of the least name (the first of equals) of every window of ``width`` places."""
    # Names mixed by an odd factor are in no order that texts could favour.
    least = (names.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) << np.uint64(32)
    least |= np.arange(len(names), dtype=np.uint64)
    reached = 1
    while reached < width and len(least) > reached:
        step = min(reached, width - reached)
        least = np.minimum(least[:-step], least[step:])
        reached += step
    return np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _by_scale(words: np.ndarray, names: np.ndarray, scale: int) -> Iterator[Run]:
    """The runs with a period above ``scale / 2`` and up to ``scale``; ``names`` are of stretches of ``scale`` words."""
    places = _minimizers(names, scale // 2)
    places = places[np.argsort(names[places], kind="stable")]
    apart = np.diff(places)
    pair = np.flatnonzero((names[places[1:]] == names[places[:-1]]) & (apart > scale // 2) & (apart <= scale))
    reached: dict[int, int] = {}
    for start, period in sorted(zip(places[pair].tolist(), apart[pair].tolist(), strict=True)):
        if start < reached.get(period, 0):
            continue
        before = _reach(words[:start][::-1], words[: start + period][::-1][: start])
        after = _reach(words[start:], words[start + period :])
        reached[period] = start + after + 1
        length = before + after + period
        if length >= _least(period) and _primitive(words, start - before, period):
            yield start - before, length, period


def find_runs(words: np.ndarray, longest: int) -> list[Run]:
    """Start, length and period of every run, in no order. No run is longer than ``longest`` words."""
    found = [run for period in range(1, LAGS + 1) for run in _by_lag(words, period)]
    names, scale = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while REPEATS * (scale + 1) <= longest:
        if len(names) <= scale:
            break
        pairs = names[:-scale] * (int(names.max()) + 1) + names[scale:]
        names, scale = np.unique(pairs, return_inverse=True)[1].astype(np.int64), 2 * scale
        if scale > LAGS:
            found += _by_scale(words, names, scale)
    return found


def runs_of(texts: list[list[str]]) -> list[list[Run]]:
    """The runs of each list of words, by start, then period."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ids: dict[str, int] = {}
    joined = np.empty(int(lengths.sum()) + len(texts), np.int64)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    for k, (first, text) in enumerate(zip(firsts.tolist(), texts, strict=True)):
        joined[first : first + len(text)] = [ids.setdefault(w, len(ids)) for w in text]
        joined[first + len(text)] = -1 - k  # a word of its own ends each text
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, int(lengths.max(initial=0))):
        k = int(np.searchsorted(firsts, start, side="right")) - 1
        found[k].append((start - int(firsts[k]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words, joined by spaces, with only the first period of each run left."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return " ".join(w for w, g in zip(words, np.cumsum(gone).tolist(), strict=False) if not g) if runs else " ".join(words)


def _groups(texts: Iterator[str]) -> Iterator[list[list[str]]]:
    group, size = [], 0
    for text in texts:
        words = WORD.findall(text)
        if group and size + len(words) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` of every row.

    ``runs`` holds structs ``start, length, period`` (in words, by start, then
    period); ``text`` is the text with each run cut down to its first period, its
    words joined by single spaces. Null and blank texts have no runs and an empty
    text. Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(t.as_py() for t in batch.column(1)):
                found = runs_of(group)
                runs = [[dict(zip(run.names, r, strict=True)) for r in x] for x in found]
                text = [collapse(words, x) for words, x in zip(group, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array(runs, pa.list_(run)), pa.array(text, pa.string())],
                    names=["doc_id", "runs", "text"])
                at += len(group)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    The run with the greatest length / period counts (ties: smallest start, then
    period); without runs its four columns are null.
    """
    def repeats_more(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(b["period"].isNull() | (left >= right), a).otherwise(b)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    first = F.get("runs", F.lit(0))
    most = F.aggregate("runs", first, lambda best, r: repeats_more(best, r))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("text"), 256).alias("collapsed_sha256"))
