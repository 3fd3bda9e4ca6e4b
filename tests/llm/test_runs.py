"""Periodic runs against a brute-force search, and their reports."""

import hashlib
import random

import numpy as np

from joblens.llm import runs


def _brute(words):
    """Every stretch that keeps a period and can't be extended, with no smaller period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                stretch = words[start : start + length]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts(n, seed=6):
    pick = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < pick.choice([0, 5, 60, 400]):
            some = [pick.choice("abcdefgh"[: pick.randint(1, 8)]) for _ in range(pick.choice([1, 2, 3, 8, 9, 16, 17, 31, 40]))]
            stretch = some * pick.randint(1, 6)
            words += stretch[: len(stretch) - pick.randint(0, len(some) - 1)]
        yield words


def test_equals_brute_force():
    texts = list(_texts(1500))
    assert runs.runs_of(texts) == [_brute(t) for t in texts]
    assert any(r[2] > 32 for t in texts for r in _brute(t))


def test_one_word_and_alternating_names():
    texts = [["a"] * n for n in range(12)] + [["a", "b"] * 5_000, [str(i % 999) for i in range(4_500)]]
    found = runs.runs_of(texts)
    assert found[5] == [] and found[6] == [(0, 6, 1)] and found[12] == [(0, 10_000, 2)] and found[13] == [(0, 4_500, 999)]


def test_long_documents():
    pick = np.random.default_rng(1)
    block = pick.integers(0, 500, 70_000).astype(str).tolist()
    words = block[:100] + block * 4 + block[:7] + ["x"] * 300_000
    (_, length, period), last = runs.runs_of([words])[0]
    assert (length, period) == (280_007, 70_000) and last == (280_107, 300_000, 1)


def test_report_and_odd_rows(spark):
    text = "go\tto  go to go to go to now now now now now now"
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, None, 1), (3, " \n", 1), (4, "one", 1)],
                                 "doc_id bigint, text string, runs int")
    rows = runs.run_report(docs).collect()
    same = [r for r in rows if r.doc_id == 1]
    assert len(rows) == 5 and same[0] == same[1]
    assert same[0][1:6] == (2, 8, 6, 1, 6000)
    assert same[0].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert same[0].collapsed_sha256 == hashlib.sha256(b"go to now").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r) for r in rows if r.doc_id in (None, 3)} == {(i, 0, None, None, None, None, empty, empty) for i in (None, 3)}
    assert runs.run_report(docs.limit(0)).count() == 0


def test_words_dropped_by_overlapping_runs():
    words = list("aaaaaabaaaaaab") * 2
    found = _brute(words)
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found)]
    assert runs.collapse(words, runs.runs_of([words])[0]) == " ".join(kept)
