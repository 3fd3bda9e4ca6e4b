"""Repeated passages against a count of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from joblens.llm import repeats


def _plain(rows, length):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((doc_id, len(w), len(gone), kept.decode(), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("group", [4000, 5, 1])
@pytest.mark.parametrize("length", [35, 9, 3, 1])
def test_equals_counting_all_windows(spark, monkeypatch, length, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "TOGETHER", 50)
    pick = random.Random(length)
    passages = [[f"p{pick.randint(0, 40)}" for _ in range(pick.randint(30, 60))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "x " * 34), (3, "y " * 36), (4, "é é \x1c b\x0bc"), (5, " ".join(passages[0][:35])), (6, " ".join(passages[0][:34]))]
    for i in range(7, 60):
        words = []
        for _ in range(pick.randint(1, 4)):
            words += [f"w{pick.randint(0, 10**6)}" for _ in range(pick.randint(0, 30))]
            at = pick.randint(0, 10)
            words += pick.choice(passages)[at : at + pick.randint(20, 60)]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(words)))
    rows += [(100, rows[20][1]), (100, rows[20][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, copies int")
    got = repeats.remove_repeats(docs.repartition(3), length).select("doc_id", "n_words", "n_removed", "kept", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == _plain(rows, length)


@pytest.mark.parametrize("length,deep", [(3, [0, 1, 5, 6, 7, 11]), (4, [0, 6]), (5, [])])
def test_subtree_ends_at_leaves(length, deep):
    words = np.array([1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 6, 0, 1, 2, 9, 9, 9])
    starts, node = repeats.deep_suffixes(words, np.arange(13), np.zeros(13, int), length)
    assert starts.tolist() == deep
    assert len(set(node.tolist())) == len(deep) / 2


def test_one_long_text_of_one_word(spark):
    """Windows of a text can repeat each other any number of times."""
    docs = spark.createDataFrame([(1, "x " * 200_000), (2, "x " * 34)], "doc_id int, text string")
    assert sorted(map(tuple, repeats.remove_repeats(docs).select("doc_id", "n_removed").collect())) == [(1, 200_000), (2, 0)]


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0
