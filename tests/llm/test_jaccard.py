"""Near copies against a comparison of all pairs."""

import random

import pytest

from joblens.llm import jaccard


def _plain(rows, words, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()

    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 2000), (5, 80, 7), (1, 80, 2000)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    pick, rows = random.Random(words), [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  two"), (1005, "É"), (1006, "é")]
    for _ in range(25):
        base = [f"w{pick.randint(0, 300)}" for _ in range(pick.choice([2, 5, 9, 12, 25, 60, 150, 400]))]
        for _ in range(pick.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(pick.randint(0, 1 + len(base) // 25)):
                copy[pick.randrange(len(copy))] = f"x{pick.randint(0, 99)}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, size int")
    got = sorted(map(tuple, jaccard.near_duplicates(docs.repartition(3), words, percent).collect()))
    assert got == _plain(rows, words, percent)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "g")], "doc_id int, text string")
    assert sorted(map(str, jaccard.near_duplicates(docs).collect())) == sorted(
        map(str, jaccard.near_duplicates(docs).collect()))
    assert jaccard.near_duplicates(docs).count() == 4
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_shingles_are_counted_over_all_documents(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "if(id % 2 = 0, 'one two three', concat('four five ', id)) as text")
    counts, length = jaccard.shingle_counts(docs, 3)
    slot = int(jaccard.shingles("one two three", 3)[0]) % jaccard.SLOTS
    assert counts.sum() == 9000 and 4500 <= counts[slot] <= 4503
    assert length < 1.1
