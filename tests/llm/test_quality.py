"""The grading model separates held-out texts. Insults here are invented words."""

import random
import tracemalloc
import zlib

import numpy as np

from joblens.llm import quality


def _texts(n, seed):
    pick = random.Random(seed)
    for _ in range(n):
        words = [f"word{pick.randint(0, 400)}" for _ in range(pick.randint(20, 120))]
        grade = pick.choice([0, 1, 2, 2, 2])
        if grade == 0:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), f"grumblox{pick.choice(['en', 'er', 'ig'])}")
        elif grade == 1:
            words = [w + "***" for w in words]
        yield " ".join(words), grade


def test_held_out_grades():
    train = list(_texts(1500, 1))
    model = quality.fit([quality.features(t) for t, _ in train], np.array([g for _, g in train]))
    assert model.thresholds[0] < model.thresholds[1]
    held = list(_texts(500, 2))
    kept = np.array([model.above(t)[-1] >= quality.KEEP for t, _ in held])
    grades = np.array([g for _, g in held])
    assert kept[grades == 2].mean() > 0.98 and kept[grades < 2].mean() < 0.05
    expected = np.array([model.above(t).sum() for t, _ in held])
    assert expected[grades == 0].mean() < expected[grades == 1].mean() < expected[grades == 2].mean()


def test_tables_with_odd_rows(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(_texts(300, 3))] + [(1000, None, "x"), (1000, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    labels = spark.createDataFrame([(i, int(g > 0), int(g == 0)) for i, (_, g) in enumerate(_texts(300, 3))]
                                   + [(None, 1, 0), (5, None, None)], "doc_id bigint, quality int, toxic int")
    got = quality.grade(docs, quality.train(docs, quality.rated(labels))).collect()
    assert len(got) == len(rows) and all(0 <= r.p_good <= r.expected_grade <= 2 for r in got)
    assert all(r.kept for r in quality.grade(docs, quality.train(docs, quality.rated(labels.limit(0)))).collect())
    assert quality.grade(docs.limit(0), quality.fit([], np.zeros(0, int))).count() == 0


def test_remembered_words_take_little_memory(monkeypatch):
    monkeypatch.setattr(quality, "WORDS", 20_000)
    quality._words.clear()
    tracemalloc.start()
    for i in range(30_000):
        quality.features(f"remembered{i}")
        if i == 19_999:
            used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used / 20_000 < 250
    assert len(quality._words) == 10_000


def test_features_of_a_text():
    """Words, their starts of four and five letters, and a step for each tenth of the words that are shouted or end in signs."""
    names = ["stop", "letters", "^lett", "^lette", "now", "", "#caps1", "#caps2", "#signs1", "#signs2"]
    found = quality.features("STOP! letters, Now now now... NOW !!")
    assert found.tolist() == sorted(zlib.crc32(x.encode()) >> (32 - quality.BITS) for x in names)
