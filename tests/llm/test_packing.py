"""Packing covers every token once, never overfills a sequence and pads little."""

import random
import zlib
from collections import defaultdict

import numpy as np

from joblens.llm import packing
from joblens.llm.bpe import codec, default_vocabulary


def _check(rows, texts, sequence):
    encode = codec(default_vocabulary()).encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        ids = encode(texts[doc_id] or "") + np.array([1], "<u4").tobytes()
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4
            assert r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= sequence
    return len(by_sequence)


def test_pack_small_documents(spark):
    pick = random.Random(3)
    texts = {i: " word" * pick.choice([0, 3, pick.randint(1, 60), pick.randint(1, 400)]) for i in range(400)} | {400: None, 401: "", 402: "a b" * 500}
    docs = spark.createDataFrame([(k, v, 9) for k, v in texts.items()], "doc_id bigint, text string, length int")
    rows = packing.pack(docs, sequence=128).collect()
    n = _check(rows, texts, 128)
    total = sum(r.length for r in rows)
    assert n * 128 <= 1.03 * total + 128


def test_pack_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "x")], "doc_id bigint, text string")
    rows = packing.pack(docs).collect()
    assert len(rows) == 3 and sorted(r.offset for r in rows)[0] == 0
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert packing.pack(docs.limit(0)).count() == 0


def test_plan_is_near_the_bound():
    pick = np.random.default_rng(2)
    sizes = pick.integers(1, 512, 20_000)
    histogram = dict(zip(*map(np.ndarray.tolist, np.unique(sizes, return_counts=True)), strict=True))
    layout = packing.plan(histogram, 512)
    used = max(layout.first) + 1
    assert used * 512 <= 1.02 * sizes.sum()


def test_column_generation_finds_the_best_mix():
    # Sizes 6 and 4 in room 10: one of each is perfect, alone they waste room.
    patterns, use = packing.solve(np.array([4, 6]), np.array([10.0, 10.0]), 10)
    assert abs(use.sum() - 10) < 1e-6 and (patterns @ use >= 10 - 1e-6).all()
