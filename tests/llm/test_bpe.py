"""Encoding equals the tokenizers library, also for long unsplit stretches; decoding gives the text back."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from joblens.llm import bpe

LETTERS = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "漢", "1", "12", "!", "<|endoftext|>",
           "²", " ", "\x1c", "K", "ſ", "😀", "\r\n", "zzzz", "_"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(bpe.default_vocabulary())


def _texts(n):
    pick = random.Random(5)
    for _ in range(n):
        some = pick.sample(LETTERS, pick.choice([1, 2, 4, len(LETTERS)]))
        yield "".join(pick.choice(some) for _ in range(pick.choice([0, 3, 20, 150])))


def test_codec_equals_tokenizers_for_any_leaf_size(reference):
    for leaf in (16, 50, bpe.LEAF_BYTES):
        codec = bpe.Codec(bpe.default_vocabulary(), leaf_bytes=leaf)
        for text in _texts(1500):
            ids = codec.encode(text)
            assert np.frombuffer(ids, bpe.ID).tolist() == reference.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == text


@pytest.mark.parametrize("unit", [" ", "\n", " \u00a0\n", "a", "!", "é", "123"])
def test_a_million_equal_characters(reference, unit):
    text = "start" + unit * (1_000_000 // len(unit)) + "end"
    ids = bpe.codec(bpe.default_vocabulary()).encode(text)
    assert np.frombuffer(ids, bpe.ID).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encode_table_with_odd_rows(spark, reference):
    texts = [None, "", " ", "same", "same", "x" * 900, "word " + "ab" * 700 + " end\n\n  <|endoftext|>", "y " * 500,
             "gap" + " \n" * 600 + "end", " " * 700]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids string")
    got = bpe.decode(bpe.encode(docs, leaf_bytes=100)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id or 0] or ""
        assert row.text == text
        assert np.frombuffer(row.ids, bpe.ID).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_digests(spark):
    docs = spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id int, text string")
    rows = {r.doc_id: r for r in bpe.round_trip(docs).collect()}
    import hashlib

    assert rows[1].n_tokens == 2
    assert rows[1].ids_sha256 == hashlib.sha256(b"15496,995").hexdigest()
    assert rows[2].n_tokens == 0 and rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.decode(bpe.encode(docs)).count() == 0
    assert os.path.basename(bpe.default_vocabulary())
