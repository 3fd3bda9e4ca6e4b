"""The sentence encoder with a small tokenizer and a model that returns one-hot tokens."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import numpy as np
import pytest

from joblens.operators.embeddings import OnnxSentenceEncoder

WORDS = ["[PAD]", "a", "b", "c", "d"]


class OneHotModel:
    def __init__(self, path, providers):
        pass

    def get_inputs(self):
        return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

    def run(self, names, feed):
        return [np.eye(len(WORDS), dtype=np.float32)[feed["input_ids"]]]


def test_long_texts_are_encoded_whole(monkeypatch, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    words = tokenizers.models.WordLevel({w: i for i, w in enumerate(WORDS)}, unk_token="[PAD]")
    tokenizer = tokenizers.Tokenizer(words)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    monkeypatch.setitem(sys.modules, "onnxruntime", SimpleNamespace(InferenceSession=OneHotModel))
    got = OnnxSentenceEncoder(str(tmp_path), max_length=2).encode(["a b c d d", "a", "b c"])
    expect = np.array([[0, 1, 1, 1, 2], [0, 1, 0, 0, 0], [0, 0, 1, 1, 0]], dtype=float)
    assert np.allclose(got, expect / np.linalg.norm(expect, axis=1, keepdims=True))
