"""Deduplicated text embeddings.

A job's text (user, job name, environment joined by commas) repeats across
many jobs, so each distinct text is encoded once: distinct texts are
collected as a DataFrame (never on the driver), spread over tasks, encoded on
the workers in bounded batches through Arrow (``mapInArrow``), checkpointed to
the shared folder so that the expensive vectors are never recomputed, and
joined back to the jobs. Equal texts therefore get bit-identical vectors.

An encoder is any object with ``encode(list[str]) -> array (n, dim)``; it is
built on each worker by a picklable zero-argument factory, so model weights
are loaded where they are used and never shipped from the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens import config
from joblens.session import checkpoint_dir


class Encoder(Protocol):
    def encode(self, texts: list[str]) -> np.ndarray: ...


def distinct_texts(df: DataFrame, text_col: str = "embed_text") -> DataFrame:
    """Distinct texts (null read as ''), compared exactly; a partial distinct before the shuffle."""
    return df.select(F.coalesce(F.col(text_col), F.lit("")).alias("embed_text")).distinct()


def _encode_partitions(factory: Callable[[], Encoder], dim: int, batch_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = factory()
        for batch in batches:
            texts = batch.column("embed_text")
            for start in range(0, len(texts), batch_size):
                part = texts.slice(start, batch_size)
                vectors = np.asarray(encoder.encode(part.to_pylist()), dtype=np.float32)
                if vectors.shape != (len(part), dim):
                    raise ValueError(f"encoder returned shape {vectors.shape}, expected ({len(part)}, {dim})")
                ends = np.arange(len(part) + 1, dtype=np.int32) * dim
                yield pa.RecordBatch.from_arrays([part, pa.ListArray.from_arrays(ends, vectors.ravel())], ["embed_text", "embedding"])
    return run


def encode_texts(texts: DataFrame, encoder_factory: Callable[[], Encoder],
                 dim: int = config.EMBED_DIM, batch_size: int = 256,
                 num_partitions: int | None = None) -> DataFrame:
    """``(embed_text, embedding array<float>)`` for each distinct text, encoded on workers.

    Texts are hash-partitioned into ``num_partitions`` tasks (default: the
    session's shuffle partitions) so that inference runs in parallel; an
    explicit partition count is not coalesced away by adaptive execution.
    Each task builds one encoder and feeds it ``batch_size`` texts at a time.
    """
    n = num_partitions or int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = texts.repartition(n, "embed_text")
    return spread.mapInArrow(
        _encode_partitions(encoder_factory, dim, batch_size),
        schema="embed_text string, embedding array<float>",
    )


def materialize(lookup: DataFrame) -> DataFrame:
    """Checkpoint a vector lookup to the shared folder so it is computed exactly once."""
    checkpoint_dir(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


def attach_embeddings(df: DataFrame, lookup: DataFrame, text_col: str = "embed_text") -> DataFrame:
    """Left equi-join of vectors onto jobs by their text (null read as '').

    The join strategy is left to Spark: the lookup (about 1.5 KB per distinct
    text) is broadcast when its measured size is under the broadcast limit and
    shuffle-joined otherwise, with adaptive skew splitting for hot texts.
    """
    keyed = df.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    vec = lookup.select(F.col("embed_text").alias("__text"), "embedding")
    return keyed.join(vec, on="__text", how="left").drop("__text")


def embed(df: DataFrame, encoder_factory: Callable[[], Encoder], text_col: str = "embed_text",
          dim: int = config.EMBED_DIM, batch_size: int = 256) -> DataFrame:
    """Attach an embedding to every row, encoding each distinct text once."""
    lookup = materialize(encode_texts(distinct_texts(df, text_col), encoder_factory, dim, batch_size))
    return attach_embeddings(df, lookup, text_col)


class OnnxSentenceEncoder:
    """Sentence-embedding encoder over an exported ONNX transformer.

    ``model_dir`` holds ``model.onnx`` and a Hugging Face ``tokenizer.json``.
    Token embeddings are mean-pooled over the attention mask and L2-normalized,
    the pooling of sentence-transformer models such as all-MiniLM-L6-v2. A text
    of more than ``max_length`` tokens is read in several windows, whose tokens
    all enter its mean.
    Load it on workers through a factory, for example
    ``functools.partial(OnnxSentenceEncoder, "/models/minilm")``.
    """

    def __init__(self, model_dir: str, max_length: int = 256):
        import onnxruntime
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self.tokenizer.enable_truncation(max_length)
        self.tokenizer.enable_padding()
        self.session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx",
                                                    providers=["CPUExecutionProvider"])
        self.inputs = {i.name for i in self.session.get_inputs()}

    def encode(self, texts: list[str]) -> np.ndarray:
        first = self.tokenizer.encode_batch(texts)
        windows = list(enumerate(first)) + [(i, e) for i, f in enumerate(first) for e in f.overflowing]
        sums, counts = None, np.zeros((len(texts), 1), dtype=np.float32)
        # As many windows at a time as there are texts, however long these are.
        for start in range(0, len(windows), len(texts)):
            owner, enc = zip(*windows[start:start + len(texts)])
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feed = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in self.inputs:
                feed["token_type_ids"] = np.zeros_like(ids)
            tokens = self.session.run(None, feed)[0]
            weights = mask[..., None].astype(np.float32)
            if sums is None:
                sums = np.zeros((len(texts), tokens.shape[2]), dtype=np.float32)
            np.add.at(sums, list(owner), (tokens * weights).sum(axis=1))
            np.add.at(counts, list(owner), weights.sum(axis=1))
        pooled = sums / np.clip(counts, 1e-9, None)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        return (pooled / np.clip(norms, 1e-12, None)).astype(np.float32)
