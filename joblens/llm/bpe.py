"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a ``tokenizers`` JSON file whose ids follow its merge order.
Texts are split into pieces (words, numbers, signs, spaces) that tokens never
span. A piece can be very long all the same: a dump of letters, or a text in a
script without spaces. Such a piece is encoded by tree concatenation: its parts
are encoded independently, and at each join a window of tokens on both sides is
encoded anew, growing until its first and last token agree with the two sides.
Two adjacent tokens that encode to themselves stay so in any text, so agreement
at both ends makes the joined encoding equal to that of the whole. In
:func:`encode` the parts of such pieces are rows of their own, encoded by
different tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from joblens.llm.tables import table, text_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No piece is longer than such a stretch and the space before it.
STRETCH = re.compile(r"\s+|\S+")
# Bytes of a single piece that one task encodes in one go.
LEAF_BYTES = 65_536
ID = np.dtype("<u4")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others take the letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, path: str, leaf_bytes: int = LEAF_BYTES):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][a + b] for a, b in pairs]
        if order != sorted(order):
            raise ValueError(f"{path}: token ids do not follow the merge order")
        self._bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._pieces = regex.compile(PATTERN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._ids = special
        self.leaf_bytes = leaf_bytes
        self._bytes = np.empty(max([*ranks.values(), *special.values()]) + 1, dtype=object)
        self._bytes[:] = b""
        for token, i in ranks.items():
            self._bytes[i] = token
        for token, i in special.items():
            self._bytes[i] = token.encode()

    def encode(self, text: str) -> bytes:
        if len(text) * 4 <= self.leaf_bytes or max(len(x.encode()) for x in STRETCH.findall(text)) <= self.leaf_bytes:
            return self._bpe.encode_to_numpy(text, allowed_special="all").astype(ID).tobytes()
        return b"".join(self.join([self.leaf(x) for x in leaves]) if unsplit else leaves[0]
                        for unsplit, leaves in self.runs(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(self._bytes[np.frombuffer(ids, ID)].tolist()).decode("utf-8", "replace")

    def runs(self, text: str) -> Iterator[tuple[bool, list[bytes]]]:
        """The text in order as (False, [ids]) for what is encoded here, and
        (True, leaves) for each long unsplit piece, cut into parts yet to encode."""
        done: list[bytes] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self._ids:
                done.append(np.array([self._ids[part]], ID).tobytes())
                continue
            for piece in self._pieces.findall(part):
                raw = piece.encode()
                if len(raw) <= self.leaf_bytes:
                    done.append(self.leaf(raw))
                else:
                    yield False, [b"".join(done)]
                    yield True, [raw[i : i + self.leaf_bytes] for i in range(0, len(raw), self.leaf_bytes)]
                    done = []
        yield False, [b"".join(done)]

    def leaf(self, piece: bytes) -> bytes:
        return np.array(self._bpe._encode_single_piece(piece), ID).tobytes()

    def join(self, leaves: list[bytes]) -> bytes:
        """The encoding of a piece from those of its consecutive parts, pairwise up a tree."""
        while len(leaves) > 1:
            leaves = [self._concat(*leaves[i : i + 2]) if i + 1 < len(leaves) else leaves[i]
                      for i in range(0, len(leaves), 2)]
        return leaves[0] if leaves else b""

    def _concat(self, left: bytes, right: bytes) -> bytes:
        a, b, width = np.frombuffer(left, ID), np.frombuffer(right, ID), 4
        while True:
            i, j = max(0, len(a) - width), min(len(b), width)
            window = b"".join(self._bytes[np.concatenate([a[i:], b[:j]])].tolist())
            ids = np.array(self._bpe._encode_single_piece(window), ID) if window else a[:0]
            if (i == 0 or ids[0] == a[i]) and (j == len(b) or ids[-1] == b[j - 1]):
                return np.concatenate([a[:i], ids, b[j:]]).tobytes()
            width *= 2


@lru_cache(maxsize=2)
def codec(path: str, leaf_bytes: int = LEAF_BYTES) -> Codec:
    """The codec of a vocabulary file, built once per Python worker."""
    return Codec(path, leaf_bytes)


def _each_text(docs: DataFrame, path: str, leaf_bytes: int, columns: str, result: Callable[[Codec, bytes], tuple]) -> DataFrame:
    """``doc_id`` and the columns that ``result`` makes of the ids of every row's text.

    A worker encodes a text and makes its result in one go, so ids need not
    leave it. Long unsplit pieces are encoded in parts by several tasks first.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {id_type}, {columns}"
    leaf_ddl = f"row bigint, doc_id {id_type}, run int, leaf int, raw boolean, part binary"
    out_schema, leaf_schema = (to_arrow_schema(docs.sparkSession.createDataFrame([], ddl).schema) for ddl in (out, leaf_ddl))
    # A piece lies within a stretch of spaces or one of other characters.
    stretches = [F.array_max(F.transform(F.split("text", between), F.octet_length)) for between in (r"(?U)\s+", r"(?U)\S+")]
    unsplit = F.when(F.octet_length("text") > leaf_bytes, F.greatest(*stretches) > leaf_bytes).otherwise(False)

    def results(c: Codec, doc_ids: pa.Array, ids: Iterator[bytes]) -> pa.RecordBatch:
        made = zip(*(result(c, x) for x in ids), strict=True)
        return pa.RecordBatch.from_arrays(
            [doc_ids, *(pa.array(x, f.type) for x, f in zip(made, list(out_schema)[1:], strict=True))], schema=out_schema)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path, leaf_bytes)
        for batch in batches:
            for part in _slices(batch):
                yield results(c, part.column(0), (c.encode(t.as_py()) for t in part.column(1)))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path, leaf_bytes)
        for batch in batches:
            for row in batch.to_pylist():
                n = 0
                for k, (raw, run) in enumerate(c.runs(row["text"])):
                    for leaf in run:
                        yield pa.RecordBatch.from_pylist(
                            [{"row": row["row"], "doc_id": row["doc_id"], "run": k, "leaf": n, "raw": raw,
                              "part": leaf}], schema=leaf_schema)
                        n += 1

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path, leaf_bytes)
        for batch in batches:
            ids = [c.leaf(p) if raw else p for p, raw in
                   zip(batch.column("part").to_pylist(), batch.column("raw").to_pylist(), strict=True)]
            yield batch.set_column(5, "part", pa.array(ids, pa.binary()))

    def joined(group: pa.Table) -> pa.Table:
        c = codec(path, leaf_bytes)
        runs: dict[int, list[bytes]] = {}
        for x in group.sort_by("leaf").select(["run", "part"]).to_pylist():
            runs.setdefault(x["run"], []).append(x["part"])
        doc_id = group.column("doc_id").slice(0, 1).combine_chunks()
        return pa.Table.from_batches([results(c, doc_id, iter([b"".join(c.join(run) for run in runs.values())]))])

    parts = (rows.filter(unsplit).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(leaves, leaf_ddl).repartition("row", "leaf").mapInArrow(encoded, leaf_ddl))
    return (rows.filter(~unsplit).mapInArrow(whole, out)
            .unionByName(parts.groupBy("row").applyInArrow(joined, out)))


def encode(docs: DataFrame, vocabulary: str | None = None, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian 32-bit token ids) of every row.

    Equals the ``tokenizers`` encoding without added special tokens; the strings
    of special tokens inside a text become those tokens. Null texts are empty
    and give no ids; repeated rows each give a row; other columns are ignored.
    """
    return _each_text(docs, vocabulary or default_vocabulary(), leaf_bytes, "ids binary", lambda c, ids: (ids,))


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that results of long texts do not pile up."""
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the text that the ids stand for (null ids: empty)."""
    path = vocabulary or default_vocabulary()
    rows = encoded.select("doc_id", "ids")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = codec(path).decode
        for batch in batches:
            for part in _slices(batch):
                text = pa.array([back(x or b"") for x in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=["doc_id", "ids", "text"])

    return rows.mapInArrow(texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def round_trip(docs: DataFrame, vocabulary: str | None = None, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Per row: token count and digests of the decimal ids and of the text decoded from them.

    Odd rows are treated as in :func:`encode`.
    """
    def digests(c: Codec, ids: bytes) -> tuple[int, str, str]:
        decimal = ",".join(map(str, np.frombuffer(ids, ID).tolist()))
        return len(ids) // ID.itemsize, sha256(decimal.encode()).hexdigest(), sha256(c.decode(ids).encode()).hexdigest()

    return _each_text(docs, vocabulary or default_vocabulary(), leaf_bytes,
                      "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def bpe_round_trip(spark, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return round_trip(table(spark, tables_dir, "documents"))
