"""Fill-in-the-middle examples: a text's middle moved behind its suffix.

A text is cut into prefix, middle and suffix, each led by its own sentinel. In
the order ``psm`` the suffix comes before the middle, in ``spm`` it comes first.
Both orders exchange two neighbouring segments of one byte buffer: reversing
each segment and then both together rotates them in place. The same rotation,
with the lengths exchanged, restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from joblens.llm.tables import table, text_of

# What leads the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SPM_PERCENT = 20
ROWS = 500
BLOCK = 1 << 16


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverses a segment in place, exchanging blocks from both ends."""
    while end - start > 1:
        size = min(BLOCK, (end - start) // 2)
        front = buffer[start : start + size]
        buffer[start : start + size] = buffer[end - size : end][::-1]
        buffer[end - size : end] = front[::-1]
        start, end = start + size, end - size


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the segments ``start:cut`` and ``cut:end`` by three reversals."""
    _reverse(buffer, start, cut)
    _reverse(buffer, cut, end)
    _reverse(buffer, start, end)


def move_middle(text: str, cuts: tuple[int, int], form: str, sentinels: tuple[str, str, str] = SENTINELS) -> str:
    """The text with sentinels, cut after so many code points, in the order ``form`` (``psm`` or ``spm``)."""
    prefix, suffix, middle = (s.encode() for s in sentinels)
    first = len(text[: cuts[0]].encode())
    second = first + len(text[cuts[0] : cuts[1]].encode())
    buffer = bytearray(text.encode())
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[:0] = prefix
    first, second = first + len(prefix), second + len(prefix) + len(middle)
    rotate(buffer, first if form == "psm" else 0, second, len(buffer))
    return buffer.decode()


def move_back(output: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> str:
    """The text that :func:`move_middle` was given."""
    if form == "plain":
        return output
    prefix, suffix, middle = (s.encode() for s in sentinels)
    buffer = bytearray(output.encode())
    start = buffer.index(suffix)
    cut = buffer.index(middle if form == "psm" else prefix)
    rotate(buffer, start, cut, len(buffer))
    for sentinel in (suffix, middle, prefix):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer.decode()


def _check(sentinels: tuple[str, str, str]) -> None:
    # A sentinel whose first letter stands in none again can't arise where segments meet.
    if any(s[0] in other[1:] for s in sentinels for other in sentinels) or len(set(sentinels)) < 3:
        raise ValueError(f"sentinels {sentinels} can be confused with each other")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    Cuts and form follow from a hash of seed and ``doc_id`` (null: no digits), so
    repeated runs agree. ``plain`` texts stay as they are: ``plain_percent`` of
    all, null and empty ones (empty output) and those that hold a sentinel; their
    two lengths are null. ``spm_percent`` of the others are ``spm``. Repeated rows
    each give a row; other columns are ignored.
    """
    _check(sentinels)
    rows = docs.select("doc_id", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
                       .alias("draw"), text_of().alias("text"))
    columns = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    def example(draw: str, text: str) -> tuple:
        h = [int(draw[i : i + 8], 16) for i in range(0, 32, 8)]
        n = len(text)
        if not text or h[2] % 100 >= 100 - plain_percent or any(s in text for s in sentinels):
            return n, "plain", None, None, text
        first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        form = "spm" if h[3] % 100 < spm_percent else "psm"
        return n, form, first, second - first, move_middle(text, (first, second), form, sentinels)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                made = zip(*map(example, part.column(1).to_pylist(), part.column(2).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, t) for x, t in zip(made, columns.values(), strict=True))],
                    names=["doc_id", *columns])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(examples: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """The rows of :func:`fill_in_middle` with the ``text`` rebuilt from ``output`` and ``form`` alone."""
    _check(sentinels)
    kept = [c for c in examples.columns if c != "text"]
    at, form = kept.index("output"), kept.index("form")

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                text = [move_back(o.as_py(), f.as_py(), sentinels) for o, f in zip(part.column(at), part.column(form), strict=True)]
                yield part.append_column("text", pa.array(text, pa.string()))

    rows = examples.select(kept)
    return rows.mapInArrow(back, StructType([*rows.schema, StructField("text", StringType())]))


def example_digests(examples: DataFrame) -> DataFrame:
    """The examples without their texts: digests of the output and of the text restored from it."""
    return restore(examples).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output"), 256).alias("output_sha256"), F.sha2(F.col("text"), 256).alias("restored_sha256"))


def document_middles(spark, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example."""
    return example_digests(fill_in_middle(table(spark, tables_dir, "documents")))
