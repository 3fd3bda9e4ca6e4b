"""Removing passages that a corpus repeats, word for word.

Every word starts a suffix of its text. In the suffix tree of the corpus a
window of ``length`` words that occurs twice leads to an internal node at least
that deep. The tree is built in parts, each of suffixes that begin alike:

1. Short prefixes are counted. Neighbouring suffixes share most of their words,
   so of each window only one run of a few words counts: the one with the
   smallest hash, the same choice wherever the window occurs. A window whose run
   occurs once cannot repeat.
2. A run with few places makes one group. Its suffixes are dealt to a task
   together with their words, those that choose the same place as one stretch of
   text, and the task builds their subtree from the top, word by word. A node
   with a single suffix is a leaf and followed no further; the suffixes left at
   full depth repeat.
3. A run with more places than a group may have is dealt to several tasks. Each
   builds the subtree of its share and passes on one suffix of every node or
   leaf at full depth, named by its prefix of full length. A prefix that comes
   from two tasks repeats too. However many texts share a passage, a task sends
   it on once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import table, text_of

LENGTH = 35
# Words of the short prefixes.
SHORT = 8
# Places of a short prefix whose suffixes make one group; more are dealt to several.
GROUP = 4_000
# Stretches whose subtrees a task builds at a time.
TOGETHER = 20_000
# Words read on the way from one node to the next.
STEP = 4


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = (left ^ (left >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + right
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def names_of(words: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def prefixes(names: np.ndarray, length: int) -> np.ndarray:
    """From the names of words, that of the first ``length`` words of every suffix that has as many."""
    if len(names) < length:
        return names[:0]
    size = 1
    while 2 * size <= length:
        names = _paired(names[:-size], names[size:])
        size *= 2
    rest = length - size
    return _paired(names[: len(names) - rest], names[rest:]) if rest else names


def runs(words: list[bytes], length: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words the name of its run with the smallest name."""
    names = prefixes(names_of(words), short)
    if len(words) < length:
        return names[:0]
    return np.lib.stride_tricks.sliding_window_view(names, length - short + 1).min(axis=1)


def stretches(least: np.ndarray, wanted: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First and last window of the neighbours with the same wanted run, ``most`` at a time."""
    at = np.flatnonzero(np.isin(least, wanted))
    if not len(at):
        return
    new = np.flatnonzero((at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]])) + 1
    for first, last in zip(at[np.append(0, new)].tolist(), at[np.append(new, len(at)) - 1].tolist(), strict=True):
        for start in range(first, last + 1, most):
            yield start, min(start + most - 1, last)


def deep_suffixes(words: np.ndarray, starts: np.ndarray, node: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``starts`` whose suffixes share their first ``length`` words with another of their group, and their nodes.

    ``words`` are numbers from 0, ``node`` is the number of each start's group.
    The suffix trees are built from the top: each step splits the nodes by the
    next words, and nodes with one suffix are left.
    """
    label, size = words.astype(np.int64), 1
    while 2 * size <= min(length, STEP) and len(label) > size:
        label = pd.factorize(label[:-size] * (label.max() + 1) + label[size:])[0]
        size *= 2
    for depth in [*range(0, length - size, size), length - size]:
        if not len(starts):
            break
        node = pd.factorize(node * (label.max() + 1) + label[starts + depth])[0]
        inner = np.bincount(node)[node] > 1
        starts, node = starts[inner], node[inner]
    return starts, node


class Subtrees:
    """The subtrees of whole groups of stretches, each a row of ``part``."""

    def __init__(self, part: pa.RecordBatch, length: int):
        self.part, self.length = part, length
        split = pc.split_pattern(part.column("content"), " ")
        coded = split.flatten().dictionary_encode()
        self.words, self.known = coded.indices.to_numpy(), coded.dictionary
        self.edge = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        windows = np.diff(self.edge) - length + 1
        of = np.repeat(np.arange(len(windows)), windows)
        self.starts = np.arange(len(of)) + np.repeat(self.edge[:-1] - np.append(0, np.cumsum(windows)[:-1]), windows)
        run, block = part.column("run").to_numpy(), part.column("block").to_numpy()
        group = np.cumsum(np.append(0, (run[1:] != run[:-1]) | (block[1:] != block[:-1])))
        self.deep, self.node = deep_suffixes(self.words, self.starts, group[of], length)

    def _rows(self, first: np.ndarray, last: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
        of = np.searchsorted(self.edge, first, side="right") - 1
        move = self.part.column("place").to_numpy()[of] - self.edge[of]
        columns = {"k1": self.part.column("k1").take(pa.array(of)), "k2": self.part.column("k2").take(pa.array(of)),
                   "first": pa.array(first + move, pa.int32()), "last": pa.array(last + move, pa.int32())}
        return pa.RecordBatch.from_pydict(columns | {k: pa.array(v.view(np.int64)) for k, v in more.items()})

    def repeated(self) -> pa.RecordBatch:
        """First and last suffix of the neighbours that all repeat."""
        at = self.deep
        of = np.searchsorted(self.edge, at, side="right")
        new = np.flatnonzero((np.diff(at) != 1) | (np.diff(of) != 0)) + 1
        return self._rows(at[np.append(0, new)], at[np.append(new, len(at)) - 1]) if len(at) else self._rows(at, at)

    def distinct(self) -> pa.RecordBatch:
        """One suffix of each node and leaf at full depth, with the name of its prefix."""
        at = np.concatenate([np.setdiff1d(self.starts, self.deep, assume_unique=True), self.deep[np.unique(self.node, return_index=True)[1]]])
        known = [w.encode() for w in self.known.to_pylist()]
        return self._rows(at, at, **{f"p{seed}": prefixes(names_of(known, seed)[self.words], self.length)[at] for seed in (0, 1)})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_removed, kept, kept_sha256``.

    Every word is removed that lies in a window of ``length`` words whose words
    also occur, in this order, at any other place of the table. Words are
    separated by ASCII white space and compared unchanged. ``kept`` joins the
    other words by single spaces. Null and empty texts have no words; repeated
    rows repeat each other; other columns are ignored.
    """
    short = min(SHORT, length)
    keys = [F.xxhash64("text").alias("k1"), F.xxhash64("text", F.lit(1)).alias("k2")]
    rows = docs.select("doc_id", text_of().alias("text"))
    # Equal texts are worked on once; all their windows repeat.
    texts = rows.select(*keys, "text").groupBy("k1", "k2").agg(F.max("text").alias("text"), F.count("*").alias("copies"))

    def short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found, times = [], []
            for text in part.column(2):
                words = text.as_py().encode().split()
                found.append(np.unique(runs(words, length, short)))
                names, places = np.unique(prefixes(names_of(words), short), return_counts=True)
                times.append(places[np.searchsorted(names, found[-1])])
            yield _exploded(part, {"run": found, "times": times})

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            row, out = [], []
            for i, (k1, _, text, groups) in enumerate(zip(*part.columns, strict=True)):
                words = text.as_py().encode().split()
                wanted = groups.values.field("run").to_numpy().view(np.uint64)
                blocks = dict(zip(wanted.tolist(), groups.values.field("blocks").to_pylist(), strict=True))
                least = runs(words, length, short)
                for first, last in stretches(least, wanted, length - short + 1):
                    run = int(least[first])
                    row.append(i)
                    out.append((run, hash((k1.as_py(), first)) % blocks[run], first, b" ".join(words[first : last + length]).decode()))
            if out:
                run, block, place, content = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(np.array(run, np.uint64).view(np.int64)),
                     pa.array(block, pa.int64()), pa.array(place, pa.int32()), pa.array(content, pa.string())],
                    names=["k1", "k2", "run", "block", "place", "content"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, TOGETHER):
            yield Subtrees(part, length).repeated()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, TOGETHER):
            yield Subtrees(part, length).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            out = []
            for text, copies, spans in zip(*part.columns[2:], strict=True):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                if copies.as_py() > 1 and len(words) >= length:
                    edge[0] = 1
                elif spans.is_valid:
                    np.add.at(edge, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edge, spans.values.field("last").to_numpy() + length, -1)
                stay = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                left = b" ".join([words[i] for i in stay])
                out.append((len(words), len(words) - len(stay), left.decode(), hashlib.sha256(left).hexdigest()))
            n, removed, kept, digest = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digest)],
                names=["k1", "k2", "n_words", "n_removed", "kept", "kept_sha256"])

    key = "k1 bigint, k2 bigint"
    starts = texts.select("k1", "k2", "text").mapInArrow(short_prefixes, f"{key}, run bigint, times bigint")
    again = (starts.groupBy("run").agg(F.sum("times").alias("places")).filter("places > 1")
             .select("run", F.ceil(F.col("places") / GROUP).alias("blocks")))
    # A text's lists of runs and spans are no longer than the text.
    group = F.struct("run", "blocks")
    followed = texts.select("k1", "k2", "text").join(
        starts.drop("times").join(again, "run").groupBy("k1", "k2").agg(
            F.collect_list(F.when(F.col("blocks") == 1, group)).alias("small"), F.collect_list(F.when(F.col("blocks") > 1, group)).alias("large")),
        ["k1", "k2"])

    def dealt(groups: str) -> DataFrame:
        return (followed.filter(F.size(groups) > 0).select("k1", "k2", "text", groups)
                .mapInArrow(grouped, f"{key}, run bigint, block bigint, place int, content string")
                .repartition("run", "block").sortWithinPartitions("run", "block"))

    span = f"{key}, first int, last int"
    large = dealt("large")
    # Each block of a run names a prefix once, so these lists are no longer than the run has blocks.
    across = (large.mapInArrow(distinct, f"{span}, p0 bigint, p1 bigint").groupBy("p0", "p1")
              .agg(F.collect_list(F.struct("k1", "k2", "first", "last")).alias("found")).filter(F.size("found") > 1).select(F.inline("found")))
    spans = (dealt("small").mapInArrow(repeated, span).unionByName(large.mapInArrow(repeated, span)).unionByName(across)
             .groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    result = (texts.join(spans, ["k1", "k2"], "left").select("k1", "k2", "text", "copies", "spans")
              .mapInArrow(cut, f"{key}, n_words bigint, n_removed bigint, kept string, kept_sha256 string"))
    return rows.select("doc_id", *keys).join(result, ["k1", "k2"]).drop("k1", "k2")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows that split no block of a run, from batches sorted by both."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            whole = pa.concat_batches(held)
            run, block = whole.column("run").to_numpy(), whole.column("block").to_numpy()
            end = int(((run == run[-1]) & (block == block[-1])).argmax())
            if end:
                yield whole.slice(0, end)
            held = [whole.slice(end)]
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _exploded(part: pa.RecordBatch, lists: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """The keys of each text once for each of its items."""
    at = pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in next(iter(lists.values()))]))
    items = [pa.array(np.concatenate(x).view(np.int64)) for x in lists.values()]
    return pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), *items], names=["k1", "k2", *lists])


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that the documents repeat."""
    return remove_repeats(table(spark, tables_dir, "documents")).drop("kept")
