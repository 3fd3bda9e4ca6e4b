"""Near copies by the Jaccard similarity of word shingles, without losing a link.

Every text becomes the set of its shingles; equal sets are one set from there
on. Pairs are found by a size-aware join. Of a small set all subsets are listed
that a similar set must contain whole, as keys. A large set instead enters the
inverted lists of its prefix: so many of its shingles, rare ones first, that a
similar set must share one of them. The size where one takes over from the
other is where their costs cross.

Sets under the same key are compared by parity sketches: each shingle flips one
bit, so the number of bits in which two sketches differ never exceeds the
number of shingles in which the sets do, and no similar pair is lost. What
passes forms small groups, within which the sets themselves are compared.
Long lists and large groups are cut into blocks compared pair by pair of
blocks, and tasks return who is connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.components import components
from joblens.llm.tables import fixed, table, text_of, written

# Shingles are counted over all documents in so many slots, each shared by the shingles
# with the same last bits. Counts only set the order of shingles, which every order serves.
SLOTS = 2**20
# Rows in which a task passes its counts on.
PARTS = 64
# A shingle in more than this share of the documents is frequent.
FREQUENT = 0.004
BLOCK = 2_000
# So many candidates, of some 100 bytes each, are broadcast to find their texts; more are shuffled.
BROADCAST = 1_000_000


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of so many words (of the whole text if it has fewer)."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64)
    if not len(hashed):
        return hashed
    n, value = min(words, len(hashed)), np.uint64(min(words, len(hashed)))
    value = np.full(len(hashed) - n + 1, value)
    for i in range(n):
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i : len(hashed) - n + 1 + i]
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(value ^ (value >> np.uint64(32)))


def _needed(size: int, percent: int) -> int:
    """Shingles that a set must share with any similar set."""
    return -(-size * percent // 100)


def _subsets(size: int, percent: int) -> int:
    return sum(comb(size, k) for k in range(size - _needed(size, percent) + 1))


def boundary(percent: int, list_length: float) -> int:
    """The largest size for which listing subsets costs no more than reading the prefix's lists."""
    size = 1
    while _subsets(size + 1, percent) <= (size + 2 - _needed(size + 1, percent)) * max(list_length, 1):
        size += 1
    return size


def join_keys(found: np.ndarray, percent: int, small: int, counts: np.ndarray) -> np.ndarray:
    """Keys of which two similar sets share at least one."""
    size, keys = len(found), []
    if not size:
        return found
    drop = size - _needed(size, percent)
    if size <= small:
        # A subset is named by its size and the sum of its hashes.
        total = int(found.sum())
        for k in range(drop + 1):
            keys += [(total - sum(map(int, out)) ^ (size - k) * 0xA24BAED4963EE407) & (1 << 64) - 1 for out in combinations(found, k)]
    if size >= _needed(small + 1, percent):
        keys += found[np.argsort(counts[_slots(found)], kind="stable")[: drop + 1]].tolist()
    return np.unique(np.array(keys, np.uint64))


def _slots(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(SLOTS - 1)).astype(np.int64)


def sketch(found: np.ndarray, percent: int) -> bytes:
    """One bit for each residue of the hashes: the parity of how many have it.

    With eight bits for each shingle in which similar sets may differ, few flips
    cancel out, and sets that are only half alike stand out too.
    """
    bits, differ = 128, 2 * len(found) * (100 - percent) / (100 + percent)
    while bits < 8 * differ:
        bits *= 2
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _near(sizes: np.ndarray, sketches: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose sketches and sizes allow similarity; sketches are folded to the shorter length."""
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths).tolist():
        own, twice = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        at = np.concatenate([own, twice])
        rows = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(twice):
            long = np.frombuffer(b"".join(sketches[i] for i in twice), np.uint64).reshape(len(twice), 2, -1)
            rows = np.concatenate([rows, long[:, 0] ^ long[:, 1]])
        for i in range(len(own)):
            total = sizes[at[i + 1 :]] + sizes[at[i]]
            differ = np.bitwise_count(rows[i + 1 :] ^ rows[i]).sum(axis=1, dtype=np.int64)
            # similarity = (total - d) / (total + d) for d different shingles
            j = np.flatnonzero((100 + percent) * differ <= (100 - percent) * total)
            if len(j):
                yield np.full(len(j), at[i]), at[i + 1 + j]


def _similar(sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of similar sets, counted over the lists of sets that hold each shingle."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owners, ends = owner[order], np.cumsum(np.bincount(column))
    starts = ends - np.bincount(column)
    places = np.split(column, np.cumsum(sizes)[:-1])
    for i, own in enumerate(places):
        lengths = ends[own] - starts[own]
        spread = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[spread], minlength=len(sets))
        j = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        j = j[j > i]
        if len(j):
            yield np.full(len(j), i), j


def _stars(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the first item connected to it by the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        joined = np.unique(root[np.concatenate([a, b])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _connect(lists: DataFrame, key: str, content: DataFrame, payload: str, compare) -> DataFrame:
    """Edges ``a, b`` that connect the nodes of each key as ``compare`` finds them.

    ``lists`` has a row per ``node`` and key, ``content`` the size and payload of
    each node. Near copies share many keys; of keys with the same nodes one is
    enough. Keys with over ``BLOCK`` nodes are cut into blocks, and every two
    blocks meet in a task of their own.
    """
    kind = lists.schema["node"].dataType.simpleString()
    counts = fixed(lists.groupBy(key).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                          F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
                   .filter("n > 1").groupBy("n", "x", "y").agg(F.min(key).alias(key))
                   .select(key, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (lists.join(counts, key).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "node")
           .join(content.select("node", "size", payload), "node"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            nodes = group.column("node").combine_chunks()
            root = _stars(len(nodes), compare(group))
            far = np.flatnonzero(root != np.arange(len(nodes)))
            if len(far):
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(far)), nodes.take(pa.array(root[far]))], names=["a", "b"])

    return met.repartition("meeting").sortWithinPartitions("meeting", "node").mapInArrow(edges, f"a {kind}, b {kind}").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        meeting = batch.column("meeting").to_numpy()
        if not len(meeting):
            continue
        cuts = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1).tolist(), len(meeting)]
        if rest and rest[0].column("meeting")[0].as_py() != meeting[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            rest.append(batch.slice(a, b - a))
            if b < len(meeting):
                yield pa.Table.from_batches(rest)
                rest = []
    if rest:
        yield pa.Table.from_batches(rest)


def shingle_counts(docs: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """How many documents hold the shingles of each slot, and the mean length of the lists that a rarer shingle is in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = [_slots(shingles(t.as_py(), words)) for t in batch.column(0).slice(at, 500)]
                found += np.bincount(np.concatenate(part), minlength=SLOTS)
        yield packed(dict(enumerate(found.reshape(PARTS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(n.as_py(), np.int64)
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([n.tobytes() for n in parts.values()], pa.binary())], names=["part", "n"])

    kind = "part int, n binary"
    known = docs.select(text_of().alias("text")).mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect()
    counts = np.zeros((PARTS, SLOTS // PARTS))
    for r in known:
        counts[r.part] = np.frombuffer(r.n, np.int64)
    counts = counts.reshape(-1)
    rare = counts[counts <= FREQUENT * docs.count() + counts.mean()]
    total = rare.sum()
    # Squares of the slots' counts, less what shingles that only share a slot add to them.
    squares = (rare**2).sum() - total**2 / max(len(rare), 1)
    return np.minimum(counts, 2**32 - 1).astype(np.uint32), squares / (total or 1)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Texts link when at least ``percent`` of their joint shingles are common.
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. A text without words has no shingles and no links, and its own id.
    Repeated rows link with each other; other columns are ignored.
    """
    counts, list_length = shingle_counts(docs, words)
    small = boundary(percent, list_length)
    rows = docs.select("doc_id", text_of().alias("text")).select(
        "*", F.xxhash64("doc_id", "text").alias("r1"), F.xxhash64("doc_id", "text", F.lit(1)).alias("r2"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingles(t.as_py(), words) for t in part.column(1)]
                keys = [join_keys(s, percent, small, counts).view(np.int64) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *part.columns[2:], pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                     pa.array([len(s) for s in found], pa.int64()), pa.array([sketch(s, percent) for s in found], pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "r1", "r2", "node", "size", "sketch", "keys"])

    every = written(rows.mapInArrow(sets, f"doc_id {kind}, r1 bigint, r2 bigint, node binary, size bigint, sketch binary, keys array<bigint>"), "sets")
    # Short names of sets do here: two sets of one name are compared under both.
    name = F.xxhash64("node")
    keys = every.filter("size > 0").select("node", "keys").dropDuplicates(["node"]).select(name.alias("node"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    maybe = components(_connect(
        fixed(keys.join(shared, "key").select("node", "key")), "key",
        every.dropDuplicates(["node"]).select(name.alias("node"), "size", "sketch"), "sketch",
        lambda g: _near(g.column("size").to_numpy(), g.column("sketch").to_pylist(), percent)))

    # Whole sets, only of the texts that may have a partner.
    group = fixed(every.select("r1", "r2", "node", "size").join(maybe.withColumnRenamed("node", "name"), name == F.col("name"))
                  .groupBy("node").agg(F.min(F.struct("r1", "r2")).alias("row"), F.min("size").alias("size"),
                                       F.min("component").alias("component")).select("node", "size", "component", "row.*"))
    wanted = group.select("r1", "r2", "node", "size")
    if group.count() <= BROADCAST:
        wanted = F.broadcast(wanted)
    whole = rows.join(wanted, ["r1", "r2"]).select("node", "size", "text").dropDuplicates(["node"])
    links = components(_connect(
        group.select("node", "component"), "component", whole, "text",
        lambda g: _similar([shingles(t.as_py(), words) for t in g.column("text")], percent)))

    placed = every.select("doc_id", "size", "node").join(links, "node", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "node")))
    first = fixed(placed.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("first")))
    return placed.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def document_near_copies(spark, tables_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as components."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)
