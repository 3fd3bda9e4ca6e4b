"""Near copies of embeddings: exact threshold pairs by dual traversal of a cover tree.

On the unit sphere a cosine bound is a distance bound. A cover tree has nested
levels of centres with halving radii; every vector belongs to the nearest centre
of the lowest level and, through it, to that centre's ancestors. The covering
radius of a node is measured over all its vectors, so two nodes further apart
than their radii and the threshold allow hold no linked pair, and neither do
their descendants. Vectors are compared only where the traversal of all pairs
of nodes ends at the lowest level.

Centres come from a bounded sample. They only decide what can be skipped. There
is one for each block of vectors, up to a number that every task can hold; nodes
with more vectors are cut into blocks. Blocks are written once, and a cross join
reads them for every two that meet: vectors that lie too evenly to skip anything
take more time, not more disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.components import components
from joblens.llm.jaccard import _runs, _stars
from joblens.llm.tables import fixed, table, written

# Rounding of a cosine in single precision, at least and for each component.
ROUNDING = 1e-4
ROUNDING_EACH = 1.2e-7

# Centres of the lowest level at least and at most, and sampled vectors for each.
CENTRES = 64
MOST = 1_024
SAMPLE = 30
# Vectors of a node that one task holds.
BLOCK = 3_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def levels(sample: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level its centres and each centre's parent on the level above; centres stay on lower levels."""
    tree, chosen, radius = [(sample[:1], np.zeros(1, int))], [0], 2.0
    while len(chosen) < min(most, len(sample)) and radius > 1e-3:
        radius /= 2
        above, parents = sample[chosen], list(range(len(chosen)))
        near = _distances(sample, above).min(axis=1)
        while near.max() > radius and len(chosen) < most:
            i = int(near.argmax())
            parents.append(int(_distances(sample[i : i + 1], above).argmin()))
            chosen.append(i)
            near = np.minimum(near, _distances(sample, sample[i : i + 1])[:, 0])
        tree.append((sample[chosen], np.array(parents)))
    return tree


def near_nodes(tree: list[tuple[np.ndarray, np.ndarray]], radii: list[np.ndarray], distance: float) -> np.ndarray:
    """Pairs of lowest nodes, smaller one first, that may hold vectors this close, by traversing the tree against itself."""
    pairs = np.array([[0, 0]])
    for level, (centres, parents) in enumerate(tree):
        if level:
            pairs = _children(pairs, parents)
        apart = _distances(centres, centres)[pairs[:, 0], pairs[:, 1]]
        pairs = pairs[apart <= radii[level][pairs[:, 0]] + radii[level][pairs[:, 1]] + distance + 1e-6]
    return np.sort(pairs, axis=1)


def _children(pairs: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Every pair of a child of the first and one of the second node; of a node with itself, each pair once."""
    order, count = np.argsort(parents, kind="stable"), np.bincount(parents)
    first, (i, j) = np.cumsum(count) - count, pairs.T
    size = count[i] * count[j]
    of = np.repeat(np.arange(len(pairs)), size)
    at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    a = order[first[i][of] + at // count[j][of]]
    b = order[first[j][of] + at % count[j][of]]
    once = (i != j)[of] | (a <= b)
    return np.stack([a[once], b[once]], axis=1)


def _unit(rows: list) -> np.ndarray:
    vectors = np.array(rows, np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vector_duplicates(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine, in double precision, is at least ``cosine``.
    A null vector, one of zeros or with a null or non-finite component links
    with nothing, nor do vectors of different length. Repeated rows link with
    each other. ``component_id`` is the smallest ``vec_id`` that links lead to.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(value, lambda x: x != 0), F.lit(False))
    # Where -0.0 and 0.0 differ, hashes of equal vectors would too.
    rows = embeddings.select("vec_id", F.when(usable, F.transform(value, lambda x: x + F.lit(0.0))).alias("vector"))
    node = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64("vector", F.lit(1)))).cast("binary")
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), node))
    if embeddings.schema["embedding"].dataType.simpleString() == "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<float>"))

    linked = embeddings.sparkSession.createDataFrame([], "a binary, b binary, links bigint")
    for width, n in sorted(map(tuple, rows.filter("node is not null").groupBy(F.size("vector")).count().collect())):
        linked = linked.unionByName(_linked(rows.filter(F.size("vector") == width), n, cosine))
    linked = fixed(linked)
    group = components(linked.filter("b is not null"))
    # Only vectors with links; all others keep their own id.
    known = fixed(linked.groupBy("a").agg(F.sum("links").alias("n_links")).withColumnRenamed("a", "node").join(group, "node", "left")
                  .select("node", "n_links", F.coalesce("component", "node").alias("component")))
    first = (rows.select("vec_id", "node").join(known.select("node", "component"), "node")
             .groupBy("component").agg(F.min("vec_id").alias("first")))
    known = fixed(known.join(first, "component").select("node", "n_links", "first"))
    component = F.coalesce("first", "vec_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def meetings(placed: DataFrame, pairs: np.ndarray, blocks: np.ndarray) -> DataFrame:
    """The ``members`` of every two blocks that are to be compared, as neighbouring rows with the number of their ``meeting``.

    A block that meets itself is one row. ``pairs`` are the nodes that meet and
    ``blocks`` the number of blocks of each: two small tables, bounded by the
    number of nodes that a tree may have.
    """
    both = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
    partners = placed.sparkSession.createDataFrame(
        [(leaf, int(blocks[leaf]), both[both[:, 0] == leaf, 1].tolist()) for leaf in np.unique(both[:, 0]).tolist()],
        "leaf bigint, blocks bigint, partners array<bigint>")
    side = F.col("leaf") * 2**20 + F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = F.collect_list(F.struct(*[c for c in placed.columns if c != "leaf"])).alias("members")
    packed = written(placed.join(F.broadcast(partners.select("leaf", "blocks")), "leaf").groupBy("leaf", side.alias("side")).agg(members), "blocks")
    one = packed.join(F.broadcast(partners.select("leaf", "partners")), "leaf").select(F.struct("side", "members").alias("one"), "partners")
    other = packed.select(F.struct("side", "members").alias("other"), "leaf")
    met = one.join(other.hint("shuffle_replicate_nl"),
                   (F.col("one.side") <= F.col("other.side")) & F.array_contains("partners", F.col("leaf")))
    sides = F.when(F.col("one.side") == F.col("other.side"), F.array("one")).otherwise(F.array("one", "other"))
    return met.select((F.col("one.side") * 2**31 + F.col("other.side")).alias("meeting"), F.inline(sides))


def _linked(rows: DataFrame, n: int, cosine: float) -> DataFrame:
    """For ``n`` vectors of one length: partial counts of ``links`` of ``a``, and edges to a connected ``b``."""
    most = min(max(CENTRES, n // BLOCK), MOST)
    sample = (rows.filter(F.pmod(F.xxhash64("node"), F.lit(n)) < SAMPLE * most).dropDuplicates(["node"]).select("vector")
              .limit(2 * SAMPLE * most).collect())
    sample = sample or rows.select("vector").limit(1).collect()
    tree = levels(_unit([r.vector for r in sample]), most)
    lineage = [np.arange(len(tree[-1][0]))]
    for _, parents in reversed(tree[1:]):
        lineage.append(parents[lineage[-1]])
    lineage.reverse()
    stored = np.float32 if rows.schema["vector"].dataType.simpleString() == "array<float>" else np.float64

    def leaves(vectors: np.ndarray) -> np.ndarray:
        return _distances(vectors, tree[-1][0]).argmin(axis=1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _unit(_matrix(batch.column("vector")))
                leaf = leaves(vectors)
                far = np.stack([np.linalg.norm(vectors - centres[line[leaf]], axis=1) for (centres, _), line in zip(tree, lineage, strict=True)], axis=1)
                order = np.argsort(leaf, kind="stable")
                found, starts, count = np.unique(leaf[order], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(count), pa.array(np.maximum.reduceat(far[order], starts).tolist(), pa.list_(pa.float64()))],
                    names=["leaf", "n", "far"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array(leaves(_unit(vectors)))], names=["node", "copies", "vector", "leaf"])

    measured = (rows.select("vector").mapInArrow(measure, "leaf bigint, n bigint, far array<double>").groupBy("leaf")
                .agg(F.sum("n").alias("n"), *(F.max(F.col("far")[i]).alias(f"r{i}") for i in range(len(tree)))).collect())
    radii = [np.full(len(centres), -np.inf) for centres, _ in tree]
    blocks = np.zeros(len(tree[-1][0]), int)
    for r in measured:
        blocks[r.leaf] = -(-r.n // BLOCK)
        for i, line in enumerate(lineage):
            radii[i][line[r.leaf]] = max(radii[i][line[r.leaf]], r[f"r{i}"])
    placed = rows.groupBy("node", "vector").agg(F.count("*").alias("copies")).mapInArrow(
        place, "node binary, copies bigint, vector binary, leaf bigint")
    met = meetings(placed, near_nodes(tree, radii, float(np.sqrt(2 - 2 * cosine))), blocks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            held = group.column("members").combine_chunks()
            members, size = held.flatten(), len(held[0])
            nodes, copies = members.field("node"), members.field("copies").to_numpy()
            unit = _unit(np.frombuffer(b"".join(members.field("vector").to_pylist()), stored).reshape(len(nodes), -1))
            # Copies of one vector are counted where its block meets itself.
            within = len(held) == 1
            links, pairs = copies - 1 if within else np.zeros(len(nodes), np.int64), []
            for i, j in _close(unit[:size], unit if within else unit[size:], cosine):
                i, j = (i[i < j], j[i < j]) if within else (i, j + size)
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                pairs.append((i, j))
            some = np.flatnonzero(links)
            if len(some):
                root = _stars(len(nodes), _by_first(pairs))[some]
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(some)), nodes.take(pa.array(root, mask=root == some)), pa.array(links[some])], names=["a", "b", "links"])

    return met.mapInArrow(compare, "a binary, b binary, links bigint")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _close(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with at least this cosine; single precision only picks the rows to look at."""
    short, long = a.astype(np.float32), b.astype(np.float32).T
    least = np.float32(cosine - max(ROUNDING, ROUNDING_EACH * a.shape[1]))
    for at in range(0, len(a), 500):
        rows = at + np.flatnonzero((short[at : at + 500] @ long).max(axis=1) >= least)
        if len(rows):
            i, j = np.nonzero(a[rows] @ b.T >= cosine)
            yield rows[i], j


def _by_first(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of one first item at a time."""
    for i, j in pairs:
        for a, b in zip(np.split(i, np.flatnonzero(np.diff(i)) + 1), np.split(j, np.flatnonzero(np.diff(i)) + 1), strict=True):
            if len(a):
                yield a, b


def embedding_duplicates(spark, tables_dir: str) -> DataFrame:
    """All embeddings with their near copies."""
    return vector_duplicates(table(spark, tables_dir, "embeddings"))
