"""Exact k-nearest-neighbour prediction as a blocked Spark join.

Neighbours of a test row are the ``k`` training rows of least Euclidean
distance between feature vectors, distance ties broken by smaller ``jid``;
a row whose target is missing takes no part in that task. Vectors repeat
heavily (equal texts have equal embeddings), so the search runs over
*distinct* vectors:

1. training rows are reduced, per distinct vector and task, to the ``k``
   smallest ``jid`` values (no neighbour list can take more rows from one
   vector under the (distance, jid) order); a window with a rank limit does
   this with a partial limit before the shuffle, so a vector shared by a third
   of all rows is cut down map-side;
2. distinct training vectors are divided into cells around sampled pivots. A
   test vector first searches the cell of its nearest pivot. The distance of
   the ``k``-th neighbour found there limits the rest of the search: a cell is
   skipped when the triangle inequality, or the plane half-way between two
   pivots, puts all its vectors beyond that distance;
3. cells and the test vectors that visit them are dealt into blocks of bounded
   size; every (test block, training block) pair forms one group and a NumPy
   kernel computes exact distances inside the task, a chunk of test vectors at a
   time (so memory does not grow with the block), and emits only each test
   vector's ``k`` best candidates per task, never all pairs. A rank-limited
   window per (test vector, task) merges them;
4. predictions (majority vote with ties to the smallest target, or the mean)
   are made once per distinct test vector and task, and joined back to every
   test row taking part in the task.

One search serves all tasks. A test vector equal to a training vector with
``k`` rows is done after its own cell. How much others skip depends on how
clustered the vectors are; where all lie equally far apart, every cell is visited.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens.session import checkpoint_dir

# Vectors sampled to place the planes of the approximate search, and to measure how far it must reach.
SAMPLED_TRAINING = 2_000
SAMPLED_TESTS = 256


# Cells of the exact search; their pivots go to every task, as a few megabytes.
MOST_PIVOTS = 2_048
# Distances that a task holds at once; several arrays of this many doubles exist at a time.
CELLS = 1_000_000
# Rounding of a distance computed by a matrix product, as a share of the vectors' length.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Task:
    """A prediction task: its name, target column and whether targets are numbers."""

    name: str
    target: str
    numeric: bool


def _vector_id(vec: Column) -> Column:
    return F.xxhash64(vec)


def _vector(rows: DataFrame, vec: str) -> Column:
    """The feature vector as floats when stored as floats (half the shuffle bytes),
    else as doubles; distances are always computed in float64."""
    kind = rows.schema[vec].dataType.simpleString()
    return F.col(vec) if kind == "array<float>" else F.col(vec).cast("array<double>")


def _check_ids(base: DataFrame) -> None:
    """Vector ids are 64-bit hashes: fail rather than silently merge two vectors.

    Each id must carry one vector; a second, independent 32-bit hash stands in
    for the vector, so the check shuffles (id, hash) pairs, reduced map-side,
    instead of 384-float arrays.
    """
    pairs = base.select("vec_id", F.hash("vec").alias("_h")).distinct()
    if not pairs.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        raise ValueError("vector hash collision; cannot identify distinct vectors")


def _candidates(train: DataFrame, tasks: list[Task], k: int) -> DataFrame:
    """Per (training vector, task): the k eligible rows of smallest (jid, tie)."""
    parts = F.array(*[
        F.struct(
            F.lit(t.name).alias("task"),
            F.col(t.target).cast("string").alias("target"),
            (F.col(t.target).cast("double") if t.numeric else F.lit(None).cast("double")).alias("target_num"),
        ) for t in tasks
    ])
    long = train.select("vec_id", "jid", "tie", F.explode(parts).alias("t")).select(
        "vec_id", "jid", "tie", "t.task", "t.target", "t.target_num"
    ).filter(F.col("target").isNotNull())
    w = Window.partitionBy("vec_id", "task").orderBy("jid", "tie")
    return long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def _squares(tvec: np.ndarray, uvec: np.ndarray, single: bool) -> Callable[[slice], tuple[np.ndarray, np.ndarray]]:
    """Squared distances of a part of ``tvec`` from all of ``uvec`` by one matrix product, and the most they may be wrong by.

    ``single`` vectors, stored as floats, are multiplied as floats: half the time and memory for a
    wider margin. Lengths whose squares leave the range of floats are not.
    """
    tnorm, unorm = np.einsum("ij,ij->i", tvec, tvec), np.einsum("ij,ij->i", uvec, uvec)
    scale = float(unorm.max())
    single = single and bool(max(scale, float(tnorm.max())) < 1e30)
    kind = np.float32 if single else np.float64
    # A sum of n products in floats is wrong by at most n roundings of the vectors' lengths, whatever its order.
    rounding = (tvec.shape[1] + 16) * 2.0 ** -24 if single else 1e-9
    slack = (rounding * (tnorm + scale) + (np.finfo(np.float32).tiny if single else 0.0)).astype(kind)
    tnorm, unorm, left, right = (x.astype(kind, copy=False) for x in (tnorm, unorm, tvec, uvec))

    def of(part: slice) -> tuple[np.ndarray, np.ndarray]:
        approx = left[part] @ right.T
        approx *= -2
        approx += unorm
        approx += tnorm[part, None]
        return approx, slack[part, None]

    return of


def _near_vectors(approx: np.ndarray, slack: np.ndarray, have: np.ndarray, chunk: np.ndarray, uvec: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a test vector and one of the vectors ``have`` that may be among its k nearest, with exact distances."""
    screened = approx if len(have) == len(uvec) else approx[:, have]
    take = min(k, len(have))
    kth = np.partition(screened, take - 1, axis=1)[:, take - 1:take]
    # Few are near: looking through one long row is much faster than through many.
    i, j = np.divmod(np.flatnonzero((screened <= kth + 2 * slack).ravel()), len(have))
    j, exact = have[j], np.empty(len(i))
    for s in range(0, len(i), 4096):
        diff = uvec[j[s:s + 4096]] - chunk[i[s:s + 4096]]
        exact[s:s + 4096] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return i, j, exact


def _block_kernel(k: int, task_names: list[str]):
    """Grouped kernel: exact distances for one (test block, training block) pair.

    The group holds one row per distinct training vector (``kind`` 0, with the
    vector), the candidate rows of those vectors (``kind`` 1, without it) and
    the test vectors of the block (``kind`` 2).
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        test = group[group["kind"] == 2]
        train = group[group["kind"] != 2]
        empty = pd.DataFrame({"test_id": pd.Series([], dtype="int64"), "task": pd.Series([], dtype="object"),
                              "jid": pd.Series([], dtype="object"), "tie": pd.Series([], dtype="int64"),
                              "dist": pd.Series([], dtype="float64"), "target": pd.Series([], dtype="object"),
                              "target_num": pd.Series([], dtype="float64")})
        vectors = train[train["kind"] == 0]
        cands_all = train[train["kind"] == 1]
        if test.empty or vectors.empty or cands_all.empty:
            return empty
        tvec, uvec = np.stack(test["vec"].to_numpy()), np.stack(vectors["vec"].to_numpy())
        single = tvec.dtype == uvec.dtype == np.float32
        tvec, uvec = tvec.astype(np.float64), uvec.astype(np.float64)
        index = {v: i for i, v in enumerate(vectors["vec_id"].to_numpy())}
        test_ids = test["vec_id"].to_numpy()
        per_task = []
        for task in task_names:
            cand = cands_all[cands_all["task"] == task]
            if cand.empty:
                continue
            order = np.lexsort((cand["tie"].to_numpy(), cand["jid"].to_numpy().astype(str)))
            cand = cand.iloc[order]
            cols = np.array([index[v] for v in cand["vec_id"].to_numpy()])
            per_task.append((task, cand, cols))
        # Distances are screened with the expansion |t|^2 + |u|^2 - 2 t.u (one
        # matrix product), whose rounding error is at most `slack`; every
        # vector within the k-th screened value plus twice that error is then
        # measured exactly from the differences, and its rows are ranked by (exact
        # distance, jid). The refined set always contains the exact top k,
        # ties included. Test vectors are taken a chunk at a time so memory
        # stays bounded whatever the block sizes.
        squares = _squares(tvec, uvec, single)
        step = max(1, CELLS // len(uvec))
        out = []
        for s in range(0, len(tvec), step):
            chunk = tvec[s:s + step]
            approx, slack = squares(slice(s, s + step))
            ids = test_ids[s:s + step]
            measured = {}
            for task, cand, cols in per_task:
                # Every vector looked at has a row for the task, so k vectors bring at least k rows.
                count = np.bincount(cols, minlength=len(uvec))
                have = np.flatnonzero(count)
                if have.tobytes() not in measured:
                    measured[have.tobytes()] = _near_vectors(approx, slack, have, chunk, uvec, k)
                i, j, exact = measured[have.tobytes()]
                of = np.repeat(np.arange(len(j)), count[j])
                within = np.arange(len(of)) - np.repeat(np.cumsum(count[j]) - count[j], count[j])
                picks = np.argsort(cols, kind="stable")[(np.cumsum(count) - count)[j][of] + within]
                order = np.lexsort((picks, exact[of], i[of]))
                rows = i[of][order]
                best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
                out.append(pd.DataFrame({
                    "test_id": ids[i[of][best]],
                    "task": task,
                    "jid": cand["jid"].to_numpy()[picks[best]],
                    "tie": cand["tie"].to_numpy()[picks[best]],
                    "dist": exact[of][best],
                    "target": cand["target"].to_numpy()[picks[best]],
                    "target_num": cand["target_num"].to_numpy()[picks[best]],
                }))
        return pd.concat(out, ignore_index=True) if out else empty

    return run


def _prepare(rows: DataFrame, vec: str, tasks: list[Task], k: int, split: str):
    """Distinct test vectors, distinct training vectors and their per-task candidates,
    checkpointed so the search reads them from the shared folder."""
    spark = rows.sparkSession
    base = rows.select(
        "jid", F.col(split).alias("split"), _vector(rows, vec).alias("vec"),
        *[F.col(t.target) for t in tasks],
    ).filter(F.col("vec").isNotNull())
    base = base.withColumn("vec_id", _vector_id(F.col("vec"))).withColumn(
        "tie", F.xxhash64(*[F.col(t.target).cast("string") for t in tasks], F.col("jid")))
    train = base.filter(F.col("split") == "train")
    test_vecs = base.filter(F.col("split") == "test").select("vec_id", "vec").distinct()
    train_vecs = train.select("vec_id", "vec").distinct()
    checkpoint_dir(spark)
    cands = _candidates(train, tasks, k).checkpoint(eager=True)
    test_vecs = test_vecs.checkpoint(eager=True)
    train_vecs = train_vecs.join(cands.select("vec_id").distinct(), on="vec_id", how="left_semi")
    train_vecs = train_vecs.checkpoint(eager=True)
    _check_ids(base)
    return test_vecs, train_vecs, cands


_NONE = {"task": "string", "jid": "string", "tie": "bigint", "target": "string", "target_num": "double"}
_FOUND = ("test_id bigint, task string, jid string, tie bigint, dist double, "
          "target string, target_num double")


def _test_rows(test_vecs: DataFrame) -> DataFrame:
    return test_vecs.select(F.lit(2).alias("kind"), "vec_id", "vec",
                            *[F.lit(None).cast(t).alias(c) for c, t in _NONE.items()])


def _train_rows(train_vecs: DataFrame, cands: DataFrame) -> DataFrame:
    vector_rows = train_vecs.select(
        F.lit(0).alias("kind"), "vec_id", "vec", *[F.lit(None).cast(t).alias(c) for c, t in _NONE.items()])
    cand_rows = cands.select(
        F.lit(1).alias("kind"), "vec_id", F.lit(None).cast(train_vecs.schema["vec"].dataType).alias("vec"),
        *_NONE.keys())
    return vector_rows.unionByName(cand_rows)


def _best(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("test_id", "task").orderBy("dist", "jid", "tie")
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def neighbours(rows: DataFrame, vec: str, tasks: list[Task], k: int = 5,
               split: str = "split", block_size: int = 4096) -> DataFrame:
    """Neighbour lists ``(test_id, task, rank, jid, dist, target, target_num)``.

    ``rows`` holds ``jid``, the vector column, the split column (train/test)
    and one target column per task. ``test_id`` identifies a distinct test
    vector.
    """
    test_vecs, train_vecs, cands = _prepare(rows, vec, tasks, k, split)
    return _exact_search(test_vecs, train_vecs, cands, tasks, k, block_size)


def _in_groups(test_at: DataFrame, train_at: DataFrame, test_vecs: DataFrame, train_vecs: DataFrame,
               cands: DataFrame, tasks: list[Task], k: int, size: int) -> DataFrame:
    """Best candidates of test vectors among the training vectors that share a ``code``.

    ``test_at`` and ``train_at`` hold ``vec_id, code``. A code may hold any share
    of the vectors: both of its sides are dealt into chunks of about ``size``.
    """
    def chunks(keys: DataFrame, name: str) -> DataFrame:
        return keys.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias(name))

    sizes = chunks(train_at, "rbs").join(chunks(test_at, "tbs"), "code").checkpoint(eager=True)
    test_keys = test_at.join(sizes, "code").select(
        "vec_id", "code", F.pmod(F.col("vec_id"), F.col("tbs")).alias("tb"),
        F.explode(F.sequence(F.lit(0), F.col("rbs") - 1)).alias("rb"))
    train_keys = train_at.join(sizes, "code").select(
        "vec_id", "code", F.explode(F.sequence(F.lit(0), F.col("tbs") - 1)).alias("tb"),
        F.pmod(F.col("vec_id"), F.col("rbs")).alias("rb"))
    test_side = test_keys.join(_test_rows(test_vecs), "vec_id")
    train_side = train_keys.join(_train_rows(train_vecs, cands), "vec_id")
    return test_side.unionByName(train_side).groupBy("code", "tb", "rb").applyInPandas(
        _block_kernel(k, [t.name for t in tasks]), schema=_FOUND)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2.0 * (vectors @ pivots.T)
    return np.sqrt(np.maximum(square, 0.0))


def _parts(n: int, width: int) -> list[slice]:
    """``n`` vectors in parts whose distances to ``width`` others number at most ``CELLS``."""
    step = max(1, CELLS // width)
    return [slice(s, s + step) for s in range(0, n, step)]


def _cell_udf(pivots: np.ndarray):
    """Pandas UDF: the nearest pivot of each vector and the distance to it."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("code int, away double")
    def cell(vectors: pd.Series) -> pd.DataFrame:
        code, least = np.empty(len(vectors), np.int32), np.empty(len(vectors))
        for part in _parts(len(vectors), len(pivots)):
            away = _distances(np.stack(vectors.to_numpy()[part]).astype(np.float64), pivots)
            code[part], least[part] = away.argmin(axis=1), away.min(axis=1)
        return pd.DataFrame({"code": code, "away": least})

    return cell


def _visits_udf(pivots: np.ndarray, nearest: np.ndarray, farthest: np.ndarray):
    """Pandas UDF: the cells, besides its own, that may hold a vector within ``reach`` of each vector.

    ``nearest`` and ``farthest`` are each cell's least and greatest distance from its pivot.
    """
    from pyspark.sql.functions import pandas_udf

    longest = float(np.sqrt((pivots ** 2).sum(axis=1).max()))

    @pandas_udf("array<int>")
    def visits(vectors: pd.Series, code: pd.Series, reach: pd.Series) -> pd.Series:
        found = []
        for part in _parts(len(vectors), len(pivots)):
            x, own = np.stack(vectors.to_numpy()[part]).astype(np.float64), code.to_numpy()[part]
            at = np.arange(len(x))
            slack = ROUNDING * (np.sqrt((x ** 2).sum(axis=1))[:, None] + longest)
            away, between = _distances(x, pivots), _distances(pivots[own], pivots)
            # All vectors of a cell lie beyond the plane half-way between its pivot and any other.
            beyond = (away ** 2 - away[at, own][:, None] ** 2) / (2 * np.maximum(between, slack))
            least = np.maximum.reduce([away - farthest, nearest - away, np.where(between > slack, beyond, 0.0)])
            near = least - slack <= reach.to_numpy()[part, None]
            near[at, own] = False
            found += [np.flatnonzero(row).astype(np.int32) for row in near]
        return pd.Series(found, dtype=object)

    return visits


def _cells(train_vecs: DataFrame, n: int) -> tuple[np.ndarray, DataFrame]:
    """``n`` sampled pivots, and ``vec_id, code, away`` of every training vector."""
    sample = train_vecs.orderBy(F.hash("vec_id"), "vec_id").limit(n).select("vec").toPandas()
    pivots = np.stack(sample["vec"].to_numpy()).astype(np.float64)
    return pivots, train_vecs.select("vec_id", _cell_udf(pivots)("vec").alias("c")).select("vec_id", "c.*").checkpoint(eager=True)


def _further_visits(first: DataFrame, test_vecs: DataFrame, test_at: DataFrame, train_at: DataFrame,
                    cands: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """``vec_id, code`` of the cells that test vectors must still visit after their own.

    ``first`` holds what they found there. Who found fewer than ``k`` rows for a
    task, though the table has them, visits every cell.
    """
    wanted = {r["task"]: min(k, r["count"]) for r in cands.groupBy("task").count().collect()}
    want = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])
    lists = first.groupBy("test_id", "task").agg(F.count(F.lit(1)).alias("have"), F.max("dist").alias("dist"))
    reach = (lists.filter(F.col("have") >= want[F.col("task")]).groupBy("test_id")
             .agg(F.count(F.lit(1)).alias("full"), F.max("dist").alias("dist"))
             .filter(F.col("full") == len(wanted)).select(F.col("test_id").alias("vec_id"), "dist"))
    spans = train_at.groupBy("code").agg(F.min("away").alias("nearest"), F.max("away").alias("farthest")).toPandas()
    # A pivot whose own cell is empty is never visited.
    nearest, farthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    nearest[spans["code"]], farthest[spans["code"]] = spans["nearest"], spans["farthest"]
    placed = test_vecs.join(test_at, "vec_id").join(reach, "vec_id", "left")
    cells = _visits_udf(pivots, nearest, farthest)("vec", "code", F.coalesce("dist", F.lit(math.inf)))
    return placed.select("vec_id", F.explode(cells).alias("code"))


def _exact_search(test_vecs: DataFrame, train_vecs: DataFrame, cands: DataFrame,
                  tasks: list[Task], k: int, block_size: int) -> DataFrame:
    """Exact search of ``test_vecs`` among all training vectors, skipping cells that are too far."""
    n_cells = min(MOST_PIVOTS, math.ceil(train_vecs.count() / block_size))
    if n_cells <= 1:
        blocks = max(1, math.ceil(test_vecs.count() / block_size))
        test_side = _test_rows(test_vecs).select(F.pmod(F.col("vec_id"), F.lit(blocks)).alias("tb"), "*")
        train_side = _train_rows(train_vecs, cands).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("tb"), "*")
        return _best(test_side.unionByName(train_side).groupBy("tb").applyInPandas(
            _block_kernel(k, [t.name for t in tasks]), schema=_FOUND), k)
    pivots, train_at = _cells(train_vecs, n_cells)
    test_at = test_vecs.select("vec_id", _cell_udf(pivots)("vec")["code"].alias("code")).checkpoint(eager=True)
    first = _best(_in_groups(test_at, train_at.drop("away"), test_vecs, train_vecs, cands, tasks, k, block_size), k)
    first = first.drop("rank").checkpoint(eager=True)
    visits = _further_visits(first, test_vecs, test_at, train_at, cands, pivots, k).checkpoint(eager=True)
    rest = _in_groups(visits, train_at.drop("away"), test_vecs, train_vecs, cands, tasks, k, block_size)
    return _best(first.unionByName(rest), k)


def _planes(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions in which the sample varies most, and its median along each."""
    axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][:bits].T
    return axes, np.median(sample @ axes, axis=0)


def _near_codes(margins: np.ndarray, reach: float) -> np.ndarray:
    """Codes of all buckets within the squared distance ``reach`` of a vector.

    ``margins`` are its signed distances from the planes. Planes stand at right
    angles, so the squared margins of those crossed add up to a lower bound of
    the squared distance to any vector beyond them.
    """
    codes, costs = np.array([int(((margins > 0) << np.arange(len(margins))).sum())]), np.zeros(1)
    for bit, cost in enumerate(margins ** 2):
        ok = costs + cost <= reach
        codes = np.concatenate([codes, codes[ok] ^ (1 << bit)])
        costs = np.concatenate([costs, costs[ok] + cost])
    return codes


def _codes_udf(axes: np.ndarray, cuts: np.ndarray, reach: float):
    """Pandas UDF: the codes of the buckets within ``reach`` of each vector (its own alone if negative)."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<bigint>")
    def codes(vectors: pd.Series) -> pd.Series:
        margins = np.stack(vectors.to_numpy()).astype(np.float64) @ axes - cuts
        return pd.Series([_near_codes(m, reach) for m in margins])

    return codes


def _reach(test_vecs: DataFrame, train_vecs: DataFrame, cands: DataFrame, tasks: list[Task], k: int,
           block_size: int, axes: np.ndarray, cuts: np.ndarray, recall: float) -> float:
    """How far to look for the share ``recall`` of true neighbours, measured on sampled test vectors."""
    sample = test_vecs.orderBy(F.hash("vec_id"), "vec_id").limit(SAMPLED_TESTS).checkpoint(eager=True)
    found = _exact_search(sample, train_vecs, cands, tasks, k, block_size)
    pairs = (found.join(cands.select("task", "jid", "tie", "vec_id"), ["task", "jid", "tie"])
             .join(train_vecs.withColumnRenamed("vec", "near"), "vec_id")
             .join(sample.select(F.col("vec_id").alias("test_id"), "vec"), "test_id")
             .select("vec", "near").toPandas())
    if pairs.empty:
        return math.inf
    margins, others = (np.stack(pairs[c].to_numpy()).astype(np.float64) @ axes - cuts for c in ("vec", "near"))
    crossed = (margins > 0) != (others > 0)
    # The margin for rounding keeps the bucket that sets the limit within it.
    return float(np.quantile((margins ** 2 * crossed).sum(axis=1), recall, method="higher")) * (1 + 1e-9)


def approx_neighbours(rows: DataFrame, vec: str, tasks: list[Task], k: int = 5,
                      split: str = "split", bits: int | None = None,
                      bucket_size: int = 4096, recall: float = 0.95) -> DataFrame:
    """Neighbour lists that hold about the share ``recall`` of the true neighbours.

    Every vector gets a ``bits``-bit code from the sides of orthogonal planes on
    which it lies. A test vector meets the training vectors of its own bucket
    and of all buckets within a certain distance. That distance is measured: a
    sample of test vectors is searched exactly, and the search reaches as far as
    finding their neighbours takes. So recall depends neither on the number of
    vectors nor on their kind; what depends on them is the share of buckets that
    can be left out. By default ``bits`` is chosen so that a bucket holds about
    ``bucket_size`` training vectors. Larger buckets, and the test vectors that
    visit one, are split into chunks, so no group grows with the data.

    A test vector whose buckets yield fewer than k eligible candidates for a
    task is searched exactly instead, so every list is complete.
    """
    test_vecs, train_vecs, cands = _prepare(rows, vec, tasks, k, split)
    sample = train_vecs.orderBy(F.hash("vec_id"), "vec_id").limit(SAMPLED_TRAINING).select("vec").toPandas()
    if sample.empty:
        return _exact_search(test_vecs, train_vecs, cands, tasks, k, bucket_size)
    if bits is None:
        bits = max(1, min(30, round(math.log2(max(2, train_vecs.count()) / bucket_size))))
    axes, cuts = _planes(np.stack(sample["vec"].to_numpy()).astype(np.float64), bits)
    reach = _reach(test_vecs, train_vecs, cands, tasks, k, bucket_size, axes, cuts, recall)

    def bucketed(df: DataFrame, within: float) -> DataFrame:
        return df.select("vec_id", F.explode(_codes_udf(axes, cuts, within)(F.col("vec"))).alias("code"))

    train_b = bucketed(train_vecs, -1.0).checkpoint(eager=True)
    test_b = bucketed(test_vecs, reach).checkpoint(eager=True)
    found = _in_groups(test_b, train_b, test_vecs, train_vecs, cands, tasks, k, bucket_size)
    approx = _best(found, k).checkpoint(eager=True)
    # Lists a bucket search left short (fewer than k, or fewer than the task's
    # eligible rows) are replaced by an exact search of those test vectors.
    eligible = cands.groupBy("task").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("want"))
    pairs = test_vecs.select("vec_id", F.explode(F.array(*[F.lit(t.name) for t in tasks])).alias("task"))
    have = approx.groupBy("test_id", "task").agg(F.count(F.lit(1)).alias("have"))
    short = (pairs.join(F.broadcast(eligible), "task")
             .join(have, (pairs["vec_id"] == have["test_id"]) & (pairs["task"] == have["task"]), "left")
             .filter(F.coalesce(F.col("have"), F.lit(0)) < F.col("want"))
             .select(pairs["vec_id"]).distinct())
    short_vecs = test_vecs.join(short, "vec_id", "left_semi").checkpoint(eager=True)
    if short_vecs.isEmpty():
        return approx
    exact = _exact_search(short_vecs, train_vecs, cands, tasks, k, bucket_size)
    kept = approx.join(short_vecs.select(F.col("vec_id").alias("test_id")), "test_id", "left_anti")
    return kept.unionByName(exact)


def vote(nbrs: DataFrame, tasks: list[Task]) -> DataFrame:
    """Most frequent neighbour target per (test vector, task); ties to the smallest target."""
    numeric = [t.name for t in tasks if t.numeric]
    counts = nbrs.groupBy("test_id", "task", "target", "target_num").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("test_id", "task").orderBy(
        F.col("n").desc(),
        F.when(F.col("task").isin(numeric), F.col("target_num")).asc_nulls_last(),
        F.col("target").asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "test_id", "task", F.col("target").alias("prediction"))


def mean_of(nbrs: DataFrame) -> DataFrame:
    """Mean neighbour target per (test vector, task)."""
    return nbrs.groupBy("test_id", "task").agg(F.avg("target_num").alias("prediction"))


def test_rows(rows: DataFrame, vec: str, tasks: list[Task], split: str = "split") -> DataFrame:
    """Test rows taking part in each task: ``(task, jid, test_id, target, target_num)``."""
    parts = F.array(*[
        F.struct(F.lit(t.name).alias("task"), F.col(t.target).cast("string").alias("target"),
                 (F.col(t.target).cast("double") if t.numeric else F.lit(None).cast("double")).alias("target_num"))
        for t in tasks
    ])
    test = rows.filter((F.col(split) == "test") & F.col(vec).isNotNull()).select(
        "jid", _vector_id(_vector(rows, vec)).alias("test_id"), F.explode(parts).alias("t"))
    return test.select("t.task", "jid", "test_id", "t.target", "t.target_num").filter(F.col("target").isNotNull())


def predict(rows: DataFrame, vec: str, tasks: list[Task], k: int = 5, how: str = "vote",
            split: str = "split", block_size: int = 4096, approximate: bool = False) -> DataFrame:
    """``(task, jid, target, target_num, prediction)`` for every test row taking part in a task.

    ``approximate`` searches only the hash buckets near each test vector
    (:func:`approx_neighbours`), falling back to the exact search for test
    vectors whose buckets hold too few candidates.
    """
    nbrs = (approx_neighbours(rows, vec, tasks, k, split) if approximate
            else neighbours(rows, vec, tasks, k, split, block_size))
    preds = vote(nbrs, tasks) if how == "vote" else mean_of(nbrs)
    return test_rows(rows, vec, tasks, split).join(preds, on=["test_id", "task"], how="left").drop("test_id")
