"""Exact kNN predictions and scores against a brute-force NumPy search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from joblens.jobs import baselines as jobs
from joblens.operators import knn, metrics
from tests.conftest import data_dir

HOLDOUT = {"23_06", "23_07", "23_08", "23_09", "23_10", "23_11", "23_12", "24_01", "24_02", "24_03", "24_04"}


def ym(adt):
    part = adt[2:7]
    i = part.find("-")
    return part if i < 0 else part[:i] + "_" + part[i + 1:]


def targets(r):
    p = None
    if r["nnuma"] != 0:
        q = r["avgpcon"] / r["nnuma"]
        if math.isfinite(q):
            p = int(q)
    d = int(r["duration"] / 60) if math.isfinite(r["duration"]) else None
    return {"ec": r["exit_state"], "pclass": r["pclass"], "avgpcon": p, "duration": d}


def brute(rows, k=5, how="vote"):
    """Returns {(task, jid, target): set of acceptable predictions} and the ambiguous count."""
    train = [r for r in rows if ym(r["adt"]) not in HOLDOUT]
    test = [r for r in rows if ym(r["adt"]) in HOLDOUT]
    tv = np.array([r["embedding"] for r in train], dtype=np.float64)
    out, ambiguous = [], 0
    for r in test:
        d = np.sqrt(((tv - np.array(r["embedding"], dtype=np.float64)) ** 2).sum(axis=1))
        tt = targets(r)
        for task in ["ec", "pclass", "avgpcon", "duration"]:
            if tt[task] is None or (how == "mean" and task in ("ec", "pclass")):
                continue
            elig = [(d[i], train[i]["jid"], targets(train[i])[task]) for i in range(len(train))
                    if targets(train[i])[task] is not None]
            elig.sort(key=lambda x: (x[0], x[1]))
            nb = elig[:k]
            if len(elig) > k and (elig[k - 1][0], elig[k - 1][1]) == (elig[k][0], elig[k][1]) \
                    and elig[k - 1][2] != elig[k][2]:
                ambiguous += 1
                continue
            if how == "vote":
                c = Counter(x[2] for x in nb)
                best = max(c.values())
                pred = min(v for v, n in c.items() if n == best)
                out.append((task, r["jid"], str(tt[task]), str(pred)))
            else:
                out.append((task, r["jid"], tt[task], sum(x[2] for x in nb) / len(nb)))
    return out, ambiguous


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_knn_vote_matches_brute_force(spark, tables):
    folder = data_dir(tables)
    rows = pq.read_table(f"{folder}/job_release.parquet").to_pylist()
    expect, ambiguous = brute(rows)
    got = [tuple(r) for r in jobs.knn_predict(spark, folder).collect()]
    assert ambiguous <= 0.02 * len(got)
    got_set = Counter(got)
    missing = Counter(expect) - got_set
    assert not missing, list(missing.items())[:5]
    assert len(got) == len(expect) + ambiguous


@pytest.mark.parametrize("tables", ["odd"])
def test_knn_mean_matches_brute_force(spark, tables):
    folder = data_dir(tables)
    rows = pq.read_table(f"{folder}/job_release.parquet").to_pylist()
    expect, ambiguous = brute(rows, how="mean")
    expect = [e for e in expect if e[0] in ("avgpcon", "duration")]
    got = {(r.task, r.jid, r.target): r.prediction for r in jobs.knn_mean_regression(spark, folder).collect()}
    hits = 0
    for task, jid, target, pred in expect:
        if (task, jid, target) in got and abs(got[(task, jid, target)] - pred) <= 1e-9 * max(1, abs(pred)):
            hits += 1
    assert hits >= len(expect) - 0.02 * len(expect) - ambiguous


def test_fewer_training_rows_than_k_and_ties(spark):
    rows = [
        ("a", "train", [0.0, 0.0], "x", 1), ("b", "train", [0.0, 2.0], "y", 2),
        ("c", "train", [0.0, -2.0], "x", 3), ("t1", "test", [0.0, 0.0], "x", 9),
        ("t2", "test", [0.0, 1.0], "y", 9),
    ]
    df = spark.createDataFrame(rows, "jid string, split string, v array<double>, lab string, num bigint")
    tasks = [knn.Task("lab", "lab", False), knn.Task("num", "num", True)]
    got = {(r.task, r.jid): r.prediction for r in knn.predict(df, "v", tasks, k=5).collect()}
    assert got[("lab", "t1")] == "x" and got[("num", "t1")] == "1"
    two = {(r.task, r.jid): r.prediction for r in knn.predict(df, "v", tasks, k=2).collect()}
    assert two[("lab", "t2")] == "x"
    assert two[("num", "t2")] == "1"
    mean = {(r.task, r.jid): r.prediction for r in knn.predict(df, "v", tasks[1:], k=3, how="mean").collect()}
    assert mean[("num", "t1")] == 2.0


def test_classification_report_by_hand(spark):
    pairs = spark.createDataFrame(
        [("t", "a", "a"), ("t", "a", "b"), ("t", "b", "b"), ("t", "c", "b")],
        "task string, target string, prediction string")
    got = {(r["class"], r.metric): r.value for r in metrics.classification_report(pairs).collect()}
    assert got[("a", "precision")] == 1.0 and got[("a", "recall")] == 0.5
    assert got[("b", "precision")] == pytest.approx(1 / 3) and got[("b", "recall")] == 1.0
    assert got[("c", "precision")] == 0.0 and got[("c", "f1")] == 0.0 and got[("c", "support")] == 1.0
    assert got[(None, "accuracy")] == 0.5
    f1a, f1b = 2 * 0.5 / 1.5, 2 * (1 / 3) / (4 / 3)
    assert got[(None, "macro_f1")] == pytest.approx((f1a + f1b) / 3)
    assert got[(None, "weighted_f1")] == pytest.approx((2 * f1a + f1b) / 4)


def test_approx_knn_agrees_mostly_with_exact(spark):
    folder = data_dir("sf0.01")
    exact = {(r.task, r.jid): r.prediction for r in jobs.knn_predict(spark, folder).collect()}
    approx = [tuple(r) for r in jobs.approx_knn_predict(spark, folder).collect()]
    assert len(approx) == len(exact)
    agree = sum(1 for t, j, _, p in approx if exact.get((t, j)) == p)
    assert agree >= 0.8 * len(approx), agree


class DigestEncoder:
    """Vectors from a digest of the text, so that different texts never share one."""

    def encode(self, texts):
        seeds = [int.from_bytes(hashlib.sha256(t.encode()).digest()[:8], "big") for t in texts]
        return np.stack([np.random.default_rng(s).random(384, dtype=np.float32) for s in seeds])


def test_baselines_with_anonymous_embeddings(spark):
    from joblens.plans import baselines

    release = spark.read.parquet(f"{data_dir('odd')}/job_release.parquet")
    scores = baselines.baseline_experiments(release, anon_encoder=DigestEncoder)
    got = {r.encoding for r in scores.select("encoding").distinct().collect()}
    assert got == {"sb", "int_anon", "sb_anon"}
    assert scores.filter("encoding = 'sb_anon' AND metric = 'accuracy'").count() == 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mae_recomputed_from_vote_pairs(spark, tables):
    folder = data_dir(tables)
    pairs = [r for r in jobs.knn_predict(spark, folder).collect() if r.task in ("avgpcon", "duration")]
    got = {r.task: (r.mae, r.n) for r in jobs.mean_absolute_error(spark, folder).collect()}
    for task in ("avgpcon", "duration"):
        diffs = [abs(float(r.target) - float(r.prediction)) for r in pairs if r.task == task]
        assert got[task][1] == len(diffs)
        assert got[task][0] == pytest.approx(sum(diffs) / len(diffs))


def test_approx_lists_are_complete(spark):
    folder = data_dir("odd")
    from joblens.plans import baselines

    rows = baselines.baseline_rows(spark.read.parquet(f"{folder}/job_release.parquet"))
    nbrs = knn.approx_neighbours(rows, "sb", baselines.TASKS, k=5, bits=12)
    sizes = {(r.test_id, r.task): r["count"] for r in nbrs.groupBy("test_id", "task").count().collect()}
    assert sizes and all(v == 5 for v in sizes.values())
    preds = jobs.approx_knn_predict(spark, folder).collect()
    assert all(r.prediction is not None for r in preds)


@pytest.mark.parametrize(("tables", "bits"), [("sf0.01", 3), ("sf0.1", 5)])
def test_approx_lists_hold_the_true_neighbours(spark, tables, bits):
    from joblens.plans import baselines

    rows = baselines.baseline_rows(spark.read.parquet(f"{data_dir(tables)}/job_release.parquet")).select("jid", "split", "sb", "pclass")
    tasks = [knn.Task("pclass", "pclass", numeric=False)]
    exact = {(r.test_id, r.jid) for r in knn.neighbours(rows, "sb", tasks).collect()}
    found = {(r.test_id, r.jid) for r in knn.approx_neighbours(rows, "sb", tasks, bits=bits).collect()}
    assert len(exact & found) >= 0.9 * len(exact), len(exact & found) / len(exact)


def test_vector_id_collisions_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [5.0, 5.0])], "vec_id bigint, vec array<double>")
    with pytest.raises(ValueError, match="collision"):
        knn._check_ids(df)
    knn._check_ids(df.filter("vec_id = 2"))


@pytest.fixture(scope="module")
def clustered(spark):
    """Twelve groups of vectors far from each other, one of them large, with repeated vectors and equal distances."""
    pick = np.random.default_rng(7)
    centres = pick.normal(0, 50, (12, 6))
    rows = []
    for i in range(1500):
        group = 0 if i % 3 == 0 else int(pick.integers(12))
        vec = (centres[group] + pick.integers(-2, 3, 6)).tolist()
        rows.append((f"j{i % 1400:04d}", "test" if i % 5 == 0 else "train", vec, "ab"[i % 2] if i % 7 else None, i))
    rows.append(("far", "test", [1e4] * 6, "a", 0))
    return spark.createDataFrame(rows, "jid string, split string, v array<double>, lab string, num bigint"), rows


def test_search_by_cells_equals_brute_force(clustered):
    df, rows = clustered
    tasks = [knn.Task("lab", "lab", False), knn.Task("num", "num", True)]
    got = {}
    for r in knn.neighbours(df, "v", tasks, k=4, block_size=40).collect():
        got.setdefault((r.test_id, r.task), []).append((r.dist, r.jid))
    ids = {tuple(r.v): r.id for r in df.select("v", knn._vector_id(knn.F.col("v")).alias("id")).collect()}
    train = [r for r in rows if r[1] == "train"]
    vectors = np.array([r[2] for r in train])
    tests = {tuple(r[2]) for r in rows if r[1] == "test"}
    assert len(got) == 2 * len(tests)
    for vec in tests:
        dist = np.sqrt(((vectors - np.array(vec)) ** 2).sum(axis=1))
        for task, column in (("lab", 3), ("num", 4)):
            best = sorted((d, r[0]) for d, r in zip(dist, train, strict=True) if r[column] is not None)[:4]
            found = sorted(got[ids[vec], task])
            assert [j for _, j in found] == [j for _, j in best]
            assert [d for d, _ in found] == pytest.approx([d for d, _ in best])


def test_far_cells_are_skipped(clustered):
    df, _ = clustered
    tasks = [knn.Task("num", "num", True)]
    test_vecs, train_vecs, cands = knn._prepare(df, "v", tasks, 4, "split")
    pivots, train_at = knn._cells(train_vecs, 24)
    test_at = test_vecs.select("vec_id", knn._cell_udf(pivots)("vec")["code"].alias("code"))
    first = knn._best(knn._in_groups(test_at, train_at.drop("away"), test_vecs, train_vecs, cands, tasks, 4, 100), 4)
    visits = knn._further_visits(first, test_vecs, test_at, train_at, cands, pivots, 4).count()
    assert visits < 0.3 * 23 * test_vecs.count()


def test_search_holds_few_distances_at_once():
    import tracemalloc

    from joblens.operators.knn import _block_kernel

    pick, n = np.random.default_rng(0), 3000
    columns = ["kind", "vec_id", "vec", "task", "jid", "tie", "target", "target_num"]
    vectors = pick.normal(size=(2 * n, 4))
    group = pd.DataFrame([(2 * (i >= n), i, v, None, None, 0, None, None) for i, v in enumerate(vectors)]
                         + [(1, i, None, "t", f"{i:05}", 0, "1", 1.0) for i in range(n)], columns=columns)
    tracemalloc.start()
    found = _block_kernel(5, ["t"])(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * n and peak < 80e6
    for i in (n, 2 * n - 1):
        away = np.linalg.norm(vectors[:n] - vectors[i], axis=1)
        assert found[found["test_id"] == i]["jid"].tolist() == [f"{j:05}" for j in np.argsort(away)[:5]]


def test_cells_are_found_for_a_bounded_part_of_the_vectors_at_a_time(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pivots, vectors = rng.normal(size=(20, 8)), rng.normal(size=(300, 8))
    away = np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2))
    held, measure = [], knn._distances
    monkeypatch.setattr(knn, "_distances", lambda v, p: held.append(len(v) * len(p)) or measure(v, p))
    monkeypatch.setattr(knn, "CELLS", 1_000)
    cells = knn._cell_udf(pivots).func(pd.Series(list(vectors)))
    assert cells["code"].tolist() == away.argmin(axis=1).tolist()
    assert np.allclose(cells["away"], away.min(axis=1))
    everywhere = knn._visits_udf(pivots, np.zeros(20), np.full(20, np.inf)).func(
        pd.Series(list(vectors)), cells["code"], pd.Series(np.full(300, np.inf)))
    assert [v.tolist() for v in everywhere] == [[c for c in range(20) if c != own] for own in cells["code"]]
    assert max(held) <= 1_000


@pytest.mark.parametrize(("length", "kind"), [(1.0, np.float32), (1e-15, np.float32), (1e15, np.float32), (1e3, np.float64)])
def test_screened_distances_are_within_their_margin(length, kind):
    from joblens.operators.knn import _squares

    r = np.random.default_rng(7)
    far, near = ((r.normal(size=(n, 384)) * length / 384 ** 0.5).astype(np.float32).astype(np.float64) for n in (60, 80))
    near[:20] = far[:20] * (1 + 1e-6)
    approx, margin = _squares(far, near, kind is np.float32)(slice(10, 60))
    exact = ((far[10:, None] - near) ** 2).sum(axis=2)
    assert approx.dtype == (np.float64 if length == 1e15 else kind)
    assert (np.abs(approx - exact) <= margin).all()
