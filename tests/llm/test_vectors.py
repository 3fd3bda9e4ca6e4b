"""Linked vectors against the full matrix of cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblens.llm import vectors


def _plain(rows, cosine):
    good = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([rows[i][1] for i in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = np.zeros((len(rows), len(rows)), bool)
    link[np.ix_(good, good)] = unit @ unit.T >= cosine
    np.fill_diagonal(link, False)
    least = np.array([r[0] for r in rows])
    while True:
        now = np.array([min([least[i], *least[link[i]]]) for i in range(len(rows))])
        if (now == least).all():
            return sorted((r[0], int(link[i].sum()), int(least[i]), bool(r[0] == least[i])) for i, r in enumerate(rows))
        least = now


@pytest.mark.parametrize("block", [3000, 20])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    pick = np.random.default_rng(block)
    centres = pick.normal(size=(12, 8))
    found = [c + pick.normal(size=8) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.2, 0.3, 0.3, 0.5) for _ in range(3)]
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    rows += [(900, None), (901, [0.0] * 8), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] * 8), (904, [float("inf")] + [0.0] * 7),
             (905, [-0.0] * 7 + [1.0]), (906, [0.0] * 7 + [2.0]), (907, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, node int")
    assert sorted(map(tuple, vectors.vector_duplicates(table, 0.95).collect())) == _plain(rows, 0.95)


def test_tree_prunes_far_nodes():
    pick = np.random.default_rng(1)
    centres = np.eye(6)
    unit = vectors._unit((np.repeat(centres, 50, axis=0) + 0.01 * pick.normal(size=(300, 6))).tolist())
    tree = vectors.levels(unit, 6)
    radii = [np.full(len(c), 2.0) for c, _ in tree[:-1]] + [np.full(6, 0.1)]
    assert sorted(vectors.near_nodes(tree, radii, 0.3).tolist()) == [[i, i] for i in range(6)]


def test_every_two_blocks_meet_once(spark):
    placed = spark.range(400).selectExpr("cast(cast(id as string) as binary) as node", "1L as copies", "binary('') as unit", "id % 3 as leaf")
    met = vectors.meetings(placed, np.array([[0, 0], [0, 1], [2, 2]]), np.array([3, 2, 1])).groupBy("meeting").agg(
        F.collect_set("side").alias("sides")).collect()
    a, b = [0, 1, 2], [2**20, 2**20 + 1]
    wanted = [(x, y) for x in a for y in a if x <= y] + [(x, y) for x in a for y in b] + [(2**21, 2**21)]
    assert sorted((min(r.sides), max(r.sides)) for r in met) == sorted(wanted)


def test_no_rows(spark):
    assert vectors.vector_duplicates(spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0


def test_meeting_blocks_are_not_shuffled(spark):
    placed = spark.range(400).selectExpr("cast(cast(id as string) as binary) as node", "1L as copies", "binary('') as unit", "id % 3 as leaf")
    every = np.array([[a, b] for a in range(3) for b in range(a, 3)])
    plan = vectors.meetings(placed, every, np.array([3, 2, 1]))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "partitioning(" not in plan
