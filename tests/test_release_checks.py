"""Drift, disclosure, combined tables and model choice, against reference SQL and exact solutions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from joblens.operators import disclosure, drift
from joblens.plans import combination, selection
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_drift_of_many_values_and_special_numbers(spark, monkeypatch):
    monkeypatch.setattr(drift, "TEXTS", ("usr",))
    pick = np.random.default_rng(3)
    train = [*pick.normal(0, 1, 3000).tolist(), math.nan, math.nan, math.inf, None]
    test = [*pick.normal(0.5, 2, 1000).tolist(), math.nan, -math.inf, None]
    rows = [("2021-05-01", "train", x, "a") for x in train] + [("2023-07-01", "test", x, "b") for x in test]
    got = {r.column_name: r for r in drift.feature_drift(spark.createDataFrame(rows, "adt string, split string, x double, usr string")).collect()}

    def below(values, x):
        known = np.nan_to_num([v for v in values if v is not None], nan=1e300, posinf=1e299)
        return (known <= x).mean()

    points = [*[x for x in train + test if x is not None and math.isfinite(x)], -math.inf, 1e299, 1e300]
    assert got["x"].drift == pytest.approx(max(abs(below(train, x) - below(test, x)) for x in points))
    assert got["x"].n_values == 1002 and (got["usr"].drift, got["x"].ym) == (1.0, "23_07")


def test_disclosure_ignores_repeated_rows(spark):
    rows = disclosure.known_facts(spark.read.parquet(f"{data_dir('odd')}/job_release.parquet"))
    once, twice = (disclosure.disclosure_risk(r).orderBy("facts").collect() for r in (rows, rows.union(rows)))
    assert once == twice and len(once) == 31
    assert disclosure.disclosure_risk(rows.limit(0)).agg(F.sum("n_singled")).first()[0] == 0


def test_combining_again_changes_nothing(spark, tmp_path):
    release = spark.read.parquet(f"{data_dir('odd')}/job_release.parquet")
    new = release.filter("adt >= '2023-01-01'")
    first = spark.read.parquet(combination.combine_releases(release.filter("adt < '2023-03-01'"), new, f"{tmp_path}/first"))
    again = spark.read.parquet(combination.combine_releases(first, new, f"{tmp_path}/again"))
    assert_same_rows(spark_rows(first.drop("embedding")), spark_rows(again.drop("embedding")))


def test_model_errors_are_exact(spark):
    release = spark.read.parquet(f"{data_dir('sf0.01')}/job_release.parquet")
    got = {(r.task, r.model): r for r in selection.choose_model(release).collect()}
    assert len(got) == 12
    rows = pq.read_table(f"{data_dir('sf0.01')}/job_release.parquet").to_pylist()
    part = np.array(["test" if "2023-06" <= r["adt"][:7] <= "2024-04" else "check" if "2023-01" <= r["adt"][:7] < "2023-06" else "train" for r in rows])
    x = np.array([r["embedding"] for r in rows], float)
    tasks = {"ec": [float(r["exit_state"] == "failed") for r in rows], "duration": [float(int(r["duration"] / 60)) for r in rows]}
    train = part == "train"
    names = np.array([r["jid"] for r in rows])[train]
    for task, y in tasks.items():
        y = np.array(y)
        centred = x[train] - x[train].mean(axis=0)
        w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y[train] - y[train].mean()))
        near = np.array([y[train][np.lexsort((names, ((x[train] - v) ** 2).sum(axis=1)))[:5]].mean() for v in x])
        for model, p in {"mean": np.full(len(y), y[train].mean()), "linear": y[train].mean() + (x - x[train].mean(axis=0)) @ w, "knn": near}.items():
            p = (p > 0.5).astype(float) if task == "ec" else p
            assert got[task, model].check_error == pytest.approx(np.abs(y - p)[part == "check"].mean(), rel=1e-6), (task, model)
            assert got[task, model].test_error == pytest.approx(np.abs(y - p)[part == "test"].mean(), rel=1e-6), (task, model)
        best = min(("knn", "linear", "mean"), key=lambda m: got[task, m].check_error)
        assert [m for m in selection.MODELS if got[task, m].chosen] == [best]
    few = selection.choose_model(release.filter("adt >= '2023-06-01'"), models=("mean", "linear")).collect()
    assert len(few) == 8 and not any(r.chosen for r in few) and {r.test_error for r in few} == {None}
