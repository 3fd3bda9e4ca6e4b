"""Exact and approximate thresholds, split labels and arrival positions."""

from __future__ import annotations

import pytest

from joblens.jobs import reference_sql
from joblens.jobs import splits as jobs
from joblens.operators import splits
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["split_threshold", "temporal_split", "month_holdout"])
def test_split_jobs_match_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)),
                     duck_rows(duck(folder), reference_sql(name)))


def test_k_uses_double_arithmetic():
    assert splits.rank_k(100, 0.07) == 8
    assert splits.rank_k(1, 0.8) == 1


def test_kth_smallest_brute_force(spark):
    values = ["2021-03-01 00:00:00"] * 5 + ["2021-03-01 00:00:01", "2021-03-01 00:01:00",
              "2021-03-02 10:00:00", "2021-03-02T09:00:00", "2022", "2022-01-01 00:00:00"] * 3
    df = spark.createDataFrame([(v,) for v in values], "adt string")
    ordered = sorted(values)
    for k in range(1, len(values) + 1):
        assert splits.kth_smallest(df, "adt", k) == ordered[k - 1], k
        assert splits.kth_smallest(df, "adt", k, direct_limit=0) == ordered[k - 1], k


def test_all_equal_and_empty(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00",)] * 7, "adt string")
    row = splits.split_threshold(df, 0.5).collect()[0]
    assert (row.n, row.k, row.threshold) == (7, 4, "2021-01-01 00:00:00")
    assert {r.split for r in splits.temporal_split(df, 0.5).collect()} == {"train"}
    with pytest.raises(ValueError):
        splits.split_threshold(df.limit(0), 0.8)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sort_by_arrival_is_a_total_order(spark, tables):
    rows = jobs.sort_by_arrival(spark, data_dir(tables)).collect()
    pos = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in pos] == list(range(1, len(rows) + 1))
    assert all(a.adt <= b.adt for a, b in zip(pos, pos[1:]))


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_approx_threshold_within_bound(spark, tables):
    folder = data_dir(tables)
    row = jobs.approx_split_threshold(spark, folder, eps=0.001).collect()[0]
    adts = sorted(r.adt for r in spark.read.parquet(f"{folder}/job_release.parquet").select("adt").collect())
    first = adts.index(row.threshold) + 1
    last = len(adts) - adts[::-1].index(row.threshold)
    assert row.k == splits.rank_k(len(adts), 0.8)
    assert first - 0.001 * len(adts) <= row.k <= last + 0.001 * len(adts)


def test_approx_threshold_resolves_a_hot_minute(spark):
    hot = [f"2021-05-05 10:30:{s % 60:02d}" for s in range(900)]
    rest = [f"2021-05-0{d} 08:00:00" for d in range(1, 5)] + [f"2021-06-01 0{h}:00:00" for h in range(10)]
    df = spark.createDataFrame([(v,) for v in hot + rest], "adt string")
    ordered = sorted(hot + rest)
    row = splits.approx_split_threshold(df, 0.8, eps=0.001).collect()[0]
    first = ordered.index(row.threshold) + 1
    last = len(ordered) - ordered[::-1].index(row.threshold)
    assert first - 0.001 * len(ordered) <= row.k <= last + 0.001 * len(ordered)
    assert row.threshold.startswith("2021-05-05 10:30")
