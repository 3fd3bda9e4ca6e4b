"""Hand-written edge cases on small rows built here."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.functions.numbers import parse_double, parse_long
from joblens.operators import cleaning, reports, splits, validation
from tests.conftest import data_dir


def test_pclass_at_the_ridge_and_nan(spark):
    ridge = config.RIDGE_POINT
    df = spark.createDataFrame([(ridge,), (float(np.nextafter(ridge, 0)),), (float("nan"),), (float("-inf"),)], "opint double")
    got = [r.p for r in df.select(fx.pclass().alias("p")).collect()]
    assert got == ["compute-bound", "memory-bound", "compute-bound", "memory-bound"]


def test_zero_memory_traffic_and_busy_time(spark):
    df = spark.createDataFrame([(5.0, 1.0, 0.0, 0.0, 10.0, 10.0), (0.0, 0.0, 1.0, 1.0, 10.0, 4.0)],
                               "perf2 double, perf3 double, perf4 double, perf5 double, elp double, idle_time_ave double")
    rows = df.select(fx.flops().alias("f"), fx.mbwidth().alias("m")).withColumn("o", fx.opint("f", "m")).collect()
    assert rows[0].f == float("inf") and np.isnan(rows[0].m) and np.isnan(rows[0].o)
    assert rows[1].f == 0.0 and rows[1].o == 0.0


def test_embed_text_parts(spark):
    df = spark.createDataFrame([(None, "", None), (" a", "b,c", ""), ("", "", " ")], "usr string, jnam string, jobenv_req string")
    assert [r.t for r in df.select(fx.embed_text().alias("t")).collect()] == ["", " a,b,c", " "]


def test_power_band_edges(spark):
    rows = [(1, 10.0, 20.0, 30.0), (1, 11.0, 20.0, 300.0), (1, 11.0, 20.0, 299.9), (0, 0.0, 0.0, 0.0),
            (2, 22.0, 40.0, 60.0), (None, 50.0, 50.0, 50.0)]
    df = spark.createDataFrame(rows, "nnuma bigint, minpcon double, avgpcon double, maxpcon double")
    got = [r.b for r in df.select(fx.in_power_band().alias("b")).collect()]
    assert got == [False, False, True, False, True, False]


def test_node_buckets_at_the_edges(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (99_999,), (100_000,), (199_999,), (200_000,), (-1,)], "nnuma bigint")
    got = [r.b for r in df.select(fx.node_bucket().alias("b")).collect()]
    assert got == ["[1, 10)", "[1, 10)", "[10, 100)", "[10K, 100K)", "[100K, 1M)", "[100K, 1M)", None, None]


def test_top_exit_codes_tie_at_rank_nine(spark):
    codes = [(c, 5) for c in range(1, 9)] + [(9, 2), (10, 2), (11, 1)]
    rows = [("2022-01-01 00:00:00", c) for c, n in codes for _ in range(n)]
    df = spark.createDataFrame(rows, "adt string, ec bigint")
    got = {r.exit_code: r.n_jobs for r in reports.top_exit_codes(reports.exit_code_counts(df)).collect()}
    assert got["9"] == 2 and "10" not in got and got["Others"] == 3
    one = spark.createDataFrame([("2022-02-01 00:00:00", 0)], "adt string, ec bigint")
    assert {r.exit_code: r.n_jobs for r in reports.top_exit_codes(reports.exit_code_counts(one)).collect()} == \
        {"0": 1, "Others": 0}


def test_histogram_of_a_month_with_one_duration(spark):
    df = spark.createDataFrame([("2022-03-01 00:00:00", 600.0)] * 3 + [("2022-04-01 00:00:00", 0.0),
                               ("2022-04-01 00:00:00", 6000.0)], "adt string, duration double")
    hist = {(r.ym, r.bin): r for r in reports.duration_hist_monthly(df).collect()}
    assert len(hist) == 100
    march = [hist[("22_03", b)] for b in range(50)]
    assert march[0].bin_lo == 9.5 and march[49].bin_hi == 10.5 and march[25].n_jobs == 3
    assert sum(r.n_jobs for r in march) == 3
    counts, edges = np.histogram([0, 100], bins=50)
    april = [hist[("22_04", b)] for b in range(50)]
    assert [r.n_jobs for r in april] == counts.tolist()
    assert [r.bin_lo for r in april] == edges[:-1].tolist() and april[-1].bin_hi == edges[-1]


def test_histogram_is_exact_on_every_edge(spark):
    rng = np.random.default_rng(3)
    rows, expect = [], {}
    for m in range(1, 13):
        values = rng.integers(rng.integers(0, 50), rng.integers(60, 5000), size=40)
        ym = f"2{m % 10}-{m:02d}"
        values = [*values.tolist(), 7, 14] if m > 1 else [0, 7, 14]
        rows += [(f"20{ym} 00:00:00", float(v) * 60) for v in values]
        lo, width = min(values), max(values) - min(values)
        counts = [0] * 50
        for v in values:
            counts[min(math.floor(Fraction((v - lo) * 50, width)), 49)] += 1
        expect[f"{ym[:2]}_{ym[3:]}"] = counts
    df = spark.createDataFrame(rows, "adt string, duration double")
    got = {}
    for r in reports.duration_hist_monthly(df).collect():
        got.setdefault(r.ym, [0] * 50)[r.bin] = r.n_jobs
    assert got == expect


def test_split_k_uses_binary_doubles(spark):
    df = spark.createDataFrame([(f"2021-01-01 00:00:{i:02d}" if i < 60 else f"2021-01-01 00:01:{i - 60:02d}",)
                                for i in range(100)], "adt string")
    row = splits.split_threshold(df, 0.07).collect()[0]
    assert (row.n, row.k, row.threshold) == (100, 8, "2021-01-01 00:00:07")


def test_all_null_column_is_dropped(spark):
    df = spark.createDataFrame([("1", None, "", None), ("2", None, None, None)],
                               "jid string, empty string, blank string, ermsg string")
    got = {r.column_name: r.position for r in cleaning.drop_empty_columns(df).collect()}
    assert got == {"jid": 1, "blank": 3}


@pytest.mark.parametrize("text,expected", [("0000-00-00 00:00:00", True), ("2021-03-01T10:00:00", True),
                                           ("1970-01-01 00:00:00", False), ("", False), (None, False)])
def test_date_rule_does_not_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "adt string")
    assert df.select(cleaning.valid_date(F.col("adt")).alias("v")).collect()[0].v is expected


@pytest.mark.parametrize("text,whole,real", [
    ("3\n", None, None), ("3\u2028", None, None), ("0e50", 0, 0.0), ("9.9999999999999999999e0", 9, 10.0), ("1e-400", 0, 0.0),
    ("9223372036854775807", 2**63 - 1, 2.0**63), ("-9223372036854775808", -(2**63), -(2.0**63)), ("9223372036854775808", None, 2.0**63),
    ("9.223372036854775807e18", 2**63 - 1, 2.0**63), ("-9.223372036854775808E+18", -(2**63), -(2.0**63)),
    ("922337203685477580.8e1", None, 2.0**63), ("00012.5e1", 125, 125.0), ("-.5e1", -5, -5.0), ("1e99999999999", None, float("inf")),
])
def test_numbers_parse_exactly(spark, text, whole, real):
    row = spark.createDataFrame([(text,)], "x string").select(parse_long("x").alias("i"), parse_double("x").alias("d")).first()
    assert (row.i, row.d) == (whole, real)


def test_release_with_a_missing_column_is_reported(spark):
    release = spark.read.parquet(f"{data_dir('odd')}/job_release.parquet")
    got = {r.check: r.violations for r in validation.validate_release(release.drop("opint").withColumn("ec", F.lit("x"))).collect()}
    assert got["schema"] == 1 and "pclass" not in got and "exit_state" not in got and "nulls" in got
