"""Dump parsing and cleaning against reference SQL, plus hand-written edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from joblens.functions.numbers import ieee_divide, parse_double, parse_long
from joblens.jobs import reference_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir

QUERIES = [
    "filter_valid_dates", "cast_strict_float", "cast_strict_int", "cast_soft_float",
    "clean_job_log", "cleaning_rejects", "rows_per_dump_file", "exit_state",
    "roofline_features", "embed_text", "month_key", "dump_pclass_by_month",
    "drop_empty_columns",
]


def test_number_spellings(spark):
    texts = ["3", "3.0", "-3.9", "1e3", "1.05e+14", "nan", "-NaN", "inf", "-Infinity", "+inf",
             " 96", "96 ", "1d", "0x1p3", "1_000", "", None, "-", "n/a", "2.2GHz", "1e19",
             ".5", "5.", "-0.5", "9223372036854775807", "9223372036854775808", "-9.3e18"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: (r.d, r.n) for r in df.select("s", parse_double("s").alias("d"),
                                               parse_long("s").alias("n")).collect()}
    assert got["3"] == (3.0, 3) and got["3.0"] == (3.0, 3)
    assert got["-3.9"] == (-3.9, -3) and got["1e3"] == (1000.0, 1000)
    assert got["1.05e+14"][1] == 105000000000000
    assert math.isnan(got["nan"][0]) and math.isnan(got["-NaN"][0]) and got["nan"][1] is None
    assert got["inf"][0] == math.inf and got["-Infinity"][0] == -math.inf and got["+inf"][0] == math.inf
    for bad in [" 96", "96 ", "1d", "0x1p3", "1_000", "", None, "-", "n/a", "2.2GHz"]:
        assert got[bad] == (None, None), bad
    assert got["1e19"] == (1e19, None)
    assert got[".5"] == (0.5, 0) and got["5."] == (5.0, 5) and got["-0.5"] == (-0.5, 0)
    assert got["9223372036854775807"][1] == 9223372036854775807
    assert got["9223372036854775808"][1] is None
    assert got["-9.3e18"][1] is None


def test_ieee_division(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, -0.0), (math.inf, math.inf), (6.0, 3.0)],
        "a double, b double")
    got = [r.q for r in df.select(ieee_divide("a", "b").alias("q")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] == -math.inf and math.isnan(got[4]) and got[5] == 2.0


def test_rejects_reasons_in_rule_order(spark):
    cols = ["source_file", "jid", "adt", "sdt", "edt", "perf1", "ec"]
    rows = [("f", "1", "", "x", "x", "abc", "n/a"), ("f", "2", "a", "b", "c", "abc", "n/a"),
            ("f", "3", "a", "b", "1970-01-01 00:00:00", "1", "0")]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))
    from joblens.operators.cleaning import dates_ok, valid_date
    got = df.select("jid", dates_ok().alias("ok"), valid_date(F.col("edt")).alias("e")).collect()
    assert [r.ok for r in got] == [False, True, False]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_texts_match_sql(spark, tables):
    from joblens.jobs import embedding

    folder = data_dir(tables)
    assert_same_rows(spark_rows(embedding.distinct_texts(spark, folder)),
                     duck_rows(duck(folder), reference_sql("distinct_texts")))
