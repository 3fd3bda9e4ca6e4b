"""Plan shape and invariance: no row-at-a-time Python, narrow cleaning, pushed
filters, and results independent of row order and partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from joblens.jobs import cleaning, pseudonyms, reports
from joblens.operators import pseudonyms as ps
from joblens.operators import splits as split_ops
from joblens.session import small_methods
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cleaning.clean_job_log, cleaning.dump_pclass_by_month, cleaning.roofline_features,
    reports.duration_hist_monthly, reports.stacked_pclass_by_month, reports.dataset_counts,
    pseudonyms.apply_pseudonyms,
])
def test_no_python_udfs(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hmac_labels_run_in_the_jvm(spark):
    plan = plan_of(pseudonyms.hmac_pseudonyms(spark, data_dir("sf0.01"), salt="k"))
    assert "Python" not in plan and "Exchange" not in plan


def test_cleaning_is_one_narrow_stage(spark):
    plan = plan_of(cleaning.clean_job_log(spark, data_dir("sf0.01")))
    assert "Exchange" not in plan and "*(" in plan


def test_band_report_prunes_columns(spark):
    plan = plan_of(reports.pclass_by_month(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "embedding" not in scan and "minpcon" in scan


def test_map_join_pushes_feature_filter(spark):
    plan = plan_of(pseudonyms.apply_pseudonyms(spark, data_dir("sf0.01")))
    assert "EqualTo(feature,jid)" in plan and "EqualTo(feature,usr)" in plan


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_small_methods_are_asked_for_only_inside(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ZeroDivisionError), small_methods(spark):
        assert spark.conf.get(name) == "8000"
        raise ZeroDivisionError
    assert spark.conf.get(name) == before


def test_sequential_map_ignores_row_order_and_partitions(spark):
    dump = spark.read.parquet(f"{data_dir('odd')}/job_dump.parquet")
    base = _sorted_rows(ps.sequential_map(dump))
    shuffled = dump.repartition(5).orderBy(F.xxhash64("jid", "ec").desc())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _sorted_rows(ps.sequential_map(shuffled)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_threshold_and_positions_ignore_partitioning(spark):
    release = spark.read.parquet(f"{data_dir('sf0.01')}/job_release.parquet").select("jid", "adt")
    want = split_ops.split_threshold(release, 0.8).collect()
    got = split_ops.split_threshold(release.repartition(7), 0.8).collect()
    assert want == got
    pos = split_ops.arrival_positions(release.repartition(5))
    rows = sorted(pos.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
