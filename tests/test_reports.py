"""Workload reports against their reference SQL, on the regular and odd tables."""

from __future__ import annotations

import pytest
from joblens.jobs import reports as jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

REPORTS = [
    "exit_code_counts", "top_exit_codes", "duration_counts_monthly", "duration_counts_band",
    "duration_hist_monthly", "duration_hist_total", "jobs_per_month", "node_bucket_counts",
    "exit_state_by_month", "pclass_by_month", "stacked_pclass_by_month",
    "stacked_exit_state_by_month", "power_hist_monthly", "power_hist_total",
    "short_job_count", "dataset_counts", "filter_power_band", "power_per_node",
    "duration_minutes", "node_bucket", "anon_embed_text",
]


def test_workload_reports_equal_single_reports(spark):
    from joblens.jobs import plans

    folder = data_dir("odd")
    tidy = plans.workload_reports(spark, folder)
    got = {(r.report, r.ym, r.key, r.metric): r.value for r in tidy.collect()}
    for name in ["pclass_by_month", "node_bucket_counts", "short_job_count", "duration_hist_total"]:
        single = getattr(jobs, name)(spark, folder).collect()
        for row in single:
            d = row.asDict()
            for metric in ("n_jobs", "short_jobs", "band_jobs"):
                if metric in d:
                    keys = [k for k in d if k not in {"ym", "n_jobs", "short_jobs", "band_jobs", "bin_lo", "bin_hi", "total", "offset"}]
                    key = "|".join(str(d[k]) for k in keys)
                    assert got[(name, d.get("ym"), key, metric)] == d[metric]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_from_base_equal_single_reports(spark, tables):
    from joblens.plans import workload

    folder = data_dir(tables)
    made = workload.workload_reports(spark.read.parquet(f"{folder}/job_release.parquet"))
    assert len(made) == 15
    for name, table in made.items():
        assert "FileScan" not in table._jdf.queryExecution().executedPlan().toString(), name
        assert_same_rows(spark_rows(table), spark_rows(getattr(jobs, name)(spark, folder)))


def test_bases_of_parts_add_up(spark):
    from joblens.plans import workload

    release = spark.read.parquet(f"{data_dir('sf0.01')}/job_release.parquet")
    parts = [workload.workload_base(release.filter(f"abs(hash(jid)) % 3 = {i}")) for i in range(3)]
    assert_same_rows(spark_rows(workload.merge_bases(*parts)), spark_rows(workload.workload_base(release)))
    empty = workload.reports_from(workload.workload_base(release.limit(0)))
    assert empty["short_job_count"].first() == (0, 0)
    assert {r.n_jobs for r in empty["node_bucket_counts"].collect()} == {0}
