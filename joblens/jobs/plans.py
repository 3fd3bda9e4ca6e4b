"""Whole-command jobs over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.plans import workload
from joblens.session import work_path
from joblens.sources.tables import load_table


def workload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workload report from one aggregate of the jobs, written in one job and read back."""
    tables = workload.workload_reports(load_table(spark, tables_dir, "job_release"))
    path = work_path(spark, "workload_reports")
    workload.write_reports(tables, path)
    return workload.read_reports(spark, path)
