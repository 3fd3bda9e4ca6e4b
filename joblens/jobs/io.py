"""Ingestion and output jobs: header checks, monthly partitions, sorted release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.session import work_path
from joblens.sources import headers, monthly
from joblens.sources.tables import load_table


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every dump file with prefixed names resolved, by position."""
    return headers.resolve_header_aliases(load_table(spark, tables_dir, "dump_csv_lines"))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file, the required columns its header lacks."""
    return headers.check_required_columns(load_table(spark, tables_dir, "dump_csv_lines"))


def monthly_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table written one folder per month, read back with ``ym``."""
    path = work_path(spark, "monthly_release")
    monthly.write_monthly(load_table(spark, tables_dir, "job_release"), path)
    return monthly.read_monthly(spark, path)


def sorted_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table written in arrival order as Zstd Parquet, read back."""
    path = work_path(spark, "sorted_release")
    monthly.write_sorted(load_table(spark, tables_dir, "job_release"), path)
    return spark.read.parquet(path)
