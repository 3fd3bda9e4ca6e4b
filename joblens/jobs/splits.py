"""Split and ordering jobs over the published job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.operators import splits
from joblens.sources.tables import load_table


def _release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "job_release")


def split_threshold(spark: SparkSession, tables_dir: str, ratio: float = 0.8) -> DataFrame:
    """The arrival time cutting the table into the earliest ``ratio`` share."""
    return splits.split_threshold(_release(spark, tables_dir).select("adt"), ratio)


def temporal_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8) -> DataFrame:
    """Each job labelled train or test at the ratio-quantile arrival time."""
    return splits.temporal_split(_release(spark, tables_dir).select("jid", "adt"), ratio)


def month_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job labelled test in the holdout months, else train."""
    return splits.month_holdout(_release(spark, tables_dir).select("jid", "adt")).select("jid", "ym", "split")


def sort_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 1..n of all jobs in arrival order."""
    return splits.arrival_positions(_release(spark, tables_dir).select("jid", "adt"))


def approx_split_threshold(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                           eps: float = 0.001) -> DataFrame:
    """Threshold within ``eps * n`` ranks of the exact one, in one scan."""
    return splits.approx_split_threshold(_release(spark, tables_dir).select("adt"), ratio, eps)
