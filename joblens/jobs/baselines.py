"""Nearest-neighbour baseline jobs over the published job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.operators import metrics
from joblens.plans import baselines, selection
from joblens.session import work_path
from joblens.sources.tables import load_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.baseline_rows(load_table(spark, tables_dir, "job_release"))


def knn_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote of the five nearest training jobs in embedding space, for four targets."""
    return baselines.vote_predictions(_rows(spark, tables_dir), "sb")


def approx_knn_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote of the five nearest training jobs among those in nearby hash buckets."""
    return baselines.vote_predictions(_rows(spark, tables_dir), "sb", approximate=True)


def knn_mean_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean target of the five nearest training jobs, for per-node power and duration."""
    return baselines.mean_predictions(_rows(spark, tables_dir), "sb")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged scores of the exit-state and class predictions."""
    preds = knn_predict(spark, tables_dir).filter(F.col("task").isin(baselines.CLASSIFICATION))
    return metrics.classification_report(preds)


def mean_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the power and duration vote predictions."""
    preds = knn_predict(spark, tables_dir).filter(F.col("task").isin(baselines.REGRESSION))
    return metrics.mean_absolute_error(preds)


def baseline_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of both encodings on the four tasks, written as a table and read back."""
    table = baselines.baseline_experiments(load_table(spark, tables_dir, "job_release"))
    path = work_path(spark, "baseline_scores")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def choose_baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of each model on later and on holdout months, written as a table and read back."""
    path = work_path(spark, "model_scores")
    selection.choose_model(load_table(spark, tables_dir, "job_release")).write.parquet(path)
    return spark.read.parquet(path)
