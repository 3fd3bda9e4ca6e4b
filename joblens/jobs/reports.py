"""Workload report jobs over the published job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.functions import features as fx
from joblens.operators import reports
from joblens.sources.tables import load_table


def _release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "job_release")


def _band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_band(_release(spark, tables_dir))


def exit_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exit_code_counts(_release(spark, tables_dir))


def top_exit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_exit_codes(reports.exit_code_counts(_release(spark, tables_dir)))


def duration_counts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_counts_monthly(_release(spark, tables_dir))


def duration_counts_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_counts_band(_band(spark, tables_dir))


def duration_hist_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_hist_monthly(_release(spark, tables_dir))


def duration_hist_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_hist_total(_band(spark, tables_dir))


def jobs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.jobs_per_month(_band(spark, tables_dir))


def node_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.node_bucket_counts(_band(spark, tables_dir))


def exit_state_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exit_state_by_month(_band(spark, tables_dir))


def pclass_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pclass_by_month(_band(spark, tables_dir))


def stacked_pclass_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stacked_by_month(reports.pclass_by_month(_band(spark, tables_dir)), "pclass")


def stacked_exit_state_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stacked_by_month(reports.exit_state_by_month(_band(spark, tables_dir)), "exit_state")


def power_hist_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_hist_monthly(_band(spark, tables_dir))


def power_hist_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.power_hist_total(_band(spark, tables_dir))


def short_job_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.short_job_count(_band(spark, tables_dir))


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dataset_counts(_release(spark, tables_dir))


def filter_power_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published jobs inside the power band, with their per-node powers."""
    return _band(spark, tables_dir).select(
        "jid", "adt", "nnuma",
        fx.per_node("minpcon").alias("nminpcon"),
        fx.per_node("avgpcon").alias("navgpcon"),
        fx.per_node("maxpcon").alias("nmaxpcon"),
    )


def power_per_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-node minimum, average and maximum power of every published job."""
    return _release(spark, tables_dir).select(
        "jid", "nnuma",
        fx.per_node("minpcon").alias("nminpcon"),
        fx.per_node("avgpcon").alias("navgpcon"),
        fx.per_node("maxpcon").alias("nmaxpcon"),
    )


def duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _release(spark, tables_dir).select(
        "jid", "duration", fx.duration_minutes().alias("dur_min"))


def node_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _release(spark, tables_dir).select("jid", "nnuma", fx.node_bucket().alias("node_bucket"))


def anon_embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-joined pseudonym labels of each published job."""
    return _release(spark, tables_dir).select("jid", fx.embed_text().alias("embed_text"))
