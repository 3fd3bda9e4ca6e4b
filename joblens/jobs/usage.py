"""Jobs on how users and the machine fare: daily load, user histories, risk of failure."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from joblens.operators import history, occupancy, risk, splits
from joblens.session import work_path
from joblens.sources.tables import load_table


def machine_load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: jobs, node seconds, those of failed jobs, and the most nodes occupied at once."""
    return occupancy.daily_load(load_table(spark, tables_dir, "job_release"))


def user_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: what its user's earlier jobs tell when it arrives."""
    return history.user_history(load_table(spark, tables_dir, "job_release"))


def failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of failing of each job of the holdout months, by a saved model of the months before."""
    jobs = splits.month_holdout(load_table(spark, tables_dir, "job_release"))
    model = risk.fit_failure_model(jobs.filter("split = 'train'"))
    if model is None:
        return spark.createDataFrame([], "jid string, exit_state string, failure_risk double")
    path = work_path(spark, "failure_model")
    model.save(path)
    scored = risk.failure_risk(LogisticRegressionModel.load(path), jobs.filter("split = 'test'"))
    return scored.select("jid", "exit_state", "failure_risk")
