"""Choosing a model for each prediction task by its error on later months.

Models are fitted to the oldest months and compared on the months after them;
the holdout months only score the choice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import knn, targets

CHECK_MONTHS = ("23_01", "23_02", "23_03", "23_04", "23_05")
TASKS = ("ec", "pclass", "avgpcon", "duration")
# Tasks whose targets are 0 and 1.
CLASSES = ("ec", "pclass")


def _is(column: str, value: str) -> Column:
    return F.when(F.col(column) == value, 1.0).otherwise(0.0)


def task_rows(release: DataFrame, check: tuple[str, ...] = CHECK_MONTHS, test: list[str] = config.HOLDOUT_MONTHS) -> DataFrame:
    """``jid, embedding, part`` (train, check or test) and the number that each task predicts; null where a job takes no part."""
    month = fx.month_key("adt")
    part = F.when(month.isin(*test), "test").when(month.isin(*check), "check").otherwise("train")
    return release.filter("embedding IS NOT NULL").select(
        "jid", "embedding", part.alias("part"), _is("exit_state", "failed").alias("ec"), _is("pclass", "compute-bound").alias("pclass"),
        targets.power_target().cast("double").alias("avgpcon"), targets.duration_target().cast("double").alias("duration"))


def _long(rows: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(t).alias("task"), F.col(t).alias("target")) for t in TASKS])
    return rows.select("part", F.inline(cells)).filter("target IS NOT NULL")


def mean_model(rows: DataFrame) -> DataFrame:
    """Predicts the mean of the training rows."""
    long = _long(rows)
    means = long.filter("part = 'train'").groupBy("task").agg(F.avg("target").alias("prediction"))
    return long.filter("part != 'train'").join(means, "task", "left")


def knn_model(rows: DataFrame) -> DataFrame:
    """Predicts the mean of the five training rows with the nearest embeddings; one search for all tasks."""
    train = F.col("part") == "train"
    # Only training rows need their name; the others carry their part in its place.
    named = rows.select(F.when(train, F.col("jid")).otherwise(F.col("part")).alias("jid"), "embedding",
                        F.when(train, "train").otherwise("test").alias("split"), *TASKS)
    found = knn.predict(named, "embedding", [knn.Task(t, t, numeric=True) for t in TASKS], how="mean")
    return found.select("task", F.col("jid").alias("part"), F.col("target_num").alias("target"), "prediction")


def linear_model(rows: DataFrame) -> DataFrame:
    """Predicts by a linear function of the embedding: least squares plus the squared length of the weights."""
    parts = []
    for task in TASKS:
        known = rows.filter(F.col(task).isNotNull()).select(
            F.lit(task).alias("task"), "part", F.col(task).alias("target"), array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
        train, others = known.filter("part = 'train'"), known.filter("part != 'train'")
        n, spread = train.agg(F.count("target"), F.stddev_pop("target")).first()
        if n:
            # The fit states its penalty per row and divides it by the spread of the labels, so labels get a spread of 1.
            spread = spread or 1.0
            fit = LinearRegression(regParam=1 / n, elasticNetParam=0.0, standardization=False, solver="normal")
            model = fit.fit(train.select("features", (F.col("target") / spread).alias("label")))
            others = model.transform(others).withColumn("prediction", F.col("prediction") * spread)
        else:
            others = others.withColumn("prediction", F.lit(None).cast("double"))
        parts.append(others.select("task", "part", "target", "prediction"))
    return reduce(DataFrame.unionByName, parts)


MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {"mean": mean_model, "knn": knn_model, "linear": linear_model}


def choose_model(release: DataFrame, models: tuple[str, ...] = tuple(MODELS)) -> DataFrame:
    """``task, model, check_error, test_error, chosen`` for each task and named model.

    Errors are mean absolute errors, null without rows to judge. For the two
    class tasks, predictions above 0.5 count as 1 and others as 0. ``chosen`` marks
    the least ``check_error`` of a task, ties going to the first name.
    """
    rows = task_rows(release)
    every = reduce(DataFrame.unionByName, [MODELS[m](rows).withColumn("model", F.lit(m)) for m in models])
    value = F.when(F.col("task").isin(*CLASSES), F.when(F.col("prediction") > 0.5, 1.0).when(F.col("prediction").isNotNull(), 0.0)
                   ).otherwise(F.col("prediction"))
    miss = F.abs(F.col("target") - value)
    errors = every.groupBy("task", "model").agg(
        *[F.avg(F.when(F.col("part") == part, miss)).alias(f"{part}_error") for part in ("check", "test")])
    grid = release.sparkSession.createDataFrame([(t, m) for t in TASKS for m in models], "task string, model string")
    order = Window.partitionBy("task").orderBy(F.col("check_error").asc_nulls_last(), "model")
    return grid.join(errors, ["task", "model"], "left").withColumn(
        "chosen", (F.row_number().over(order) == 1) & F.col("check_error").isNotNull())
