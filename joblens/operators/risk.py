"""The risk that a job fails, from what is known when it is submitted.

A logistic model over the sentence embedding and the logarithms of requested
nodes and time. It minimises the summed log loss of all training rows plus half
the squared length of the weights (not of the intercept), so it has one optimum
whatever the order of rows. Gradients are summed over the cluster.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def submitted(jobs: DataFrame) -> DataFrame:
    """``jobs`` with ``features``; rows without an embedding, or whose requests are missing, negative or not finite, are left out."""
    asked = [F.col(c).cast("double") for c in ("nnumr", "elpl")]
    # NaN counts as greater than any number.
    usable = [(c >= 0) & (c < float("inf")) for c in asked]
    return jobs.filter(usable[0] & usable[1] & F.col("embedding").isNotNull()).withColumn(
        "features", array_to_vector(F.concat(F.col("embedding").cast("array<double>"), F.array(*map(F.log1p, asked)))))


def fit_failure_model(jobs: DataFrame) -> LogisticRegressionModel | None:
    """The model of all rows of ``jobs`` that :func:`submitted` keeps; None if there are none.

    If all of them end alike, the model's risk is 1 or 0 throughout. Save it with
    ``model.save(path)`` and load it with ``LogisticRegressionModel.load(path)``.
    """
    rows = submitted(jobs).select("features", (F.coalesce(F.col("exit_state"), F.lit("")) == "failed").cast("double").alias("label"))
    n = rows.count()
    if not n:
        return None
    # The penalty is stated per row there, and for weights of unscaled features.
    fit = LogisticRegression(regParam=1 / n, elasticNetParam=0.0, standardization=False, family="binomial", tol=1e-12, maxIter=1000)
    return fit.fit(rows)


def failure_risk(model: LogisticRegressionModel, jobs: DataFrame) -> DataFrame:
    """The rows of ``jobs`` that can be scored, with their ``failure_risk``."""
    return model.transform(submitted(jobs)).withColumn("failure_risk", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")
