"""Model scores from (task, target, prediction) pairs, as small aggregate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per task and class: precision, recall, f1, support; per task (class null):
    accuracy and macro and support-weighted averages. 0/0 counts as 0.

    Classes are every value seen as a target or a prediction. Three counts per
    (task, class) come from aggregations over the pairs; everything after that
    runs on tables with one row per class.
    """
    true_n = pairs.groupBy("task", F.col("target").alias("class")).agg(F.count(F.lit(1)).alias("true_n"))
    pred_n = pairs.groupBy("task", F.col("prediction").alias("class")).agg(F.count(F.lit(1)).alias("pred_n"))
    tp = (pairs.filter(F.col("target") == F.col("prediction"))
          .groupBy("task", F.col("target").alias("class")).agg(F.count(F.lit(1)).alias("tp")))
    per = (true_n.join(pred_n, ["task", "class"], "full").join(tp, ["task", "class"], "left")
           .fillna(0, ["true_n", "pred_n", "tp"]))
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("true_n"))
    per = per.withColumn("precision", p).withColumn("recall", r)
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    per = per.withColumn("support", F.col("true_n").cast("double"))
    class_rows = per.select("task", "class", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ["precision", "recall", "f1", "support"]
    ])).alias("m")).select("task", "class", "m.metric", "m.value")
    totals = per.groupBy("task").agg(
        _ratio(F.sum("tp"), F.sum("true_n")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("precision") * F.col("true_n")), F.sum("true_n")).alias("weighted_precision"),
        _ratio(F.sum(F.col("recall") * F.col("true_n")), F.sum("true_n")).alias("weighted_recall"),
        _ratio(F.sum(F.col("f1") * F.col("true_n")), F.sum("true_n")).alias("weighted_f1"),
    )
    names = ["accuracy", "macro_precision", "macro_recall", "macro_f1",
             "weighted_precision", "weighted_recall", "weighted_f1"]
    task_rows = totals.select("task", F.lit(None).cast("string").alias("class"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names
    ])).alias("m")).select("task", "class", "m.metric", "m.value")
    return class_rows.unionByName(task_rows)


def mean_absolute_error(pairs: DataFrame) -> DataFrame:
    """Per task: mean of |target - prediction| over its pairs, and their number."""
    diff = F.abs(F.col("target").cast("double") - F.col("prediction").cast("double"))
    return pairs.groupBy("task").agg(F.avg(diff).alias("mae"), F.count(F.lit(1)).alias("n"))
