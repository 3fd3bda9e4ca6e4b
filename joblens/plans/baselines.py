"""Nearest-neighbour prediction baselines on a month holdout of the published table.

Tasks: exit state, roofline class, per-node power and whole-minute duration.
Encodings: the sentence embedding (``sb``), the numbers in the pseudonym
labels of job name, user and environment (``int_anon``) and, when an encoder
is supplied, the embedding of the comma-joined pseudonym labels (``sb_anon``),
which cannot be used to confirm a guessed identity. One exact neighbour search
per encoding serves all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import embeddings, knn, metrics, splits, targets

TASKS = [
    knn.Task("ec", "exit_state", numeric=False),
    knn.Task("pclass", "pclass", numeric=False),
    knn.Task("avgpcon", "power_target", numeric=True),
    knn.Task("duration", "duration_target", numeric=True),
]
CLASSIFICATION = ["ec", "pclass"]
REGRESSION = ["avgpcon", "duration"]


def baseline_rows(release: DataFrame, months: list[str] = config.HOLDOUT_MONTHS,
                  anon_encoder: Callable[[], embeddings.Encoder] | None = None) -> DataFrame:
    """Jobs with month-holdout split, the encodings and the four targets.

    With ``anon_encoder``, ``sb_anon`` holds the embedding of the pseudonym
    labels joined like the embedding text (each distinct text encoded once).
    """
    df = splits.month_holdout(release, months)
    extra = []
    if anon_encoder is not None:
        df = df.withColumnRenamed("embedding", "_sb").withColumn("anon_text", fx.embed_text())
        df = embeddings.embed(df, anon_encoder, text_col="anon_text")
        df = df.withColumnRenamed("embedding", "_sb_anon").withColumnRenamed("_sb", "embedding")
        extra = [F.col("_sb_anon").alias("sb_anon")]
    return df.select(
        "jid", "split", F.col("embedding").alias("sb"),
        F.array(*[targets.label_number(c) for c in ("jnam", "usr", "jobenv_req")]).alias("int_anon"),
        "exit_state", "pclass",
        targets.power_target().alias("power_target"),
        targets.duration_target().alias("duration_target"),
        *extra,
    )


def encoding_rows(rows: DataFrame, encoding: str) -> DataFrame:
    """Rows usable with an encoding (int_anon drops rows with any non-numeric label)."""
    if encoding == "int_anon":
        return rows.filter(F.col("int_anon").isNotNull() & ~F.exists("int_anon", lambda x: x.isNull()))
    return rows.filter(F.col(encoding).isNotNull())


def vote_predictions(rows: DataFrame, encoding: str = "sb", tasks: list[knn.Task] = TASKS,
                     k: int = 5, approximate: bool = False) -> DataFrame:
    """``(task, jid, target, prediction)`` as text, by majority vote of the k nearest."""
    out = knn.predict(encoding_rows(rows, encoding), encoding, tasks, k, how="vote", approximate=approximate)
    return out.select("task", "jid", "target", "prediction")


def mean_predictions(rows: DataFrame, encoding: str = "sb", k: int = 5) -> DataFrame:
    """``(task, jid, target, prediction)`` for the numeric tasks, by the neighbours' mean."""
    tasks = [t for t in TASKS if t.numeric]
    out = knn.predict(encoding_rows(rows, encoding), encoding, tasks, k, how="mean")
    return out.select("task", "jid", F.col("target_num").cast("bigint").alias("target"),
                      F.col("prediction").cast("double"))


def scores(preds: DataFrame) -> DataFrame:
    """Classification report rows for the class tasks and MAE rows for the numeric ones."""
    cls = metrics.classification_report(preds.filter(F.col("task").isin(CLASSIFICATION)))
    mae = metrics.mean_absolute_error(preds.filter(F.col("task").isin(REGRESSION))).select(
        "task", F.lit(None).cast("string").alias("class"), F.lit("mae").alias("metric"),
        F.col("mae").alias("value"))
    return cls.unionByName(mae)


def baseline_experiments(release: DataFrame, encodings: tuple[str, ...] = ("sb", "int_anon"),
                         k: int = 5, anon_encoder: Callable[[], embeddings.Encoder] | None = None,
                         approximate: bool = False) -> DataFrame:
    """Scores of every (encoding, task): ``(encoding, task, class, metric, value)``.

    Passing ``anon_encoder`` adds the ``sb_anon`` encoding. ``approximate`` looks
    for neighbours in nearby buckets only.
    """
    rows = baseline_rows(release, anon_encoder=anon_encoder)
    if anon_encoder is not None and "sb_anon" not in encodings:
        encodings = (*encodings, "sb_anon")
    # Fixed before scoring, which reads them once per kind of task.
    parts = [scores(vote_predictions(rows, e, TASKS, k, approximate).checkpoint()).select(F.lit(e).alias("encoding"), "*")
             for e in encodings]
    return reduce(lambda a, b: a.unionByName(b), parts)
