"""Prediction targets and identifier encodings of the baseline experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions import features as fx
from joblens.functions.numbers import truncate_to_long


def power_target(avgpcon: str = "avgpcon", nnuma: str = "nnuma") -> Column:
    """Average power per node truncated toward zero; null for nnuma = 0 or non-finite quotients."""
    q = F.try_divide(F.col(avgpcon), F.col(nnuma).cast("double"))
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), truncate_to_long(q))


def duration_target(duration: str = "duration") -> Column:
    """Duration in whole minutes, truncated toward zero."""
    d = F.col(duration)
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), fx.duration_minutes(d))


def prediction_targets(df: DataFrame) -> DataFrame:
    return df.select(
        "jid", "exit_state", "pclass",
        power_target().alias("power_target"), duration_target().alias("duration_target"),
    )


def label_number(label: Column | str) -> Column:
    """Integer after the last '_' of a pseudonym label; null unless a plain digit run fitting 64 bits."""
    label = F.col(label) if isinstance(label, str) else label
    tail = F.substring_index(label, "_", -1)
    return F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("bigint"))


def id_features(df: DataFrame, cols: tuple[str, ...] = ("jnam", "usr", "jobenv_req")) -> DataFrame:
    """``features`` = the label numbers of job name, user and environment, in that order."""
    return df.select("jid", F.array(*[label_number(c) for c in cols]).alias("features"))
