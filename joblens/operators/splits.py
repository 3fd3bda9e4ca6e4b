"""Train/test splits and arrival order.

The exact threshold is the k-th smallest arrival time in text order,
``k = min(ceil(n * ratio), n)``. Sorting the whole column or a top-k of k rows
(80% of the table) would hold that many rows in one task. Instead the rank is
narrowed level by level: rows are counted per day prefix, the day holding
rank k is found from the cumulative counts, then the same inside that day per
minute, then per full value. Each level is one aggregation whose result is
bounded by the number of distinct prefixes (days in the log, minutes in a
day, seconds in a minute), and each later level scans only the rows of one
prefix, which Parquet statistics skip to when the table is sorted by arrival.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators.ranking import positions

# Prefix lengths of the arrival time used to narrow the rank: day, minute.
PREFIX_LEVELS = (10, 16)


def rank_k(n: int, ratio: float) -> int:
    """``min(ceil(n * ratio), n)`` in binary double arithmetic (100 x 0.07 gives 8)."""
    return min(math.ceil(float(n) * float(ratio)), n)


def _locate(counts: DataFrame, rank: int) -> tuple[str, int, int]:
    """Key whose cumulative count range covers ``rank``: (key, rows before it, its rows).

    ``counts`` is a small aggregated table (key, cnt) bounded by the number of
    distinct prefixes; its cumulative sum runs in a single small window.
    """
    w = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    hit = (counts.withColumn("cum", F.sum("cnt").over(w))
           .filter(F.col("cum") >= rank).orderBy("key").limit(1).collect())
    if not hit:
        return None, 0, 0
    row = hit[0]
    return row.key, int(row.cum - row.cnt), int(row.cnt)


def kth_smallest(df: DataFrame, col: str, k: int, levels=PREFIX_LEVELS,
                 direct_limit: int = 100_000) -> str | None:
    """Exact k-th smallest non-null value of a text column (1-based, repeats counted).

    Once the prefix holding rank k has at most ``direct_limit`` rows, its full
    values are ranked directly and the finer prefix levels are skipped.
    """
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    before, scope = 0, values
    pending = [*levels, None]
    while pending:
        length = pending.pop(0)
        key = F.col("v") if length is None else F.substring("v", 1, length)
        counts = scope.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("cnt"))
        prefix, skipped, size = _locate(counts, k - before)
        if prefix is None:
            return None
        if length is None:
            return prefix
        before += skipped
        scope = values.filter(F.col("v").startswith(prefix) & (F.substring("v", 1, length) == prefix))
        if size <= direct_limit:
            pending = [None]
    return None


def split_threshold(df: DataFrame, ratio: float = 0.8, col: str = "adt") -> DataFrame:
    """One row ``(n, k, threshold)``: the k-th smallest arrival time; null when k <= 0."""
    if not 0 < ratio < 1:
        raise ValueError("ratio must lie strictly between 0 and 1")
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        raise ValueError("cannot split an empty table")
    k = rank_k(n, ratio)
    threshold = kth_smallest(df, col, k) if k > 0 else None
    return spark.createDataFrame([(n, k, threshold)], "n bigint, k bigint, threshold string")


def label_split(df: DataFrame, threshold: str | None, col: str = "adt") -> DataFrame:
    """``split`` = train when arrival <= threshold (ties included), else test."""
    if threshold is None:
        return df.withColumn("split", F.lit("test"))
    return df.withColumn(
        "split", F.when(F.col(col) <= F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
    )


def temporal_split(df: DataFrame, ratio: float = 0.8, col: str = "adt") -> DataFrame:
    """Label every row train/test at the ratio-quantile arrival time."""
    row = split_threshold(df, ratio, col).collect()[0]
    return label_split(df, row.threshold, col)


def month_holdout(df: DataFrame, months: list[str] = config.HOLDOUT_MONTHS,
                  adt: str = "adt") -> DataFrame:
    """``ym`` month key and ``split`` = test for the holdout months, else train."""
    out = df.withColumn("ym", fx.month_key(adt))
    return out.withColumn(
        "split", F.when(F.col("ym").isin(months), F.lit("test")).otherwise(F.lit("train"))
    )


def row_tiebreak(df: DataFrame) -> Column:
    """Deterministic per-row hash used to spread rows sharing one sort key."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def arrival_positions(df: DataFrame, col: str = "adt", name: str = "pos") -> DataFrame:
    """Number rows 1..n in ascending arrival time; equal times in any order.

    A row hash breaks ties in the range partitioning, so an arrival time shared
    by a third of the rows still spreads over many tasks.
    """
    keyed = df.withColumn("__tie", row_tiebreak(df))
    return positions(keyed, order=[F.col(col).asc_nulls_last(), F.col("__tie").asc()], name=name).drop("__tie")


def approx_split_threshold(df: DataFrame, ratio: float = 0.8, eps: float = 0.001,
                           col: str = "adt", prefix: int = 16) -> DataFrame:
    """Threshold whose rank range lies within ``eps * n`` of k, in one scan.

    One aggregation scans the table once, counting rows and keeping the
    greatest value per minute prefix; the minute table is then narrowed per
    day (small windows over aggregated rows only). The greatest value of the
    minute holding rank k is off by less than that minute's row count, which
    is returned when it is within ``eps * n``; a minute holding more rows than
    that is resolved exactly with one more scan restricted to its prefix.
    """
    spark = df.sparkSession
    minutes = (df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
               .groupBy(F.substring("v", 1, prefix).alias("key"))
               .agg(F.count(F.lit(1)).alias("cnt"), F.max("v").alias("top"))
               .persist())
    try:
        totals = df.agg(F.count(F.lit(1)).alias("n")).collect()[0]
        n = int(totals.n)
        if n == 0:
            raise ValueError("cannot split an empty table")
        k = rank_k(n, ratio)
        days = minutes.groupBy(F.substring("key", 1, 10).alias("key")).agg(F.sum("cnt").alias("cnt"))
        day, before, _ = _locate(days, k)
        if day is None:
            return spark.createDataFrame([(n, k, None)], "n bigint, k bigint, threshold string")
        in_day = minutes.filter(F.substring("key", 1, 10) == day)
        minute, skipped, size = _locate(in_day, k - before)
        top = in_day.filter(F.col("key") == minute).select("top").collect()[0].top
        if size - 1 > eps * n:
            top = kth_smallest(df.filter(F.substring(col, 1, prefix) == minute), col, k - before - skipped)
    finally:
        minutes.unpersist()
    return spark.createDataFrame([(n, k, top)], "n bigint, k bigint, threshold string")
