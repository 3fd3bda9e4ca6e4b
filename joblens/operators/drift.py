"""How far job features have moved away from the training rows, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from joblens.functions import features as fx

TEXTS = ("usr", "jnam", "jobenv_req", "pclass", "exit_state")
# Stretches of values that a number column is summed in.
STRETCHES = 200


def _counts(rows: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``column_name, value, ym, n``: equal values counted together; ``ym`` is null for training rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns])
    return (rows.select("ym", F.explode(cells).alias("c")).select("ym", "c.*").filter("value IS NOT NULL")
            .groupBy("column_name", "value", "ym").agg(F.count(F.lit(1)).alias("n")))


def _text_drift(counts: DataFrame) -> DataFrame:
    """Half the summed differences of shares. Values a month lacks add their training share, which is 1 less that of the others."""
    same = Window.partitionBy("column_name", "value")
    total = counts.groupBy("column_name").agg(F.sum(F.when(F.col("ym").isNull(), F.col("n"))).alias("trained"))
    months = counts.filter("ym IS NOT NULL").groupBy("column_name", "ym").agg(F.sum("n").alias("n_values"))
    both = counts.withColumn("t", F.coalesce(F.max(F.when(F.col("ym").isNull(), F.col("n"))).over(same), F.lit(0)))
    share, trained = F.col("n") / F.col("n_values"), F.col("t") / F.col("trained")
    return (both.filter("ym IS NOT NULL").join(months, ["column_name", "ym"]).join(total, "column_name")
            .groupBy("ym", "column_name").agg(F.first("n_values").alias("n_values"),
                                              ((F.sum(F.abs(share - trained) - trained) + 1) / 2).alias("drift")))


def _number_drift(counts: DataFrame) -> DataFrame:
    """The greatest difference of cumulative shares, which lies at or just below one of the month's own values.

    Cumulative counts need the values in order. Each column is cut into stretches
    of values at sampled quantiles; sums run within a stretch, on top of the
    totals of the stretches before, so no task sorts a whole column.
    """
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("value", [i / STRETCHES for i in range(1, STRETCHES)], 1000).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "column_name").withColumn(
        "stretch", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    trained = F.when(F.col("ym").isNull(), F.col("n")).otherwise(0)

    def running(value: Column | str, *within: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*within).orderBy("value"))

    # Equal values are peers, so the training count of a value is in the sum of all its rows.
    placed = placed.withColumns({
        "t": running(trained, "column_name", "stretch"), "m": running("n", "column_name", "stretch", "ym"),
        "here": F.sum(trained).over(Window.partitionBy("column_name", "stretch", "value"))})
    totals = placed.groupBy("column_name", "stretch", "ym").agg(F.sum("n").alias("n"))
    # Small tables from here on: stretches and months of each column.
    before = Window.partitionBy("column_name", "ym").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    months = totals.filter("ym IS NOT NULL").select("column_name", "stretch", "ym", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("m0"),
                                                  F.sum("n").over(Window.partitionBy("column_name", "ym")).alias("n_values"))
    by_stretch = totals.groupBy("column_name", "stretch").agg(F.sum(trained).alias("n"))
    upto = Window.partitionBy("column_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    train = by_stretch.select("column_name", "stretch", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("t0"),
                              F.sum("n").over(Window.partitionBy("column_name")).alias("trained"))
    at = placed.filter("ym IS NOT NULL").join(months, ["column_name", "stretch", "ym"]).join(train, ["column_name", "stretch"])
    t, m = F.col("t0") + F.col("t"), F.col("m0") + F.col("m")
    trained_rows = F.nullif(F.col("trained"), F.lit(0))
    gap = F.greatest(F.abs(t / trained_rows - m / F.col("n_values")),
                     F.abs((t - F.col("here")) / trained_rows - (m - F.col("n")) / F.col("n_values")))
    return at.groupBy("ym", "column_name").agg(F.first("n_values").alias("n_values"), F.max(gap).alias("drift"))


def feature_drift(release: DataFrame) -> DataFrame:
    """``ym, column_name, n_values, drift`` for each month of test rows and each feature.

    For numbers, ``drift`` is the greatest difference between the shares of
    training and test values up to any point (NaN lies above all numbers); for
    texts, half the summed differences of the shares of each value. It is 0 for
    equal distributions and 1 for disjoint ones, and null when either side has
    no value. ``n_values`` counts the month's values.
    """
    numbers = [f.name for f in release.schema if isinstance(f.dataType, (LongType, DoubleType))]
    test = F.col("split") == "test"
    rows = release.filter(test | (F.col("split") == "train")).select(
        F.when(test, F.coalesce(fx.month_key("adt"), F.lit(""))).alias("ym"), *numbers, *TEXTS)
    found = _number_drift(_counts(rows, numbers, "double")).unionByName(_text_drift(_counts(rows, list(TEXTS), "string")))
    names = F.explode(F.array(*map(F.lit, [*numbers, *TEXTS])))
    every = rows.select("ym").filter("ym IS NOT NULL").distinct().select("ym", names.alias("column_name"))
    return every.join(found, ["ym", "column_name"], "left").select(
        "ym", "column_name", F.coalesce("n_values", F.lit(0)).alias("n_values"), "drift")
