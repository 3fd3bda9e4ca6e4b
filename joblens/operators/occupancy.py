"""How busy the machine was each day, from the start and end of every job.

Jobs are not spread over the days they cover. A job adds its share to its first
and last day, and marks where whole days begin and end; running sums over the
calendar do the rest. The peak comes from a sweep: nodes taken and given back,
summed per second, then added up within each day on top of what the day
inherits. No window is longer than a day's seconds or the calendar's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def seconds(time: str) -> Column:
    """Seconds since 1970 of a ``YYYY-MM-DD hh:mm:ss`` text, days having 86,400; null unless it is a real time."""
    at = F.when(F.col(time).rlike(TIME), F.col(time)).try_cast("timestamp_ntz")
    return (F.unix_date(at.cast("date")).cast("bigint") * DAY + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))


def daily_load(jobs: DataFrame) -> DataFrame:
    """``day, n_jobs, node_seconds, failed_node_seconds, peak_nodes`` of every day with work.

    A job occupies ``nnuma`` nodes from ``sdt`` up to, but not including,
    ``edt``. Rows take part when both are real times in that order and ``nnuma``
    is above 0; repeated rows each count.
    """
    spans = jobs.select(seconds("sdt").alias("s"), seconds("edt").alias("e"), F.col("nnuma").cast("bigint").alias("w"),
                        F.coalesce((F.col("exit_state") == "failed").cast("bigint"), F.lit(0)).alias("bad"))
    spans = spans.filter("s < e AND w > 0").withColumns({
        "first": F.expr(f"cast(floor(s / {DAY}) as bigint)"), "last": F.expr(f"cast(floor((e - 1) / {DAY}) as bigint)")})

    # Changes by day: jobs present, nodes taken for whole days, node seconds of partial days, nodes held when the day ends.
    changes = spans.select("bad", F.explode(F.expr(f"""filter(array(
        struct(first AS day, 1L AS jobs, 0L AS whole, w * (least(e, (first + 1) * {DAY}) - s) AS part, w AS held),
        struct(last + 1 AS day, -1L AS jobs, 0L AS whole, 0L AS part, 0L AS held),
        struct(cast(floor(e / {DAY}) as bigint) AS day, 0L AS jobs, 0L AS whole, 0L AS part, -w AS held),
        if(last > first, struct(first + 1 AS day, 0L AS jobs, w AS whole, 0L AS part, 0L AS held), null),
        if(last > first, struct(last AS day, 0L AS jobs, -w AS whole, w * (e - last * {DAY}) AS part, 0L AS held), null)
        ), x -> x IS NOT NULL)""")).alias("c")).select("bad", "c.*")
    days = changes.groupBy("day").agg(
        F.sum("jobs").alias("jobs"), F.sum("held").alias("held"),
        *[F.sum(F.col(c) * k).alias(f"{c}{name}") for c in ("whole", "part") for k, name in ((F.lit(1), ""), (F.col("bad"), "_bad"))])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("next"), "part", "part_bad",
        *[F.sum(c).over(upto).alias(c) for c in ("jobs", "whole", "whole_bad")],
        F.sum("held").over(upto).alias("kept"), (F.sum("held").over(upto) - F.col("held")).alias("inherited"))
    # A day without any change is like the end of the last day with one.
    every = days.filter("jobs > 0").withColumnRenamed("day", "changed").withColumn(
        "day", F.explode(F.expr("sequence(changed, next - 1)"))).withColumn("own", F.col("day") == F.col("changed"))

    moves = spans.select(F.explode(F.expr("array(struct(s AS t, w AS n), struct(e AS t, -w AS n))")).alias("m")).select("m.*")
    moves = moves.groupBy("t").agg(F.sum("n").alias("n")).withColumn("day", F.expr(f"cast(floor(t / {DAY}) as bigint)"))
    sweep = F.sum("n").over(Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    peaks = moves.withColumn("n", sweep).groupBy("day").agg(F.max("n").alias("above"), F.min("t").alias("since"))
    # What the day inherits counts by itself unless something changes in its first second.
    above = F.when(F.col("since") == F.col("day") * DAY, F.col("above")).otherwise(F.greatest("above", F.lit(0)))

    def node_seconds(suffix: str) -> Column:
        return F.when(F.col("own"), F.col(f"part{suffix}")).otherwise(F.lit(0)) + F.col(f"whole{suffix}") * DAY

    return every.join(peaks, "day", "left").select(
        F.date_format(F.date_from_unix_date(F.col("day").cast("int")), "yyyy-MM-dd").alias("day"),
        F.col("jobs").alias("n_jobs"), node_seconds("").alias("node_seconds"), node_seconds("_bad").alias("failed_node_seconds"),
        F.when(F.col("own"), F.col("inherited") + F.coalesce(above, F.lit(0))).otherwise(F.col("kept")).alias("peak_nodes"))
