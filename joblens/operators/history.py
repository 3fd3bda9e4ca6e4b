"""What a user's earlier jobs tell at the moment a new job arrives.

A job's features may only use what was known at its arrival: which of the
user's jobs had ended, and which were still open. Instead of joining jobs with
jobs, each job becomes three events of its user: it asks (at its arrival), it
arrives, and it ends. Sorted by time, with questions before anything else of the
same second, running sums up to a question are its answer.

A user may hold a large share of all jobs. Running sums therefore work in two
steps: within the hours of a user, and over the totals of the hours before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading characters of a time that name its hour.
HOUR = 13

# Running values: how they are merged, by name.
_MERGE = {"ended": F.sum, "failed": F.sum, "duration": F.sum, "open": F.sum, "last": F.max}


def _event(time: str, asks: bool, **values: Column) -> Column:
    kinds = {"ended": "bigint", "failed": "bigint", "duration": "double", "open": "bigint", "last": "struct<edt:string,failed:int>"}
    return F.struct(F.col(time).alias("time"), F.lit(asks).alias("asks"),
                    *[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in kinds.items()])


def user_history(jobs: DataFrame) -> DataFrame:
    """``jid, usr, adt`` and the history features of every row.

    * ``n_ended``, ``n_failed``, ``mean_duration``: rows of the same user whose
      end time lies before this row's arrival;
    * ``last_exit_state``: that of the ended row with the latest end; of several,
      ``failed`` if any of them failed, else ``completed``;
    * ``n_open``: rows that arrived before and had not ended.

    Times compare as text. Repeated rows count and each get a row. Rows without a
    user or arrival time have no history: counts of 0 and nulls.
    """
    failed = F.coalesce((F.col("exit_state") == "failed").cast("int"), F.lit(0))
    # Rows that end before they arrive are never open.
    opened = F.when(F.col("adt") <= F.col("edt"), F.lit(1)).otherwise(F.lit(0))
    events = F.array(
        F.when(F.col("adt").isNotNull(), _event("adt", True)),
        F.when(opened == 1, _event("adt", False, open=F.lit(1))),
        F.when(F.col("edt").isNotNull(), _event(
            "edt", False, ended=F.lit(1), failed=failed, duration=F.col("duration"), open=-opened,
            last=F.struct(F.col("edt"), failed.alias("failed")))))
    known = (jobs.filter(F.col("usr").isNotNull()).select("jid", "usr", F.explode(events).alias("e"))
             .filter(F.col("e").isNotNull()).select("jid", "usr", F.substring("e.time", 1, HOUR).alias("hour"), "e.*"))

    hours = known.groupBy("usr", "hour").agg(*[merge(n).alias(n) for n, merge in _MERGE.items()])
    earlier = Window.partitionBy("usr").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("usr", "hour", *[merge(n).over(earlier).alias(f"{n}_before") for n, merge in _MERGE.items()])

    within = Window.partitionBy("usr", "hour").orderBy("time", F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    asked = known.select("jid", "usr", "hour", "time", "asks", *[merge(n).over(within).alias(n) for n, merge in _MERGE.items()])
    asked = asked.filter("asks").join(before, ["usr", "hour"])

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    last = F.greatest("last", "last_before")
    state = F.when(last["failed"] == 1, "failed").when(last.isNotNull(), "completed")
    answers = asked.select(
        "jid", "usr", F.col("time").alias("adt"), total("ended").alias("n_ended"), total("failed").alias("n_failed"),
        F.when(total("ended") > 0, total("duration") / total("ended")).alias("mean_duration"),
        state.alias("last_exit_state"), total("open").alias("n_open"))
    none = jobs.filter(F.col("usr").isNull() | F.col("adt").isNull()).select(
        "jid", "usr", "adt", *[F.lit(v).cast(answers.schema[c].dataType).alias(c) for c, v in
                               {"n_ended": 0, "n_failed": 0, "mean_duration": None, "last_exit_state": None, "n_open": 0}.items()])
    return answers.unionByName(none)
