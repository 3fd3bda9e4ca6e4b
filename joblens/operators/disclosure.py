"""How many jobs an outsider could single out in a published table by facts they may know."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.numbers import truncate_to_long

FACTS = ("day", "nnumr", "elpl", "minutes", "exit_state")


def known_facts(release: DataFrame) -> DataFrame:
    """``jid, usr`` and what may be known of a job: its day, requests, whole minutes and how it ended."""
    minutes = F.col("duration") / 60
    whole = F.when(F.isnan(minutes) | (F.abs(minutes) == float("inf")), minutes).otherwise(truncate_to_long(minutes).cast("double"))
    return release.select("jid", "usr", F.substring("adt", 1, 10).alias("day"), "nnumr", "elpl", whole.alias("minutes"), "exit_state")


def disclosure_risk(rows: DataFrame, facts: tuple[str, ...] = FACTS) -> DataFrame:
    """``facts, n_singled, n_users, n_exposed`` for every set of ``facts``.

    A row is singled out by a set when no other job (``jid``) has a row with the
    same values; nulls equal each other, and so do NaNs. Counted are the jobs
    with such a row, their different users, and all jobs of these users, whom the
    user label gives away too. Repeated rows change nothing.

    All sets are judged in one pass. A job or user then holds one number, with a
    bit for each set that concerns it, so what is joined does not grow with the
    number of sets. With up to 5 facts there are at most 31.
    """
    sets = [c for n in range(1, len(facts) + 1) for c in combinations(facts, n)]
    if len(sets) > 63:
        raise ValueError("more sets of facts than bits")
    views = F.array(*[F.struct(F.lit(1 << i).cast("bigint").alias("bit"),
                               *[(F.col(f) if f in known else F.lit(None).cast(rows.schema[f].dataType)).alias(f) for f in facts])
                      for i, known in enumerate(sets)])
    seen = rows.select("jid", "usr", *facts).distinct().select("jid", "usr", F.explode(views).alias("v")).select("jid", "usr", "v.*")
    # A job has few users; a group with one job has one row here, so its users are that row's.
    by_job = seen.groupBy("bit", *facts, "jid").agg(F.collect_set("usr").alias("users"))
    alone = (by_job.groupBy("bit", *facts).agg(F.count(F.lit(1)).alias("jobs"), F.first("jid").alias("jid"), F.first("users").alias("users"))
             .filter("jobs = 1"))
    jobs = alone.groupBy("jid").agg(F.bit_or("bit").alias("bits"))
    users = alone.select(F.explode("users").alias("usr"), "bit").groupBy("usr").agg(F.bit_or("bit").alias("bits"))
    exposed = rows.select("usr", "jid").distinct().join(users, "usr").groupBy("jid").agg(F.bit_or("bits").alias("bits"))

    def per_set(bits: DataFrame, name: str) -> DataFrame:
        counts = bits.agg(*[F.count_if(F.col("bits").bitwiseAND(F.lit(1 << i).cast("bigint")) != 0).alias(str(i)) for i in range(len(sets))])
        return counts.select(F.inline(F.array(*[F.struct(F.lit(",".join(known)).alias("facts"), F.col(str(i)).alias(name))
                                                for i, known in enumerate(sets)])))

    return per_set(jobs, "n_singled").join(per_set(users, "n_users"), "facts").join(per_set(exposed, "n_exposed"), "facts")
