"""Exact positions in a total order without funnelling rows into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in
a single task, so a group holding most rows (all job ids of a table, or one
arrival time holding a third of all jobs) becomes one huge task. Instead rows
are range-partitioned on ``(g, k)`` into many partitions, sorted within each,
numbered locally, and shifted by the row counts of earlier partitions of the
same group. Only the per-partition counts, bounded by the number of
partitions, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens.session import checkpoint_dir


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def positions(df: DataFrame, order: list[Column | str], by: list[str] | None = None,
              name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``by`` group in ``order`` (ties in any order).

    ``order`` may hold sort expressions such as ``F.col("v").asc_nulls_first()``;
    append a tie-breaker (for example a row hash) when many rows share a key,
    so that a hot key is split across partitions. The numbered frame is
    checkpointed so that partition ids stay fixed for the offset join.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b).asc() for b in by] + [_sort_key(c) for c in order]
    indexed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__rk_pid", F.spark_partition_id())
        .withColumn("__rk_mid", F.monotonically_increasing_id())
    )
    checkpoint_dir(spark)
    indexed = indexed.checkpoint(eager=True)
    sizes = indexed.groupBy("__rk_pid", *by).agg(
        F.count(F.lit(1)).alias("__rk_cnt"), F.min("__rk_mid").alias("__rk_start")
    )
    earlier = Window.partitionBy(*[F.col(b) for b in by]).orderBy("__rk_pid").rowsBetween(
        Window.unboundedPreceding, -1
    ) if by else Window.orderBy("__rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__rk_off", F.coalesce(F.sum("__rk_cnt").over(earlier), F.lit(0)))
    join_keys = ["__rk_pid", *by]
    out = indexed.join(F.broadcast(offsets.select(*join_keys, "__rk_off", "__rk_start")),
                       on=[indexed[k].eqNullSafe(offsets[k]) for k in join_keys] if by else "__rk_pid",
                       how="inner")
    if by:
        out = out.drop(*[offsets[k] for k in join_keys])
    return out.withColumn(name, (F.col("__rk_off") + F.col("__rk_mid") - F.col("__rk_start") + 1).cast("bigint")).drop(
        "__rk_pid", "__rk_mid", "__rk_off", "__rk_start"
    )
