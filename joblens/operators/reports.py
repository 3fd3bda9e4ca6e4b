"""Workload reports over the published job table.

Two populations are used: *all* published rows, and the *band*: rows whose
per-node minimum, average and maximum power lie strictly between 10 and 300 W.
Every report first aggregates job rows by its keys (a partial aggregation
before the shuffle, so a month or exit code holding a third of the rows costs
nothing extra); windows, histogram binning and zero-filling then run on the
small aggregated tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx

# Jobs below this duration count as short.
SHORT_MINUTES = 60


def with_month(df: DataFrame, adt: str = "adt") -> DataFrame:
    return df.withColumn("ym", fx.month_key(adt))


def power_band(df: DataFrame) -> DataFrame:
    """Rows whose per-node powers all lie strictly inside the band."""
    return df.filter(fx.in_power_band())


def _count(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_jobs"))


def exit_code_counts(df: DataFrame) -> DataFrame:
    """Jobs per (month, exit code) over rows with an exit code."""
    return _count(with_month(df).filter(F.col("ec").isNotNull()), "ym", "ec")


def top_exit_codes(counts: DataFrame, k: int = config.TOP_EXIT_CODES) -> DataFrame:
    """Per month, the ``k`` most frequent codes as text plus an ``Others`` row.

    Codes rank by count descending, ties by smaller code. ``Others`` sums the
    lower-ranked codes and is present (as 0) even when there are none. The
    window runs over the aggregated (month, code) table, partitioned by month.
    """
    w = Window.partitionBy("ym").orderBy(F.col("n_jobs").desc(), F.col("ec").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    top = ranked.filter(F.col("rank") <= k).select(
        "ym", F.col("ec").cast("string").alias("exit_code"), "n_jobs"
    )
    others = ranked.groupBy("ym").agg(
        F.coalesce(F.sum(F.when(F.col("rank") > k, F.col("n_jobs"))), F.lit(0)).cast("bigint").alias("n_jobs")
    ).select("ym", F.lit("Others").alias("exit_code"), "n_jobs")
    return top.unionByName(others)


def with_duration_minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("dur_min", fx.duration_minutes("duration"))


def duration_counts_monthly(df: DataFrame) -> DataFrame:
    """Jobs per (month, whole-minute duration) over rows with a duration."""
    rows = with_duration_minutes(with_month(df).filter(F.col("duration").isNotNull()))
    return _count(rows, "ym", "dur_min")


def duration_counts_band(band: DataFrame) -> DataFrame:
    """Band jobs per whole-minute duration, over all months."""
    return _count(with_duration_minutes(band), "dur_min")


def weighted_histogram(counts: DataFrame, group: list[str], value: str = "dur_min",
                       weight: str = "n_jobs", bins: int = config.HIST_BINS) -> DataFrame:
    """Equal-width histogram of ``value`` weighted by ``weight``, per group.

    Each group spans its own least to greatest value (widened by 0.5 on both
    sides when they are equal). Bin ``i`` covers ``edge(i) <= v < edge(i+1)``
    with ``edge(i) = lo + i * (hi - lo) / bins`` and the last bin also holds
    ``hi``. Values are whole numbers, so bins are found by whole-number
    division, exact on every edge. Every bin of every group appears, empty bins
    with 0. ``counts`` is already aggregated by (group, value), so the per-group
    window sees few rows.
    """
    key = group or ["_all"]
    base = counts if group else counts.withColumn("_all", F.lit(0))
    w = Window.partitionBy(*key)
    ranged = base.select(*key, F.col(value).alias("_v"), F.col(weight).alias("_w"),
                         F.min(value).over(w).alias("_min"), F.max(value).over(w).alias("_max"))
    one = F.col("_min") == F.col("_max")
    placed = ranged.select(
        *key, "_w",
        F.when(one, F.lit(bins // 2)).otherwise(
            F.least(F.expr(f"(_v - _min) * {bins} div greatest(_max - _min, 1)"), F.lit(bins - 1))).cast("bigint").alias("_i"),
        F.when(one, F.col("_min") - 0.5).otherwise(F.col("_min").cast("double")).alias("_lo"),
        F.when(one, F.col("_max") + 0.5).otherwise(F.col("_max").cast("double")).alias("_hi"),
    )

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / bins

    binned = placed.groupBy(*key, F.col("_i").alias("bin")).agg(F.sum("_w").alias("_n"))
    ranges = placed.groupBy(*key).agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    grid = ranges.select(*key, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("bigint"))
    out = grid.join(binned, on=[*key, "bin"], how="left").select(
        *key, "bin",
        edge(F.col("bin")).alias("bin_lo"),
        edge(F.col("bin") + 1).alias("bin_hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_jobs"),
    )
    return out if group else out.drop("_all")


def duration_hist_monthly(df: DataFrame, bins: int = config.HIST_BINS) -> DataFrame:
    """Per month, a histogram of whole-minute durations over the month's own range."""
    return weighted_histogram(duration_counts_monthly(df), ["ym"], bins=bins)


def duration_hist_total(band: DataFrame, bins: int = config.HIST_BINS) -> DataFrame:
    """Histogram of whole-minute durations of band jobs over all months."""
    return weighted_histogram(duration_counts_band(band), [], bins=bins)


def jobs_per_month(band: DataFrame) -> DataFrame:
    return _count(with_month(band), "ym")


def every_bucket(counts: DataFrame, buckets=config.NODE_BUCKETS) -> DataFrame:
    """``node_bucket, n_jobs`` with a row for every range, empty ones with 0.

    One global aggregation with a conditional sum per range (so no join with a
    label table), unpivoted into one row per range.
    """
    labels = [label for label, _, _ in buckets]
    agg = counts.agg(*[F.sum(F.when(F.col("node_bucket") == label, F.col("n_jobs"))).alias(f"b{i}") for i, label in enumerate(labels)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("node_bucket"), F.coalesce(f"b{i}", F.lit(0)).cast("bigint").alias("n_jobs"))
        for i, label in enumerate(labels)])))


def node_bucket_counts(band: DataFrame, buckets=config.NODE_BUCKETS) -> DataFrame:
    """Band jobs per node-count range; all ranges appear, empty ones with 0."""
    return every_bucket(_count(band, fx.node_bucket("nnuma", buckets).alias("node_bucket")), buckets)


def exit_state_by_month(band: DataFrame) -> DataFrame:
    return _count(with_month(band), "ym", "exit_state")


def pclass_by_month(band: DataFrame) -> DataFrame:
    return _count(with_month(band), "ym", "pclass")


def stacked_by_month(counts: DataFrame, hue: str) -> DataFrame:
    """Dense month x category grid of counts, category totals and stack offsets.

    ``counts`` holds (ym, hue, n_jobs). The grid is made by pivoting the
    categories into columns (their number is small and checked by Spark's
    pivot limit) and unpivoting back with zeros, so no cross join is needed.
    ``offset`` sums the month's counts of categories sorting before this one.
    """
    pivoted = counts.groupBy("ym").pivot(hue).agg(F.sum("n_jobs"))
    cats = [c for c in pivoted.columns if c != "ym"]
    if not cats:
        return counts.select("ym", hue, "n_jobs", F.lit(0).cast("bigint").alias("total"),
                             F.lit(0).cast("bigint").alias("offset")).limit(0)
    long = pivoted.unpivot("ym", cats, hue, "n_jobs").select(
        "ym", hue, F.coalesce(F.col("n_jobs"), F.lit(0)).cast("bigint").alias("n_jobs")
    )
    total = F.sum("n_jobs").over(Window.partitionBy(hue))
    before = Window.partitionBy("ym").orderBy(hue).rowsBetween(Window.unboundedPreceding, -1)
    return long.select(
        "ym", hue, "n_jobs",
        total.cast("bigint").alias("total"),
        F.coalesce(F.sum("n_jobs").over(before), F.lit(0)).cast("bigint").alias("offset"),
    )


def power_series(band: DataFrame, series=config.POWER_SERIES) -> DataFrame:
    """Band rows unpivoted into (ym, series, watt): floor of each per-node power."""
    rows = with_month(band)
    parts = F.array(*[
        F.struct(F.lit(name).alias("series"),
                 F.floor(fx.per_node(source)).cast("bigint").alias("watt"))
        for name, source in series.items()
    ])
    return rows.select("ym", F.explode(parts).alias("s")).select("ym", "s.series", "s.watt")


def power_hist_monthly(band: DataFrame) -> DataFrame:
    return _count(power_series(band), "ym", "series", "watt")


def power_hist_total(band: DataFrame) -> DataFrame:
    return _count(power_series(band), "series", "watt")


def short_job_count(band: DataFrame, minutes: int = SHORT_MINUTES) -> DataFrame:
    """Band jobs shorter than ``minutes`` whole minutes, and all band jobs."""
    return band.agg(
        F.count_if(fx.duration_minutes("duration") < minutes).alias("short_jobs"),
        F.count(F.lit(1)).alias("band_jobs"),
    )


def dataset_counts(df: DataFrame) -> DataFrame:
    """Rows and exact distinct identifiers and texts, per month and overall (ym null).

    Rather than one count-distinct per column (which Spark expands into a copy
    of every row per distinct aggregate and grouping set), identifier values
    are unpivoted into (ym, feature, value) and deduplicated with a map-side
    partial aggregation. Monthly and overall counts are gathered in long form
    and pivoted once, the overall row marked by ``_total``.
    """
    rows = with_month(df).withColumn("_text", fx.embed_text())
    feats = ["jid", "usr", "jnam", "jobenv_req", "_text"]
    names = {"jid": "n_jid", "usr": "n_usr", "jnam": "n_jnam", "jobenv_req": "n_jobenv_req",
             "_text": "n_texts", "_jobs": "n_jobs"}
    pairs = rows.select(
        "ym",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in feats])).alias("p"),
    ).select("ym", "p.feature", "p.value").filter(F.col("value").isNotNull())
    monthly_distinct = pairs.distinct()
    null_ym = F.lit(None).cast("string").alias("ym")
    long = (
        monthly_distinct.groupBy("ym", "feature").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_total", F.lit(False))
        .unionByName(
            monthly_distinct.select("feature", "value").distinct()
            .groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
            .select(null_ym, "feature", "n", F.lit(True).alias("_total"))
        )
        .unionByName(
            rows.groupBy("ym").agg(F.count(F.lit(1)).alias("n"))
            .select("ym", F.lit("_jobs").alias("feature"), "n", F.lit(False).alias("_total"))
        )
        .unionByName(
            rows.agg(F.count(F.lit(1)).alias("n"))
            .select(null_ym, F.lit("_jobs").alias("feature"), "n", F.lit(True).alias("_total"))
        )
    )
    order = ["_jobs", *feats]
    wide = long.groupBy("ym", "_total").pivot("feature", order).agg(F.sum("n"))
    return wide.select(
        "ym", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(names[f]) for f in order]
    )
