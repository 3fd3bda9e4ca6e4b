"""The report command: every workload report table from one aggregate of the published table.

One pass turns each job into the facts that reports count: its exit code, its
whole-minute duration and, for jobs in the power band, exit state, class, node
range and the watts of each power series. Equal facts of a month are counted
together. That base table is small, whatever the number of jobs, and all
reports are sums over it. Bases add up: those of new months or of separate
tables are merged instead of counting old jobs again.

:func:`tidy` stacks all reports into one long table ``(report, ym, key, metric,
value)`` and :func:`write_reports` writes it, partitioned by report, in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import reports
from joblens.session import checkpoint_dir

BASE_KEYS = ["ym", "fact", "band", "name", "number"]


def _fact(fact: str, name: Column | None = None, number: Column | None = None) -> Column:
    return F.struct(F.lit(fact).alias("fact"),
                    (F.lit(None) if name is None else name).cast("string").alias("name"),
                    (F.lit(None) if number is None else number).cast("bigint").alias("number"))


def workload_base(release: DataFrame) -> DataFrame:
    """Jobs per ``ym, fact, band, name, number``: what reports count, counted once.

    ``band`` tells whether the jobs lie in the power band. ``name`` and
    ``number`` are what is counted; for a duration, ``name`` is set only where it
    is missing.
    """
    band = F.coalesce(fx.in_power_band(), F.lit(False))
    watts = [_fact("power", F.lit(series), F.floor(fx.per_node(source))) for series, source in config.POWER_SERIES.items()]
    facts = F.array(
        F.when(F.col("ec").isNotNull(), _fact("exit_code", number=F.col("ec"))),
        _fact("duration", F.when(F.col("duration").isNull(), F.lit("missing")), fx.duration_minutes("duration")),
        *[F.when(band, x) for x in (_fact("exit_state", F.col("exit_state")), _fact("pclass", F.col("pclass")),
                                    _fact("node_bucket", fx.node_bucket("nnuma", config.NODE_BUCKETS)), *watts)])
    return (release.select(fx.month_key("adt").alias("ym"), band.alias("band"), F.explode(facts).alias("f"))
            .filter(F.col("f").isNotNull()).select("ym", "band", "f.*")
            .groupBy(*BASE_KEYS).agg(F.count(F.lit(1)).alias("n_jobs")))


def merge_bases(*bases: DataFrame) -> DataFrame:
    """The base of all jobs behind ``bases``."""
    return reduce(DataFrame.unionByName, bases).groupBy(*BASE_KEYS).agg(F.sum("n_jobs").alias("n_jobs"))


def reports_from(base: DataFrame) -> dict[str, DataFrame]:
    """All report tables by name, as sums over a base."""
    def jobs(fact: str, *keys: Column | str, where: Column | None = None) -> DataFrame:
        rows = base.filter(F.col("fact") == fact)
        return (rows if where is None else rows.filter(where)).groupBy(*keys).agg(F.sum("n_jobs").alias("n_jobs"))

    number, band = F.col("number"), F.col("band")
    short = F.when(number < reports.SHORT_MINUTES, F.col("n_jobs"))
    out = {
        "exit_code_counts": jobs("exit_code", "ym", number.alias("ec")),
        "duration_counts_monthly": jobs("duration", "ym", number.alias("dur_min"), where=F.col("name").isNull()),
        "duration_counts_band": jobs("duration", number.alias("dur_min"), where=band),
        "jobs_per_month": jobs("exit_state", "ym"),
        "node_bucket_counts": reports.every_bucket(jobs("node_bucket", F.col("name").alias("node_bucket"))),
        "exit_state_by_month": jobs("exit_state", "ym", F.col("name").alias("exit_state")),
        "pclass_by_month": jobs("pclass", "ym", F.col("name").alias("pclass")),
        "power_hist_monthly": jobs("power", "ym", F.col("name").alias("series"), number.alias("watt")),
        "power_hist_total": jobs("power", F.col("name").alias("series"), number.alias("watt")),
        "short_job_count": base.filter((F.col("fact") == "duration") & band).agg(
            *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for n, name in ((short, "short_jobs"), (F.col("n_jobs"), "band_jobs"))]),
    }
    out["top_exit_codes"] = reports.top_exit_codes(out["exit_code_counts"])
    out["duration_hist_monthly"] = reports.weighted_histogram(out["duration_counts_monthly"], ["ym"])
    out["duration_hist_total"] = reports.weighted_histogram(out["duration_counts_band"], [])
    out["stacked_exit_state_by_month"] = reports.stacked_by_month(out["exit_state_by_month"], "exit_state")
    out["stacked_pclass_by_month"] = reports.stacked_by_month(out["pclass_by_month"], "pclass")
    return out


def workload_reports(release: DataFrame) -> dict[str, DataFrame]:
    """All report tables by name; the job rows are read once, for their base."""
    checkpoint_dir(release.sparkSession)
    return reports_from(workload_base(release).checkpoint())


def tidy(tables: dict[str, DataFrame]) -> DataFrame:
    """One long table: ``report``, ``ym``, ``key`` (other key columns joined by '|'),
    ``metric`` and ``value`` (double), one row per report cell."""
    metrics = {"n_jobs", "total", "offset", "bin_lo", "bin_hi", "short_jobs", "band_jobs"}
    parts = []
    for name, df in tables.items():
        keys = [c for c in df.columns if c not in metrics and c != "ym"]
        vals = [c for c in df.columns if c in metrics]
        ym = F.col("ym") if "ym" in df.columns else F.lit(None).cast("string")
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        parts.append(df.select(
            F.lit(name).alias("report"), ym.alias("ym"), key.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"))
                                for v in vals])).alias("m"),
        ).select("report", "ym", "key", "m.metric", "m.value"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_reports(tables: dict[str, DataFrame], path: str, mode: str = "errorifexists") -> None:
    """Write every report as one long table partitioned by report name.

    All reports are computed by a single Spark job (a union of the report
    plans over their base) and land in ``<path>/report=<name>``.
    Each report's own partitions write its files, so no report is funnelled
    through one task.
    """
    tidy(tables).write.mode(mode).partitionBy("report").parquet(path)


def read_reports(spark, path: str) -> DataFrame:
    """The long report table written by :func:`write_reports`."""
    return spark.read.parquet(path).select("report", "ym", "key", "metric", "value")
