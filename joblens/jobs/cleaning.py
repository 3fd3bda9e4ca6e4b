"""Jobs over the raw job dump: parsing, cleaning, rejects and early features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.functions.numbers import is_number, parse_double, parse_long
from joblens.operators import cleaning, records, reports
from joblens.session import work_path
from joblens.sources.tables import load_table, resolve_aliases


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "job_dump")


def filter_valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows with present, non-epoch arrival, start and end times."""
    return cleaning.filter_valid_dates(_dump(spark, tables_dir)).select(
        "source_file", "jid", "adt", "sdt", "edt")


def cast_strict_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen measured quantities as doubles; rows with any failure dropped."""
    return cleaning.cast_strict_float(_dump(spark, tables_dir)).select("jid", *config.FLOAT_COLUMNS)


def cast_strict_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven integer fields; rows with any failure dropped."""
    return cleaning.cast_strict_int(_dump(spark, tables_dir)).select("jid", *config.INT_COLUMNS)


def cast_soft_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU times as doubles, null where they do not parse; every row kept."""
    return cleaning.cast_soft_float(_dump(spark, tables_dir)).select("jid", *config.SOFT_FLOAT_COLUMNS)


def clean_job_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed job rows of the dump; rows with unusable times or measures dropped."""
    return cleaning.clean_job_log(_dump(spark, tables_dir))


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped dump rows with the first rule they break, written apart and read back."""
    rejects = cleaning.cleaning_rejects(_dump(spark, tables_dir))
    path = work_path(spark, "cleaning_rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rows_per_dump_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and kept rows per monthly dump file."""
    return cleaning.rows_per_file(_dump(spark, tables_dir))


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump columns that survive dropping junk and all-null columns."""
    return cleaning.drop_empty_columns(_dump(spark, tables_dir))


def exit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit code and completed/failed label of dump rows whose code parses."""
    df = _dump(spark, tables_dir).select("jid", parse_long("ec").alias("ec"))
    return df.filter(F.col("ec").isNotNull()).select("jid", "ec", fx.exit_state().alias("exit_state"))


def roofline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flop rate, bandwidth, intensity and roofline class of dump rows with usable counters."""
    needed = ["perf2", "perf3", "perf4", "perf5", "elp", "idle_time_ave"]
    df = _dump(spark, tables_dir)
    cond = F.lit(True)
    for c in needed:
        cond = cond & is_number(c)
    typed = df.filter(cond).select("jid", *[parse_double(c).alias(c) for c in needed])
    derived = typed.select("jid", fx.flops().alias("flops"), fx.mbwidth().alias("mbwidth"))
    derived = derived.withColumn("opint", fx.opint())
    return derived.withColumn("pclass", fx.pclass())


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text embedded for each dump row: original user, job name, environment."""
    df = resolve_aliases(_dump(spark, tables_dir))
    return df.select("jid", fx.embed_text().alias("embed_text"))


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """YY_MM month key of each dump row from its arrival time."""
    return _dump(spark, tables_dir).select("jid", "adt", fx.month_key().alias("ym"))


def dump_pclass_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw dump: clean, derive, keep the power band, count per month and class."""
    clean = cleaning.clean_job_log(_dump(spark, tables_dir))
    derived = clean.withColumn("flops", fx.flops()).withColumn("mbwidth", fx.mbwidth())
    derived = derived.withColumn("opint", fx.opint()).withColumn("pclass", fx.pclass())
    return reports.pclass_by_month(reports.power_band(derived))


def one_record_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest exported row of every job, with counts of its rows and versions."""
    return records.latest_records(_dump(spark, tables_dir))
