"""Monthly Parquet folders: reading file-per-month dumps, writing per-month partitions,
and writing the published table in arrival order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from joblens import config
from joblens.functions import features as fx
from joblens.session import files_in, remove_own, replace_file


def read_monthly_folder(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Rows of every monthly Parquet file under ``path``, with ``ym`` from the file name.

    Columns are matched by name across files (schemas are merged, so a file
    with reordered or missing columns still lines up). ``ym`` is the file name
    without ``.parquet``.
    """
    df = (spark.read.option("mergeSchema", "true").option("pathGlobFilter", glob)
          .parquet(path))
    return df.withColumn("ym", F.regexp_replace(F.col("_metadata.file_name"), r"\.parquet$", ""))


# Files a writing task keeps open at a time. While its months are no more than this, their rows need no sorting.
OPEN_MONTHS = 64
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_month_files(df: DataFrame, path: str, row_group_rows: int = config.ROW_GROUP_ROWS) -> None:
    """Write one Parquet file per month, ``<path>/<ym>.parquet``, by the column ``ym``.

    All months are written apart first and then moved into place one by one, each
    in a single step. So ``df`` may read the very files that are replaced, and a
    failure half-way leaves every month either old or new. A month is one file
    and thus written by one task, which streams its rows in row groups of at most
    ``row_group_rows``.
    """
    spark = df.sparkSession
    apart = f"{path.rstrip('/')}/_new-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, OPEN_MONTHS)
    try:
        (df.repartition("ym").write.option("maxRecordsPerFile", 0)
         .option("parquet.block.row.count.limit", str(row_group_rows)).partitionBy("ym").parquet(apart))
        for folder in files_in(spark, apart):
            (file,) = files_in(spark, folder)
            replace_file(spark, file, f"{path.rstrip('/')}/{folder.rsplit('=', 1)[1]}.parquet")
    finally:
        spark.conf.set(_OPEN_FILES, before)
        remove_own(spark, apart)


def write_monthly(df: DataFrame, path: str, month: Column | None = None) -> None:
    """Write one Parquet folder per month (``ym=YY_MM``), replacing only the months present.

    Dynamic partition overwrite leaves folders of months absent from ``df``
    untouched, so a later batch replaces exactly its own months. Months are
    brought together and large ones split by size, so a month is written by as
    many tasks as it needs.
    """
    out = df.withColumn("ym", month if month is not None else fx.month_key("adt"))
    (out.hint("rebalance", "ym").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ym").parquet(path))


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The monthly folders as one table; ``ym`` is text whatever its values look like."""
    found = spark.read.parquet(path).schema
    schema = StructType([StructField("ym", StringType()) if f.name == "ym" else f for f in found])
    return spark.read.schema(schema).parquet(path)


def arrival_ordered(df: DataFrame, col: str = "adt", num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``col`` (a row hash breaks ties, so a value shared by
    many rows spreads over several partitions) without sorting yet."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != "embedding"])
    return (df.withColumn("__tie", tie)
            .repartitionByRange(n, F.col(col).asc_nulls_last(), F.col("__tie")))


def write_ordered(ranged: DataFrame, path: str, col: str = "adt",
                  row_group_rows: int = config.ROW_GROUP_ROWS, mode: str = "errorifexists") -> None:
    """Sort each range partition on ``col`` and write Zstd Parquet with bounded row groups."""
    ordered = ranged.sortWithinPartitions(F.col(col).asc_nulls_last(), F.col("__tie")).drop("__tie")
    (ordered.write.mode(mode)
     .option("compression", "zstd")
     .option("parquet.block.row.count.limit", str(row_group_rows))
     .option("parquet.statistics.truncate.length", "2147483647")
     .parquet(path))


def write_sorted(df: DataFrame, path: str, col: str = "adt",
                 row_group_rows: int = config.ROW_GROUP_ROWS, num_files: int | None = None,
                 mode: str = "errorifexists") -> None:
    """Write ``df`` in ascending ``col`` order as Zstd Parquet with bounded row groups.

    Rows are range-partitioned on ``col`` and sorted within each partition, so
    part files are ordered and their ``col`` ranges meet at most at a shared
    boundary value. Row groups hold at most ``row_group_rows`` rows; Parquet's
    min, max and null-count statistics are written for every column chunk.
    """
    write_ordered(arrival_ordered(df, col, num_files), path, col, row_group_rows, mode)
