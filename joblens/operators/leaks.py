"""Searching tables for original identifiers before they are handed out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from joblens import config
from joblens.operators.pseudonyms import feature_values


def originals(dump: DataFrame) -> DataFrame:
    """``feature, value``: every distinct identifier of a raw dump, missing and empty ones left out."""
    return feature_values(dump).filter("value != ''").distinct()


def identifier_hits(values: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, feature, n_values, n_rows`` for every text column and feature.

    A cell is a hit when it equals a value of ``values`` exactly. ``n_values``
    counts the different values found in the column, ``n_rows`` its rows that are
    hits; columns without hits are listed with 0. All columns are searched by one
    join: equal cells of a column are counted together first, so common cells
    cost nothing extra.
    """
    spark = values.sparkSession
    texts = {name: [f.name for f in df.schema if isinstance(f.dataType, StringType)] for name, df in tables.items()}
    cells = [
        tables[name].select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])).alias("c"))
        .select("table_name", "c.*") for name, columns in texts.items() if columns]
    places = [(name, c, f) for name, columns in texts.items() for c in columns for f in config.ID_FEATURES]
    places = spark.createDataFrame(places, "table_name string, column_name string, feature string")
    if not cells:
        return places.select("*", F.lit(0).cast("bigint").alias("n_values"), F.lit(0).cast("bigint").alias("n_rows"))
    counted = (reduce(DataFrame.unionByName, cells).filter("value != ''")
               .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    hits = counted.join(values, "value").groupBy("table_name", "column_name", "feature").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_rows"))
    return places.join(hits, places.columns, "left").fillna(0, ["n_values", "n_rows"])


def tables_below(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every Parquet table in a folder and its subfolders by path, hidden ones included: what a run left there."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found, files = set(), fs.listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".parquet"):
            found.add(path.getParent().toString())
    return {path: spark.read.parquet(f"{path}/*.parquet") for path in sorted(found)}
