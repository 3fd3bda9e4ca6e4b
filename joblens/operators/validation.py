"""Checks of a published job table against its schema and column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joblens import config


def schema_matches(df: DataFrame, ddl: str = config.RELEASE_SCHEMA_DDL) -> bool:
    """Names, order and types equal the documented published schema."""
    expected = T.StructType.fromDDL(ddl)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return got == want


def validate_release(df: DataFrame, dim: int = config.EMBED_DIM) -> DataFrame:
    """Violations per check: schema, nulls, embedding size, pclass, exit_state, split, text-vector.

    Row-level checks run in one aggregation. ``split_order`` compares test rows
    with the greatest train arrival through a scalar subquery, and
    ``same_text`` groups rows by identifier triple and vector (partial
    aggregation first, so a hot triple is reduced before the shuffle) and
    counts the rows of triples carrying more than one vector. A check whose
    columns are missing or of another type is left out; ``schema`` reports those.
    """
    spark = df.sparkSession
    expected = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(config.RELEASE_SCHEMA_DDL)}
    names = {f.name for f in df.schema if expected.get(f.name) == f.dataType.simpleString()}
    any_null = F.lit(False)
    for c in config.RELEASE_COLUMNS:
        if c in names and c not in config.RELEASE_NULLABLE:
            any_null = any_null | F.col(c).isNull()
    opint = F.col("opint")
    want_pclass = F.when((opint >= F.lit(config.RIDGE_POINT)) | F.isnan(opint), "compute-bound").otherwise("memory-bound")
    want_exit = F.when(F.col("ec") == 0, "completed").otherwise("failed")
    checks = {"nulls": ([], F.count_if(any_null))}
    checks["embedding"] = ["embedding"], F.count_if(F.coalesce(F.size("embedding"), F.lit(-1)) != dim)
    checks["pclass"] = ["opint", "pclass"], F.count_if(~F.coalesce(F.col("pclass") == want_pclass, F.lit(False)))
    checks["exit_state"] = ["ec", "exit_state"], F.count_if(~F.coalesce(F.col("exit_state") == want_exit, F.lit(False)))
    checks["split_value"] = ["split"], F.count_if(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False)))
    if {"split", "adt"} <= names:
        max_train = df.filter(F.col("split") == "train").agg(F.max("adt")).scalar()
        checks["split_order"] = [], F.count_if((F.col("split") == "test") & (F.col("adt") <= max_train))
    checks = {name: count for name, (columns, count) in checks.items() if names.issuperset(columns)}
    stacked = df.agg(*[count.alias(name) for name, count in checks.items()]).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in checks
    ])).alias("s")).select("s.check", "s.violations")
    schema_row = spark.range(1).select(F.lit("schema").alias("check"),
                                       F.lit(0 if schema_matches(df) else 1).cast("bigint").alias("violations"))
    triple = ["usr", "jnam", "jobenv_req"]
    if not names.issuperset([*triple, "embedding"]):
        return schema_row.unionByName(stacked)
    vector_key = [F.xxhash64("embedding").alias("_vh"), F.hash("embedding").alias("_vh2")]
    per_vector = df.groupBy(*triple, *vector_key).agg(F.count(F.lit(1)).alias("n"))
    per_triple = per_vector.groupBy(*triple).agg(F.count(F.lit(1)).alias("vectors"), F.sum("n").alias("rows"))
    same_text = per_triple.agg(
        F.coalesce(F.sum(F.when(F.col("vectors") > 1, F.col("rows"))), F.lit(0)).alias("same_text"))
    text_row = same_text.select(F.lit("same_text").alias("check"),
                                F.col("same_text").cast("bigint").alias("violations"))
    return schema_row.unionByName(stacked).unionByName(text_row)
