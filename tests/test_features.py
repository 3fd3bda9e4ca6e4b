"""Targets, id features, embedding features, release validation, approximate counts."""

from __future__ import annotations

import pytest
from tests.conftest import data_dir


def test_validation_flags_broken_rows(spark):
    folder = data_dir("sf0.01")
    from pyspark.sql import functions as F
    from joblens.operators import validation
    df = spark.read.parquet(f"{folder}/job_release.parquet")
    broken = df.withColumn("pclass", F.when(F.col("jid") == F.col("jid"), F.lit("memory-bound"))) \
               .withColumn("split", F.lit("test"))
    got = {r.check: r.violations for r in validation.validate_release(broken).collect()}
    assert got["schema"] == 0 and got["split_order"] == 0
    assert got["pclass"] == df.filter(F.col("pclass") == "compute-bound").count()
    renamed = df.withColumnRenamed("duration", "elp")
    assert {r.check: r.violations for r in validation.validate_release(renamed).collect()}["schema"] == 1
