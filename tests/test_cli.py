"""The command module: publishing a raw dump, and reports and baselines on the published table."""

from __future__ import annotations

import os

import numpy as np
import pytest

from joblens import cli, config
from joblens.operators import leaks
from tests.conftest import data_dir


def test_report_and_baselines_commands(spark, scratch_dir):
    release = os.path.join(data_dir("odd"), "job_release.parquet")
    reports = os.path.join(scratch_dir, "cli-reports")
    cli.main(["report", release, reports])
    names = {r.report for r in spark.read.parquet(reports).select("report").distinct().collect()}
    assert {"pclass_by_month", "top_exit_codes", "duration_hist_total", "node_bucket_counts"} <= names
    scores = os.path.join(scratch_dir, "cli-scores")
    cli.main(["baselines", release, scores])
    got = spark.read.parquet(scores)
    assert {r.encoding for r in got.select("encoding").distinct().collect()} == {"sb", "int_anon"}
    assert got.filter("metric = 'mae'").count() == 4


class LengthEncoder:
    """Vectors that tell nothing but the length of a text."""

    def encode(self, texts):
        return np.array([[len(t)] * config.EMBED_DIM for t in texts], dtype=np.float32)


class FailingEncoder(LengthEncoder):
    def encode(self, texts):
        raise OSError("no model here")


def _shared_files(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files}


@pytest.mark.parametrize("encoder", ["LengthEncoder", "FailingEncoder"])
def test_publish_command_leaves_no_original_identifier(spark, scratch_dir, encoder):
    dump = os.path.join(data_dir("odd"), "job_dump.parquet")
    out = os.path.join(scratch_dir, f"cli-{encoder}")
    before = _shared_files(spark)
    spark.conf.set("spark.joblens.secret.salt", "made up for the test")
    command = ["publish", dump, out, "--encoder", f"tests.test_cli:{encoder}"]
    if encoder == "FailingEncoder":
        with pytest.raises(Exception, match="no model here"):
            cli.main(command)
    else:
        cli.main(command)
        release = spark.read.parquet(out)
        assert release.columns == config.RELEASE_COLUMNS and release.count() > 0
        originals = leaks.originals(spark.read.parquet(dump)).filter("feature != 'jnam'")
        hits = leaks.identifier_hits(originals, {"release": release}).filter("n_rows > 0")
        assert hits.count() == 0
    # Nothing that held the staged rows or their texts is left in the shared folder.
    users = [r.usr.encode() for r in spark.read.parquet(dump).select("usr").distinct().collect() if r.usr]
    left = _shared_files(spark) - before
    assert not [f for f in left if f.endswith(".parquet")]
    for file in left:
        with open(file, "rb") as f:
            content = f.read()
        assert not any(u in content for u in users), file


def test_leftover_tables_are_found_and_searched(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "leftovers")
    values = spark.createDataFrame([("usr", "u1"), ("jnam", "run")], "feature string, value string")
    spark.createDataFrame([("u1", 1), ("u1", 2), ("", 3)], "who string, n int").write.parquet(f"{folder}/_staging/rows")
    tables = leaks.tables_below(spark, folder)
    hits = leaks.identifier_hits(values, tables).filter("n_rows > 0").collect()
    assert [(r.column_name, r.feature, r.n_values, r.n_rows) for r in hits] == [("who", "usr", 1, 2)]
    assert hits[0].table_name.endswith("_staging/rows")
