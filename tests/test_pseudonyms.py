"""Pseudonym labels: known HMAC answers, collisions, stored maps, sequential numbering."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from joblens.functions.hmac import hmac_label
from joblens.jobs import pseudonyms as jobs
from joblens.jobs import reference_sql
from joblens.operators import pseudonyms as ps
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir

SALT = "test-salt"


def py_label(feature, value, salt):
    return f"{feature}_" + hmac.new(salt.encode(), f"{feature}:{value}".encode(), hashlib.sha256).hexdigest()


def test_known_answers(spark):
    df = spark.createDataFrame([("usr", "user01"), ("jnam", "user01"), ("usr", "")], "f string, v string")
    got = [r.l for r in df.select(
        F.when(F.col("f") == "usr", hmac_label("usr", F.col("v"), SALT))
        .otherwise(hmac_label("jnam", F.col("v"), SALT)).alias("l")).collect()]
    assert got == [
        "usr_2d01f9f92370c9abe23f553cfd5e5bfe72a3829a45852b5e36a294785e991a1c",
        "jnam_863ccab3b43fb0c689c5e527162d3acec1982f0b980aa0f1a75795eff0b91db6",
        "usr_95a568ce4cccd4fc8645e3e81d923afc8cee07e59fcfbf9889d353ea833be5f1",
    ]


@pytest.mark.parametrize("salt", ["k", "x" * 65, "sél-ß-日本"])
def test_hmac_matches_python_for_long_and_non_ascii_keys(spark, salt):
    values = ["a", "", "日本語 job", " run.sh", "RUN.SH", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.l for r in df.select(hmac_label("jnam", F.col("v"), salt).alias("l")).collect()]
    assert got == [None if v is None else py_label("jnam", v, salt) for v in values]


def test_empty_salt_fails(spark):
    df = spark.createDataFrame([("1",)], "jid string")
    with pytest.raises(ValueError):
        ps.hmac_pseudonymize(df, "", features=["jid"])


def test_salt_hidden_from_plan(spark):
    df = spark.createDataFrame([("1",)], "jid string")
    out = ps.hmac_pseudonymize(df, "very-secret-salt", features=["jid"])
    plan = out._jdf.queryExecution().toString()
    ipad, _ = __import__("joblens.functions.hmac", fromlist=["padded_keys"]).padded_keys("very-secret-salt")
    assert ipad.hex().upper() not in plan.upper()


def test_hmac_map_and_rows_agree_with_python(spark):
    folder = data_dir("odd")
    m = jobs.pseudonym_map(spark, folder, salt=SALT).collect()
    assert m and all(r.label == py_label(r.feature, r.value, SALT) for r in m)
    raw = duck(folder).sql("SELECT count(DISTINCT jid), count(DISTINCT usr), count(DISTINCT jnam), "
                           "count(DISTINCT cr_jobenv_req) FROM job_dump").fetchall()[0]
    counts = {r.feature: r for r in jobs.collision_check(spark, folder, salt=SALT).collect()}
    assert [counts[f].n_values for f in ["jid", "usr", "jnam", "jobenv_req"]] == list(raw)
    assert all(r.ok for r in counts.values())


def test_forced_collision_raises(spark):
    m = spark.createDataFrame([("usr", "a", "usr_x"), ("usr", "b", "usr_x")], "feature string, value string, label string")
    report = ps.collision_report(m)
    with pytest.raises(ValueError, match="collide"):
        ps.assert_collision_free(report)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["apply_pseudonyms", "sequential_pseudonyms", "incremental_pseudonyms"])
def test_map_jobs_match_sql(spark, name, tables):
    folder = data_dir(tables)
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    expected = duck_rows(duck(folder), reference_sql(name))
    assert_same_rows(actual, expected)


def test_incremental_rerun_is_stable(spark):
    folder = data_dir("odd")
    dump = spark.read.parquet(f"{folder}/job_dump.parquet")
    prior = spark.read.parquet(f"{folder}/prior_map.parquet")
    once = ps.extend_sequential_map(prior, dump).cache()
    twice = ps.extend_sequential_map(once, dump)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_two_batches_equal_one_run(spark):
    folder = data_dir("odd")
    dump = spark.read.parquet(f"{folder}/job_dump.parquet")
    files = sorted(r.source_file for r in dump.select("source_file").distinct().collect())
    cut = files[len(files) // 2]
    first = ps.sequential_map(dump.filter(F.col("source_file") < cut)).cache()
    both = ps.extend_sequential_map(first, dump.filter(F.col("source_file") >= cut))
    whole = ps.sequential_map(dump)
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_map_written_one_folder_per_feature(spark, scratch_dir):
    import os

    folder = data_dir("odd")
    dump = spark.read.parquet(f"{folder}/job_dump.parquet")
    m = ps.sequential_map(dump)
    path = os.path.join(scratch_dir, "seq-map")
    ps.write_map(m, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("feature=")) == [
        "feature=jid", "feature=jnam", "feature=jobenv_req", "feature=usr"]
    back = ps.read_map(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, m.collect()), key=repr)
