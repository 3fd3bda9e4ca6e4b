"""Monthly files are enriched in place; a failure leaves each month old or new."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblens import config
from joblens.operators.cleaning import clean_job_log
from joblens.plans import enrichment
from joblens.sources import monthly
from joblens.sources.tables import resolve_aliases
from tests.conftest import data_dir


class DigestEncoder:
    def encode(self, texts):
        return np.array([list(sha256(t.encode()).digest()) * 12 for t in texts], dtype=np.float32)


@pytest.fixture
def folder(spark, tmp_path):
    dump = resolve_aliases(spark.read.parquet(f"{data_dir('odd')}/job_dump.parquet"))
    dump = dump.withColumns({kept: F.col(name) for name, kept in enrichment.ORIGINALS.items()})
    dump = dump.withColumns({name: F.concat(F.lit("label "), F.sha2(name, 256)) for name in enrichment.ORIGINALS})
    clean = clean_job_log(dump, keep=list(enrichment.ORIGINALS.values()))
    monthly.write_month_files(clean.withColumn("ym", F.expr("concat('2', year(adt) % 10, '_0', quarter(adt))")), str(tmp_path))
    return tmp_path


def _names(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


def test_files_are_enriched_in_place(spark, folder):
    before, names = spark.read.parquet(str(folder)).collect(), _names(folder)
    assert len(names) > 5 and all(n.endswith(".parquet") for n in names)
    rows = enrichment.enrich_month_files(spark, str(folder), DigestEncoder).collect()
    assert _names(folder) == names and len(rows) == len(before)
    assert spark.read.parquet(str(folder)).columns == enrichment.ENRICHED_COLUMNS
    texts = {(r.usr, r.jnam, r.jobenv_req): ",".join(x for x in (r.usr_or, r.jnam_or, r.jobenv_req_or) if x) for r in before}
    for r in rows:
        assert r.embedding == DigestEncoder().encode([texts[r.usr, r.jnam, r.jobenv_req]])[0].tolist()
        assert r.exit_state == ("completed" if r.ec == 0 else "failed")


def test_failure_half_way_leaves_months_old_or_new(spark, folder, monkeypatch):
    calls, move = [], monthly.replace_file

    def failing(*args):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("the disk is gone")
        move(*args)

    sizes = {n: spark.read.parquet(str(folder / n)).count() for n in _names(folder)}
    with monkeypatch.context() as patch:
        patch.setattr(monthly, "replace_file", failing)
        with pytest.raises(OSError, match="disk is gone"):
            enrichment.enrich_month_files(spark, str(folder), DigestEncoder)
    new = [n for n in sizes if "embedding" in spark.read.parquet(str(folder / n)).columns]
    assert len(new) == 2 and _names(folder) == list(sizes)
    done = enrichment.enrich_month_files(spark, str(folder), DigestEncoder)
    assert {f"{r.ym}.parquet": r["count"] for r in done.groupBy("ym").count().collect()} == sizes
    assert done.columns == [*enrichment.ENRICHED_COLUMNS, "ym"] and set(config.ID_FEATURES) <= set(done.columns)


def test_months_are_written_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    most, look = set(), monthly.files_in
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    monkeypatch.setattr(monthly, "OPEN_MONTHS", 3)
    monkeypatch.setattr(monthly, "files_in", lambda s, f: most.add(s.conf.get("spark.sql.maxConcurrentOutputFileWriters")) or look(s, f))
    # More months than a task keeps open: each still becomes one whole file.
    rows = spark.range(600).withColumn("ym", F.format_string("m%02d", F.col("id") % 60))
    monthly.write_month_files(rows, str(tmp_path))
    assert most == {"3"} and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert _names(tmp_path) == [f"m{i:02d}.parquet" for i in range(60)]
    got = monthly.read_monthly_folder(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.ym) for r in got) == [(i, f"m{i % 60:02d}") for i in range(600)]
