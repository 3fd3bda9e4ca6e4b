"""Readers and writers: CSV dumps against Python's csv module, monthly folders,
sorted output statistics, header checks."""

from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from joblens import config
from joblens.jobs import io as jobs
from joblens.jobs import reference_sql
from joblens.sources import monthly
from joblens.sources.csv_dump import read_csv_dump
from joblens.sources.monthly import read_monthly_folder
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir


def build_csv_files(tables_dir: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    lines = pq.read_table(os.path.join(tables_dir, "dump_csv_lines.parquet")).to_pylist()
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(rows)))
    return folder


def python_read(folder: str, drop_long: bool) -> list[tuple]:
    """Brute-force reading of the dump CSV rules with the csv module (None for unquoted empties)."""
    out = []
    aliases = config.RAW_ALIASES
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8", newline="") as fh:
            text = fh.read()
        header = text.split("\n", 1)[0].split(",")
        body = text.split("\n", 1)[1]
        first = {}
        for i, n in enumerate(header):
            first.setdefault(n, i)
        for src, dst in aliases.items():
            if dst not in first and src in first:
                first[dst] = first[src]
        for rec in csv.reader(io.StringIO(body), quoting=csv.QUOTE_NOTNULL):
            if not rec:
                continue
            if drop_long and len(rec) > len(header):
                continue
            rec = (rec + [None] * len(header))[:len(header)]
            out.append((os.path.basename(path), *[rec[first[c]] for c in config.REQUIRED_COLUMNS]))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("drop_long", [False, True])
def test_csv_dump_matches_python_csv(spark, tables, drop_long):
    folder = build_csv_files(data_dir(tables))
    df = read_csv_dump(spark, folder, drop_long_records=drop_long)
    assert df.columns == ["file_name", *config.REQUIRED_COLUMNS]
    assert_same_rows(spark_rows(df), (df.columns, python_read(folder, drop_long)))


def test_csv_missing_columns_named(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "24_01-00.csv"), "w") as fh:
        fh.write("jid,usr\n1,u\n")
    with pytest.raises(ValueError, match=r"24_01-00.csv: jnam, cnumr"):
        read_csv_dump(spark, folder)


def test_csv_hand_cases(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    names = [c if c not in ("jobenv_req", "freq_req") else f"cr_{c}" for c in config.REQUIRED_COLUMNS]
    header = ",".join(names + ["freq_req", "elpl"])
    base = [f"v{i}" for i in range(len(names))]
    long_row = ",".join(base + ["fq", "x", "extra"])
    short_row = ",".join(["s0"] + base[1:5])
    quoted = ",".join(['"a,""b"""', '""', "", '"multi\nline"'] + base[4:] + ["fq", "e2"])
    with open(os.path.join(folder, "22_01-00.csv"), "w", newline="") as fh:
        fh.write("\n".join([header, long_row, short_row, quoted]) + "\n")
    rows = {r.jid: r for r in read_csv_dump(spark, folder).collect()}
    assert rows["v0"].freq_req == "fq" and rows["v0"].jobenv_req == f"v{names.index('cr_jobenv_req')}"
    assert rows["v0"].elpl == "v12"
    assert rows["v0"].elp == "v38"
    assert rows["v0"] is not None and rows["v0"].usr == "v1"
    assert rows["s0"].cnumat == "v4" and rows["s0"].cnumut is None and rows["s0"].elp is None
    q = rows['a,"b"']
    assert q.usr == "" and q.jnam is None and q.cnumr == "multi\nline"
    legacy = read_csv_dump(spark, folder, drop_long_records=True).collect()
    assert len(legacy) == 2


@pytest.mark.parametrize("name", ["resolve_aliases", "require_columns"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_header_jobs_match_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, folder)),
                     duck_rows(duck(folder), reference_sql(name)))


def test_monthly_folder_read(spark):
    tables = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-monthly-")
    dump = pq.read_table(os.path.join(tables, "job_dump.parquet"))
    names = dump.column("source_file").to_pylist()
    for i, name in enumerate(sorted(set(names))):
        part = dump.filter(pc.equal(dump.column("source_file"), name)).drop(["source_file"])
        if i % 2:
            part = part.select(list(reversed(part.column_names)))
        pq.write_table(part, os.path.join(folder, name))
    df = read_monthly_folder(spark, folder)
    got = df.select("jid", "usr", "adt", "ym").collect()
    expect = [(r["jid"], r["usr"], r["adt"], r["source_file"][:-8]) for r in dump.to_pylist()]
    assert sorted(map(tuple, got), key=repr) == sorted(expect, key=repr)


def test_monthly_partition_overwrites_only_present_months(spark, scratch_dir):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "job_release.parquet"))
    path = os.path.join(scratch_dir, "monthly")
    monthly.write_monthly(df, path)
    months = [r.ym for r in monthly.read_monthly(spark, path).select("ym").distinct().collect()]
    one = sorted(months)[0]
    from joblens.functions.features import month_key
    second = df.filter(month_key("adt") == one).limit(1)
    monthly.write_monthly(second, path)
    back = monthly.read_monthly(spark, path)
    assert back.filter(F.col("ym") == one).count() == 1
    assert back.filter(F.col("ym") != one).count() == df.filter(month_key("adt") != one).count()
    assert os.path.isdir(os.path.join(path, f"ym={one}"))


def test_sorted_write_orders_files_and_row_groups(spark, scratch_dir):
    df = spark.read.parquet(os.path.join(data_dir("sf0.1"), "job_release.parquet"))
    path = os.path.join(scratch_dir, "sorted")
    monthly.write_sorted(df, path, row_group_rows=500, num_files=4)
    files = sorted(glob.glob(os.path.join(path, "*.parquet")))
    last = ""
    total = 0
    for f in files:
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            assert rg.num_rows <= 500
            for c in range(rg.num_columns):
                col = rg.column(c)
                assert col.compression == "ZSTD"
                assert col.statistics is not None and col.statistics.has_null_count
                if col.statistics.null_count < rg.num_rows:
                    assert col.statistics.has_min_max, col.path_in_schema
        adts = pq.read_table(f, columns=["adt"]).column("adt").to_pylist()
        assert adts == sorted(adts) and (not adts or adts[0] >= last)
        last = adts[-1] if adts else last
        total += len(adts)
    assert total == df.count()
    assert spark.read.parquet(path).columns == df.columns


def test_scan_dump_infers_format(spark):
    from joblens.sources.tables import infer_format, scan_dump

    assert infer_format("a/22_01.CSV") == "csv" and infer_format("x.Pq") == "parquet"
    with pytest.raises(ValueError):
        infer_format("dump.json")
    parquet = scan_dump(spark, os.path.join(data_dir("odd"), "job_release.parquet"))
    assert all(t == "string" for _, t in parquet.dtypes)
    folder = build_csv_files(data_dir("odd"))
    csv_rows = scan_dump(spark, folder, fmt="csv")
    assert "source_file" in csv_rows.columns and csv_rows.count() == len(python_read(folder, False))


def test_float_columns_become_their_shortest_text(spark):
    from joblens.sources.tables import as_text

    df = spark.createDataFrame([(0.1, 3)], "f float, n bigint")
    row = as_text(df).collect()[0]
    assert row.f == "0.1" and row.n == "3"


@pytest.mark.parametrize("drop_long", [False, True])
def test_csv_counts_agree_with_full_reads(spark, drop_long):
    folder = build_csv_files(data_dir("odd"))
    df = read_csv_dump(spark, folder, drop_long_records=drop_long)
    n = len(python_read(folder, drop_long))
    assert df.count() == n and df.select("jid").count() == n and len(df.collect()) == n


def test_timestamps_become_utc_text(spark):
    import datetime

    from joblens.sources.tables import as_text

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        instant = datetime.datetime(2021, 3, 1, 0, 0, 5, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(instant, datetime.datetime(2021, 3, 1, 9, 0, 0))],
                                   "t timestamp, n timestamp_ntz")
        row = as_text(df).collect()[0]
        assert row.t == "2021-03-01 00:00:05" and row.n == "2021-03-01 09:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_long_quoted_fields_and_split_reading(spark, tmp_path):
    """A record with one field too many and a very long quoted field; a plain file is read by several tasks."""
    from joblens import config

    columns = config.REQUIRED_COLUMNS
    header, plain = ",".join(columns), ",".join("v" for _ in columns)
    long = '"' + 'a,""b' * 20_000 + '"'
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "21_03-01.csv").write_text(f"{header}\n{plain}\n{plain},{long}\n" + f'{plain[:-1]}"x\ny"\n')
    assert read_csv_dump(spark, str(tmp_path / "a")).count() == 3
    assert read_csv_dump(spark, str(tmp_path / "a"), drop_long_records=True).count() == 2
    (tmp_path / "b b").mkdir()
    (tmp_path / "b b" / "21_04-01.csv").write_text(f"{header}\n" + f"{plain}\n" * 4000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_csv_dump(spark, str(tmp_path / "b b"))
        assert rows.rdd.getNumPartitions() > 1 and rows.count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
