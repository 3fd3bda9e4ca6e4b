"""Exact duplicates against the reference SQL, and with hashes that clash all the time."""

from importlib import resources

import pytest
from pyspark.sql import functions as F

from joblens.llm import exact
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir

SQL = resources.files("joblens.llm").joinpath("document_copies.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, folder):
    tables = data_dir(folder)
    assert_same_rows(spark_rows(exact.document_copies(spark, tables)), duck_rows(duck(tables), SQL))


def _groups(rows):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}


def test_names_do_not_trust_the_hash(spark):
    texts = ["abcdefgh", "abcdefgh", "abcdefgx", "efghabcd", "abcd", "", None, "abcdabcd", "abcdabcdabcd", "ab\nd", "abcd "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, name string")
    weak = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(2))
    got = _groups(exact.exact_duplicates(docs, block_chars=4, hashed=weak).collect())
    last = {t or "": i for i, t in enumerate(texts)}
    assert {i: k for i, (k, _, _) in got.items()} == {i: last[t or ""] for i, t in enumerate(texts)}
    assert got[0][1] == 2 and got[5] == (6, 2, False) and got[6] == (6, 2, True)


def test_no_rows(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0
