"""Fill-in-the-middle examples: against the reference SQL, and an exact round trip of random texts."""

import random
from importlib import resources

import pytest

from joblens.llm import middle
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, tables):
    sql = resources.files("joblens.llm").joinpath("document_middles.sql").read_text()
    assert_same_rows(spark_rows(middle.document_middles(spark, data_dir(tables))), duck_rows(duck(data_dir(tables)), sql))


def test_rotation_exchanges_segments(monkeypatch):
    monkeypatch.setattr(middle, "BLOCK", 3)
    pick = random.Random(2)
    for _ in range(500):
        data = pick.randbytes(pick.randint(0, 40))
        start, cut, end = sorted(pick.randint(0, len(data)) for _ in range(3))
        buffer = bytearray(data)
        middle.rotate(buffer, start, cut, end)
        assert buffer == data[:start] + data[cut:end] + data[start:cut] + data[end:]


def test_round_trip_of_random_texts():
    pick = random.Random(3)
    for _ in range(2000):
        text = "".join(pick.choices(["a", "é", "漢", "😀", "<", "P", ">", "S>", "<<", "\n"], k=pick.randint(1, 20)))
        if any(s in text for s in middle.SENTINELS):
            continue
        a, b = sorted((pick.randint(0, len(text)), pick.randint(0, len(text))))
        for form in ("psm", "spm"):
            moved = middle.move_middle(text, (a, b), form)
            parts = [f"<P>{text[:a]}", f"<S>{text[b:]}", f"<M>{text[a:b]}"]
            assert moved == "".join(parts if form == "psm" else [parts[1], parts[0], parts[2]])
            assert middle.move_back(moved, form) == text


def test_odd_rows(spark):
    texts = [None, "", "same", "same", "has <S> inside", "long " * 100_000]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, output string")
    rows = middle.restore(middle.fill_in_middle(docs, plain_percent=0)).collect()
    assert sorted(r.text for r in rows) == sorted(t or "" for t in texts)
    forms = {r.doc_id: r.form for r in rows}
    assert forms[None] == forms[1] == forms[4] == "plain" and "plain" not in (forms[2], forms[3], forms[5])
    assert middle.example_digests(middle.fill_in_middle(docs.limit(0))).count() == 0


def test_sentinels_that_can_be_confused():
    with pytest.raises(ValueError):
        middle._check(("<P>", "<<S>", "<M>"))
