"""The whole pipeline on a small table; the credential is made up."""

import os

import pytest


def test_stages_keep_clean_documents(spark, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"thing{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, text + " end"), (4, other + " password: hunter2hunter2"), (5, None), (5, None), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, found int")
    docs.write.parquet(f"{scratch_dir}/tables/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/tables/labels.parquet")
    kept, seen = docs, {}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, f"{scratch_dir}/tables")
        assert kept.columns == docs.columns
        seen[name] = sorted(((r.doc_id or 0), r.text) for r in kept.collect())
    assert len(seen["quality classifier"]) == len(rows)
    assert [i for i, _ in seen["exact dedup"]] == [0, 2, 3, 4, 5]
    assert [i for i, _ in seen["n-gram Jaccard join"]] == [0, 2, 4, 5]
    assert dict(seen["secret scans"])[4] == other + " <assign>"
    assert {r.doc_id for r in pipeline.run(spark, f"{scratch_dir}/tables").collect()} == {None, 2, 4, 5}
    left = os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/joblens")
    stages = [name.replace(" ", "-").lower() for name, _ in pipeline.STAGES]
    assert [n for n in left if n.rpartition("-")[0] in stages[:-1]] == []


def test_one_near_copy_stays_whatever_the_ids(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (2, a + " end"), (2, b), (None, c), (None, c + " end"), (7, d), (7, d + " end"), (None, a + " stop")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted((i or 0, text[:2]) for i, text in kept) == [(0, "c0"), (1, "a0"), (2, "b0"), (7, "d0")]
    assert (1, a) in kept
