"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes what its predecessor kept, written
as Parquet in between, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.llm import exact, jaccard, packing, quality, secrets
from joblens.llm.tables import table, text_of
from joblens.session import remove_own, work_path


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that the model of rated documents finds good."""
    return quality.only_good(docs, quality.train(docs, quality.rated(table(spark, tables_dir, "labels"))))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each text: that with the largest id."""
    kept = exact.exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256").distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (docs.join(kept, docs.doc_id.eqNullSafe(kept.keep_id) & (digest == kept.text_sha256))
            .dropDuplicates(["keep_id", "text_sha256"]).select(*(docs[c] for c in docs.columns)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles: that with the smallest id."""
    # Ids may repeat or be missing, so id and text name a document together; those without an id come last.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.sha2(text_of(), 256)).alias("digest"))
    groups = jaccard.near_duplicates(docs.select(name.alias("doc_id"), "text"))
    gone = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, name == F.col("gone"), "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of each credential in its place."""
    return secrets.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of every document in sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``.

    What a stage kept is removed once the next one is written, and everything if
    a stage fails: before credentials are masked, those tables still hold them.
    """
    docs, made = table(spark, tables_dir, "documents"), []
    try:
        for name, stage in STAGES:
            kept = stage(spark, docs, tables_dir)
            made.append(work_path(spark, name.replace(" ", "-").lower()))
            kept.write.parquet(made[-1])
            docs = spark.read.schema(kept.schema).parquet(made[-1])
            if len(made) > 1:
                remove_own(spark, made.pop(0))
    except Exception:
        for path in made:
            remove_own(spark, path)
        raise
    return docs
