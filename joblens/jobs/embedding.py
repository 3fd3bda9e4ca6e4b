"""Embedding-text jobs that need no encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.functions import features as fx
from joblens.operators import embeddings
from joblens.sources.tables import load_table, resolve_aliases


def distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct embedding texts of the dump, so the encoder sees each text once."""
    dump = resolve_aliases(load_table(spark, tables_dir, "job_dump"))
    return embeddings.distinct_texts(dump.select(fx.embed_text().alias("embed_text")))
