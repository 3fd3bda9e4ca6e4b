"""Second half of the monthly build: enrich each month's file in place.

The first half leaves files of cleaned jobs whose identifiers are labels, with
the original identifiers beside them. This step adds the roofline features, the
exit state and the embedding of the original text, and drops the originals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import embeddings
from joblens.plans.publish import derive_features
from joblens.session import files_in, remove_own, work_path
from joblens.sources.monthly import read_monthly_folder, write_month_files

# Where a month's file keeps the text that labels stand for.
ORIGINALS = {f: f"{f}_or" for f in config.ID_FEATURES}
ENRICHED_COLUMNS = [c for c in config.RELEASE_COLUMNS if c != "split"]


def enrich_month_files(spark: SparkSession, folder: str, encoder_factory: Callable[[], embeddings.Encoder]) -> DataFrame:
    """Replace the files of ``folder`` by their enriched versions; returns them read back, with ``ym``.

    Files without original identifiers are already enriched and left alone, so
    a run that failed half-way is finished by running it again.
    """
    waiting = [f for f in files_in(spark, folder) if set(ORIGINALS.values()) <= set(spark.read.parquet(f).columns)]
    if waiting:
        # Vectors are kept with their original texts, so they go when the job ends, however it ends.
        vectors = work_path(spark, "vectors")
        try:
            jobs = derive_features(spark.read.parquet(*waiting).withColumn("ym", F.regexp_extract("_metadata.file_name", r"(.*)\.parquet", 1)))
            jobs = jobs.withColumn("embed_text", fx.embed_text(*[ORIGINALS[f] for f in config.EMBED_SOURCE]))
            embeddings.encode_texts(embeddings.distinct_texts(jobs), encoder_factory).write.parquet(vectors)
            enriched = embeddings.attach_embeddings(jobs, spark.read.parquet(vectors))
            write_month_files(enriched.select(*ENRICHED_COLUMNS, "ym"), folder)
        finally:
            remove_own(spark, vectors)
    return read_monthly_folder(spark, folder)
