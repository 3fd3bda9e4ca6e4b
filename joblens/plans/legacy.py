"""The legacy monthly build.

Monthly CSV dumps are read by header name (records with too many fields are
skipped), identifiers are pseudonymized with sequential labels in order of
first appearance *before* cleaning (continuing a stored map when given), then
rows are cleaned, features derived, the original text embedded, and the table
written one Parquet folder per month beside the updated maps. The legacy
tables carry no train/test split (its ``split`` column is null); the baselines
label them by month holdout instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import cleaning, embeddings, pseudonyms
from joblens.plans.publish import derive_features
from joblens.session import checkpoint_dir
from joblens.sources.csv_dump import read_csv_dump
from joblens.sources.monthly import write_monthly


def legacy_monthly_build(spark: SparkSession, csv_folder: str, output_path: str, map_path: str,
                         encoder_factory: Callable[[], embeddings.Encoder],
                         prior_map: DataFrame | None = None) -> str:
    """Build the monthly tables from CSV dumps; returns ``output_path``."""
    raw = read_csv_dump(spark, csv_folder, drop_long_records=True)
    raw = raw.withColumnRenamed("file_name", "source_file")
    checkpoint_dir(spark)
    if prior_map is None:
        labels = pseudonyms.sequential_map(raw)
    else:
        labels = pseudonyms.extend_sequential_map(prior_map, raw)
    labels = labels.checkpoint(eager=True)
    pseudonyms.write_map(labels, map_path)
    anon = label_identifiers(raw.withColumn("source_text", fx.embed_text(*config.EMBED_SOURCE)), labels)
    derived = derive_features(cleaning.clean_job_log(anon, keep=["source_file", "source_text"]))
    derived = derived.withColumn("embed_text", F.col("source_text")).drop("source_text")
    embedded = embeddings.embed(derived, encoder_factory)
    out = embedded.withColumn("split", F.lit(None).cast("string"))
    write_monthly(out.select(*[c for c in config.RELEASE_COLUMNS], "source_file"), output_path)
    return output_path


def label_identifiers(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace identifiers by sequential labels; null values get their own label too."""
    out = raw
    for f in config.ID_FEATURES:
        # A stored map may hold a value, null above all, more than once.
        m = (labels.filter(F.col("feature") == f).groupBy(F.col("value").alias(f"_v_{f}"))
             .agg(F.min("label").alias(f"_l_{f}")))
        out = (out.join(m, out[f].eqNullSafe(m[f"_v_{f}"]), "left")
               .withColumn(f, F.col(f"_l_{f}")).drop(f"_v_{f}", f"_l_{f}"))
    return out
