"""Publish a raw job dump as the analysis-ready job table.

Steps, each a Spark stage or job:

1. clean and type the raw text rows and derive the roofline features, the
   exit state, the duration and the text to embed (from original identifiers);
   the result is staged as Parquet in the shared folder, so the raw dump is
   parsed once and later passes read only the columns and row groups they
   need;
2. pseudonymize identifiers with keyed-hash labels, after checking over the
   distinct values that no two values of a column share a label (the run
   aborts otherwise);
3. find the exact train/test threshold and label every row;
4. encode each distinct text once on the workers;
5. write the 46 published columns in arrival order as Zstd Parquet. When the
   counted vector lookup is small enough to broadcast, rows are range-
   partitioned by arrival *before* the vectors are attached by a broadcast
   join (which keeps the partitioning), so the ~1.5 KB vectors never pass
   through the shuffle; otherwise vectors are joined first and the rows
   range-partitioned afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens import config
from joblens.functions import features as fx
from joblens.operators import cleaning, embeddings, pseudonyms, splits
from joblens.session import remove_own, small_methods, work_path
from joblens.sources.monthly import arrival_ordered, write_ordered


def derive_features(clean: DataFrame) -> DataFrame:
    """Roofline features, exit state, duration and embedding text of cleaned rows."""
    out = clean.withColumns({
        "flops": fx.flops(),
        "mbwidth": fx.mbwidth(),
        "exit_state": fx.exit_state(),
        "duration": F.col("elp"),
        "embed_text": fx.embed_text(*config.EMBED_SOURCE),
    })
    return out.withColumn("opint", fx.opint()).withColumn("pclass", fx.pclass())


def stage(raw: DataFrame, path: str, rejects_path: str | None = None) -> DataFrame:
    """Cleaned, derived rows staged as Parquet, so the raw dump is parsed once.

    All rows are typed and flagged in one pass and written partitioned by
    ``status`` (``kept`` or ``rejected``); the kept rows are read back by
    partition pruning. With
    ``rejects_path``, the rejected rows (source file, job id and first broken
    rule) are copied there from their own partition, without touching the dump
    again.
    """
    spark = raw.sparkSession
    source = [c for c in ("source_file", "file_name") if c in raw.columns][:1]
    flagged = cleaning.flag_rows(raw, keep=source)
    status = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    with small_methods(spark):
        (derive_features(flagged).withColumn("status", status)
         .write.mode("errorifexists").partitionBy("status").parquet(path))
    staged = spark.read.parquet(path)
    if rejects_path is not None:
        (staged.filter(F.col("status") == "rejected")
         .select(*[F.col(c).alias("source_file") for c in source], "jid", "reason")
         .write.mode("errorifexists").parquet(rejects_path))
    return staged.filter(F.col("status") == "kept").drop("status", "reason", *source)


def publish(raw: DataFrame, output_path: str, salt: str,
            encoder_factory: Callable[[], embeddings.Encoder], ratio: float = 0.8,
            dim: int = config.EMBED_DIM, row_group_rows: int = config.ROW_GROUP_ROWS,
            max_broadcast_bytes: int = 256 * 1024 * 1024, rejects_path: str | None = None) -> str:
    """Run the whole publish job on raw text rows; returns ``output_path``.

    ``rejects_path`` also keeps the rows cleaning drops, with their first broken rule.
    """
    # Staged rows and the texts of vectors hold original identifiers, so they go when the job ends, however it ends.
    staging, vectors = (work_path(raw.sparkSession, name) for name in ("staged", "vectors"))
    try:
        _publish(stage(raw, staging, rejects_path), vectors, output_path, salt, encoder_factory, ratio, dim,
                 row_group_rows, max_broadcast_bytes)
    finally:
        remove_own(raw.sparkSession, staging)
        remove_own(raw.sparkSession, vectors)
    return output_path


def _publish(staged: DataFrame, vectors: str, output_path: str, salt: str, encoder_factory: Callable[[], embeddings.Encoder],
             ratio: float, dim: int, row_group_rows: int, max_broadcast_bytes: int) -> None:
    report = pseudonyms.collision_report(pseudonyms.hmac_map(staged, salt))
    pseudonyms.assert_collision_free(report)
    threshold = splits.split_threshold(staged.select("adt"), ratio).collect()[0].threshold
    labelled = splits.label_split(pseudonyms.hmac_pseudonymize(staged, salt), threshold)
    embeddings.encode_texts(embeddings.distinct_texts(staged), encoder_factory, dim).write.parquet(vectors)
    lookup = staged.sparkSession.read.parquet(vectors)
    n_texts = lookup.count()
    lookup_bytes = n_texts * (dim * 4 + 256)
    columns = [c for c in config.RELEASE_COLUMNS if c != "embedding"]
    if lookup_bytes <= max_broadcast_bytes:
        ranged = arrival_ordered(labelled.select(*columns, "embed_text"))
        joined = embeddings.attach_embeddings(ranged, F.broadcast(lookup))
    else:
        joined = arrival_ordered(embeddings.attach_embeddings(labelled, lookup))
    write_ordered(joined.select(*config.RELEASE_COLUMNS, "__tie"), output_path,
                  row_group_rows=row_group_rows)
