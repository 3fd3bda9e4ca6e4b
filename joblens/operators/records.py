"""One record per job from a dump that repeats rows and exports jobs again later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(dump: DataFrame, key: str = "jid", file: str = "source_file", end: str = "edt") -> DataFrame:
    """The latest whole row of every job, with ``n_records`` and ``n_versions``.

    The latest row has the greatest source file, then the greatest end time, then
    the greatest other columns in table order; null is below every text. Equal
    records are first counted together, whatever file they came in, which gives
    ``n_versions`` and leaves little to compare for a file that was loaded twice.
    ``n_records`` counts all rows. The maximum of a struct is taken map-side too,
    so a job that holds many rows costs no task more than others.
    """
    others = [c for c in dump.columns if c not in (key, file, end)]
    versions = dump.groupBy(key, end, *others).agg(F.max(file).alias(file), F.count(F.lit(1)).alias("n"))
    latest = versions.groupBy(key).agg(
        F.max(F.struct(file, end, *others)).alias("row"),
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_versions"))
    return latest.select(*[F.col(key) if c == key else F.col(f"row.{c}") for c in dump.columns], "n_records", "n_versions")
