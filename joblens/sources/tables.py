"""Loading named tables and raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joblens import config


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to text, so Parquet and CSV dumps are cleaned alike.

    Strings are left as they are. Floats become their shortest decimal text
    (0.1f reads as ``0.1``). Timestamps become zero-padded ``YYYY-MM-DD
    hh:mm:ss`` text; instants are rendered in UTC whatever the session's time
    zone, so the same dump gives the same text everywhere.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.date_format(c, DATETIME_TEXT).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), c.cast("timestamp_ntz"))
            cols.append(F.date_format(utc, DATETIME_TEXT).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def resolve_aliases(df: DataFrame, aliases: dict[str, str] = config.RAW_ALIASES) -> DataFrame:
    """Rename ``cr_``-prefixed raw columns to their published names.

    A prefixed column is renamed only when the plain name is absent; when both
    exist, the plain column wins and the prefixed one is left untouched.
    """
    present = set(df.columns)
    renames = {src: dst for src, dst in aliases.items() if src in present and dst not in present}
    return df.withColumnsRenamed(renames) if renames else df


def missing_columns(columns: list[str], required: list[str] = config.REQUIRED_COLUMNS,
                    aliases: dict[str, str] = config.RAW_ALIASES) -> list[str]:
    """Required names absent from ``columns`` after alias resolution, in required order."""
    names = set(columns)
    for src, dst in aliases.items():
        if src in names and dst not in names:
            names.add(dst)
    return [c for c in required if c not in names]


def require_columns(df: DataFrame, required: list[str] = config.REQUIRED_COLUMNS,
                    source: str = "input") -> DataFrame:
    """Fail listing every missing required column; otherwise keep exactly those."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
    return df.select(*required)


_FORMATS = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}


def infer_format(path: str) -> str:
    """``csv`` or ``parquet`` from the path's suffix, in any case; anything else fails."""
    lower = path.rstrip("/").lower()
    for suffix, fmt in _FORMATS.items():
        if lower.endswith(suffix):
            return fmt
    raise ValueError(f"cannot tell the format of {path}: use a .csv, .parquet or .pq path or pass fmt")


def scan_dump(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A raw dump as text columns, from CSV files or Parquet, cleaned alike afterwards.

    The format is given or inferred from the suffix. CSV dumps are read by
    :func:`joblens.sources.csv_dump.read_csv_dump` (header names per file, file
    name kept as ``source_file``); Parquet dumps have every column cast to text.
    """
    fmt = (fmt or infer_format(path)).lower()
    if fmt == "csv":
        from joblens.sources.csv_dump import read_csv_dump

        return read_csv_dump(spark, path).withColumnRenamed("file_name", "source_file")
    if fmt == "parquet":
        return as_text(spark.read.parquet(path))
    raise ValueError(f"unknown dump format {fmt!r}: expected csv or parquet")
