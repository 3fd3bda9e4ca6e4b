"""Header checks of raw CSV dump files, kept as a table of physical lines.

A line table holds one row per physical line of each dump file
(``file_name``, ``line_no``, ``line``); line 0 is the header, a plain
comma-separated list of names. These checks run before the expensive CSV
parse, on one short line per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens import config


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``names``, the header split on commas."""
    return lines.filter(F.col("line_no") == 0).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("names")
    )


def _renamer(names: F.Column, src: str, dst: str):
    def rename(x: F.Column) -> F.Column:
        return F.when((x == src) & ~F.array_contains(names, dst), F.lit(dst)).otherwise(x)
    return rename


def _resolved(names: F.Column, aliases: dict[str, str]) -> F.Column:
    """Replace prefixed names by plain ones where the plain name is absent."""
    out = names
    for src, dst in aliases.items():
        out = F.transform(out, _renamer(names, src, dst))
    return out


def resolve_header_aliases(lines: DataFrame,
                           aliases: dict[str, str] = config.RAW_ALIASES) -> DataFrame:
    """One row per header position of every file, with prefixed names resolved.

    Columns: ``file_name``, ``position`` (1-based), ``name``. Repeated names
    stay repeated; case and spaces count as written.
    """
    headers = header_names(lines)
    return headers.select(
        "file_name", F.posexplode(_resolved(F.col("names"), aliases)).alias("pos", "name")
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("position"), "name")


def check_required_columns(lines: DataFrame,
                           required: list[str] = config.REQUIRED_COLUMNS,
                           aliases: dict[str, str] = config.RAW_ALIASES) -> DataFrame:
    """One row per file: ``missing`` required names in required order, and ``ok``."""
    headers = header_names(lines)
    resolved = _resolved(F.col("names"), aliases)
    req = F.array(*[F.lit(c) for c in required])
    missing = F.filter(req, lambda x: ~F.array_contains(resolved, x))
    return headers.select("file_name", missing.alias("missing")).withColumn(
        "ok", F.size("missing") == 0
    )
