"""Cleaning raw dump rows into typed job rows.

All rules are row-local column expressions, so cleaning is one narrow stage
fused with the scan: no shuffle, no Python. Rows are dropped when an arrival,
start or end time is missing or the 1970 epoch placeholder, or when any
measured quantity or integer field does not parse; CPU times that do not parse
become null. Rejected rows can be kept apart with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens import config
from joblens.functions.numbers import is_number, parse_double, parse_long
from joblens.sources.tables import require_columns, resolve_aliases


def valid_date(c: Column | str) -> Column:
    """Present, not empty and not starting with ``1970``; nothing is parsed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & (c != "") & ~c.startswith("1970"), F.lit(False))


def dates_ok(cols: list[str] = config.CHECKED_DATE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & valid_date(c)
    return cond


def floats_ok(cols: list[str] = config.FLOAT_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return cond


def ints_ok(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & parse_long(c).isNotNull()
    return F.coalesce(cond, F.lit(False))


def _raw_int_columns(df: DataFrame) -> list[str]:
    """Integer fields under the names the frame uses (prefixed or plain)."""
    reverse = {dst: src for src, dst in config.RAW_ALIASES.items()}
    present = set(df.columns)
    return [c if c in present else reverse.get(c, c) for c in config.INT_COLUMNS]


def filter_valid_dates(df: DataFrame, cols: list[str] = config.CHECKED_DATE_COLUMNS) -> DataFrame:
    """Keep rows whose checked datetimes are present and not the epoch placeholder."""
    return df.filter(dates_ok(cols))


def _keep_parsed(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Replace columns by their parsed values and keep rows where none is null.

    Values are parsed once in the projection; its ``spark_partition_id()``
    column keeps Catalyst from copying the parse expressions into the filter.
    """
    typed = df.withColumns(parsed).withColumn("__part", F.spark_partition_id())
    cond = F.col("__part") >= 0
    for c in parsed:
        cond = cond & F.col(c).isNotNull()
    return typed.filter(cond).drop("__part")


def cast_strict_float(df: DataFrame, cols: list[str] = config.FLOAT_COLUMNS) -> DataFrame:
    """Parse ``cols`` as doubles, dropping rows where any fails."""
    return _keep_parsed(df, {c: parse_double(c) for c in cols})


def cast_strict_int(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Parse integer fields (float spellings accepted, truncated), dropping failures."""
    df = resolve_aliases(df)
    return _keep_parsed(df, {c: parse_long(c) for c in cols or config.INT_COLUMNS})


def cast_soft_float(df: DataFrame, cols: list[str] = config.SOFT_FLOAT_COLUMNS) -> DataFrame:
    """Parse ``cols`` as doubles; failures become null and every row stays."""
    return df.withColumns({c: parse_double(c) for c in cols})


def kept(df: DataFrame) -> Column:
    """True for raw rows that survive cleaning (works on prefixed or plain names)."""
    return dates_ok() & floats_ok() & ints_ok(_raw_int_columns(df))


def typed_columns(columns: list[str] = config.CLEAN_COLUMNS) -> list[Column]:
    """Projection of the cleaned table from resolved raw text columns."""
    out = []
    for c in columns:
        if c in config.FLOAT_COLUMNS or c in config.SOFT_FLOAT_COLUMNS:
            out.append(parse_double(c).alias(c))
        elif c in config.INT_COLUMNS:
            out.append(parse_long(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def flag_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every raw row typed, with ``reason``: the first cleaning rule it breaks, or null.

    Each field is parsed once, in the projection. A strict field that does not
    parse comes out null, so the rules are read off the typed values: ``dates``
    (a checked datetime missing, empty or the 1970 placeholder), ``float``,
    ``integer``. ``keep`` names extra raw columns to carry along.
    """
    keep = list(keep or [])
    df = resolve_aliases(raw)
    df = require_columns(df, config.REQUIRED_COLUMNS + keep)
    typed = df.select(*typed_columns(), *[F.col(c) for c in keep], dates_ok().alias("__dates"))
    float_bad = F.lit(False)
    for c in config.FLOAT_COLUMNS:
        float_bad = float_bad | F.col(c).isNull()
    int_bad = F.lit(False)
    for c in config.INT_COLUMNS:
        int_bad = int_bad | F.col(c).isNull()
    reason = (F.when(~F.col("__dates"), F.lit("dates")).when(float_bad, F.lit("float"))
              .when(int_bad, F.lit("integer")))
    return typed.withColumn("reason", reason).drop("__dates")


def clean_job_log(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed job rows from raw text rows: resolve aliases, check, filter, cast.

    ``keep`` names extra raw columns (such as ``source_file``) to carry along
    after the cleaned columns; junk columns never reach the output.

    Each field is parsed once, in the projection, and rows are then kept when
    their dates are valid and no strict field came out null. The projection
    carries ``spark_partition_id()``: a non-deterministic column stops Catalyst
    from pushing the filter below the projection, which would copy every parse
    expression into one huge filter condition and parse each field twice.
    """
    keep = list(keep or [])
    df = resolve_aliases(raw)
    df = require_columns(df, config.REQUIRED_COLUMNS + keep)
    typed = df.select(*typed_columns(), *[F.col(c) for c in keep],
                      dates_ok().alias("__dates"), F.spark_partition_id().alias("__part"))
    cond = F.col("__dates") & (F.col("__part") >= 0)
    for c in config.FLOAT_COLUMNS + config.INT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return typed.filter(cond).drop("__dates", "__part")


def rejection_reason(df: DataFrame) -> Column:
    """First cleaning rule a raw row breaks: ``dates``, ``float``, ``integer``; null if kept."""
    return (
        F.when(~dates_ok(), F.lit("dates"))
        .when(~floats_ok(), F.lit("float"))
        .when(~ints_ok(_raw_int_columns(df)), F.lit("integer"))
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with ``source_file``, ``jid`` and the first broken rule."""
    return (
        raw.select("source_file", "jid", rejection_reason(raw).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def rows_per_file(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per dump file: raw rows and rows that survive cleaning."""
    return raw.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept(raw)).alias("n_kept"),
    )


def drop_empty_columns(raw: DataFrame, junk: list[str] = config.JUNK_COLUMNS) -> DataFrame:
    """Columns left after dropping junk and all-null columns, with 1-based positions.

    One aggregation pass counts non-null values of every column; the tiny
    one-row result is unpivoted into ``(column_name, position)`` rows.
    """
    positions = {c: i + 1 for i, c in enumerate(raw.columns)}
    candidates = [c for c in raw.columns if c not in set(junk)]
    counts = raw.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{positions[c]}") for c in candidates])
    stacked = counts.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(positions[c]).cast("bigint").alias("position"),
                    F.col(f"n{positions[c]}").alias("n"),
                )
                for c in candidates
            ])
        ).alias("s")
    )
    return stacked.filter(F.col("s.n") > 0).select("s.column_name", "s.position")
