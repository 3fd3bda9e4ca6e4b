"""Raw CSV dump files, every field as text.

Dumps come as monthly CSV files whose headers differ: columns reordered, a
repeated ``elpl``, prefixed ``cr_`` names beside plain ones. One scan of the
lines first reads every file's header (its first line) and finds the files with
records that span lines; headers are checked for the required columns before
anything is parsed. Files are grouped by identical
header, each group is parsed by Spark's CSV reader with a positional schema of
the header's width, and columns are then picked by name (first occurrence of
a repeated name), so no file is ever read by another file's column order.

Parsing keeps text exactly: no trimming, doubled quotes unescaped, quoted
newlines kept. Only a file that has such newlines is read whole by one task;
all others are split. An
unquoted empty field is null while a quoted empty field is ``''`` (the reader's
null marker is set to a character that never occurs in dumps). Records longer
or shorter than their header are flagged by the reader, which keeps their raw
text; longer ones are truncated, or dropped in legacy mode, and shorter ones
padded with nulls.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import config
from joblens.sources.tables import missing_columns

_NULL_MARK = "\u0000"
_CORRUPT = "_record"
# A quoted field, or each part of one between doubled quotes; removing these leaves the separators.
_QUOTED_FIELD = r'"[^"]*"'


def list_files(spark: SparkSession, path: str, glob: str = "*.csv") -> list[str]:
    """Paths of the files under ``path`` matching ``glob``; contents are not read."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(path).select("path"))
    return sorted(r.path for r in listing.collect())


def scan_lines(spark: SparkSession, files: list[str]) -> dict[str, tuple[list[str], bool]]:
    """Per file the names in its header line, and whether any record spans lines.

    A record continues on the next line exactly where a line has an odd number
    of quotes.
    """
    first = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = (spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), "value", first.alias("at"), quotes.alias("quotes"))
             .groupBy("file").agg(F.min_by("value", "at").alias("header"), F.max(F.col("quotes") % 2).alias("odd")).collect())
    by_path = {unquote(urlparse(r.file).path): (r.header.split(","), r.odd == 1) for r in found}
    lines = {f: by_path.get(unquote(urlparse(quote(f, safe=":/")).path)) for f in files}
    if empty := sorted(f for f, x in lines.items() if x is None):
        raise ValueError(f"empty CSV files: {', '.join(empty)}")
    return lines


def check_headers(headers: dict[str, list[str]], required: list[str] = config.REQUIRED_COLUMNS,
                  aliases: dict[str, str] = config.RAW_ALIASES) -> None:
    """Fail naming every file and each required column it lacks."""
    problems = {f: missing_columns(h, required, aliases) for f, h in headers.items()}
    problems = {f: m for f, m in problems.items() if m}
    if problems:
        detail = "; ".join(f"{f.rsplit('/', 1)[-1]}: {', '.join(m)}" for f, m in sorted(problems.items()))
        raise ValueError(f"dump files lack required columns: {detail}")


def _positions(header: list[str], required: list[str], aliases: dict[str, str]) -> dict[str, int]:
    first: dict[str, int] = {}
    for i, name in enumerate(header):
        first.setdefault(name, i)
    for src, dst in aliases.items():
        if dst not in first and src in first:
            first[dst] = first[src]
    return {name: first[name] for name in required}


def field_count(raw: F.Column) -> F.Column:
    """Number of fields of a raw CSV record: separators outside quoted fields, plus one."""
    return F.size(F.split(F.regexp_replace(raw, _QUOTED_FIELD, ""), ",", -1))


def read_csv_dump(spark: SparkSession, path: str, drop_long_records: bool = False,
                  required: list[str] = config.REQUIRED_COLUMNS,
                  aliases: dict[str, str] = config.RAW_ALIASES, glob: str = "*.csv") -> DataFrame:
    """Rows of every CSV dump file under ``path``: ``file_name`` and the required columns as text.

    ``drop_long_records`` drops records with more fields than their header (as
    the legacy build's CSV reader skipped them) instead of truncating them.
    """
    files = list_files(spark, path, glob)
    if not files:
        raise ValueError(f"no CSV files under {path}")
    lines = scan_lines(spark, files)
    check_headers({f: header for f, (header, _) in lines.items()}, required, aliases)
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for f, (header, spans) in lines.items():
        groups[tuple(header), spans].append(f)
    frames = []
    for (header, multi_line), paths in groups.items():
        width = len(header)
        schema = ", ".join(f"`c{i}` string" for i in range(width)) + f", `{_CORRUPT}` string"
        raw = (spark.read.schema(schema)
               .option("header", True).option("multiLine", multi_line)
               .option("escape", '"').option("nullValue", _NULL_MARK)
               .option("columnPruning", False)  # records of another width would go unseen
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
               .csv(paths))
        fields = raw.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.array(*[F.col(f"c{i}") for i in range(width)]).alias("_f"),
            F.col(_CORRUPT),
        )
        if drop_long_records:
            # Spark refuses a CSV query that reads only the corrupt-record
            # column (as a bare count() would); the always-true test on the
            # first field keeps a data column, and so the record parse, in it.
            parsed = F.coalesce(F.length(F.col("_f")[0]), F.lit(0)) >= 0
            fields = fields.filter(parsed & (F.col(_CORRUPT).isNull()
                                             | (field_count(F.col(_CORRUPT)) <= width)))
        pos = _positions(list(header), required, aliases)
        frames.append(fields.select(
            "file_name", *[F.col("_f")[pos[name]].alias(name) for name in required]))
    return reduce(lambda a, b: a.unionByName(b), frames)
