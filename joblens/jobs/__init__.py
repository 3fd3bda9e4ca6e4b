"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

Every job reads the tables it needs from ``<tables_dir>/<name>.parquet`` and
returns a DataFrame; jobs whose purpose is to write (maps, rejects, sorted or
monthly output) write under the session's shared checkpoint folder and return
the table read back. Some jobs have a reference SQL text of the same name
(``<job>.sql`` beside this package's modules) stating their result for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name`` over views named like the tables, if any."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
