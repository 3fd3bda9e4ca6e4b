"""Result comparison helpers: multiset equality with float tolerance, NaN = NaN.

Results are compared as lists of plain Python tuples (not pandas frames, which
would turn integer nulls into NaN).
"""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for file in sorted(os.listdir(tables_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _close(a, b, rel):
    if a[0] == "f" and b[0] == "f":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(abs(a[1]), abs(b[1]))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(actual: tuple, expected: tuple, rel: float = 1e-9) -> None:
    """``(columns, rows)`` pairs hold the same columns and multiset of rows."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), (list(acols), list(ecols))
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in erows), key=repr)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df) -> tuple:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
