"""Comparison of Spark results with DuckDB results of the SQL beside each query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["measurements", "measure_lines", "keyed_records", "kv_lines", "points", "init_centroids", "triples", "labelled_points"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, tuple):
            out.append((2, repr(tuple(f"{x:.6g}" if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_sort_key)


def compare(actual, expected, rel: float = 1e-9) -> str | None:
    """None when the two bags of rows agree within tolerance, else a description."""
    a, e = rows_of(actual), rows_of(expected)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i}: {x!r} != {y!r}"
    return None
