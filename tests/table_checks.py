"""Compare query results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

from tradelens.sources.tables import RAW_TABLES, table_path


def duck(root_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = table_path(root_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6, ordered=False):
    """Compare row lists as multisets (or in order), floats within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(_norm(x) for x in r)))
        e = sorted(e, key=lambda r: _key(tuple(_norm(x) for x in r)))
    for x, y in zip(a, e):
        assert close(list(x), list(y), rel, abs_tol), f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]
