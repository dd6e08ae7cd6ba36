"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("decomp_sheet", "variable_map", "product_map", "revenue", "calendar", "spending")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    # Exact columns first, then floats rounded, so tiny float differences never
    # reorder rows that agree on their other columns. Every column gives one
    # entry to each part, whatever its value, so keys always compare.
    exact, approx = [], []
    for v in row:
        if isinstance(v, float):
            exact.append((0, ""))
            approx.append((1, round(v, 4)))
        elif v is None:
            exact.append((0, ""))
            approx.append((0, 0.0))
        else:
            exact.append((2, str(v)))
            approx.append((0, 0.0))
    return exact + approx


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when equal as multisets (floats within tolerance), else a description."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(sa, sb)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return None
