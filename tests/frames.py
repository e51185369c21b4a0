"""Helpers to compare a Spark result with rows from DuckDB or from a hand-built expectation."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

RAW_TABLE_NAMES = (
    "gems_stations", "gems_parameters", "gems_samples",
    "wb_sites", "wb_properties", "wb_measurements",
    "glorich_locations", "glorich_parameters", "glorich_hydrochem",
    "param_rules", "trim_limits", "extract_allowlist",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """In-memory DuckDB with every raw table of ``data_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def normalize(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def mismatches(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-6,
               abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two bags of rows, ignoring order; empty when they agree."""
    a, e = normalize(actual), normalize(expected)
    if len(a) != len(e):
        return [f"row counts differ: {len(a)} != {len(e)}"]
    problems = []
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
