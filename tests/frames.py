"""Comparing query results as bags of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def diff_bags(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when they match)."""
    a, b = rows_of(left), rows_of(right)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"{x}\n   != {y}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
