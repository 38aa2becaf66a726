"""Result comparison for tests: multisets of rows, doubles within a relative tolerance."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_over(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, datetime.datetime):
        return ("t", v.isoformat())
    if isinstance(v, datetime.date):
        return ("t", v.isoformat())
    if v is None:
        return ("",)
    return ("v", v)


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    """Rows equal as multisets (or in order); doubles equal within 1e-9 relative."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns, expected {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"row {i} column {j}: {x!r} != {y!r}\n  got {a}\n  expected {e}"
