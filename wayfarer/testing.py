"""Helpers for checking a Spark result against a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd

RAW_TABLES = ("web_sessions", "train_accounts", "test_accounts", "destinations",
              "prediction_scores")


def duckdb_result(sql: str, data_dir: str, tables=RAW_TABLES) -> pd.DataFrame:
    """Run ``sql`` in an in-process DuckDB with each raw table as a view."""
    import duckdb
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    """Compare two results as multisets of rows (or in order), floats to 1e-6."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), (
            f"row {i} differs:\n  spark  {x}\n  duckdb {y}")
