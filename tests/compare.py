"""Comparing a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "raw_transactions",
    "transaction_feed",
    "channel_batches",
    "reload_requests",
    "restated_rows",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    """Exact columns first, then doubles, so near-equal doubles cannot reorder the exact keys."""
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, tuple((0, 0.0) if math.isnan(v) else (1, v) for v in approx)


def _close(a, b, rel: float, cents: bool) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if a == b:
            return True
        tol = max(rel * max(abs(a), abs(b)), 1e-9)
        if cents:
            tol = max(tol, 0.0100001)
        return abs(a - b) <= tol
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, cent_columns: tuple[str, ...] = ()) -> int:
    """Order-insensitive comparison of rows, with a tolerance for doubles.

    Columns named in ``cent_columns`` are rounded ratios; there the engines
    may differ by one cent where the exact value sits on a half cent.
    """
    columns, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    cents = [c in cent_columns for c in columns]
    mismatches = []
    for g, e in zip(got, expected):
        if not all(_close(a, b, rel, cents[i]) for i, (a, b) in enumerate(zip(g, e))):
            mismatches.append((g, e))
    assert not mismatches, mismatches[:5]
    return len(got)
