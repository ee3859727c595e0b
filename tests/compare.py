"""Comparison of Spark results with SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    return value


def normalized(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_matches_sql(df, con, sql: str, ordered: bool = False, digits: int = 9) -> None:
    """The DataFrame equals the SQL result: same columns, same rows (as a multiset)."""
    expected_rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_rel.columns], (
        df.columns, expected_rel.columns)
    got = normalized(df.collect(), digits)
    want = normalized(expected_rel.fetchall(), digits)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"rows got={len(got)} want={len(want)}; extra={extra}; missing={missing}"
