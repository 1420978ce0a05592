"""Compare a Spark result with the rows an SQL statement gives in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("app_users", "app_sessions", "app_events", "food_orders")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6f}")
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and the same rows."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n spark {g}\n   sql {w}")
    return len(got)
