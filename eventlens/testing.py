"""Compare a job's DataFrame with an independent SQL statement run by DuckDB.

Rows are compared as multisets after normalising values: instants become UTC
microseconds, floats are rounded to 9 significant digits, and column names
and order must match.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ("registered", "app_loaded", "event_log")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("d", v.toordinal())
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if f == 0 or math.isnan(f) or math.isinf(f):
            return f
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str, tables=TABLES):
    """Run ``sql`` with DuckDB over ``<folder>/<table>.parquet`` views; (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Human-readable differences between ``df`` and ``sql``; empty when equal."""
    cols, expected = duckdb_rows(sql, folder)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    got = normalise(df.collect())
    want = normalise(expected)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}")
    return problems
