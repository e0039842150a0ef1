"""Compare a Spark result with the same query in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("readings", "stations", "stored_months", "stored_daily")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, row)) for row in rel.fetchall()]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def assert_matches(df, folder: str, sql: str, key: list[str] | None = None, tol: float = 1e-9, loose=()):
    """Rows of ``df`` equal the SQL rows (as multisets, or by ``key``).

    ``loose`` columns may differ by one unit of their last rounded digit
    (near-ties of half-even rounding).
    """
    cols, expected = duckdb_rows(folder, sql)
    got = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    sort_cols = key or cols

    def sk(r):
        return tuple((r[c] is None, str(_norm(r[c]))) for c in sort_cols)

    got.sort(key=sk)
    expected.sort(key=sk)
    bad = []
    for g, e in zip(got, expected):
        for c in cols:
            t = 0.10000001 if c in loose else tol
            if not _close(g[c], e[c], t):
                bad.append((c, g, e))
                break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"
