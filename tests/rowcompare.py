"""Compare a Spark result with a SQL result as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same_rows(df, con, sql: str, drop: tuple[str, ...] = ()):
    """The Spark result equals the SQL result as a multiset of rows (same column order)."""
    if drop:
        df = df.drop(*drop)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert df.columns == [c[0] for c in cols], (df.columns, [c[0] for c in cols])
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
