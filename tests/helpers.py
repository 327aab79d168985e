"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def normalize(value):
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, folder: str, sql: str, drop: tuple[str, ...] = ()):
    cols, expected = duckdb_result(folder, sql)
    kept = [c for c in df.columns if c not in drop]
    assert [c.lower() for c in kept] == [c.lower() for c in cols]
    got = as_multiset(df.select(*kept).collect())
    want = as_multiset(expected)
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((want - got).items())[:3], list((got - want).items())[:3])
