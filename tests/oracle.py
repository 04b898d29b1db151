"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``base`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, base: str, sql: str, allow_empty: bool = False):
    """Same column names and the same multiset of rows (floats to 6 places)."""
    con = duck(base)
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert list(df.columns) == cols, (df.columns, cols)
    if not allow_empty:
        assert expected, "the oracle returned no rows; an empty match proves nothing"
    e, g = normalise(expected), normalise(got)
    assert len(e) == len(g), (len(e), len(g))
    for a, b in zip(e, g):
        assert a == b, (a, b)
