"""Shared helpers of the test suite."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from cuadra.schemas import SOURCE_TABLES


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def feed_frame(spark, raws):
    """A feed DataFrame with one line per given raw text, row ids 1..n."""
    base = dt.datetime(2026, 4, 1, 12, 0, 0)
    rows = [(i + 1, base, "test", r) for i, r in enumerate(raws)]
    return spark.createDataFrame(rows, SOURCE_TABLES["payment_feed"])
