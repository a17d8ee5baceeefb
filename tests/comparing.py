"""Comparing DataFrames with rows and with SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import Row

TABLES = ["tickets", "cities", "clicklog", "letor_lines", "volumes", "book_entries", "books",
          "images", "accusations", "mazes", "points", "sequences", "ticket_drop", "clicklog_heldout"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a bag of rows, with the same column names."""
    got = [tuple(r) for r in df.collect()]
    exp = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    a, b = as_bag(got), as_bag(exp)
    assert len(a) == len(b)
    assert a == b
