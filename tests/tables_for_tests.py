"""DuckDB views over the test tables, and comparing rows of both engines."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "cinemas", "halls", "films", "screenings", "viewers", "tickets", "reviews",
    "ticket_changes", "ticket_uploads", "role_grants",
)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str):
    """Column names and rows of ``sql`` run by DuckDB over the tables of ``folder``."""
    rel = duck_for(folder).execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime, str, int, bool)) or v is None:
        return v
    return tuple(norm(x) for x in v)


def rows_of(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows, expected_columns=None):
    got = df.collect()
    if expected_columns is not None:
        assert df.columns == list(expected_columns)
    assert rows_of(got) == rows_of(expected_rows)
