"""Helpers that compare a Spark result with a DuckDB statement over the same inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = [
    "title_basics",
    "title_akas",
    "title_ratings",
    "title_principals",
    "name_basics",
    "tmdb_docs",
    "rating_updates",
    "rating_archive",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = f"{root}/{table}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    got_cols, got = spark_rows(df)
    exp_cols, exp = duckdb_rows(root, sql)
    assert got_cols == exp_cols
    got_n = [tuple(normal(v) for v in r) for r in got]
    exp_n = [tuple(normal(v) for v in r) for r in exp]
    if ordered:
        assert got_n == exp_n
    else:
        missing = Counter(exp_n) - Counter(got_n)
        extra = Counter(got_n) - Counter(exp_n)
        assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
