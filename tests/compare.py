"""Compare a Spark DataFrame with a DuckDB statement over the same feed tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from martloom.schemas import TABLE_SCHEMAS


def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = f"{sf_dir}/{table}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(con, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: spark={df.columns} sql={cols}"
    got = spark_rows(df)
    if got == expected:
        return ""
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (
        f"rows spark={sum(got.values())} sql={sum(expected.values())}; "
        f"missing={len(list((expected - got).elements()))} extra={len(list((got - expected).elements()))}\n"
        f"  missing e.g. {missing}\n  extra e.g. {extra}"
    )


def same_rows(left, right) -> bool:
    """True when two DataFrames hold the same rows, as multisets."""
    return spark_rows(left) == spark_rows(right)
