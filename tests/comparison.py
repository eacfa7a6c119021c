"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

LANDED_TABLES = ["movie_catalog", "viewing_sessions", "author_feed", "book_feed", "review_feed"]


def canonical(value):
    """A hashable, comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else canonical(float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple(sorted((k, canonical(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    result = con.sql(sql)
    return list(result.columns), result.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(row) for row in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, source_dir: str, sql: str) -> None:
    spark_columns, spark_result = spark_rows(df)
    duck_columns, duck_result = duckdb_rows(source_dir, sql)
    assert spark_columns == duck_columns
    left, right = multiset(spark_result), multiset(duck_result)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} SQL rows; "
            f"only in Spark: {only_spark}; only in SQL: {only_duck}"
        )
