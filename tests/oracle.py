"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("company_records", "acquisition_records", "employment_records", "feed_messages", "landing_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in tuple(row)) for row in df.collect()), key=repr)


def rows_of_sql(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} expected; extra {extra}; missing {missing}"
        )
