"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row

LISTENING_TABLES = ("listen_log", "heavy_log", "play_messages", "window_store", "playlists", "playlist_changes", "documents")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in LISTENING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.sql(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, data_dir)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark: {a}\n   sql: {b}"
