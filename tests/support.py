"""Helpers shared by the tests: DuckDB views of a data folder and a
row-set comparison tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["taxi_trips", "weather_observations", "weather_stations", "trip_export_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.8g}")
    if isinstance(v, decimal.Decimal):
        return float(round(v, 2))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, expected = rows_of(tuple(r) for r in df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected
