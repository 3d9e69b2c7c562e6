"""Month-partitioned storage of the window's trips and observations.

A split run replaces its target with one folder per start month.  A
refresh with a later window replaces only the months that window covers.
Output becomes visible when Spark commits the job, so a run stopped part
way leaves no month behind, and running the same split again gives the
same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.functions.scalars import double_columns, month_key, row_fingerprint
from cabweather.plans.common import (
    BOX_STATIONS_SQL,
    CLEAN_TRIPS_SQL,
    EXTRACT_COLUMNS_SQL,
    RunContext,
)
from cabweather.plans.extract import window_weather
from cabweather.schemas import EXTRACT_COLUMNS, WEATHER_EXTRACT_COLUMNS
from cabweather.sources.storage import (
    read_partitioned,
    replace_partitions,
    run_folder,
    write_partitioned,
)

SPLIT_TRIP_COLUMNS = EXTRACT_COLUMNS + ["ym"]
SPLIT_WEATHER_COLUMNS = WEATHER_EXTRACT_COLUMNS + ["ym"]


def trips_by_month(ctx: RunContext) -> DataFrame:
    """The trip extract with ``ym``, the start month."""
    return (ctx.clean_trips().select(*EXTRACT_COLUMNS)
            .withColumn("ym", month_key("trip_start_timestamp")))


def weather_by_month(ctx: RunContext) -> DataFrame:
    """The window's box-station observations with ``ym``."""
    return window_weather(ctx).withColumn("ym", month_key("date"))


def store_trips_by_month(ctx: RunContext, path: str, replace_months_only: bool = False) -> None:
    """Write the window's trips partitioned by start month.

    ``replace_months_only`` keeps months of earlier runs that this window
    does not cover.  A month that it covers but leaves empty is cleared.
    """
    if replace_months_only:
        replace_partitions(trips_by_month(ctx), path, ctx.window.months)
    else:
        write_partitioned(trips_by_month(ctx), path)


def store_weather_by_month(ctx: RunContext, path: str) -> None:
    """Write the window's observations partitioned by month, all years of
    the window in one job so no year erases another."""
    write_partitioned(weather_by_month(ctx), path, "ym")


def read_trips_by_month(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path).select(*SPLIT_TRIP_COLUMNS)


def read_weather_by_month(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path).select(*SPLIT_WEATHER_COLUMNS)


def split_trips_by_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Store the window's clean trips by start month and return the table."""
    ctx = RunContext(spark, tables_dir, as_of)
    path = run_folder(spark, "trips-by-month", out_dir)
    store_trips_by_month(ctx, path)
    return read_trips_by_month(spark, path)


def split_weather_by_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Store the window's box-station observations by month and return them."""
    ctx = RunContext(spark, tables_dir, as_of)
    path = run_folder(spark, "weather-by-month", out_dir)
    store_weather_by_month(ctx, path)
    return read_weather_by_month(spark, path)


def monthly_refresh_keep_months(spark: SparkSession, tables_dir: str,
                                first_as_of="2023-10-15", second_as_of="2023-12-10",
                                out_dir: str | None = None) -> DataFrame:
    """Split one window, then refresh with a later one that replaces only
    its own months; months only the first window covers stay."""
    path = run_folder(spark, "trips-by-month", out_dir)
    store_trips_by_month(RunContext(spark, tables_dir, first_as_of), path)
    store_trips_by_month(RunContext(spark, tables_dir, second_as_of), path,
                         replace_months_only=True)
    return read_trips_by_month(spark, path)


def row_digests(table: DataFrame, key: str = "ym") -> DataFrame:
    """``key`` and ``_row``, a digest of the whole row: all that ``stored_changes`` needs of a table."""
    return table.select(key, row_fingerprint(table.columns, double_columns(table)).alias("_row"))


def stored_changes(before: DataFrame, after: DataFrame, key: str = "ym") -> DataFrame:
    """Rows of each ``key`` in two states of a table, and how many were added and removed.

    Copies count: three equal rows before and one after are two removed.  Columns are in the
    same order in both; a state may also be given as its ``row_digests``.
    """
    before, after = (t if "_row" in t.columns else row_digests(t, key) for t in (before, after))
    signed = before.select(key, "_row", F.lit(-1).alias("_n")).union(after.select(key, "_row", F.lit(1).alias("_n")))
    rows = signed.groupBy(key, "_row").agg(
        F.count_if(F.col("_n") < 0).alias("before"), F.count_if(F.col("_n") > 0).alias("after"))
    change = F.col("after") - F.col("before")
    total = lambda column, name: F.sum(column).cast("long").alias(name)
    return rows.groupBy(key).agg(
        total("before", "rows_before"), total("after", "rows_after"),
        total(F.greatest(change, F.lit(0)), "added"), total(F.greatest(-change, F.lit(0)), "removed"))


def refresh_changes(spark: SparkSession, first_tables: str, second_tables: str, first_as_of, second_as_of,
                    out_dir: str | None = None) -> DataFrame:
    """Stores one refresh of the monthly trips, then a later one from corrected tables, and
    reports per month which rows the second added and removed."""
    folder = run_folder(spark, "refresh-changes", out_dir)
    path, kept = os.path.join(folder, "trips"), os.path.join(folder, "trips_before")
    store_trips_by_month(RunContext(spark, first_tables, first_as_of), path)
    write_partitioned(row_digests(read_trips_by_month(spark, path)), kept)
    store_trips_by_month(RunContext(spark, second_tables, second_as_of), path, replace_months_only=True)
    return stored_changes(read_partitioned(spark, kept), read_trips_by_month(spark, path))


# Expected-result SQL (DuckDB); see plans.common.
SPLIT_TRIPS_BY_MONTH_SQL = f"""
SELECT {EXTRACT_COLUMNS_SQL}, strftime(trip_start_timestamp, '%Y-%m') AS ym
FROM ({CLEAN_TRIPS_SQL})"""

SPLIT_WEATHER_BY_MONTH_SQL = f"""
SELECT id, date, element, value, time, strftime(date, '%Y-%m') AS ym FROM weather_observations
WHERE date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30'
  AND id IN (SELECT id FROM ({BOX_STATIONS_SQL}))"""

MONTHLY_REFRESH_KEEP_MONTHS_SQL = f"""
WITH later AS (
  SELECT *, CAST(year(trip_start_timestamp) AS INTEGER) AS yr FROM taxi_trips
  WHERE trip_start_timestamp BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-11-30 00:00:00'
    AND trip_seconds > 60 AND trip_total / trip_seconds <= 1),
earlier AS ({CLEAN_TRIPS_SQL})
SELECT {EXTRACT_COLUMNS_SQL}, strftime(trip_start_timestamp, '%Y-%m') AS ym FROM later
UNION ALL
SELECT {EXTRACT_COLUMNS_SQL}, strftime(trip_start_timestamp, '%Y-%m') AS ym FROM earlier
WHERE strftime(trip_start_timestamp, '%Y-%m') < '2022-10'"""
