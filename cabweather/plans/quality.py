"""Data quality jobs: repeated rows, key conflicts, observation quality
and per-station daily precipitation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import rolling_window_columns
from cabweather.functions.scalars import month_key, observation_time
from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.operators.filters import filter_weather_period
from cabweather.plans.common import BOX_STATIONS_SQL, READING_TIME_SQL, RunContext
from cabweather.schemas import OBSERVATION_COLUMNS, TRIP_COLUMNS


def dedupe_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip row; revised versions of a key all stay.

    All 23 columns are compared with nulls equal to nulls.  A hot key is
    not a problem here: the shuffle hashes whole rows, not the key.
    """
    return RunContext(spark, tables_dir).trips().select(*TRIP_COLUMNS).distinct()


def trip_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys seen more than once, with their number of distinct versions.

    Rows are first counted per whole row (map-side combined), so each
    distinct version reaches the per-key aggregate once.
    """
    trips = RunContext(spark, tables_dir).trips().select(*TRIP_COLUMNS)
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("unique_key")
            .agg(F.sum("_n").cast("long").alias("rows_seen"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows_seen") > 1))


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: readings, missing values and times,
    quality-flagged rows, and rows repeating an earlier identical row."""
    obs = RunContext(spark, tables_dir).observations().select(*OBSERVATION_COLUMNS)
    per_row = (obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("ym", month_key("date")))
    n = F.col("_n")
    return (per_row.groupBy("id", "ym")
            .agg(F.sum(n).cast("long").alias("readings"),
                 F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).cast("long")
                 .alias("null_values"),
                 F.sum(F.when(F.col("time").isNull(), n).otherwise(0)).cast("long")
                 .alias("null_times"),
                 F.sum(F.when(F.col("qflag").isNotNull(), n).otherwise(0)).cast("long")
                 .alias("flagged"),
                 F.sum(n - 1).cast("long").alias("repeated")))


def station_daily_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily precipitation per station from the raw observations.

    Exact repeats count once.  ``latest_value`` is the value of the reading
    with the greatest time (a missing time counts as noon), ties to the
    greatest value with nulls lowest.
    """
    obs = RunContext(spark, tables_dir).observations()
    prcp = obs.where(F.col("element") == "PRCP").select(*OBSERVATION_COLUMNS).distinct()
    latest = F.max(F.struct(observation_time("time").alias("t"), F.col("value").alias("v")))
    return (prcp.groupBy("id", "date")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"),
                 latest["v"].alias("latest_value")))


def rolling_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window bounds and yearly shards for every trip start date taken as a
    run date."""
    trips = RunContext(spark, tables_dir).trips()
    days = trips.select(F.to_date("trip_start_timestamp").alias("as_of")).distinct()
    cols = rolling_window_columns("as_of")
    return days.select("as_of", *[c.alias(n) for n, c in cols.items()])


def station_element_coverage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per box station and element: on how many days of the window it
    reported, how many readings, its first and last day, and the share of
    the window's days covered.  Shows which stations can actually feed a
    weather match for a given element."""
    ctx = RunContext(spark, tables_dir, as_of)
    obs = filter_weather_period(ctx.observations(), ctx.window, ["id", "date", "element"])
    obs = obs.join(ctx.box_stations().select("id"), "id", "left_semi")
    window_days = (ctx.window.end - ctx.window.start).days + 1
    return (obs.groupBy("id", "element")
            .agg(F.count_distinct("date").alias("days"), F.count(F.lit(1)).alias("readings"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .withColumn("day_share", F.col("days") / F.lit(float(window_days))))


# Expected-result SQL (DuckDB); see plans.common.
DEDUPE_TRIP_ROWS_SQL = "SELECT DISTINCT * FROM taxi_trips"

TRIP_KEY_CONFLICTS_SQL = """
WITH seen AS (SELECT unique_key, count(*) AS rows_seen FROM taxi_trips GROUP BY unique_key
              HAVING count(*) > 1),
versions AS (SELECT unique_key, count(*) AS versions
             FROM (SELECT DISTINCT * FROM taxi_trips) GROUP BY unique_key)
SELECT seen.unique_key, rows_seen, versions FROM seen JOIN versions USING (unique_key)"""

WEATHER_QUALITY_REPORT_SQL = """
WITH o AS (SELECT *, strftime(date, '%Y-%m') AS ym FROM weather_observations),
d AS (SELECT id, ym, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM o) GROUP BY id, ym)
SELECT o.id, o.ym, count(*) AS readings,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE time IS NULL) AS null_times,
       count(*) FILTER (WHERE qflag IS NOT NULL) AS flagged,
       count(*) - any_value(d.distinct_rows) AS repeated
FROM o JOIN d ON o.id = d.id AND o.ym = d.ym GROUP BY o.id, o.ym"""

STATION_DAILY_PRECIPITATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weather_observations WHERE element = 'PRCP'),
t AS (SELECT *, {READING_TIME_SQL} AS t FROM d)
SELECT id, date, count(*) AS readings, sum(value) AS total,
       first(value ORDER BY t DESC, value DESC NULLS LAST) AS latest_value
FROM t GROUP BY id, date"""

ROLLING_WINDOW_BOUNDS_SQL = """
WITH d AS (SELECT DISTINCT CAST(trip_start_timestamp AS DATE) AS as_of FROM taxi_trips),
w AS (SELECT as_of, CAST(date_trunc('month', as_of) - INTERVAL 14 MONTH AS DATE) AS window_start,
             CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS window_end FROM d)
SELECT as_of, window_start, window_end, CAST(year(window_start) AS INTEGER) AS start_year,
       CAST(year(window_end) AS INTEGER) AS end_year FROM w"""

STATION_ELEMENT_COVERAGE_SQL = f"""
SELECT id, element, count(DISTINCT date) AS days, count(*) AS readings,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) / CAST(date_diff('day', DATE '2022-08-01', DATE '2023-09-30') + 1 AS DOUBLE)
         AS day_share
FROM weather_observations
WHERE date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30'
  AND id IN (SELECT id FROM ({BOX_STATIONS_SQL}))
GROUP BY id, element"""
