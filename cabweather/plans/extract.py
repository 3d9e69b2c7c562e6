"""Extract jobs: the window's plausible trips, the stations around the trip
area and the window's observations at those stations, each stored as CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.operators import endpoints
from cabweather.operators.filters import (
    DEFAULT_AFTER,
    STATION_PAD,
    BoundingBox,
    filter_bbox,
    filter_weather_period,
    plausible,
    plausible_since,
)
from cabweather.plans.common import (
    BOX_STATIONS_SQL,
    CLEAN_TRIPS_SQL,
    EXTRACT_COLUMNS_SQL,
    PLAUSIBLE_SINCE_SQL,
    RunContext,
)
from cabweather.schemas import (
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    STATION_EXTRACT_COLUMNS,
    STATION_EXTRACT_SCHEMA,
    WEATHER_EXTRACT_COLUMNS,
    WEATHER_EXTRACT_SCHEMA,
)
from cabweather.sources.csv_io import read_csv, read_csv_drift, write_csv
from cabweather.sources.storage import run_folder


def trip_extract_name(ctx: RunContext) -> str:
    return f"taxi_trip_{ctx.window.start_text}_{ctx.window.end_text}"


def store_trip_extract(ctx: RunContext, out_dir: str) -> str:
    """Write the window's clean trips as CSV named by the window dates."""
    path = os.path.join(out_dir, trip_extract_name(ctx))
    write_csv(ctx.clean_trips().select(*EXTRACT_COLUMNS), path)
    return path


def extract_clean_trips(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Store the window's plausible trips with ``yr`` as a CSV extract
    (header, backslash escapes) and return the stored rows."""
    ctx = RunContext(spark, tables_dir, as_of)
    path = store_trip_extract(ctx, run_folder(spark, "trip-extract", out_dir))
    return read_csv(spark, path, EXTRACT_SCHEMA)


def extract_clean_trips_whole_end_day(spark: SparkSession, tables_dir: str,
                                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """The trip extract keeping every trip of the window's last day."""
    ctx = RunContext(spark, tables_dir, as_of)
    return ctx.clean_trips(whole_end_day=True).select(*EXTRACT_COLUMNS)


def plausible_trips_since(spark: SparkSession, tables_dir: str,
                          after: str = DEFAULT_AFTER) -> DataFrame:
    """Plausible trips started after a date, with no upper bound."""
    trips = RunContext(spark, tables_dir).trips()
    return plausible_since(trips, after).select(*EXTRACT_COLUMNS)


def coordinate_range(spark: SparkSession, tables_dir: str, after: str = DEFAULT_AFTER) -> DataFrame:
    """Bounding box of both endpoints of plausible trips since a date, in
    one aggregate over one scan."""
    trips = plausible_since(RunContext(spark, tables_dir).trips(), after)
    return endpoints.coordinate_range(trips)


def distinct_pickup_points(spark: SparkSession, tables_dir: str,
                           after: str = DEFAULT_AFTER) -> DataFrame:
    """Distinct pickup triples of plausible trips since a date."""
    trips = plausible_since(RunContext(spark, tables_dir).trips(), after)
    return endpoints.distinct_endpoint(trips, "pickup")


def endpoint_union(spark: SparkSession, tables_dir: str, after: str = DEFAULT_AFTER) -> DataFrame:
    """Set union of pickup and drop-off triples of plausible trips since a date."""
    trips = plausible_since(RunContext(spark, tables_dir).trips(), after)
    return endpoints.endpoint_union(trips)


def box_stations(ctx: RunContext) -> DataFrame:
    return ctx.box_stations().select(*STATION_EXTRACT_COLUMNS)


def extract_box_stations(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Store the stations of the padded trip-area box as a CSV list."""
    ctx = RunContext(spark, tables_dir)
    path = os.path.join(run_folder(spark, "station-extract", out_dir), "weather_station_list")
    write_csv(box_stations(ctx), path)
    return read_csv(spark, path, STATION_EXTRACT_SCHEMA)


def computed_box(trips: DataFrame, after: str = DEFAULT_AFTER) -> BoundingBox:
    """The box of plausible trips since ``after``.  The aggregate returns one
    row of four numbers, which become literals of the station filter."""
    row = endpoints.coordinate_range(plausible(trips.where(
        F.col("trip_start_timestamp") > F.lit(after).cast("timestamp_ntz")))).first()
    return BoundingBox(row["latitude_min"], row["latitude_max"],
                       row["longitude_min"], row["longitude_max"])


def stations_in_computed_box(spark: SparkSession, tables_dir: str, after: str = DEFAULT_AFTER,
                             pad: float = STATION_PAD) -> DataFrame:
    """Stations inside the box computed from the trips, padded by ``pad``."""
    ctx = RunContext(spark, tables_dir)
    box = computed_box(ctx.trips(), after)
    if None in (box.latitude_min, box.latitude_max, box.longitude_min, box.longitude_max):
        return ctx.tables.stations().select(*STATION_EXTRACT_COLUMNS).limit(0)
    return filter_bbox(ctx.tables.stations(), box, pad).select(*STATION_EXTRACT_COLUMNS)


def window_weather(ctx: RunContext) -> DataFrame:
    """The window's observations at box stations, all elements.

    The yearly shards are the calendar years the window touches; the year
    filter and the date range both reach the Parquet scan.  Station ids are
    few, and the size of their table lets Spark broadcast them.
    """
    obs = ctx.observations().where(F.year("date").isin(ctx.window.years))
    obs = filter_weather_period(obs, ctx.window, WEATHER_EXTRACT_COLUMNS)
    ids = box_stations(ctx).select("id")
    return obs.join(ids, "id", "left_semi")


def weather_extract_name(ctx: RunContext) -> str:
    return f"weather_{ctx.window.start_text}_{ctx.window.end_text}"


def write_weather_by_year(weather: DataFrame, path: str) -> None:
    """One CSV extract per calendar year, written by one job."""
    (weather.withColumn("year", F.year("date"))
     .write.mode("overwrite").partitionBy("year")
     .options(header="true", quote='"', escape="\\", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false")
     .csv(path))


def extract_window_weather(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Store the window's box-station observations by yearly shard and
    return the stored rows."""
    ctx = RunContext(spark, tables_dir, as_of)
    path = os.path.join(run_folder(spark, "weather-extract", out_dir), weather_extract_name(ctx))
    write_weather_by_year(window_weather(ctx), path)
    return read_csv(spark, path, WEATHER_EXTRACT_SCHEMA).select(*WEATHER_EXTRACT_COLUMNS)


def weather_year_shards(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Observations of every year the window touches, all columns."""
    ctx = RunContext(spark, tables_dir, as_of)
    # Plain bounds on the date reach the Parquet scan; the year of a date does not.
    first, last = min(ctx.window.years), max(ctx.window.years)
    return ctx.observations().where(F.col("date").between(
        F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date")))


def read_weather_extracts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Yearly weather extracts combined into one table, columns aligned by
    name: the five extract columns typed, then any extra columns as text.
    Every row is kept; a column a file lacks is null for its rows."""
    raw = read_csv_drift(spark, paths, WEATHER_EXTRACT_COLUMNS)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in WEATHER_EXTRACT_SCHEMA.fields]
    extra = [c for c in raw.columns if c not in WEATHER_EXTRACT_COLUMNS]
    return raw.select(*typed, *extra)


# Expected-result SQL (DuckDB); see plans.common.
EXTRACT_CLEAN_TRIPS_SQL = f"SELECT {EXTRACT_COLUMNS_SQL} FROM ({CLEAN_TRIPS_SQL})"

EXTRACT_CLEAN_TRIPS_WHOLE_END_DAY_SQL = f"""
SELECT {EXTRACT_COLUMNS_SQL} FROM (
  SELECT *, CAST(year(trip_start_timestamp) AS INTEGER) AS yr FROM taxi_trips
  WHERE trip_start_timestamp >= TIMESTAMP '2022-08-01 00:00:00'
    AND trip_start_timestamp < TIMESTAMP '2023-10-01 00:00:00'
    AND trip_seconds > 60 AND trip_total / trip_seconds <= 1)"""

PLAUSIBLE_TRIPS_SINCE_SQL = f"SELECT {EXTRACT_COLUMNS_SQL} FROM ({PLAUSIBLE_SINCE_SQL})"

COORDINATE_RANGE_SQL = f"""
WITH t AS ({PLAUSIBLE_SINCE_SQL}),
p AS (SELECT pickup_latitude AS lat, pickup_longitude AS lon FROM t
      UNION ALL SELECT dropoff_latitude, dropoff_longitude FROM t)
SELECT max(lat) AS latitude_max, min(lat) AS latitude_min,
       max(lon) AS longitude_max, min(lon) AS longitude_min FROM p"""

DISTINCT_PICKUP_POINTS_SQL = f"""
SELECT DISTINCT pickup_location AS location, pickup_latitude AS latitude,
       pickup_longitude AS longitude FROM ({PLAUSIBLE_SINCE_SQL})"""

ENDPOINT_UNION_SQL = f"""
WITH t AS ({PLAUSIBLE_SINCE_SQL})
SELECT pickup_location AS location, pickup_latitude AS latitude, pickup_longitude AS longitude FROM t
UNION
SELECT dropoff_location, dropoff_latitude, dropoff_longitude FROM t"""

EXTRACT_BOX_STATIONS_SQL = f"SELECT id, latitude, longitude, state, name FROM ({BOX_STATIONS_SQL})"

STATIONS_IN_COMPUTED_BOX_SQL = f"""
WITH box AS ({COORDINATE_RANGE_SQL})
SELECT id, latitude, longitude, state, name FROM weather_stations, box
WHERE latitude BETWEEN latitude_min - 0.05 AND latitude_max + 0.05
  AND longitude BETWEEN longitude_min - 0.05 AND longitude_max + 0.05"""

EXTRACT_WINDOW_WEATHER_SQL = f"""
SELECT id, date, element, value, time FROM weather_observations
WHERE date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30'
  AND id IN (SELECT id FROM ({BOX_STATIONS_SQL}))"""

WEATHER_YEAR_SHARDS_SQL = "SELECT * FROM weather_observations WHERE year(date) IN (2022, 2023)"
