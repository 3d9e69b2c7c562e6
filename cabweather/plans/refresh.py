"""The rolling refresh: one entry point from raw tables to every stored
table of a window.

A refresh writes a new version of all tables: the month-partitioned trips and
observations as Parquet, the extracts as CSV, the nearest-station lookup and the
combined table.  Later stages read what earlier ones stored, so raw trips are cleaned
once.  A CSV export of the combined table is a job of its own
(``plans.trip_weather.combined_csv_export``).

A finished stage is known by the marker that its committed write leaves.  A run that
was stopped continues with the first unfinished stage.  Only when all stages are
finished is the version published, by one appended row; until then readers see the
version before it, never a mix.  A rerun after that starts a new version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.functions.scalars import observation_time
from cabweather.operators import endpoints, spatial
from cabweather.operators.filters import STATION_BOX, filter_bbox
from cabweather.plans import extract, split
from cabweather.plans.common import RunContext
from cabweather.plans.trip_weather import combined_from_tables
from cabweather.schemas import (
    COMBINED_SCHEMA,
    EXTRACT_COLUMNS,
    NEAREST_SCHEMA,
    STATION_EXTRACT_SCHEMA,
    WEATHER_EXTRACT_COLUMNS,
)
from cabweather.sources.csv_io import read_csv, write_csv
from cabweather.sources.storage import is_complete, read_lookup, run_folder


def _trips(ctx: RunContext, paths: dict[str, str]) -> None:
    split.store_trips_by_month(ctx, paths["trips_by_month"])


def _weather(ctx: RunContext, paths: dict[str, str]) -> None:
    split.store_weather_by_month(ctx, paths["weather_by_month"])


def _trip_extract(ctx: RunContext, paths: dict[str, str]) -> None:
    trips = split.read_trips_by_month(ctx.spark, paths["trips_by_month"])
    write_csv(trips.select(*EXTRACT_COLUMNS), paths["trip_extract"])


def _weather_extract(ctx: RunContext, paths: dict[str, str]) -> None:
    weather = split.read_weather_by_month(ctx.spark, paths["weather_by_month"])
    extract.write_weather_by_year(weather.select(*WEATHER_EXTRACT_COLUMNS), paths["weather_extract"])


def _station_list(ctx: RunContext, paths: dict[str, str]) -> None:
    write_csv(extract.box_stations(ctx), paths["station_list"])


def _nearest_station(ctx: RunContext, paths: dict[str, str]) -> None:
    trips = split.read_trips_by_month(ctx.spark, paths["trips_by_month"])
    stations = read_csv(ctx.spark, paths["station_list"], STATION_EXTRACT_SCHEMA)
    points = spatial.as_points(endpoints.distinct_locations(trips))
    lookup = spatial.nearest_join(points, spatial.as_stations(filter_bbox(stations, STATION_BOX)))
    lookup.write.mode("overwrite").parquet(paths["nearest_station"])


def _combined(ctx: RunContext, paths: dict[str, str]) -> None:
    trips = split.read_trips_by_month(ctx.spark, paths["trips_by_month"])
    lookup = read_lookup(ctx.spark, paths["nearest_station"], NEAREST_SCHEMA)
    weather = split.read_weather_by_month(ctx.spark, paths["weather_by_month"])
    readings = (weather.where(F.col("element") == "PRCP")
                .withColumn("reading_time", observation_time("time")))
    combined_from_tables(trips, lookup, readings).write.mode("overwrite").parquet(paths["combined"])


# In this order; each may read the tables of those before it.
STAGES = {
    "trips_by_month": _trips,
    "weather_by_month": _weather,
    "trip_extract": _trip_extract,
    "weather_extract": _weather_extract,
    "station_list": _station_list,
    "nearest_station": _nearest_station,
    "combined": _combined,
}


def published_versions(spark: SparkSession, out_dir: str) -> list[str]:
    """The published versions under ``out_dir``, oldest first."""
    folder = os.path.join(out_dir, "published")
    if not is_complete(spark, folder):
        return []
    rows = spark.read.schema("number int, version string").parquet(folder).orderBy("number").collect()
    return [row["version"] for row in rows]


def version_paths(ctx: RunContext, out_dir: str, version: str) -> dict[str, str]:
    """Where each table of a version is stored."""
    place = {
        "trips_by_month": ("splitted", "trips"),
        "weather_by_month": ("splitted", "weather"),
        "trip_extract": ("original", extract.trip_extract_name(ctx)),
        "weather_extract": ("original", extract.weather_extract_name(ctx)),
        "station_list": ("original", "weather_station_list"),
        "nearest_station": ("processed", "nearest_station"),
        "combined": ("processed", "trip_weather_combined"),
    }
    return {name: os.path.join(out_dir, "versions", version, *parts) for name, parts in place.items()}


def run_window(spark: SparkSession, tables_dir: str, out_dir: str,
               as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Stores and publishes every table of one window; returns their paths.

    A stopped run is continued if it was for the same window.  Its finished stages keep
    what they read then, so rerun it on the same input tables.
    """
    ctx = RunContext(spark, tables_dir, as_of)
    number = len(published_versions(spark, out_dir)) + 1
    version = f"{number:05d}_{ctx.window.start_text}_{ctx.window.end_text}"
    paths = version_paths(ctx, out_dir, version)
    for name, store in STAGES.items():
        if not is_complete(spark, paths[name]):
            store(ctx, paths)
    spark.createDataFrame([(number, version)], "number int, version string").coalesce(1).write.mode(
        "append").parquet(os.path.join(out_dir, "published"))
    return paths


def published_combined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The combined table of the version published last."""
    version = published_versions(spark, out_dir)[-1]
    return spark.read.schema(COMBINED_SCHEMA).parquet(
        os.path.join(out_dir, "versions", version, "processed", "trip_weather_combined"))


def rolling_refresh_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Run every stage for one window and return the published combined table."""
    folder = run_folder(spark, "rolling-refresh", out_dir)
    run_window(spark, tables_dir, folder, as_of)
    return published_combined(spark, folder)
