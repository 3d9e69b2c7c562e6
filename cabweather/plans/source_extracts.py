"""The extract run: parameterised source queries over the delivered tables, each
result stored under the name of its window, and a manifest to reconcile them.

Observations are kept as one table per calendar year.  A run opens only the
years its window touches, however many are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import month_window
from cabweather.functions.scalars import money
from cabweather.operators.filters import MAX_RATE, MIN_SECONDS, STATION_BOX
from cabweather.plans.common import BOX_STATIONS_SQL, RunContext
from cabweather.schemas import (
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    MONEY,
    OBSERVATION_SCHEMA,
    STATION_EXTRACT_COLUMNS,
    STATION_EXTRACT_SCHEMA,
    WEATHER_EXTRACT_SCHEMA,
)
from cabweather.sources.csv_io import read_csv, write_csv
from cabweather.sources.storage import run_folder, write_partitioned
from cabweather.sources.tables import scan_query

TRIP_QUERY = f"""
SELECT {", ".join(c for c in EXTRACT_COLUMNS if c != "yr")}, year(trip_start_timestamp) AS yr
FROM {{trips}}
WHERE trip_start_timestamp BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)
  AND trip_seconds > {MIN_SECONDS} AND try_divide(trip_total, trip_seconds) <= {MAX_RATE}"""

STATION_QUERY = f"""
SELECT {", ".join(STATION_EXTRACT_COLUMNS)} FROM {{stations}}
WHERE latitude BETWEEN {STATION_BOX.latitude_min!r}D AND {STATION_BOX.latitude_max!r}D
  AND longitude BETWEEN {STATION_BOX.longitude_min!r}D AND {STATION_BOX.longitude_max!r}D"""

WEATHER_QUERY = """
SELECT id, date, element, value, time FROM {weather}
WHERE date BETWEEN greatest(CAST(:start AS DATE), make_date(:year, 1, 1))
               AND least(CAST(:end AS DATE), make_date(:year, 12, 31))
  AND id IN (SELECT id FROM {stations})"""


def weather_year_path(folder: str, year: int) -> str:
    return os.path.join(folder, f"year={year}")


def store_weather_years(observations: DataFrame, folder: str) -> None:
    """Keeps observations as one Parquet table per calendar year under ``folder``,
    replacing the years that ``observations`` covers.

    Every task writes its own rows of each year, as one task could not take a whole year.
    """
    write_partitioned(observations.withColumn("year", F.year("date")), folder, "year", dynamic=True)


def kept_years(spark: SparkSession, folder: str) -> list[int]:
    """The calendar years that have a table under ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(path)]
    return sorted(int(n[5:]) for n in names if n.startswith("year=") and n[5:].isdigit())


def read_weather_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """The table of one year; without rows if none is kept for it."""
    if year not in kept_years(spark, folder):
        return spark.createDataFrame([], OBSERVATION_SCHEMA)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(weather_year_path(folder, year))


def run_source_queries(trips: DataFrame, stations: DataFrame, weather_folder: str, out_dir: str,
                       as_of) -> DataFrame:
    """Runs the source queries of one window and stores each result as CSV under its name.

    Returns the manifest: one row per extract with the rows and the control total
    found when the stored files are read back.
    """
    spark, window = trips.sparkSession, month_window(as_of)
    bounds = {"start": window.start_text, "end": window.end_text}
    dates = f"{window.start_text}_{window.end_text}"
    box = scan_query(spark, STATION_QUERY, stations=stations)
    extracts = [(f"taxi_trip_{dates}.txt", None, scan_query(spark, TRIP_QUERY, bounds, trips=trips),
                 EXTRACT_SCHEMA, "trip_total")]
    for year in window.years:
        rows = scan_query(spark, WEATHER_QUERY, {**bounds, "year": year},
                          weather=read_weather_year(spark, weather_folder, year), stations=box)
        extracts.append((f"weather_{year}_{dates}.txt", year, rows, WEATHER_EXTRACT_SCHEMA, "value"))
    extracts.append(("weather_station_list.txt", None, box, STATION_EXTRACT_SCHEMA, None))

    manifest = None
    for name, year, rows, schema, amount in extracts:
        path = os.path.join(out_dir, name)
        write_csv(rows, path)
        total = F.sum(money(amount)) if amount else F.lit(None)
        line = read_csv(spark, path, schema).agg(
            F.count(F.lit(1)).alias("records"), total.cast(MONEY).alias("control_total")).select(
            F.lit(name).alias("extract_name"), F.lit(year).cast("int").alias("year"),
            "records", "control_total")
        manifest = line if manifest is None else manifest.union(line)
    return manifest


def source_extract_run(spark: SparkSession, tables_dir: str, as_of="2024-02-15",
                       out_dir: str | None = None) -> DataFrame:
    """Keeps the observations by year, runs the source queries of the window of
    ``as_of`` and returns the manifest of the stored extracts."""
    ctx = RunContext(spark, tables_dir, as_of)
    folder = run_folder(spark, "source-extracts", out_dir)
    weather = os.path.join(folder, "weather_by_year")
    store_weather_years(ctx.observations(), weather)
    return run_source_queries(ctx.trips(), ctx.tables.stations(), weather,
                              os.path.join(folder, "original"), as_of)


# Expected-result SQL (DuckDB) for a run on 2024-02-15; see plans.common.
SOURCE_EXTRACT_RUN_SQL = f"""
WITH trips AS (
  SELECT trip_total FROM taxi_trips
  WHERE trip_start_timestamp BETWEEN TIMESTAMP '2022-12-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
    AND trip_seconds > 60 AND trip_total / trip_seconds <= 1),
weather AS (
  SELECT year(date) AS y, value FROM weather_observations
  WHERE date BETWEEN DATE '2022-12-01' AND DATE '2024-01-31' AND id IN (SELECT id FROM ({BOX_STATIONS_SQL})))
SELECT 'taxi_trip_2022-12-01_2024-01-31.txt' AS extract_name, CAST(NULL AS INTEGER) AS year,
       count(*) AS records, CAST(sum(CAST(trip_total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS control_total
FROM trips
UNION ALL
SELECT 'weather_' || years.y || '_2022-12-01_2024-01-31.txt', CAST(years.y AS INTEGER), count(weather.y),
       CAST(sum(CAST(value AS DECIMAL(18,2))) AS DECIMAL(18,2))
FROM (VALUES (2022), (2023), (2024)) years(y) LEFT JOIN weather ON weather.y = years.y GROUP BY years.y
UNION ALL
SELECT 'weather_station_list.txt', NULL, count(*), NULL FROM ({BOX_STATIONS_SQL})"""
