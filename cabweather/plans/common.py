"""Shared setup of a job run: the input tables and the run's window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabweather.functions.dates import DEFAULT_AS_OF, MonthWindow, month_window
from cabweather.operators.filters import STATION_BOX, clean_trips, filter_bbox
from cabweather.sources.storage import use_checkpoint_dir
from cabweather.sources.tables import TripTables


class RunContext:
    """One run: a session, a folder of input tables and one ``as_of``.

    The window is derived once from ``as_of`` so every stage of the run
    covers the same months.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 as_of: dt.date | str = DEFAULT_AS_OF):
        self.spark = spark
        use_checkpoint_dir(spark)
        self.tables = TripTables(spark, tables_dir)
        self.window: MonthWindow = month_window(as_of)

    def trips(self) -> DataFrame:
        return self.tables.trips()

    def clean_trips(self, whole_end_day: bool = False) -> DataFrame:
        """The window's plausible trips with ``yr``."""
        return clean_trips(self.tables.trips(), self.window, whole_end_day)

    def box_stations(self) -> DataFrame:
        """Stations inside the padded trip-area box."""
        return filter_bbox(self.tables.stations(), STATION_BOX)

    def observations(self) -> DataFrame:
        return self.tables.observations()


# DuckDB-dialect SQL over the input tables (registered as views under their
# table names) that states what the jobs return for the default run date
# 2023-10-15, whose window is 2022-08-01 to 2023-09-30.  The job modules
# build their expected-result SQL from these pieces.
CLEAN_TRIPS_SQL = """
SELECT *, CAST(year(trip_start_timestamp) AS INTEGER) AS yr FROM taxi_trips
WHERE trip_start_timestamp BETWEEN TIMESTAMP '2022-08-01 00:00:00' AND TIMESTAMP '2023-09-30 00:00:00'
  AND trip_seconds > 60 AND trip_total / trip_seconds <= 1"""

PLAUSIBLE_SINCE_SQL = """
SELECT *, CAST(year(trip_start_timestamp) AS INTEGER) AS yr FROM taxi_trips
WHERE trip_start_timestamp > TIMESTAMP '2022-01-01 00:00:00'
  AND trip_seconds > 60 AND trip_total / trip_seconds <= 1"""

BOX_STATIONS_SQL = """
SELECT * FROM weather_stations
WHERE latitude BETWEEN 41.651921576 - 0.05 AND 42.021223593 + 0.05
  AND longitude BETWEEN -87.913624596 - 0.05 AND -87.530712484 + 0.05"""

MONEY_SUM_SQL = "CAST(SUM(CAST(trip_total AS DECIMAL(18,2))) AS DECIMAL(18,2))"

READING_TIME_SQL = ("COALESCE(CASE WHEN regexp_full_match(trim(time), '[0-9]+') "
                    "THEN TRY_CAST(trim(time) AS INTEGER) END, 1200)")

EXTRACT_COLUMNS_SQL = (
    "unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, "
    "pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area, "
    "fare, tips, tolls, extras, trip_total, payment_type, company, pickup_latitude, "
    "pickup_longitude, pickup_location, dropoff_latitude, dropoff_longitude, dropoff_location, yr")
