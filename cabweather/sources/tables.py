"""Typed access to the four input tables of a data folder.

Each table is one Parquet dataset named after the table inside a folder
given by the caller.  Reads declare the schema, so a file that drifted in
type fails loudly instead of silently changing a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabweather.schemas import OBSERVATION_SCHEMA, STATION_SCHEMA, TRIP_SCHEMA

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "weather_observations": OBSERVATION_SCHEMA,
    "weather_stations": STATION_SCHEMA,
    "trip_export_lines": EXPORT_LINE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class TripTables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def trips(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "taxi_trips")

    def observations(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "weather_observations")

    def stations(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "weather_stations")

    def export_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "trip_export_lines")


def scan_query(spark: SparkSession, sql: str, params: dict | None = None,
               **tables: DataFrame) -> DataFrame:
    """Runs a parameterised source query.

    The text names tables in braces (``{trips}``) and parameters with a colon
    (``:start``); both are bound, never pasted into the text.
    """
    return spark.sql(sql, args=params or {}, **tables)
