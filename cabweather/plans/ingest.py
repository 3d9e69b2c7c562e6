"""Import of raw trip export files into the typed trip schema, with a
quarantine of the lines that cannot be loaded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabweather.plans.common import RunContext
from cabweather.sources.export_lines import (
    column_types,
    good_rows,
    named_fields,
    parse_lines,
    rejected_rows,
    typed_table,
)
from cabweather.sources.storage import run_folder


def ingest_trip_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of every export file as typed trip rows with their file
    and line number.  Spark fails when the input does not exist."""
    return good_rows(parse_lines(RunContext(spark, tables_dir).tables.export_lines()))


def export_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined lines: file, line number, text and reason."""
    return rejected_rows(parse_lines(RunContext(spark, tables_dir).tables.export_lines()))


def export_typed_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Imports export files that come without a schema, and returns their columns.

    Lines are split once and kept; all values then decide each column's type, and the typed
    table is stored as Parquet, columns aligned by name across files.
    """
    folder = run_folder(spark, "typed-import", out_dir)
    split, types = os.path.join(folder, "fields"), os.path.join(folder, "columns")
    named_fields(RunContext(spark, tables_dir).tables.export_lines()).write.mode("overwrite").parquet(split)
    fields = spark.read.parquet(split)
    column_types(fields).write.mode("overwrite").parquet(types)
    found = spark.read.parquet(types)
    typed_table(fields, found).write.mode("overwrite").parquet(os.path.join(folder, "table"))
    return found
