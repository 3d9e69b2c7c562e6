"""Streaming versions of the cleaning, de-duplication, aggregation and
enrichment jobs.

Every job reads its input folder as a file stream, keeps its progress in a
checkpoint folder and writes through a sink that commits each micro-batch
once, so a restart neither loses nor repeats rows.  By default a job
processes everything that has arrived and stops, which suits scheduled
refreshes; with ``every`` it keeps running on a processing-time trigger
once it has caught up.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabweather.functions.dates import DEFAULT_AS_OF, month_window
from cabweather.functions.scalars import double_columns, money, month_key, row_fingerprint
from cabweather.operators import endpoints, spatial
from cabweather.operators.aggregates import ROUTE, money_sum
from cabweather.operators.filters import (
    STATION_BOX,
    clean_trips,
    filter_bbox,
    filter_complete_route,
    filter_weather_period,
    plausible,
)
from cabweather.plans.trip_weather import (
    combined_from_tables,
    readings_lookup,
    window_readings,
)
from cabweather.plans.common import (
    BOX_STATIONS_SQL,
    CLEAN_TRIPS_SQL,
    EXTRACT_COLUMNS_SQL,
    MONEY_SUM_SQL,
    RunContext,
)
from cabweather.schemas import (
    COMBINED_COLUMNS,
    EXTRACT_COLUMNS,
    OBSERVATION_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    WEATHER_EXTRACT_COLUMNS,
)
from cabweather.sources.storage import run_folder, stored_once
from cabweather.sources.tables import table_path
from cabweather.streaming.shifts import shifts_of

SHIFT_GAP = "2 hours"


# Files one micro-batch takes at most, so a large backlog is worked off in
# bounded batches (the availableNow trigger honours it) instead of one.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                 files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """An input table read as a file stream.

    A table stored as a folder of files streams that folder; a table stored
    as a single file streams its folder with a file-name filter, so only
    that table's file is picked up.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "taxi_trips", TRIP_SCHEMA)


def observation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "weather_observations", OBSERVATION_SCHEMA)


def _run(writer, every: str | None, path: str | None = None):
    """Start a stream.  Without ``every`` it processes what has arrived and
    stops; with ``every`` (such as ``"1 minute"``) it keeps running on that
    processing-time trigger after catching up, and the caller stops it
    through ``spark.streams``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(path) if path else writer.trigger(**trigger).start()
    if every:
        query.processAllAvailable()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_table(stream: DataFrame, table: str, checkpoint: str,
                    partition_by: str | None = None, every: str | None = None):
    """Append a stream to a Parquet table; the sink's log makes each batch
    visible exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _run(writer, every, table)


def replace_table_each_batch(stream: DataFrame, table: str, checkpoint: str,
                             mode: str = "complete", every: str | None = None):
    """Keep a table equal to the running result of a stateful aggregate."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _run(stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(write), every)


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    folder = run_folder(spark, name, out_dir)
    return os.path.join(folder, "table"), os.path.join(folder, "_checkpoint")


def distinct_rows(stream: DataFrame, cols: list[str], kept: list[str] | list[Column] | None = None) -> DataFrame:
    """Each distinct row of a stream once, however late its copy arrives.

    Rows are compared in ``cols``; only ``kept`` are passed on, if given.
    """
    return (stream.select(*kept or cols, row_fingerprint(cols, double_columns(stream)).alias("_row"))
            .dropDuplicates(["_row"]).drop("_row"))


def row_place() -> list[Column]:
    """The Parquet file of a row, and its number there from 1."""
    return [F.col("_metadata.file_path").alias("_file"), (F.col("_metadata.row_index") + 1).alias("_number")]


def rows_at(places: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of Parquet files at ``places`` (``row_place``), read where they are.

    The places are kept as one bit a row, so they can be sent to every task.
    """
    spark, bucket = places.sparkSession, F.bitmap_bucket_number("_number").alias("_bucket")
    marks = stored_once(places.groupBy("_file", bucket).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits")), "row-places")
    # Paths are given in URL form, where a plus stands for itself.
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    files = [row.path for row in marks.select(path.alias("path")).distinct().collect()]
    if not files:
        return spark.createDataFrame([], schema)
    bit = F.bitmap_bit_position("_number")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = spark.read.schema(schema).parquet(*files).select("*", *row_place())
    return (rows.select("*", bucket).join(marks, ["_file", "_bucket"])
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1)
            .select(*schema.fieldNames()))


def clean_trip_stream(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Arriving trips cleaned into the window extract; late rows kept."""
    return clean_trips(trips, month_window(as_of)).select(*EXTRACT_COLUMNS)


def stream_clean_trips(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Clean arriving trips into a stored extract table."""
    table, checkpoint = _folders(spark, "stream-clean-trips", out_dir)
    stream = clean_trip_stream(trip_stream(spark, tables_dir), as_of)
    append_to_table(stream, table, checkpoint, every=every)
    return spark.read.parquet(table).select(*EXTRACT_COLUMNS)


def stream_dedupe_trip_rows(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Store each distinct arriving trip row once, however late its copy.

    The de-duplication state keeps a 32-byte digest of every row seen; with
    the RocksDB state store it lives on local disk and in the checkpoint,
    not in memory.  Only digests and the places of rows in their files are moved; each
    batch then copies the rows at the kept places to a folder of its own, which a
    replay after a restart replaces.
    """
    table, checkpoint = _folders(spark, "stream-dedupe", out_dir)
    places = distinct_rows(trip_stream(spark, tables_dir), TRIP_COLUMNS, row_place())

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        rows_at(batch, TRIP_SCHEMA).write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    _run(places.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store_batch), every)
    return spark.read.schema(TRIP_SCHEMA).parquet(table).select(*TRIP_COLUMNS)


def stream_route_counts(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Running trips and total per directed route over plausible arriving trips."""
    table, checkpoint = _folders(spark, "stream-route-counts", out_dir)
    trips = filter_complete_route(plausible(
        trip_stream(spark, tables_dir)))
    counts = trips.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("trips"),
                                       money_sum().alias("total"))
    replace_table_each_batch(counts, table, checkpoint, every=every)
    return spark.read.parquet(table).select(*ROUTE, "trips", "total")


def stream_hourly_pickups(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Pickups and revenue per community area in tumbling one-hour windows."""
    table, checkpoint = _folders(spark, "stream-hourly-pickups", out_dir)
    trips = trip_stream(spark, tables_dir)
    counts = (trips.groupBy(F.window("trip_start_timestamp", "1 hour").alias("w"),
                            "pickup_community_area")
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.sum(money("trip_total")).cast("decimal(18,2)").alias("revenue")))
    replace_table_each_batch(counts.select(F.col("w.start").alias("window_start"),
                                           "pickup_community_area", "trips", "revenue"),
                             table, checkpoint, every=every)
    return spark.read.parquet(table)


def stream_taxi_shifts(spark: SparkSession, tables_dir: str, gap_seconds: int = 7200,
                       out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Shifts of each taxi from the de-duplicated arriving trips.

    The stream stores the taxi, start and total of every distinct trip row of a
    known taxi once; shifts are then cut from the stored rows, so a late trip that
    bridges two shifts merges them correctly.
    """
    table, checkpoint = _folders(spark, "stream-taxi-trips", out_dir)
    stream = distinct_rows(trip_stream(spark, tables_dir).where(F.col("taxi_id").isNotNull()),
                           TRIP_COLUMNS, ["taxi_id", "trip_start_timestamp", "trip_total"])
    append_to_table(stream, table, checkpoint, every=every)
    return shifts_of(spark.read.parquet(table), gap_seconds)


def stream_weather_monthly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Append arriving box-station observations of the window into the
    month-partitioned weather table."""
    table, checkpoint = _folders(spark, "stream-weather-monthly", out_dir)
    ctx = RunContext(spark, tables_dir, as_of)
    ids = filter_bbox(ctx.tables.stations(), STATION_BOX).select("id")
    obs = observation_stream(spark, tables_dir)
    obs = filter_weather_period(obs, ctx.window, WEATHER_EXTRACT_COLUMNS)
    stream = obs.join(ids, "id", "left_semi").withColumn("ym", month_key("date"))
    append_to_table(stream, table, checkpoint, partition_by="ym", every=every)
    return spark.read.parquet(table).select(*WEATHER_EXTRACT_COLUMNS, "ym")


def stream_trip_weather(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None, every: str | None = None) -> DataFrame:
    """Enrich arriving clean trips with the pickup's nearest station and its
    latest same-day precipitation reading, appending to the combined table.

    Each micro-batch is enriched as a batch: its distinct endpoints are
    matched to stations and its trips to the stored readings.  The batch is
    written to its own folder, keyed by batch id, so a batch replayed after
    a restart replaces its earlier attempt instead of adding to it.
    """
    table, checkpoint = _folders(spark, "stream-trip-weather", out_dir)
    ctx = RunContext(spark, tables_dir, as_of)
    stations = spatial.as_stations(ctx.box_stations())
    prepared = readings_lookup(window_readings(ctx))

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        points = spatial.as_points(endpoints.distinct_locations(batch))
        lookup = stored_once(spatial.nearest_join(points, stations), "station-lookup")
        out = combined_from_tables(batch, lookup, prepared=prepared)
        out.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    stream = clean_trip_stream(trip_stream(spark, tables_dir), as_of)
    _run(stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(enrich_batch), every)
    return spark.read.parquet(table).select(*COMBINED_COLUMNS)


# Expected-result SQL (DuckDB) of each stream's final stored result; see plans.common.
STREAM_CLEAN_TRIPS_SQL = f"SELECT {EXTRACT_COLUMNS_SQL} FROM ({CLEAN_TRIPS_SQL})"

STREAM_DEDUPE_TRIP_ROWS_SQL = "SELECT DISTINCT * FROM taxi_trips"

STREAM_ROUTE_COUNTS_SQL = f"""
SELECT pickup_location, dropoff_location, count(*) AS trips, {MONEY_SUM_SQL} AS total
FROM taxi_trips
WHERE trip_seconds > 60 AND trip_total IS NOT NULL AND trip_total / trip_seconds <= 1
  AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY pickup_location, dropoff_location"""

STREAM_HOURLY_PICKUPS_SQL = f"""
SELECT date_trunc('hour', trip_start_timestamp) AS window_start, pickup_community_area,
       count(*) AS trips, {MONEY_SUM_SQL} AS revenue
FROM taxi_trips GROUP BY 1, 2"""

STREAM_TAXI_SHIFTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM taxi_trips WHERE taxi_id IS NOT NULL),
o AS (SELECT taxi_id, trip_start_timestamp AS ts, trip_total,
             lag(trip_start_timestamp) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp) AS prev
      FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) >= 7200 THEN 1 ELSE 0 END)
               OVER (PARTITION BY taxi_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS shift_no
      FROM o)
SELECT taxi_id, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS trips,
       {MONEY_SUM_SQL} AS income
FROM s GROUP BY taxi_id, shift_no"""

STREAM_WEATHER_MONTHLY_SQL = f"""
SELECT id, date, element, value, time, strftime(date, '%Y-%m') AS ym FROM weather_observations
WHERE date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30'
  AND id IN (SELECT id FROM ({BOX_STATIONS_SQL}))"""
