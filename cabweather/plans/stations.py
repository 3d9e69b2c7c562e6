"""Nearest-station jobs: trip endpoints, candidate stations and the lookup
from each endpoint to its nearest station."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.operators import endpoints, spatial
from cabweather.operators.filters import filter_element, filter_weather_period
from cabweather.plans.common import CLEAN_TRIPS_SQL, RunContext
from cabweather.schemas import NEAREST_SCHEMA
from cabweather.sources.csv_io import read_csv, write_csv
from cabweather.sources.storage import run_folder, stored_once


def trip_points(ctx: RunContext) -> DataFrame:
    """Distinct known endpoints of the window's clean trips, as points."""
    return spatial.as_points(endpoints.distinct_locations(ctx.clean_trips()))


def box_station_side(ctx: RunContext) -> DataFrame:
    return spatial.as_stations(ctx.box_stations())


def nearest_lookup(ctx: RunContext, degrees: float = spatial.DEFAULT_BAND) -> DataFrame:
    """Each distinct endpoint with its nearest box station within the band."""
    return spatial.nearest_join(trip_points(ctx), box_station_side(ctx), degrees)


def stored_lookup(ctx: RunContext) -> DataFrame:
    """The lookup from endpoint to station, stored for the joins that use it."""
    return stored_once(nearest_lookup(ctx), "station-lookup")


def trip_locations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct known endpoints of the window's clean trips."""
    return endpoints.distinct_locations(RunContext(spark, tables_dir, as_of).clean_trips())


def location_bounding_box(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bounding box of the known endpoints of the window, in one aggregate."""
    points = endpoints.endpoint_points(RunContext(spark, tables_dir, as_of).clean_trips())
    return endpoints.bounding_box(points.where("location is not null"))


def station_candidates_in_band(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               degrees: float = spatial.DEFAULT_BAND) -> DataFrame:
    """Every (endpoint, box station) pair within the band, with distance."""
    ctx = RunContext(spark, tables_dir, as_of)
    pairs = spatial.band_join(trip_points(ctx), box_station_side(ctx), degrees)
    return pairs.select(*spatial.NEAREST_COLUMNS)


def nearest_station_lookup(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           degrees: float = spatial.DEFAULT_BAND,
                           out_dir: str | None = None) -> DataFrame:
    """Store the endpoint-to-nearest-station lookup as CSV and return it."""
    ctx = RunContext(spark, tables_dir, as_of)
    path = os.path.join(run_folder(spark, "nearest-station", out_dir), "nearest_station")
    write_csv(nearest_lookup(ctx, degrees), path)
    return read_csv(spark, path, NEAREST_SCHEMA)


def nearest_station_narrow_band(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                degrees: float = 0.05) -> DataFrame:
    """Nearest box station within a narrow band; many points find none."""
    return nearest_lookup(RunContext(spark, tables_dir, as_of), degrees)


def nearest_station_all_stations(spark: SparkSession, tables_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Nearest station worldwide of every endpoint with coordinates."""
    ctx = RunContext(spark, tables_dir, as_of)
    return spatial.nearest_join_global(trip_points(ctx),
                                       spatial.as_stations(ctx.tables.stations()))


def nearest_station_widening_band(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                  start: float = spatial.DEFAULT_BAND) -> DataFrame:
    """A station for every endpoint, widening the band until one is found."""
    ctx = RunContext(spark, tables_dir, as_of)
    return spatial.nearest_join_widening(trip_points(ctx),
                                         spatial.as_stations(ctx.tables.stations()), start)


def reporting_stations(ctx: RunContext, element: str = "PRCP") -> DataFrame:
    """Box stations with at least one reading of ``element`` in the window."""
    obs = filter_element(filter_weather_period(ctx.observations(), ctx.window, ["id", "element"]),
                         element)
    return ctx.box_stations().join(obs.select("id").distinct(), "id", "left_semi")


def nearest_precip_station(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           degrees: float = spatial.DEFAULT_BAND) -> DataFrame:
    """Nearest box station that reported precipitation in the window."""
    ctx = RunContext(spark, tables_dir, as_of)
    return spatial.nearest_join(trip_points(ctx), spatial.as_stations(reporting_stations(ctx)),
                                degrees)


def station_assignment_summary(spark: SparkSession, tables_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per assigned station: its points, the clean pickups at those points
    and how far the points are."""
    ctx = RunContext(spark, tables_dir, as_of)
    lookup = stored_lookup(ctx)
    per_station = lookup.groupBy("id").agg(
        F.count(F.lit(1)).alias("points"), F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"))
    pickups = (ctx.clean_trips()
               .join(lookup.select("trip_location", "trip_latitude", "trip_longitude", "id"),
                     (F.col("pickup_location") == F.col("trip_location"))
                     & (F.col("pickup_latitude") == F.col("trip_latitude"))
                     & (F.col("pickup_longitude") == F.col("trip_longitude")))
               .groupBy("id").agg(F.count(F.lit(1)).alias("pickups")))
    return (per_station.join(pickups, "id", "left")
            .select("id", "points", F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
                    "max_distance", "mean_distance"))


def trips_with_pickup_station(spark: SparkSession, tables_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each clean trip with the lookup's station of its pickup location text."""
    ctx = RunContext(spark, tables_dir, as_of)
    lookup = stored_once(spatial.station_per_location(nearest_lookup(ctx)).select(
        "trip_location", "name", "id"), "location-stations")
    trips = ctx.clean_trips().select("unique_key", "pickup_location")
    return (trips.join(lookup, F.col("pickup_location") == F.col("trip_location"), "left")
            .select("unique_key", "pickup_location", "trip_location", "name", "id"))


def dropoff_station_lookup(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each clean trip with the nearest box station of its drop-off point."""
    ctx = RunContext(spark, tables_dir, as_of)
    lookup = stored_lookup(ctx).select("trip_location", "trip_latitude", "trip_longitude",
                                       "id", "name", "distance")
    trips = ctx.clean_trips().select("unique_key", "dropoff_location", "dropoff_latitude",
                                     "dropoff_longitude")
    cond = ((F.col("dropoff_location") == F.col("trip_location"))
            & (F.col("dropoff_latitude") == F.col("trip_latitude"))
            & (F.col("dropoff_longitude") == F.col("trip_longitude")))
    return trips.join(lookup, cond, "left").select("unique_key", "dropoff_location", "id",
                                                    "name", "distance")


# Expected-result SQL (DuckDB); see plans.common.
TRIP_LOCATIONS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT pickup_location AS location, pickup_latitude AS latitude, pickup_longitude AS longitude
FROM clean WHERE pickup_location IS NOT NULL
UNION
SELECT dropoff_location, dropoff_latitude, dropoff_longitude FROM clean
WHERE dropoff_location IS NOT NULL"""

LOCATION_BOUNDING_BOX_SQL = f"""
SELECT max(latitude) AS latitude_max, min(latitude) AS latitude_min,
       max(longitude) AS longitude_max, min(longitude) AS longitude_min
FROM ({TRIP_LOCATIONS_SQL})"""
