"""Precipitation where and when trips start, and how demand answers to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.functions.scalars import day_key, observation_time, second_rate
from cabweather.operators import spatial
from cabweather.operators.asof import asof_join_sliced
from cabweather.operators.filters import filter_complete_route, filter_element, filter_weather_period
from cabweather.plans.common import RunContext
from cabweather.plans.stations import nearest_lookup, stored_lookup
from cabweather.plans.trip_weather import attach_pickup_station, with_time_keys

PICKUP_POINT = ["pickup_location", "pickup_latitude", "pickup_longitude"]


def station_day_totals(ctx: RunContext) -> DataFrame:
    """``id``, ``date`` and ``total``: precipitation of each box station and day of the
    window that has a value, repeated readings counted once."""
    readings = filter_element(filter_weather_period(ctx.observations(), ctx.window, columns=None))
    return (readings.distinct().join(ctx.box_stations().select("id"), "id", "left_semi")
            .groupBy("id", "date").agg(F.sum("value").alias("total")).where("total is not null"))


def ranked_stations(points: DataFrame, stations: DataFrame, degrees: float = spatial.DEFAULT_BAND) -> DataFrame:
    """Each point with ``ranked``, its stations within the band: nearest first, then by id."""
    pairs = spatial.band_join(points, stations, degrees)
    return pairs.groupBy(*spatial.POINT_KEY).agg(
        F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("ranked"))


def gap_filled_precipitation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Precipitation at every pickup point on each day it was used, from the nearest
    station that reported that day.

    A point's stations are ranked once, and a day's totals are one small map, so a day
    of use looks through its list in place instead of being paired with every station.
    """
    ctx = RunContext(spark, tables_dir, as_of)
    used = (ctx.clean_trips().where(F.col("pickup_location").isNotNull())
            .groupBy(*PICKUP_POINT, day_key().alias("date")).agg(F.count(F.lit(1)).alias("trips")))
    points = used.select(*[F.col(a).alias(b) for a, b in zip(PICKUP_POINT, spatial.POINT_KEY, strict=True)]).distinct()
    ranked = ranked_stations(points, spatial.as_stations(ctx.box_stations()))
    reports = station_day_totals(ctx).groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("id", "total"))).alias("totals"))
    same_point = [F.col(a) == F.col(b) for a, b in zip(PICKUP_POINT, spatial.POINT_KEY, strict=True)]
    found = (used.join(ranked, same_point, "left").join(reports, "date", "left")
             .withColumn("ranked", F.coalesce("ranked", F.array().cast("array<struct<distance:double,id:string>>")))
             .withColumn("place", F.coalesce(F.array_position(F.transform(
                 "ranked", lambda s: F.map_contains_key("totals", s["id"])), True), F.lit(0)))
             .withColumn("station", F.get("ranked", F.col("place").cast("int") - 1)))
    return found.select(
        *PICKUP_POINT, "date", "trips", "station.id", "station.distance",
        F.col("totals")[F.col("station.id")].alias("total"),
        F.when(F.col("place") > 0, F.col("place") - 1).otherwise(F.size("ranked")).cast("long").alias("skipped"))


def trip_last_rain(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last precipitation that each clean trip's station recorded before its start,
    however many days back, also before the window."""
    ctx = RunContext(spark, tables_dir, as_of)
    trips = attach_pickup_station(with_time_keys(ctx.clean_trips()), stored_lookup(ctx)).select(
        "unique_key", "date", "time", "id")
    wet = filter_element(ctx.observations()).where("value > 0").select(
        "id", "date", observation_time("time").alias("time"), F.col("date").alias("rain_date"),
        F.col("value").alias("rain_value"))
    found = asof_join_sliced(trips, wet, ["id"], ["date", "time"], ["rain_date", "rain_value"])
    return found.withColumn("dry_days", F.datediff("date", "rain_date"))


def route_precipitation_response(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips and mean cost per second of every route on wet and on dry days.

    Days of the pickup's station count whether or not the route was driven, so the
    ratio compares trips a day.  Days on which the station reported no total are left out.
    """
    ctx = RunContext(spark, tables_dir, as_of)
    days = station_day_totals(ctx).withColumn("wet", F.col("total") > 0)
    exposure = days.groupBy("id").agg(F.count_if("wet").alias("wet_days"), F.count_if(~F.col("wet")).alias("dry_days"))
    station = spatial.station_per_location(nearest_lookup(ctx)).select("trip_location", "id")
    # Routes by day first: the lookups then meet few rows, however many trips a route has.
    daily = (filter_complete_route(ctx.clean_trips())
             .groupBy("pickup_location", "dropoff_location", day_key().alias("date"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(second_rate()).alias("rates")))
    known = (daily.join(station, F.col("pickup_location") == F.col("trip_location"))
             .join(days.drop("total"), ["id", "date"]))
    on = lambda wet, column: F.sum(F.when(F.col("wet") == wet, F.col(column)))
    trips = lambda wet: F.coalesce(on(wet, "n"), F.lit(0))
    routes = known.groupBy("pickup_location", "dropoff_location", "id").agg(
        trips(True).alias("wet_trips"), trips(False).alias("dry_trips"),
        F.try_divide(on(True, "rates"), on(True, "n")).alias("wet_rate"),
        F.try_divide(on(False, "rates"), on(False, "n")).alias("dry_rate"))
    a_day = lambda kind: F.try_divide(F.col(f"{kind}_trips"), F.col(f"{kind}_days"))
    return routes.join(exposure, "id").select(
        "pickup_location", "dropoff_location", "wet_days", "dry_days", "wet_trips", "dry_trips",
        "wet_rate", "dry_rate", F.try_divide(a_day("wet"), a_day("dry")).alias("demand_ratio"))
