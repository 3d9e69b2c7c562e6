"""Forecast of hourly pickups, to place cabs ahead of demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.plans.common import CLEAN_TRIPS_SQL, RunContext

# An area's own week counts as much as the city's once an hour of it has this many pickups.
CITY_PICKUPS = 20.0


def hours(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every hour from ``start`` to the last one before ``end``, with its place in the week."""
    ntz = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    every = F.sequence(ntz(start), ntz(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    return spark.range(1).select(F.explode(every).alias("hour_start")).withColumn("slot", week_hour("hour_start"))


def week_hour(ts: str) -> Column:
    """0 for Monday's first hour to 167 for Sunday's last."""
    return F.weekday(ts) * 24 + F.hour(ts)


def weekly_forecast(spark: SparkSession, pickups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``slot`` and ``predicted`` pickups an hour for every area of ``pickups``.

    ``pickups`` has one row per pickup from ``start`` up to ``end``, with its area and
    ``slot``.  An hour of the week takes after the same hour of earlier weeks.  Quiet areas
    have too few pickups to show a week of their own, so each area starts from the city's
    week at its own level, and its counts pull the forecast away as they grow.
    """
    counts = pickups.groupBy("pickup_community_area", "slot").agg(F.count(F.lit(1)).alias("n"))
    weeks = hours(spark, start, end).groupBy("slot").agg(F.count(F.lit(1)).alias("times"))
    n_hours = (end - start).days * 24
    areas = counts.groupBy("pickup_community_area").agg((F.sum("n") / n_hours).alias("level"))
    city = weeks.join(counts.groupBy("slot").agg(F.sum("n").alias("city_n")), "slot", "left")
    # 168 rows: the city's pickups an hour in each slot, as a multiple of its mean.
    mean = F.sum("city_n").over(Window.partitionBy()) / n_hours
    shape = city.select("slot", "times", (F.coalesce("city_n", F.lit(0)) / F.col("times") / mean).alias("shape"))
    slots = (areas.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167)))).join(shape, "slot")
             .join(counts, ["pickup_community_area", "slot"], "left"))
    usual = F.col("level") * F.col("shape")
    predicted = (CITY_PICKUPS + F.coalesce("n", F.lit(0))) / (CITY_PICKUPS / usual + F.col("times"))
    return slots.select("pickup_community_area", "slot", F.when(usual > 0, predicted).otherwise(0.0).alias("predicted"))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast and actual pickups of every area and hour of the window's last month.

    The forecast rests on the months before.  The window ends at midnight of its last
    day, so that day has no hours here.
    """
    ctx = RunContext(spark, tables_dir, as_of)
    split = ctx.window.end.replace(day=1)
    trips = (ctx.clean_trips().where(F.col("pickup_community_area").isNotNull())
             .select("pickup_community_area", "trip_start_timestamp", week_hour("trip_start_timestamp").alias("slot")))
    at_split = F.lit(f"{split} 00:00:00").cast("timestamp_ntz")
    forecast = weekly_forecast(spark, trips.where(F.col("trip_start_timestamp") < at_split), ctx.window.start, split)
    day_and_hour = lambda ts: [F.to_date(ts).alias("day"), F.hour(ts).alias("hour")]
    actual = trips.where(F.col("trip_start_timestamp") >= at_split).groupBy(
        "pickup_community_area", *day_and_hour("trip_start_timestamp")).agg(F.count(F.lit(1)).alias("n"))
    month = hours(spark, split, ctx.window.end).select("*", *day_and_hour("hour_start"))
    return forecast.join(month, "slot").join(actual, ["pickup_community_area", "day", "hour"], "left").select(
        "pickup_community_area", "hour_start", F.coalesce("n", F.lit(0)).cast("long").alias("pickups"), "predicted")


# Expected areas, hours and pickups (DuckDB), without the forecast; see plans.common.
HOURLY_PICKUPS_SQL = f"""
WITH clean AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE pickup_community_area IS NOT NULL),
areas AS (SELECT DISTINCT pickup_community_area FROM clean WHERE trip_start_timestamp < TIMESTAMP '2023-09-01'),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2023-09-01 00:00:00', TIMESTAMP '2023-09-29 23:00:00',
                                        INTERVAL 1 HOUR)) AS hour_start)
SELECT a.pickup_community_area, hour_start, count(c.unique_key) AS pickups
FROM areas a CROSS JOIN hours LEFT JOIN clean c
  ON c.pickup_community_area = a.pickup_community_area AND date_trunc('hour', c.trip_start_timestamp) = hour_start
GROUP BY ALL"""
