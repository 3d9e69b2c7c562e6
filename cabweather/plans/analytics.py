"""Route, fare-rate and income analyses over the window's clean trips.

Each job takes a session and the folder holding the input tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.functions.scalars import day_key, hhmm, month_key, second_rate
from cabweather.operators import aggregates as agg
from cabweather.operators.filters import filter_complete_route, max_rate_rule, min_duration_rule
from cabweather.plans.common import (
    CLEAN_TRIPS_SQL,
    EXTRACT_COLUMNS_SQL,
    MONEY_SUM_SQL,
    RunContext,
)
from cabweather.schemas import EXTRACT_COLUMNS, MONEY


def route_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trip count and mean total of every directed route."""
    return agg.route_stats(RunContext(spark, tables_dir, as_of).clean_trips())


def top_routes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` most common directed routes with their mean total."""
    return agg.top_routes(RunContext(spark, tables_dir, as_of).clean_trips(), k)


def taxi_income(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total income of every taxi (a null taxi_id is one group)."""
    return agg.taxi_income(RunContext(spark, tables_dir, as_of).clean_trips())


def top_taxis_by_income(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        k: int = 100) -> DataFrame:
    """The ``k`` taxis with the highest total income."""
    return agg.top_taxis(RunContext(spark, tables_dir, as_of).clean_trips(), k)


def top_taxis_flat(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   k: int = 100) -> DataFrame:
    """The top earners flattened to ``pos, item``: taxi id, then income."""
    top = agg.top_taxis(RunContext(spark, tables_dir, as_of).clean_trips(), k)
    # The ranking window sees only the k rows left after the top-k.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_income"),
                                                   F.asc_nulls_last("taxi_id"))) - 1)
    return agg.flatten_rows(ranked, ["taxi_id", "total_income"])


def trips_of_top_earners(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         k: int = 100) -> DataFrame:
    """All clean trips of the ``k`` top-earning taxis."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    top = agg.top_taxis(trips, k, include_null=False)
    return agg.semi_join_top_taxis(trips, top).select(*EXTRACT_COLUMNS)


def taxi_fare_quartiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Truncated quartiles of trip totals for every taxi."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    return agg.fare_quartiles(trips.where(F.col("taxi_id").isNotNull()))


def top_earner_fare_quartiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              k: int = 100) -> DataFrame:
    """Truncated fare quartiles of the ``k`` top-earning taxis."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    top = agg.top_taxis(trips, k, include_null=False)
    return agg.fare_quartiles(agg.semi_join_top_taxis(trips, top))


def taxi_daily_income(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Income of each taxi on each day it worked."""
    return agg.daily_income(RunContext(spark, tables_dir, as_of).clean_trips())


def taxi_daily_income_quartiles(spark: SparkSession, tables_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Truncated quartiles of each taxi's daily incomes."""
    return agg.daily_income_quartiles(RunContext(spark, tables_dir, as_of).clean_trips())


def approx_daily_income_quartiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                  rel_error: float = 0.01) -> DataFrame:
    """Quartiles of each taxi's daily incomes from a bounded-error sketch,
    for fleets whose exact per-taxi state would not fit in memory."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    daily = agg.daily_income(trips.where(F.col("taxi_id").isNotNull()))
    q = F.percentile_approx("trip_total_daily", list(agg.QUARTILES),
                            agg.approx_accuracy(rel_error)).alias("_q")
    out = daily.groupBy("taxi_id").agg(q)
    return out.select("taxi_id", *[F.col("_q")[i].cast(MONEY).alias(n)
                                   for i, n in enumerate(("q25", "q50", "q75"))])


def second_rate_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          rel_error: float = 0.02) -> DataFrame:
    """Approximate quantiles of cost per second, rank error ``rel_error``."""
    return agg.rate_quantiles(RunContext(spark, tables_dir, as_of).clean_trips(),
                              rel_error=rel_error)


def second_rate_quantiles_exact(spark: SparkSession, tables_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact interpolated quantiles of cost per second."""
    return agg.rate_quantiles(RunContext(spark, tables_dir, as_of).clean_trips(), rel_error=0)


def area_rate_quantiles_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               rel_error: float = 0.02) -> DataFrame:
    """Approximate cost-per-second quantiles per pickup community area."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    return agg.rate_quantiles(trips, rel_error=rel_error, by=["pickup_community_area"])


def monthly_route_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips and total per directed route per start month."""
    trips = filter_complete_route(RunContext(spark, tables_dir, as_of).clean_trips())
    return (trips.withColumn("ym", month_key("trip_start_timestamp"))
            .groupBy("ym", *agg.ROUTE)
            .agg(F.count(F.lit(1)).alias("trips"), agg.money_sum().alias("total")))


def area_hourly_demand(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pickups per community area and hour of day, with mean duration and
    mean cost per second."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    return (trips.withColumn("hour", F.hour("trip_start_timestamp").cast("int"))
            .groupBy("pickup_community_area", "hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_seconds").alias("mean_seconds"),
                 F.avg(second_rate()).alias("mean_rate")))


def company_monthly_income(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Income, trips and active taxis per company (text as stored) per month."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    return (trips.withColumn("ym", month_key("trip_start_timestamp"))
            .groupBy("company", "ym")
            .agg(F.count(F.lit(1)).alias("trips"), agg.money_sum().alias("income"),
                 F.count_distinct("taxi_id").alias("taxis")))


def payment_mix_monthly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips, income and share of the month's trips per payment type."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    per_type = (trips.withColumn("ym", month_key("trip_start_timestamp"))
                .groupBy("ym", "payment_type")
                .agg(F.count(F.lit(1)).alias("trips"), agg.money_sum().alias("income")))
    month_total = F.sum("trips").over(Window.partitionBy("ym"))
    return per_type.withColumn("trip_share", F.col("trips") / month_total)


def taxi_monthly_income(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Income, trips, working days and hours on the meter per taxi per month."""
    trips = RunContext(spark, tables_dir, as_of).clean_trips()
    return (trips.withColumn("ym", month_key("trip_start_timestamp"))
            .groupBy("taxi_id", "ym")
            .agg(F.count(F.lit(1)).alias("trips"), agg.money_sum().alias("income"),
                 F.count_distinct(day_key("trip_start_timestamp")).alias("days"),
                 (F.sum("trip_seconds") / 3600.0).alias("meter_hours")))


def approx_distinct_taxis_monthly(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.02) -> DataFrame:
    """Estimated distinct active taxis per start month over all raw trips."""
    trips = RunContext(spark, tables_dir).trips()
    return (trips.withColumn("ym", month_key("trip_start_timestamp"))
            .groupBy("ym")
            .agg(F.approx_count_distinct("taxi_id", rsd).cast("long").alias("taxis")))


def approx_top_routes(spark: SparkSession, tables_dir: str, support: float = 0.01,
                      error: float = 0.005) -> DataFrame:
    """Heavy-hitter routes over all raw trips.

    Counts are combined map-side per route, so each executor sends one
    partial count per route it saw.  The route counts are stored in the
    checkpoint folder once, and their total fixes the threshold; every
    route above ``support`` of the trips is returned with its exact count,
    cut at the midpoint of the tolerance band.
    """
    trips = filter_complete_route(RunContext(spark, tables_dir).trips())
    counts = trips.groupBy(*agg.ROUTE).agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    n = counts.agg(F.sum("trips")).first()[0] or 0
    threshold = (support - error / 2) * n
    return counts.where(F.col("trips") > F.lit(threshold))


def high_rate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of any date with a real duration that cost more than one unit
    per second."""
    trips = RunContext(spark, tables_dir).trips()
    rate = second_rate()
    return (trips.where(min_duration_rule() & F.col("trip_total").isNotNull() & (rate > 1))
            .select("unique_key", "taxi_id", "trip_start_timestamp", "trip_seconds",
                    "trip_total", rate.alias("second_rate")))


def trip_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's start date, HHMM start time and start month."""
    trips = RunContext(spark, tables_dir).trips()
    return trips.select("unique_key", day_key("trip_start_timestamp").alias("date"),
                        hhmm("trip_start_timestamp").alias("time"),
                        month_key("trip_start_timestamp").alias("ym"))


def trip_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start month, how many raw trips each cleaning rule removes.

    Rules are tested in order, so each row lands in exactly one bucket.
    """
    trips = RunContext(spark, tables_dir).trips()
    bucket = (F.when(F.col("trip_seconds").isNull(), "null_seconds")
              .when(F.col("trip_seconds") <= 60, "short_seconds")
              .when(F.col("trip_total").isNull(), "null_total")
              .when(~max_rate_rule(), "high_rate")
              .otherwise("kept"))
    names = ["null_seconds", "short_seconds", "null_total", "high_rate", "kept"]
    t = trips.select(month_key("trip_start_timestamp").alias("ym"), bucket.alias("b"))
    counts = [F.count(F.when(F.col("b") == n, 1)).alias(n) for n in names]
    return (t.groupBy("ym").agg(F.count(F.lit(1)).alias("rows_total"), *counts)
            .select("ym", "rows_total", *names))


# Expected-result SQL (DuckDB) for the default window; see plans.common.
ROUTE_STATS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT pickup_location, dropoff_location, count(trip_total) AS cnt, avg(trip_total) AS avg_trip_total
FROM clean WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY pickup_location, dropoff_location"""

TOP_ROUTES_SQL = f"""
{ROUTE_STATS_SQL}
ORDER BY cnt DESC, pickup_location, dropoff_location LIMIT 10"""

TAXI_INCOME_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT taxi_id, {MONEY_SUM_SQL} AS total_income FROM clean GROUP BY taxi_id"""

TOP_TAXIS_BY_INCOME_SQL = f"""
{TAXI_INCOME_SQL}
ORDER BY total_income DESC, taxi_id ASC NULLS LAST LIMIT 100"""

TOP_TAXIS_FLAT_SQL = f"""
WITH top AS ({TOP_TAXIS_BY_INCOME_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_income DESC, taxi_id ASC NULLS LAST) - 1 AS r
           FROM top)
SELECT CAST(2 * r AS INTEGER) AS pos, taxi_id AS item FROM ranked
UNION ALL
SELECT CAST(2 * r + 1 AS INTEGER) AS pos, CAST(total_income AS VARCHAR) AS item FROM ranked"""

_TOP_EARNERS_SQL = f"""
SELECT taxi_id FROM ({TAXI_INCOME_SQL}) WHERE taxi_id IS NOT NULL
ORDER BY total_income DESC, taxi_id LIMIT 100"""

TRIPS_OF_TOP_EARNERS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT {EXTRACT_COLUMNS_SQL} FROM clean WHERE taxi_id IN ({_TOP_EARNERS_SQL})"""

_QUARTILES_SQL = """
CAST(trunc(quantile_cont({v}, 0.25)) AS INTEGER) AS percentile_25,
CAST(trunc(quantile_cont({v}, 0.5)) AS INTEGER) AS percentile_50,
CAST(trunc(quantile_cont({v}, 0.75)) AS INTEGER) AS percentile_75"""

TAXI_FARE_QUARTILES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT taxi_id, {_QUARTILES_SQL.format(v="trip_total")}
FROM clean WHERE taxi_id IS NOT NULL GROUP BY taxi_id"""

TOP_EARNER_FARE_QUARTILES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT taxi_id, {_QUARTILES_SQL.format(v="trip_total")}
FROM clean WHERE taxi_id IN ({_TOP_EARNERS_SQL}) GROUP BY taxi_id"""

TAXI_DAILY_INCOME_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT taxi_id, CAST(trip_start_timestamp AS DATE) AS date, {MONEY_SUM_SQL} AS trip_total_daily
FROM clean GROUP BY taxi_id, CAST(trip_start_timestamp AS DATE)"""

TAXI_DAILY_INCOME_QUARTILES_SQL = f"""
WITH daily AS ({TAXI_DAILY_INCOME_SQL})
SELECT taxi_id, {_QUARTILES_SQL.format(v="CAST(trip_total_daily AS DOUBLE)")}
FROM daily GROUP BY taxi_id"""

SECOND_RATE_QUANTILES_EXACT_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}), r AS (SELECT trip_total / trip_seconds AS x FROM clean)
SELECT 0.25::DOUBLE AS probability, quantile_cont(x, 0.25) AS second_rate FROM r
UNION ALL SELECT 0.5::DOUBLE, quantile_cont(x, 0.5) FROM r
UNION ALL SELECT 0.75::DOUBLE, quantile_cont(x, 0.75) FROM r
UNION ALL SELECT 0.9::DOUBLE, quantile_cont(x, 0.9) FROM r
UNION ALL SELECT 0.99::DOUBLE, quantile_cont(x, 0.99) FROM r"""

MONTHLY_ROUTE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT strftime(trip_start_timestamp, '%Y-%m') AS ym, pickup_location, dropoff_location,
       count(*) AS trips, {MONEY_SUM_SQL} AS total
FROM clean WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY 1, 2, 3"""

AREA_HOURLY_DEMAND_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT pickup_community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour, count(*) AS trips,
       avg(trip_seconds) AS mean_seconds, avg(trip_total / trip_seconds) AS mean_rate
FROM clean GROUP BY 1, 2"""

COMPANY_MONTHLY_INCOME_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT company, strftime(trip_start_timestamp, '%Y-%m') AS ym, count(*) AS trips,
       {MONEY_SUM_SQL} AS income, count(DISTINCT taxi_id) AS taxis
FROM clean GROUP BY 1, 2"""

PAYMENT_MIX_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
t AS (SELECT strftime(trip_start_timestamp, '%Y-%m') AS ym, payment_type, count(*) AS trips,
             {MONEY_SUM_SQL} AS income FROM clean GROUP BY 1, 2)
SELECT ym, payment_type, trips, income,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY ym) AS trip_share FROM t"""

TAXI_MONTHLY_INCOME_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT taxi_id, strftime(trip_start_timestamp, '%Y-%m') AS ym, count(*) AS trips,
       {MONEY_SUM_SQL} AS income, count(DISTINCT CAST(trip_start_timestamp AS DATE)) AS days,
       CAST(sum(trip_seconds) AS DOUBLE) / 3600 AS meter_hours
FROM clean GROUP BY 1, 2"""

HIGH_RATE_TRIPS_SQL = """
SELECT unique_key, taxi_id, trip_start_timestamp, trip_seconds, trip_total,
       trip_total / trip_seconds AS second_rate
FROM taxi_trips
WHERE trip_seconds > 60 AND trip_total IS NOT NULL AND trip_total / trip_seconds > 1"""

TRIP_TIME_KEYS_SQL = """
SELECT unique_key, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) * 100 + minute(trip_start_timestamp) AS INTEGER) AS time,
       strftime(trip_start_timestamp, '%Y-%m') AS ym
FROM taxi_trips"""

TRIP_CLEANING_REPORT_SQL = """
WITH b AS (
  SELECT strftime(trip_start_timestamp, '%Y-%m') AS ym,
         CASE WHEN trip_seconds IS NULL THEN 'null_seconds'
              WHEN trip_seconds <= 60 THEN 'short_seconds'
              WHEN trip_total IS NULL THEN 'null_total'
              WHEN trip_total / trip_seconds > 1 THEN 'high_rate'
              ELSE 'kept' END AS b
  FROM taxi_trips)
SELECT ym, count(*) AS rows_total,
       count(*) FILTER (WHERE b = 'null_seconds') AS null_seconds,
       count(*) FILTER (WHERE b = 'short_seconds') AS short_seconds,
       count(*) FILTER (WHERE b = 'null_total') AS null_total,
       count(*) FILTER (WHERE b = 'high_rate') AS high_rate,
       count(*) FILTER (WHERE b = 'kept') AS kept
FROM b GROUP BY ym"""
