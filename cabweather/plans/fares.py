"""Finding rides that cost more than their route used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.functions.scalars import day_key
from cabweather.operators.aggregates import ROUTE, money_sum
from cabweather.operators.filters import filter_complete_route
from cabweather.plans.common import CLEAN_TRIPS_SQL, RunContext
from cabweather.schemas import MONEY


def with_earlier_fares(trips: DataFrame) -> DataFrame:
    """Adds the number and the total of trips on the same route on earlier days, and how each
    trip's total compares with their mean.

    Totals run over one row per route and day, so a busy route is no task of its own.
    """
    dated = filter_complete_route(trips).withColumn("_day", day_key())
    before = Window.partitionBy(*ROUTE).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dated.groupBy(*ROUTE, "_day").agg(F.count(F.lit(1)).alias("n"), money_sum().alias("total"))
               .select(*ROUTE, "_day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier_trips"),
                       F.sum("total").over(before).cast(MONEY).alias("earlier_total")))
    mean = F.try_divide(F.col("earlier_total").cast("double"), F.col("earlier_trips"))
    return dated.join(earlier, [*ROUTE, "_day"]).drop("_day").withColumn(
        "ratio", F.try_divide("trip_total", mean))


def route_fare_audit(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each clean trip's total beside what its route cost on earlier days."""
    return with_earlier_fares(RunContext(spark, tables_dir, as_of).clean_trips()).select(
        "unique_key", "trip_start_timestamp", *ROUTE, "trip_total", "earlier_trips", "earlier_total", "ratio")


# Expected-result SQL (DuckDB); see plans.common.
ROUTE_FARE_AUDIT_SQL = f"""
WITH t AS (SELECT *, CAST(trip_start_timestamp AS DATE) AS day, CAST(trip_total AS DECIMAL(18,2)) AS cents
           FROM ({CLEAN_TRIPS_SQL}) WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL),
e AS (SELECT *, count(*) OVER w AS n, sum(cents) OVER w AS total FROM t
      WINDOW w AS (PARTITION BY pickup_location, dropoff_location ORDER BY day
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT unique_key, trip_start_timestamp, pickup_location, dropoff_location, trip_total, n AS earlier_trips,
       CAST(total AS DECIMAL(18,2)) AS earlier_total,
       trip_total / nullif(CAST(total AS DOUBLE) / nullif(n, 0), 0) AS ratio FROM e"""
