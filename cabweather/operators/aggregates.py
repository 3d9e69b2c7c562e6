"""Grouped aggregates, quantiles and top-k over trips.

Every grouping is a hash aggregate with a map-side partial step, so a hot
key (one airport location, a busy cab) is combined on each executor before
the shuffle.  Money is summed as decimal(18,2), so 0.70 + 1.30 is 2.00.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabweather.functions.scalars import day_key, money, second_rate, truncate_int
from cabweather.operators.filters import filter_complete_route
from cabweather.schemas import MONEY

QUARTILES = (0.25, 0.5, 0.75)
RATE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
ROUTE = ["pickup_location", "dropoff_location"]


def money_sum(c: str = "trip_total") -> Column:
    """Sum of a money column to the cent, as decimal(18,2)."""
    return F.sum(money(c)).cast(MONEY)


def route_stats(trips: DataFrame) -> DataFrame:
    """Per directed route with both ends known: ``cnt``, the number of
    non-null totals, and ``avg_trip_total``, their mean."""
    return (filter_complete_route(trips)
            .groupBy(*ROUTE)
            .agg(F.count("trip_total").alias("cnt"),
                 F.avg("trip_total").alias("avg_trip_total")))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order (one TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest ``cnt``, ties by the route text."""
    stats = route_stats(trips)
    return top_k(stats, [F.desc("cnt"), F.asc("pickup_location"), F.asc("dropoff_location")], k)


def taxi_income(trips: DataFrame) -> DataFrame:
    """``total_income`` per taxi; a null taxi_id is one group."""
    return trips.groupBy("taxi_id").agg(money_sum().alias("total_income"))


def top_taxis(trips: DataFrame, k: int = 100, include_null: bool = True) -> DataFrame:
    """The ``k`` taxis with the highest income, ties to the smaller id and
    the null group last among equals."""
    income = taxi_income(trips)
    if not include_null:
        income = income.where(F.col("taxi_id").isNotNull())
    return top_k(income, [F.desc("total_income"), F.asc_nulls_last("taxi_id")], k)


def semi_join_top_taxis(trips: DataFrame, top: DataFrame) -> DataFrame:
    """Trips of the given taxis.  ``top`` holds at most k rows, so it is
    broadcast and the trips are not shuffled."""
    return trips.join(F.broadcast(top.select("taxi_id")), "taxi_id", "left_semi")


def fare_quartiles(trips: DataFrame, by: str = "taxi_id") -> DataFrame:
    """Exact interpolated quartiles of ``trip_total`` per taxi, truncated
    toward zero to integers, from one percentile state per group."""
    q = F.percentile(F.col("trip_total").cast("double"), list(QUARTILES)).alias("_q")
    out = trips.groupBy(by).agg(q)
    return out.select(by, *[truncate_int(F.col("_q")[i]).alias(n) for i, n in
                            enumerate(("percentile_25", "percentile_50", "percentile_75"))])


def daily_income(trips: DataFrame) -> DataFrame:
    """``trip_total_daily`` per taxi and start date; idle days have no row."""
    return (trips.withColumn("date", day_key("trip_start_timestamp"))
            .groupBy("taxi_id", "date")
            .agg(money_sum().alias("trip_total_daily")))


def daily_income_quartiles(trips: DataFrame) -> DataFrame:
    """Truncated quartiles of each taxi's daily incomes."""
    daily = daily_income(trips).withColumn("trip_total", F.col("trip_total_daily").cast("double"))
    return fare_quartiles(daily)


def approx_accuracy(rel_error: float) -> int:
    """Sketch accuracy for a rank error bound.

    Spark's quantile sketch keeps its rank error within 1/accuracy of the
    count; the factor 2 leaves room for the rounding of ranks.
    """
    return int(math.ceil(2.0 / rel_error))


def exact_quantiles(df: DataFrame, value: Column, probabilities: list[float]) -> DataFrame:
    """Exact interpolated quantiles of a whole column, as one array ``_q``.

    Equal values are counted first and the counts sorted over many tasks.
    Each task's total places its values in the overall order, so no task sees
    more than its own range.  Nulls are left out; without values all are null.
    """
    counts = df.select(value.alias("v")).where("v is not null").groupBy("v").agg(
        F.count(F.lit(1)).alias("n"))
    ranges = (counts.repartitionByRange("v").withColumn("part", F.spark_partition_id())
              .checkpoint())
    # One row per task, so the running total is small.
    totals = ranges.groupBy("part").agg(F.sum("n").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = totals.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("skip"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v")) + F.col("skip")
    placed = ranges.join(F.broadcast(skipped), "part").select("v", upto.alias("upto"))
    last = (totals.agg(F.sum("held")).first()[0] or 1) - 1

    def at(p: float) -> Column:
        low, share = int(p * last), p * last % 1
        value_at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("v")))
        return value_at(low) * (1 - share) + value_at(math.ceil(p * last)) * share

    return placed.agg(F.array(*map(at, probabilities)).alias("_q"))


def rate_quantiles(trips: DataFrame, probabilities=RATE_PROBABILITIES,
                   rel_error: float = 0.02, by: list[str] | None = None) -> DataFrame:
    """Quantiles of cost per second, one row per probability (and group).

    ``rel_error=0`` gives exact interpolated quantiles; otherwise a
    mergeable sketch with rank error at most ``rel_error`` of the count.
    """
    by = by or []
    rate = second_rate()
    probs = [float(p) for p in probabilities]
    if rel_error == 0 and not by:
        out = exact_quantiles(trips, rate, probs)
    else:
        agg = (F.percentile(rate, probs) if rel_error == 0
               else F.percentile_approx(rate, probs, approx_accuracy(rel_error)))
        out = trips.groupBy(*by).agg(agg.alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                          F.col("_q").alias("second_rate"))
    return (out.select(*by, F.inline(zipped))
            .select(*by, F.col("probability").cast("double"),
                    F.col("second_rate").cast("double")))


def flatten_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Flattens rows, in their order, to one alternating list ``pos, item``
    of the given columns as text.  ``df`` must carry a 0-based ``rank``."""
    items = F.array(*[F.col(c).cast("string") for c in cols])
    n = len(cols)
    exploded = df.select("rank", F.posexplode(items).alias("_i", "item"))
    return exploded.select((F.col("rank") * n + F.col("_i")).cast("int").alias("pos"), "item")
