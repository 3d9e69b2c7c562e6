"""Cutting each taxi's trips into shifts separated by idle gaps.

A shift is a maximal run of trips in which each start is less than the gap
after the previous start.  Time is divided into stretches as long as the gap, so
the trips of a taxi that start in one stretch always share a shift.  They are
summed first, which spreads one busy taxi over many tasks, and shifts are
cut between the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabweather.functions.scalars import id_digest
from cabweather.operators.aggregates import money_sum


def wall_clock_seconds(ts: Column) -> Column:
    """Whole seconds since 1970, computed without any time zone, so a daylight-saving
    change in the session zone never shifts a gap."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def shifts_of(trips: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """One row per shift: ``taxi_id, shift_start, shift_end, trips, income``.

    Taxis are told apart by a short digest of their id until the shifts are cut, as
    the id is longer than the rest of what a trip needs here.
    """
    ts = F.col("trip_start_timestamp")
    stretch = F.floor(wall_clock_seconds(ts) / max(gap_seconds, 1))
    sums = (trips.where(F.col("taxi_id").isNotNull() & ts.isNotNull())
            .groupBy(id_digest("taxi_id").alias("taxi"), stretch.alias("stretch"))
            .agg(F.min(ts).alias("first"), F.max(ts).alias("last"),
                 F.count(F.lit(1)).alias("trips"), money_sum().alias("income")))

    by_taxi = Window.partitionBy("taxi").orderBy("stretch")
    idle = wall_clock_seconds(F.col("first")) - wall_clock_seconds(F.lag("last").over(by_taxi))
    shifts = (sums.withColumn("opens", F.coalesce(idle >= gap_seconds, F.lit(True)))
              .withColumn("shift", F.count_if("opens").over(by_taxi))
              .groupBy("taxi", "shift")
              .agg(F.min("first").alias("shift_start"), F.max("last").alias("shift_end"),
                   F.sum("trips").alias("trips"), money_sum("income").alias("income")))
    # One row per taxi is small enough to look up, so the shifts need not be sorted for the join.
    names = trips.select("taxi_id").where("taxi_id is not null").distinct().select(
        "taxi_id", id_digest("taxi_id").alias("taxi")).hint("shuffle_hash")
    return shifts.join(names, "taxi").select("taxi_id", "shift_start", "shift_end", "trips", "income")
