"""Where cabs go and wait between fares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.functions.scalars import id_digest
from cabweather.operators.spatial import with_distance
from cabweather.operators.successors import with_next
from cabweather.plans.common import RunContext

TRIP_VERSION = ["taxi_id", "trip_start_timestamp", "trip_end_timestamp", "unique_key",
                "pickup_community_area", "dropoff_community_area", "pickup_latitude",
                "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
LONGEST_IDLE_MINUTES = 120
LEG = ["from_area", "to_area", "from_latitude", "from_longitude", "to_latitude", "to_longitude"]


def minutes_between(start: str, end: str) -> Column:
    """Minutes between two wall-clock timestamps, whatever the session's time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)").cast("double") / 60


def empty_moves(trips: DataFrame, longest_minutes: float = LONGEST_IDLE_MINUTES) -> DataFrame:
    """Moves from a drop-off to the same cab's next pickup, by community area.

    Repeated and re-priced copies of a trip count once.  A move starts at a known end
    and is over, with the next pickup, less than ``longest_minutes`` later.
    """
    # The cab is in no result, so its digest is enough to tell cabs apart.
    versions = trips.where(F.col("taxi_id").isNotNull()).select(
        id_digest("taxi_id").alias("taxi_id"), *TRIP_VERSION[1:]).distinct()
    linked = with_next(versions, "taxi_id", "trip_start_timestamp", TRIP_VERSION[2:],
                       ["trip_start_timestamp", "pickup_community_area", "pickup_latitude", "pickup_longitude"])
    legs = linked.select(
        F.col("dropoff_community_area").alias("from_area"), F.col("next.pickup_community_area").alias("to_area"),
        F.col("dropoff_latitude").alias("from_latitude"), F.col("dropoff_longitude").alias("from_longitude"),
        F.col("next.pickup_latitude").alias("to_latitude"), F.col("next.pickup_longitude").alias("to_longitude"),
        "trip_end_timestamp", F.col("next.trip_start_timestamp").alias("next_start"))
    idle = legs.withColumn("idle", minutes_between("trip_end_timestamp", "next_start")).where(
        (F.col("idle") >= 0) & (F.col("idle") < longest_minutes))
    # Points are area centres, so distances are needed for few pairs of them.
    pairs = with_distance(
        idle.groupBy(*LEG).agg(F.count(F.lit(1)).alias("n"), F.sum("idle").alias("minutes")),
        ("from_latitude", "from_longitude"), ("to_latitude", "to_longitude"))
    measured = F.when(F.col("distance").isNotNull(), F.col("n"))
    return pairs.groupBy("from_area", "to_area").agg(
        F.sum("n").alias("moves"), (F.sum("minutes") / F.sum("n")).alias("mean_idle_minutes"),
        F.try_divide(F.sum(F.col("distance") * F.col("n")), F.sum(measured)).alias("mean_distance"))


def taxi_empty_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty moves between community areas over all trips of known cabs."""
    return empty_moves(RunContext(spark, tables_dir).trips())


def full_hour(ts: str) -> Column:
    """The start of a wall-clock timestamp's hour, whatever the session's time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def next_full_hour(ts: str) -> Column:
    """The first full hour at or after a wall-clock timestamp."""
    return F.when(full_hour(ts) == F.col(ts), F.col(ts)).otherwise(full_hour(ts) + F.expr("interval 1 hour"))


def waiting_cabs(trips: DataFrame) -> DataFrame:
    """``taxi_id``, ``hour_start`` and ``community_area`` of cabs without a fare at a full hour.

    A cab waits where its latest trip ended, up to two hours after that end, unless another
    of its trips is under way.  Trips that end before they start are left out.
    """
    known = trips.where("taxi_id is not null and trip_end_timestamp >= trip_start_timestamp").select(
        "taxi_id", F.col("trip_start_timestamp").alias("start"), F.col("trip_end_timestamp").alias("end"),
        F.col("dropoff_community_area").alias("area"))
    # At a full hour only the latest end among the trips started by then counts: if it is still
    # to come, the cab is busy.  So one trip stands for all that start between two full hours.
    last = known.groupBy("taxi_id", next_full_hour("start")).agg(
        F.max(F.struct("end", "start", "area")).alias("last")).select("taxi_id", "last.*")
    by_start = Window.partitionBy("taxi_id").orderBy("start")
    so_far = by_start.rowsBetween(Window.unboundedPreceding, 0)
    free = last.select("taxi_id", F.max(F.struct("end", "start", "area")).over(so_far).alias("latest"),
                       F.lead("start").over(by_start).alias("next_start"))
    # Two full hours lie within the two hours after any end.
    first = next_full_hour("latest.end")
    return free.select("taxi_id", F.explode(F.array(first, first + F.expr("interval 1 hour"))).alias("hour_start"),
                       F.col("latest.area").alias("community_area"), "next_start").where(
        "next_start is null or hour_start < next_start").drop("next_start")


def area_waiting_cabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabs waiting at each full hour beside the pickups of that hour, per community area."""
    trips = RunContext(spark, tables_dir).trips()
    place = ["community_area", "hour_start"]
    cabs = trips.withColumn("taxi_id", id_digest("taxi_id"))
    waiting = waiting_cabs(cabs).where("community_area is not null").groupBy(*place).agg(
        F.count(F.lit(1)).alias("waiting_cabs"))
    # Keys are only counted, so their digests are enough to tell them apart.
    pickups = trips.where("pickup_community_area is not null").select(
        F.col("pickup_community_area").alias("community_area"), full_hour("trip_start_timestamp").alias("hour_start"),
        id_digest("unique_key").alias("trip")).distinct().groupBy(*place).agg(F.count("trip").alias("pickups"))
    none = F.lit(0).cast("long")
    return waiting.join(pickups, place, "full").select(
        *place, F.coalesce("waiting_cabs", none).alias("waiting_cabs"), F.coalesce("pickups", none).alias("pickups"))


# Expected-result SQL (DuckDB): every waiting cab is looked up among all of its trips.
AREA_WAITING_CABS_SQL = """
WITH t AS (SELECT DISTINCT taxi_id, trip_start_timestamp AS s, trip_end_timestamp AS e, dropoff_community_area AS area
           FROM taxi_trips WHERE taxi_id IS NOT NULL AND trip_end_timestamp >= trip_start_timestamp),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', e), e + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS full_hour FROM t),
idle AS (SELECT taxi_id, full_hour, area FROM h WHERE full_hour >= e AND full_hour < e + INTERVAL 2 HOUR
         QUALIFY row_number() OVER (PARTITION BY taxi_id, full_hour ORDER BY e DESC, s DESC, area DESC NULLS LAST) = 1),
w AS (SELECT area, full_hour, count(*) AS n FROM idle
      WHERE NOT EXISTS (FROM t WHERE t.taxi_id = idle.taxi_id AND t.s <= idle.full_hour AND t.e > idle.full_hour) GROUP BY ALL),
p AS (SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS full_hour,
             count(DISTINCT unique_key) AS n FROM taxi_trips GROUP BY ALL)
SELECT area AS community_area, full_hour AS hour_start, coalesce(w.n, 0) AS waiting_cabs, coalesce(p.n, 0) AS pickups
FROM w FULL JOIN p USING (area, full_hour) WHERE area IS NOT NULL"""
