"""Work that one task does, and rows that are moved, on small tables made up for the test."""

import datetime as dt
import os
from cabweather.plans import movement, split, stations
from cabweather.plans.common import RunContext
from cabweather.schemas import TRIP_SCHEMA
from cabweather.streaming.shifts import shifts_of


def files_in(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def exchanges(df):
    """The plan's shuffles by key, and what they are keyed by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def made_up_trips(spark):
    return spark.createDataFrame([], TRIP_SCHEMA)


def test_cabs_are_grouped_by_short_keys(spark):
    trips = made_up_trips(spark)
    waiting = movement.waiting_cabs(trips.withColumn("taxi_id", movement.id_digest("taxi_id")))
    assert dict(waiting.dtypes)["taxi_id"] == "binary"
    assert "md5" in movement.empty_moves(trips)._jdf.queryExecution().optimizedPlan().toString()
    assert any("(taxi#" in line for line in exchanges(shifts_of(trips)))


def test_waiting_cabs_are_found_with_two_shuffles(spark):
    hour = lambda h, minute=0, day=1: dt.datetime(2023, 1, day, h, minute)
    rows = [("a", hour(8, 10), hour(8, 40), 1), ("a", hour(8, 10), hour(8, 40), 1),     # the same trip twice
            ("a", hour(8, 20), hour(8, 40), None),               # the later start counts, its area is not known
            ("a", hour(10, 30), hour(11), 2), ("a", hour(12), hour(12), 3),      # over as it starts
            ("a", hour(13, 5), hour(1, 30, 3), 4), ("a", hour(20), hour(20, 10), 5),    # others within a long trip
            ("a", hour(23, 50, 2), hour(23, 55, 2), 6), ("a", hour(5, 0, 3), hour(4, 0, 3), 7),
            ("b", hour(9), None, 8), (None, hour(9), hour(9, 30), 9)]
    trips = spark.createDataFrame(rows, "taxi_id string, trip_start_timestamp timestamp_ntz, "
                                        "trip_end_timestamp timestamp_ntz, dropoff_community_area bigint")
    waiting = movement.waiting_cabs(trips)
    assert len(exchanges(waiting)) == 2                  # by cab and hour, then by cab
    assert sorted(map(tuple, waiting.collect()), key=lambda r: r[1]) == [
        ("a", hour(9), None), ("a", hour(10), None), ("a", hour(11), 2), ("a", hour(12), 3), ("a", hour(13), 3),
        ("a", hour(2, 0, 3), 4), ("a", hour(3, 0, 3), 4)]


def test_pickups_are_counted_by_digests(spark, scratch):
    start = dt.datetime(2023, 1, 1, 8, 10)
    trips = [{"unique_key": key, "trip_start_timestamp": start, "pickup_community_area": area}
             for key, area in [("p", 1), ("p", 1), ("q", 1), ("p", 2), ("q", None)]]
    spark.createDataFrame(trips, TRIP_SCHEMA).write.parquet(os.path.join(scratch, "taxi_trips.parquet"))
    found = movement.area_waiting_cabs(spark, scratch)
    assert not any("unique_key#" in line for line in exchanges(found))
    assert sorted(map(tuple, found.collect())) == [(1, start.replace(minute=0), 0, 2), (2, start.replace(minute=0), 0, 1)]


def test_changes_compare_digests_and_count_copies(spark):
    day = dt.datetime(2023, 1, 1)
    schema = "a string, x double, at timestamp_ntz, ym string"
    before = spark.createDataFrame([("p", 0.0, day, "m")] * 3 + [(None, 1.0, day, "m")], schema)
    after = spark.createDataFrame([("p", -0.0, day, "m"), ("", 1.0, day, "m")], schema)
    changes = split.stored_changes(before, after)
    assert [tuple(r) for r in changes.collect()] == [("m", 4, 2, 1, 3)]
    assert all("_row#" in line or "(ym#" in line for line in exchanges(changes))
    assert not any(" x#" in line for line in exchanges(changes))
