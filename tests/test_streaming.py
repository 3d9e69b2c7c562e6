import os

import pytest
from pyspark.sql import functions as F

from cabweather.plans import analytics, quality
from cabweather.schemas import TRIP_COLUMNS
from cabweather.streaming import jobs
from cabweather.streaming.shifts import shifts_of
from tests.support import assert_same, duck, rows_of


@pytest.fixture()
def arriving(spark, sf001, scratch):
    """A table folder whose trips arrive in two deliveries; the second
    repeats a slice of the first, as a late re-delivery would."""
    trips = spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet"))
    first, second = trips.randomSplit([0.5, 0.5], seed=3)
    second = second.unionByName(first.limit(500))
    folder = os.path.join(scratch, "tables")
    target = os.path.join(folder, "taxi_trips.parquet")
    return first, second, folder, target


def test_clean_trips_stream_survives_restart(spark, arriving, scratch):
    first, second, folder, target = arriving
    out = os.path.join(scratch, "clean")
    first.write.mode("append").parquet(target)
    jobs.stream_clean_trips(spark, folder, out_dir=out)
    second.write.mode("append").parquet(target)
    jobs.stream_clean_trips(spark, folder, out_dir=out)
    result = jobs.stream_clean_trips(spark, folder, out_dir=out)
    expected = analytics.RunContext(spark, folder).clean_trips()
    assert rows_of(tuple(r) for r in result.collect()) == rows_of(
        tuple(r) for r in expected.select(*result.columns).collect())


def test_dedupe_stream_keeps_each_row_once(spark, arriving, scratch):
    first, second, folder, target = arriving
    out = os.path.join(scratch, "dedupe")
    first.write.mode("append").parquet(target)
    jobs.stream_dedupe_trip_rows(spark, folder, out_dir=out)
    second.write.mode("append").parquet(target)
    result = jobs.stream_dedupe_trip_rows(spark, folder, out_dir=out)
    batch = quality.dedupe_trip_rows(spark, folder)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_rows_are_copied_from_their_places(spark, scratch):
    path = os.path.join(scratch, "a b+c%20d")
    rows = spark.range(0, 70_000, 1, 2).selectExpr("id", "repeat('made up ', 3) AS text")
    rows.write.parquet(path)
    stored = spark.read.parquet(path)
    places = stored.where("id % 3 = 0 OR id > 69000").select(*jobs.row_place())
    found = [r.id for r in jobs.rows_at(places, stored.schema).collect()]
    assert sorted(found) == [i for i in range(70_000) if i % 3 == 0 or i > 69_000]
    assert jobs.rows_at(places.limit(0), stored.schema).count() == 0


def test_dedupe_stream_moves_digests_only(spark, sf001):
    moved = jobs.distinct_rows(jobs.trip_stream(spark, sf001), TRIP_COLUMNS, jobs.row_place())
    assert moved.columns == ["_file", "_number"]


def test_stream_aggregates_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(jobs.stream_route_counts(spark, sf001), con, jobs.STREAM_ROUTE_COUNTS_SQL)
    assert_same(jobs.stream_hourly_pickups(spark, sf001), con, jobs.STREAM_HOURLY_PICKUPS_SQL)
    assert_same(jobs.stream_taxi_shifts(spark, sf001), con, jobs.STREAM_TAXI_SHIFTS_SQL)
    assert_same(jobs.stream_weather_monthly(spark, sf001), con, jobs.STREAM_WEATHER_MONTHLY_SQL)


def test_shifts_cross_hour_and_day_boundaries(spark):
    rows = [("a", "2023-01-01 22:30:00", 1.0), ("a", "2023-01-02 00:15:00", 2.0),
            ("a", "2023-01-02 02:15:00", 3.0), ("a", "2023-01-02 03:00:00", None),
            ("b", "2023-01-02 03:00:00", 4.0), ("b", "2023-01-02 03:00:00", 5.0)]
    df = (spark.createDataFrame(rows, "taxi_id string, ts string, trip_total double")
          .select("taxi_id", F.col("ts").cast("timestamp_ntz").alias("trip_start_timestamp"),
                  "trip_total"))
    got = sorted((r.taxi_id, str(r.shift_start), str(r.shift_end), r.trips, str(r.income))
                 for r in shifts_of(df).collect())
    assert got == [("a", "2023-01-01 22:30:00", "2023-01-02 00:15:00", 2, "3.00"),
                   ("a", "2023-01-02 02:15:00", "2023-01-02 03:00:00", 2, "3.00"),
                   ("b", "2023-01-02 03:00:00", "2023-01-02 03:00:00", 2, "9.00")]


def test_shift_gaps_ignore_the_session_time_zone(spark):
    # Wall-clock times across the 2023-03-12 daylight-saving change in Chicago.
    rows = [("a", "2023-03-12 01:30:00", 1.0), ("a", "2023-03-12 03:29:00", 1.0),
            ("a", "2023-03-12 05:29:00", 1.0)]
    df = (spark.createDataFrame(rows, "taxi_id string, ts string, trip_total double")
          .select("taxi_id", F.col("ts").cast("timestamp_ntz").alias("trip_start_timestamp"),
                  "trip_total"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = sorted((str(r.shift_start), r.trips) for r in shifts_of(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2023-03-12 01:30:00", 2), ("2023-03-12 05:29:00", 1)]


@pytest.mark.parametrize("gap", [600, 5000, 100_000])
def test_shifts_of_other_gaps_match_sql(spark, sf001, gap):
    trips = spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet")).distinct()
    assert_same(shifts_of(trips, gap), duck(sf001), jobs.STREAM_TAXI_SHIFTS_SQL.replace("7200", str(gap)))


def test_shifts_with_equal_starts_and_unknown_values(spark, scratch):
    rows = [("a", "2023-01-01 01:59:59.9", None), ("a", "2023-01-01 01:59:59.9", None), ("a", "2023-01-01 02:00:00", 1.0),
            ("a", None, 2.0), (None, "2023-01-01 02:00:00", 3.0), ("b", None, 4.0)]
    spark.createDataFrame(rows, "taxi_id string, ts string, trip_total double").selectExpr(
        "taxi_id", "cast(ts as timestamp_ntz) as trip_start_timestamp", "trip_total").write.parquet(scratch + "/trips")
    trips = spark.read.parquet(scratch + "/trips")
    cut = lambda gap: sorted((r.taxi_id, r.trips, r.income and str(r.income)) for r in shifts_of(trips, gap).collect())
    assert cut(0) == cut(1) == [("a", 1, "1.00"), ("a", 2, None)]
    assert cut(2) == [("a", 3, "1.00")]
    plan = shifts_of(trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2          # the trips, and the ids of their taxis


def test_continuous_trigger_catches_up_and_keeps_running(spark, sf001, scratch):
    out = os.path.join(scratch, "continuous")
    result = jobs.stream_clean_trips(spark, sf001, out_dir=out, every="1 second")
    try:
        running = [q for q in spark.streams.active if q.isActive]
        assert running
        expected = analytics.RunContext(spark, sf001).clean_trips()
        assert result.count() == expected.count()
    finally:
        for q in spark.streams.active:
            q.stop()


def test_rows_a_microsecond_apart_have_different_fingerprints(spark):
    import datetime as dt

    from cabweather.streaming.jobs import row_fingerprint

    rows = [(dt.datetime(2023, 1, 1, 0, 0, 0, k),) for k in (1, 2, 2)]
    for kind in ("timestamp_ntz", "timestamp"):
        df = spark.createDataFrame(rows, f"at {kind}")
        assert df.select(row_fingerprint(["at"])).distinct().count() == 2
