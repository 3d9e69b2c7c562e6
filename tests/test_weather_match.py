"""Station and weather matching jobs against brute-force answers."""

import os

import pytest

from cabweather.plans import stations
from cabweather.plans.common import BOX_STATIONS_SQL, CLEAN_TRIPS_SQL, READING_TIME_SQL
from cabweather.plans.stations import TRIP_LOCATIONS_SQL
from tests import brute
from tests.support import assert_same, duck

WINDOW = "date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30'"
BOX_IDS = f"id IN (SELECT id FROM ({BOX_STATIONS_SQL}))"

TIMED_TRIPS = f"""
SELECT *, CAST(trip_start_timestamp AS DATE) AS date,
       CAST(hour(trip_start_timestamp) * 100 + minute(trip_start_timestamp) AS INTEGER) AS time
FROM ({CLEAN_TRIPS_SQL})"""


def readings_sql(element):
    return f"""
SELECT id, date, {READING_TIME_SQL} AS rt, max(value) AS value FROM weather_observations
WHERE element = '{element}' AND {WINDOW} AND {BOX_IDS} GROUP BY id, date, rt"""


MATCHED = f"""
WITH t AS ({TIMED_TRIPS}),
s AS (SELECT t.*, l.trip_location, l.name, l.id FROM t LEFT JOIN lookup l
      ON t.pickup_location = l.trip_location AND t.pickup_latitude = l.trip_latitude
     AND t.pickup_longitude = l.trip_longitude),
r AS ({readings_sql('PRCP')})
SELECT s.*, CASE WHEN r.rt IS NOT NULL THEN 'PRCP' END AS element, r.rt AS reading_time, r.value
FROM s ASOF LEFT JOIN r ON s.id = r.id AND s.date = r.date AND s.time >= r.rt"""

COMBINED_SQL = f"""
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
       pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
       fare, tips, tolls, extras, trip_total, payment_type, company, pickup_latitude,
       pickup_longitude, pickup_location, dropoff_latitude, dropoff_longitude, dropoff_location,
       yr, date, time, trip_location, name, id, element, value FROM ({MATCHED})"""


@pytest.fixture(scope="module")
def world(data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duck(tables)
    points = con.sql(TRIP_LOCATIONS_SQL).fetchall()
    box = con.sql(f"SELECT id, name, state, latitude, longitude FROM ({BOX_STATIONS_SQL})").fetchall()
    lookup = brute.nearest_lookup(points, box, 0.7)
    con.register("lookup", lookup)
    return tables, con, points, box


def test_nearest_station_lookup(spark, world):
    tables, con, _, _ = world
    assert_same(stations.nearest_station_lookup(spark, tables), con, "SELECT * FROM lookup")


def test_narrow_band_and_reporting_stations(spark, world):
    tables, con, points, box = world
    con.register("narrow", brute.nearest_lookup(points, box, 0.05))
    assert_same(stations.nearest_station_narrow_band(spark, tables), con, "SELECT * FROM narrow")
    reporting = {r[0] for r in con.sql(
        f"SELECT DISTINCT id FROM weather_observations WHERE element = 'PRCP' AND {WINDOW}"
    ).fetchall()}
    con.register("precip", brute.nearest_lookup(points, [s for s in box if s[0] in reporting],
                                                0.7))
    assert_same(stations.nearest_precip_station(spark, tables), con, "SELECT * FROM precip")


def test_lookups_by_side_and_by_text(spark, world):
    tables, con, _, _ = world
    clean = f"({CLEAN_TRIPS_SQL})"
    assert_same(stations.dropoff_station_lookup(spark, tables), con, f"""
        SELECT c.unique_key, c.dropoff_location, l.id, l.name, l.distance FROM {clean} c
        LEFT JOIN lookup l ON c.dropoff_location = l.trip_location
         AND c.dropoff_latitude = l.trip_latitude AND c.dropoff_longitude = l.trip_longitude""")
    assert_same(stations.trips_with_pickup_station(spark, tables), con, f"""
        WITH by_text AS (SELECT * FROM (SELECT *, row_number() OVER (
                           PARTITION BY trip_location ORDER BY distance, id) AS rn FROM lookup)
                         WHERE rn = 1)
        SELECT c.unique_key, c.pickup_location, b.trip_location, b.name, b.id FROM {clean} c
        LEFT JOIN by_text b ON c.pickup_location = b.trip_location""")
    assert_same(stations.station_assignment_summary(spark, tables), con, f"""
        WITH p AS (SELECT id, count(*) AS points, max(distance) AS max_distance,
                          avg(distance) AS mean_distance FROM lookup GROUP BY id),
        k AS (SELECT l.id, count(*) AS pickups FROM {clean} c JOIN lookup l
              ON c.pickup_location = l.trip_location AND c.pickup_latitude = l.trip_latitude
             AND c.pickup_longitude = l.trip_longitude GROUP BY l.id)
        SELECT p.id, points, COALESCE(pickups, 0) AS pickups, max_distance, mean_distance
        FROM p LEFT JOIN k ON p.id = k.id""")
