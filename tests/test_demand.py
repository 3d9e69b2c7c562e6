"""Demand, movement and precipitation jobs against plain searches and SQL."""

import os
from collections import defaultdict

import pytest

from cabweather.plans import combined_analyses, companies, forecast, movement, precipitation
from cabweather.plans.common import BOX_STATIONS_SQL, CLEAN_TRIPS_SQL, READING_TIME_SQL
from cabweather.plans.stations import TRIP_LOCATIONS_SQL
from cabweather.sources.tables import read_table
from tests import brute
from tests.support import assert_same, duck, rows_of

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
STATION_DAYS = f"""
SELECT id, date, sum(value) AS total FROM (
  SELECT DISTINCT * FROM weather_observations WHERE element = 'PRCP'
    AND date BETWEEN DATE '2022-08-01' AND DATE '2023-09-30' AND id IN (SELECT id FROM ({BOX_STATIONS_SQL})))
GROUP BY id, date HAVING total IS NOT NULL"""


@FOLDERS
def test_empty_moves_equal_a_plain_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = duck(tables).sql(f"SELECT DISTINCT {', '.join(movement.TRIP_VERSION)} FROM taxi_trips "
                            "WHERE taxi_id IS NOT NULL").fetchall()
    rows.sort(key=lambda r: tuple((v is not None, v) for v in r))
    moves = defaultdict(list)
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0] and a[2] is not None and 0 <= (b[1] - a[2]).total_seconds() < 7200:
            points = (a[8], a[9], b[6], b[7])
            moves[a[5], b[4]].append(((b[1] - a[2]).total_seconds() / 60,
                                      None if None in points else brute.vincenty(*points)))
    expected = []
    for key, found in moves.items():
        far = [d for _, d in found if d is not None]
        expected.append((*key, len(found), sum(m for m, _ in found) / len(found), sum(far) / len(far) if far else None))
    got = movement.taxi_empty_moves(spark, tables)
    assert got.columns == ["from_area", "to_area", "moves", "mean_idle_minutes", "mean_distance"]
    for a, b in zip(rows_of(got.collect()), rows_of(expected), strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3])
        assert a[4] == b[4] if b[4] is None else a[4] == pytest.approx(b[4], rel=1e-6, abs=1e-3)


@FOLDERS
def test_gap_filled_precipitation_equals_a_plain_search(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    totals = {(i, d): t for i, d, t in con.sql(STATION_DAYS).fetchall()}
    box = con.sql(f"SELECT id, latitude, longitude FROM ({BOX_STATIONS_SQL})").fetchall()
    used = con.sql("SELECT pickup_location, pickup_latitude, pickup_longitude, CAST(trip_start_timestamp AS DATE), "
                   f"count(*) FROM ({CLEAN_TRIPS_SQL}) WHERE pickup_location IS NOT NULL GROUP BY ALL").fetchall()
    ranked, expected = {}, []
    for location, lat, lon, day, trips in used:
        if (lat, lon) not in ranked:
            ranked[lat, lon] = [] if lat is None or lon is None else sorted(
                (brute.vincenty(lat, lon, a, b), i) for i, a, b in box if abs(a - lat) <= .7 and abs(b - lon) <= .7)
        stations = ranked[lat, lon]
        place = next((k for k, (_, i) in enumerate(stations) if (i, day) in totals), None)
        found = (None, None, None, len(stations)) if place is None else (
            stations[place][1], stations[place][0], totals[stations[place][1], day], place)
        expected.append((location, lat, lon, day, trips, *found))
    got = precipitation.gap_filled_precipitation(spark, tables)
    assert got.columns == [*precipitation.PICKUP_POINT, "date", "trips", "id", "distance", "total", "skipped"]
    assert rows_of(got.collect()) == rows_of(expected)


@FOLDERS
def test_route_response_matches_expected_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    box = con.sql(f"SELECT id, name, state, latitude, longitude FROM ({BOX_STATIONS_SQL})").fetchall()
    con.register("lookup", brute.nearest_lookup(con.sql(TRIP_LOCATIONS_SQL).fetchall(), box, 0.7))
    assert_same(precipitation.route_precipitation_response(spark, tables), con, f"""
WITH days AS (SELECT id, date, total > 0 AS wet FROM ({STATION_DAYS})),
exposure AS (SELECT id, count(*) FILTER (wet) AS wet_days, count(*) FILTER (NOT wet) AS dry_days FROM days GROUP BY id),
near AS (SELECT trip_location, arg_min(id, (distance, id)) AS id FROM lookup GROUP BY 1),
r AS (SELECT pickup_location, dropoff_location, near.id, wet, trip_total / trip_seconds AS rate
      FROM ({CLEAN_TRIPS_SQL}) t JOIN near ON t.pickup_location = near.trip_location
      JOIN days ON days.id = near.id AND days.date = CAST(t.trip_start_timestamp AS DATE)
      WHERE dropoff_location IS NOT NULL),
g AS (SELECT pickup_location, dropoff_location, id, count(*) FILTER (wet) AS wet_trips,
             count(*) FILTER (NOT wet) AS dry_trips, avg(rate) FILTER (wet) AS wet_rate,
             avg(rate) FILTER (NOT wet) AS dry_rate FROM r GROUP BY ALL)
SELECT pickup_location, dropoff_location, wet_days, dry_days, wet_trips, dry_trips, wet_rate, dry_rate,
       (wet_trips / nullif(wet_days, 0)) / nullif(dry_trips / nullif(dry_days, 0), 0) AS demand_ratio
FROM g JOIN exposure USING (id)""")


@FOLDERS
def test_last_rain_equals_an_asof_join(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    box = con.sql(f"SELECT id, name, state, latitude, longitude FROM ({BOX_STATIONS_SQL})").fetchall()
    con.register("lookup", brute.nearest_lookup(con.sql(TRIP_LOCATIONS_SQL).fetchall(), box, 0.7))
    assert_same(precipitation.trip_last_rain(spark, tables), con, f"""
WITH t AS (SELECT unique_key, CAST(trip_start_timestamp AS DATE) AS date,
                  CAST(hour(trip_start_timestamp) * 100 + minute(trip_start_timestamp) AS INTEGER) AS time, id
           FROM ({CLEAN_TRIPS_SQL}) LEFT JOIN lookup ON pickup_location = trip_location
            AND pickup_latitude = trip_latitude AND pickup_longitude = trip_longitude),
w AS (SELECT id AS station, date AS rain_date, {READING_TIME_SQL} AS rt, max(value) AS rain_value
      FROM weather_observations WHERE element = 'PRCP' AND value > 0 GROUP BY ALL)
SELECT unique_key, date, time, id, rain_date, rain_value, CAST(date - rain_date AS INTEGER) AS dry_days
FROM (SELECT *, date_diff('day', DATE '2000-01-01', date) * 10000 + time AS at FROM t) t
ASOF LEFT JOIN (SELECT *, date_diff('day', DATE '2000-01-01', rain_date) * 10000 + rt AS at FROM w) w
  ON id = station AND t.at >= w.at""")


@FOLDERS
def test_forecast_rows_and_pickups(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = forecast.hourly_demand_forecast(spark, tables)
    assert_same(found.drop("predicted"), duck(tables), forecast.HOURLY_PICKUPS_SQL)
    assert found.where("predicted is null or predicted < 0").isEmpty()


def test_forecast_beats_a_flat_one_and_ignores_later_trips(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    rows = forecast.hourly_demand_forecast(spark, tables).toPandas()
    flat = duck(tables).sql(f"SELECT pickup_community_area, count(*) / 9504 AS flat FROM ({CLEAN_TRIPS_SQL}) "
                            "WHERE trip_start_timestamp < TIMESTAMP '2023-09-01' GROUP BY 1").df()
    rows = rows.merge(flat, on="pickup_community_area")
    error = lambda column: ((rows[column] - rows["pickups"]) ** 2).mean()
    assert error("predicted") < 0.97 * error("flat")

    read_table(spark, tables, "taxi_trips").where("trip_start_timestamp < timestamp_ntz'2023-09-10'").write.parquet(
        os.path.join(scratch, "taxi_trips.parquet"))
    again = forecast.hourly_demand_forecast(spark, scratch).toPandas()
    both = rows.merge(again, on=["pickup_community_area", "hour_start"])
    assert len(both) == len(rows) and (both["predicted_x"] - both["predicted_y"]).abs().max() < 1e-12


@FOLDERS
def test_companies_keep_all_trips_and_income(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    names = con.sql(f"SELECT DISTINCT company FROM ({CLEAN_TRIPS_SQL}) WHERE company IS NOT NULL").df()
    names["key"] = [companies.name_key(n) or "\0" + n for n in names["company"]]
    con.register("names", names)
    assert_same(companies.company_name_resolution(spark, tables), con, f"""
WITH t AS (SELECT company, count(*) AS trips, sum(CAST(trip_total AS DECIMAL(18,2))) AS income
           FROM ({CLEAN_TRIPS_SQL}) WHERE company IS NOT NULL GROUP BY company)
SELECT company, first_value(company) OVER (PARTITION BY key ORDER BY trips DESC, company) AS resolved_name, trips,
       CAST(sum(trips) OVER (PARTITION BY key) AS BIGINT) AS company_trips,
       CAST(sum(income) OVER (PARTITION BY key) AS DECIMAL(18,2)) AS company_income
FROM t JOIN names USING (company)""")


def test_spellings_of_one_company(spark):
    spellings = ["Ærø Cab", "ærø-cab", "Çity  CAB, Inc.", "city cab inc", "Çity cab inc", "***", "--", "", "Cab 1", "Cab ①"]
    trips = spark.createDataFrame([(n, 1.5) for n in spellings + ["city cab inc"]], "company string, trip_total double")
    found = {r.company: (r.resolved_name, r.company_trips) for r in companies.resolved_companies(trips).collect()}
    assert found == {
        "Ærø Cab": ("Ærø Cab", 1), "ærø-cab": ("ærø-cab", 1), "***": ("***", 1), "--": ("--", 1), "": ("", 1),
        "Cab 1": ("Cab 1", 1), "Cab ①": ("Cab ①", 1),
        **dict.fromkeys(["Çity  CAB, Inc.", "city cab inc", "Çity cab inc"], ("city cab inc", 4))} | {
        "Ærø Cab": ("Ærø Cab", 2), "ærø-cab": ("Ærø Cab", 2)}


@FOLDERS
def test_analyses_of_the_stored_table_equal_those_of_the_trips(spark, data_root, folder):
    from cabweather.plans import analytics

    tables = os.path.join(data_root, folder)
    rows = combined_analyses.combined_table_analyses(spark, tables)
    assert not [f for f in rows.inputFiles() if f.endswith(".csv")]      # the export was read once, before
    found = rows.collect()
    for name, job in {"routes": analytics.top_routes, "top_taxis": analytics.top_taxis_by_income,
                      "top_taxi_fares": analytics.top_earner_fare_quartiles,
                      "daily_income": analytics.taxi_daily_income_quartiles}.items():
        expected = job(spark, tables)
        assert rows_of([r[c] for c in expected.columns] for r in found if r.analysis == name) == rows_of(expected.collect())
    rates = {r.probability: r.second_rate for r in found if r.analysis == "rates"}
    ordered = [r[0] for r in duck(tables).sql(
        f"SELECT trip_total / trip_seconds AS r FROM ({CLEAN_TRIPS_SQL}) ORDER BY r").fetchall()]
    for p, rate in rates.items():
        low, high = (ordered[min(len(ordered) - 1, max(0, int((p + e) * len(ordered))))] for e in (-.02, .02))
        assert low <= rate <= high
    assert len(rates) == 5
