import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabweather.functions.dates import month_window
from cabweather.functions.geodesy import great_circle_distance, with_geodesic_distance
from cabweather.functions.scalars import hhmm, money, observation_time, second_rate, truncate_int


@pytest.mark.parametrize("as_of, start, end, years", [
    ("2023-10-15", "2022-08-01", "2023-09-30", [2022, 2023]),
    ("2024-02-10", "2022-12-01", "2024-01-31", [2022, 2023, 2024]),
    ("2024-03-01", "2023-01-01", "2024-02-29", [2023, 2024]),
    ("2024-01-15", "2022-11-01", "2023-12-31", [2022, 2023]),
])
def test_month_window(as_of, start, end, years):
    w = month_window(as_of)
    assert (w.start_text, w.end_text, w.years) == (start, end, years)
    assert len(w.months) == 14


def test_time_keys(spark):
    df = spark.createDataFrame(
        [("2023-01-05 07:05:59", "0700"), ("2023-01-05 23:59:00", "700"),
         ("2023-01-05 00:00:00", "2400"), ("2023-01-05 12:00:00", None),
         ("2023-01-05 12:30:00", "junk")],
        "ts string, t string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    rows = df.select(hhmm("ts").alias("h"), observation_time("t").alias("o")).collect()
    assert [(r.h, r.o) for r in rows] == [(705, 700), (2359, 700), (0, 2400), (1200, 1200),
                                          (1230, 1200)]


def test_second_rate_and_money(spark):
    df = spark.createDataFrame([(10.0, 0), (61.0, 61), (None, 5), (0.70, 1), (1.30, 1)],
                               "total double, secs long")
    rates = [r[0] for r in df.select(second_rate("total", "secs")).collect()]
    assert rates == [None, 1.0, None, 0.7, 1.3]
    total = df.where(F.col("secs") == 1).agg(F.sum(money("total"))).first()[0]
    assert total == Decimal("2.00")
    assert df.select(truncate_int(F.lit(-4.75))).first()[0] == -4


# Known geodesics: a standard geodesy example (Flinders Peak to Buninyong),
# and two Chicago pairs where the ellipsoid, not a sphere, decides which
# station is nearer.
@pytest.mark.parametrize("a, b, metres, tol", [
    ((-37.95103342, 144.42486789), (-37.65282114, 143.92649554), 54972.271, 0.01),
    ((41.8, -87.7), (41.9, -87.7), 11107.04, 0.01),
    ((41.8, -87.7), (41.8, -87.5661), 11128.39, 0.01),
    ((41.8, -87.7), (41.8, -87.7), 0.0, 1e-9),
    ((0.0, 0.0), (0.0, 10.0), 1113194.908, 0.01),
])
def test_geodesic_known_values(spark, a, b, metres, tol):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "p double, q double, r double, s double")
    got = with_geodesic_distance(df, "p", "q", "r", "s").first()["distance"]
    assert abs(got - metres) <= tol


def test_geodesic_null_and_sphere_bound(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0), (41.0, -87.0, 42.5, -88.2),
                                (-60.0, 10.0, 70.0, 140.0)],
                               "p double, q double, r double, s double")
    out = with_geodesic_distance(df, "p", "q", "r", "s").withColumn(
        "rough", great_circle_distance(*map(F.col, "pqrs"))).collect()
    assert out[0]["distance"] is None
    for row in out[1:]:
        assert abs(row["rough"] / row["distance"] - 1) < 0.01
