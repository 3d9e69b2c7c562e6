"""Approximate jobs meet their stated error bounds against exact answers."""

import bisect
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from cabweather.plans import analytics
from cabweather.plans.analytics import TAXI_DAILY_INCOME_SQL
from cabweather.plans.common import CLEAN_TRIPS_SQL
from tests.support import duck


def within_rank(values, v, p, slack):
    """True when some 1-based rank r of value ``v`` in sorted ``values``
    has |r - p n| <= slack."""
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = p * len(values)
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_second_rate_quantiles(spark, tables):
    values = sorted(r[0] for r in duck(tables).sql(
        f"SELECT trip_total / trip_seconds FROM ({CLEAN_TRIPS_SQL})").fetchall())
    n = len(values)
    for row in analytics.second_rate_quantiles(spark, tables).collect():
        assert within_rank(values, row.second_rate, row.probability, 0.02 * n)


def test_area_rate_quantiles(spark, tables):
    by_area = defaultdict(list)
    for area, rate in duck(tables).sql(
            f"SELECT pickup_community_area, trip_total / trip_seconds FROM ({CLEAN_TRIPS_SQL})"
    ).fetchall():
        by_area[area].append(rate)
    rows = analytics.area_rate_quantiles_approx(spark, tables).collect()
    assert {r.pickup_community_area for r in rows} == set(by_area)
    for r in rows:
        values = sorted(by_area[r.pickup_community_area])
        assert within_rank(values, r.second_rate, r.probability, 0.02 * len(values) + 1)


def test_daily_income_quartiles(spark, tables):
    by_taxi = defaultdict(list)
    for taxi, _, income in duck(tables).sql(TAXI_DAILY_INCOME_SQL).fetchall():
        if taxi is not None:
            by_taxi[taxi].append(Decimal(income))
    rows = analytics.approx_daily_income_quartiles(spark, tables).collect()
    assert {r.taxi_id for r in rows} == set(by_taxi)
    for r in rows:
        values = sorted(by_taxi[r.taxi_id])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert within_rank(values, q, p, 0.01 * len(values) + 1)


def test_distinct_taxis(spark, tables):
    exact = dict(duck(tables).sql(
        "SELECT strftime(trip_start_timestamp, '%Y-%m'), count(DISTINCT taxi_id) "
        "FROM taxi_trips GROUP BY 1").fetchall())
    got = {r.ym: r.taxis for r in analytics.approx_distinct_taxis_monthly(spark, tables).collect()}
    assert set(got) == set(exact)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.1 * n


def test_heavy_routes(spark, tables):
    con = duck(tables)
    counts = dict(((a, b), c) for a, b, c in con.sql(
        "SELECT pickup_location, dropoff_location, count(*) FROM taxi_trips "
        "WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY 1, 2"
    ).fetchall())
    n = sum(counts.values())
    got = {(r.pickup_location, r.dropoff_location): r.trips
           for r in analytics.approx_top_routes(spark, tables).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.005 * n
    low = analytics.approx_top_routes(spark, tables, support=0.002, error=0.001).collect()
    assert {(r.pickup_location, r.dropoff_location) for r in low} >= {
        k for k, c in counts.items() if c > 0.002 * n}
