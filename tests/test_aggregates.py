import datetime as dt

from pyspark.sql import functions as F

from cabweather.operators import aggregates as agg
from cabweather.schemas import TRIP_SCHEMA


def trips(spark, rows):
    """Made-up trips of the given taxis, starts, totals and routes."""
    full = []
    for taxi, start, total, pick, drop in rows:
        v = {f.name: None for f in TRIP_SCHEMA.fields}
        v.update(unique_key=f"{taxi}-{len(full)}", taxi_id=taxi, trip_start_timestamp=start,
                 trip_seconds=600, trip_total=total, pickup_location=pick, dropoff_location=drop)
        full.append(tuple(v[f.name] for f in TRIP_SCHEMA.fields))
    return spark.createDataFrame(full, TRIP_SCHEMA)


T0 = dt.datetime(2023, 3, 1, 9, 0)


def test_route_stats_counts_non_null_totals(spark):
    df = trips(spark, [("a", T0, 10.0, "P", "D"), ("a", T0, 20.0, "P", "D"),
                       ("a", T0, None, "P", "D"), ("a", T0, 5.0, "D", "P"),
                       ("a", T0, 5.0, None, "D")])
    got = {(r.pickup_location, r.dropoff_location): (r.cnt, r.avg_trip_total)
           for r in agg.route_stats(df).collect()}
    assert got == {("P", "D"): (2, 15.0), ("D", "P"): (1, 5.0)}


def test_quartiles_are_interpolated_then_truncated(spark):
    df = trips(spark, [("a", T0, v, None, None) for v in (1.0, 2.0, 3.0, 10.0)])
    row = agg.fare_quartiles(df).first()
    assert (row.percentile_25, row.percentile_50, row.percentile_75) == (1, 2, 4)


def test_daily_income_sums_to_the_cent(spark):
    df = trips(spark, [("a", T0, 0.70, None, None), ("a", T0 + dt.timedelta(hours=2), 1.30,
                                                     None, None)])
    daily = agg.daily_income(df).first()
    assert str(daily.trip_total_daily) == "2.00"
    row = agg.daily_income_quartiles(df).first()
    assert (row.percentile_25, row.percentile_50, row.percentile_75) == (2, 2, 2)


def test_top_taxis_semi_join(spark):
    df = trips(spark, [("a", T0, 5.0, None, None), ("b", T0, 9.0, None, None),
                       ("b", T0, 1.0, None, None), ("c", T0, 3.0, None, None),
                       (None, T0, 100.0, None, None)])
    top = agg.top_taxis(df, 1, include_null=False)
    assert [r.taxi_id for r in top.collect()] == ["b"]
    kept = agg.semi_join_top_taxis(df, top)
    assert sorted(r.trip_total for r in kept.collect()) == [1.0, 9.0]
    with_null = [r.taxi_id for r in agg.top_taxis(df, 2).collect()]
    assert with_null == [None, "b"]


def test_approximate_quantiles_meet_rank_bound(spark):
    values = [float(i % 977) / 977 for i in range(20000)]
    rows = [("a", T0, v * 600, None, None) for v in values]
    df = trips(spark, rows)
    out = agg.rate_quantiles(df, rel_error=0.02).collect()
    ordered = sorted(v * 600 / 600 for v in values)
    n = len(ordered)
    for r in out:
        lo = sum(1 for v in ordered if v < r.second_rate) + 1
        hi = sum(1 for v in ordered if v <= r.second_rate)
        target = r.probability * n
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.02 * n
    exact = {r.probability: r.second_rate for r in agg.rate_quantiles(df, rel_error=0).collect()}
    assert abs(exact[0.5] - (ordered[9999] + ordered[10000]) / 2) < 1e-12
