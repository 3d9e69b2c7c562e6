"""The rolling refresh: reruns, stops in every stage, and months that a later run empties."""

import os

import pytest

from cabweather.plans import refresh, split
from cabweather.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_clears_a_month_that_it_leaves_empty(spark, sf001, scratch):
    tables, path = os.path.join(scratch, "corrected"), os.path.join(scratch, "trips")
    read_table(spark, sf001, "taxi_trips").where(
        "date_format(trip_start_timestamp, 'yyyy-MM') not in ('2022-08', '2023-03')").write.parquet(
        os.path.join(tables, "taxi_trips.parquet"))
    split.store_trips_by_month(split.RunContext(spark, sf001, "2023-10-15"), path)
    old = rows(split.read_trips_by_month(spark, path).where("ym < '2022-10'"))
    for _ in range(2):
        split.store_trips_by_month(split.RunContext(spark, tables, "2023-12-10"), path, replace_months_only=True)
        found = split.read_trips_by_month(spark, path)
        months = {r.ym for r in found.select("ym").distinct().collect()}
        assert "2023-03" not in months and {"2022-08", "2022-09", "2022-10", "2023-11"} <= months
        assert rows(found.where("ym < '2022-10'")) == old


def test_copies_count_in_changes(spark):
    table = lambda found: spark.createDataFrame(found, "ym string, v double")
    changes = split.stored_changes(table([("a", 1.0)] * 3 + [("a", None), ("b", 1.0)]),
                                   table([("a", 1.0), ("a", None), ("a", None), ("c", 2.0)]))
    assert rows(changes) == [("a", 4, 3, 1, 2), ("b", 1, 0, 0, 1), ("c", 0, 1, 1, 0)]
