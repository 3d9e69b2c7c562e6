"""Physical plans keep the shape the jobs are designed for."""

from cabweather.plans import stations
from cabweather.plans.common import RunContext


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_lookup_is_native_and_pairs_only_neighbours(spark, sf001):
    plan = plan_text(stations.nearest_lookup(RunContext(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "BroadcastHashJoin" in plan


def test_cleaning_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_text(RunContext(spark, sf001).clean_trips().select("unique_key"))
    assert "ReadSchema: struct<unique_key:string,trip_start_timestamp:timestamp_ntz," in plan
    assert "GreaterThan(trip_seconds,60)" in plan
    assert "GreaterThanOrEqual(trip_start_timestamp" in plan
