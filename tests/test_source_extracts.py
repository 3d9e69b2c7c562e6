"""The extract run against a window's expected extracts."""

import datetime as dt
import os

from cabweather.plans import source_extracts
from cabweather.schemas import OBSERVATION_SCHEMA
from cabweather.sources.tables import read_table


def test_run_opens_only_the_years_of_its_window(spark, sf001, scratch):
    weather = os.path.join(scratch, "by_year")
    observations = read_table(spark, sf001, "weather_observations")
    source_extracts.store_weather_years(observations, weather)
    # A table that nothing can read stands for every year outside the window.
    for year in (2021, 2025):
        os.makedirs(source_extracts.weather_year_path(weather, year))
        with open(os.path.join(source_extracts.weather_year_path(weather, year), "part.parquet"), "w") as f:
            f.write("not a table")
    assert source_extracts.kept_years(spark, weather) == [2021, 2022, 2023, 2024, 2025]
    manifest = source_extracts.run_source_queries(
        read_table(spark, sf001, "taxi_trips"), read_table(spark, sf001, "weather_stations"),
        weather, os.path.join(scratch, "out"), "2024-02-15").collect()
    assert [r.year for r in manifest] == [None, 2022, 2023, 2024, None]
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == sorted(r.extract_name for r in manifest)


def test_year_without_a_table_gives_an_empty_extract(spark, sf001, scratch):
    weather = os.path.join(scratch, "by_year")
    source_extracts.store_weather_years(
        read_table(spark, sf001, "weather_observations").where("year(date) = 2023"), weather)
    manifest = source_extracts.run_source_queries(
        read_table(spark, sf001, "taxi_trips").limit(0), read_table(spark, sf001, "weather_stations"),
        weather, os.path.join(scratch, "out"), "2024-02-15").collect()
    found = {r.extract_name.split("_2022-")[0]: (r.records, r.control_total) for r in manifest}
    assert found["taxi_trip"] == found["weather_2022"] == found["weather_2024"] == (0, None)
    assert found["weather_2023"][0] > 0


def test_a_year_is_written_by_all_tasks_that_have_its_rows(spark, scratch):
    # Made-up observations: 40 stations on one day, dealt over four tasks.
    rows = [(f"S{i}", dt.date(2023, 5, 1), "PRCP", 1.0, None, None, None, None) for i in range(40)]
    observations = spark.createDataFrame(rows, OBSERVATION_SCHEMA).repartition(4)
    source_extracts.store_weather_years(observations, scratch)
    year = source_extracts.weather_year_path(scratch, 2023)
    assert len([f for f in os.listdir(year) if f.startswith("part-")]) == 4
    assert source_extracts.read_weather_year(spark, scratch, 2023).count() == 40
