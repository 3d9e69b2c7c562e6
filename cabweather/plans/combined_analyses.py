"""The standard analyses, computed from the stored combined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.functions.dates import DEFAULT_AS_OF
from cabweather.operators import aggregates
from cabweather.plans.trip_weather import trip_weather_combined
from cabweather.sources.storage import run_folder

ANALYSIS_INPUT = ["pickup_location", "dropoff_location", "taxi_id", "trip_start_timestamp",
                  "trip_seconds", "trip_total"]
QUARTILE_NAMES = ["percentile_25", "percentile_50", "percentile_75"]
RESULT_COLUMNS = {
    "pickup_location": "string", "dropoff_location": "string", "cnt": "bigint", "avg_trip_total": "double",
    "probability": "double", "second_rate": "double", "taxi_id": "string", "total_income": "decimal(18,2)",
    **dict.fromkeys(QUARTILE_NAMES, "int")}


def standard_analyses(combined: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The five standard results by name.

    The wide text export is read once: the six columns that the analyses need go to a
    Parquet table in ``folder``, from which each result reads only its own.
    """
    combined.select(*ANALYSIS_INPUT).write.mode("overwrite").parquet(folder)
    trips = combined.sparkSession.read.parquet(folder)
    earners = aggregates.top_taxis(trips, include_null=False)
    return {
        "routes": aggregates.top_routes(trips),
        "rates": aggregates.rate_quantiles(trips),
        "top_taxis": aggregates.top_taxis(trips),
        "top_taxi_fares": aggregates.fare_quartiles(aggregates.semi_join_top_taxis(trips, earners)),
        "daily_income": aggregates.daily_income_quartiles(trips),
    }


def combined_table_analyses(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Stores the combined trip-weather table as CSV and analyses the stored copy.

    ``analysis`` names the result a row belongs to; columns of other results are null.
    """
    export = trip_weather_combined(spark, tables_dir, as_of, out_dir)
    united = None
    for name, result in standard_analyses(export, run_folder(spark, "analysis-input")).items():
        columns = [(F.col(c) if c in result.columns else F.lit(None)).cast(t).alias(c)
                   for c, t in RESULT_COLUMNS.items()]
        rows = result.select(F.lit(name).alias("analysis"), *columns)
        united = rows if united is None else united.union(rows)
    return united
