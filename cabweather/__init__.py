"""cabweather: taxi trip and weather analytics on Apache Spark.

The package cleans city taxi trips over a rolling window of months, stores
trips and weather observations partitioned by month, matches every trip
endpoint to its nearest weather station by ellipsoidal distance, gives each
trip the latest same-day precipitation reading at its pickup's station, and
reports routes, fare rates and taxi income.

Every operator is a function from DataFrames to a DataFrame (or a Column for
scalar functions), so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
