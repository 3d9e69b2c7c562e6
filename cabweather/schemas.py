"""Column lists and types of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw trip record, in stored order.
TRIP_FIELDS = [
    ("unique_key", T.StringType()),
    ("taxi_id", T.StringType()),
    ("trip_start_timestamp", T.TimestampNTZType()),
    ("trip_end_timestamp", T.TimestampNTZType()),
    ("trip_seconds", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("pickup_census_tract", T.LongType()),
    ("dropoff_census_tract", T.LongType()),
    ("pickup_community_area", T.LongType()),
    ("dropoff_community_area", T.LongType()),
    ("fare", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("extras", T.DoubleType()),
    ("trip_total", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("company", T.StringType()),
    ("pickup_latitude", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_location", T.StringType()),
    ("dropoff_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_location", T.StringType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])

# The window extract adds the start year.
EXTRACT_FIELDS = TRIP_FIELDS + [("yr", T.IntegerType())]
EXTRACT_COLUMNS = [name for name, _ in EXTRACT_FIELDS]
EXTRACT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EXTRACT_FIELDS])

OBSERVATION_FIELDS = [
    ("id", T.StringType()),
    ("date", T.DateType()),
    ("element", T.StringType()),
    ("value", T.DoubleType()),
    ("mflag", T.StringType()),
    ("qflag", T.StringType()),
    ("sflag", T.StringType()),
    ("time", T.StringType()),
]
OBSERVATION_COLUMNS = [name for name, _ in OBSERVATION_FIELDS]
OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])

# The five columns the weather extract keeps.
WEATHER_EXTRACT_COLUMNS = ["id", "date", "element", "value", "time"]
WEATHER_EXTRACT_SCHEMA = T.StructType(
    [f for f in OBSERVATION_SCHEMA.fields if f.name in WEATHER_EXTRACT_COLUMNS])

STATION_FIELDS = [
    ("id", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation", T.DoubleType()),
    ("state", T.StringType()),
    ("name", T.StringType()),
    ("gsn_flag", T.StringType()),
    ("hcn_crn_flag", T.StringType()),
    ("wmo_id", T.StringType()),
]
STATION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATION_FIELDS])
# The five columns the station extract keeps.
STATION_EXTRACT_COLUMNS = ["id", "latitude", "longitude", "state", "name"]
STATION_EXTRACT_SCHEMA = T.StructType(
    [f for f in STATION_SCHEMA.fields if f.name in STATION_EXTRACT_COLUMNS])

# One row per trip endpoint with its nearest station.
NEAREST_COLUMNS = [
    "trip_location", "trip_latitude", "trip_longitude", "name", "id", "state",
    "station_latitude", "station_longitude", "distance",
]
NEAREST_SCHEMA = T.StructType([
    T.StructField("trip_location", T.StringType()),
    T.StructField("trip_latitude", T.DoubleType()),
    T.StructField("trip_longitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("station_latitude", T.DoubleType()),
    T.StructField("station_longitude", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
])

# The combined trip-weather table: the extract, the match keys, the
# pickup's station and its reading.
COMBINED_FIELDS = EXTRACT_FIELDS + [
    ("date", T.DateType()),
    ("time", T.IntegerType()),
    ("trip_location", T.StringType()),
    ("name", T.StringType()),
    ("id", T.StringType()),
    ("element", T.StringType()),
    ("value", T.DoubleType()),
]
COMBINED_COLUMNS = [name for name, _ in COMBINED_FIELDS]
COMBINED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in COMBINED_FIELDS])

MONEY = T.DecimalType(18, 2)
