"""Row filters: the trip cleaning rules, time windows, boxes and elements."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabweather.functions.dates import MonthWindow
from cabweather.functions.scalars import second_rate, trip_year

DEFAULT_AFTER = "2022-01-01 00:00:00"
MIN_SECONDS = 60
MAX_RATE = 1.0


@dataclass(frozen=True)
class BoundingBox:
    """Latitude and longitude bounds in degrees, edges included."""

    latitude_min: float
    latitude_max: float
    longitude_min: float
    longitude_max: float

    def padded(self, pad: float) -> "BoundingBox":
        return BoundingBox(self.latitude_min - pad, self.latitude_max + pad,
                           self.longitude_min - pad, self.longitude_max + pad)

    def contains(self, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        return (lat.between(F.lit(self.latitude_min), F.lit(self.latitude_max))
                & lon.between(F.lit(self.longitude_min), F.lit(self.longitude_max)))


# Bounding box of the trip endpoints of the city, as recorded for the
# station extract: latitude 41.651921576 to 42.021223593, longitude
# -87.913624596 to -87.530712484.
TRIP_AREA_BOX = BoundingBox(41.651921576, 42.021223593, -87.913624596, -87.530712484)
# Stations are taken from the trip area widened by this many degrees.
STATION_PAD = 0.05
STATION_BOX = TRIP_AREA_BOX.padded(STATION_PAD)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def filter_trip_period(trips: DataFrame, window: MonthWindow, whole_end_day: bool = False,
                       ts: str = "trip_start_timestamp") -> DataFrame:
    """Trips started in the window.

    Both bounds are midnight, so by default a trip after 00:00:00 on the
    window's last day is outside; ``whole_end_day`` keeps that whole day.
    """
    start = window.start_ts()
    if whole_end_day:
        return trips.where((F.col(ts) >= start) & (F.col(ts) < window.after_end_ts()))
    return trips.where(F.col(ts).between(start, window.end_ts()))


def filter_trips_after(trips: DataFrame, after=DEFAULT_AFTER,
                       ts: str = "trip_start_timestamp") -> DataFrame:
    """Trips started strictly after a timestamp, with no upper bound."""
    return trips.where(F.col(ts) > _ts(after))


def min_duration_rule(seconds: int = MIN_SECONDS) -> Column:
    return F.col("trip_seconds").isNotNull() & (F.col("trip_seconds") > seconds)


def max_rate_rule(max_rate: float = MAX_RATE) -> Column:
    """Cost per second at most ``max_rate``; a null total fails the rule."""
    return F.col("trip_total").isNotNull() & (second_rate() <= F.lit(max_rate))


def filter_min_duration(trips: DataFrame, seconds: int = MIN_SECONDS) -> DataFrame:
    """Keep trips whose known duration exceeds ``seconds``."""
    return trips.where(min_duration_rule(seconds))


def filter_max_rate(trips: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Keep trips costing at most ``max_rate`` per second; zero and negative
    totals stay, null totals go."""
    return trips.where(max_rate_rule(max_rate))


def plausible(trips: DataFrame, seconds: int = MIN_SECONDS, max_rate: float = MAX_RATE) -> DataFrame:
    """Both cleaning rules: a real duration and a believable cost rate."""
    return trips.where(min_duration_rule(seconds) & max_rate_rule(max_rate))


def with_year(trips: DataFrame) -> DataFrame:
    return trips.withColumn("yr", trip_year("trip_start_timestamp"))


def clean_trips(trips: DataFrame, window: MonthWindow, whole_end_day: bool = False) -> DataFrame:
    """Plausible trips of the window with their start year: the trip extract."""
    return with_year(plausible(filter_trip_period(trips, window, whole_end_day)))


def plausible_since(trips: DataFrame, after=DEFAULT_AFTER) -> DataFrame:
    """Plausible trips started after a date, with their start year."""
    return with_year(plausible(filter_trips_after(trips, after)))


def filter_weather_period(observations: DataFrame, window: MonthWindow,
                          columns=("id", "date", "element", "value", "time")) -> DataFrame:
    """Observations dated inside the window, both ends included."""
    out = observations.where(
        F.col("date").between(F.lit(window.start).cast("date"), F.lit(window.end).cast("date")))
    return out.select(*columns) if columns else out


def filter_bbox(df: DataFrame, box: BoundingBox, pad: float = 0.0,
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose point lies in the box widened by ``pad``, edges included."""
    return df.where(box.padded(pad).contains(lat, lon))


def filter_element(observations: DataFrame, element: str = "PRCP") -> DataFrame:
    """Observations of one measurement type."""
    return observations.where(F.col("element") == element)


def filter_known_location(points: DataFrame, location: str = "location") -> DataFrame:
    return points.where(F.col(location).isNotNull())


def filter_complete_route(trips: DataFrame) -> DataFrame:
    """Trips with both endpoints known."""
    return trips.where(F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull())
