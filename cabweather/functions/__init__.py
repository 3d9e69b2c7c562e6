"""Scalar column functions: trip rules, time keys and geodesic distance."""

from cabweather.functions.dates import (
    MonthWindow,
    month_window,
    rolling_window_columns,
)
from cabweather.functions.geodesy import with_geodesic_distance
from cabweather.functions.scalars import (
    day_key,
    hhmm,
    money,
    month_key,
    observation_time,
    second_rate,
    trip_year,
    truncate_int,
)

__all__ = [
    "MonthWindow", "month_window", "rolling_window_columns", "with_geodesic_distance",
    "day_key", "hhmm", "money", "month_key", "observation_time",
    "second_rate", "trip_year", "truncate_int",
]
