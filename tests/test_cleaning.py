import datetime as dt

from cabweather.functions.dates import month_window
from cabweather.operators.filters import clean_trips, plausible_since
from cabweather.schemas import TRIP_SCHEMA


def trip(key, start, seconds, total):
    values = {f.name: None for f in TRIP_SCHEMA.fields}
    values.update(unique_key=key, trip_start_timestamp=start, trip_seconds=seconds,
                  trip_total=total)
    return tuple(values[f.name] for f in TRIP_SCHEMA.fields)


def test_cleaning_rules(spark):
    # Made-up trips, one per boundary of the cleaning rules.
    day = dt.datetime(2023, 5, 5, 10, 0)
    rows = [
        trip("sixty", day, 60, 10.0),
        trip("sixty_one", day, 61, 61.0),
        trip("too_dear", day, 61, 61.01),
        trip("zero", day, 0, 10.0),
        trip("no_seconds", day, None, 10.0),
        trip("no_total", day, 600, None),
        trip("free", day, 600, 0.0),
        trip("refund", day, 600, -5.0),
        trip("last_midnight", dt.datetime(2023, 9, 30, 0, 0), 600, 10.0),
        trip("last_day_later", dt.datetime(2023, 9, 30, 0, 15), 600, 10.0),
        trip("first_midnight", dt.datetime(2022, 8, 1, 0, 0), 600, 10.0),
        trip("before", dt.datetime(2022, 7, 31, 23, 45), 600, 10.0),
        trip("twice", day, 600, 10.0),
        trip("twice", day, 600, 10.0),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    window = month_window("2023-10-15")
    kept = sorted(r.unique_key for r in clean_trips(trips, window).collect())
    assert kept == sorted(["sixty_one", "free", "refund", "last_midnight", "first_midnight",
                           "twice", "twice"])
    whole = {r.unique_key for r in clean_trips(trips, window, whole_end_day=True).collect()}
    assert "last_day_later" in whole
    assert clean_trips(trips, window).first()["yr"] in (2022, 2023)
    since = {r.unique_key for r in plausible_since(trips, "2023-09-30 00:00:00").collect()}
    assert since == {"last_day_later"}
