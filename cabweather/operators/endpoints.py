"""Trip endpoints as points: projections, distinct sets and bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ("pickup", "dropoff")
POINT_COLUMNS = ("location", "latitude", "longitude")


def project_endpoint(trips: DataFrame, side: str) -> DataFrame:
    """One side's triple renamed to ``location, latitude, longitude``."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    return trips.select(
        F.col(f"{side}_location").alias("location"),
        F.col(f"{side}_latitude").alias("latitude"),
        F.col(f"{side}_longitude").alias("longitude"))


def distinct_endpoint(trips: DataFrame, side: str) -> DataFrame:
    """Distinct triples of one side; the all-null triple is kept once."""
    return project_endpoint(trips, side).distinct()


def endpoint_points(trips: DataFrame) -> DataFrame:
    """Pickup and drop-off triples of every trip, in one scan of the trips."""
    pick = F.struct(*[F.col(f"pickup_{c}").alias(c) for c in POINT_COLUMNS])
    drop = F.struct(*[F.col(f"dropoff_{c}").alias(c) for c in POINT_COLUMNS])
    return trips.select(F.inline(F.array(pick, drop)))


def endpoint_union(trips: DataFrame) -> DataFrame:
    """Distinct pickup and drop-off triples together, the null triple kept."""
    return endpoint_points(trips).distinct()


def distinct_locations(trips: DataFrame) -> DataFrame:
    """Distinct known endpoints: triples of both sides with a location."""
    return endpoint_points(trips).where(F.col("location").isNotNull()).distinct()


def bounding_box(points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row: the extremes of latitude and longitude, nulls ignored."""
    return points.agg(
        F.max(lat).cast("double").alias("latitude_max"),
        F.min(lat).cast("double").alias("latitude_min"),
        F.max(lon).cast("double").alias("longitude_max"),
        F.min(lon).cast("double").alias("longitude_min"))


def coordinate_range(trips: DataFrame) -> DataFrame:
    """Bounding box of both endpoints of the given trips, in one aggregate.

    Latitude and longitude are taken separately, so a point with one null
    coordinate still counts for the other.
    """
    return trips.agg(
        F.max(F.greatest("pickup_latitude", "dropoff_latitude")).alias("latitude_max"),
        F.min(F.least("pickup_latitude", "dropoff_latitude")).alias("latitude_min"),
        F.max(F.greatest("pickup_longitude", "dropoff_longitude")).alias("longitude_max"),
        F.min(F.least("pickup_longitude", "dropoff_longitude")).alias("longitude_min"))
