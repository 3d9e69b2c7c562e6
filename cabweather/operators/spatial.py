"""Nearest-station matching of trip endpoints.

Points carry ``trip_location, trip_latitude, trip_longitude``; stations
carry ``id, name, state, station_latitude, station_longitude``.

The band join is an equi-join on grid cells: each point falls in one cell
slightly wider than the band, each station is copied to the 3 x 3 cells
around its own, and the exact band test runs on the matched pairs.  No pair
outside neighbouring cells is ever formed, so the work grows with the number
of candidates, not with points x stations.

The nearest station is sought without pairs: a cell's stations are one list, and
each point drops those that cannot be nearest inside its own row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabweather.functions.geodesy import (
    MIN_METRES_PER_DEGREE_LAT,
    MIN_RADIUS,
    SPHERE_RATIO_MARGIN,
    great_circle_distance,
    iterations_for,
    with_geodesic_distance,
)

POINT_KEY = ["trip_location", "trip_latitude", "trip_longitude"]
STATION_COLUMNS = ["name", "id", "state", "station_latitude", "station_longitude"]
NEAREST_COLUMNS = POINT_KEY + STATION_COLUMNS + ["distance"]

DEFAULT_BAND = 0.7
SMALL_CELL = 0.001       # degrees, about 100 metres


def as_points(points: DataFrame) -> DataFrame:
    """``location, latitude, longitude`` renamed to the point columns."""
    return points.select(
        F.col("location").alias("trip_location"),
        F.col("latitude").cast("double").alias("trip_latitude"),
        F.col("longitude").cast("double").alias("trip_longitude"))


def as_stations(stations: DataFrame) -> DataFrame:
    """The station columns a match carries."""
    return stations.select(
        "id", "name", "state",
        F.col("latitude").cast("double").alias("station_latitude"),
        F.col("longitude").cast("double").alias("station_longitude"))


def with_distance(pairs: DataFrame,
                  a: tuple[str, str] = ("trip_latitude", "trip_longitude"),
                  b: tuple[str, str] = ("station_latitude", "station_longitude"),
                  name: str = "distance", max_degrees: float = 180.0) -> DataFrame:
    """Adds the WGS-84 geodesic distance in metres between two points that
    are at most ``max_degrees`` apart on each axis."""
    return with_geodesic_distance(pairs, a[0], a[1], b[0], b[1], name,
                                  iterations_for(max_degrees))


def band_join(points: DataFrame, stations: DataFrame, degrees: float = DEFAULT_BAND,
              wrap_longitude: bool = False,
              distance: bool = True) -> DataFrame:
    """Candidate pairs: stations within ``degrees`` of a point on both axes.

    Edges are included and null coordinates give no pair.  Longitudes do not
    wrap at the antimeridian unless ``wrap_longitude`` is set.  Each pair
    appears once (with wrapping, a pair exactly half the globe apart in
    longitude may appear twice), with its geodesic ``distance`` unless
    ``distance`` is off.
    """
    pairs = (_points_in_cells(points, degrees)
             .join(_stations_by_cell(stations, degrees, wrap_longitude), ["_cell_lat", "_cell_lon"])
             .where((F.abs(F.col("station_latitude") - F.col("trip_latitude")) <= degrees)
                    & (F.abs(F.col("_band_lon") - F.col("trip_longitude")) <= degrees))
             .drop("_cell_lat", "_cell_lon", "_band_lon"))
    return with_distance(pairs, max_degrees=degrees) if distance else pairs


def _cell_size(degrees: float) -> float:
    return degrees * (1 + 1e-6)


def _points_in_cells(points: DataFrame, degrees: float) -> DataFrame:
    """Points with coordinates, and the grid cell of each."""
    cell = _cell_size(degrees)
    return (points
            .where(F.col("trip_latitude").isNotNull() & F.col("trip_longitude").isNotNull())
            .withColumn("_cell_lat", F.floor(F.col("trip_latitude") / cell))
            .withColumn("_cell_lon", F.floor(F.col("trip_longitude") / cell)))


def _stations_by_cell(stations: DataFrame, degrees: float, wrap_longitude: bool) -> DataFrame:
    """Each station once for every cell around its own."""
    cell = _cell_size(degrees)
    sts = stations.where(F.col("station_latitude").isNotNull()
                         & F.col("station_longitude").isNotNull())
    sts = sts.withColumn("_band_lon", F.col("station_longitude"))
    if wrap_longitude:
        shifted = [sts.withColumn("_band_lon", F.col("station_longitude") + shift)
                   for shift in (-360.0, 360.0)]
        for s in shifted:
            sts = sts.unionByName(s)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (sts
            .withColumn("_dlat", F.explode(offsets))
            .withColumn("_dlon", F.explode(offsets))
            .withColumn("_cell_lat", F.floor(F.col("station_latitude") / cell) + F.col("_dlat"))
            .withColumn("_cell_lon", F.floor(F.col("_band_lon") / cell) + F.col("_dlon"))
            .drop("_dlat", "_dlon"))


def near_candidates(points: DataFrame, stations: DataFrame, degrees: float,
                    wrap_longitude: bool = False) -> DataFrame:
    """Each point with the stations within the band that may be its nearest.

    The great-circle distance bounds the ellipsoidal one within a known
    ratio, so a station whose lower bound exceeds the smallest upper bound
    of the point is provably farther than another one.  That leaves one or two
    stations for most points.
    """
    cells = _stations_by_cell(stations, degrees, wrap_longitude).groupBy("_cell_lat", "_cell_lon").agg(
        F.collect_list(F.struct(*STATION_COLUMNS, "_band_lon")).alias("_near"))
    within = F.filter("_near", lambda s: (F.abs(s["station_latitude"] - F.col("trip_latitude")) <= degrees)
                      & (F.abs(s["_band_lon"] - F.col("trip_longitude")) <= degrees))
    rough = F.transform(within, lambda s: F.struct(great_circle_distance(
        F.col("trip_latitude"), F.col("trip_longitude"), s["station_latitude"], s["station_longitude"]).alias("metres"),
        s.alias("station")))
    reach = F.array_min("_rough")["metres"] * (1 + SPHERE_RATIO_MARGIN)
    return (_points_in_cells(points, degrees).join(cells, ["_cell_lat", "_cell_lon"])
            .select(*points.columns, rough.alias("_rough"))
            .withColumn("_reach", reach)
            .withColumn("_found", F.explode(F.filter(
                "_rough", lambda r: r["metres"] * (1 - SPHERE_RATIO_MARGIN) <= F.col("_reach"))))
            .select(*points.columns, *[F.col(f"_found.station.{c}").alias(c) for c in STATION_COLUMNS]))


def nearest_of_candidates(pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The nearest station of each point among its candidate pairs.

    Ties in distance go to the smallest station id.  One partial aggregate
    per point; no window sort.
    """
    extra = extra or []
    best = F.min(F.struct("distance", "id", "name", "state", "station_latitude",
                          "station_longitude", *extra)).alias("_best")
    out = pairs.groupBy(*POINT_KEY).agg(best)
    return out.select(*POINT_KEY, *[F.col(f"_best.{c}").alias(c) for c in STATION_COLUMNS],
                      F.col("_best.distance").alias("distance"),
                      *[F.col(f"_best.{c}").alias(c) for c in extra])


def nearest_join(points: DataFrame, stations: DataFrame, degrees: float = DEFAULT_BAND) -> DataFrame:
    """Nearest station within the band; a point with no candidate has no row.

    Only candidates that may be nearest get the exact geodesic distance.
    """
    pairs = with_distance(near_candidates(points, stations, degrees), max_degrees=degrees)
    return nearest_of_candidates(pairs).select(*NEAREST_COLUMNS)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder, cutting lineage."""
    return df.checkpoint(eager=True)


def nearest_join_widening(points: DataFrame, stations: DataFrame,
                          start: float = DEFAULT_BAND, factor: float = 2.0) -> DataFrame:
    """Every point with coordinates gets a station, from the first band
    (``start``, ``start * factor``, ...) that holds one.  Adds ``band``."""
    remaining = points.where(F.col("trip_latitude").isNotNull()
                             & F.col("trip_longitude").isNotNull())
    remaining = _checkpointed(remaining.select(*POINT_KEY).distinct())
    found_parts = []
    band = start
    while True:
        found = nearest_join(remaining, stations, band)
        found = _checkpointed(found.withColumn("band", F.lit(float(band))))
        found_parts.append(found)
        remaining = _checkpointed(remaining.join(found.select(*POINT_KEY), POINT_KEY, "left_anti"))
        if band >= 360 or remaining.isEmpty():
            break
        band *= factor
    out = found_parts[0]
    for part in found_parts[1:]:
        out = out.unionByName(part)
    return out


def _unseen_bound(band: float):
    """Lower bound in metres on the distance from a point to any station
    outside a band of ``band`` degrees around it (longitudes wrapping)."""
    if band >= 180:
        return F.lit(float("inf"))
    lat_bound = band * MIN_METRES_PER_DEGREE_LAT
    lon_angle = F.asin(F.cos(F.radians(F.col("trip_latitude")))
                       * math.sin(math.radians(min(band, 90.0))))
    lon_bound = lon_angle * MIN_RADIUS
    return 0.99 * F.least(F.lit(lat_bound), lon_bound)


def nearest_join_global(points: DataFrame, stations: DataFrame,
                        start: float = DEFAULT_BAND, factor: float = 2.0) -> DataFrame:
    """The nearest station of every point with coordinates among all
    stations, with no band limit.

    Searches a band around each point and widens it only for the points whose
    nearest candidate is not provably nearer than every station outside the
    band.  Longitudes wrap, so a station across the antimeridian is found.
    """
    remaining = points.where(F.col("trip_latitude").isNotNull()
                             & F.col("trip_longitude").isNotNull())
    remaining = _checkpointed(remaining.select(*POINT_KEY).distinct())
    found_parts = []
    band = start
    while True:
        pairs = with_distance(near_candidates(remaining, stations, band, wrap_longitude=True), max_degrees=band)
        nearest = nearest_of_candidates(pairs)
        settled = _checkpointed(nearest.where(F.col("distance") <= _unseen_bound(band))
                                .select(*NEAREST_COLUMNS))
        found_parts.append(settled)
        remaining = _checkpointed(remaining.join(settled.select(*POINT_KEY), POINT_KEY, "left_anti"))
        if band >= 180 or remaining.isEmpty():
            break
        band = min(band * factor, 180.0)
    out = found_parts[0]
    for part in found_parts[1:]:
        out = out.unionByName(part)
    return out


def station_per_location(nearest: DataFrame) -> DataFrame:
    """One lookup row per location text: the nearest when a location has
    several coordinate pairs, ties to the smallest id."""
    best = F.min(F.struct("distance", "id", "name", "state", "station_latitude",
                          "station_longitude", "trip_latitude", "trip_longitude")).alias("_b")
    out = nearest.where(F.col("trip_location").isNotNull()).groupBy("trip_location").agg(best)
    return out.select("trip_location", *[F.col(f"_b.{c}").alias(c) for c in
                                         ["trip_latitude", "trip_longitude"] + STATION_COLUMNS
                                         + ["distance"]])


def station_per_cell(nearest: DataFrame) -> DataFrame:
    """The lookup's stations by small grid cell: one ``_station`` of the cell's points, and
    whether its points are ``_mixed``, nearest to several.

    There are as many cells as the area has, however many points lie in them.
    """
    return (nearest.groupBy(*small_cell("trip_latitude", "trip_longitude"))
            .agg(F.min(F.struct("id", "name", "station_latitude", "station_longitude")).alias("_station"),
                 (F.min("id") != F.max("id")).alias("_mixed")))


def small_cell(latitude: str, longitude: str) -> list[Column]:
    return [F.floor(F.col(c) / SMALL_CELL).alias(name)
            for c, name in ((latitude, "_cell_lat"), (longitude, "_cell_lon"))]
