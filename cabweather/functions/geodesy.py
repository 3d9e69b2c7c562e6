"""Ellipsoidal distance computed by Spark's own expressions.

``with_geodesic_distance`` adds the length in metres of the shortest path
between two points on the WGS-84 ellipsoid, by Vincenty's inverse method
(Survey Review, 1975).  Each iteration is two short projections of native
functions, so the computation stays inside generated code, with no Python
worker.
Ten iterations settle the longitude on the auxiliary sphere far below a
millimetre for any pair that is not nearly antipodal; for nearly antipodal
pairs the method does not settle and the result is only approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Smallest radius of curvature of the ellipsoid (meridional, at the equator),
# used for lower bounds on distances.
MIN_RADIUS = WGS84_A * (1 - (2 * WGS84_F - WGS84_F ** 2))
# Shortest length of one degree of latitude (at the equator), in metres.
MIN_METRES_PER_DEGREE_LAT = MIN_RADIUS * math.pi / 180

ITERATIONS = 10

_TEMP = ["_g_l", "_g_su1", "_g_cu1", "_g_su2", "_g_cu2", "_g_lam", "_g_ss", "_g_cs", "_g_sa"]


def _num(x: float) -> str:
    """A double literal in Spark SQL."""
    return f"{x!r}D"


def _with_sigma(df: DataFrame) -> DataFrame:
    """Adds ``_g_ss``, ``_g_cs`` and ``_g_sa``: sine and cosine of the
    angular distance and sine of the azimuth for the current ``_g_lam``."""
    sl, cl = "sin(_g_lam)", "cos(_g_lam)"
    ss = (f"sqrt(pow(_g_cu2 * {sl}, 2) + "
          f"pow(_g_cu1 * _g_su2 - _g_su1 * _g_cu2 * {cl}, 2))")
    df = df.withColumns({"_g_ss": F.expr(ss),
                         "_g_cs": F.expr(f"_g_su1 * _g_su2 + _g_cu1 * _g_cu2 * {cl}")})
    return df.withColumn("_g_sa", F.expr(
        f"CASE WHEN _g_ss = 0 THEN 0D ELSE _g_cu1 * _g_cu2 * {sl} / _g_ss END"))


def _terms() -> dict[str, str]:
    """SQL text of the terms built on the stored sigma columns."""
    csa = "(1D - _g_sa * _g_sa)"
    c2m = f"(CASE WHEN {csa} = 0 THEN 0D ELSE _g_cs - 2D * _g_su1 * _g_su2 / {csa} END)"
    return {"csa": csa, "c2m": c2m, "sig": "atan2(_g_ss, _g_cs)"}


def with_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                           name: str = "distance", iterations: int = ITERATIONS) -> DataFrame:
    """Adds ``name``: the WGS-84 geodesic distance in metres between
    (``lat1``, ``lon1``) and (``lat2``, ``lon2``), in degrees.

    Null when any coordinate is null.
    """
    c, f = F.col, WGS84_F
    phi1 = F.radians(c(lat1).cast("double"))
    phi2 = F.radians(c(lat2).cast("double"))
    u1 = F.atan((1 - f) * F.tan(phi1))
    u2 = F.atan((1 - f) * F.tan(phi2))
    big_l = F.radians(c(lon2).cast("double") - c(lon1).cast("double"))
    df = df.withColumns({
        "_g_l": big_l, "_g_su1": F.sin(u1), "_g_cu1": F.cos(u1),
        "_g_su2": F.sin(u2), "_g_cu2": F.cos(u2), "_g_lam": big_l,
    })
    fl = _num(f)
    for _ in range(iterations):
        df = _with_sigma(df)
        t = _terms()
        cc = f"({_num(f / 16)} * {t['csa']} * (4D + {fl} * (4D - 3D * {t['csa']})))"
        lam = (f"_g_l + (1D - {cc}) * {fl} * _g_sa * ({t['sig']} + {cc} * _g_ss * "
               f"({t['c2m']} + {cc} * _g_cs * (-1D + 2D * pow({t['c2m']}, 2))))")
        df = df.withColumn("_g_lam", F.expr(lam))
    df = _with_sigma(df)
    t = _terms()
    a, b = WGS84_A, WGS84_B
    u_sq = f"({t['csa']} * {_num((a * a - b * b) / (b * b))})"
    big_a = f"(1D + {u_sq} / 16384D * (4096D + {u_sq} * (-768D + {u_sq} * (320D - 175D * {u_sq}))))"
    big_b = f"({u_sq} / 1024D * (256D + {u_sq} * (-128D + {u_sq} * (74D - 47D * {u_sq}))))"
    c2m = t["c2m"]
    delta = (f"({big_b} * _g_ss * ({c2m} + {big_b} / 4D * (_g_cs * (-1D + 2D * pow({c2m}, 2))"
             f" - {big_b} / 6D * {c2m} * (-3D + 4D * pow(_g_ss, 2)) * (-3D + 4D * pow({c2m}, 2)))))")
    df = df.withColumn(name, F.expr(f"{_num(b)} * {big_a} * ({t['sig']} - {delta})"))
    return df.drop(*_TEMP)


# Mean Earth radius in metres, for great-circle bounds.
MEAN_RADIUS = 6371008.8
# The WGS-84 geodesic and the great circle on the mean sphere differ by
# less than 0.6 percent for any pair of points; 1 percent bounds both ways.
SPHERE_RATIO_MARGIN = 0.01


def great_circle_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on the mean sphere: a cheap bound on the
    ellipsoidal distance, within ``SPHERE_RATIO_MARGIN`` of it."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * MEAN_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def iterations_for(max_degrees: float) -> int:
    """Vincenty iterations needed for pairs at most ``max_degrees`` apart on
    each axis: short pairs settle to far below a micrometre in seven."""
    return 7 if max_degrees <= 10 else ITERATIONS
