"""Brute-force answers for the station and weather matching: every
endpoint against every station in plain Python, then DuckDB's own as-of
join over the result."""

from __future__ import annotations

import math

import pandas as pd


def vincenty(lat1, lon1, lat2, lon2):
    """Vincenty's inverse method in plain Python, iterated to convergence."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    big_l = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        csa = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / csa if csa else 0.0
        c = f / 16 * csa * (4 + f * (4 - 3 * csa))
        prev, lam = lam, big_l + (1 - c) * f * sa * (
            sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u_sq = csa * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (
        -3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * big_a * (sig - ds)


LOOKUP_COLUMNS = ["trip_location", "trip_latitude", "trip_longitude", "name", "id", "state",
                  "station_latitude", "station_longitude", "distance"]


def nearest_lookup(points, stations, band: float) -> pd.DataFrame:
    """points: (location, lat, lon); stations: (id, name, state, lat, lon)."""
    rows = []
    for loc, plat, plon in points:
        if plat is None or plon is None or (isinstance(plat, float) and math.isnan(plat)):
            continue
        best = None
        for sid, name, state, slat, slon in stations:
            if abs(slat - plat) > band or abs(slon - plon) > band:
                continue
            cand = (vincenty(plat, plon, slat, slon), sid, name, state, slat, slon)
            if best is None or cand[:2] < best[:2]:
                best = cand
        if best:
            d, sid, name, state, slat, slon = best
            rows.append((loc, plat, plon, name, sid, state, slat, slon, d))
    return pd.DataFrame(rows, columns=LOOKUP_COLUMNS)
