import math
import random

import pytest
from pyspark.sql import functions as F

from cabweather.operators import spatial
from cabweather.plans import stations
from cabweather.plans.common import RunContext


def vincenty(lat1, lon1, lat2, lon2):
    """Independent check: Vincenty's inverse method in plain Python."""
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


def nearest_brute(points, sts, band=None, wrap=False):
    out = {}
    for loc, plat, plon in points:
        if plat is None or plon is None:
            continue
        best = None
        for sid, slat, slon in sts:
            dlon = abs(slon - plon)
            if wrap:
                dlon = min(dlon, 360 - dlon)
            if band is not None and (abs(slat - plat) > band or dlon > band):
                continue
            cand = (vincenty(plat, plon, slat, slon), sid)
            best = cand if best is None or cand < best else best
        if best:
            out[loc] = best
    return out


@pytest.fixture()
def random_sides(spark):
    rng = random.Random(5)
    sts = [(f"S{i:03d}", round(rng.uniform(41.0, 43.0), 4), round(rng.uniform(-89.0, -86.5), 4))
           for i in range(60)]
    sts.append(("S999", sts[0][1], sts[0][2]))
    pts = [(f"P{i}", rng.uniform(40.5, 43.5), rng.uniform(-89.5, -86.0)) for i in range(150)]
    pts.append(("Pnull", None, -87.0))
    pts.append(("Ptie", sts[0][1], sts[0][2]))
    points = spark.createDataFrame(pts, "trip_location string, trip_latitude double, "
                                        "trip_longitude double")
    stations_df = spark.createDataFrame(
        [(s, "n" + s, "IL", la, lo) for s, la, lo in sts],
        "id string, name string, state string, station_latitude double, "
        "station_longitude double")
    return pts, sts, points, stations_df


@pytest.mark.parametrize("band", [0.05, 0.3, 0.7])
def test_nearest_join_matches_brute_force(random_sides, band):
    pts, sts, points, stations_df = random_sides
    got = {r.trip_location: (r.distance, r.id)
           for r in spatial.nearest_join(points, stations_df, band).collect()}
    expected = nearest_brute(pts, sts, band)
    assert set(got) == set(expected)
    for loc, (d, sid) in expected.items():
        assert got[loc][1] == sid
        assert abs(got[loc][0] - d) < 1e-3
    assert got["Ptie"][1] == "S000"


def test_band_join_is_every_pair_in_band(random_sides):
    pts, sts, points, stations_df = random_sides
    pairs = spatial.band_join(points, stations_df, 0.3).collect()
    expected = {(p, s) for p, pa, po in pts if pa is not None
                for s, sa, so in sts if abs(sa - pa) <= 0.3 and abs(so - po) <= 0.3}
    got = [(r.trip_location, r.id) for r in pairs]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_global_and_widening(spark, random_sides):
    pts, sts, points, stations_df = random_sides
    far = spark.createDataFrame([("far", 10.0, 20.0), ("dateline", 42.0, 179.9)],
                                points.schema)
    extra = spark.createDataFrame([("Sx", "nx", None, 42.1, -179.95)], stations_df.schema)
    all_points = points.unionByName(far)
    all_stations = stations_df.unionByName(extra)
    every = sts + [("Sx", 42.1, -179.95)]
    pts_all = pts + [("far", 10.0, 20.0), ("dateline", 42.0, 179.9)]
    glob = {r.trip_location: (r.distance, r.id)
            for r in spatial.nearest_join_global(all_points, all_stations).collect()}
    expected = nearest_brute(pts_all, every, wrap=True)
    assert set(glob) == set(expected)
    for loc, (d, sid) in expected.items():
        assert glob[loc][1] == sid and abs(glob[loc][0] - d) < 1e-2
    wide = {r.trip_location: (r.id, r.band)
            for r in spatial.nearest_join_widening(all_points, all_stations).collect()}
    assert set(wide) == set(expected)
    for loc, plat, plon in pts_all:
        if plat is None:
            continue
        band = wide[loc][1]
        inside = [s for s in every if abs(s[1] - plat) <= band and abs(s[2] - plon) <= band]
        assert inside
        if band > 0.7:
            half = band / 2
            assert not [s for s in every if abs(s[1] - plat) <= half and abs(s[2] - plon) <= half]


def test_lookup_job_matches_candidates(spark, sf001):
    lookup = {(r.trip_location, r.trip_latitude, r.trip_longitude): (r.id, r.distance)
              for r in stations.nearest_station_lookup(spark, sf001).collect()}
    cands = stations.station_candidates_in_band(spark, sf001).collect()
    best = {}
    for r in cands:
        key = (r.trip_location, r.trip_latitude, r.trip_longitude)
        cand = (r.distance, r.id)
        best[key] = cand if key not in best or cand < best[key] else best[key]
    assert lookup == {k: (v[1], v[0]) for k, v in best.items()}
    points = stations.trip_points(RunContext(spark, sf001)).count()
    assert len(lookup) <= points
