"""Distance queries against a brute-force evaluation in plain Python."""

import math

import duckdb
import pytest
from blotter.plans import stations
from blotter.schemas import WGS84_A, WGS84_F
from tests.conftest import assert_same_rows, duck_rows


def vincenty_km(lat1, lon1, lat2, lon2):
    """Textbook Vincenty inverse, iterated to convergence, for checking results."""
    if None in (lat1, lon1, lat2, lon2) or abs(lat1) > 90 or abs(lat2) > 90:
        return None
    a, f = WGS84_A, WGS84_F
    b = (1 - f) * a
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sigma = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm**2) - big_b / 6 * c2sm * (-3 + 4 * ss**2) * (-3 + 4 * c2sm**2)))
    return b * big_a * (sigma - ds) / 1000


KNOWN = [
    (0.0, 0.0, 0.0, 1.0, 111.319490793),
    (0.0, 0.0, 90.0, 0.0, 10001.965729312),
    (34.0, -118.0, 34.0, -118.0, 0.0),
    (34.0, -118.3, 34.03, -118.3, 3.327679709),
    (34.0, -118.3, 34.0, -118.27, 2.771543573),
    (34.05, -118.25, 34.1, -118.3, 7.215263958),
    (0.0, 179.5, 0.0, -179.5, 111.319490793),
    (34.0, 0.0, 34.0, -118.3, 10112.188285511),
]


def test_firearm_distances_match_brute_force(spark, odd_dir):
    got = stations.firearm_incident_distances_job(spark, odd_dir)
    pairs = duck_rows(
        odd_dir,
        f"""SELECT r.dr_no, r.area, s.division, r.lat, r.lon, s.y, s.x
            FROM ({stations.LOCATED_FIREARM_INCIDENTS_DUCKDB}) r JOIN police_stations s ON s.prec = r.area""",
    )
    expected = [(dr, area, div, vincenty_km(lat, lon, y, x)) for dr, area, div, lat, lon, y, x in pairs]
    assert_same_rows(got, expected)


def test_station_distance_matches_brute_force(spark, odd_dir):
    pairs = duck_rows(
        odd_dir,
        f"""SELECT s.division, r.lat, r.lon, s.y, s.x
            FROM ({stations.LOCATED_FIREARM_INCIDENTS_DUCKDB}) r JOIN police_stations s ON s.prec = r.area""",
    )
    by_div: dict[str, list[float]] = {}
    for div, lat, lon, y, x in pairs:
        d = vincenty_km(lat, lon, y, x)
        if d is not None:
            by_div.setdefault(div, []).append(d)
    expected = [(div, sum(v) / len(v), len(v)) for div, v in by_div.items()]
    got = stations.station_distance_job(spark, odd_dir)
    assert got.columns == ["division", "average_distance", "crime_total"]
    assert_same_rows(got, expected)
    counts = [r.crime_total for r in got.collect()]
    assert counts == sorted(counts, reverse=True)


def test_join_strategies_agree_on_distance(spark, odd_dir):
    reports, st = stations._inputs(spark, odd_dir)
    base = sorted(stations.station_distance(reports, st).collect())
    for strategy in ("broadcast", "sort_merge", "shuffle_hash", "repartition"):
        other = sorted(stations.station_distance(reports, st, strategy).collect())
        assert [(r[0], r[2]) for r in other] == [(r[0], r[2]) for r in base]
        for x, y in zip(other, base):
            assert x[1] == pytest.approx(y[1], rel=1e-12)


def test_grouped_variants_match_brute_force(spark, odd_dir):
    rows = duck_rows(
        odd_dir,
        """SELECT s.division, r.weapon_used_cd, TRY_CAST(split_part(split_part(r.date_occ, ' ', 1), '/', 3) AS INTEGER),
                  r.lat, r.lon, s.y, s.x
           FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s) r
           JOIN police_stations s ON s.prec = r.area WHERE (r.lat <> 0 OR r.lon <> 0)""",
    )
    by_class: dict[tuple, list[float]] = {}
    by_year: dict[tuple, list[float]] = {}
    for div, w, year, lat, lon, y, x in rows:
        d = vincenty_km(lat, lon, y, x)
        cls = "none" if w is None else ("firearm" if 100 <= w <= 199 else "other")
        by_class.setdefault((div, cls), [])
        if cls == "firearm":
            by_year.setdefault((div, year), [])
        if d is not None:
            by_class[(div, cls)].append(d)
            if cls == "firearm":
                by_year[(div, year)].append(d)

    def summary(groups):
        return [(*k, sum(v) / len(v) if v else None, len(v)) for k, v in groups.items()]

    assert_same_rows(stations.station_distance_all_weapons_job(spark, odd_dir), summary(by_class))
    assert_same_rows(stations.firearm_distance_by_year_job(spark, odd_dir), summary(by_year))


def test_station_pairs_and_nearest(spark, odd_dir):
    st = duck_rows(odd_dir, "SELECT fid, division, y, x, prec FROM police_stations")
    expected = [
        (a[0], b[0], a[1], b[1], vincenty_km(a[2], a[3], b[2], b[3])) for a in st for b in st if a[0] < b[0]
    ]
    assert_same_rows(stations.station_pair_distances_job(spark, odd_dir), expected)

    reports = duck_rows(
        odd_dir,
        """SELECT area, lat, lon FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0) AND lat BETWEEN -90 AND 90""",
    )
    cache: dict[tuple, tuple] = {}
    tally: dict[int, list[int]] = {}
    for area, lat, lon in reports:
        own = [s for s in st if s[4] == area]
        if not own:
            continue
        key = (area, lat, lon)
        if key not in cache:
            best_all = min(vincenty_km(lat, lon, s[2], s[3]) for s in st)
            best_own = min(vincenty_km(lat, lon, s[2], s[3]) for s in own)
            cache[key] = best_all < best_own
        t = tally.setdefault(area, [0, 0])
        t[0] += 1
        t[1] += int(cache[key])
    expected = [(a, n, m, m / n) for a, (n, m) in tally.items()]
    assert_same_rows(stations.nearest_station_mismatch_job(spark, odd_dir), expected)
    in_blocks = stations.nearest_station_mismatch(*stations._inputs(spark, odd_dir), block_rows=4)
    assert_same_rows(in_blocks, expected)


def test_lookup_join_is_broadcast_and_reports_are_not_shuffled(spark, small_dir):
    plan = stations.incident_station_pairs_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_no_python_in_distance_plans(spark, small_dir):
    for job in (stations.station_distance_job, stations.nearest_station_mismatch_job):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_duckdb_pairs_sanity(odd_dir):
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
    assert len(duck_rows(odd_dir, stations.FIREARM_COUNTS_BY_DIVISION_DUCKDB)) > 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (stations.firearm_incident_distances_job, stations.FIREARM_INCIDENT_DISTANCES_DUCKDB),
        (stations.station_distance_job, stations.STATION_DISTANCE_DUCKDB),
        (stations.firearm_distance_by_year_job, stations.FIREARM_DISTANCE_BY_YEAR_DUCKDB),
        (stations.station_distance_all_weapons_job, stations.STATION_DISTANCE_ALL_WEAPONS_DUCKDB),
        (stations.station_pair_distances_job, stations.STATION_PAIR_DISTANCES_DUCKDB),
        (stations.nearest_station_mismatch_job, stations.NEAREST_STATION_MISMATCH_DUCKDB),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_distance_jobs_match_duckdb_geodesic(spark, odd_dir, small_dir, job, sql):
    for d in (odd_dir, small_dir):
        assert_same_rows(job(spark, d), duck_rows(d, sql))
