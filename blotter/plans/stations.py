"""Distances from incidents to police stations.

A report is paired with the station(s) whose ``prec`` equals its ``area``. The station
table is a small lookup, so the pairing is a size-checked broadcast join and the reports
are never shuffled for it.

Aggregates over distances first count reports per distinct (area, lat, lon), compute each
distinct point-to-station distance once and then take count-weighted means: coordinates
repeat heavily, and the geodesic fold is the costliest expression in these plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import year_of
from blotter.functions.geo import (
    CHORD_MARGIN,
    geodesic_km,
    geodesic_km_sql,
    has_location,
    squared_chord,
    unit_vector,
    usable_location,
)
from blotter.functions.labels import is_firearm, weapon_class
from blotter.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join
from blotter.schemas import WGS84_A, WGS84_F
from blotter.sources.tables import load_reports, load_table


def located_firearm_incidents(reports: DataFrame) -> DataFrame:
    """Firearm reports (weapon code 100-199) whose location is not the (0, 0) placeholder."""
    return reports.where(is_firearm("weapon_used_cd") & has_location("lat", "lon"))


def _stations(stations: DataFrame) -> DataFrame:
    return stations.select("prec", "division", F.col("x").alias("station_lon"), F.col("y").alias("station_lat"))


def incident_station_pairs(reports: DataFrame, stations: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each report with each station assigned to its area (inner join on area = prec)."""
    st = stations.select(F.col("prec").alias("area"), "division", "x", "y")
    return join(reports.select("dr_no", "area"), st, "area", strategy).select("dr_no", "area", "division", "x", "y")


def firearm_incident_distances(reports: DataFrame, stations: DataFrame, strategy: str = "auto") -> DataFrame:
    """For each located firearm report and assigned station, the distance in km."""
    fired = located_firearm_incidents(reports).select("dr_no", "area", "lat", "lon")
    st = _stations(stations).withColumnRenamed("prec", "area")
    return join(fired, st, "area", strategy).select(
        "dr_no",
        "area",
        "division",
        geodesic_km("lat", "lon", "station_lat", "station_lon").alias("distance_km"),
    )


def _distance_summary(points: DataFrame, stations: DataFrame, keys: list[str], strategy: str) -> DataFrame:
    """Mean distance and count per ``keys`` from points counted as (area, lat, lon, keys..., n)."""
    st = _stations(stations).withColumnRenamed("prec", "area")
    paired = join(points, st, "area", strategy).withColumn(
        "distance_km", geodesic_km("lat", "lon", "station_lat", "station_lon")
    )
    measured = F.when(F.col("distance_km").isNotNull(), F.col("n"))
    return paired.groupBy(*keys).agg(
        (F.sum(F.col("distance_km") * F.col("n")) / F.sum(measured)).alias("average_distance"),
        F.coalesce(F.sum(measured), F.lit(0)).cast("bigint").alias("crime_total"),
    )


def station_distance(reports: DataFrame, stations: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per division: located firearm reports and their mean km from the assigned station.

    Largest count first, ties by division. ``strategy`` picks the join's physical plan;
    every strategy gives the same rows.
    """
    points = (
        located_firearm_incidents(reports)
        .groupBy("area", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _distance_summary(points, stations, ["division"], strategy).orderBy(
        F.col("crime_total").desc(), "division"
    )


def station_distance_all_weapons(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division and weapon class, mean km from the assigned station over located reports."""
    points = (
        reports.where(has_location("lat", "lon"))
        .groupBy("area", "lat", "lon", weapon_class("weapon_used_cd").alias("weapon_class"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _distance_summary(points, stations, ["division", "weapon_class"], "auto").select(
        "division", "weapon_class", "average_distance", "crime_total"
    )


def firearm_distance_by_year(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division and occurrence year, firearm report count and mean km from the station."""
    points = (
        located_firearm_incidents(reports)
        .groupBy("area", "lat", "lon", year_of("date_occ").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _distance_summary(points, stations, ["division", "year"], "auto").select(
        "division", "year", "average_distance", "crime_total"
    )


def station_pair_distances(stations: DataFrame) -> DataFrame:
    """Distance between every two stations (``fid_a < fid_b``).

    Every pair is the result asked for, so the pairs come from an inequality join of the
    station lookup with itself (one side broadcast once its size is proven), bounded by
    the square of the number of stations.
    """
    a = stations.select(
        F.col("fid").alias("fid_a"), F.col("division").alias("division_a"), F.col("y").alias("ya"), F.col("x").alias("xa")
    )
    b = stations.select(
        F.col("fid").alias("fid_b"), F.col("division").alias("division_b"), F.col("y").alias("yb"), F.col("x").alias("xb")
    )
    return join(a, b, F.col("fid_a") < F.col("fid_b")).select(
        "fid_a", "fid_b", "division_a", "division_b", geodesic_km("ya", "xa", "yb", "xb").alias("distance_km")
    )


def nearest_station_mismatch(reports: DataFrame, stations: DataFrame, block_rows: int = 1000) -> DataFrame:
    """Per area: located reports, those closer to another station than to their own, share.

    Reports are first counted per distinct (area, lat, lon). Each such point meets the stations
    in blocks of about ``block_rows`` and keeps, per block, the stations of its own area and the
    others that can be the nearest by their chord on the sphere. The exact distance is computed
    only where the sphere cannot tell which of the two is nearer. Areas without a station drop out.
    """
    known = stations.select("prec", F.col("y").alias("lat"), F.col("x").alias("lon")).distinct()
    n_stations = known.count()
    sent = F.broadcast if n_stations <= DEFAULT_MAX_BROADCAST_ROWS else (lambda lookup: lookup)
    blocks = n_stations // block_rows + 1
    station = F.struct("prec", "lat", "lon", unit_vector("lat", "lon").alias("at"))
    lists = known.groupBy(F.pmod(F.xxhash64("prec", "lat", "lon"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(station).alias("stations")
    )
    points = (
        reports.where(usable_location("lat", "lon"))
        .groupBy("area", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    served = points.join(sent(known.select(F.col("prec").alias("area")).distinct()), "area", "left_semi")
    met = served.withColumn("at", unit_vector("lat", "lon")).join(sent(lists.select("stations")), F.lit(True))

    def measured(s: Column) -> Column:
        own = F.coalesce(s["prec"] == F.col("area"), F.lit(False))
        return F.struct(own.alias("own"), s["lat"].alias("lat"), s["lon"].alias("lon"), squared_chord(s["at"], F.col("at")).alias("chord"))

    def least(own: bool) -> Column:
        return F.array_min(F.transform(F.filter("near", lambda s: s["own"] == F.lit(own)), lambda s: s["chord"]))

    # The slack of some millimetres covers rounding when a station stands on the point itself.
    can_win = lambda s: s["chord"] <= F.when(s["own"], F.col("own")).otherwise(F.col("other")) * CHORD_MARGIN + 1e-18
    point = ["area", "lat", "lon", "n"]
    nearest = (
        met.select(*point, F.transform("stations", measured).alias("near"))
        .withColumns({"own": least(True), "other": least(False)})
        .select(*point, "own", "other", F.filter("near", can_win).alias("near"))
        .groupBy(*point)
        .agg(F.min("own").alias("own"), F.min("other").alias("other"), F.flatten(F.collect_list("near")).alias("near"))
    )
    exact = F.expr(
        f"""aggregate(
            transform(near, s -> named_struct('own', s.own, 'km', {geodesic_km_sql("lat", "lon", "s.lat", "s.lon")})),
            named_struct('own', double('Infinity'), 'other', double('Infinity')),
            (m, s) -> named_struct('own', if(s.own, least(m.own, s.km), m.own), 'other', if(s.own, m.other, least(m.other, s.km))),
            m -> m.other < m.own)"""
    )
    mismatch = (
        F.when(F.col("own").isNull() | F.col("other").isNull(), False)
        .when(F.col("other") * CHORD_MARGIN + 1e-18 < F.col("own"), True)
        .when(F.col("own") * CHORD_MARGIN + 1e-18 < F.col("other"), False)
        .otherwise(exact)
    )
    return (
        nearest.select("area", "n", mismatch.alias("mismatch"))
        .groupBy("area")
        .agg(
            F.sum("n").alias("located"),
            F.coalesce(F.sum(F.when(F.col("mismatch"), F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
        )
        .withColumn("share", F.col("mismatched") / F.col("located"))
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_reports(spark, tables_dir), load_table(spark, tables_dir, "police_stations")


def located_firearm_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located firearm reports, every column."""
    return located_firearm_incidents(load_reports(spark, tables_dir))


def incident_station_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report with its assigned station."""
    return incident_station_pairs(*_inputs(spark, tables_dir))


def incident_station_pairs_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-station pairs through a broadcast hash join."""
    return incident_station_pairs(*_inputs(spark, tables_dir), strategy="broadcast")


def incident_station_pairs_sort_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-station pairs through a sort-merge join."""
    return incident_station_pairs(*_inputs(spark, tables_dir), strategy="sort_merge")


def incident_station_pairs_shuffle_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-station pairs through a shuffled hash join."""
    return incident_station_pairs(*_inputs(spark, tables_dir), strategy="shuffle_hash")


def incident_station_pairs_repartition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-station pairs with both sides hash-partitioned by area first."""
    return incident_station_pairs(*_inputs(spark, tables_dir), strategy="repartition")


def firearm_incident_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each located firearm report from its station."""
    return firearm_incident_distances(*_inputs(spark, tables_dir))


def station_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm reports and mean station distance per division."""
    return station_distance(*_inputs(spark, tables_dir))


def station_distance_all_weapons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean station distance per division and weapon class."""
    return station_distance_all_weapons(*_inputs(spark, tables_dir))


def firearm_distance_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firearm reports and mean station distance per division and year."""
    return firearm_distance_by_year(*_inputs(spark, tables_dir))


def station_pair_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between stations."""
    return station_pair_distances(load_table(spark, tables_dir, "police_stations"))


def nearest_station_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports nearer another station than their own, per area."""
    return nearest_station_mismatch(*_inputs(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"

LOCATED_FIREARM_INCIDENTS_DUCKDB = f"""
SELECT * FROM {_DUCK_REPORTS} WHERE weapon_used_cd BETWEEN 100 AND 199 AND (lat <> 0 OR lon <> 0)
"""

INCIDENT_STATION_PAIRS_DUCKDB = f"""
SELECT r.dr_no, r.area, s.division, s.x, s.y FROM {_DUCK_REPORTS} r JOIN police_stations s ON s.prec = r.area
"""

FIREARM_COUNTS_BY_DIVISION_DUCKDB = f"""
SELECT s.division, count(*) AS crime_total
FROM ({LOCATED_FIREARM_INCIDENTS_DUCKDB}) r JOIN police_stations s ON s.prec = r.area
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.lat BETWEEN -90 AND 90
GROUP BY s.division
"""


def _duck_geodesic(source: str, lat1: str, lon1: str, lat2: str, lon2: str, steps: int = 12) -> str:
    """DuckDB SQL adding ``distance_km`` to every row of ``source`` (a SELECT without WITH).

    An independent rendering of the WGS-84 geodesic for checking the Spark expression:
    Vincenty's iteration unrolled as a chain of materialised steps.
    """
    f, a = WGS84_F, WGS84_A
    b = (1 - f) * a
    k = (a * a - b * b) / (b * b)
    ctes = [
        f"""s0 AS MATERIALIZED (SELECT *, sin(atan({1 - f!r} * tan(radians({lat1})))) AS _su1,
              cos(atan({1 - f!r} * tan(radians({lat1})))) AS _cu1,
              sin(atan({1 - f!r} * tan(radians({lat2})))) AS _su2,
              cos(atan({1 - f!r} * tan(radians({lat2})))) AS _cu2,
              radians({lon2} - {lon1}) AS _big_l, radians({lon2} - {lon1}) AS _lam, 1e9 AS _dl,
              ({lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL
               OR abs({lat1}) > 90 OR abs({lat2}) > 90) AS _bad
            FROM ({source}))"""
    ]

    def terms(prev: str) -> str:
        t1 = f"SELECT *, sin(_lam) AS _sl, cos(_lam) AS _cl FROM {prev}"
        t2 = (f"SELECT *, sqrt((_cu2 * _sl) * (_cu2 * _sl) + (_cu1 * _su2 - _su1 * _cu2 * _cl) * (_cu1 * _su2 - _su1 * _cu2 * _cl)) AS _ss, "
              f"_su1 * _su2 + _cu1 * _cu2 * _cl AS _cs FROM ({t1})")
        t3 = f"SELECT *, atan2(_ss, _cs) AS _sig, CASE WHEN _ss = 0 THEN 0 ELSE _cu1 * _cu2 * _sl / _ss END AS _sa FROM ({t2})"
        t4 = f"SELECT *, 1 - _sa * _sa AS _c2a FROM ({t3})"
        return (f"SELECT *, CASE WHEN _c2a = 0 THEN 0 ELSE _cs - 2 * _su1 * _su2 / _c2a END AS _c2sm, "
                f"{f / 16!r} * _c2a * (4 + {f!r} * (4 - 3 * _c2a)) AS _cc FROM ({t4})")

    lam_next = (f"(_big_l + (1 - _cc) * {f!r} * _sa * (_sig + _cc * _ss * (_c2sm + _cc * _cs * (-1 + 2 * _c2sm * _c2sm))))")
    helpers = "_sl, _cl, _ss, _cs, _sig, _sa, _c2a, _c2sm, _cc"
    for i in range(1, steps + 1):
        ctes.append(
            f"s{i} AS MATERIALIZED (SELECT * EXCLUDE (_lam, _dl, {helpers}), {lam_next} AS _lam, "
            f"abs({lam_next} - _lam) AS _dl FROM ({terms(f's{i - 1}')}))"
        )
    usq = f"(_c2a * {k!r})"
    big_a = f"(1 + {usq} / 16384 * (4096 + {usq} * (-768 + {usq} * (320 - 175 * {usq}))))"
    big_b = f"({usq} / 1024 * (256 + {usq} * (-128 + {usq} * (74 - 47 * {usq}))))"
    d_sig = (f"({big_b} * _ss * (_c2sm + {big_b} / 4 * (_cs * (-1 + 2 * _c2sm * _c2sm) "
             f"- {big_b} / 6 * _c2sm * (-3 + 4 * _ss * _ss) * (-3 + 4 * _c2sm * _c2sm))))")
    final = (f"SELECT * EXCLUDE (_su1, _cu1, _su2, _cu2, _big_l, _lam, _dl, _bad, {helpers}), "
             f"CASE WHEN _bad OR _dl > 1e-9 THEN NULL WHEN _ss = 0 THEN 0.0 "
             f"ELSE {b!r} * {big_a} * (_sig - {d_sig}) / 1000 END AS distance_km FROM ({terms(f's{steps}')})")
    return "WITH " + ",\n".join(ctes) + "\n" + final


_DUCK_FIREARM_PAIRS = f"""SELECT r.dr_no, r.area, s.division, r.lat, r.lon, s.y, s.x,
  TRY_CAST(split_part(split_part(r.date_occ, ' ', 1), '/', 3) AS INTEGER) AS year
FROM ({LOCATED_FIREARM_INCIDENTS_DUCKDB}) r JOIN police_stations s ON s.prec = r.area"""

FIREARM_INCIDENT_DISTANCES_DUCKDB = (
    "SELECT dr_no, area, division, distance_km FROM ("
    + _duck_geodesic(_DUCK_FIREARM_PAIRS, "lat", "lon", "y", "x") + ")"
)

STATION_DISTANCE_DUCKDB = (
    "SELECT division, avg(distance_km) AS average_distance, count(distance_km) AS crime_total FROM ("
    + _duck_geodesic(_DUCK_FIREARM_PAIRS, "lat", "lon", "y", "x") + ") GROUP BY division"
)

FIREARM_DISTANCE_BY_YEAR_DUCKDB = (
    "SELECT division, year, avg(distance_km) AS average_distance, count(distance_km) AS crime_total FROM ("
    + _duck_geodesic(_DUCK_FIREARM_PAIRS, "lat", "lon", "y", "x") + ") GROUP BY division, year"
)

STATION_DISTANCE_ALL_WEAPONS_DUCKDB = (
    "SELECT division, weapon_class, avg(distance_km) AS average_distance, count(distance_km) AS crime_total FROM ("
    + _duck_geodesic(
        f"""SELECT s.division, CASE WHEN r.weapon_used_cd IS NULL THEN 'none'
                  WHEN r.weapon_used_cd BETWEEN 100 AND 199 THEN 'firearm' ELSE 'other' END AS weapon_class,
                  r.lat, r.lon, s.y, s.x
            FROM {_DUCK_REPORTS} r JOIN police_stations s ON s.prec = r.area WHERE (r.lat <> 0 OR r.lon <> 0)""",
        "lat", "lon", "y", "x",
    )
    + ") GROUP BY division, weapon_class"
)

STATION_PAIR_DISTANCES_DUCKDB = (
    "SELECT fid_a, fid_b, division_a, division_b, distance_km FROM ("
    + _duck_geodesic(
        """SELECT a.fid AS fid_a, b.fid AS fid_b, a.division AS division_a, b.division AS division_b,
                  a.y AS ya, a.x AS xa, b.y AS yb, b.x AS xb
           FROM police_stations a JOIN police_stations b ON a.fid < b.fid""",
        "ya", "xa", "yb", "xb",
    )
    + ")"
)

NEAREST_STATION_MISMATCH_DUCKDB = (
    "WITH d AS ("
    + _duck_geodesic(
        f"""SELECT p.area, p.lat, p.lon, p.n, s.prec, s.y, s.x
            FROM (SELECT area, lat, lon, count(*) AS n FROM {_DUCK_REPORTS}
                  WHERE lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0) AND lat BETWEEN -90 AND 90
                    AND area IN (SELECT prec FROM police_stations)
                  GROUP BY area, lat, lon) p, police_stations s""",
        "lat", "lon", "y", "x",
    )
    + """),
m AS (SELECT area, lat, lon, any_value(n) AS n, min(distance_km) AS best,
             min(distance_km) FILTER (WHERE prec = area) AS best_own FROM d GROUP BY area, lat, lon)
SELECT area, sum(n)::BIGINT AS located, sum(CASE WHEN best < best_own THEN n ELSE 0 END)::BIGINT AS mismatched,
       sum(CASE WHEN best < best_own THEN n ELSE 0 END) / sum(n) AS share
FROM m GROUP BY area"""
)
