"""Method codes, bounded-memory estimates, samples and learned models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.plans import approximate, delays, mocodes, models
from blotter.sources.tables import load_reports
from tests.conftest import assert_same_rows, duck_rows


def test_frequency_and_pairs_match_duckdb(spark, odd_dir):
    assert_same_rows(mocodes.mocode_frequency_job(spark, odd_dir), duck_rows(odd_dir, mocodes.MOCODE_FREQUENCY_DUCKDB))
    assert_same_rows(mocodes.mocode_pairs_job(spark, odd_dir), duck_rows(odd_dir, mocodes.MOCODE_PAIRS_DUCKDB))


def test_tokens_ignore_spacing(spark):
    df = spark.createDataFrame([("  0416  0416 0344 ",), (None,), ("",)], "mocodes string")
    assert [r.t for r in df.select(mocodes.code_tokens("mocodes").alias("t")).collect()] == [
        ["0416", "0416", "0344"], [], []
    ]


def test_heavy_codes_within_bounds(spark, small_dir):
    reports = load_reports(spark, small_dir)
    n = reports.count()
    got = {r.mocode: r.reports for r in mocodes.approx_heavy_mocodes_job(spark, small_dir).collect()}
    exact = dict(duck_rows(small_dir, mocodes.APPROX_HEAVY_MOCODES_EXACT_DUCKDB))
    assert set(exact) <= set(got)
    for code, count in got.items():
        assert count >= 0.009 * n
        if code in exact:
            assert abs(count - exact[code]) <= 0.001 * n


def _union_find_components(codes, links):
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in codes:
        groups.setdefault(find(c), []).append(c)
    return [(c, min(g), len(g)) for g in groups.values() for c in g]


def test_components_match_union_find(spark, odd_dir):
    pairs = duck_rows(odd_dir, mocodes.MOCODE_PAIRS_DUCKDB)
    codes = {c for c, *_ in duck_rows(odd_dir, mocodes.MOCODE_FREQUENCY_DUCKDB)}
    for threshold in (5, 60):
        links = [(a, b) for a, b, n in pairs if n >= threshold]
        expected = _union_find_components(codes, links)
        got = mocodes.mocode_components(load_reports(spark, odd_dir), min_reports=threshold)
        assert_same_rows(got, expected)


def test_components_match_duckdb_closure(spark, odd_dir, small_dir):
    for d in (odd_dir, small_dir):
        assert_same_rows(mocodes.mocode_components_job(spark, d), duck_rows(d, mocodes.MOCODE_COMPONENTS_DUCKDB))


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b"), ("x", "y")], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in "abcdexyz"], "id string")
    got = dict((r.id, r.label) for r in connected_components(edges, vertices).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_distinct_locations_within_five_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r.area: (r.reports, r.distinct_locations) for r in approximate.approx_distinct_locations_by_area_job(spark, d).collect()}
        exact = {a: (n, x) for a, n, x in duck_rows(d, approximate.APPROX_DISTINCT_LOCATIONS_EXACT_DUCKDB)}
        assert set(got) == set(exact)
        for area, (n, x) in exact.items():
            assert got[area][0] == n
            assert abs(got[area][1] - x) <= 0.05 * x


def test_delay_quantiles_rank_error(spark, small_dir):
    reports = load_reports(spark, small_dir)
    delays_by_area = {}
    for r in delays.with_delay(reports).where(F.col("delay").isNotNull()).select("area", "delay").collect():
        delays_by_area.setdefault(r.area, []).append(r.delay)
    for r in delays.approx_delay_quantiles(reports).collect():
        values = sorted(delays_by_area[r.area])
        n = len(values)
        assert r.reports == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_is_a_subset_at_the_rate(spark, small_dir):
    reports = load_reports(spark, small_dir)
    sample = approximate.stratified_report_sample(reports, fraction=0.1)
    everything = Counter(reports.collect())
    assert all(everything[row] >= k for row, k in Counter(sample.collect()).items())
    again = approximate.stratified_report_sample(reports, fraction=0.1)
    assert sorted(sample.collect()) == sorted(again.collect())
    per_area = dict(reports.groupBy("area").count().collect())
    for area, k in sample.groupBy("area").count().collect():
        n = per_area[area]
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.1 * 0.9 * n) + 1
    only_two = approximate.stratified_report_sample(reports, fractions={1: 0.5, 2: 0.2})
    got = dict(only_two.groupBy("area").count().collect())
    assert set(got) == {1, 2}
    for area, p in ((1, 0.5), (2, 0.2)):
        n = per_area[area]
        assert abs(got[area] - p * n) <= 4 * math.sqrt(p * (1 - p) * n) + 1


def test_firearm_model_beats_chance_on_held_out_reports(spark, small_dir):
    scored = models.firearm_risk_model_job(spark, small_dir)
    assert scored.count() == load_reports(spark, small_dir).count()
    assert scored.where((F.col("firearm_probability") < 0) | (F.col("firearm_probability") > 1)).count() == 0
    assert models.firearm_model_auc(scored) > 0.65


def test_arrest_model_scores_every_open_case(spark, small_dir):
    reports = load_reports(spark, small_dir)
    scored = models.arrest_outcome_model(reports)
    assert scored.count() == reports.where(F.col("status") == "IC").count()
    assert 0.0 <= models.arrest_model_auc(reports) <= 1.0


def test_hotspots_cover_every_located_report(spark, small_dir):
    spots = models.hotspot_clusters_job(spark, small_dir).collect()
    assert len(spots) == 12
    reports = load_reports(spark, small_dir)
    located = reports.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )
    assert sum(s.reports for s in spots) == located.count()
    for s in spots:
        assert 33 < s.center_lat < 35 and -119 < s.center_lon < -117


@pytest.mark.parametrize("rsd", [0.01])
def test_distinct_locations_zero_when_none(spark, rsd):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, None, 5.0)], "area int, lat double, lon double")
    assert approximate.approx_distinct_locations_by_area(df, rsd).first().distinct_locations == 0.0


def test_hotspot_sizes_are_nearest_centre_counts(spark, small_dir):
    spots = models.hotspot_clusters_job(spark, small_dir).collect()
    points = (
        load_reports(spark, small_dir)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0))
        .groupBy("lat", "lon").count().collect()
    )
    ref = sum(p.lat * p["count"] for p in points) / sum(p["count"] for p in points)
    kx = models.KM_PER_DEG_LON * math.cos(math.radians(ref))
    ky = models.KM_PER_DEG_LAT
    sizes = {s.hotspot: 0 for s in spots}
    for p in points:
        nearest = min(spots, key=lambda s: ((p.lon - s.center_lon) * kx) ** 2 + ((p.lat - s.center_lat) * ky) ** 2)
        sizes[nearest.hotspot] += p["count"]
    assert sizes == {s.hotspot: s.reports for s in spots}


def test_a_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n - 1).selectExpr("id AS src", "id + 1 AS dst")
    labels = connected_components(edges, spark.range(n + 1)).collect()
    assert {r.id: r.label for r in labels} == {i: 0 if i < n else n for i in range(n + 1)}
