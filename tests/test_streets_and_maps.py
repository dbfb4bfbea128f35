"""Misspelt streets against all pairs, and the dataset by place against plain filters."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from blotter.operators.spelling import similar_words
from blotter.plans import maps, streets
from blotter.sources.tables import load_reports
from tests.conftest import assert_same_rows, duck_rows


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_similar_word_is_found(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ABÉ", k=rng.randint(0, 7))) for _ in range(150)})
    found = similar_words(spark.createDataFrame([(w,) for w in [*words, words[3], None]], "word string")).collect()
    want = {(a, b, _edits(a, b)) for a in words for b in words if a < b and _edits(a, b) <= 2}
    assert sorted(map(tuple, found)) == sorted(want)


def test_misspelt_streets(spark, small_dir, odd_dir):
    for d in (odd_dir, small_dir):
        assert_same_rows(streets.street_name_misspellings_job(spark, d), duck_rows(d, streets.STREET_NAME_MISSPELLINGS_DUCKDB))
    # Addresses made up for the test.
    made = ["100 N MAIN ST"] * 3 + ["7 n  mian st ", "S MAIN ST", "12 4TH AVENUE", "5TH AVENUE", "N MAIN CT", "12", "", None, "BROADWAY", "BRODWAY"]
    found = streets.street_name_misspellings(spark.createDataFrame([(m,) for m in made], "location string"))
    assert_same_rows(found, [("N MIAN ST", "N MAIN ST", 1, 3, 2), ("BRODWAY", "BROADWAY", 1, 1, 1)])


def test_boxes_read_few_pieces(spark, small_dir, tmp_path):
    reports = load_reports(spark, small_dir)
    lost = [reports.limit(5).withColumn(c, F.lit(None).cast("double")) for c in ("lat", "lon")]
    # A third of all rows at one place.
    busy = reports.sample(0.5, 3).withColumns({"lat": F.lit(34.05), "lon": F.lit(-118.25)})
    rows = reports.unionByName(busy).unionByName(lost[0]).unionByName(lost[1]).cache()
    target = str(tmp_path / "by_place")
    maps.write_by_place(rows, target)
    stored = maps.read_by_place(spark, target).cache()
    assert stored.drop("part").exceptAll(rows).count() == 0 and stored.count() == rows.count()
    assert stored.select("part").distinct().count() <= 1_000
    points = [tuple(r) for r in stored.select("lat", "lon").where("lat is not null and lon is not null").collect()]
    rng = random.Random(6)
    pieces = maps.pieces_in_box(spark, target, -90, 90, -180, 180).collect()
    for lat, lon in rng.sample(points, 150) + [(34.05, -118.25), (0.0, 0.0)]:
        south, west = lat - rng.random() * 0.02, lon - rng.random() * 0.02
        north, east = south + 0.02, west + 0.02
        inside = sum(south <= a <= north and west <= b <= east for a, b in points)
        met = [p for p in pieces if p.least_lat <= north and p.most_lat >= south and p.least_lon <= east and p.most_lon >= west]
        assert sum(p.reports for p in met) <= 0.1 * stored.count() + 3 * inside
    assert maps.reports_in_box(spark, target, south, north, west, east).count() == inside
