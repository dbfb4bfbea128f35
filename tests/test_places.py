"""Searches by place, against all pairs of points and DuckDB."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from blotter.operators.joins import join


def _around(rng: random.Random, centres: list[tuple], spread: float, n: int) -> list[tuple]:
    rows = []
    for _ in range(n):
        lat, lon = rng.choice(centres)
        lat, lon = lat + rng.gauss(0, spread), lon + rng.gauss(0, spread)
        rows.append((max(-90.0, min(90.0, round(lat, 5))), round((lon + 180) % 360 - 180, 5)))
    return rows


CENTRES = [(34.0, -118.3), (10.0, 180.0), (10.0, -179.99), (89.99, 20.0), (0.0, 0.01)]


def test_a_heavy_key_is_spread_over_the_partitions(spark):
    rng = random.Random(4)
    rows = [(i, 12 if i % 3 == 0 else rng.randint(1, 21)) for i in range(30_000)] + [(-1, None)]
    left = spark.createDataFrame(rows, "id long, area int")
    right = spark.createDataFrame([(a, f"{a}{x}") for a in range(1, 22) for x in "ab"[: 1 + a % 2]] + [(None, "n")], "area int, piece string")
    joined = join(left, right, "area", "repartition", partitions=8)
    assert joined.columns == ["area", "id", "piece"]
    plain = left.join(right, "area")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))
    single = join(left, right.dropDuplicates(["area"]), "area", "repartition", partitions=8)
    sizes = sorted(r["count"] for r in single.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[4]
    assert join(left, right.dropDuplicates(["area"]), "area", "repartition", how="left").count() == len(rows)
    with pytest.raises(ValueError):
        join(left, right, "area", "repartition", how="right")
