"""Level shifts against every possible cut, running numbers against DuckDB, CSV distances without a result."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from blotter.operators.ranking import number_rows
from blotter.plans import quality, shifts
from tests.conftest import assert_same_rows, duck_rows


def test_runs_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(150):
        series = rng.integers(0, 6, rng.integers(1, 9)).astype(float)
        penalty = float(rng.choice([0.0, 0.5, 2.0, 9.0]))
        cuts = [(0, *c) for k in range(len(series)) for c in combinations(range(1, len(series)), k)]
        cost = {c: sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(series, c[1:])) for c in cuts}
        least = min(cost.values())
        want = min((c for c in cuts if cost[c] <= least + shifts.TIE), key=lambda c: (len(c), c))
        assert tuple(shifts.steady_runs(series, penalty)) == want


def test_every_month_lies_in_one_run(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        rows = shifts.level_shifts_by_area_job(spark, tables).collect()
        months = {}
        for r in rows:
            months[r.area] = months.get(r.area, 0) + r.months
        assert months and set(months.values()) == {180}


def test_running_numbers(spark, small_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(quality, "NUMBERS_AT_ONCE", 2)
    for tables in (odd_dir, small_dir):
        assert_same_rows(quality.report_numbers_by_area_job(spark, tables), duck_rows(tables, quality.REPORT_NUMBERS_BY_AREA_DUCKDB))


def test_numbers_in_a_group_over_many_partitions(spark):
    rows = spark.range(0, 5_000, 1, 7).select((F.col("id") % 3 == 1).alias("place"), F.hash("id").alias("part"), F.lit("own").alias("number"))
    found = number_rows(rows, ["place"], [F.desc("part")]).collect()
    for group in (True, False):
        parts = [r.part for r in sorted((r for r in found if r.place == group), key=lambda r: r.number)]
        assert parts == sorted(parts, reverse=True)
        assert sorted(r.number for r in found if r.place == group) == list(range(1, len(parts) + 1))
