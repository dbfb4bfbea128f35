"""Months in which an area's number of reports shifts to a new lasting level.

Reports are counted per area and month in Spark. Each area's series, one number per month
however many reports there are, is then cut into runs of steady months at the least total cost
by dynamic programming.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, year_of
from blotter.sources.tables import load_reports

TIE = 1e-6


def steady_runs(series: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of the cheapest cut of ``series`` start.

    A run costs its squared deviations from its mean plus ``penalty``. Of cuts that cost the same
    within ``TIE`` the one with the fewest runs wins, then the one that starts earlier where
    they first differ.
    """
    n = len(series)
    sums, squares = (np.r_[0.0, np.cumsum(x)] for x in (series, series.astype(float) ** 2))
    start, end = np.arange(n)[:, None], np.arange(n + 1)[None, :]
    length = np.where(end > start, end - start, 1)
    cost = np.where(end > start, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / length + penalty, np.inf)
    # rest[k][i] is the least cost of the months from i on in exactly k runs.
    rest = [np.r_[np.full(n, np.inf), 0.0]]
    while len(rest) <= n:
        rest.append(np.r_[(cost + rest[-1][None, :]).min(axis=1), np.inf])
    totals = np.array([r[0] for r in rest])
    budget = totals.min() + TIE
    runs = int(np.flatnonzero(totals <= budget)[0])
    starts, at = [0], 0
    for left in range(runs - 1, 0, -1):
        spent = cost[at] + rest[left]
        nearest = int(np.flatnonzero(spent <= budget)[0])
        budget -= cost[at, nearest]
        starts.append(at := nearest)
    return starts


def level_shifts_by_area(reports: DataFrame, first_year: int = 2010, last_year: int = 2024) -> DataFrame:
    """The steady runs of every area's monthly counts: ``first_month``, ``months``, mean ``level`` and ``change``.

    ``change`` is against the run before. The penalty for one more run grows with how much
    successive months differ, so areas with restless counts need larger shifts.
    """
    size = 12 * (last_year - first_year + 1)
    month = 12 * (year_of("date_occ") - first_year) + month_of("date_occ") - 1
    counted = (
        reports.where(month_of("date_occ").between(1, 12) & year_of("date_occ").between(first_year, last_year))
        .groupBy("area", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def runs(area: pa.Table) -> pa.Table:
        series = np.zeros(size)
        series[area["month"].to_numpy()] = area["n"].to_numpy()
        starts = steady_runs(series, 3 * math.log(size) * float(np.mean(np.diff(series) ** 2)) / 2)
        parts = np.split(series, starts[1:])
        levels = [float(p.mean()) for p in parts]
        columns = {
            "area": pa.array([area["area"][0].as_py()] * len(parts), pa.int32()),
            "start": pa.array(starts, pa.int32()),
            "months": pa.array([len(p) for p in parts], pa.int32()),
            "level": pa.array(levels),
            "change": pa.array([None, *(b - a for a, b in zip(levels, levels[1:]))], pa.float64()),
        }
        return pa.table(columns)

    found = counted.groupBy("area").applyInArrow(runs, "area int, start int, months int, level double, change double")
    first_month = F.make_date(F.lit(first_year) + F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1))
    return found.select("area", first_month.alias("first_month"), "months", "level", "change")


def level_shifts_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting levels of every area's monthly reports."""
    return level_shifts_by_area(load_reports(spark, tables_dir))
