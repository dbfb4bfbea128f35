"""Jobs stay correct, and shuffle only partial aggregates, when one key holds a third of the rows."""

import re

from pyspark.sql import functions as F

from blotter.plans import peaks, quality, stations
from blotter.schemas import REPORT_COLUMNS


def _hot_reports(spark, n=30_000):
    """Generated reports: every third row repeats one report number, area and coordinate."""
    hot = F.col("id") % 3 == 0
    cols = {
        "dr_no": F.when(hot, F.lit(7)).otherwise(F.col("id") + 1000),
        "date_rptd": F.format_string("%02d/%02d/20%02d 12:00:00 AM", F.col("id") % 12 + 1, F.col("id") % 28 + 1, F.col("id") % 10 + 10),
        "date_occ": F.format_string("%02d/%02d/20%02d 12:00:00 AM", F.col("id") % 12 + 1, F.col("id") % 28 + 1, F.col("id") % 10 + 10),
        "time_occ": (F.col("id") % 2400).cast("int"),
        "area": F.when(hot, F.lit(12)).otherwise(F.col("id") % 21 + 1).cast("int"),
        "weapon_used_cd": F.lit(102),
        "lat": F.when(hot, F.lit(34.05)).otherwise(33.7 + (F.col("id") % 500) / 1000.0),
        "lon": F.when(hot, F.lit(-118.25)).otherwise(-118.6 + (F.col("id") % 700) / 1000.0),
    }
    out = spark.range(n).select(
        *[(cols[name] if name in cols else F.lit(None)).cast(t).alias(name) for name, t in REPORT_COLUMNS]
    )
    return out.withColumn("table_name", F.lit("incidents_2010s"))


def _shuffles_carry_partials(plan: str) -> bool:
    """Every hash exchange sits directly above a partial aggregate (or a per-task top-n)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = " ".join(lines[i + 1 : i + 3])
            if not re.search(r"partial_|WindowGroupLimit|Partial", below):
                return False
    return True


def test_duplicates_with_a_hot_report_number(spark):
    reports = _hot_reports(spark)
    rows = {r.dr_no: r for r in quality.duplicate_reports(reports).collect()}
    assert rows[7].rows == 10_000
    expected_versions = reports.where(F.col("dr_no") == 7).drop("table_name").distinct().count()
    assert rows[7].versions == expected_versions
    plan = quality.duplicate_reports(reports)._jdf.queryExecution().executedPlan().toString()
    assert _shuffles_carry_partials(plan)


def test_station_distance_with_a_hot_area_and_point(spark):
    reports = _hot_reports(spark).drop("table_name")
    st = spark.createDataFrame(
        [(-118.2, 34.0, i, f"D{i}", "x", i) for i in range(1, 22)],
        "x double, y double, fid int, division string, location string, prec int",
    )
    got = {r.division: r.crime_total for r in stations.station_distance(reports, st).collect()}
    assert sum(got.values()) == 30_000
    assert got["D12"] == reports.where(F.col("area") == 12).count()
    plan = stations.station_distance(reports, st)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and _shuffles_carry_partials(plan)


def test_peak_months_shuffles_only_partial_counts(spark):
    reports = _hot_reports(spark).drop("table_name")
    df = peaks.peak_months(reports)
    assert df.count() > 0
    assert _shuffles_carry_partials(df._jdf.queryExecution().executedPlan().toString())


def test_latest_state_with_a_hot_report_number(spark):
    reports = _hot_reports(spark).drop("table_name")
    latest = quality.latest_per_report(reports)
    assert latest.count() == reports.select("dr_no").distinct().count()
    assert latest.where(F.col("dr_no") == 7).first().date_rptd.endswith("2019 12:00:00 AM")
