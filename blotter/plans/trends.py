"""Counts over time and category: per area and year, month, day, weekday and hour.

Every query aggregates first (a partial aggregate per task, then one shuffle of the small
partial results); windows, pivots and roll-ups then run on the aggregated rows, whose
number is bounded by areas x calendar, not by reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, month_of, valid_time_of_day, year_of
from blotter.functions.labels import is_firearm
from blotter.schemas import ARREST_STATUSES
from blotter.sources.tables import load_reports

PIVOT_YEARS = list(range(2010, 2025))


def incident_date_parts(reports: DataFrame) -> DataFrame:
    """Occurrence year and month of every report, read from its text date."""
    return reports.select("dr_no", "date_occ", year_of("date_occ").alias("year"), month_of("date_occ").alias("month"))


def incidents_per_area_year(reports: DataFrame) -> DataFrame:
    """Reports per area and occurrence year."""
    return reports.groupBy("area", year_of("date_occ").alias("year")).agg(F.count(F.lit(1)).alias("crime_total"))


def monthly_yoy_change(reports: DataFrame) -> DataFrame:
    """Monthly counts per area next to the same month one year earlier (0 when absent)."""
    counts = (
        reports.select("area", year_of("date_occ").alias("year"), month_of("date_occ").alias("month"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("area", "year", "month")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )
    last_year = Window.partitionBy("area", "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("crime_total").over(last_year), F.lit(0)).cast("bigint")
    return counts.withColumn("prev_total", prev).withColumn("change", F.col("crime_total") - F.col("prev_total"))


def rolling_28_day_counts(reports: DataFrame, days: int = 28) -> DataFrame:
    """Per area and occurrence day: that day's reports and those of the trailing ``days`` days."""
    daily = (
        reports.select("area", calendar_date("date_occ").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("area", "day")
        .agg(F.count(F.lit(1)).alias("day_total"))
    )
    trailing = Window.partitionBy("area").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_28", F.sum("day_total").over(trailing))


def weekday_hour_profile(reports: DataFrame) -> DataFrame:
    """Reports per area, weekday (1 = Monday ... 7 = Sunday) and hour of occurrence."""
    d = calendar_date("date_occ")
    return (
        reports.where(d.isNotNull() & valid_time_of_day("time_occ"))
        .groupBy(
            "area",
            (F.weekday(d) + 1).alias("weekday"),
            F.floor(F.col("time_occ") / 100).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def area_year_pivot(reports: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per area, one count column ``yNNNN`` per year, the rest in ``other_years``.

    The year list is fixed, so the pivot needs no pass to discover its columns.
    """
    year = year_of("date_occ")
    bucket = F.when(year.isin(years), F.concat(F.lit("y"), year.cast("string"))).otherwise(F.lit("other_years"))
    labels = [f"y{y}" for y in years] + ["other_years"]
    pivoted = reports.select("area", bucket.alias("bucket")).groupBy("area").pivot("bucket", labels).count()
    return pivoted.select("area", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in labels])


def weapon_mix_by_area_year(reports: DataFrame) -> DataFrame:
    """Firearm, other-weapon and no-weapon reports per area and year, side by side."""
    w = F.col("weapon_used_cd")
    return reports.groupBy("area", year_of("date_occ").alias("year")).agg(
        F.count_if(is_firearm(w)).alias("firearm"),
        F.count_if(w.isNotNull() & ~is_firearm(w)).alias("other"),
        F.count_if(w.isNull()).alias("none"),
        F.count(F.lit(1)).alias("total"),
    )


def offence_rollup(reports: DataFrame) -> DataFrame:
    """Counts by (area, class, code) with subtotals per (area, class), per area and overall.

    ``level`` is the number of grouping columns in force (3 down to 0), which tells a
    rolled-up column from a NULL value.
    """
    return (
        reports.rollup("area", "part_1_2", "crm_cd")
        .agg(
            (F.lit(3) - F.grouping("area") - F.grouping("part_1_2") - F.grouping("crm_cd")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("crime_total"),
        )
        .select("level", "area", "part_1_2", "crm_cd", "crime_total")
    )


def clearance_by_area_year(reports: DataFrame, arrests: tuple[str, ...] = ARREST_STATUSES) -> DataFrame:
    """Share of reports per area and filing year whose status is an arrest."""
    return (
        reports.groupBy("area", year_of("date_rptd").alias("filing_year"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("status").isin(list(arrests))).alias("arrests"))
        .withColumn("arrest_share", F.col("arrests") / F.col("reports"))
    )


def incident_date_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of every report."""
    return incident_date_parts(load_reports(spark, tables_dir))


def incidents_per_area_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per area and year."""
    return incidents_per_area_year(load_reports(spark, tables_dir))


def monthly_yoy_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per area with year-on-year change."""
    return monthly_yoy_change(load_reports(spark, tables_dir))


def rolling_28_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 28-day counts per area and day."""
    return rolling_28_day_counts(load_reports(spark, tables_dir))


def weekday_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per area, weekday and hour."""
    return weekday_hour_profile(load_reports(spark, tables_dir))


def area_year_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area by year count table."""
    return area_year_pivot(load_reports(spark, tables_dir))


def weapon_mix_by_area_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon classes per area and year."""
    return weapon_mix_by_area_year(load_reports(spark, tables_dir))


def offence_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence counts with subtotals."""
    return offence_rollup(load_reports(spark, tables_dir))


def clearance_by_area_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest share per area and filing year."""
    return clearance_by_area_year(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_YEAR = "TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 3) AS INTEGER)"
_DUCK_MONTH = "TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 1) AS INTEGER)"
_DUCK_DAY = """CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE END"""

INCIDENT_DATE_PARTS_DUCKDB = f"SELECT dr_no, date_occ, {_DUCK_YEAR} AS year, {_DUCK_MONTH} AS month FROM {_DUCK_REPORTS}"

INCIDENTS_PER_AREA_YEAR_DUCKDB = f"SELECT area, {_DUCK_YEAR} AS year, count(*) AS crime_total FROM {_DUCK_REPORTS} GROUP BY 1, 2"

MONTHLY_YOY_CHANGE_DUCKDB = f"""
WITH c AS (
  SELECT area, {_DUCK_YEAR} AS year, {_DUCK_MONTH} AS month, count(*) AS crime_total
  FROM {_DUCK_REPORTS} WHERE {_DUCK_YEAR} IS NOT NULL AND {_DUCK_MONTH} IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.area, c.year, c.month, c.crime_total, coalesce(p.crime_total, 0) AS prev_total,
       c.crime_total - coalesce(p.crime_total, 0) AS change
FROM c LEFT JOIN c AS p ON c.area IS NOT DISTINCT FROM p.area AND c.month = p.month AND p.year = c.year - 1
"""

ROLLING_28_DAY_COUNTS_DUCKDB = f"""
WITH d AS (
  SELECT area, day, count(*) AS day_total FROM (SELECT area, {_DUCK_DAY} AS day FROM {_DUCK_REPORTS})
  WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT area, day, day_total,
       sum(day_total) OVER (PARTITION BY area ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS rolling_28
FROM d
"""

WEEKDAY_HOUR_PROFILE_DUCKDB = f"""
SELECT area, CAST(isodow(day) AS INTEGER) AS weekday, CAST(floor(time_occ / 100) AS INTEGER) AS hour, count(*) AS crime_total
FROM (SELECT area, time_occ, {_DUCK_DAY} AS day FROM {_DUCK_REPORTS})
WHERE day IS NOT NULL AND time_occ >= 0 AND time_occ // 100 <= 23 AND time_occ % 100 <= 59
GROUP BY 1, 2, 3
"""

AREA_YEAR_PIVOT_DUCKDB = (
    "SELECT area, "
    + ", ".join(f"count(*) FILTER (WHERE {_DUCK_YEAR} = {y}) AS y{y}" for y in PIVOT_YEARS)
    + f", count(*) FILTER (WHERE {_DUCK_YEAR} IS NULL OR {_DUCK_YEAR} NOT BETWEEN 2010 AND 2024) AS other_years"
    + f" FROM {_DUCK_REPORTS} GROUP BY area"
)

WEAPON_MIX_BY_AREA_YEAR_DUCKDB = f"""
SELECT area, {_DUCK_YEAR} AS year,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm,
       count(*) FILTER (WHERE weapon_used_cd IS NOT NULL AND weapon_used_cd NOT BETWEEN 100 AND 199) AS other,
       count(*) FILTER (WHERE weapon_used_cd IS NULL) AS none,
       count(*) AS total
FROM {_DUCK_REPORTS} GROUP BY 1, 2
"""

OFFENCE_ROLLUP_DUCKDB = f"""
SELECT CAST(3 - grouping(area) - grouping(part_1_2) - grouping(crm_cd) AS INTEGER) AS level,
       area, part_1_2, crm_cd, count(*) AS crime_total
FROM {_DUCK_REPORTS} GROUP BY ROLLUP (area, part_1_2, crm_cd)
"""

CLEARANCE_BY_AREA_YEAR_DUCKDB = f"""
SELECT area, TRY_CAST(split_part(split_part(date_rptd, ' ', 1), '/', 3) AS INTEGER) AS filing_year,
       count(*) AS reports, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_share
FROM {_DUCK_REPORTS} GROUP BY 1, 2
"""


def monthly_area_forecast(reports: DataFrame, year: int = 2024, history: int = 3) -> DataFrame:
    """Reports expected per area and month of ``year``, next to those that came.

    A month counts reports that occurred in it and were filed in the same year, so older
    years do not gain from late filings. The forecast is the mean of two averages over the
    ``history`` years before: the area's same month and the area's month of any name. The
    second steadies areas with few reports. Later rows change no forecast.
    """
    occurred, filed = calendar_date("date_occ"), calendar_date("date_rptd")
    figures = (
        reports.select("area", F.year(occurred).alias("y"), F.month(occurred).alias("m"), F.year(filed).alias("f"))
        .where("y = f AND y <= " + str(int(year)))
        .groupBy("area", "y", "m")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    recent = F.col("y").between(year - history, year - 1)

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    months = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                total((F.col("y") == year) & (F.col("m") == m)).alias("actual"),
                total(recent & (F.col("m") == m)).alias("same_month"),
            )
            for m in range(1, 13)
        ]
    )
    per_area = figures.groupBy("area").agg(
        total(F.col("y") < year).alias("past"), total(recent).alias("any_month"), months.alias("months")
    )
    return (
        per_area.where("past > 0")
        .select("area", "any_month", F.inline("months"))
        .select(
            "area",
            "month",
            "actual",
            ((F.col("same_month") / history + F.col("any_month") / (12 * history)) / 2).alias("forecast"),
        )
    )


def monthly_area_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual monthly reports per area."""
    return monthly_area_forecast(load_reports(spark, tables_dir))
