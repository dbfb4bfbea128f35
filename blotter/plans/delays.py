"""Dates: filing delays and the quality of occurrence dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_date, is_readable_date
from blotter.sources.tables import load_reports, load_reports_by_table


def with_delay(reports: DataFrame) -> DataFrame:
    """Add ``occurred``, ``filed`` (calendar dates) and ``delay`` in days; NULL if either is invalid."""
    return reports.withColumns(
        {"occurred": calendar_date("date_occ"), "filed": calendar_date("date_rptd")}
    ).withColumn("delay", F.date_diff("filed", "occurred"))


def reporting_delay_by_area(reports: DataFrame) -> DataFrame:
    """Exact median and largest filing delay per area and filing year.

    ``median`` keeps a count per distinct delay, so its state grows with the number of
    distinct delays (days), not with the number of reports.
    """
    return (
        with_delay(reports)
        .where(F.col("delay").isNotNull())
        .groupBy("area", F.year("filed").alias("filing_year"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.median("delay").cast("double").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def approx_delay_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile filing delay per area.

    A fixed-size quantile summary per group; rank error is at most 1 / ``accuracy`` of
    the group's size.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        with_delay(reports)
        .where(F.col("delay").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select(
            "area",
            "reports",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def date_issue(date_col: str = "date_occ", filed_col: str = "date_rptd", period_start: str = "2010-01-01"):
    """The first problem of an occurrence date, or NULL when it has none.

    ``missing`` (NULL or blank), ``unreadable`` (not month/day/year digits), ``impossible``
    (no such calendar day), ``after_filing`` (later than a valid filing date),
    ``before_period`` (before ``period_start``).
    """
    raw = F.col(date_col)
    d = calendar_date(date_col)
    filed = calendar_date(filed_col)
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), "missing")
        .when(~is_readable_date(date_col), "unreadable")
        .when(d.isNull(), "impossible")
        .when(filed.isNotNull() & (d > filed), "after_filing")
        .when(d < F.lit(period_start).cast("date"), "before_period")
    )


def date_quality_report(reports_by_table: DataFrame) -> DataFrame:
    """Rows per table and date issue, for issues that occur."""
    return (
        reports_by_table.select("table_name", date_issue().alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("table_name", "issue")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def reporting_delay_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and maximum filing delay per area and filing year."""
    return reporting_delay_by_area(load_reports(spark, tables_dir))


def approx_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per area."""
    return approx_delay_quantiles(load_reports(spark, tables_dir))


def date_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence date issues per table."""
    return date_quality_report(load_reports_by_table(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"


def _duck_day(col: str) -> str:
    return f"""(CASE WHEN regexp_full_match(split_part({col}, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
  THEN try_strptime(split_part({col}, ' ', 1), '%m/%d/%Y')::DATE END)"""


REPORTING_DELAY_BY_AREA_DUCKDB = f"""
SELECT area, CAST(year(filed) AS INTEGER) AS filing_year, count(*) AS reports,
       CAST(median(delay) AS DOUBLE) AS median_delay, CAST(max(delay) AS INTEGER) AS max_delay
FROM (SELECT area, {_duck_day('date_rptd')} AS filed, {_duck_day('date_rptd')} - {_duck_day('date_occ')} AS delay
      FROM {_DUCK_REPORTS})
WHERE delay IS NOT NULL GROUP BY 1, 2
"""

DATE_QUALITY_REPORT_DUCKDB = f"""
SELECT table_name, issue, count(*) AS row_count FROM (
  SELECT table_name,
    CASE WHEN date_occ IS NULL OR trim(date_occ) = '' THEN 'missing'
         WHEN NOT regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'unreadable'
         WHEN {_duck_day('date_occ')} IS NULL THEN 'impossible'
         WHEN {_duck_day('date_rptd')} IS NOT NULL AND {_duck_day('date_occ')} > {_duck_day('date_rptd')} THEN 'after_filing'
         WHEN {_duck_day('date_occ')} < DATE '2010-01-01' THEN 'before_period'
    END AS issue
  FROM (SELECT 'incidents_2010s' AS table_name, * FROM incidents_2010s
        UNION ALL SELECT 'incidents_2020s', * FROM incidents_2020s)
) WHERE issue IS NOT NULL GROUP BY 1, 2
"""
