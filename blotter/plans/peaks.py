"""Busiest months, offences and addresses: counts followed by a top-n inside each group.

Counting first shrinks the data to one row per (group, item) with a partial aggregate on
the map side; the ranking window then runs on that small frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, year_of
from blotter.functions.text import collapse_spaces
from blotter.operators.ranking import row_number_in_group, top_n_per_group
from blotter.sources.tables import load_reports


def with_year_month(reports: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Add unvalidated ``year`` and ``month`` read from a ``month/day/year`` text date."""
    return reports.withColumns({"year": year_of(date_col), "month": month_of(date_col)})


def monthly_counts(reports: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Reports per (``by``..., year, month); NULL year or month is a group of its own."""
    return (
        with_year_month(reports)
        .groupBy(*by, "year", "month")
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


def _month_order() -> list:
    return [F.col("crime_total").desc(), F.col("month").asc_nulls_last()]


def month_rank_in_year(reports: DataFrame) -> DataFrame:
    """Every (year, month) with its count and its rank 1, 2, ... inside its year."""
    ranked = row_number_in_group(monthly_counts(reports), ["year"], _month_order())
    return ranked.select("year", "month", "crime_total", "ranking")


def peak_months(reports: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with most reports in each year, by year then rank.

    Ties go to the earlier month; a NULL month ranks after real months.
    """
    top = top_n_per_group(monthly_counts(reports), ["year"], _month_order(), n)
    return top.select("year", "month", "crime_total", "ranking").orderBy(
        F.col("year").asc_nulls_last(), "ranking"
    )


PEAK_MONTHS_STATEMENT = """
WITH dated AS (
  SELECT try_cast(get(split(split(date_occ, ' ')[0], '/'), 2) AS INT) AS year,
         try_cast(get(split(split(date_occ, ' ')[0], '/'), 0) AS INT) AS month
  FROM {reports}
),
counted AS (
  SELECT year, month, count(*) AS crime_total FROM dated GROUP BY year, month
),
ranked AS (
  SELECT year, month, crime_total,
         row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month ASC NULLS LAST) AS ranking
  FROM counted
)
SELECT year, month, crime_total, ranking
FROM ranked
WHERE ranking <= :n
ORDER BY year ASC NULLS LAST, ranking
"""


def peak_months_sql(spark: SparkSession, reports: DataFrame, n: int = 3) -> DataFrame:
    """:func:`peak_months` as one Spark SQL statement with the reports bound as a view."""
    return spark.sql(PEAK_MONTHS_STATEMENT, args={"n": n}, reports=reports)


def peak_months_by_area(reports: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each (area, year)."""
    top = top_n_per_group(monthly_counts(reports, ("area",)), ["area", "year"], _month_order(), n)
    return top.select("area", "year", "month", "crime_total", "ranking")


def top_offences_per_area(reports: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most reported offence codes of each area; ties to the lower code."""
    counts = reports.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("crime_total"))
    top = top_n_per_group(
        counts, ["area"], [F.col("crime_total").desc(), F.col("crm_cd").asc_nulls_last()], n
    )
    return top.select("area", "crm_cd", "crime_total", "ranking")


def top_locations_per_area(reports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` addresses with most reports in each area.

    An address is the location with outer white space removed and inner runs collapsed.
    """
    addressed = reports.select("area", collapse_spaces("location").alias("address")).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    )
    counts = addressed.groupBy("area", "address").agg(F.count(F.lit(1)).alias("crime_total"))
    top = top_n_per_group(counts, ["area"], [F.col("crime_total").desc(), F.col("address").asc()], n)
    return top.select("area", "address", "crime_total", "ranking")


def peak_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three months of each year over both report tables."""
    return peak_months(load_reports(spark, tables_dir))


def peak_months_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three months of each year, as one SQL statement."""
    return peak_months_sql(spark, load_reports(spark, tables_dir))


def month_rank_in_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month with its rank inside its year."""
    return month_rank_in_year(load_reports(spark, tables_dir))


def peak_months_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three months of each area and year."""
    return peak_months_by_area(load_reports(spark, tables_dir))


def top_offences_per_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most reported offence codes per area."""
    return top_offences_per_area(load_reports(spark, tables_dir))


def top_locations_per_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest addresses per area."""
    return top_locations_per_area(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_YEAR = "TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 3) AS INTEGER)"
_DUCK_MONTH = "TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 1) AS INTEGER)"

MONTH_RANK_IN_YEAR_DUCKDB = f"""
SELECT year, month, crime_total,
       CAST(row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month ASC NULLS LAST) AS INTEGER) AS ranking
FROM (SELECT {_DUCK_YEAR} AS year, {_DUCK_MONTH} AS month, count(*) AS crime_total
      FROM {_DUCK_REPORTS} GROUP BY ALL)
"""

PEAK_MONTHS_DUCKDB = f"SELECT * FROM ({MONTH_RANK_IN_YEAR_DUCKDB}) WHERE ranking <= 3"

PEAK_MONTHS_BY_AREA_DUCKDB = f"""
SELECT * FROM (
  SELECT area, year, month, crime_total,
         CAST(row_number() OVER (PARTITION BY area, year ORDER BY crime_total DESC, month ASC NULLS LAST) AS INTEGER) AS ranking
  FROM (SELECT area, {_DUCK_YEAR} AS year, {_DUCK_MONTH} AS month, count(*) AS crime_total
        FROM {_DUCK_REPORTS} GROUP BY ALL)
) WHERE ranking <= 3
"""

TOP_OFFENCES_PER_AREA_DUCKDB = f"""
SELECT * FROM (
  SELECT area, crm_cd, crime_total,
         CAST(row_number() OVER (PARTITION BY area ORDER BY crime_total DESC, crm_cd ASC NULLS LAST) AS INTEGER) AS ranking
  FROM (SELECT area, crm_cd, count(*) AS crime_total FROM {_DUCK_REPORTS} GROUP BY ALL)
) WHERE ranking <= 5
"""

TOP_LOCATIONS_PER_AREA_DUCKDB = f"""
SELECT * FROM (
  SELECT area, address, crime_total,
         CAST(row_number() OVER (PARTITION BY area ORDER BY crime_total DESC, address ASC) AS INTEGER) AS ranking
  FROM (SELECT area, trim(regexp_replace(location, '\\s+', ' ', 'g')) AS address, count(*) AS crime_total
        FROM {_DUCK_REPORTS}
        WHERE location IS NOT NULL AND trim(regexp_replace(location, '\\s+', ' ', 'g')) <> ''
        GROUP BY ALL)
) WHERE ranking <= 10
"""
