"""Victims: ages and descent, per area and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.labels import age_band, descent_label
from blotter.sources.tables import load_reports, load_table, conform_reports


def victim_age_by_area(reports: DataFrame) -> DataFrame:
    """Mean victim age and number of aged victims per area; ages 0 and below are not ages."""
    age = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    return reports.groupBy("area").agg(
        F.avg(age).alias("mean_age"), F.count(age).alias("aged_victims")
    )


def descent_label_counts(reports: DataFrame) -> DataFrame:
    """Victims per exact descent code, with the code's label (grouped first, labelled after)."""
    counts = (
        reports.where(F.col("vict_descent").isNotNull())
        .groupBy("vict_descent")
        .agg(F.count(F.lit(1)).alias("total_victims"))
    )
    return counts.select("vict_descent", descent_label("vict_descent").alias("victim_descent"), "total_victims")


def descent_share_by_area(reports: DataFrame) -> DataFrame:
    """Each descent label's share of an area's victims with a known descent.

    The window over an area runs on the aggregated (area, label) rows, a few dozen per
    area, never on the reports themselves.
    """
    counts = (
        reports.where(F.col("vict_descent").isNotNull())
        .groupBy("area", descent_label("vict_descent").alias("victim_descent"))
        .agg(F.count(F.lit(1)).alias("victims"))
    )
    area_total = F.sum("victims").over(Window.partitionBy("area"))
    return counts.withColumn("share", F.col("victims") / area_total)


def incidents_with_descent(reports: DataFrame) -> DataFrame:
    """Reports whose victim descent is known; every non-NULL code stays, ``X`` and ``-`` too."""
    return reports.where(F.col("vict_descent").isNotNull())


def victim_profile_cube(reports: DataFrame) -> DataFrame:
    """Victims over every subset of (sex, descent, age band), with all subtotals.

    ``grouping_mask`` has bit 4, 2, 1 set when sex, descent, age band is rolled up, which
    tells a rolled-up column from a NULL value.
    """
    return (
        reports.select("vict_sex", "vict_descent", age_band("vict_age").alias("age_band"))
        .cube("vict_sex", "vict_descent", "age_band")
        .agg(F.grouping_id().cast("int").alias("grouping_mask"), F.count(F.lit(1)).alias("victims"))
        .select("vict_sex", "vict_descent", "age_band", "grouping_mask", "victims")
    )


def victim_age_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean victim age per area."""
    return victim_age_by_area(load_reports(spark, tables_dir))


def descent_label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per descent code and label."""
    return descent_label_counts(load_reports(spark, tables_dir))


def descent_share_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descent label shares per area."""
    return descent_share_by_area(load_reports(spark, tables_dir))


def incidents_with_descent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2010-2019 reports with a known victim descent."""
    return incidents_with_descent(conform_reports(load_table(spark, tables_dir, "incidents_2010s")))


def victim_profile_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victim counts cube over sex, descent and age band."""
    return victim_profile_cube(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_LABEL = """CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
  WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian'
  WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
  WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other'
  WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian'
  WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian'
  ELSE 'Other' END"""

VICTIM_AGE_BY_AREA_DUCKDB = f"""
SELECT area, avg(CASE WHEN vict_age > 0 THEN vict_age END) AS mean_age,
       count(CASE WHEN vict_age > 0 THEN vict_age END) AS aged_victims
FROM {_DUCK_REPORTS} GROUP BY area
"""

DESCENT_LABEL_COUNTS_DUCKDB = f"""
SELECT vict_descent, {_DUCK_LABEL} AS victim_descent, count(*) AS total_victims
FROM {_DUCK_REPORTS} WHERE vict_descent IS NOT NULL GROUP BY vict_descent
"""

DESCENT_SHARE_BY_AREA_DUCKDB = f"""
SELECT area, victim_descent, victims, victims / sum(victims) OVER (PARTITION BY area) AS share
FROM (SELECT area, {_DUCK_LABEL} AS victim_descent, count(*) AS victims
      FROM {_DUCK_REPORTS} WHERE vict_descent IS NOT NULL GROUP BY 1, 2)
"""

INCIDENTS_WITH_DESCENT_DUCKDB = "SELECT * FROM incidents_2010s WHERE vict_descent IS NOT NULL"

VICTIM_PROFILE_CUBE_DUCKDB = f"""
SELECT vict_sex, vict_descent, age_band, CAST(grouping(vict_sex, vict_descent, age_band) AS INTEGER) AS grouping_mask,
       count(*) AS victims
FROM (SELECT vict_sex, vict_descent,
             CASE WHEN vict_age IS NULL OR vict_age <= 0 THEN 'none' WHEN vict_age <= 17 THEN '0-17'
                  WHEN vict_age <= 34 THEN '18-34' WHEN vict_age <= 54 THEN '35-54' ELSE '55+' END AS age_band
      FROM {_DUCK_REPORTS})
GROUP BY CUBE (vict_sex, vict_descent, age_band)
"""
