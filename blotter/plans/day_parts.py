"""Parts of the day and premises: where and when incidents happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import day_part
from blotter.functions.text import collapse_spaces
from blotter.sources.tables import load_reports


def street_incidents(reports: DataFrame, premises: str = "STREET") -> DataFrame:
    """Reports whose premises text equals ``premises`` exactly (case and spaces matter)."""
    return reports.where(F.col("premis_desc") == premises)


def incident_day_parts(reports: DataFrame) -> DataFrame:
    """Each report's part of the day from its HHMM occurrence time."""
    return reports.select("dr_no", "time_occ", day_part("time_occ").alias("sections"))


def day_part_counts(reports: DataFrame, premises: str = "STREET") -> DataFrame:
    """Reports at ``premises`` per part of the day, largest first (ties by label)."""
    return (
        street_incidents(reports, premises)
        .groupBy(day_part("time_occ").alias("sections"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
        .orderBy(F.col("crime_total").desc(), F.col("sections").asc_nulls_last())
    )


def day_part_counts_by_premises(reports: DataFrame) -> DataFrame:
    """Reports per exact premises text and part of the day, over all premises."""
    return reports.groupBy("premis_desc", day_part("time_occ").alias("sections")).agg(
        F.count(F.lit(1)).alias("crime_total")
    )


def premises_text_variants(reports: DataFrame) -> DataFrame:
    """Premises texts grouped by a normal form that ignores case and spacing.

    ``variants`` counts the raw spellings behind each form; above 1 it exposes variants
    such as ``STREET``, ``STREET `` and ``Street``. Counting per raw text first keeps the
    second aggregate as small as the vocabulary.
    """
    per_text = (
        reports.where(F.col("premis_desc").isNotNull())
        .groupBy("premis_desc")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    return per_text.groupBy(F.upper(collapse_spaces("premis_desc")).alias("premises")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("reports").alias("reports")
    )


def street_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports on the street, every column."""
    return street_incidents(load_reports(spark, tables_dir))


def incident_day_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part of day of every report."""
    return incident_day_parts(load_reports(spark, tables_dir))


def day_part_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street incidents per part of the day."""
    return day_part_counts(load_reports(spark, tables_dir))


def day_part_counts_by_premises_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per premises and part of the day."""
    return day_part_counts_by_premises(load_reports(spark, tables_dir))


def premises_text_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premises spellings grouped by normal form."""
    return premises_text_variants(load_reports(spark, tables_dir))


# Reference statements for DuckDB over the raw tables, used to check the jobs above.
_DUCK_REPORTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
_DUCK_DAY_PART = """CASE WHEN time_occ IS NULL THEN NULL
  WHEN floor(time_occ / 100) >= 5 AND floor(time_occ / 100) < 12 THEN 'Πρωί'
  WHEN floor(time_occ / 100) >= 12 AND floor(time_occ / 100) < 17 THEN 'Απόγευμα'
  WHEN floor(time_occ / 100) >= 17 AND floor(time_occ / 100) < 21 THEN 'Βράδυ'
  ELSE 'Νύχτα' END"""

STREET_INCIDENTS_DUCKDB = f"SELECT * FROM {_DUCK_REPORTS} WHERE premis_desc = 'STREET'"

INCIDENT_DAY_PARTS_DUCKDB = f"SELECT dr_no, time_occ, {_DUCK_DAY_PART} AS sections FROM {_DUCK_REPORTS}"

DAY_PART_COUNTS_DUCKDB = f"""
SELECT {_DUCK_DAY_PART} AS sections, count(*) AS crime_total
FROM {_DUCK_REPORTS} WHERE premis_desc = 'STREET' GROUP BY 1
"""

DAY_PART_COUNTS_BY_PREMISES_DUCKDB = f"""
SELECT premis_desc, {_DUCK_DAY_PART} AS sections, count(*) AS crime_total
FROM {_DUCK_REPORTS} GROUP BY 1, 2
"""

PREMISES_TEXT_VARIANTS_DUCKDB = f"""
SELECT upper(trim(regexp_replace(premis_desc, '\\s+', ' ', 'g'))) AS premises,
       count(DISTINCT premis_desc) AS variants, count(*) AS reports
FROM {_DUCK_REPORTS} WHERE premis_desc IS NOT NULL GROUP BY 1
"""
