"""One analysis-ready table: every report with its date parts, ZIP, income and station distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, year_of
from blotter.functions.geo import geodesic_km, usable_location
from blotter.functions.labels import day_part
from blotter.functions.text import parse_currency
from blotter.operators.joins import join
from blotter.plans.income import coordinate_zips
from blotter.schemas import REPORT_NAMES
from blotter.sources.tables import load_reports, load_table
from blotter.workspace import saved


def reports_enriched(reports: DataFrame, income: DataFrame, geocodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Every report, unchanged, with ``year``, ``month``, ``day_part``, ``zip_code``,
    ``median_income``, ``division`` and ``distance_km``; each is NULL where its source is
    missing or unreadable.

    Both lookups hold one row per key, so no report is lost or multiplied. They are joined
    through the size-checked join: while they are small the reports are not shuffled. An
    area with several stations takes the one with the lowest ``fid``.
    """
    incomes = income.groupBy("zip_code").agg(F.min(parse_currency("estimated_median_income")).alias("median_income"))
    places = coordinate_zips(geocodes).where(F.col("zip_code").isNotNull()).join(incomes, "zip_code", "left")
    assigned = stations.groupBy(F.col("prec").alias("area")).agg(
        F.min_by(F.struct("division", "x", "y"), "fid").alias("station")
    )
    located = join(reports, places, ["lat", "lon"], how="left")
    return join(located, assigned, "area", how="left").select(
        *REPORT_NAMES,
        year_of("date_occ").alias("year"),
        month_of("date_occ").alias("month"),
        day_part("time_occ").alias("day_part"),
        "zip_code",
        "median_income",
        F.col("station.division").alias("division"),
        F.when(usable_location("lat", "lon"), geodesic_km("lat", "lon", "station.y", "station.x")).alias("distance_km"),
    )


def reports_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched reports as a Parquet dataset and return them."""
    lookups = [load_table(spark, tables_dir, t) for t in ("zip_income", "reverse_geocodes", "police_stations")]
    return saved(reports_enriched(load_reports(spark, tables_dir), *lookups), "reports_enriched")


# Reference statement for DuckDB: the enriched reports without their distance.
REPORTS_ENRICHED_DUCKDB = """
WITH places AS (
  SELECT lat, lon, min(TRY_CAST(nullif(regexp_extract(zipcode, '[0-9]+'), '') AS INTEGER)) AS zip_code
  FROM reverse_geocodes GROUP BY lat, lon
), incomes AS (
  SELECT zip_code, min(TRY_CAST(trim(replace(replace(estimated_median_income, '$', ''), ',', '')) AS DECIMAL(12, 2))) AS median_income
  FROM zip_income GROUP BY zip_code
), assigned AS (SELECT prec, arg_min(division, fid) AS division FROM police_stations GROUP BY prec)
SELECT r.*, TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 3) AS INTEGER) AS year,
       TRY_CAST(split_part(split_part(date_occ, ' ', 1), '/', 1) AS INTEGER) AS month,
       CASE WHEN time_occ IS NULL THEN NULL WHEN time_occ // 100 BETWEEN 5 AND 11 THEN 'Πρωί'
            WHEN time_occ // 100 BETWEEN 12 AND 16 THEN 'Απόγευμα'
            WHEN time_occ // 100 BETWEEN 17 AND 20 THEN 'Βράδυ' ELSE 'Νύχτα' END AS day_part,
       p.zip_code, i.median_income, a.division
FROM (SELECT * FROM incidents_2010s UNION ALL BY NAME SELECT * FROM incidents_2020s) r
LEFT JOIN places p ON p.lat = r.lat AND p.lon = r.lon LEFT JOIN incomes i ON i.zip_code = p.zip_code
LEFT JOIN assigned a ON a.prec = r.area
"""
