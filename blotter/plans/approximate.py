"""Bounded-memory estimates and samples over the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_reports


def approx_distinct_locations_by_area(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area: exact report count and an estimate of its distinct located coordinates.

    A HyperLogLog++ sketch per area with relative standard deviation ``rsd``; sketches
    merge across tasks, so memory per area is fixed however many reports it has.
    Coordinates must both be present and not both 0; adding 0.0 folds -0.0 into 0.0 so
    equal doubles hash alike.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    point = F.when(located, F.struct((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")))
    return reports.groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct(point, rsd).cast("double").alias("distinct_locations"),
    )


def stratified_report_sample(
    reports: DataFrame, fraction: float = 0.01, seed: int = 7, fractions: dict[int, float] | None = None
) -> DataFrame:
    """A random sample of the reports of every area, each area sampled on its own.

    Every row draws a number in [0, 1) and is kept when it lies below ``fraction``. An area
    too small for that to keep any row gives the row with its lowest draw instead, so every
    area is represented. Only one number per area is gathered; no area's rows are shuffled. Per-area ``fractions`` go to Spark's ``sampleBy`` as they are
    (areas not listed are left out).
    """
    if fractions is not None:
        return reports.sampleBy("area", fractions, seed)
    drawn = reports.withColumn("_draw", F.rand(seed))
    lowest = drawn.groupBy(F.coalesce(F.col("area"), F.lit(-1)).alias("_area")).agg(F.min("_draw").alias("_lowest"))
    chosen = (F.col("_draw") < fraction) | (F.col("_draw") == F.col("_lowest"))
    return (
        drawn.withColumn("_area", F.coalesce(F.col("area"), F.lit(-1)))
        .join(F.broadcast(lowest), "_area")
        .where(chosen)
        .select(*reports.columns)
    )


def approx_distinct_locations_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coordinates per area."""
    return approx_distinct_locations_by_area(load_reports(spark, tables_dir))


def stratified_report_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% sample of the reports of every area."""
    return stratified_report_sample(load_reports(spark, tables_dir))


# Reference statement for DuckDB: the exact counts the estimates are held against.
APPROX_DISTINCT_LOCATIONS_EXACT_DUCKDB = """
SELECT area, count(*) AS reports,
       CAST(count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0)
                                THEN (lat + 0.0, lon + 0.0) END) AS DOUBLE) AS distinct_locations
FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s) GROUP BY area
"""
