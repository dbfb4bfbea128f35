"""Loading the report and lookup tables from a folder of Parquet datasets.

A tables folder holds one ``<name>.parquet`` dataset per table. Reads are lazy; Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import REPORT_COLUMNS, REPORT_NAMES, REPORT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet datasets as a single frame."""
    return spark.read.parquet(*paths)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return read_parquet(spark, table_path(tables_dir, name))


def conform_reports(df: DataFrame) -> DataFrame:
    """Bring a report frame to the 28 report columns, in order and with their types.

    Columns are matched by name, so two exports whose columns differ in order, or in an
    int/string type, still union cleanly.
    """
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in REPORT_COLUMNS])


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates (``UNION ALL``)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_reports(spark: SparkSession, tables_dir: str, with_period: bool = False) -> DataFrame:
    """Both period tables as one report frame, every row kept.

    With ``with_period`` a ``period`` column tells which table each row came from.
    """
    frames = []
    for name, period in REPORT_TABLES.items():
        df = conform_reports(load_table(spark, tables_dir, name))
        if with_period:
            df = df.withColumn("period", F.lit(period))
        frames.append(df)
    return union_all(*frames)


def load_reports_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both period tables as one frame with a ``table_name`` column naming the source table."""
    return union_all(
        *[
            conform_reports(load_table(spark, tables_dir, name)).withColumn("table_name", F.lit(name))
            for name in REPORT_TABLES
        ]
    )


__all__ = [
    "REPORT_NAMES",
    "conform_reports",
    "load_reports",
    "load_reports_by_table",
    "load_table",
    "read_parquet",
    "table_path",
    "union_all",
]
