"""Reports stored by place, for map queries that read only what lies near a box.

Reports are cut into slabs of latitude with about equally many rows, and each slab into pieces
of longitude likewise. Every piece is a folder of the dataset, and a small table beside it lists
the piece's ranges, by which readers leave out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import REPORT_SCHEMA
from blotter.sources.tables import load_reports
from blotter.workspace import run_folder

#: Slabs, and pieces in each slab. A box cuts through two pieces a slab at most.
SLABS = 24


def _position(value: str, cuts: Column) -> Column:
    """The number of cuts below ``value``; one that fills several shares has a number to itself."""
    below, equal = F.filter(cuts, lambda cut: cut < F.col(value)), F.filter(cuts, lambda cut: cut == F.col(value))
    return F.size(below) + (F.size(equal) > 1).cast("int")


def with_part(reports: DataFrame, slabs: int = SLABS) -> DataFrame:
    """``reports`` with the number of their piece, ``part``.

    Equal coordinates share a piece. Rows without a latitude have one of their own, and so do
    those with a latitude only, so that they widen no other piece.
    """
    shares = [i / slabs for i in range(1, slabs)]
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    cuts = reports.where(located).agg(F.percentile_approx("lat", shares)).first()[0] or []
    slab = _position("lat", F.array(*map(F.lit, cuts)).cast("array<double>"))
    placed = reports.withColumn("slab", F.when(located, slab))
    # One row per slab.
    across = placed.where(located).groupBy("slab").agg(F.percentile_approx("lon", shares).alias("cuts"))
    part = (
        F.when(F.col("lat").isNull(), slabs * slabs)
        .when(F.col("lon").isNull(), slabs * slabs + 1)
        .otherwise(F.col("slab") * slabs + _position("lon", F.col("cuts")))
    )
    return placed.join(F.broadcast(across), "slab", "left").select(*reports.columns, part.alias("part"))


def write_by_place(reports: DataFrame, target: str, slabs: int = SLABS) -> None:
    """Write ``reports`` to the new folder ``target``, one folder for each piece, with the pieces' ranges.

    Rows are gathered by piece; adaptive execution splits a busy one over several tasks. Files are
    sorted by place, so that their own statistics narrow a search inside large pieces.
    """
    rows = with_part(reports, slabs).hint("rebalance", "part").sortWithinPartitions("part", "lat", "lon")
    rows.write.partitionBy("part").parquet(f"{target}/reports")
    ranges = [f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (("least", F.min), ("most", F.max))]
    written = read_by_place(reports.sparkSession, target)
    written.groupBy("part").agg(*ranges, F.count(F.lit(1)).alias("reports")).coalesce(1).write.parquet(f"{target}/pieces")


def read_by_place(spark: SparkSession, target: str) -> DataFrame:
    """All reports of the dataset, with ``part`` as the last column."""
    schema = T.StructType(REPORT_SCHEMA.fields + [T.StructField("part", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{target}/reports")


def pieces_in_box(spark: SparkSession, target: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """The pieces that a box may share reports with."""
    pieces = spark.read.parquet(f"{target}/pieces")
    return pieces.where(
        (F.col("least_lat") <= north) & (F.col("most_lat") >= south) & (F.col("least_lon") <= east) & (F.col("most_lon") >= west)
    )


def reports_in_box(spark: SparkSession, target: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """The reports in a box, its edges included; other pieces' folders aren't read."""
    # At most one number for each piece.
    parts = [row.part for row in pieces_in_box(spark, target, south, north, west, east).select("part").collect()]
    inside = F.col("lat").between(south, north) & F.col("lon").between(west, east)
    return read_by_place(spark, target).where(F.col("part").isin(parts) & inside)


def reports_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite both report tables by place; return the rows read back."""
    target = run_folder(spark, "reports_by_place")
    write_by_place(load_reports(spark, tables_dir), target)
    return read_by_place(spark, target)
