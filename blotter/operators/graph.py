"""Graph operators expressed as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.workspace import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("least", "dst"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``id`` and ``label`` of every vertex that has an edge to another one.

    ``edges`` has columns ``src`` and ``dst`` (undirected); the label is the smallest vertex
    of the connected component. Alternates the two star steps until the edges stop changing,
    which takes about log(diameter) rounds and never more edges than there were. Hot vertices
    are safe: minima combine inside each task before their shuffle. Each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    fingerprint = F.struct(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))"))
    before = None
    while (now := edges.agg(fingerprint).first()) != before:
        before = now
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
    labels = edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    return labels.unionByName(edges.select(F.col("dst").alias("id"), F.col("dst").alias("label")).distinct())


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its connected component.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``vertices`` has ``id``. A vertex
    without edges is a component of its own.
    """
    return vertices.select("id").join(component_labels(edges), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )
