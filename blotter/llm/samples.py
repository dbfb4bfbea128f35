"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int):
    """The document's fold: CRC-32 of its id as text, modulo ``folds``; null ids have none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labelled: DataFrame, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_label`` documents of each label.

    ``labelled`` has ``doc_id`` and ``label``. Documents are taken in the order of a hash of
    their id, so the sample is the same on every run. Only ids are ranked, and only those whose
    hash is low enough for the size of their label, so a task gets a few times ``per_label`` of
    them however many there are; the chosen ones are broadcast to the scan of the texts.
    """
    known = labelled.where("doc_id is not null and label is not null").select(
        "doc_id", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2**40)).alias("spread")
    )
    share = F.least(F.lit(2**40), F.floor(F.lit(2**40) * F.lit(3 * per_label) / F.count("*"))).alias("highest")
    sizes = known.groupBy("label").agg(share)
    place = F.row_number().over(Window.partitionBy("label").orderBy("spread", "doc_id"))
    chosen = (
        known.join(sizes, "label")
        .where(F.col("spread") < F.col("highest"))
        .withColumn("place", place)
        .where(F.col("place") <= per_label)
        .select("doc_id", "label")
    )
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
