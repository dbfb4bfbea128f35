"""From raw documents to token ids, in five stages.

``run(spark, tables_dir)`` reads the ``documents`` and ``benchmark`` tables of a folder and
applies the stages in order. Each stage is written as Parquet and read back before the next
one starts, so a lost executor or a failed stage repeats no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, language, line_dedup, simhash
from blotter.sources.tables import load_table
from blotter.workspace import saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_identified(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of shared passages; texts that are all copy go."""
    cut = line_dedup.drop_repeated_passages(docs)
    left = (F.col("n_words_removed") == 0) | (F.trim("text") != "")
    return cut.where(left).withColumn("n_chars", F.when(F.col("n_words_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids, their number and the text they decode to."""
    return bpe.decode_documents(bpe.encode_documents(docs))


STAGES = [
    ("language", identify_language),
    ("repeated_passages", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
