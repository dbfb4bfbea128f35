"""Selection of documents that resemble a target collection, by importance resampling.

A text's features are its runs of one to ``NGRAM_WORDS`` words, hashed into buckets. A bucket's
gain is the log of how much more often it occurs in the target texts than in the corpus, and a
document's weight is the mean gain of its features. Gumbel noise that follows from the document's
id turns the highest scores into a random draw without replacement, weighted by likeness.

Features are found by scanning: separators collapse to single spaces, and an expression that
only matches between word boundaries runs over the text with overlapping matches, so each match
is one feature, ready for its CRC-32. The scan is done once; the buckets are kept for scoring.

Null text has no words. Documents without features have weight 0, and those with fewer than
``FEWEST_WORDS`` words are never drawn. Rows are scored on their own, so repeated rows get equal
scores; ties go to the smaller ``doc_id``, and documents without an id come last. An empty
target or corpus counts no features, which leaves only the smoothing.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ranking import number_rows
from blotter.sources.tables import load_table
from blotter.workspace import saved

BUCKETS = 10_000
NGRAM_WORDS = 2
FEWEST_WORDS = 20
DRAWN_PERCENT = 25
NOISE_SEED = 7

# Words are runs of ASCII digits, letters and all characters beyond ASCII; A-Z count as a-z.
_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_PATTERNS = {n: regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1)) for n in range(1, NGRAM_WORDS + 1)}


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its features."""
    spaced = b" ".join((text or "").encode().translate(_TO_WORDS).split())
    found = [
        np.fromiter((crc32(m[0]) for m in pattern.finditer(spaced, overlapped=True)), np.uint32)
        for pattern in _PATTERNS.values()
    ]
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def with_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the feature ``buckets`` of every document."""

    @F.arrow_udf("struct<n_words: bigint, buckets: array<int>>")
    def features(texts: pa.Array) -> pa.Array:
        found = [feature_buckets(t.as_py(), buckets) for t in texts]
        ends = np.cumsum([0, *(len(b) for _, b in found)])
        values = pa.array(np.concatenate([b for _, b in found] or [np.zeros(0)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), lists], ["n_words", "buckets"])

    return docs.select("doc_id", features(F.col("text")).alias("found")).select("doc_id", "found.*")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all documents; tasks send one count per bucket at most."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch([np.arange(buckets), total], names=["bucket", "n"])

    parts = features.select("buckets").mapInArrow(count, "bucket long, n long")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the smoothed log ratio of each bucket's share in target and corpus."""
    n, total_target, total_corpus = len(corpus), float(target.sum()), float(corpus.sum())
    ratios = ((t + 1.0) * (total_corpus + n) / ((s + 1.0) * (total_target + n)) for t, s in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, fewest_words: int = FEWEST_WORDS, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` numbers the drawn documents, which are ``percent`` of those with enough words;
    it is null for all others. ``target`` has a ``text`` column.
    """
    features = saved(with_features(docs, buckets), "feature-buckets")
    aims = with_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(aims, buckets), bucket_counts(features, buckets)))

    @F.arrow_udf("long")
    def weight(found: pa.Array) -> pa.Array:
        sizes = found.value_lengths().to_numpy().astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(gains.value[found.flatten().to_numpy()])])
        ends = np.cumsum(sizes)
        return pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))

    drawn = F.sha2(F.concat(F.lit(f"{NOISE_SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = features.select(
        "doc_id",
        F.size("buckets").cast("long").alias("n_features"),
        weight(F.col("buckets")).alias("weight"),
        (F.col("n_words") >= fewest_words).alias("eligible"),
        F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).alias("noise"),
    ).withColumn("score", F.col("weight") + F.col("noise"))
    ranked = number_rows(scored, ["eligible"], [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    quota = features.where(F.col("n_words") >= fewest_words).count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("rank") <= quota), F.col("rank"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The drawn documents with all their columns; needs unique ids."""
    return docs.join(importance_ranks(docs, target, percent).where("rank is not null").select("doc_id"), "doc_id", "left_semi")


def importance_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the quarter drawn by it."""
    return importance_ranks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
