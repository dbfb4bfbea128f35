"""Quality scores from a factorisation machine.

A document's features are its hashed words (term frequencies of unit length), the average
look of its lines (``structure.LINE_FEATURES``) and numeric metadata columns. The machine adds
a weight for every feature and a product of low-rank vectors for every pair of features; the
pairs are summed in linear time as half the difference between the square of the sum and the
sum of the squares. Scores are probabilities of label 1.

The machine is fitted on a bounded sample of labelled documents. Without both labels in the
sample every score is the share of label 1 in it (one half if it is empty). Null text counts
as empty and is scored like any other; null metadata counts as zero.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.samples import fold_of, labelled_sample
from blotter.llm.structure import LINE_FEATURES, line_features
from blotter.sources.tables import load_table

SAMPLE_PER_LABEL = 2_000
WORD_BUCKETS = 2**14
FACTORS = 8
PASSES = 12
BATCH = 64
THRESHOLD = 0.7
_STRUCTURE = [*LINE_FEATURES, "empty", "length"]


class WordBuckets(dict):
    """Bucket of each word, by CRC-32."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % WORD_BUCKETS
        return bucket


_BUCKETS = WordBuckets()


def features(text: str | None, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: word buckets first, then structure, then metadata."""
    words = (text or "").lower().encode().split()
    buckets, uses = np.unique(np.fromiter(map(_BUCKETS.__getitem__, words), np.int64, len(words)), return_counts=True)
    lines, counts = line_features(text)
    look = counts @ lines / counts.sum() if len(lines) else np.zeros(len(LINE_FEATURES))
    dense = np.r_[look, float(not words), min(1.0, np.log1p(len(words)) / 12), metadata]
    return (
        np.r_[buckets, WORD_BUCKETS + np.arange(len(dense))],
        np.r_[uses / max(1.0, np.sqrt((uses**2).sum())), dense],
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, at: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one document's features."""
        scaled = self.vectors[at] * values[:, None]
        pairs = 0.5 * (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ values + pairs, -500, 500))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> FactorisationMachine:
    """Fit by adaptive gradient steps over small batches; the order of the rows is seeded."""
    rng = np.random.default_rng(0)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)))
    if len(set(labels.tolist())) < 2:
        machine.vectors[:] = 0
        return machine
    seen_weights, seen_vectors, seen_bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(PASSES):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            batch = order[i : i + BATCH]
            at = np.concatenate([rows[j][0] for j in batch])
            values = np.concatenate([rows[j][1] for j in batch])
            starts = np.cumsum([0, *(len(rows[j][0]) for j in batch[:-1])])
            doc = np.repeat(np.arange(len(batch)), [len(rows[j][0]) for j in batch])
            scaled = machine.vectors[at] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1)
            raw = machine.bias + np.add.reduceat(machine.weights[at] * values, starts) + pairs
            slope = (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels[batch]) / len(batch)
            touched, place = np.unique(at, return_inverse=True)
            by_value = slope[doc] * values
            to_weights = np.bincount(place, by_value) + 1e-5 * machine.weights[touched]
            each = by_value[:, None] * (sums[doc] - scaled)
            to_vectors = np.stack([np.bincount(place, c) for c in each.T], axis=1) + 1e-5 * machine.vectors[touched]
            seen_weights[touched] += to_weights**2
            seen_vectors[touched] += to_vectors**2
            seen_bias += slope.sum() ** 2
            machine.weights[touched] -= 0.1 * to_weights / np.sqrt(seen_weights[touched])
            machine.vectors[touched] -= 0.02 * to_vectors / np.sqrt(seen_vectors[touched])
            machine.bias -= 0.1 * slope.sum() / np.sqrt(seen_bias)
    return machine


def _metadata(docs: DataFrame, columns: list[str]):
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]).cast("array<double>")


def fit(docs: DataFrame, labels: DataFrame, metadata: list[str] = [], per_label: int = SAMPLE_PER_LABEL) -> FactorisationMachine:
    """Fit on at most ``per_label`` documents of each ``quality`` in ``labels``."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    extra = docs.select(F.col("doc_id"), F.struct("text", _metadata(docs, metadata).alias("metadata")).alias("text"))
    sample = labelled_sample(extra, known, per_label)

    @F.arrow_udf("struct<at: array<bigint>, values: array<double>>")
    def vectors(texts: pa.Array, extra: pa.Array) -> pa.Array:
        rows = [features(t.as_py(), m.as_py()) for t, m in zip(texts, extra)]
        lists = [pa.array([r[i] for r in rows], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64()))]
        return pa.StructArray.from_arrays(lists, ["at", "values"])

    found = sample.select("label", F.inline(F.array(vectors("text.text", "text.metadata")))).toArrow()
    rows = [(np.array(a.values), np.array(v.values)) for a, v in zip(found["at"], found["values"])]
    return fit_machine(rows, found["label"].to_numpy().astype(float), WORD_BUCKETS + len(_STRUCTURE) + len(metadata))


def with_quality_score(docs: DataFrame, machine: FactorisationMachine, metadata: list[str] = []) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scores(texts: pa.Array, extra: pa.Array) -> pa.Array:
        score = shared.value.score
        return pa.array([score(*features(t.as_py(), m.as_py())) for t, m in zip(texts, extra)], pa.float64())

    return docs.withColumn("quality_score", scores(F.col("text"), _metadata(docs, metadata)))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out quarter.

    ``n_chars`` is the metadata: its logarithm, so that long documents do not outweigh the rest.
    """
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.log1p(F.greatest("n_chars", F.lit(0))) / 20).alias("log_chars")
    )
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    machine = fit(docs, load_table(spark, tables_dir, "labels").where(~held_out), ["log_chars"])
    return with_quality_score(docs, machine, ["log_chars"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
