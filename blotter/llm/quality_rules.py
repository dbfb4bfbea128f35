"""Quality rules for documents: word statistics and a content share from labelled lines.

A linear-chain conditional random field labels every line as content or boilerplate from what
the line looks like (``structure.LINE_FEATURES``) and from its neighbours; Viterbi decoding
picks the likeliest sequence. A document is kept when at least ``CONTENT_SHARE`` of its words
stand in content lines and the plain rules on its words do not fail.

The field is fitted on a bounded sample of documents with a known quality, whose lines take
their document's label. Without such documents every line counts as content. Null text has no
words and fails the rules. Rows are judged on their own, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.samples import labelled_sample
from blotter.llm.structure import LINE_FEATURES, SYMBOLS, line_features
from blotter.sources.tables import load_table

SAMPLE_PER_LABEL = 1_500
#: Longer documents are fitted in runs of so many lines; every line counts.
RUN_LINES = 200
ROUNDS = 150
CONTENT_SHARE = 0.5
REPEAT_WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30

_SPACES = " \t\n\v\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class LineField:
    """A two-label linear-chain field: label 0 is boilerplate, label 1 content."""

    def __init__(self) -> None:
        self.emission = np.zeros((len(LINE_FEATURES), 2))
        self.transition = np.zeros((2, 2))

    def fit(self, sequences: list[np.ndarray], labels: list[int]) -> LineField:
        """Maximise the penalised likelihood of the sequences by gradient steps."""
        runs = [(s[a : a + RUN_LINES], len(s), label) for s, label in zip(sequences, labels) for a in range(0, len(s), RUN_LINES)]
        runs.sort(key=lambda run: -len(run[0]))
        if len({label for _, _, label in runs}) < 2:
            return self
        sizes = np.array([len(lines) for lines, _, _ in runs])
        table = np.zeros((sizes[0], len(runs), len(LINE_FEATURES)))
        for column, (lines, _, _) in enumerate(runs):
            table[: len(lines), column] = lines
        truth = np.array([label for _, _, label in runs])
        # Long and short documents weigh the same.
        weight = 1 / np.array([n for _, n, _ in runs]) / sum(len(s) > 0 for s in sequences)
        gold = np.eye(2)[truth] * weight[:, None]
        active = [int((sizes > t).sum()) for t in range(sizes[0])]
        wanted_emission = sum(table[t, :n].T @ gold[:n] for t, n in enumerate(active))
        wanted_transition = np.diag((gold * (sizes - 1)[:, None]).sum(axis=0))
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.emission, self.transition)]
        for step in range(1, ROUNDS + 1):
            emission, transition = self._expected(table, active, weight)
            for p, m, slope in zip(
                (self.emission, self.transition),
                moments,
                (wanted_emission - emission - 1e-3 * self.emission, wanted_transition - transition - 1e-3 * self.transition),
            ):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.99 * m[1] + 0.01 * slope**2
                p += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return self

    def _expected(self, table: np.ndarray, active: list[int], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected feature counts under the current weights, by forward and backward sums."""
        scores = table @ self.emission
        factors = np.exp(scores - scores.max(axis=2, keepdims=True))
        moves = np.exp(self.transition)
        ahead, behind = np.zeros_like(factors), np.ones_like(factors)
        for t, n in enumerate(active):
            ahead[t, :n] = factors[t, :n] * (ahead[t - 1, :n] @ moves if t else 1)
            ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
        for t in range(len(active) - 2, -1, -1):
            n = active[t + 1]
            behind[t, :n] = (factors[t + 1, :n] * behind[t + 1, :n]) @ moves.T
            behind[t, :n] /= behind[t, :n].sum(axis=1, keepdims=True)
        emission, transition = np.zeros_like(self.emission), np.zeros_like(self.transition)
        for t, n in enumerate(active):
            share = ahead[t, :n] * behind[t, :n]
            share *= (weight[:n] / share.sum(axis=1))[:, None]
            emission += table[t, :n].T @ share
            if t:
                pair = ahead[t - 1, :n, :, None] * moves * (factors[t, :n] * behind[t, :n])[:, None, :]
                transition += (pair * (weight[:n] / pair.sum(axis=(1, 2)))[:, None, None]).sum(axis=0)
        return emission, transition

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of one document's lines; ties go to content."""
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        scores = (features @ self.emission).tolist()
        if not scores:
            return np.zeros(0, np.int8)
        bad, good = scores[0]
        from_good = [(False, False)]
        for e0, e1 in scores[1:]:
            into_bad, into_good = good + to0 >= bad + stay0, good + stay1 >= bad + to1
            from_good.append((into_bad, into_good))
            bad, good = e0 + (good + to0 if into_bad else bad + stay0), e1 + (good + stay1 if into_good else bad + to1)
        found, label = np.zeros(len(features), np.int8), int(good >= bad)
        for i in range(len(features) - 1, -1, -1):
            found[i] = label
            label = int(from_good[i][label])
        return found


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    text = text or ""
    words = text.encode().split()  # bytes: only ASCII white space separates words
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            repeated_lines += line in seen
            seen.add(line)
    repeated_words = 0
    if len(words) > REPEAT_WINDOW:
        # Equal words get equal numbers, so equal windows get equal sums; a pair of sums tells them apart.
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
        n = len(words) - REPEAT_WINDOW + 1
        windows = np.zeros(n, np.uint64)
        for i in range(REPEAT_WINDOW):
            windows = (windows ^ (codes[i : i + n] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows, kind="stable")
        same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        if len(same):
            edges = np.zeros(len(words) + 1, np.int64)
            starts = np.union1d(order[same], order[same + 1])
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + REPEAT_WINDOW, -1)
            repeated_words = int((np.cumsum(edges) > 0).sum())
    chars = len(text) - sum(map(text.count, _SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines, repeated_words


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> LineField:
    """Fit the line labels on at most ``per_label`` documents of each ``quality``."""
    sample = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(t.as_py())[0].ravel().tolist() for t in texts], pa.list_(pa.float64()))

    rows = sample.select("label", features(F.col("text")).alias("features")).toArrow()
    sequences = [np.array(x, np.float64).reshape(-1, len(LINE_FEATURES)) for x in rows["features"].to_pylist()]
    return LineField().fit(sequences, rows["label"].to_pylist())


def with_quality_rules(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with the word counts, ``content_share``, ``base_failed`` and ``kept``.

    Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ", content_share: double>")
    def measures(texts: pa.Array) -> pa.Array:
        counts, shares = [], []
        for t in texts:
            text = t.as_py()
            counts.append(word_counts(text))
            lines, words = line_features(text)
            shares.append(float(words @ shared.value.labels(lines) / words.sum()) if len(lines) else 0.0)
        columns = [pa.array(c, pa.int64()) for c in (zip(*counts) if counts else [[]] * len(_COUNTS))]
        return pa.StructArray.from_arrays([*columns, pa.array(shares, pa.float64())], [*_COUNTS, "content_share"])

    marked = docs.withColumn("content_share", measures(F.col("text")))
    marked = marked.withColumns({c: F.col("content_share")[c] for c in [*_COUNTS, "content_share"]})
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return marked.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE)
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict of the rules for every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = with_quality_rules(docs, fit(docs, load_table(spark, tables_dir, "labels")))
    return marked.select("doc_id", *_COUNTS, "base_failed", "kept", "content_share")
