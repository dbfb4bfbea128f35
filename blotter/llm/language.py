"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a published byte-pair vocabulary. A word's
probability is the sum over all its segmentations into pieces, which the forward algorithm
adds up in one pass over its bytes; a text's is the product over its words. The prediction is
the language under which the text is likeliest, with its posterior probability as the score.

Piece probabilities are fitted by expectation maximisation on a bounded sample of labelled
documents. Words are runs of letters, lower-cased. Texts that are null or have no letter get
``und`` with score 0, as every text does when there is nothing to learn from. Rows are judged
on their own, so repeated rows get equal results; ties go to the first language by name.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.samples import fold_of, labelled_sample
from blotter.sources.tables import load_table
from blotter.workspace import saved

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 400
ROUNDS = 3
SMOOTHING = 0.01
#: Sums are brought back to about 1 after so many bytes, so that long words do not underflow.
RESCALED_BYTES = 32
#: Sums held at once: words times bytes times languages.
_CELLS = 4_000_000
_TEXT_AT_ONCE = 8_000_000
_FACTOR = np.uint64(0x100000001B3)


def letter_pieces(path: str | None = None) -> list[bytes]:
    """The vocabulary's lower-case letter pieces, word-initial ones with their leading space."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    letters = lambda piece: all(b >= 0x80 or 0x61 <= b <= 0x7A for b in piece.removeprefix(b" "))
    return [p for p in pieces if len(p) == 1 or letters(p)]


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        total = total * _FACTOR + c.astype(np.uint64) + np.uint64(1)
    return total


@dataclass
class PieceModel:
    """Piece probabilities per language; the last row is for strings that are no piece."""

    languages: list[str]
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    probabilities: np.ndarray

    @classmethod
    def uniform(cls, languages: list[str], pieces: list[bytes]) -> PieceModel:
        hashes, places = [], []
        for n in range(1, max(map(len, pieces)) + 1):
            at = np.array([i for i, p in enumerate(pieces) if len(p) == n], np.int64)
            table = np.frombuffer(b"".join(pieces[i] for i in at), np.uint8).reshape(-1, n)
            hashed = _hash([table[:, i] for i in range(n)])
            order = np.argsort(hashed)
            hashes.append(hashed[order])
            places.append(at[order])
        probabilities = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        probabilities[-1] = 0
        return cls(languages, hashes, places, probabilities)

    def _pieces(self, table: np.ndarray) -> dict[int, np.ndarray]:
        """The piece of each length that starts at each byte of each word; lengths without any are left out."""
        found, hashed = {}, np.zeros(table.shape, np.uint64)
        for n, (known, places) in enumerate(zip(self.hashes, self.places)):
            width = table.shape[1] - n
            if width <= 0:
                break
            hashed = hashed[:, :width] * _FACTOR + table[:, n : n + width] + np.uint64(1)
            if len(known):
                at = np.searchsorted(known, hashed).clip(max=len(known) - 1)
                same = known[at] == hashed
                if same.any():
                    found[n + 1] = np.where(same, places[at], -1)
        return found

    def _rescaled(self, sums: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Bring sums of one scale back to about 1; returns the new log scale."""
        top = sums.max(axis=0)
        top[top == 0] = 1
        sums /= top
        return scale + np.log(top)

    def _forward(self, pieces: dict[int, np.ndarray], known: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word's first bytes, over all segmentations, and its log scale."""
        rows, width = shape
        sums = np.zeros((width + 1, rows, known.shape[1]))
        scales = np.zeros_like(sums)
        scale = np.zeros(sums.shape[1:])
        sums[0] = 1
        for end in range(1, width + 1):
            for n, piece in pieces.items():
                if n <= end:
                    sums[end] += sums[end - n] * known[piece[:, end - n]]
            if end % RESCALED_BYTES == 0:
                first = max(0, end - len(self.hashes))
                scale = self._rescaled(sums[first : end + 1], scale)
                scales[first:end] = scale
            scales[end] = scale
        return sums, scales

    def _language_slices(self, table: np.ndarray) -> Iterator[slice]:
        size = max(1, _CELLS // (table.size + 1))
        return (slice(i, i + size) for i in range(0, len(self.languages), size))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word under each language; empty words count nothing."""
        scores = np.zeros((len(words), len(self.languages)))
        for of, table, lengths in _tables(words):
            pieces, place = self._pieces(table), (lengths, np.arange(len(table)))
            for part in self._language_slices(table):
                sums, scales = self._forward(pieces, self.probabilities[:, part], table.shape)
                scores[of, part] = np.log(sums[place]) + scales[place]
        return scores

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in ``counts`` (words by languages) of each word."""
        totals = np.zeros_like(self.probabilities)
        for of, table, lengths in _tables(words):
            pieces, place = self._pieces(table), (lengths, np.arange(len(table)))
            for part in self._language_slices(table):
                known = self.probabilities[:, part]
                ahead, scales = self._forward(pieces, known, table.shape)
                whole = np.log(ahead[place]) + scales[place]
                behind = np.zeros_like(ahead)
                behind[place] = 1
                scale = np.zeros_like(whole)
                for start in range(table.shape[1] - 1, -1, -1):
                    weight = counts[of, part] * ahead[start] * np.exp(np.minimum(scales[start] + scale - whole, 700))
                    for n, pieces_of_length in pieces.items():
                        if start + n > table.shape[1]:
                            continue
                        piece = pieces_of_length[:, start]
                        through = known[piece] * behind[start + n]
                        behind[start] += through
                        known_here = piece >= 0
                        np.add.at(totals[:, part], piece[known_here], (through * weight)[known_here])
                    if start % RESCALED_BYTES == 0:
                        scale = self._rescaled(behind[start : start + len(self.hashes) + 1], scale)
        return totals

    def with_counts(self, totals: np.ndarray) -> PieceModel:
        smoothed = totals + SMOOTHING
        smoothed[-1] = 0
        return PieceModel(self.languages, self.hashes, self.places, smoothed / smoothed.sum(axis=0))


def _tables(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of like length with a leading space: their index, bytes as a table, and lengths."""
    spaced = pc.binary_join_element_wise(pa.scalar(" "), words, "")
    ends = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset : spaced.offset + len(spaced) + 1].astype(np.int64)
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 1]
    at = 0
    while at < len(order):
        # Up to twice the shortest length, and no more cells than fit.
        shortest = int(sizes[order[at]])
        stop = at + min(_CELLS // (8 * shortest) + 1, int(np.searchsorted(sizes[order[at:]], 2 * shortest, side="right")))
        rows = order[at:stop]
        width = int(sizes[rows[-1]])
        places = np.minimum(ends[rows][:, None] + np.arange(width), len(data) - 1)
        yield rows, np.where(np.arange(width) < sizes[rows][:, None], data[places], 0).astype(np.uint8), sizes[rows]
        at = stop


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``_TEXT_AT_ONCE`` bytes."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _TEXT_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, vocabulary: str | None = None) -> PieceModel:
    """Fit piece probabilities on at most ``per_language`` documents of each ``lang``."""
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = saved(sample.select("label", words).where("word <> ''").groupBy("label", "word").count(), "language-words")
    languages = [r[0] for r in counts.select("label").distinct().orderBy("label").collect()]
    model = PieceModel.uniform(languages, letter_pieces(vocabulary))
    spark = docs.sparkSession
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model = shared.value
            column = {name: i for i, name in enumerate(model.languages)}
            totals = np.zeros_like(model.probabilities)
            for b in batches:
                uses = np.zeros((b.num_rows, len(column)))
                uses[np.arange(b.num_rows), [column[x] for x in b.column("label").to_pylist()]] = b.column("count")
                totals += model.expected_counts(b.column("word"), uses)
            piece, language = np.nonzero(totals)
            yield pa.record_batch([piece, language, totals[piece, language]], names=["piece", "language", "uses"])

        uses = counts.mapInArrow(expected, "piece long, language long, uses double")
        rows = uses.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow()
        totals = np.zeros_like(model.probabilities)
        totals[rows["piece"].to_numpy(), rows["language"].to_numpy()] = rows["uses"].to_numpy()
        model = model.with_counts(totals)
    return model


def predict(model: PieceModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    languages, scores = [], []
    for part in _slices(texts):
        words = _split_words(part)
        coded = words.flatten().dictionary_encode()
        of_word = model.word_scores(coded.dictionary)
        codes = coded.indices.to_numpy()
        doc = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy())
        letters = pc.binary_length(coded.dictionary).to_numpy()[codes] > 0
        some = np.bincount(doc, letters, len(part)) > 0
        if not model.languages:
            languages += [UNDETERMINED] * len(part)
            scores.append(np.zeros(len(part)))
            continue
        total = np.stack([np.bincount(doc, s[codes], len(part)) for s in of_word.T], axis=1)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        languages += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, some)]
        scores.append(np.where(some, share, 0.0))
    return languages, np.concatenate(scores or [np.zeros(0)])


def with_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def prediction(texts: pa.Array) -> pa.Array:
        languages, scores = predict(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    return docs.withColumn("lang_pred", prediction(F.col("text"))).withColumns(
        {"lang_score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")}
    )


def keep_identified(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """The documents that are in some language: all but null texts and texts without a letter.

    Without any labelled document there is no language to tell, and every text with a letter stays.
    """
    model = fit(docs, per_language)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Apart from the caller's own columns of the same names.
    marked = with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return marked.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def language_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt without the held-out third."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
