"""Phrases whose words stand together more often than their parts suggest, per language.

Texts are cut into pieces at punctuation and line ends, and pieces into words. Every run of up
to ``MAX_WORDS`` words is counted. A phrase is scored at its weakest cut: its squared count
over the product of the counts of the two parts. Phrases that mostly stand inside one longer
phrase are left out.

Counting follows the external sort of n-gram estimation: each task counts blocks of text and
passes on runs of counts sorted by phrase, which are then added up. Rare phrases go, since no
part of a frequent phrase is rarer than the phrase. For the same reason words are counted first,
and longer phrases only where both of their shorter parts may be frequent. A set of bits of bounded
size tells which may be; what it lets through is counted in full, so it never changes a result.
The counts left are read in two orders: sorted by
the first part of a cut and by the rest, each order meets the sorted counts of the parts in a
merge join, and so do phrases and the longer ones around them. No table of counts is held in memory.

Null text has no words, and a null ``lang`` counts as ``und``. Repeated rows count again. Ties
in the ranking go to the more frequent phrase, then to the first in byte order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ranking import top_n_per_group
from blotter.sources.tables import load_table
from blotter.workspace import saved

MAX_WORDS = 3
FEWEST_USES = 10
INSIDE_PERCENT = 50
PER_LANGUAGE = 2_000
SCALE = 1_000_000
#: Text that one sorted run of counts is made from, unless a single document is longer.
RUN_BYTES = 3_000_000
#: Bits for each frequent phrase, and the most that are sent to the workers: 2**28 are 32 MB.
MARKS_PER_PHRASE = 16
MOST_MARK_BITS = 28

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_WORD, _SPACE, _CUT = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\v\f\r")] = _CUT


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, lower-cased in ASCII, with their piece and the index of their text."""
    # A line end after every text keeps phrases inside it.
    lowered = pc.ascii_lower(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n").cast(pa.large_string()))
    ends = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    kinds = _KINDS[data]
    inside = kinds == _WORD
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    stops = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    offsets = np.r_[0, np.cumsum(stops - starts)].astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    piece = np.cumsum(kinds == _CUT)[starts]
    return words, piece, np.searchsorted(ends[1:] - ends[0], starts, side="right")


def _hashes(words: pa.Array, size: int) -> np.ndarray:
    """The hash of every ``size`` words in a row."""
    coded = words.dictionary_encode()
    known = np.array([crc32(w) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], np.uint64)
    each = known[coded.indices.to_numpy()] if len(words) else known
    several = each[: max(len(each) - size + 1, 0)]
    for i in range(1, size):
        several = several * _SPREAD + each[i : i + len(several)]
    return several * _SPREAD


class _Marks:
    """A set of phrases as bits at the places their hashes give: it may hold more phrases, never fewer."""

    def __init__(self, phrases: DataFrame, size: int) -> None:
        self.size = size
        bits = min(max((MARKS_PER_PHRASE * phrases.count()).bit_length(), 6), MOST_MARK_BITS)
        self.shift = np.uint64(64 - bits)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = pc.split_pattern(batch.column(0), " ").flatten()
                slot, bit = self._place(_hashes(words, size)[::size])
                yield pa.record_batch([slot.astype(np.int64), (np.uint64(1) << bit).view(np.int64)], names=["slot", "bits"])

        rows = phrases.select("phrase").mapInArrow(places, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(2 ** (bits - 6), np.uint64)
        self.bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = hashes >> self.shift
        return place >> np.uint64(6), place & np.uint64(63)

    def among(self, words: pa.Array) -> np.ndarray:
        """For every ``size`` words in a row, whether they may be in the set."""
        slot, bit = self._place(_hashes(words, self.size))
        return (self.bits[slot] >> bit & np.uint64(1)).astype(bool)


def _sorted_runs(texts: pa.Array, langs: pa.Array, size: int, shorter: _Marks | None) -> Iterator[pa.RecordBatch]:
    """The phrases of ``size`` words in some texts with their counts, in the order of the phrases."""
    words, piece, doc = _words(texts)
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy()[doc]

    def keyed(phrase: pa.Array, lang: pa.Array, n: pa.Array) -> pa.RecordBatch:
        # One text for both takes less room on the way; phrases hold no tab.
        return pa.record_batch([pc.binary_join_element_wise(phrase, lang, "\t"), n], names=["key", "n"])

    if size == 1:
        # The empty phrase counts all words.
        sizes = np.bincount(lang, minlength=len(coded.dictionary))
        yield keyed(pa.array([""] * len(sizes)), coded.dictionary, pa.array(sizes))
    many = max(len(words) - size + 1, 0)
    starts = np.flatnonzero(piece[:many] == piece[size - 1 : size - 1 + many])
    if shorter is not None:
        common = shorter.among(words)
        starts = starts[common[starts] & common[starts + 1]]
    phrases = pc.binary_join_element_wise(*[words.take(pa.array(starts + i)) for i in range(size)], pa.scalar(" ", words.type))
    table = pa.table({"phrase": phrases, "lang": lang[starts]})
    counts = table.group_by(["phrase", "lang"], use_threads=False).aggregate([([], "count_all")]).sort_by("phrase").combine_chunks()
    phrase, of, n = (counts[c].combine_chunks() for c in ("phrase", "lang", "count_all"))
    yield keyed(phrase.cast(pa.string()), coded.dictionary.take(of), n)


def _counts_of_size(texts: DataFrame, size: int, shorter: Broadcast | None, run_bytes: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``n`` of phrases whose parts may be in ``shorter``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        total = 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // run_bytes)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    held.append(batch.slice(a, b - a))
                    total += int(sizes[b - 1] - (sizes[a - 1] if a else 0))
                if total >= run_bytes:
                    yield from counted(held)
                    held, total = [], 0
        yield from counted(held)

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held:
            table = pa.Table.from_batches(held)
            columns = (table.column(i).combine_chunks() for i in range(2))
            for run in _sorted_runs(*columns, size, shorter and shorter.value):
                yield from (run.slice(i, 50_000) for i in range(0, run.num_rows, 50_000))

    # Sent as sorted runs: neighbours that begin alike take little room.
    counts = texts.mapInArrow(runs, "key string, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\t", 1)
    return counts.select(F.substring("key", F.length(phrase) + 2, F.length("key")).alias("lang"), phrase.alias("phrase"), "n")


def phrase_counts(
    docs: DataFrame, max_words: int = MAX_WORDS, fewest_uses: int = FEWEST_USES, run_bytes: int = RUN_BYTES
) -> DataFrame:
    """``lang``, ``phrase`` and its number of places ``n``, if there are ``fewest_uses`` or more.

    The empty phrase counts all words. Every length is counted in a pass of its own.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    listed, shorter = [], None
    for size in range(1, max_words + 1):
        counts = _counts_of_size(texts, size, shorter, run_bytes)
        listed.append(saved(counts.where((F.col("n") >= fewest_uses) | (F.col("phrase") == "")), "phrase-counts"))
        if size < max_words:
            shorter = docs.sparkSession.sparkContext.broadcast(_Marks(listed[-1].where("phrase <> ''"), size))
    return reduce(DataFrame.unionByName, listed)


def _exact(count: str):
    return F.col(count).cast("decimal(14,0)")


def collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    fewest_uses: int = FEWEST_USES,
    inside_percent: int = INSIDE_PERCENT,
    per_language: int = PER_LANGUAGE,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """The best phrases of each ``lang``: ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut, ``n`` all words.
    """
    counts = phrase_counts(docs, max_words, fewest_uses, run_bytes)
    totals = counts.where("phrase = ''").select("lang", "n")
    known = counts.where("phrase <> ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    candidates = known.select("lang", F.col("part").alias("phrase"), F.col("uses").alias("a"), F.split("part", " ").alias("words")).where(
        F.size("words") > 1
    )

    def run(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), run(F.lit(1), k).alias("left"), run(k + 1, F.size("words") - k).alias("right")),
    )
    part = lambda side, count: known.select("lang", F.col("part").alias(side), F.col("uses").alias(count)).hint("merge")
    scored = (
        candidates.select("lang", "phrase", "a", F.inline(cuts))
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("squared", F.lit(SCALE).cast("decimal(7,0)") * _exact("a") * _exact("a"))
        .withColumn("product", _exact("l") * _exact("r"))
        .withColumn("score", F.expr("squared div product"))
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Runs of two or more words inside a phrase, with the count of the phrase around them.
    size = F.size("words")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: run(i, n)),
        )
    )
    around = (
        candidates.where(size > 2)
        .select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    free = weakest.join(around.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    )
    best = top_n_per_group(
        free.select("lang", "phrase", "a", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], per_language, "rank"
    )
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations(load_table(spark, tables_dir, "documents"))
