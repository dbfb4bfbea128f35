"""Removal of passages that repeat across documents, found by winnowing.

A word goes exactly when it lies in ``min_words`` words in a row that also stand earlier, in the
same document or in another, wherever lines begin and end. Earlier means in the order of
``doc_id`` (documents without one come last), then of a hash of the text and of position. The
white space after a word goes with it. Null texts stay null. Rows that agree in ``doc_id`` and
text count as one document, so neither is a copy of the other.

Every few words in a row have a hash, also across line ends, and the smallest one in a window of
``min_words`` words is its fingerprint. Two copies of a window have the same fingerprint for
certain. Neighbouring windows mostly share theirs, so a text gives one position per stretch of such windows.
Stretches meet their first equal copy and go as a whole. First copies that share a fingerprint
but not all their words hold the ends of matches: their windows are compared one word at a time,
which extends each match both ways to its last equal word.

Everything runs in DataFrame functions, and no step pairs the copies of a passage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_table
from blotter.workspace import saved

MIN_WORDS = 50
FINGERPRINT_WORDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_hashes(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0)), lambda word: F.xxhash64(word))


def _least_of(values: Column, width: int) -> Column:
    """The smallest of each ``width`` neighbours; the last ones have fewer."""

    def wider(values: Column, steps: list[int]) -> Column:
        return _let(values, lambda v: F.transform(v, lambda x, i: F.least(x, *[F.get(v, i + s) for s in steps])))

    covered = 1
    while covered < width:
        steps = sorted({min(covered * n, width - covered) for n in (1, 2, 3)})
        values, covered = wider(values, steps), covered + steps[-1]
    return values


def _inlined(rows: DataFrame, columns: list, structs: Column) -> DataFrame:
    """One row for each struct. The outer form keeps Spark from evaluating ``structs`` once more in a filter."""
    listed = rows.select(*columns, F.inline_outer(structs))
    return listed.where(F.col("first").isNotNull())


def stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Neighbouring windows with one fingerprint.

    ``doc_id``, ``text_hash``, ``fingerprint``, the ``first`` and ``last`` start of the windows, a
    hash of all their words (``content``) and whether the fingerprint ``recurs`` inside.
    """
    size = min(FINGERPRINT_WORDS, min_words)
    reach = min_words - size + 1

    def found(hashes: Column) -> Column:
        gram = lambda pairs: F.transform(pairs, lambda pair, i: F.xxhash64(pair, *[F.get(pairs, i + n) for n in range(2, size - 1, 2)]))
        windows = F.size(hashes) - min_words + 1

        def listed(both: Column) -> Column:
            minima, grams = both["minima"], both["grams"]
            before = lambda i: F.get(minima, i - 1)
            firsts = F.filter(F.sequence(F.lit(0), windows - 1), lambda i: ~F.get(minima, i).eqNullSafe(before(i)))

            def stretch(first: Column, last: Column) -> Column:
                least = F.get(minima, first)
                around = F.slice(grams, first + 1, last - first + reach)
                return F.struct(
                    least.alias("fingerprint"),
                    first.alias("first"),
                    last.alias("last"),
                    F.xxhash64(F.slice(hashes, first + 1, last - first + min_words)).alias("content"),
                    (F.size(F.array_remove(around, least)) < F.size(around) - 1).alias("recurs"),
                )

            ends = lambda f: F.concat(F.slice(f, 2, F.size(f) - 1), F.array(windows))
            return _let(firsts, lambda f: F.zip_with(f, ends(f), lambda first, after: stretch(first, after - 1)))

        pairs = F.transform(hashes, lambda word, i: F.xxhash64(word, F.get(hashes, i + 1)))
        both = _let(_let(pairs, gram), lambda g: F.struct(_least_of(g, reach).alias("minima"), g.alias("grams")))
        return F.when(windows > 0, _let(both, listed))

    return _inlined(docs, ["doc_id", F.xxhash64("text").alias("text_hash")], _let(_word_hashes("text"), found))


def _position(start: str) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", start)


def _same_text(rows: DataFrame, found: DataFrame) -> Column:
    return rows["row.doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(rows["row.text"]) == found["text_hash"])


def _match_ends(rows: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """Starts of windows that stand earlier too, among the ``wanted`` ranges of each text."""

    def windows(hashes: Column) -> Column:
        each = lambda i: F.struct(i.alias("first"), F.xxhash64(F.slice(hashes, i + 1, F.lit(min_words))).alias("window"))
        return F.flatten(F.transform("wanted", lambda r: F.transform(F.sequence(r["first"], r["last"]), each)))

    compared = saved(
        _inlined(rows.join(wanted, _same_text(rows, wanted)), ["doc_id", "text_hash"], _let(_word_hashes("row.text"), windows)),
        "passage-windows",
    )
    # Most copies are told apart by their ids alone, which take little room to compare.
    least = compared.groupBy("window").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeated = saved(compared.join(least, "window"), "repeated-windows")
    in_first, place = F.col("doc_id").eqNullSafe(F.col("least")), F.struct("text_hash", "first")
    within = repeated.where(in_first)
    owners = within.groupBy("window").agg(F.min(place).alias("owner"), F.count("*").alias("copies")).where("copies > 1")
    later = [repeated.where(~in_first), within.join(owners, "window").where(place > F.col("owner"))]
    return reduce(DataFrame.unionByName, [rows.select("doc_id", "text_hash", "first", F.col("first").alias("last")) for rows in later])


def repeated_windows(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``ranges`` of window starts that stand earlier too.

    ``rows`` holds each document as one struct, ``row``.
    """
    positions = saved(stretches(rows.select("row.doc_id", "row.text"), min_words), "passage-fingerprints")
    firsts = positions.groupBy("fingerprint", "content").agg(
        F.min(_position("first")).alias("owner"),
        F.max(F.col("last") - F.col("first")).alias("more"),
        F.max("recurs").alias("recurs"),
        F.count("*").alias("copies"),
    )
    copied = firsts.where("copies > 1").select("fingerprint", "content", "owner")
    whole = positions.join(copied, ["fingerprint", "content"]).where(_position("first") > F.col("owner"))
    # Matches end in first copies that share a fingerprint with other words, or with themselves.
    mixed = firsts.groupBy("fingerprint").agg(F.count("*").alias("contents"), F.max("recurs").alias("recurs"))
    ends = firsts.join(mixed.where("contents > 1 or recurs").select("fingerprint"), "fingerprint")
    reach = F.struct(F.col("owner.first").alias("first"), (F.col("owner.first") + F.col("more")).alias("last"))
    wanted = ends.groupBy("owner.doc_id", "owner.text_hash").agg(F.collect_list(reach).alias("wanted"))
    found = whole.select("doc_id", "text_hash", "first", "last").unionByName(_match_ends(rows, wanted, min_words))
    return found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"))


def _without_windows(text: Column, ranges: Column, min_words: int) -> Column:
    """The text without the windows that start in ``ranges`` (ascending), and the number of words cut."""

    def cut(both: Column) -> Column:
        words, at = both["words"], both["ranges"]
        apart = lambda a, b: b["first"] - a["last"] > min_words
        begins = F.filter(at, lambda r, i: (i == 0) | apart(F.get(at, i - 1), r))
        ends = F.filter(at, lambda r, i: (i == F.size(at) - 1) | apart(r, F.get(at, i + 1)))
        edges = F.arrays_zip(
            F.concat(F.array(F.lit(0)), F.transform(ends, lambda r: r["last"] + min_words)).alias("from"),
            F.concat(F.transform(begins, lambda r: r["first"]), F.array(F.size(words))).alias("to"),
        )
        kept = F.flatten(F.transform(edges, lambda e: F.slice(words, e["from"] + 1, e["to"] - e["from"])))
        return _let(kept, lambda k: F.struct(F.array_join(k, "").alias("text"), (F.size(words) - F.size(k)).alias("n")))

    # The first word takes the white space before it along.
    words = F.regexp_extract_all(text, F.lit(r"\s*\S+\s*"), F.lit(0))
    parts = _let(F.struct(words.alias("words"), ranges.alias("ranges")), cut)
    return F.when(ranges.isNull(), F.struct(text.alias("text"), F.lit(0).alias("n"))).otherwise(parts)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``, and ``n_words_removed``.

    All other columns stay as they are; one called ``n_words_removed`` is replaced. A text that
    is all copy becomes empty.
    """
    rows = docs.select(F.struct("*").alias("row"))
    found = repeated_windows(rows, min_words)
    left = _without_windows(F.col("row.text"), found["ranges"], min_words)
    joined = rows.join(found, _same_text(rows, found), "left").select("row", left.alias("left"))
    columns = [F.col("left.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_words_removed"]
    return joined.select(*columns, F.col("left.n").alias("n_words_removed"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later copies of shared passages removed."""
    return drop_repeated_passages(load_table(spark, tables_dir, "documents"))
