"""Removal of passages that an earlier document has too, found with suffix trees.

A window is ``WORDS`` words in a row. A word goes when it lies in a window whose words also stand
in a document with a smaller ``doc_id``. Windows are judged on the input, not on what is left.

Every window start is a suffix of the corpus, cut off after ``WORDS`` words. Suffixes are split
into groups by a key from their own beginning: the smallest hash of the grams of ``GRAM`` words
in it. Neighbouring suffixes mostly share it and travel together, as one stretch of text. Only
keys found in several documents matter, and equal stretches count once, for the first document
that has them. A group that would not fit into memory is split by the keys of longer grams, up
to the whole window. Groups that fit are packed into blocks, and each block gets its suffix tree
down to ``WORDS`` words, level by level. A node at that depth is a window, its leaves are the
places of the window, and the smallest document among them keeps it.

Null text has no words. Documents without an id come after all others and are one document, as
are rows that share an id: none of their texts is a copy of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_table
from blotter.workspace import saved

WORDS = 50
GRAM = 8
#: Words of the texts that one tree is built on; larger groups are split.
TREE_WORDS = 400_000
_HASHED_AT_ONCE = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\v\f\r")] = True
_SPANS = "array<struct<first: int, last: int>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some bytes starts, and its hash."""
    inside = ~_IS_SPACE[data]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    total = np.zeros(len(starts), np.uint64)
    at, open_words = starts.copy(), np.arange(len(starts))
    while len(open_words):  # one byte of every word at a time
        total[open_words] = (total[open_words] + _BYTE_HASHES[data[at]]) * _STEP
        total[open_words] ^= total[open_words] >> np.uint64(31)
        at += 1
        more = at < len(data)
        more[more] = inside[at[more]]
        at, open_words = at[more], open_words[more]
    return starts, _mixed(total)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + len(total)]
    return _mixed(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(words: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Neighbouring window starts with one key, over texts laid end to end.

    ``words`` are word hashes and ``ends`` the end of each text. Returns the text, key, first and
    last start (in the text) and a hash of the covered words of each stretch.
    """
    begins = np.r_[0, ends[:-1]]
    long = ends - begins >= window
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    keys = window_minima(gram_hashes(words, gram), window - gram + 1)
    change = np.zeros(len(keys) + 1, bool)
    # Once a gram is the whole window, each window stands alone, also where one word repeats.
    change[1:-1] = (keys[1:] != keys[:-1]) | (gram == window)
    change[begins[long]] = change[ends[long] - window + 1] = True
    cuts = np.flatnonzero(change)
    first, last = cuts, np.r_[cuts[1:], len(keys)] - 1
    text = np.searchsorted(ends, first, side="right")
    valid = (first < len(keys)) & (first + window <= ends[np.minimum(text, len(ends) - 1)])
    first, last, text = first[valid], last[valid], text[valid]
    covered = memoryview(words.tobytes())
    content = [xxhash.xxh3_64_intdigest(covered[8 * a : 8 * (b + window)]) for a, b in zip(first.tolist(), last.tolist())]
    return text, keys[first].view(np.int64), first - begins[text], last - begins[text], np.array(content, np.uint64).view(np.int64)


def tree_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, its node at ``depth`` in the suffix tree of ``words``.

    Suffixes have the same node when they start with the same ``depth`` words. Nodes of one level
    give those of twice its depth; the last level overlaps the one before.
    """
    nodes, level = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while level < depth:
        step = min(level, depth - level)
        pairs = nodes[: len(nodes) - step] * np.int64(len(words) + 1) + nodes[step:]
        nodes, level = np.unique(pairs, return_inverse=True)[1].astype(np.int64), level + step
    return nodes


def _spans(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0])).reshape(-1, 2)
    return [{"first": a, "last": b - 1} for a, b in edges.tolist()]


def _tree_repeats(batches: Iterator[pa.RecordBatch], window: int, tree_words: int) -> Iterator[pa.RecordBatch]:
    """The windows of each text that an earlier document has too; texts of one key follow one another."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        split = [r[3].encode().split(b" ") for r in rows]
        sizes = np.array([len(s) for s in split])
        codes: dict[bytes, int] = {}
        # A text ends with a word of its own, which no other text has.
        flat = np.fromiter(
            (c for i, s in enumerate(split) for c in (*(codes.setdefault(w, len(codes)) for w in s), -1 - i)), np.int64
        )
        nodes = tree_nodes(flat, window)
        owner = np.repeat(np.array([r[2] for r in rows], np.int64), sizes + 1)[: len(nodes)]
        first = np.full(len(nodes) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, nodes, owner)
        late = owner > first[nodes]
        begins = np.cumsum(sizes + 1) - sizes - 1
        found = [_spans(late[b : b + n - window + 1]) for b, n in zip(begins.tolist(), sizes.tolist())]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, kind)]
        return pa.record_batch(columns, names=["key", "content", "late"])

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "id", "text", "n_words"))):
            if held >= tree_words and rows[-1][0] != row[0]:
                yield solve(rows)
                rows, held = [], 0
            rows.append(row)
            held += row[4]
    if rows:
        yield solve(rows)


def late_windows(
    texts: DataFrame, window: int = WORDS, gram: int = GRAM, tree_words: int = TREE_WORDS
) -> DataFrame:
    """``row``, ``id`` and the ``spans`` of window starts that a text with a smaller ``id`` has too.

    ``texts`` has ``row`` (a key of the text), ``id`` and ``text``. Texts without any are left out.
    """

    @F.arrow_udf("array<struct<key: bigint, first: int, last: int, content: bigint>>")
    def keyed(texts: pa.Array) -> pa.Array:
        found, at = [], 0
        values = [(t.as_py() or "").encode() for t in texts]
        while at < len(values):
            block, size = [], 0
            while at < len(values) and (not block or size + len(values[at]) < _HASHED_AT_ONCE):
                block.append(values[at])
                size, at = size + len(values[at]) + 1, at + 1
            starts, words = word_hashes(np.frombuffer(b"\n".join(block), np.uint8))
            ends = np.searchsorted(starts, np.cumsum([len(b) + 1 for b in block]))
            text, *columns = stretches(words, ends, window, gram)
            found.append((np.bincount(text, minlength=len(block)), columns))
        offsets = np.cumsum(np.concatenate([[0], *(counts for counts, _ in found)])).astype(np.int32)
        kinds = {"key": pa.int64(), "first": pa.int32(), "last": pa.int32(), "content": pa.int64()}
        arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *(c[i] for _, c in found)]), pa.int64()).cast(k) for i, k in enumerate(kinds.values())]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(arrays, list(kinds)))

    places = saved(texts.select("row", "id", F.inline(keyed(F.col("text")))), "passage-keys")
    shared = places.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    live = places.join(shared.select("key"), "key")
    place = F.struct("id", "row", "first", "last")
    owners = live.groupBy("key", "content").agg(F.min(place).alias("owner"))
    several = owners.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1").select("key")
    wanted = (
        owners.join(several, "key")
        .groupBy(F.col("owner.row").alias("row"), F.col("owner.id").alias("id"))
        .agg(F.collect_list(F.struct("key", "content", F.col("owner.first").alias("first"), F.col("owner.last").alias("last"))).alias("wanted"))
    )

    @F.arrow_udf("array<struct<key: bigint, content: bigint, text: string, n_words: int>>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for t, parts in zip(texts, wanted):
            words = t.as_py().encode().split()
            spans = ((p["key"], p["content"], words[p["first"] : p["last"] + window]) for p in parts.as_py())
            found.append([{"key": k, "content": c, "text": b" ".join(w).decode(), "n_words": len(w)} for k, c, w in spans])
        kind = [("key", pa.int64()), ("content", pa.int64()), ("text", pa.string()), ("n_words", pa.int32())]
        return pa.array(found, pa.list_(pa.struct(kind)))

    pieces = saved(texts.join(wanted, ["row", "id"]).select("id", F.inline(cut(F.col("text"), F.col("wanted")))), "passage-texts")
    large = saved(pieces.groupBy("key").agg(F.sum("n_words").alias("size")).where(F.col("size") > tree_words).select("key"), "large-keys")
    late = (
        pieces.join(large, "key", "left_anti")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _tree_repeats(batches, window, tree_words), f"key long, content long, late {_SPANS}")
    )
    if gram < window and not large.isEmpty():
        again = pieces.join(large, "key").select(F.struct("key", "content").alias("row"), "id", "text")
        longer = late_windows(again, window, min(2 * gram, window), tree_words)
        late = late.unionByName(longer.select("row.key", "row.content", F.col("spans").alias("late")))
    found = live.join(owners.select("key", "content", F.col("owner.id").alias("owner_id")), ["key", "content"]).join(
        late.where(F.size("late") > 0), ["key", "content"], "left"
    )
    shifted = F.transform("late", lambda s: F.struct((s["first"] + F.col("first")).alias("first"), (s["last"] + F.col("first")).alias("last")))
    spans = F.when(F.col("id") > F.col("owner_id"), F.array(F.struct("first", "last"))).otherwise(shifted)
    return (
        found.select("row", "id", spans.alias("spans"))
        .where("spans is not null")
        .groupBy("row", "id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def remove_late_passages(docs: DataFrame, window: int = WORDS, gram: int = GRAM, tree_words: int = TREE_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by spaces) of every document."""
    last = F.lit(2**63 - 1)
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), F.xxhash64("doc_id", "text").alias("row"))
    found = late_windows(texts.where("text is not null").select("row", "id", "text"), window, gram, tree_words)

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for t, found in zip(texts, spans):
            words = (t.as_py() or "").encode().split()
            total, left, at = len(words), [], 0
            for a, b in sorted((s["first"], s["last"] + window) for s in found.as_py() or []):
                left += words[at:a]
                at = max(at, b)
            left += words[at:]
            kept.append((total, total - len(left), b" ".join(left).decode()))
        columns = zip(*kept) if kept else [[], [], []]
        arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_removed", "kept_text"])

    joined = texts.join(found, ["row", "id"], "left")
    return joined.select("doc_id", cut(F.col("text"), F.col("spans")).alias("cut")).select("doc_id", "cut.*")


def late_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    left = remove_late_passages(load_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
