"""Removal of byte strings that repeat anywhere in a corpus.

Every byte that lies in a string of ``length`` bytes which also starts somewhere else, in the
same text or in another, is removed. Overlaps count, strings never cross texts, and they are
judged on the input, not on what is left.

Equal strings have to meet. The smallest hash among a string's grams of ``GRAM`` bytes is the
same wherever the string stands, so neighbouring strings with the same smallest hash form a
stretch, and only stretches whose hash stands in several places go on. Equal stretches are one
piece with a count. Pieces that share a hash are sorted in blocks: each block gets the
Burrows-Wheeler transform of its text, and breadth-first backward extension of intervals gives
the common prefixes of neighbouring suffixes by increasing length. It stops at ``length``; the
boundaries it has not reached by then lie between strings that repeat.

Null text counts as empty; texts shorter than ``length`` have nothing to remove. Repeated rows
are copies of each other, so all of them lose their repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_table

LENGTH = 200
GRAM = 32
#: Text that one transform is built on, unless a single group of pieces is larger.
BLOCK_BYTES = 1_000_000
_HASHED_AT_ONCE = 1_000_000
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position, joined from halves."""
    part, size = _BYTE_HASHES[data], 1
    total, covered = None, 0
    while True:
        if gram & size:
            if total is None:
                total = part
            else:
                n = len(data) - covered - size + 1
                total = part[:n] * np.uint64(pow(_FACTOR, covered, 2**64)) + total[size : size + n]
            covered += size
        if covered == gram:
            break
        part = part[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + part[size:]
        size *= 2
    total = (total ^ (total >> np.uint64(32))) * np.uint64(_FACTOR)
    return total ^ (total >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts with one smallest gram hash, over texts laid end to end.

    Returns the text, hash, first start and last start (in the text) of each stretch, and how
    often the hash stands in it.
    """
    begins = np.r_[0, ends[:-1]]
    long = ends - begins >= length
    if not long.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = _gram_hashes(data, gram)
    smallest = _window_minima(hashes, length - gram + 1)
    change = np.zeros(len(smallest) + 1, bool)
    change[1:-1] = smallest[1:] != smallest[:-1]
    change[begins[long]] = change[ends[long] - length + 1] = True
    cuts = np.flatnonzero(change)
    cuts = np.r_[cuts, len(smallest)] if cuts[-1] < len(smallest) else cuts
    first, last = cuts[:-1], cuts[1:] - 1
    text = np.searchsorted(ends, first, side="right")
    inside = first + length <= ends[text]
    first, last, text = first[inside], last[inside], text[inside]
    spans = last - first + 1 + length - gram
    starts = np.cumsum(spans) - spans
    at = np.arange(spans.sum()) + np.repeat(first - starts, spans)
    uses = np.add.reduceat((hashes[at] == np.repeat(smallest[first], spans)).astype(np.int64), starts)
    return text, smallest[first].view(np.int64), first - begins[text], last - begins[text], uses


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` symbols or more."""
    n, size = len(text), 7
    padded = np.r_[text, np.zeros(size, text.dtype)].astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(size):  # 258 symbols: seven of them fit into 64 bits
        keys = keys * np.uint64(258) + padded[i : i + n]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]]).astype(np.uint64) + np.uint64(1)
        if size >= depth:
            return order.astype(np.int32)
        after = np.zeros(n, np.uint64)
        after[: max(0, n - size)] = ranks[size:]
        keys, size = ranks * np.uint64(n + 2) + after, 2 * size


def common_prefix_bounds(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each boundary in ``order``, whether its common prefix is shorter than ``length``.

    ``text`` ends with its one smallest symbol, and counts as a ring. Intervals hold the suffixes that start with one string. Extending a string to the left by
    each symbol before its suffixes gives the intervals of the next length; the end of a new
    interval is a boundary whose common prefix is the old length, unless it was reached before.
    """
    n = len(text)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    back = place[order - 1]
    ahead = np.r_[place[(order + 1) % n], n].astype(np.int32)
    symbol = np.r_[text[order], -1].astype(np.int16)
    short = np.zeros(n + 1, bool)
    short[0] = short[n] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        widths = high - low
        rows = np.arange(widths.sum()) + np.repeat(low - (np.cumsum(widths) - widths), widths)
        to, begin, end = back[rows], np.repeat(low, widths), np.repeat(high, widths)

        def outside(other: np.ndarray) -> np.ndarray:
            source = ahead[other]
            return (source < begin) | (source >= end) | (symbol[other] != symbol[to])

        lasts = np.sort(to[outside(to + 1)]) + 1
        firsts = np.sort(to[outside(to - 1)])
        fresh = ~short[lasts]
        low, high = firsts[fresh], lasts[fresh]
        short[high] = True
    return short


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` bytes stand in more than one place."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int16) + 2
    ends = np.cumsum(sizes)
    text[ends - 1], text[-1] = 1, 0  # after a piece, and at the end, stand symbols that are no bytes
    order = suffix_order(text, length)
    short = common_prefix_bounds(text, order, length)
    repeated = np.zeros(len(text), bool)
    repeated[order] = ~short[:-1] | ~short[1:]
    return [
        (repeated[e - s : e - length] if c == 1 else np.ones(s - length, bool))
        for s, e, c in zip(sizes.tolist(), ends.tolist(), copies.tolist())
    ]


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0])).reshape(-1, 2)
    return [{"first": a, "last": b - 1} for a, b in edges.tolist()]


def _block_repeats(batches: Iterator[pa.RecordBatch], length: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of all pieces; pieces with one hash follow one another."""

    def solve(groups: list[list[tuple]]) -> pa.RecordBatch:
        # A hash with one piece left has nothing to compare, unless the piece repeats in itself.
        alone = [g[0] for g in groups if len(g) == 1 and g[0][3] > 1]
        rows = [r for g in groups if len(g) > 1 or g[0][3] == 1 for r in g]
        flags = repeated_starts([r[2] for r in rows], np.array([r[3] for r in rows]), length) if rows else []
        flags += [np.ones(len(r[2]) - length + 1, bool) for r in alone]
        rows += alone
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.record_batch(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(map(_runs, flags), kind)],
            names=["hash", "piece_hash", "runs"],
        )

    groups: list[list[tuple]] = []
    held = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("hash", "piece_hash", "piece", "copies"))):
            if not groups or groups[-1][0][0] != row[0]:
                if held >= block_bytes:
                    yield solve(groups)
                    groups, held = [], 0
                groups.append([])
            groups[-1].append(row)
            held += len(row[2])
    if groups:
        yield solve(groups)


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row_hash``, its ``of_doc`` and the ``ranges`` of repeated string starts of each text that has some.

    ``docs`` has ``doc_id``, ``text`` and ``row_hash``, a hash of both.
    """

    @F.arrow_udf("array<struct<hash: bigint, first: int, last: int, uses: int>>")
    def found(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.cumsum(sizes)
        cuts = [0, *(np.flatnonzero(np.diff(total // _HASHED_AT_ONCE)) + 1).tolist(), len(texts)]
        columns, counts = [], []
        for a, b in zip(cuts, cuts[1:]):
            data = np.frombuffer("".join(t.as_py() or "" for t in texts[a:b]).encode(), np.uint8)
            text, *rest = stretches(data, np.cumsum(sizes[a:b]), length, gram)
            columns.append(rest)
            counts.append(np.bincount(text, minlength=b - a))
        offsets = np.r_[0, np.cumsum(np.concatenate(counts))] if counts else np.zeros(1)
        arrays = [
            pa.array(np.concatenate([c[i] for c in columns]) if columns else [], kind)
            for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int32()))
        ]
        rows = pa.StructArray.from_arrays([a.cast(k) for a, k in zip(arrays, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["hash", "first", "last", "uses"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    every = docs.select("row_hash", F.inline(found(F.col("text"))))
    shared = every.groupBy("hash").agg(F.sum("uses").alias("uses")).where("uses > 1").select("hash")
    candidates = (
        every.join(shared, "hash").groupBy("row_hash").agg(F.collect_set(F.struct("hash", "first", "last")).alias("stretches"))
    )
    # ``doc_id`` goes along so that this join and the caller's can share one shuffle of the texts.
    pieces = (
        docs.join(candidates, "row_hash")
        .select("doc_id", "row_hash", F.col("text").cast("binary").alias("bytes"), F.inline("stretches"))
        .withColumn("piece", F.substring("bytes", F.col("first") + 1, F.col("last") - F.col("first") + length))
        .withColumn("piece_hash", F.xxhash64("piece"))
    )
    counted = pieces.groupBy("hash", "piece_hash").agg(
        F.first("piece").alias("piece"), F.count("*").alias("copies"), F.min("doc_id").alias("first_doc")
    )
    repeats = (
        counted.repartition("hash")
        .sortWithinPartitions("hash")
        .mapInArrow(
            lambda batches: _block_repeats(batches, length, block_bytes),
            "hash long, piece_hash long, runs array<struct<first: int, last: int>>",
        )
        .where(F.size("runs") > 0)
    )
    starts = F.transform("runs", lambda r: F.struct((r["first"] + F.col("first")).alias("first"), (r["last"] + F.col("first")).alias("last")))
    return (
        pieces.select("doc_id", "row_hash", "hash", "piece_hash", "first")
        .join(repeats, ["hash", "piece_hash"])
        .groupBy("row_hash")
        .agg(F.flatten(F.collect_list(starts)).alias("ranges"), F.min("doc_id").alias("of_doc"))
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with ``kept_bytes`` (what is left) and ``removed`` (byte spans).

    What is left may start or end inside a character, so it is binary.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
    found = repeated_ranges(texts, length, gram, block_bytes)

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: int, end: int>>>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed = [], []
        for t, r in zip(texts, ranges):
            data, spans = (t.as_py() or "").encode(), []
            for a, b in sorted((x["first"], x["last"] + length) for x in r.as_py() or []):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    # Documents whose hashes collide keep apart by their ids.
    own = F.when(F.col("doc_id").eqNullSafe(F.col("of_doc")), F.col("ranges"))
    joined = texts.join(found, "row_hash", "left").withColumn("cut", cut(F.col("text"), own))
    return joined.select("doc_id", "text", F.col("cut.kept").alias("kept_bytes"), F.col("cut.removed").alias("removed"))


def repeated_substrings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that repeat."""
    cut = remove_repeats(load_table(spark, tables_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return cut.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        (size - F.octet_length("kept_bytes")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
