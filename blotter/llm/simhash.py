"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has one bit per hash bit: set if it is set in over half of the hashes of the
text's word shingles. Two documents are linked when their fingerprints differ in at most
``radius`` bits, and near-duplicates are the connected components of those links.

Candidates come from a covering family of bit masks: every bit position gets a vector of
``radius + 1`` bits, and each non-zero vector v gives the mask of the positions whose vector
has an odd overlap with v. Any ``radius`` positions miss at least one mask completely, so two
fingerprints within the radius agree on at least one masked value: no link is lost.

Equal fingerprints are collapsed before anything is paired, a bucket gives a spanning set of
links instead of all its pairs, and buckets above ``bucket_limit`` fingerprints are compared
in pairs of blocks, so that no task holds more than two blocks.

Null text counts as empty. Texts without words have fingerprint zero and are linked like
any other. A null ``doc_id`` never becomes a component's id unless the component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import component_labels
from blotter.sources.tables import load_table
from blotter.workspace import saved

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_LIMIT = 20_000
HASH_SEED = 42


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer."""
    tokens = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return digest(b" ".join(tokens), HASH_SEED)
    shingles = zip(*(islice(tokens, i, None) for i in range(words)))
    hashes = (digest(b" ".join(s), HASH_SEED) for s in shingles)
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(block := np.fromiter(islice(hashes, 65_536), np.uint64)):
        total += len(block)
        ones += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column (the 64 bits as a signed long)."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` given bit positions."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly what the links of at most ``radius`` bits connect."""
    links, rest = [], members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(root, x) for x in found]
                reached += list(found)
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of every bucket; the rows of a bucket follow one another, across batches too."""
    names = ["mask", "masked", "low", "high"]

    def links(columns: list[np.ndarray], last: bool) -> tuple[list[np.ndarray], pa.RecordBatch]:
        *keys, prints = columns
        starts = np.flatnonzero(np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
        ends = np.r_[starts[1:], len(prints)]
        cut = len(prints) if last else starts[-1]
        found = []
        for a, b in zip(starts, ends):
            if b - a > 1 and b <= cut:
                found += spanning_links(prints[a:b], radius)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        out = pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])
        return [c[cut:] for c in columns], out

    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        columns.append(batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64))
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
        held, out = links(held, last=False)
        yield out
    if held is not None and len(held[0]):
        yield links(held, last=True)[1]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``src`` and ``dst`` links that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("masked"))
            for i, m in enumerate(covering_masks(radius))
        ]
    )
    keyed = prints.select("fingerprint", F.inline(entries))
    sizes = keyed.groupBy("mask", "masked").count().where(F.col("count") > bucket_limit)
    large = saved(sizes.withColumn("blocks", F.ceil(F.col("count") / (bucket_limit / 2)).cast("int")), "simhash-buckets")
    if large.isEmpty():
        parts = keyed.withColumns({"low": F.lit(0), "high": F.lit(0)})
    else:
        # A member of block b meets every other block once, in the part (smaller, larger).
        block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        parts = (
            keyed.join(large.drop("count"), ["mask", "masked"], "left")
            .withColumn("block", F.coalesce(block, F.lit(0)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        )
    keys = ["mask", "masked", "low", "high"]
    return (
        parts.select(*keys, "fingerprint")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _bucket_links(batches, radius), "src long, dst long")
    )


def _with_components(prints: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """``prints`` with ``component`` (a fingerprint that stands for it) and ``component_id``."""
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(fingerprint_links(firsts.select("fingerprint"), radius, bucket_limit))
    linked = firsts.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    smallest = linked.where("label is not null").groupBy("label").agg(F.min("first_id").alias("linked_id"))
    components = linked.join(smallest, "label", "left").select(
        "fingerprint",
        F.coalesce("label", "fingerprint").alias("component"),
        F.coalesce("linked_id", "first_id").alias("component_id"),
    )
    return prints.join(components, "fingerprint")


def near_duplicate_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id reachable) of every document."""
    prints = saved(with_fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "fingerprint"), "simhash")
    return _with_components(prints, radius, bucket_limit).select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """One document of every near-duplicate component, all columns kept.

    It is the one with the smallest id; documents without an id come last. Ids need not be
    unique: rows that share one are told apart by their texts.
    """
    marked = with_fingerprints(docs.select("doc_id", "text"), words)
    prints = saved(marked.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "simhash")
    rows = _with_components(prints, radius, bucket_limit).groupBy("component", "doc_id", "text_hash").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "count"))
    kept = rows.groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"), F.col("first.count").alias("equal_rows")
    )
    # The row travels as one struct, so no column of it can clash with the ones named here.
    whole = docs.select(F.struct("*").alias("row"))
    matched = whole.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_hash")))
    single = matched.where("equal_rows = 1").select("row.*")
    repeated = matched.where("equal_rows > 1").dropDuplicates(["kept_id", "kept_hash"]).select("row.*")
    return single.unionByName(repeated)


def simhash_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
