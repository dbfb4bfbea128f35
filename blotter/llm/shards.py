"""A global random shuffle of records into shards, in two passes.

The first pass scatters the records uniformly into buckets of about ``bucket_bytes`` by a
seeded hash of ``doc_id`` and text. The second pass loads one bucket at a time, permutes it
with a Fisher-Yates shuffle and writes it. The buckets' records, one bucket after the other, are the
shuffled order; shards are equal stretches of it, so their row counts differ by at most one.

The same rows and seed give the same shards, however the input is split: a bucket is put in
the order of its hashes before it is permuted. Records without a ``doc_id`` are scattered by
their place in the input instead. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import load_table
from blotter.workspace import run_folder

BUCKET_BYTES = 32_000_000
SHARDS = 24
SEED = 17


def _permuted(batches: Iterator[pa.RecordBatch], shards: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One bucket, permuted, with the shard and slot of each record."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    bucket, before, total = (table[c][0].as_py() for c in ("bucket", "rows_before", "rows_total"))
    order = np.random.default_rng([seed, bucket]).permutation(table.num_rows)  # a Fisher-Yates shuffle
    place = before + np.arange(table.num_rows)
    # Shard s starts at row ceil(s * total / shards).
    shard = place * shards // total
    slot = place - -(-shard * total // shards)
    out = table.select(["row"]).take(pa.array(order))
    out = out.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))
    yield from out.to_batches(max_chunksize=2_000)


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``docs`` to ``path`` in shuffled order, with ``shard`` and ``slot``, and read it back.

    Columns of those two names are replaced. A shard is read in order by sorting on ``slot``;
    it lies in the few files that hold its stretch of the buckets.
    """
    identity = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    sizes = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)))
    buckets = int((sizes.first()[0] or 0) // bucket_bytes + 1)
    # The row travels as one struct, so no column of it can clash with the ones named here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    scattered = docs.select(row.alias("row"), F.xxhash64(F.lit(seed), identity, "text").alias("scatter"))
    scattered = scattered.withColumn("bucket", F.pmod("scatter", F.lit(buckets)).cast("int"))
    # One row per bucket: a few numbers for each bucket_bytes of text.
    counts = dict(scattered.groupBy("bucket").count().collect())
    before = np.cumsum([0, *(counts.get(b, 0) for b in range(buckets))]).tolist()
    offsets = docs.sparkSession.createDataFrame(
        [(b, before[b], before[-1]) for b in range(buckets)], "bucket int, rows_before long, rows_total long"
    )
    placed = (
        scattered.join(F.broadcast(offsets), "bucket")
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("scatter")
    )
    schema = T.StructType([placed.schema["row"]]).add("shard", T.IntegerType()).add("slot", T.LongType())
    permuted = placed.mapInArrow(lambda batches: _permuted(batches, shards, seed), schema)
    permuted.select("row.*", "shard", "slot").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sharded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shuffled shards and list what each shard holds."""
    written = write_shards(load_table(spark, tables_dir, "documents"), run_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
