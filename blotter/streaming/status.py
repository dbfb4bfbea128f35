"""Report counts per area and current case status, kept up to date from new filings alone.

The stream's state remembers the filings of every report number and the batches that brought
them. A filing that replaces the current one moves its report from one (area, status) pair to
another, and only these moves are added to the stored counts; neither old files nor other
reports are read again.

Each batch writes a new version of the counts, named after the batch and moved into place in one
step. A batch that is repeated after a stop finds its version there and adds nothing. Earlier
versions stay; each has one row for each pair in use.

The state grows with the number of filings and is kept on disk, in Spark's RocksDB state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import calendar_date
from blotter.streaming.reports import DRAIN, report_source, report_stream, run_to_end
from blotter.workspace import list_folders, path_exists, rename, run_folder

_FILING = "dr_no long, age long, status string, area int, batch long"
_COUNTS = "area int, status string, reports long"
_UNDATED = 10**9
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _current_filings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The current filing of each report number within every part."""
    for part in parts:
        yield part.sort_values(["age", "status", "area"]).drop_duplicates("dr_no")


def status_moves(stream: DataFrame) -> DataFrame:
    """Changes of the number of reports per ``area`` and ``status`` that new filings bring.

    A report's current filing is the one with the latest filing date, unreadable dates being the
    earliest; then the alphabetically first status counts, then the lowest area. Filings are
    reduced where they are read, so a number repeated on many rows brings few rows to its state.
    A report leaves the pair (-1) of its filings from earlier batches and enters (1) that of all.
    """
    age = F.coalesce(-F.unix_date(calendar_date("date_rptd")), F.lit(_UNDATED)).cast("long")
    # In a stream the current time is that of the batch, also when the batch is repeated.
    batch = F.unix_micros(F.current_timestamp())
    filings = stream.select(F.col("dr_no").cast("long").alias("dr_no"), age.alias("age"), "status", "area", batch.alias("batch"))
    current = lambda known: F.array_min(F.transform(known, lambda f: f.dropFields("batch")))
    changed = (
        filings.mapInPandas(_current_filings, _FILING)
        .groupBy("dr_no")
        .agg(F.collect_set(F.struct("age", "status", "area", "batch")).alias("filings"))
        .withColumn("batch", batch)
        .select(current(F.filter("filings", lambda f: f["batch"] != F.col("batch"))).alias("before"), current(F.col("filings")).alias("now"))
        .where("before is null or before.area <> now.area or before.status <> now.status")
    )
    moves = [F.struct(f"{f}.area", f"{f}.status", F.lit(n).cast("long").alias("reports")) for f, n in (("before", -1), ("now", 1))]
    return changed.select(F.inline(F.array(*moves))).where("area is not null")


def _versions(spark: SparkSession, target: str) -> list[int]:
    names = list_folders(spark, target) if path_exists(spark, target) else []
    return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))


def read_status_counts(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """The newest stored counts (``area``, ``status``, ``reports``), or those before a given batch."""
    versions = [v for v in _versions(spark, target) if before_batch is None or v < before_batch]
    if not versions:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(f"{target}/batch={versions[-1]}")


def start_status_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts at ``target`` up to date; read them with :func:`read_status_counts`."""

    def add(moves: DataFrame, batch_id: int) -> None:
        spark = moves.sparkSession
        counts = read_status_counts(spark, target, batch_id).unionByName(moves)
        written, version = f"{target}/_staging/{uuid.uuid4().hex}", f"{target}/batch={batch_id}"
        total = counts.groupBy("area", "status").agg(F.sum("reports").alias("reports")).where("reports > 0")
        # Written also when the version is there: the batch must run for its state to be stored.
        total.write.parquet(written)
        if not path_exists(spark, version):
            rename(spark, written, version)

    writer = (
        status_moves(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(**(trigger or DRAIN))
    )
    # A query takes its settings when it starts; others in the session keep theirs.
    conf = stream.sparkSession.conf
    provider = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(_PROVIDER, provider)


def stream_current_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both report tables, a file at a time, and return the final counts."""
    base = run_folder(spark, "stream_current_status_counts")
    stream = report_stream(spark, report_source(tables_dir), files_per_batch=1)
    run_to_end(start_status_counts(stream, f"{base}/counts", f"{base}/checkpoint"))
    return read_status_counts(spark, f"{base}/counts")


# Reference statement for DuckDB: the same counts from all filings at once.
CURRENT_STATUS_COUNTS_DUCKDB = """
SELECT area, status, count(*) AS reports
FROM (
  SELECT area, status, row_number() OVER (PARTITION BY dr_no ORDER BY filed DESC NULLS LAST, status, area) AS place
  FROM (
    SELECT dr_no, area, status,
      CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE END AS filed
    FROM (SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)
  )
)
WHERE place = 1 GROUP BY area, status
"""
