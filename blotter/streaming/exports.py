"""Streaming ingest of incident CSV export files as they land in a watched folder.

Landed files are read by Spark's line-based text source, in splits, and their lines are
numbered per file with :func:`blotter.sources.csv_lines.number_lines`, so no file is ever
gathered into one task. Each batch is classified with the same rules as the batch
conversion (header copies, blank lines, field counts) against each file's own first line.
The file source records the files it has taken in the checkpoint, and a file is never
split across batches, so after a stop no file is lost or read twice.

Records and rejected lines are written per micro-batch to folders named by the batch id:
a batch replayed after a failure overwrites exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.schemas import REPORT_NAMES
from blotter.sources.csv_lines import classify_lines, number_lines, records_of, rejects_of, split_lines
from blotter.streaming.reports import DRAIN

# Columns of every ingested record.
INGEST_COLUMNS = ["source_file", "line_no", *REPORT_NAMES]


def export_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the files landing in ``landing``, with their file and split (fixed text schema).

    A batch takes all files that have landed, unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.format("text")
    return split_lines((reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).load(landing))


def start_csv_ingest(
    lines: DataFrame, target: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Convert each batch of landed files: records to ``target``, rejects to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(number_lines(batch)).persist()
        records_of(classified).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        rejects_of(classified).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        classified.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Every record the ingest has written, once each."""
    return spark.read.parquet(target).select(*INGEST_COLUMNS)
