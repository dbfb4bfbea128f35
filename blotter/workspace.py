"""Where jobs put what they write: checkpoints, converted datasets and streaming state.

The root is the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
must be shared storage that every executor reaches. Only a local-mode session without one
gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; local sessions without one get a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job``, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``."""
    fs, hpath = _filesystem(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly inside ``path`` (no hidden or marker files)."""
    fs, hpath = _filesystem(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith((".", "_")))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` on the same file system; a folder moves as one unit."""
    fs, hsrc = _filesystem(spark, src)
    jvm = spark.sparkContext._jvm
    hdst = jvm.org.apache.hadoop.fs.Path(dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the files
    instead of computing ``df`` again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
