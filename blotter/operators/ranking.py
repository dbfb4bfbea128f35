"""Top-k, top-n per group and one-row-per-key operators.

``top_n_per_group`` is ``row_number`` over a window plus a filter on it; Spark plans that
as a ``WindowGroupLimit`` before the shuffle, so each task ships at most n rows per group
and a hot group does not land whole in one task. Callers apply it to aggregated data,
whose groups are small. ``number_rows`` numbers whole groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import as_column
from blotter.workspace import saved


def row_number_in_group(
    df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column], name: str = "ranking"
) -> DataFrame:
    """Number rows 1, 2, ... inside each group by ``order_by``; numbers never repeat."""
    w = Window.partitionBy(*[as_column(c) for c in partition_by]).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    name: str = "ranking",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order_by``, numbered in ``name``."""
    ranked = row_number_in_group(df, partition_by, order_by, name)
    return ranked.where(F.col(name) <= n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order_by`` (planned as ``TakeOrderedAndProject``)."""
    return df.orderBy(*order_by).limit(k)


def dedup_by_key(df: DataFrame, keys: Sequence[str], value: str, pick: str = "min") -> DataFrame:
    """One row per key with the smallest (or largest) non-NULL ``value`` of its rows.

    An aggregate rather than ``dropDuplicates``, so the kept value is deterministic and the
    partial aggregate collapses repeats before the shuffle.
    """
    agg = F.min if pick == "min" else F.max
    return df.groupBy(*keys).agg(agg(value).alias(value))


def number_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "number", counts: str | None = None
) -> DataFrame:
    """Number all rows 1, 2, ... inside groups of any size; a column called ``name`` is replaced.

    The rows are range-partitioned by group and order, so a large group spreads over many
    tasks. A row's number is its place in its partition plus the group's rows in the partitions
    before it. The sorted rows are saved first, so both come from the same partitions even when
    executors are lost in between. Rows that tie take their numbers in any order.

    With ``counts``, a column that says how many rows each row stands for, a row gets the number
    of its last one.
    """
    keys = [F.col(c) for c in partition_by]
    ranged = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(*keys, *order_by)
    group = F.struct(F.lit(0).alias("all"), *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    placed = saved(
        ranged.select(
            F.struct("*").alias("row"),
            group.alias("group"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
            (F.col(counts) if counts else F.lit(1)).cast("long").alias("size"),
        ),
        "numbered-rows",
    )
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("group", "part")
        .agg(F.min("place").alias("first"), F.sum("size").alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    )
    inside = F.sum("size").over(Window.partitionBy("group", "part").orderBy("place")) if counts else F.col("place") - F.col("first") + 1
    number = (F.col("before") + inside).alias("number")
    numbered = placed.join(parts, ["group", "part"]).select("row", number)
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != name]
    return numbered.select(*kept, F.col("number").alias(name))
