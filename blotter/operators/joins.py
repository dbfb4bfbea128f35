"""Inner equi-joins with a selectable physical strategy.

Every strategy returns the same rows (standard inner-join semantics: NULL keys never
match, duplicate keys fan out); only the physical plan differs.

* ``auto``: broadcast the right side when it is proven small (at most ``max_broadcast_rows``
  rows and ``MAX_BROADCAST_BYTES``, checked on a bounded read), else leave the choice to the planner, which
  shuffles both sides. Lookup tables take the broadcast path and the fact side is
  never shuffled; a hot key then costs nothing extra.
* ``broadcast``: the same as ``auto``; it names the intent, and a side over the bound still
  joins, through a shuffle.
* ``sort_merge`` / ``shuffle_hash``: hint the shuffle join of that kind.
* ``repartition``: hash both sides into ``partitions`` partitions by the key first, then
  join them with a shuffled hash join, one exchange per side. Keys with many rows on the left are
  found first and spread over several partitions, and only their matches are copied there.

A nested-loop strategy is deliberately absent: an equi-join never needs every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("auto", "broadcast", "sort_merge", "shuffle_hash", "repartition")

# A side proven to have at most this many rows may be broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# ... and that they take at most this much as text, so wide rows count for what they weigh.
MAX_BROADCAST_BYTES = 256 * 2**20


def is_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes``; reads at most one row more."""
    weight = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), weight).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def _spread_join(left: DataFrame, right: DataFrame, keys: list[str], partitions: int, how: str) -> DataFrame:
    """Join in ``partitions`` tasks of about equal size, however the keys are distributed.

    A key is heavy when it has more than an eighth of a partition's fair share of the left rows,
    so there are at most eight heavy keys per partition. Their rows are told apart by a hash of
    the whole row, which is the same when a lost task is repeated; rows that are equal in every
    column stay together.
    """
    if how not in ("inner", "left", "left_outer", "leftouter", "left_semi", "left_anti", "semi", "anti"):
        raise ValueError("the repartition strategy keeps the left side; it cannot add unmatched right rows")
    pieces = 8 * partitions
    counts = left.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    share, name = max(total / pieces, 1), "piece"
    while name in left.columns or name in right.columns:
        name += "_"
    heavy = F.broadcast(counts.where(F.col("rows") > share).select(*keys, F.ceil(F.col("rows") / share).cast("int").alias(name)))
    own = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.coalesce(F.col(name), F.lit(1))).cast("int")
    spread = left.join(heavy, keys, "left").withColumn(name, own)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(name), F.lit(1)) - 1))
    copied = right.join(heavy, keys, "left").withColumn(name, copies)
    by = [*keys, name]
    return spread.repartition(partitions, *by).join(copied.repartition(partitions, *by).hint("shuffle_hash"), by, how).drop(name)


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Column,
    strategy: str = "auto",
    partitions: int | None = None,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` with ``right`` on ``on`` using ``strategy`` (see module notes).

    ``on`` is a column name, a list of shared names (output once) or a join condition.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy in ("auto", "broadcast"):
        if is_small(right, max_broadcast_rows):
            return left.join(F.broadcast(right), on, how)
        return left.join(right, on, how)
    if strategy == "sort_merge":
        return left.join(right.hint("merge"), on, how)
    if strategy == "shuffle_hash":
        return left.join(right.hint("shuffle_hash"), on, how)
    if isinstance(on, Column):
        raise ValueError("the repartition strategy needs key column names")
    keys = [on] if isinstance(on, str) else list(on)
    n = partitions or left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return _spread_join(left, right, keys, int(n), how)
