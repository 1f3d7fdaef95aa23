"""Ordering helpers: global positions, top-k per group, filters by a list or a table.

``with_position`` numbers rows 1..n in a total order without moving all rows
into one task: a range-partitioned sort, a per-partition row count (one row
per partition), and an offset added to each row's index within its partition.
The sorted rows are checkpointed once, because a second sort may cut its ranges
elsewhere and then the counts would not fit the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.session import checkpoint_root

_PARTITION_SHIFT = 33
_INDEX_MASK = (1 << _PARTITION_SHIFT) - 1


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``; pass enough keys to make the order total."""
    checkpoint_root(df.sparkSession)
    ided = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    counts = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total of the earlier partitions.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    joined = ided.join(F.broadcast(offsets), part == F.col("_part"))
    position = (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_INDEX_MASK)) + F.lit(1)).cast("int")
    return joined.withColumn(name, position).drop("_row_id", "_part", "_offset")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (``row_number``; Spark plans a group limit)."""
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    return df.withColumn(name, rank.cast("int")).where(F.col(name) <= k)


def keep_keys(df: DataFrame, column: str, keys) -> DataFrame:
    """Rows whose ``column`` is in ``keys``: a list of values, or a DataFrame with that column.

    An empty list keeps nothing.  A DataFrame is applied as a semi join, so the
    selection may be as large as the data.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(column).distinct(), column, "left_semi")
    values = list(keys)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def by_series(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Bring each series together, in as many partitions as the session has for shuffles.

    Spark merges partitions that are small when compressed.  Sorted hours of a series take up to a hundred times that
    room, so merged ones would need far more memory; partitions of a given number are left as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *series)
