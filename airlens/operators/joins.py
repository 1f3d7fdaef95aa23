"""Joins with registries and one-row aggregates, whose size is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registry(df: DataFrame) -> DataFrame:
    """Broadcast a registry-sized dimension (provinces: one row per province)."""
    return F.broadcast(df)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global total or flag) to every row of ``df``.

    The aggregate has no grouping keys, so it always holds exactly one row; it
    is broadcast and joined on a constant key, which multiplies nothing.
    """
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return df.withColumn("_one", F.lit(1)).join(right, "_one").drop("_one")
