"""Sinks: idempotent upsert into Parquet tables, restated groups and exports.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions the
batch touches: the touched partitions of the stored table are unioned with the
batch, reduced to the current version per key, checkpointed into the shared
checkpoint folder (which cuts the lineage to the files about to be replaced)
and written back with dynamic partition overwrite.  Rerunning the same batch
gives the same files; one writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airlens.session import checkpoint_root

#: Files that an upsert writes for a partition of a table, at most.
FILES = 4


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def current_versions(df: DataFrame, keys: list[str], order_cols: list[str], partition_col: str | None = None) -> DataFrame:
    """One row per key: the greatest ``order_cols`` tuple wins (then the remaining columns).

    ``partition_col`` names a column that follows from the keys and partitions the table which the rows are for.  They
    then come out as its files need them, at most ``FILES`` for each value, and are written without another shuffle.
    """
    columns = df.columns
    if partition_col:
        df = df.withColumn("_file", F.pmod(F.xxhash64(keys[0]), F.lit(FILES))).repartition(partition_col, "_file")
        keys = list(dict.fromkeys([partition_col, "_file", *keys]))
    others = [c for c in columns if c not in keys and c not in order_cols]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_cols, *others)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*order_cols, *others]]).select(*columns)


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Stored rows in the partitions that ``batch`` has rows in; Spark reads no other partition.

    The driver receives one value per touched partition, fewer than it lists to open the table.
    """
    values = [row[0] for row in batch.select(partition_col).distinct().collect()]
    chosen = F.col(partition_col).isin([value for value in values if value is not None])
    return stored.where(chosen | F.col(partition_col).isNull() if None in values else chosen)


def _overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions that the rows have; each partition's rows should lie together, so that it gets few files."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def merge_by_key(
    batch: DataFrame, path: str, keys: list[str], order_cols: list[str], partition_col: str
) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``path``; returns the batch's rows that are now current.

    Rows are partitioned on ``partition_col`` (for example a UTC date); only the
    partitions present in the batch are rewritten.  Merging the same batch again
    changes nothing and returns the same rows.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    combined = batch.withColumn("_from_batch", F.lit(True))
    if table_exists(spark, path):
        combined = combined.checkpoint()
        stored = spark.read.parquet(path).withColumn("_from_batch", F.lit(False))
        combined = touched_partitions(stored, combined, partition_col).unionByName(combined, allowMissingColumns=True)
    merged = current_versions(combined, keys, order_cols, partition_col).checkpoint()
    _overwrite_partitions(merged.drop("_from_batch"), path, partition_col)
    return merged.where("_from_batch").drop("_from_batch")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """The rows, computed once and read back from a new folder under the shared checkpoint folder.

    For what several branches of a job read; planned anew in each, it would be computed as often.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_table(df: DataFrame, path: str, fmt: str) -> None:
    """CSV with a header, or JSON lines with ISO timestamps and explicit nulls."""
    writer = df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")


def replace_groups(
    batch: DataFrame, path: str, group_cols: list[str], partition_col: str, groups: DataFrame | None = None
) -> int:
    """Replace whole groups: stored rows of the given groups are dropped and the batch's rows written in.

    ``groups`` (group columns plus ``partition_col``) names the groups being
    restated; by default those present in the batch.  Passing them explicitly
    lets a recomputation remove groups that vanished.  Only the partitions of
    those groups are rewritten.  One that loses its last group keeps a row whose
    group columns are null, since Spark leaves partitions without rows as they
    were; readers skip such rows.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    if groups is None:
        groups = batch.select(*group_cols, partition_col).distinct()
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        stored_touched = touched_partitions(stored, groups, partition_col).where(F.col(group_cols[0]).isNotNull())
        kept = stored_touched.join(groups.select(*group_cols).distinct(), group_cols, "left_anti")
        combined = kept.unionByName(batch.select(*stored.columns)).checkpoint()
        emptied = groups.select(partition_col).distinct().join(combined.select(partition_col).distinct(), partition_col, "left_anti")
        combined = combined.unionByName(emptied, allowMissingColumns=True)
    else:
        combined = batch.checkpoint()
    _overwrite_partitions(combined.hint("rebalance", partition_col), path, partition_col)
    return combined.count()
