"""The payload archive as a stream: each new payload is validated, decoded and merged.

A file stream over the archived payload table feeds ``foreachBatch``; every
micro-batch runs the same idempotent upserts as the batch ingest and writes
its own audit row.  Because the upserts are keyed, arrival order, repeated
payloads and a replay after a restart from the checkpoint leave the same
tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlens.plans import ingest
from airlens.session import use_utc
from airlens.sources import payloads as PL
from airlens.sources.tables import Tables, stream_files


LOG = logging.getLogger(__name__)


def ingest_batch(batch: DataFrame, epoch_id: int, provinces: DataFrame, warehouse: str) -> None:
    """Merge one micro-batch of payloads into the warehouse tables, with an audit row per pipeline.

    A batch without any valid payload is audited as failed and doesn't stop the stream.
    """
    spark, run_id = batch.sparkSession, f"stream-{epoch_id}"
    kinds = F.col("metadata.source")
    batch = batch.persist()
    jobs = (
        (PL.HISTORY_SOURCES, lambda rows: ingest.run_history_ingest(spark, rows, warehouse, run_id)),
        (PL.FORECAST_SOURCES, lambda rows: ingest.run_forecast_ingest(spark, rows, provinces, warehouse, run_id)),
    )
    try:
        for sources, job in jobs:
            rows = batch.where(kinds.isin(*sources))
            if not rows.isEmpty():
                try:
                    job(rows)
                except ingest.NothingIngested as reason:
                    LOG.warning("%s", reason)
    finally:
        batch.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    folder: str,
    provinces: DataFrame,
    warehouse: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it drains what is there and stops.

    Without ``files_per_trigger``, all files that are there are merged at once, which rewrites each stored day once.
    """
    use_utc(spark)
    writer = (
        stream_files(spark, "raw_payloads", folder, file_glob, files_per_trigger)
        .writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, epoch, provinces, warehouse))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """The merged history (modeled) and forecast rows of a warehouse, side by side with a ``kind`` column."""
    tables = Tables(spark, warehouse)
    history = tables.air_quality_hourly.where(F.col("source_type") == "modeled")
    return ingest.ingest_union(history, tables.air_quality_forecast_hourly)
