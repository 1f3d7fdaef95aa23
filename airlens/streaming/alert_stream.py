"""Alert rules over a stream of snapshots, with the recent sends per rule held as state.

Snapshots stream in and are joined to the static rules; the batch decision
chain (stale data, unreliable source, quiet hours, threshold) is applied as
expressions.  The cooldown depends on the last *sent* alerts, which a window
``lag`` cannot express, so each rule's rows go through
``applyInPandasWithState``: rows are taken in time order, and a would-be send
less than ``cooldown_minutes`` from another send of the rule, by valid hour,
becomes ``COOLDOWN``.  A late snapshot is compared with the sends around its own
hour, not with the last one alone.

Snapshots may be up to ``late_by`` older than the newest fetch; older ones are
left out.  What can no longer matter is forgotten: repeated snapshots and sends
when they fall behind that, and a rule's whole state when a timer finds it
unused.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airlens.operators.alerts import decide_rows
from airlens.session import ship_package
from airlens.sources.tables import stream_files

OUTPUT_SCHEMA = (
    "subscription_id string, location_key string, metric string, valid_at_utc timestamp, "
    "fetched_at_utc timestamp, value double, decision string, alert_key string"
)
STATE_SCHEMA = "sent_utc array<timestamp>"
LATE_BY = "2 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def apply_cooldown(rows: pd.DataFrame, sent: list[pd.Timestamp]) -> tuple[pd.DataFrame, list[pd.Timestamp]]:
    """Turn sends within the cooldown of another send into ``COOLDOWN``; rows in valid-then-fetch order.

    Returns the rows and the valid hours of all sends, earlier ones included.
    """
    rows = rows.sort_values(["valid_at_utc", "fetched_at_utc", "value"], kind="mergesort", na_position="last")
    decisions, sent = rows["decision"].to_numpy(object, copy=True), sorted(sent)
    due = np.flatnonzero(decisions == "SEND")
    chosen = rows.iloc[due]
    for row, hour, cooldown in zip(due, chosen["valid_at_utc"].dt.floor("h"), pd.to_timedelta(chosen["cooldown_minutes"], unit="m")):
        at = bisect.bisect(sent, hour)
        if any(abs(hour - other) < cooldown for other in sent[max(at - 1, 0) : at + 1]):
            decisions[row] = "COOLDOWN"
        else:
            sent.insert(at, hour)
    return rows.assign(decision=decisions), sent


def still_needed(sent: list[pd.Timestamp], cooldown_minutes: int, watermark_ms: int) -> list[pd.Timestamp]:
    """Sends that a snapshot to come may still be compared with."""
    oldest = pd.Timestamp(watermark_ms, unit="ms") - pd.Timedelta(minutes=cooldown_minutes)
    return [hour for hour in sent if hour > oldest]


def _cooldown_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    frames = list(batches)
    if not frames:
        return
    sent = [pd.Timestamp(hour) for hour in state.get[0]] if state.exists else []
    out, sent = apply_cooldown(pd.concat(frames, ignore_index=True), sent)
    cooldown, watermark = int(out["cooldown_minutes"].max()), state.getCurrentWatermarkMs()
    sent = still_needed(sent, cooldown, watermark)
    if sent:
        state.update(([hour.to_pydatetime() for hour in sent],))
        # By then the newest send has fallen behind, too.
        state.setTimeoutTimestamp(max(watermark, int(sent[-1].timestamp() * 1000)) + cooldown * 60_000 + 1)
    elif state.exists:
        state.remove()
    yield out[["subscription_id", "location_key", "metric", "valid_at_utc", "fetched_at_utc", "value", "decision",
               "alert_key"]]


def decisions_with_cooldown(snapshots: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Decision rows of a stream with a watermark on ``fetched_at_utc``, the cooldown applied per rule through state."""
    ship_package(snapshots.sparkSession)
    joined = snapshots.join(rules, ["location_key", "metric"], "inner")
    decided = decide_rows(joined, as_of).select(
        "subscription_id", "location_key", "metric", "valid_at_utc", "fetched_at_utc", "value", "decision",
        "alert_key", "cooldown_minutes",
    )
    return decided.groupBy("subscription_id").applyInPandasWithState(
        _cooldown_state, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_alert_stream(
    spark: SparkSession,
    folder: str,
    rules: DataFrame,
    out_path: str,
    checkpoint: str,
    as_of,
    file_glob: str = "*.parquet",
    late_by: str = LATE_BY,
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Evaluate snapshots arriving in ``folder`` against ``rules``; decisions are appended to Parquet.

    Without ``files_per_trigger``, all files that are there make one batch.  None of their snapshots counts as late then,
    so history that is stored in any order is evaluated whole.
    """
    snapshots = stream_files(spark, "alert_snapshots", folder, file_glob, files_per_trigger).withWatermark("fetched_at_utc", late_by)
    decisions = decisions_with_cooldown(snapshots.dropDuplicatesWithinWatermark(), rules, as_of)
    writer = decisions.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    # The snapshots seen are kept on disk, since a batch may hold more of them than fit in memory.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        return writer.outputMode("append").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
