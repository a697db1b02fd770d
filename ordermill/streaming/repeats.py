"""Streaming outputs that deduplicate producer retries and detect producers stuck in a retry loop."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, session_window

from ordermill.functions.times import HOUR, MINUTE, format_duration, shift_timestamp
from ordermill.model.tables import BRONZE_ORDERS, TableSpec
from ordermill.operators.copies import collapse_batch_duplicates
from ordermill.sources.datasets import read_parquet
from ordermill.sources.filesystem import Folder
from ordermill.streaming.event_time import restore_event_times, with_shifted_watermark
from ordermill.streaming.runtime import CURRENT_WATERMARK_SETTINGS, Output
from ordermill.streaming.sinks import append_to_folder

# A burst is a per-order session window with this gap and at least this many rows.
BURST_GAP = 10 * MINUTE
BURST_MIN_ROWS = 3

REPLAY_BURSTS = TableSpec(
    "replay_bursts",
    {
        "order_id": "bigint",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "row_count": "bigint",
    },
)

# Merge sessions within each partition before the shuffle, so a looping producer cannot overload a single task.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def deduplicated_output(
    orders: DataFrame, path: str, lateness: timedelta = HOUR
) -> Output:
    """Build an output of deduplicated events. State is kept for ``lateness``; events arriving later are dropped."""
    watermarked = with_shifted_watermark(
        collapse_batch_duplicates(orders, ["event_id"]), "event_ts", lateness
    )
    deduplicated = restore_event_times(
        watermarked.dropDuplicates(["event_id", "event_ts"]), "event_ts"
    )
    writer = append_to_folder(deduplicated, path, BRONZE_ORDERS)
    return Output(
        "deduplicated",
        writer,
        settings=CURRENT_WATERMARK_SETTINGS,
        state_per_event=True,
    )


def _sessions_to_bursts(
    sessions: DataFrame, gap: timedelta, min_rows: int
) -> DataFrame:
    bursts = sessions.filter(col("count") >= min_rows).select(
        "order_id",
        col("session_window.start").alias("first_ts"),
        shift_timestamp("session_window.end", -gap).alias("last_ts"),
        col("count").alias("row_count"),
    )
    return restore_event_times(bursts, "first_ts", "last_ts")


def bursts_output(
    orders: DataFrame,
    path: str,
    gap: timedelta = BURST_GAP,
    min_rows: int = BURST_MIN_ROWS,
    lateness: timedelta = HOUR,
) -> Output:
    """Build an output that appends each burst once its session closes. Open sessions stay in checkpointed state."""
    sessions = (
        with_shifted_watermark(
            orders.filter(isnotnull("order_id")), "event_ts", lateness
        )
        .groupBy("order_id", session_window("event_ts", format_duration(gap)))
        .count()
    )
    writer = append_to_folder(
        _sessions_to_bursts(sessions, gap, min_rows), path, REPLAY_BURSTS
    )
    settings = CURRENT_WATERMARK_SETTINGS | _LOCAL_SESSION_MERGE_SETTINGS
    return Output(
        REPLAY_BURSTS.name,
        writer,
        settings=settings,
        state_per_event=True,
        emits_on_watermark=True,
    )


def read_bursts(
    spark: SparkSession,
    path: str,
    checkpoints: str,
    gap: timedelta = BURST_GAP,
    min_rows: int = BURST_MIN_ROWS,
) -> DataFrame:
    """Read closed bursts from the sink and open bursts from the state store. The query must have caught up."""
    closed_bursts = read_parquet(spark, path, REPLAY_BURSTS)
    checkpoint_path = f"{checkpoints}/{REPLAY_BURSTS.name}"
    if not Folder(spark, checkpoint_path).exists("state"):
        return closed_bursts
    open_sessions = (
        spark.read.format("statestore").load(checkpoint_path).select("value.*")
    )
    return closed_bursts.unionByName(_sessions_to_bursts(open_sessions, gap, min_rows))
