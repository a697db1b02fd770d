"""Batch backfill of the live table for orders that the stream missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermill.operators.live import LIVE_FIELDS, recompute_affected_minute_totals
from ordermill.operators.replays import filter_new_events
from ordermill.sources.stores import Table
from ordermill.sources.workspace import materialize


def compute_changed_totals(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Recompute the full totals for every key with an incoming order that is not in ``history``."""
    incoming = materialize(
        incoming.select("event_id", "event_ts", *LIVE_FIELDS), "arriving-orders"
    )
    new_orders = filter_new_events(incoming, history)
    return recompute_affected_minute_totals(
        history.select(*incoming.columns).unionByName(new_orders), new_orders
    )


def upsert_totals(totals: DataFrame, table: Table) -> DataFrame:
    """Upsert ``totals`` and return the table with each row's ``merge_action``: ``inserted``, ``updated`` or ``kept``."""
    key = list(table.spec.key)
    existing_keys = table.read().select(*key, lit("updated").alias("merge_action"))
    batch = materialize(
        totals.join(existing_keys, key, "left").fillna({"merge_action": "inserted"}),
        "live-batch",
    )
    table.upsert(batch)
    merged = (
        table.read()
        .join(batch.select(*key, "merge_action"), key, "left")
        .fillna({"merge_action": "kept"})
    )
    return merged.select(*table.spec.columns, "merge_action")
