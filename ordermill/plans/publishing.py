"""Publish events to an order log from source CSV files, or republish them from the lake.

Messages are materialized before publishing, so the log and the caller see identical records.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ordermill.functions.columns import any_null
from ordermill.functions.frames import encode_frame
from ordermill.model.events import ORDER_EVENT, EventSchema
from ordermill.operators.csv_orders import ACCEPTED, to_events, parse_lines
from ordermill.operators.events import from_bronze, with_message
from ordermill.session import run_concurrently
from ordermill.sources.folders import FolderStore
from ordermill.sources.logs import Log
from ordermill.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Published messages and rejected rows, with their row counts."""

    sent: DataFrame
    refused: DataFrame
    sent_rows: int
    refused_rows: int


def _publish(
    messages: DataFrame,
    rejected: DataFrame,
    log: Log,
    store: FolderStore,
    reject_table_name: str,
) -> PublishResult:
    _, saved_rejects = run_concurrently(
        store.spark,
        lambda: log.publish(messages.select("msg_key", "msg_value")),
        lambda: store.save(reject_table_name, rejected),
    )
    # Both DataFrames are already materialized, so counting does not reread payloads or reparse lines.
    result = PublishResult(
        messages,
        saved_rejects,
        *run_concurrently(store.spark, messages.count, saved_rejects.count),
    )
    logger.info(
        "sent %d messages to %s and refused %d",
        result.sent_rows,
        log.topic,
        result.refused_rows,
    )
    return result


def publish_csv(
    lines: DataFrame,
    log: Log,
    store: FolderStore,
    published_at: datetime | None = None,
    schema: EventSchema = ORDER_EVENT,
) -> PublishResult:
    """Publish each complete, parseable CSV line as a new event. Field values are validated downstream."""
    is_accepted = col("outcome") == ACCEPTED
    events = to_events(
        parse_lines(lines), uuid.uuid4().hex, published_at or datetime.now(timezone.utc)
    )
    encoded = events.withColumns(
        {
            "msg_value": encode_frame(schema),
            "line_text": when(~is_accepted, col("line_text")),
        }
    )
    outbox = materialize(
        encoded.select(*lines.columns, "outcome", "msg_key", "msg_value"), "outbox"
    )
    messages = outbox.filter(is_accepted).select(
        "file_name", "line_no", "msg_key", "msg_value"
    )
    return _publish(
        messages,
        outbox.filter(~is_accepted).select(*lines.columns, "outcome"),
        log,
        store,
        "refused_lines",
    )


def republish_bronze(
    bronze: DataFrame, log: Log, store: FolderStore, schema: EventSchema = ORDER_EVENT
) -> PublishResult:
    """Republish each bronze event once with its original ID. Events with null fields cannot be encoded and are rejected.

    Deduplication runs on the encoded frames because grouping by a double would normalize -0.0 to 0.0.
    """
    has_null_field = any_null(schema.fields)
    messages = with_message(from_bronze(bronze.filter(~has_null_field)), schema).select(
        "event_id", "msg_key", "msg_value"
    )
    return _publish(
        materialize(messages.distinct(), "outbox"),
        bronze.filter(has_null_field),
        log,
        store,
        "refused_events",
    )
