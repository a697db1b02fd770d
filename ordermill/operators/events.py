"""Conversions between log records, wire-format events and bronze rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull

from ordermill.functions.columns import once
from ordermill.functions.frames import (
    decode_frame,
    encode_frame,
    decode_message_key,
    encode_message_key,
)
from ordermill.functions.times import parse_iso_date, parse_iso_timestamp, utc_date
from ordermill.model.events import DATE_FIELDS, ORDER_EVENT, SHIPPED_EVENT, EventSchema
from ordermill.model.tables import BRONZE_ORDERS

SHIPMENT_OBSERVATION_NAME = "shipment_records"


def with_event(
    log: DataFrame, schemas: Sequence[EventSchema], fields: Iterable[str] | None = None
) -> DataFrame:
    """Add an ``event`` struct decoded with the schema identified in the record's header; null if decoding fails.

    Every schema must include the fields of the first, which are the ones selected by default.
    """
    field_names = list(schemas[0].fields if fields is None else fields)
    decode_attempts = [
        decode_frame(col("msg_value"), schema, field_names) for schema in schemas
    ]
    return log.withColumn("event", once(coalesce(*decode_attempts)))


def inspect_log(log: DataFrame, schema: EventSchema = ORDER_EVENT) -> DataFrame:
    """Return every record with its key as a string and its raw event fields, which are null if ``decoded`` is false."""
    return with_event(log, [schema]).select(
        "log_partition",
        "log_offset",
        "log_ts",
        decode_message_key(col("msg_key")).alias("msg_key"),
        isnotnull("event").alias("decoded"),
        "event.*",
    )


def decode_shipments(log: DataFrame, schema: EventSchema = SHIPPED_EVENT) -> DataFrame:
    """Decode shipment events from a log, keeping their partition and offset.

    Records that fail to decode are dropped. Streaming queries count them in their progress reports, as observed
    metrics under ``SHIPMENT_OBSERVATION_NAME``.
    """
    records = with_event(log, [schema])
    if records.isStreaming:
        metrics = count("*").alias("records"), count_if(isnull("event")).alias(
            "dropped"
        )
        records = records.select("log_partition", "log_offset", "event").observe(
            SHIPMENT_OBSERVATION_NAME, *metrics
        )
    return records.filter(isnotnull("event")).select(
        "log_partition", "log_offset", "event.*"
    )


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add the order timestamp ``event_ts``; null if ``event_time`` cannot be parsed."""
    return events.withColumn("event_ts", once(parse_iso_timestamp(col("event_time"))))


def with_shipped_ts(shipments: DataFrame) -> DataFrame:
    """Add the shipment timestamp ``shipped_ts``; null if ``shipped_at`` cannot be parsed."""
    return shipments.withColumn(
        "shipped_ts", once(parse_iso_timestamp(col("shipped_at")))
    )


def to_bronze(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert events to the bronze schema, with ``passthrough_cols`` first. Requires an ``event_ts`` column."""
    date_cols = {name: parse_iso_date(col(name)) for name in DATE_FIELDS}
    bronze = events.withColumns({**date_cols, "event_date": utc_date("event_ts")})
    available_cols = set(bronze.columns)
    return bronze.selectExpr(
        *passthrough_cols,
        *(name for name in BRONZE_ORDERS.columns if name in available_cols),
    )


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Convert bronze orders back to the 16 wire-format event fields, with dates as strings."""
    return bronze.selectExpr(
        *(
            f"CAST({name} AS {data_type}) {name}"
            for name, data_type in ORDER_EVENT.fields.items()
        )
    )


def with_message(events: DataFrame, schema: EventSchema = ORDER_EVENT) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``. The value is null for an event with a null field."""
    return events.withColumns(
        {
            "msg_key": encode_message_key(col("order_id")),
            "msg_value": encode_frame(schema),
        }
    )
