"""Test data builders for orders, shipments, frames and tables, independent of the library's own codecs."""

from __future__ import annotations

import base64
import json
import struct
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.model.events import ORDER_EVENT, SHIPPED_EVENT, EventSchema
from ordermill.model.tables import BRONZE_ORDERS, TableSpec

T0 = datetime(2026, 3, 22, 21, tzinfo=timezone.utc)
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400

# Offset of the Unix epoch from ``T0``, in seconds. An unset clock reports the epoch.
UNIX_EPOCH_OFFSET_SECONDS = -int(T0.timestamp())


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``T0``, the reference time for tests."""
    return T0 + timedelta(seconds=seconds)


def order(event_id: str = "e1", seconds: float = 0, **overrides) -> dict:
    """Build an order event with valid defaults. ``overrides`` may make it invalid."""
    return {
        "event_id": event_id,
        "event_time": timestamp_at(seconds).isoformat(),
        "order_id": 1001,
        "region": "Europe",
        "country": "Norway",
        "item_type": "Tents",
        "sales_channel": "Online",
        "order_priority": "H",
        "order_date": "2025-01-05",
        "ship_date": "2025-01-09",
        "units_sold": 4,
        "unit_price": 2.5,
        "unit_cost": 1.5,
        "total_revenue": 10.0,
        "total_cost": 6.0,
        "total_profit": 4.0,
    } | overrides


def bronze_order(event_id: str = "e1", seconds: float = 0, **overrides) -> dict:
    """Build a bronze table row with the same defaults as ``order``."""
    event = order(event_id, seconds, **overrides)
    dates = {
        name: event[name] and date.fromisoformat(event[name])
        for name in ("order_date", "ship_date")
    }
    return (
        event
        | dates
        | {
            "event_ts": timestamp_at(seconds),
            "event_date": timestamp_at(seconds).date(),
        }
    )


def shipment(placed_event_id: str, seconds: float, **overrides) -> dict:
    return {
        "event_id": f"{placed_event_id}@{seconds}",
        "placed_event_id": placed_event_id,
        "order_id": 1001,
        "shipped_at": timestamp_at(seconds).isoformat(),
    } | overrides


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining >= 128:
        encoded += bytes([remaining % 128 + 128])
        remaining //= 128
    return encoded + bytes([remaining])


def encode_frame(event: Mapping, schema: EventSchema | None = None) -> bytes:
    """Serialize an event as a log message value. String fields also accept bytes, to inject invalid UTF-8."""
    schema = schema or (SHIPPED_EVENT if "shipped_at" in event else ORDER_EVENT)
    encoded = struct.pack(">BI", 0, schema.schema_id)
    for name, field_type in schema.fields.items():
        value = event[name]
        if field_type == "string":
            raw = value if isinstance(value, bytes) else value.encode()
            encoded += encode_varint(len(raw)) + raw
        else:
            encoded += (
                struct.pack("<d", value)
                if field_type == "double"
                else encode_varint(value)
            )
    return encoded


def record(
    value: Mapping | bytes | str | None,
    offset: int = 0,
    seconds: float = 0,
    **overrides,
) -> dict:
    """Build a log record. Event mappings are encoded as frames; other values are passed through unchanged."""
    value = encode_frame(value) if isinstance(value, Mapping) else value
    metadata = {
        "log_offset": offset,
        "log_partition": 0,
        "log_ts": timestamp_at(seconds),
    }
    return metadata | {"msg_key": b"1001", "msg_value": value} | overrides


def make_log_records(
    *values: Mapping | bytes | str | None, first_offset: int = 0
) -> list[dict]:
    return [record(value, offset) for offset, value in enumerate(values, first_offset)]


def dead_letter_envelope(source_offset: int, value: bytes | None, **overrides) -> str:
    """Build a dead-letter JSON envelope with a line-wrapped base64 payload."""
    fields = {
        "dlq_reason": "malformed_bytes",
        "source_topic": "orders",
        "source_partition": 0,
        "source_offset": source_offset,
        "kafka_timestamp": "2026-03-10 23:59:59.5",
        "failed_at": "2026-03-11 00:00:01",
    }
    if value is not None:
        fields["raw_value_base64"] = (
            base64.encodebytes(value).decode().replace("\n", "\r\n")
        )
    return json.dumps(fields | overrides)


def _to_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    rows = _to_arrow_table(spec, rows)
    return spark.createDataFrame(rows) if len(rows) else spec.empty(spark)


def bronze(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, BRONZE_ORDERS, rows)


def deliver(output_dir: Path | str, spec: TableSpec, rows: Iterable[Mapping]) -> str:
    """Atomically add one Parquet file to a directory, so a streaming query never reads a partial file."""
    output_dir = Path(output_dir)
    file_name = f"{uuid.uuid4().hex}.parquet"
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), output_dir / f".{file_name}")
    (output_dir / f".{file_name}").rename(output_dir / file_name)
    return str(output_dir)


def read_input_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()
