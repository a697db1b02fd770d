"""Schemas, keys and partitioning of the tables shared between jobs.

A single spec drives table creation, the cast before each write, upserts, key tests and exports.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.events import DATE_FIELDS, ORDER_EVENT, SHIPPED_EVENT


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key, and the date or timestamp column used for daily partitioning."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    daily_by: str | None = None

    @classmethod
    def of(cls, name: str, df: DataFrame, daily_by: str | None = None) -> TableSpec:
        """Create a spec with the schema of ``df`` and no primary key."""
        return cls(name, dict(df.dtypes), daily_by=daily_by)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def extended(self, name: str, **columns: str) -> TableSpec:
        """Return a copy of this spec with a new name, adding or overriding the given columns."""
        return replace(self, name=name, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs)


MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# Logs

ORDER_LOG = TableSpec(
    "order_log",
    {
        "log_offset": "bigint",
        "log_partition": "int",
        "log_ts": "timestamp",
        "msg_key": "binary",
        "msg_value": "binary",
    },
)
SHIPMENT_LOG = ORDER_LOG.extended("shipment_log")
DEAD_LETTERS = ORDER_LOG.extended("dead_letters", msg_key="string", msg_value="string")

# Staging tables for unpublished orders

ORDER_CSV_LINES = TableSpec(
    "order_csv_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
DRAFT_EVENTS = TableSpec(
    "draft_events",
    {"draft_id": "bigint", "received_at": "timestamp", "payload": "string"},
)

# Data lake tables

BRONZE_ORDERS = TableSpec(
    "bronze_orders",
    {
        **ORDER_EVENT.fields,
        **dict.fromkeys(DATE_FIELDS, "date"),
        "event_ts": "timestamp",
        "event_date": "date",
    },
    daily_by="event_date",
)
SHIPPED_EVENTS = TableSpec("shipped_events", SHIPPED_EVENT.fields)
FULFILLMENT_FACTS = TableSpec(
    "fulfillment_facts",
    {
        "event_date": "date",
        "region": "string",
        "sales_channel": "string",
        "fulfillment_seconds": "bigint",
    },
    daily_by="event_date",
)

# Serving tables

LIVE_METRICS = TableSpec(
    "live_order_metrics",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "region": "string",
        "sales_channel": "string",
        "order_count": "bigint",
        "revenue": "decimal(15,2)",
    },
    key=("window_start", "region", "sales_channel"),
    daily_by="window_start",
)

_SALES_MEASURES = {
    "order_count": "bigint",
    "total_units_sold": "bigint",
    "total_revenue": MONEY,
    "total_profit": MONEY,
}
REGIONAL_SALES = TableSpec(
    "regional_sales",
    {"event_date": "date", "region": "string", "country": "string", **_SALES_MEASURES},
    key=("event_date", "region", "country"),
)
TOP_ITEMS = TableSpec(
    "top_items",
    {"event_date": "date", "item_type": "string", **_SALES_MEASURES},
    key=("event_date", "item_type"),
)
FULFILLMENT_TIME = TableSpec(
    "fulfillment_time",
    {
        "event_date": "date",
        "region": "string",
        "sales_channel": "string",
        "avg_fulfillment_seconds": "double",
        "min_fulfillment_seconds": "bigint",
        "max_fulfillment_seconds": "bigint",
        "order_count": "bigint",
    },
    key=("event_date", "region", "sales_channel"),
)
PROFIT_MARGIN = TableSpec(
    "profit_margin",
    {
        "event_date": "date",
        "item_type": "string",
        "sales_channel": "string",
        "total_revenue": MONEY,
        "total_cost": MONEY,
        "total_profit": MONEY,
        "profit_margin_pct": "decimal(6,3)",
    },
    key=("event_date", "item_type", "sales_channel"),
)
CHANNEL_PERFORMANCE = TableSpec(
    "channel_performance",
    {
        "event_date": "date",
        "sales_channel": "string",
        "order_priority": "string",
        "order_count": "bigint",
        "total_revenue": MONEY,
        "avg_order_value": MONEY,
    },
    key=("event_date", "sales_channel", "order_priority"),
)
FULFILLMENT_DAYS = TableSpec(
    "fulfillment_days",
    {
        "event_date": "date",
        "region": "string",
        "sales_channel": "string",
        "avg_fulfillment_days": "double",
        "min_fulfillment_days": "bigint",
        "max_fulfillment_days": "bigint",
        "order_count": "bigint",
    },
    key=("event_date", "region", "sales_channel"),
)

# The marts that the hourly job publishes.
MARTS = (
    REGIONAL_SALES,
    TOP_ITEMS,
    FULFILLMENT_TIME,
    PROFIT_MARGIN,
    CHANNEL_PERFORMANCE,
)

# Monitoring

OFFSET_SAMPLES = TableSpec(
    "offset_samples",
    {
        "site": "string",
        "topic": "string",
        "log_partition": "int",
        "sampled_at": "timestamp",
        "end_offset": "bigint",
    },
)
CHECKPOINT_FILES = TableSpec(
    "checkpoint_files",
    {
        "site": "string",
        "query_name": "string",
        "file_name": "string",
        "modified_at": "timestamp",
        "file_text": "string",
    },
)
BATCH_PROGRESS = TableSpec(
    "batch_progress",
    {
        "run_id": "string",
        "batch_id": "bigint",
        "site": "string",
        "query_name": "string",
        "started_at": "timestamp",
        "input_rows": "bigint",
        "durations": "struct<total_ms: bigint, write_ms: bigint>",
        "watermark_ts": "timestamp",
        "state_stores": "array<struct<store_name: string, rows_held: bigint, rows_dropped: bigint>>",
    },
    key=("run_id", "batch_id"),
    daily_by="started_at",
)
LAKE_FILES = TableSpec(
    "lake_files",
    {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "tail_bytes": "binary",
    },
)
COMMIT_FILES = TableSpec(
    "commit_files",
    {"file_path": "string", "modified_at": "timestamp", "file_text": "string"},
)
