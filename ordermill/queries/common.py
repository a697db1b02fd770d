"""Shared query helpers: the default run time, input readers and output store creation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.events import ORDERS_TOPIC, SHIPMENTS_TOPIC
from ordermill.model.tables import (
    BRONZE_ORDERS,
    ORDER_LOG,
    SHIPMENT_LOG,
    SHIPPED_EVENTS,
)
from ordermill.operators.fulfillment import match_shipments
from ordermill.sources.datasets import read_table, table_path
from ordermill.sources.folders import FolderStore
from ordermill.sources.logs import FileLog
from ordermill.sources.workspace import new_work_dir

# Queries never filter on wall-clock time. Those that need the current time take ``as_of``, which defaults to this.
RUN_TIME = datetime(2026, 3, 22, 22, tzinfo=timezone.utc)
HISTORY_START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def create_store(spark: SparkSession, purpose: str) -> FolderStore:
    """Create an empty store in the shared directory for a single run's tables."""
    return FolderStore(spark, new_work_dir(spark, purpose))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BRONZE_ORDERS)


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHIPPED_EVENTS)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fulfillment facts over the full stored history."""
    return match_shipments(bronze(spark, data_dir), read_shipments(spark, data_dir))


def order_log(data_dir: str) -> FileLog:
    return FileLog(table_path(data_dir, ORDER_LOG), ORDERS_TOPIC)


def shipment_log(data_dir: str) -> FileLog:
    return FileLog(table_path(data_dir, SHIPMENT_LOG), SHIPMENTS_TOPIC, SHIPMENT_LOG)
