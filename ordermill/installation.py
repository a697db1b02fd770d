"""Deployment configuration: the locations of logs, lakes and stores, loaded from a TOML file.

Only ``root`` is required; unspecified locations default to its subdirectories. See
``examples/production.toml`` for all settings. ``${NAME}`` in a string expands to that environment variable,
which keeps passwords out of the file.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from ordermill.model.events import (
    DEAD_LETTERS_TOPIC,
    ORDER_EVENT,
    ORDERS_TOPIC,
    SHIPMENTS_TOPIC,
    SHIPPED_EVENT,
    EventSchema,
)
from ordermill.model.tables import DEAD_LETTERS, LIVE_METRICS, ORDER_LOG, SHIPMENT_LOG
from ordermill.operators.gate import OrderValidator
from ordermill.plans.lake_care import CompactedCopy
from ordermill.sources.catalog import CatalogStore
from ordermill.sources.filesystem import Folder
from ordermill.sources.folders import FolderStore
from ordermill.sources.jdbc import JdbcStore
from ordermill.sources.logs import FileLog, KafkaLog, Log
from ordermill.sources.stores import Store
from ordermill.streaming.orders_job import JobLocations, OrdersJob

# Default topic and table spec for each log.
_LOGS = {
    "orders": (ORDERS_TOPIC, ORDER_LOG),
    "shipments": (SHIPMENTS_TOPIC, SHIPMENT_LOG),
    "dead_letters": (DEAD_LETTERS_TOPIC, DEAD_LETTERS),
}
_STORES = ("serving", "snapshot", "warehouse")
_SCHEMAS = ("orders", "shipments")

Section = Mapping[str, Any]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    return Template(value).substitute(os.environ) if isinstance(value, str) else value


def _load_event_schema(section: Section) -> EventSchema:
    return EventSchema.from_avro(section["id"], Path(section["file"]).read_text())


@dataclass(frozen=True)
class Installation:
    """Parsed config sections, with factory methods for the logs, stores and validator they define."""

    spark: SparkSession
    root: str
    site: str = "main"
    join_lanes: int = 1
    logs: Mapping[str, Section] = field(default_factory=dict, repr=False)
    stores: Mapping[str, Section] = field(default_factory=dict, repr=False)
    schemas: Section = field(default_factory=dict)
    limits: Section = field(default_factory=dict)

    def __post_init__(self) -> None:
        for configured, allowed in (
            (self.logs, _LOGS),
            (self.stores, _STORES),
            (self.schemas, _SCHEMAS),
        ):
            if unknown := set(configured) - set(allowed):
                raise ValueError(
                    f"unknown sections {sorted(unknown)}; expected some of {list(allowed)}"
                )

    @classmethod
    def load(cls, spark: SparkSession, config_path: str) -> Installation:
        return cls(
            spark, **_expand_env_vars(tomllib.loads(Path(config_path).read_text()))
        )

    def log(self, name: str) -> Log:
        """Return a Kafka log if the section sets ``servers``, otherwise a Parquet file log."""
        topic, spec = _LOGS[name]
        section = {"topic": topic, "spec": spec, **self.logs.get(name, {})}
        if "servers" in section:
            return KafkaLog(**section)
        if "path" not in section:
            # A stream needs its source directory to exist, even if no producer has written to it yet.
            section["path"] = f"{self.root}/logs/{name}"
            Folder(self.spark, section["path"]).create()
        return FileLog(**section)

    def store(self, name: str) -> Store:
        """Return a JDBC store if the section sets ``url``, a catalog store if it sets ``database``, else a folder store."""
        section = self.stores.get(name, {"root": f"{self.root}/{name}"})
        if "url" in section:
            return JdbcStore(self.spark, **section)
        if "database" in section:
            return CatalogStore(self.spark, **section)
        return FolderStore(self.spark, **section)

    def folders(self, name: str) -> FolderStore:
        """Return the store for a subdirectory of the root, such as reports."""
        return FolderStore(self.spark, f"{self.root}/{name}")

    def places(self) -> JobLocations:
        """Return the streaming job's output locations, which the batch jobs read from."""
        live_table = self.store("serving").table(LIVE_METRICS)
        return replace(
            JobLocations.under(self.spark, self.root),
            dead_letters=self.log("dead_letters"),
            live=live_table,
        )

    def job(self) -> OrdersJob:
        logs = self.log("orders"), self.log("shipments")
        return OrdersJob(
            self.spark,
            *logs,
            self.places(),
            self.gate(),
            self.shipment_schema(),
            self.join_lanes,
        )

    def compacted_bronze(self) -> CompactedCopy:
        return CompactedCopy(self.places().bronze, self.folders("compacted"))

    def gate(self) -> OrderValidator:
        accepted_schemas = tuple(
            map(_load_event_schema, self.schemas.get("orders", ()))
        )
        return OrderValidator(schemas=accepted_schemas or (ORDER_EVENT,), **self.limits)

    def shipment_schema(self) -> EventSchema:
        return (
            _load_event_schema(self.schemas["shipments"])
            if "shipments" in self.schemas
            else SHIPPED_EVENT
        )
