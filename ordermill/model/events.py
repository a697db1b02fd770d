"""Event wire schemas and the allowed values of categorical fields."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

ORDERS_TOPIC = "orders"
SHIPMENTS_TOPIC = "order_shipped"
DEAD_LETTERS_TOPIC = "orders_dlq"

# Allowed values for a valid order. Matching is exact.
REGIONS = (
    "Asia",
    "Australia and Oceania",
    "Central America and the Caribbean",
    "Europe",
    "Middle East and North Africa",
    "North America",
    "Sub-Saharan Africa",
)
SALES_CHANNELS = ("Offline", "Online")
ORDER_PRIORITIES = ("C", "H", "L", "M")

# Required order fields, and the subset that must be non-negative.
REQUIRED_FIELDS = ("order_id", "region", "units_sold", "unit_price", "total_revenue")
QUANTITY_FIELDS = ("units_sold", "unit_price", "total_revenue")

# Supported Avro field types. These have the same names in Spark SQL.
FIELD_TYPES = ("string", "int", "long", "double")


@dataclass(frozen=True)
class EventSchema:
    """A flat record schema: required fields in wire order, plus the schema id used in the message header."""

    schema_id: int
    fields: Mapping[str, str]

    def __post_init__(self) -> None:
        unsupported = {
            name: dtype
            for name, dtype in self.fields.items()
            if dtype not in FIELD_TYPES
        }
        if unsupported:
            raise ValueError(
                f"event fields must be one of {FIELD_TYPES}, got {unsupported}"
            )

    @classmethod
    def from_avro(cls, schema_id: int, schema_json: str) -> EventSchema:
        """Parse an Avro record schema, as stored in an ``.avsc`` file or a schema registry."""
        return cls(
            schema_id,
            {
                field["name"]: field["type"]
                for field in json.loads(schema_json)["fields"]
            },
        )

    @property
    def header(self) -> bytes:
        """The five-byte message header: a zero magic byte followed by the big-endian schema id."""
        return b"\x00" + self.schema_id.to_bytes(4, "big")


ORDER_EVENT = EventSchema(
    schema_id=1,
    fields={
        "event_id": "string",
        "event_time": "string",
        "order_id": "long",
        "region": "string",
        "country": "string",
        "item_type": "string",
        "sales_channel": "string",
        "order_priority": "string",
        "order_date": "string",
        "ship_date": "string",
        "units_sold": "int",
        "unit_price": "double",
        "unit_cost": "double",
        "total_revenue": "double",
        "total_cost": "double",
        "total_profit": "double",
    },
)

# Fields serialized as yyyy-MM-dd strings and stored as dates.
DATE_FIELDS = ("order_date", "ship_date")

# Newer producers append one string field, which no job uses yet.
EXTENDED_ORDER_EVENT = EventSchema(
    schema_id=3, fields={**ORDER_EVENT.fields, "extension": "string"}
)

SHIPPED_EVENT = EventSchema(
    schema_id=2,
    fields={
        "event_id": "string",
        "placed_event_id": "string",
        "order_id": "long",
        "shipped_at": "string",
    },
)
