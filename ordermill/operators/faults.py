"""Fault and delay injection for drills that verify downstream checks detect known problems.

All sampling is hash-based, so a drill produces the same events on every run and retry.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    overlay,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.columns import deterministic_uuid, once, stable_hash
from ordermill.functions.times import format_iso
from ordermill.model.events import ORDER_EVENT, QUANTITY_FIELDS, EventSchema
from ordermill.operators.events import with_message

NO_FAULT = "none"

# By default, a fault is injected into one in this many events.
FAULT_ODDS = 50

# The fault types that can be injected on the producer side.
FAULT_VARIANTS = (
    "negative_numeric",
    "invalid_date_order",
    "malformed_bytes",
    "extreme_outlier_numeric",
    "revenue_quantity_mismatch",
)

# Unrealistic values that still fit the field types, and the multiplier used for a revenue mismatch.
EXTREME_OUTLIER_VALUES = {
    "units_sold": 2_000_000_000,
    "unit_price": 1e9,
    "total_revenue": 1e12,
}
REVENUE_MISMATCH_FACTOR = 5

_MILLISECOND = timedelta(milliseconds=1)


class FaultDraw(NamedTuple):
    """Whether to corrupt an event, and integers that select the variant, field and header corruption by modulo."""

    spoiled: Column
    variant: Column
    field: Column
    damage: Column


def sample_faults(odds: int = FAULT_ODDS) -> FaultDraw:
    """Sample about one in ``odds`` events to corrupt. Each choice is a mixed-radix digit of the ``event_id`` hash."""
    event_hash = stable_hash("event_id")
    num_variants = len(FAULT_VARIANTS)
    selectors = (
        floor(event_hash / (odds * place_value))
        for place_value in (1, num_variants, num_variants * len(QUANTITY_FIELDS))
    )
    return FaultDraw(event_hash % odds == 0, *selectors)


def _pick(choices: tuple, selector_name: str) -> Column:
    return lit(list(choices))[expr(f"int(_draw.{selector_name} % {len(choices)})")]


def encode_with_faults(
    events: DataFrame, fault_draw: FaultDraw, schema: EventSchema = ORDER_EVENT
) -> DataFrame:
    """Encode order events, injecting faults into those selected by ``fault_draw``.

    Adds ``msg_key``, ``msg_value``, ``variant`` and ``effective``, which is false for no-ops such as swapping
    equal dates or negating zero. Each fault modifies only its target fields, or only the header.
    """
    draw_struct = struct(
        *(column.alias(name) for name, column in fault_draw._asdict().items())
    )
    tagged_events = events.withColumn("_draw", once(draw_struct)).withColumns(
        {
            "variant": when(
                col("_draw.spoiled"), _pick(FAULT_VARIANTS, "variant")
            ).otherwise(NO_FAULT),
            "_field": _pick(QUANTITY_FIELDS, "field"),
        }
    )

    variant = col("variant")
    swap_dates = variant == "invalid_date_order"
    fault_exprs = {
        "order_date": when(swap_dates, col("ship_date")),
        "ship_date": when(swap_dates, col("order_date")),
    }
    for name in QUANTITY_FIELDS:
        field_variant = when(col("_field") == name, variant)
        negated = when(
            (field_variant == "negative_numeric") & (col(name) >= 0), -F.abs(name)
        )
        fault_exprs[name] = negated.when(
            field_variant == "extreme_outlier_numeric", EXTREME_OUTLIER_VALUES[name]
        )
    inflated_revenue = F.round(
        col("unit_price") * col("units_sold") * REVENUE_MISMATCH_FACTOR, 2
    )
    fault_exprs["total_revenue"] = fault_exprs["total_revenue"].when(
        variant == "revenue_quantity_mismatch", inflated_revenue
    )
    updated_fields = {
        name: value.otherwise(col(name)) for name, value in fault_exprs.items()
    }

    corrupt_header = variant == "malformed_bytes"
    is_effective = corrupt_header | (
        struct(*updated_fields.values()) != struct(*updated_fields)
    )
    encoded = with_message(
        tagged_events.withColumns({**updated_fields, "effective": is_effective}), schema
    )
    # Either an invalid magic byte or an unregistered schema ID.
    invalid_header = _pick((b"\xff", b"\x00\xff\xff\xff\xff"), "damage")
    msg_value = overlay(
        "msg_value", when(corrupt_header, invalid_header).otherwise(lit(b"")), 1
    )
    return encoded.withColumn("msg_value", once(msg_value)).drop("_draw", "_field")


def add_random_delay(
    timestamp_col: str, random_value: Column, min_delay: timedelta, max_delay: timedelta
) -> Column:
    """Add a whole-millisecond delay to ``timestamp_col``, sampled uniformly from the range using ``random_value``."""
    delay_ms = (
        random_value % ((max_delay - min_delay) // _MILLISECOND + 1)
        + min_delay // _MILLISECOND
    )
    return timestamp_micros(unix_micros(timestamp_col) + delay_ms * 1000)


def simulate_shipments(
    orders: DataFrame, min_delay: timedelta, max_delay: timedelta
) -> DataFrame:
    """Generate one shipment event per order row, with a delay derived from the hash of its ``event_id``."""
    shipped_ts = add_random_delay(
        "event_ts", stable_hash("event_id"), min_delay, max_delay
    )
    return orders.select(
        deterministic_uuid(lit("shipped"), col("event_id")).alias("event_id"),
        col("event_id").alias("placed_event_id"),
        "order_id",
        format_iso(shipped_ts).alias("shipped_at"),
    )


def corrupt_two_events(
    orders: DataFrame, negative_price_id: str, null_region_id: str
) -> DataFrame:
    """Set ``unit_price`` to -50 for event ``negative_price_id`` and ``region`` to null for event ``null_region_id``."""
    return orders.withColumns(
        {
            "unit_price": when(col("event_id") == negative_price_id, -50.0).otherwise(
                col("unit_price")
            ),
            "region": when(col("event_id") != null_region_id, col("region")),
        }
    )
