"""Row-level order validation. Rules are evaluated in order, so a rejected order has exactly one reason.

The same rules apply to log records, JSON drafts, dead letters and historical data, in both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from ordermill.functions.columns import first_match
from ordermill.model.events import (
    DATE_FIELDS,
    ORDER_EVENT,
    QUANTITY_FIELDS,
    REQUIRED_FIELDS,
    EventSchema,
)
from ordermill.operators.events import to_bronze, with_event, with_event_ts

VALID = "valid"

_VALIDATED_FIELDS = ("event_time", *DATE_FIELDS, *QUANTITY_FIELDS)

Rule = tuple[str, Column]


@dataclass(frozen=True)
class OrderValidator:
    """Validates orders against the accepted schemas and value limits. All limits are inclusive."""

    schemas: tuple[EventSchema, ...] = (ORDER_EVENT,)
    max_units_sold: int = 100_000
    max_unit_price: float = 10_000
    max_total_revenue: float = 100_000_000
    # Revenue may differ from units * price by the relative tolerance of that product plus the absolute tolerance.
    relative_tolerance: float = 0.01
    absolute_tolerance: float = 0.01

    def value_rules(self) -> list[Rule]:
        """Return the value checks that a schema cannot enforce. NaN exceeds every limit; nulls fail none of these."""
        units = col("units_sold")
        price = col("unit_price")
        revenue = col("total_revenue")
        is_outlier = (
            (units > self.max_units_sold)
            | (price > self.max_unit_price)
            | (revenue > self.max_total_revenue)
        )
        tolerance = (
            F.abs(units * price) * self.relative_tolerance + self.absolute_tolerance
        )
        return [
            *((f"negative_value:{name}", col(name) < 0) for name in QUANTITY_FIELDS),
            ("extreme_outlier_numeric", is_outlier),
            ("revenue_quantity_mismatch", F.abs(revenue - units * price) > tolerance),
            ("invalid_date_order", col("order_date") > col("ship_date")),
        ]

    def judge_events(self, events: DataFrame, structural_error: Column) -> DataFrame:
        """Validate events, adding ``event_ts`` and ``dlq_reason``, which is null for a valid order.

        ``structural_error`` is the row's decoding or schema error, if any. It takes precedence over the rules.
        """
        rules = [*self.value_rules(), ("invalid_timestamp", isnull("event_ts"))]
        return with_event_ts(events).withColumn(
            "dlq_reason", coalesce(structural_error, first_match(rules))
        )

    def judge_log(
        self, log: DataFrame, keep: Iterable[str] = ORDER_EVENT.fields
    ) -> DataFrame:
        """Decode and validate log records, adding ``dlq_reason``, the validated fields and the fields in ``keep``."""
        selected_fields = {*_VALIDATED_FIELDS, *keep}
        field_names = [
            name for name in self.schemas[0].fields if name in selected_fields
        ]
        events = with_event(log, self.schemas, field_names).select(
            *log.columns, "event.*"
        )
        return self.judge_events(events, when(isnull("event_time"), "malformed_bytes"))

    def valid_orders(
        self, log: DataFrame, keep: Iterable[str] = ORDER_EVENT.fields
    ) -> DataFrame:
        """Return the valid records as bronze rows, keeping their log partition, offset and timestamp."""
        return get_valid_orders(
            self.judge_log(log, keep), "log_partition", "log_offset", "log_ts"
        )

    def history_fault(self) -> Column:
        """Return a stored order's rejection reason, or null. Unlike encoded messages, stored rows can hold nulls."""
        null_rules = [(f"null_field:{name}", isnull(name)) for name in REQUIRED_FIELDS]
        return first_match([*null_rules, *self.value_rules()])


DEFAULT_VALIDATOR = OrderValidator()


def get_valid_orders(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid orders as bronze rows, with ``passthrough_cols`` first."""
    return to_bronze(validated.filter(isnull("dlq_reason")), *passthrough_cols)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rows that have a ``dlq_reason``, unchanged."""
    return validated.filter(isnotnull("dlq_reason"))


def validation_outcome() -> Column:
    """Return ``dlq_reason``, or ``VALID`` if it is null."""
    return coalesce("dlq_reason", lit(VALID))
