"""Alerts for orders that are not shipped within the maximum delay.

A stream-stream outer join would keep every shipment in state and match it with every duplicate of its order.
Checking whether *any* shipment is on time needs only two timestamps, so this uses a windowed aggregation instead,
which partially aggregates rows before the shuffle however many refer to the same order.

Windows are ``2 * max_delay`` long and slide by ``max_delay``. An order belongs to the window whose first half
contains it::

    | first half            | second half           |
            order ...................... order + max_delay

An order is shipped on time if the last shipment in the first half is at or after the order, or if the first
shipment in the second half is at or before the deadline.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    ifnull,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.columns import union_all
from ordermill.functions.times import (
    MINUTE,
    format_duration,
    to_micros,
    shift_timestamp,
)
from ordermill.model.tables import TableSpec
from ordermill.operators.events import with_shipped_ts
from ordermill.operators.fulfillment import MAX_SHIPMENT_DELAY
from ordermill.sources.stores import Table
from ordermill.streaming.event_time import EVENT_TIME_SHIFT, with_shifted_watermark
from ordermill.streaming.runtime import CURRENT_WATERMARK_SETTINGS, Output
from ordermill.streaming.sinks import append_to_folder, upsert_into

# An alert is written, at the latest, once event time on both streams has advanced this far past the order.
ALERT_WAIT = 5 * MINUTE

UNSHIPPED_ALERTS = TableSpec(
    "unshipped_alerts",
    {
        "event_id": "string",
        "order_id": "bigint",
        "region": "string",
        "order_priority": "string",
        "event_ts": "timestamp",
        "due_ts": "timestamp",
    },
)

# The latest event time seen on each of the two streams.
LATEST_EVENT_TIMES = TableSpec(
    "newest_times", {"of_orders": "boolean", "newest": "timestamp"}, key=("of_orders",)
)


def _prepare_streams(
    orders: DataFrame, shipments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    order_struct = struct("event_ts", "order_id", "region", "order_priority").alias(
        "order"
    )
    order_events = orders.select("event_id", col("event_ts").alias("at"), order_struct)
    return (
        order_events,
        with_shipped_ts(shipments)
        .selectExpr("placed_event_id AS event_id", "shipped_ts AS at")
        .dropna(),
    )


def unshipped_alerts_output(
    orders: DataFrame,
    shipments: DataFrame,
    path: str,
    max_delay: timedelta = MAX_SHIPMENT_DELAY,
    alert_wait: timedelta = ALERT_WAIT,
) -> Output:
    """Build an output with one alert per order not shipped within ``max_delay``.

    The watermark delay is ``alert_wait`` minus the window duration. Spark checkpoints only the global watermark,
    so after a restart alerts resume once both streams have received data.
    """
    if alert_wait < 2 * max_delay:
        raise ValueError("the wait for an alert must be at least twice the bound")
    # Each stream has its own watermark, so a window stays open until the slower stream has passed it.
    events = union_all(
        with_shifted_watermark(df, "at", alert_wait - 2 * max_delay)
        for df in _prepare_streams(orders, shipments)
    )

    event_time = timestamp_micros(col("micros") - to_micros(EVENT_TIME_SHIFT))
    is_shipment = isnull("order")
    in_first_half = event_time < shift_timestamp(
        "window.start", max_delay - EVENT_TIME_SHIFT
    )
    shipped_in_time = expr(
        "last_of_first_half >= event_ts OR first_of_second_half <= due_ts"
    )
    window = F.window("at", format_duration(2 * max_delay), format_duration(max_delay))
    alerts = (
        events.select("event_id", "order", window, unix_micros("at").alias("micros"))
        .filter(is_shipment | in_first_half)
        .groupBy("window", "event_id")
        .agg(
            first("order", ignorenulls=True).alias("order"),
            F.max(when(is_shipment & in_first_half, event_time)).alias(
                "last_of_first_half"
            ),
            F.min(when(~in_first_half, event_time)).alias("first_of_second_half"),
        )
        .select(
            "*", "order.*", shift_timestamp("order.event_ts", max_delay).alias("due_ts")
        )
        .filter(isnotnull("order") & ~ifnull(shipped_in_time, lit(False)))
    )
    writer = append_to_folder(alerts, path, UNSHIPPED_ALERTS)
    return Output(
        UNSHIPPED_ALERTS.name,
        writer,
        settings=CURRENT_WATERMARK_SETTINGS,
        state_per_event=True,
        emits_on_watermark=True,
    )


def latest_event_times_output(
    orders: DataFrame, shipments: DataFrame, table: Table
) -> Output:
    """Build an output that upserts each stream's latest event time, so it survives restarts and runs with no data."""
    table.ensure()
    by_stream = union_all(_prepare_streams(orders, shipments)).groupBy(
        isnotnull("order").alias("of_orders")
    )
    return Output(
        LATEST_EVENT_TIMES.name,
        upsert_into(by_stream.agg(F.max("at").alias("newest")), table),
    )


def get_due_alerts(
    alerts: DataFrame, latest_event_times: DataFrame, alert_wait: timedelta = ALERT_WAIT
) -> DataFrame:
    """Return the stored alerts for which ``alert_wait`` has fully elapsed on both streams.

    Windows close at discrete intervals, so alerts for more recent orders may be incomplete.
    """
    cutoff_ts = latest_event_times.agg(when(count("*") == 2, F.min("newest"))).scalar()
    return alerts.filter(shift_timestamp("event_ts", alert_wait) <= cutoff_ts)
