"""Streaming outputs that upsert windowed aggregates into a keyed table.

Totals are partially aggregated within each task before the shuffle, so a high-volume region does not cause
skew. Once a window ends ``lateness`` before the maximum event time seen, its state is evicted and any further
rows for it are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ordermill.functions.times import MINUTE
from ordermill.operators.gate import DEFAULT_VALIDATOR, OrderValidator
from ordermill.operators.live import (
    LIVE_FIELDS,
    compute_minute_totals,
    count_outcomes,
    compute_sliding_totals,
)
from ordermill.sources.stores import Table
from ordermill.streaming.event_time import restore_event_times, with_shifted_watermark
from ordermill.streaming.runtime import CURRENT_WATERMARK_SETTINGS, Output
from ordermill.streaming.sinks import upsert_into

LIVE_OUTPUT = "live_metrics"
WINDOW_LATENESS = MINUTE
REFRESH_INTERVAL = "10 seconds"

# Name of the observation that counts input orders in the live output's progress reports. Spark counts late
# rows after partial aggregation, so its own metric does not show how many orders were dropped.
ORDERS_SEEN = "orders_seen"


def _totals_output(name: str, totals: DataFrame, table: Table) -> Output:
    table.ensure()
    totals = restore_event_times(
        totals,
        *(
            col_name
            for col_name in ("window_start", "window_end")
            if col_name in totals.columns
        ),
    )
    return Output(
        name, upsert_into(totals, table), REFRESH_INTERVAL, CURRENT_WATERMARK_SETTINGS
    )


def live_metrics_output(
    orders: DataFrame, table: Table, lateness: timedelta = WINDOW_LATENESS
) -> Output:
    """Build an output of order counts and revenue per minute, region and channel."""
    observed_orders = orders.select("event_ts", *LIVE_FIELDS).observe(
        ORDERS_SEEN, count("*").alias("orders")
    )
    totals = compute_minute_totals(
        with_shifted_watermark(observed_orders, "event_ts", lateness)
    )
    return _totals_output(LIVE_OUTPUT, totals, table)


def sliding_totals_output(
    orders: DataFrame, table: Table, lateness: timedelta = WINDOW_LATENESS
) -> Output:
    """Build an output of order counts and revenue per region over 30-minute windows that slide every five minutes."""
    totals = compute_sliding_totals(
        with_shifted_watermark(orders, "event_ts", lateness)
    )
    return _totals_output("sliding_totals", totals, table)


def outcome_counts_output(
    order_log: DataFrame,
    table: Table,
    validator: OrderValidator = DEFAULT_VALIDATOR,
    lateness: timedelta = WINDOW_LATENESS,
) -> Output:
    """Build an output of record counts per five-minute window and validation outcome.

    Windows use arrival time, since a rejected record may have no event time.
    """
    validated_records = with_shifted_watermark(
        validator.judge_log(order_log, keep=()), "log_ts", lateness
    )
    return _totals_output("outcome_counts", count_outcomes(validated_records), table)
