"""Windowed order aggregations. Each function accepts a batch DataFrame or a watermarked stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from ordermill.functions.columns import union_all
from ordermill.functions.money import money_sum
from ordermill.functions.times import MINUTE, format_duration, period_start
from ordermill.model.tables import LIVE_METRICS, MONEY, TableSpec
from ordermill.operators.gate import VALID, validation_outcome
from ordermill.operators.table_checks import diff_by_key

# Order columns required for minute totals, in addition to the event time.
LIVE_FIELDS = ("region", "sales_channel", "total_revenue")

SLIDING_TOTALS = TableSpec(
    "sliding_totals",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "region": "string",
        "order_count": "bigint",
        "revenue": MONEY,
    },
    key=("window_start", "region"),
    daily_by="window_start",
)
OUTCOME_COUNTS = TableSpec(
    "outcome_counts",
    {"window_start": "timestamp", "outcome": "string", "records": "bigint"},
    key=("window_start", "outcome"),
    daily_by="window_start",
)


def _aggregate_by_window(
    orders: DataFrame, window: Column, table: TableSpec
) -> DataFrame:
    dimensions = [name for name in table.key if name != "window_start"]
    revenue = money_sum("total_revenue", table.columns["revenue"])
    totals = orders.groupBy(window, *dimensions).agg(
        count("*").alias("order_count"), revenue.alias("revenue")
    )
    return totals.selectExpr(
        "window.start window_start",
        "window.end window_end",
        *dimensions,
        "order_count",
        "revenue",
    )


def drop_null_live_keys(orders: DataFrame) -> DataFrame:
    """Drop orders with a null region or sales channel, since both are key columns of the live table."""
    return orders.filter("region IS NOT NULL AND sales_channel IS NOT NULL")


def compute_minute_totals(orders: DataFrame) -> DataFrame:
    """Compute the live table's order count and revenue per minute, region and sales channel."""
    return _aggregate_by_window(
        drop_null_live_keys(orders),
        F.window("event_ts", format_duration(MINUTE)),
        LIVE_METRICS,
    )


def compute_sliding_totals(
    orders: DataFrame, duration: timedelta = 30 * MINUTE, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute order count and revenue per region over sliding windows. Null regions form their own group."""
    return _aggregate_by_window(
        orders,
        F.window("event_ts", format_duration(duration), format_duration(slide)),
        SLIDING_TOTALS,
    )


def recompute_affected_minute_totals(
    orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Recompute full totals for the keys affected by ``new_orders``, which ``orders`` must already include.

    The scan skips orders before the earliest affected minute.
    """
    minute = period_start("event_ts", MINUTE).alias("window_start")
    affected_keys = new_orders.select(minute, "region", "sales_channel").distinct()
    candidates = orders.filter(
        col("event_ts") >= affected_keys.agg(F.min("window_start")).scalar()
    )
    return LIVE_METRICS.conform(
        compute_minute_totals(candidates).join(
            affected_keys, list(LIVE_METRICS.key), "left_semi"
        )
    )


def count_dropped_late_orders(stream_totals: DataFrame, input_count: int) -> DataFrame:
    """Return one row with the number of orders read by the stream, retained in the live table, and dropped."""
    retained_count = zeroifnull(F.sum("order_count"))
    counts = stream_totals.select(
        lit(input_count).alias("seen_orders"), retained_count.alias("kept_orders")
    )
    return counts.withColumn("dropped_orders", expr("seen_orders - kept_orders"))


def reconcile_order_counts(
    stream_totals: DataFrame, batch_totals: DataFrame
) -> DataFrame:
    """Return the keys whose order count differs between the streaming live table and a batch recount from bronze."""
    changes = diff_by_key(
        stream_totals.drop("window_end"),
        batch_totals.drop("window_end"),
        LIVE_METRICS.key,
    )
    revenue = {
        side: f"IF({side}_order_count IS NULL, 0, {side}_revenue)"
        for side in ("old", "new")
    }
    return changes.selectExpr(
        *LIVE_METRICS.key,
        "zeroifnull(old_order_count) AS speed_count",
        "zeroifnull(new_order_count) AS batch_count",
        f"CAST({revenue['new']} - {revenue['old']} AS {MONEY}) AS missing_revenue",
    ).filter("speed_count != batch_count")


def count_outcomes(validated: DataFrame, duration: timedelta = 5 * MINUTE) -> DataFrame:
    """Count log records per arrival-time window and validation outcome."""
    counts = validated.groupBy(
        F.window("log_ts", format_duration(duration)),
        validation_outcome().alias("outcome"),
    ).count()
    return counts.selectExpr("window.start window_start", "outcome", "count records")


def compute_reject_rates(counts: DataFrame) -> DataFrame:
    """Compute the reject rate and most frequent reject reason for each window of :func:`count_outcomes`."""
    is_reject = col("outcome") != VALID
    reject_count = F.sum(when(is_reject, col("records")).otherwise(0))
    top_reason = F.min(when(is_reject, struct(-col("records"), "outcome")))
    return counts.groupBy("window_start").agg(
        F.sum("records").alias("records"),
        reject_count.alias("rejected"),
        (reject_count / F.sum("records")).alias("reject_rate"),
        top_reason["outcome"].alias("top_reason"),
    )
