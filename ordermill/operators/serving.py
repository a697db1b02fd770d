"""Dashboard queries over the live table's recent windows and the marts.

The inputs are serving tables, whose size depends on time range and dimension cardinality rather than order
volume, so ranking their totals in an unpartitioned window is cheap.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.functions.columns import union_all
from ordermill.functions.times import timestamp_literal
from ordermill.model.events import REGIONS
from ordermill.model.tables import MONEY_TOTAL

LIVE_LOOKBACK = timedelta(minutes=30)
TOP_ITEMS_SHOWN = 10
OTHER_REGIONS = "other_regions"


def _is_recent(as_of: datetime, lookback: timedelta) -> Column:
    return col("window_start") >= timestamp_literal(as_of - lookback)


def _revenue_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("revenue")))).cast(MONEY_TOTAL)


def get_recent_windows(
    live_metrics: DataFrame, as_of: datetime, lookback: timedelta = LIVE_LOOKBACK
) -> DataFrame:
    """Return recent live table rows, newest first. Rows in the same minute share a ``recency_rank``."""
    rank = dense_rank().over(Window.orderBy(desc("window_start")))
    ranked = live_metrics.filter(_is_recent(as_of, lookback)).withColumn(
        "recency_rank", rank
    )
    return ranked.orderBy("recency_rank", "region", "sales_channel")


def compute_headline_metrics(
    live_metrics: DataFrame, as_of: datetime, lookback: timedelta = LIVE_LOOKBACK
) -> DataFrame:
    """Return one row with recent orders, revenue and window count, plus all-time orders, even for empty input."""
    is_recent = _is_recent(as_of, lookback)
    return live_metrics.agg(
        zeroifnull(F.sum(when(is_recent, col("order_count")))).alias("recent_orders"),
        _revenue_where(is_recent).alias("recent_revenue"),
        count_distinct(when(is_recent, col("window_start"))).alias("windows_shown"),
        zeroifnull(F.sum("order_count")).alias("all_time_orders"),
    )


def revenue_by_region(
    live_metrics: DataFrame, as_of: datetime, lookback: timedelta = LIVE_LOOKBACK
) -> DataFrame:
    """Pivot recent revenue per minute on a fixed list of regions, so that the output schema is stable."""
    region = col("region")
    conditions = {re.sub(r"\W+", "_", name.lower()): region == name for name in REGIONS}
    conditions[OTHER_REGIONS] = ~region.isin(*REGIONS)
    revenue_cols = (
        _revenue_where(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        live_metrics.filter(_is_recent(as_of, lookback))
        .groupBy("window_start")
        .agg(*revenue_cols)
    )


def orders_by_channel(
    live_metrics: DataFrame, as_of: datetime, lookback: timedelta = LIVE_LOOKBACK
) -> DataFrame:
    """Count recent orders per sales channel, including unknown channels."""
    recent_metrics = live_metrics.filter(_is_recent(as_of, lookback))
    return recent_metrics.groupBy("sales_channel").agg(
        F.sum("order_count").alias("order_count")
    )


def rank_by_revenue(
    mart: DataFrame, dimension: str, top_n: int | None = None
) -> DataFrame:
    """Rank the values of ``dimension`` by revenue across all dates, starting at 1 and breaking ties by name."""
    totals = mart.groupBy(dimension).agg(
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue")
    )
    sort_order = (desc_nulls_last("total_revenue"), asc(dimension))
    if top_n is not None:
        totals = totals.orderBy(*sort_order).limit(top_n)
    return totals.withColumn("rank_no", row_number().over(Window.orderBy(*sort_order)))


def mean_fulfillment(mart: DataFrame) -> DataFrame:
    """Average the mart's mean fulfillment seconds per region, unweighted and weighted by order count, slowest first."""
    avg_seconds = col("avg_fulfillment_seconds")
    order_count = col("order_count")
    means = mart.groupBy("region").agg(
        avg(avg_seconds).alias("mean_of_means"),
        (F.sum(avg_seconds * order_count) / F.sum(order_count)).alias("weighted_mean"),
        count("*").alias("mart_rows"),
    )
    return means.orderBy(desc("mean_of_means"), "region")


def mean_margin(mart: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the stored daily margins per item type, highest first."""
    margin_count = count("profit_margin_pct")
    means = mart.groupBy("item_type").agg(
        try_divide(F.sum("profit_margin_pct").cast("double"), margin_count).alias(
            "mean_margin_pct"
        ),
        margin_count.alias("margin_rows"),
    )
    return means.orderBy(desc_nulls_last("mean_margin_pct"), "item_type")


def union_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several marts, adding each row's ``mart`` name and the ``recency_rank`` of its date within that mart."""
    combined = union_all(
        table.withColumn("mart", lit(name)) for name, table in tables.items()
    )
    # Rank only the distinct dates to avoid processing a whole mart in a single task.
    rank = (
        row_number()
        .over(Window.partitionBy("mart").orderBy(desc("event_date")))
        .alias("recency_rank")
    )
    return combined.join(
        combined.select("mart", "event_date").distinct().select("*", rank),
        ["mart", "event_date"],
    )
