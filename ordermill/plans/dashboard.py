"""Dashboard queries against a serving store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ordermill.model.tables import (
    CHANNEL_PERFORMANCE,
    FULFILLMENT_TIME,
    LIVE_METRICS,
    MARTS,
    PROFIT_MARGIN,
    REGIONAL_SALES,
    TOP_ITEMS,
)
from ordermill.operators import serving
from ordermill.sources.stores import Store


def build_live_panels(store: Store, as_of: datetime) -> dict[str, DataFrame]:
    """Build the panels for the last 30 minutes, keyed by title. Only the all-time headline count scans the full table."""
    table = store.table(LIVE_METRICS)
    recent = table.read_since(as_of - serving.LIVE_LOOKBACK)
    return {
        "Headline figures": serving.compute_headline_metrics(table.read(), as_of),
        "Revenue per minute by region": serving.revenue_by_region(
            recent, as_of
        ).orderBy("window_start"),
        "Recent orders by channel": serving.orders_by_channel(recent, as_of),
        "Recent minutes": serving.get_recent_windows(recent, as_of),
    }


def build_mart_panels(store: Store) -> dict[str, DataFrame]:
    """Build one panel per mart, aggregated over all dates and keyed by title."""
    return {
        "Revenue by region": serving.rank_by_revenue(
            store.table(REGIONAL_SALES).read(), "region"
        ),
        "Top items": serving.rank_by_revenue(
            store.table(TOP_ITEMS).read(), "item_type", serving.TOP_ITEMS_SHOWN
        ),
        "Seconds to shipment by region": serving.mean_fulfillment(
            store.table(FULFILLMENT_TIME).read()
        ),
        "Margin by item": serving.mean_margin(store.table(PROFIT_MARGIN).read()),
        "Revenue by channel": serving.rank_by_revenue(
            store.table(CHANNEL_PERFORMANCE).read(), "sales_channel"
        ),
    }


def read_mart_tables(store: Store) -> dict[str, DataFrame]:
    """Read each mart in full, sorted by date descending and keyed by mart name."""
    return {
        mart.name: store.table(mart).read().orderBy(desc("event_date"), *mart.key[1:])
        for mart in MARTS
    }
