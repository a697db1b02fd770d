"""The marts: daily sales, margin and fulfillment totals.

Four of them are roll-ups of the same additive totals, so a full rebuild scans history a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, try_divide, when

from ordermill.functions.columns import first_match
from ordermill.functions.money import money_sum
from ordermill.model.tables import (
    CHANNEL_PERFORMANCE,
    FULFILLMENT_DAYS,
    FULFILLMENT_TIME,
    MONEY,
    MONEY_TOTAL,
    PROFIT_MARGIN,
    REGIONAL_SALES,
    TOP_ITEMS,
    TableSpec,
)
from ordermill.operators.copies import deduplicate_events, weight
from ordermill.operators.gate import DEFAULT_VALIDATOR, OrderValidator
from ordermill.operators.table_checks import diff_by_key

SALES_MARTS = (REGIONAL_SALES, TOP_ITEMS, PROFIT_MARGIN, CHANNEL_PERFORMANCE)
_SHARED_GRAIN = tuple(dict.fromkeys(name for mart in SALES_MARTS for name in mart.key))

_AMOUNT_COLUMNS = ("total_revenue", "total_cost", "total_profit")


def _aggregate_orders(orders: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Orders, units and exact amounts per ``grain``. Totals that nothing uses later are never computed."""
    return orders.groupBy(*grain).agg(
        F.count("*").alias("order_count"),
        F.sum("units_sold").alias("total_units_sold"),
        *(money_sum(amount).alias(amount) for amount in _AMOUNT_COLUMNS),
    )


def _sales_measures() -> list[Column]:
    """Every measure of a sales mart, as an aggregate over order totals. What overflows its column is null."""
    amounts = {amount: F.sum(amount).try_cast(MONEY) for amount in _AMOUNT_COLUMNS}
    orders = F.sum("order_count")
    revenue = amounts["total_revenue"]
    margin = F.round(try_divide(amounts["total_profit"], revenue), 5) * 100
    return [
        *(total.alias(name) for name, total in amounts.items()),
        orders.alias("order_count"),
        F.sum("total_units_sold").alias("total_units_sold"),
        margin.try_cast(PROFIT_MARGIN.columns["profit_margin_pct"]).alias(
            "profit_margin_pct"
        ),
        (revenue / orders).cast(MONEY).alias("avg_order_value"),
    ]


def build_sales_mart(orders: DataFrame, mart: TableSpec) -> DataFrame:
    """One of ``SALES_MARTS``, with a single shuffle."""
    return (
        _aggregate_orders(orders, mart.key)
        .groupBy(*mart.key)
        .agg(*_sales_measures())
        .select(*mart.columns)
    )


def build_all_sales_marts(orders: DataFrame) -> DataFrame:
    """The rows of all ``SALES_MARTS`` from one scan, each with the name of its ``mart``."""

    def grouping_id(mart: TableSpec) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(_SHARED_GRAIN))
            if name not in mart.key
        )

    name = first_match(
        (mart.name, F.grouping_id() == grouping_id(mart)) for mart in SALES_MARTS
    )
    keys = [list(mart.key) for mart in SALES_MARTS]
    totals = _aggregate_orders(orders, _SHARED_GRAIN)
    return totals.groupingSets(keys, *_SHARED_GRAIN).agg(
        name.alias("mart"), *_sales_measures()
    )


def _duration_measures(rows: DataFrame, length: Column, unit: str) -> list[Column]:
    count = F.sum(weight(rows))
    return [
        (F.sum(length * weight(rows)) / count).alias(f"avg_fulfillment_{unit}"),
        F.min(length).alias(f"min_fulfillment_{unit}"),
        F.max(length).alias(f"max_fulfillment_{unit}"),
        count.alias("order_count"),
    ]


def build_fulfillment_time_mart(facts: DataFrame) -> DataFrame:
    """Observed seconds from order to shipment, per day, region and channel."""
    measures = _duration_measures(facts, col("fulfillment_seconds"), "seconds")
    return facts.groupBy(*FULFILLMENT_TIME.key).agg(*measures)


def build_fulfillment_days_mart(orders: DataFrame) -> DataFrame:
    """Days between the dates that orders state, leaving out those that claim to ship before being placed."""
    measures = _duration_measures(
        orders, datediff("ship_date", "order_date").cast("bigint"), "days"
    )
    return (
        orders.filter("ship_date >= order_date")
        .groupBy(*FULFILLMENT_DAYS.key)
        .agg(*measures)
    )


def drop_null_keys(rows: DataFrame, table: TableSpec) -> DataFrame:
    """The rows that a serving table can hold: those without a null in its key."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in table.key))


def build_regional_rollup(orders: DataFrame) -> DataFrame:
    """All-time sales per country, per region and overall, each line with its share of the line above."""
    per_order = orders.groupBy("region", "country", "order_id").agg(
        F.count("*").alias("rows"), money_sum("total_revenue").alias("revenue")
    )
    lines = per_order.rollup("region", "country").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END"
        ).alias("grain"),
        F.sum("rows").alias("order_count"),
        count_distinct("order_id").alias("distinct_orders"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    )
    siblings = Window.partitionBy("grain", expr("IF(grain = 'country', region, NULL)"))
    share = try_divide(
        col("total_revenue").cast("double"), F.sum("total_revenue").over(siblings)
    )
    return lines.select(
        "grain",
        "region",
        "country",
        "order_count",
        "distinct_orders",
        "total_revenue",
        when(col("grain") != "all", share).alias("revenue_share"),
    )


def compute_cleanup_diff(
    orders: DataFrame, gate: OrderValidator = DEFAULT_VALIDATOR
) -> DataFrame:
    """The rows of the regional mart that would change if history lost its repeats and its faulty orders."""
    key = REGIONAL_SALES.key

    def version(rows: DataFrame) -> DataFrame:
        revenue = money_sum("total_revenue", MONEY).alias("revenue")
        return rows.groupBy(*key).agg(F.count("*").alias("order_count"), revenue)

    clean = deduplicate_events(
        orders.filter(gate.history_fault().isNull()), *key, "total_revenue"
    )
    return diff_by_key(version(orders), version(clean), key)
