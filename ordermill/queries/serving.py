"""Queries for the live metrics table, dashboard views over it and the marts, and downstream exports."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ordermill.functions.columns import union_all
from ordermill.functions.times import timestamp_literal
from ordermill.model.tables import (
    CHANNEL_PERFORMANCE,
    FULFILLMENT_TIME,
    LIVE_METRICS,
    PROFIT_MARGIN,
    REGIONAL_SALES,
    TOP_ITEMS,
    TableSpec,
)
from ordermill.operators import serving
from ordermill.operators.gate import DEFAULT_VALIDATOR
from ordermill.operators.live import (
    LIVE_FIELDS,
    compute_minute_totals,
    drop_null_live_keys,
)
from ordermill.operators.marts import (
    build_fulfillment_time_mart,
    build_sales_mart,
    drop_null_keys,
)
from ordermill.plans import dashboard, export
from ordermill.plans.live_table import compute_changed_totals, upsert_totals
from ordermill.plans.marts import rebuild_marts
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import RUN_TIME, bronze, facts, create_store, order_log
from ordermill.session import run_concurrently
from ordermill.sources.workspace import new_work_dir

logger = logging.getLogger(__name__)

# Union of the columns across all marts.
_MART_COLUMNS = (
    "event_date region country item_type sales_channel order_priority order_count total_units_sold total_revenue "
    "total_cost total_profit profit_margin_pct avg_order_value avg_fulfillment_seconds min_fulfillment_seconds "
    "max_fulfillment_seconds"
).split()

_RECENT = f"{sql.LIVE_TOTALS}, recent AS (SELECT * FROM live WHERE window_start >= {sql.NOW} - INTERVAL 30 MINUTE)"


def _is_recent(as_of: datetime) -> Column:
    return col("event_ts") >= timestamp_literal(as_of - serving.LIVE_LOOKBACK)


def _compute_recent_minute_totals(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Compute per-minute totals for the lookback window, filtering first so the scan skips older orders."""
    return compute_minute_totals(bronze(spark, data_dir).filter(_is_recent(as_of)))


def _build_serving_mart(
    spark: SparkSession, data_dir: str, mart: TableSpec
) -> DataFrame:
    return drop_null_keys(build_sales_mart(bronze(spark, data_dir), mart), mart)


def _ranking_sql(mart: str, label: str) -> str:
    return f"""
    WITH {sql.ALL_MART_ROWS}
    SELECT {label}, sum(total_revenue)::DECIMAL(38,2) AS total_revenue,
        row_number() OVER (ORDER BY sum(total_revenue) DESC NULLS LAST, {label})::INT AS rank_no
    FROM mart_rows WHERE mart = '{mart}' AND NOT null_key GROUP BY {label}"""


def live_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire live table from bronze in batch.

    Unlike the streaming job, this includes late-arriving orders.
    """
    return create_store(spark, "live").save(
        LIVE_METRICS, compute_minute_totals(bronze(spark, data_dir))
    )


LIVE_METRICS_BACKFILL_SQL = sql.minute_totals("bronze_orders")


def live_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals from the order log into a backfilled live table and return each key's merge action.

    Keys with new orders are fully recomputed and marked ``updated`` or ``inserted``; the rest are marked ``kept``.
    """
    bronze_df = bronze(spark, data_dir)
    live_table = create_store(spark, "live").table(LIVE_METRICS)
    incoming_df = DEFAULT_VALIDATOR.valid_orders(
        order_log(data_dir).read(spark), keep=("event_id", *LIVE_FIELDS)
    )
    _, totals_df = run_concurrently(
        spark,
        lambda: live_table.replace(compute_minute_totals(bronze_df)),
        lambda: compute_changed_totals(incoming_df, bronze_df),
    )
    return upsert_totals(totals_df, live_table)


_MERGE_ACTION = """
CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action"""
LIVE_METRICS_UPSERT_SQL = (
    f"WITH {sql.BRONZE_AND_NEW} {sql.minute_totals('combined', _MERGE_ACTION)}"
)


def live_recent_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return per-minute totals for the last 30 minutes, newest first."""
    return serving.get_recent_windows(
        _compute_recent_minute_totals(spark, data_dir, as_of), as_of
    )


LIVE_RECENT_WINDOWS_SQL = f"""
WITH {_RECENT} SELECT *, dense_rank() OVER (ORDER BY window_start DESC)::INT AS recency_rank FROM recent"""


def live_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the order count, revenue and window count for the last 30 minutes, plus the all-time order count."""
    older_df = drop_null_live_keys(bronze(spark, data_dir)).filter(~_is_recent(as_of))
    # Older orders only contribute to the all-time count, so aggregate them into a single row.
    totals_df = union_all(
        [
            _compute_recent_minute_totals(spark, data_dir, as_of),
            older_df.agg(count("*").alias("order_count")),
        ]
    )
    return serving.compute_headline_metrics(totals_df, as_of)


LIVE_KPIS_SQL = f"""
WITH {_RECENT}
SELECT coalesce(sum(order_count), 0)::BIGINT AS recent_orders,
    coalesce(sum(revenue), 0)::DECIMAL(38,2) AS recent_revenue, count(DISTINCT window_start) AS windows_shown,
    (SELECT coalesce(sum(order_count), 0)::BIGINT FROM live) AS all_time_orders
FROM recent"""


def live_revenue_by_region(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return per-minute revenue for the last 30 minutes, pivoted by region."""
    return serving.revenue_by_region(
        _compute_recent_minute_totals(spark, data_dir, as_of), as_of
    )


LIVE_REVENUE_BY_REGION_SQL = f"""
WITH {_RECENT}
SELECT window_start,
    coalesce(sum(revenue) FILTER (region = 'Asia'), 0) AS asia,
    coalesce(sum(revenue) FILTER (region = 'Australia and Oceania'), 0) AS australia_and_oceania,
    coalesce(sum(revenue) FILTER (region = 'Central America and the Caribbean'), 0)
        AS central_america_and_the_caribbean,
    coalesce(sum(revenue) FILTER (region = 'Europe'), 0) AS europe,
    coalesce(sum(revenue) FILTER (region = 'Middle East and North Africa'), 0) AS middle_east_and_north_africa,
    coalesce(sum(revenue) FILTER (region = 'North America'), 0) AS north_america,
    coalesce(sum(revenue) FILTER (region = 'Sub-Saharan Africa'), 0) AS sub_saharan_africa,
    coalesce(sum(revenue) FILTER (region NOT IN ({sql.KNOWN_REGIONS})), 0) AS other_regions
FROM recent GROUP BY window_start"""


def live_orders_by_channel(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the order count per sales channel for the last 30 minutes."""
    return serving.orders_by_channel(
        _compute_recent_minute_totals(spark, data_dir, as_of), as_of
    )


LIVE_ORDERS_BY_CHANNEL_SQL = f"""
WITH {_RECENT} SELECT sales_channel, sum(order_count)::BIGINT AS order_count FROM recent GROUP BY ALL"""


def serve_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by all-time revenue."""
    return serving.rank_by_revenue(
        _build_serving_mart(spark, data_dir, REGIONAL_SALES), "region"
    )


SERVE_REGION_REVENUE_SQL = _ranking_sql("regional_sales", "region")


def serve_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales channels by all-time revenue."""
    return serving.rank_by_revenue(
        _build_serving_mart(spark, data_dir, CHANNEL_PERFORMANCE), "sales_channel"
    )


SERVE_CHANNEL_REVENUE_SQL = _ranking_sql("channel_performance", "sales_channel")


def serve_top_items(
    spark: SparkSession, data_dir: str, top: int = serving.TOP_ITEMS_SHOWN
) -> DataFrame:
    """Return the ``top`` item types by all-time revenue (ten by default)."""
    return serving.rank_by_revenue(
        _build_serving_mart(spark, data_dir, TOP_ITEMS), "item_type", top
    )


SERVE_TOP_ITEMS_SQL = f"{_ranking_sql('top_items', 'item_type')} QUALIFY rank_no <= 10"


def serve_fulfillment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fulfillment seconds per region, as both a mean of daily means and an order-weighted mean.

    The mean of means weights low- and high-volume days equally; the weighted mean shows the resulting bias.
    """
    return serving.mean_fulfillment(
        drop_null_keys(
            build_fulfillment_time_mart(facts(spark, data_dir)), FULFILLMENT_TIME
        )
    )


SERVE_FULFILLMENT_MEAN_SQL = f"""
WITH {sql.BUILT_MARTS}
SELECT region, avg(avg_fulfillment_seconds) AS mean_of_means,
    (SELECT avg(fulfillment_seconds) FROM facts WHERE region = m.region AND sales_channel IS NOT NULL)
        AS weighted_mean,
    count(*) AS mart_rows
FROM fulfillment_time m WHERE region IS NOT NULL AND sales_channel IS NOT NULL GROUP BY region"""


def serve_margin_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily profit margin per item type."""
    return serving.mean_margin(_build_serving_mart(spark, data_dir, PROFIT_MARGIN))


SERVE_MARGIN_MEAN_SQL = f"""
WITH {sql.BUILT_MARTS}
SELECT item_type, avg(profit_margin_pct)::DOUBLE AS mean_margin_pct, count(profit_margin_pct) AS margin_rows
FROM profit_margin WHERE item_type IS NOT NULL AND sales_channel IS NOT NULL GROUP BY ALL"""


def serve_mart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dashboard's five published marts, ranking each mart's rows by date, newest first.

    Columns missing from a mart are filled with nulls. Empty marts are logged as having no data yet.
    """
    mart_store = create_store(spark, "marts")
    rebuild_marts(bronze(spark, data_dir), facts(spark, data_dir), mart_store)
    tables = dashboard.read_mart_tables(mart_store)
    for name, mart_df in tables.items():
        if mart_df.isEmpty():
            logger.info("%s has no data yet", name)
    return serving.union_marts(tables).select("mart", *_MART_COLUMNS, "recency_rank")


SERVE_MART_TABLES_SQL = f"""
WITH {sql.ALL_MART_ROWS}
SELECT mart, {", ".join(_MART_COLUMNS)},
    dense_rank() OVER (PARTITION BY mart ORDER BY event_date DESC)::INT AS recency_rank
FROM mart_rows WHERE NOT null_key"""


def export_marts_to_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Export the published marts to dated directories, load them into a warehouse, and compute control totals.

    Returns the row count, order count and revenue per mart and date, read back from the warehouse.
    """
    mart_store = create_store(spark, "marts")
    warehouse = create_store(spark, "warehouse")
    rebuild_marts(bronze(spark, data_dir), facts(spark, data_dir), mart_store)
    export.export_marts(
        spark, mart_store, new_work_dir(spark, "exports"), warehouse, as_of.date()
    )
    totals_df = export.compute_warehouse_totals(warehouse, as_of.date())
    return totals_df.withColumnsRenamed(
        {"row_count": "loaded_rows", "revenue": "total_revenue"}
    )


EXPORT_MARTS_TO_WAREHOUSE_SQL = f"""
WITH {sql.ALL_MART_ROWS}
SELECT mart, event_date::VARCHAR AS event_date, 'marts_export/' || mart || '/2026-03-22' AS export_folder,
    count(*) AS loaded_rows, sum(order_count)::BIGINT AS order_count, sum(total_revenue) AS total_revenue
FROM mart_rows WHERE NOT null_key GROUP BY ALL"""


def sync_serving_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Sync the marts and the last 24 hours of the live table to a snapshot store, and compute control totals.

    Returns the row count, order count and revenue per table, read back from the snapshot store.
    """
    source = create_store(spark, "serving")
    target = create_store(spark, "snapshot")
    bronze_df = bronze(spark, data_dir)
    run_concurrently(
        spark,
        lambda: source.table(LIVE_METRICS).replace(compute_minute_totals(bronze_df)),
        lambda: rebuild_marts(bronze_df, facts(spark, data_dir), source),
    )
    export.sync_snapshot(spark, source, target, as_of)
    return export.compute_store_totals(target).withColumnRenamed(
        "row_count", "synced_rows"
    )


SYNC_SERVING_SNAPSHOT_SQL = f"""
WITH {sql.ALL_MART_ROWS}, {sql.LIVE_TOTALS}
SELECT mart AS table_name, count(event_date) AS synced_rows, sum(order_count)::BIGINT AS order_count,
    sum(total_revenue) AS revenue
FROM mart_names LEFT JOIN (SELECT * FROM mart_rows WHERE NOT null_key) USING (mart) GROUP BY mart
UNION ALL
SELECT 'live_order_metrics', count(*), sum(order_count)::BIGINT, sum(revenue)
FROM live WHERE window_start >= {sql.NOW} - INTERVAL 24 HOUR"""
