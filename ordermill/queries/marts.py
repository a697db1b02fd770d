"""Data mart queries, and reports that validate or compare the marts.

Marts read bronze without cleaning it: duplicate and invalid rows are included, dimension values are matched exactly,
and nulls form their own group. Amounts are rounded to cents before they are summed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.functions.times import date_literal
from ordermill.model.tables import (
    BRONZE_ORDERS,
    CHANNEL_PERFORMANCE,
    FULFILLMENT_DAYS,
    FULFILLMENT_TIME,
    MARTS,
    PROFIT_MARGIN,
    REGIONAL_SALES,
    TOP_ITEMS,
    TableSpec,
)
from ordermill.operators import marts
from ordermill.operators.gate import DEFAULT_VALIDATOR
from ordermill.plans.marts import (
    add_orders_and_refresh,
    build_marts,
    check_keys,
    check_rebuild_idempotence,
)
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import bronze, facts, create_store, order_log
from ordermill.session import run_concurrently


def _stored_sales_mart(
    spark: SparkSession, data_dir: str, mart: TableSpec
) -> DataFrame:
    return create_store(spark, "marts").save(
        mart, marts.build_sales_mart(bronze(spark, data_dir), mart)
    )


def mart_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily orders, units, revenue and profit per region and country."""
    return _stored_sales_mart(spark, data_dir, REGIONAL_SALES)


MART_REGIONAL_SALES_SQL = f"WITH {sql.BUILT_MARTS} SELECT * FROM regional_sales"


def mart_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily orders, units, revenue and profit for every item type."""
    return _stored_sales_mart(spark, data_dir, TOP_ITEMS)


MART_TOP_ITEMS_SQL = f"WITH {sql.BUILT_MARTS} SELECT * FROM top_items"


def mart_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily revenue, cost, profit and margin per item type and channel.

    The margin is total profit as a percentage of total revenue. It is null if there is no revenue or its absolute
    value exceeds 999.999.
    """
    return _stored_sales_mart(spark, data_dir, PROFIT_MARGIN)


MART_PROFIT_MARGIN_SQL = f"WITH {sql.BUILT_MARTS} SELECT * FROM profit_margin"


def mart_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily orders, revenue and average order value per channel and priority.

    Orders with missing or invalid revenue are still included in the denominator of the average.
    """
    return _stored_sales_mart(spark, data_dir, CHANNEL_PERFORMANCE)


MART_CHANNEL_PERFORMANCE_SQL = (
    f"WITH {sql.BUILT_MARTS} SELECT * FROM channel_performance"
)


def mart_fulfillment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the observed order-to-shipment time in seconds per day, region and channel.

    Only shipments within two minutes of the order are included. An order with two shipments is counted twice.
    """
    return create_store(spark, "marts").save(
        FULFILLMENT_TIME, marts.build_fulfillment_time_mart(facts(spark, data_dir))
    )


MART_FULFILLMENT_TIME_SQL = f"WITH {sql.BUILT_MARTS} SELECT * FROM fulfillment_time"


def mart_fulfillment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the days from ``order_date`` to ``ship_date`` per day, region and channel."""
    return create_store(spark, "marts").save(
        FULFILLMENT_DAYS, marts.build_fulfillment_days_mart(bronze(spark, data_dir))
    )


MART_FULFILLMENT_DAYS_SQL = """
SELECT event_date, region, sales_channel, avg(ship_date - order_date) AS avg_fulfillment_days,
    min(ship_date - order_date) AS min_fulfillment_days, max(ship_date - order_date) AS max_fulfillment_days,
    count(*) AS order_count
FROM bronze_orders WHERE ship_date >= order_date GROUP BY ALL"""


def mart_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts and run not-null and uniqueness tests on their keys.

    Returns the stored report, with the number of failures per mart and test.
    """
    built_marts = build_marts(bronze(spark, data_dir), facts(spark, data_dir))
    result = check_keys(built_marts, create_store(spark, "reports"))
    return result.report.select("mart", "test_name", "mart_rows", "failures", "success")


_KEY_TESTS = [
    f"SELECT '{mart.name}', 'not_null:{key}', count(*), count(*) - count({key}) FROM {mart.name}"
    for mart in MARTS
    for key in mart.key
] + [
    f"SELECT '{mart.name}', 'unique', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1) "
    f"FROM (SELECT count(*) AS n FROM {mart.name} GROUP BY {', '.join(mart.key)})"
    for mart in MARTS
]
MART_KEY_TESTS_SQL = f"""
WITH {sql.BUILT_MARTS}, tests(mart, test_name, mart_rows, failures) AS ({" UNION ALL ".join(_KEY_TESTS)})
SELECT *, failures = 0 AS success FROM tests"""


def mart_rebuild_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all marts twice from the same input to check that rebuilds are idempotent.

    Returns, per mart, the row count of each version and the number of rows found in only that version.
    """
    return check_rebuild_idempotence(
        bronze(spark, data_dir), facts(spark, data_dir), create_store(spark, "marts")
    )


MART_REBUILD_IDEMPOTENCE_SQL = f"""
WITH {sql.ALL_MART_ROWS}
SELECT mart, count(*) FILTER (NOT null_key) AS first_rows, count(*) FILTER (NOT null_key) AS second_rows,
    0::BIGINT AS only_first, 0::BIGINT AS only_second, true AS identical
FROM mart_names LEFT JOIN mart_rows USING (mart) GROUP BY mart"""


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders from the log to bronze and rebuild only the affected date partitions of the regional mart.

    Late orders can also affect older partitions. Returns the full mart, with rebuilt dates flagged as ``refreshed``.
    """
    store = create_store(spark, "refresh")
    bronze_table = store.table(BRONZE_ORDERS)
    mart_table = store.table(replace(REGIONAL_SALES, daily_by="event_date"))
    run_concurrently(
        spark,
        lambda: bronze_table.replace(bronze(spark, data_dir)),
        lambda: mart_table.replace(
            marts.build_sales_mart(bronze(spark, data_dir), REGIONAL_SALES)
        ),
    )
    refreshed_dates = add_orders_and_refresh(
        DEFAULT_VALIDATOR.valid_orders(order_log(data_dir).read(spark)),
        bronze_table,
        mart_table,
    )
    return mart_table.read().withColumn(
        "refreshed",
        col("event_date").isin([date_literal(day) for day in refreshed_dates]),
    )


MART_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.BRONZE_AND_NEW}
SELECT event_date, region, country, {sql.SALES_MEASURES},
    event_date IN (SELECT event_date FROM combined WHERE is_new) AS refreshed
FROM combined GROUP BY event_date, region, country"""


def mart_cleanup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional mart rows that would change if duplicate and invalid records were removed from bronze.

    Each row has the old and new order count and revenue, so the impact can be reviewed before running a cleanup.
    """
    return marts.compute_cleanup_diff(bronze(spark, data_dir))


MART_CLEANUP_DIFF_SQL = f"""
WITH {sql.REVALIDATED_ORDERS},
a AS (SELECT event_date, region, country, {sql.SALES_MEASURES} FROM bronze_orders GROUP BY ALL),
b AS (
    SELECT event_date, region, country, {sql.SALES_MEASURES}
    FROM (SELECT DISTINCT ON (event_id) * FROM regated WHERE reason IS NULL) GROUP BY ALL)
SELECT a.event_date, a.region, a.country, if(b.order_count IS NULL, 'removed', 'changed') AS change_kind,
    a.order_count AS old_order_count, b.order_count AS new_order_count,
    a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
FROM a LEFT JOIN b ON a.event_date = b.event_date
    AND a.region IS NOT DISTINCT FROM b.region AND a.country IS NOT DISTINCT FROM b.country
WHERE a.order_count IS DISTINCT FROM b.order_count OR a.total_revenue IS DISTINCT FROM b.total_revenue"""


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time sales per country with region subtotals, a grand total and each row's revenue share."""
    return marts.build_regional_rollup(bronze(spark, data_dir))


REGIONAL_SALES_ROLLUP_SQL = f"""
WITH lines AS (
    SELECT ['country', 'region', NULL, 'all'][grouping(region, country) + 1] AS grain, region, country,
        count(*) AS order_count, count(DISTINCT order_id) AS distinct_orders,
        {sql.total("total_revenue", 38)} AS total_revenue
    FROM bronze_orders GROUP BY ROLLUP (region, country) HAVING count(*) > 0)
SELECT line.*, line.total_revenue::DOUBLE / nullif(above.total_revenue, 0)::DOUBLE AS revenue_share
FROM lines line LEFT JOIN lines above
    ON (line.grain = 'region' AND above.grain = 'all')
    OR (line.grain = 'country' AND above.grain = 'region' AND line.region IS NOT DISTINCT FROM above.region)"""
