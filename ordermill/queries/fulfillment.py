"""Fulfillment queries: facts, order-shipment join audits, service levels and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import fulfillment
from ordermill.plans.lake_care import BACKFILLED_FACTS, backfill_facts
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import bronze, facts, create_store, read_shipments

_FIRST_SHIPMENTS = f"""{sql.EVENTS}, {sql.SHIPPED},
firsts AS (
    SELECT *, (SELECT min(shipped_ts) FROM shipped WHERE placed_event_id = o.event_id AND shipped_ts >= o.event_ts)
        AS shipped_ts
    FROM events o)"""


def fulfillment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fulfillment facts table from the full history in batch.

    Returns one row for each pair of an order row and a shipment that references it within two minutes.
    """
    table = create_store(spark, "lake").table(BACKFILLED_FACTS)
    backfill_facts(bronze(spark, data_dir), read_shipments(spark, data_dir), table)
    return table.read()


FULFILLMENT_BACKFILL_SQL = f"WITH {sql.FACTS} SELECT * FROM facts"


def shipment_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every shipment and unshipped order, including those dropped by the two-minute interval join.

    A shipment's status is ``matched``, ``early``, ``too_late``, ``bad_time`` or ``no_order``. Orders that no
    shipment references are ``unshipped``.
    """
    return fulfillment.match_audit(
        bronze(spark, data_dir), read_shipments(spark, data_dir)
    )


SHIPMENT_MATCH_AUDIT_SQL = f"""
WITH {sql.EVENTS}, {sql.SHIPPED}
SELECT coalesce(s.placed_event_id, o.event_id) AS placed_event_id, s.event_id AS shipped_event_id, event_date,
    CASE WHEN s.event_id IS NULL THEN 'unshipped' WHEN o.event_id IS NULL THEN 'no_order'
        WHEN shipped_ts IS NULL THEN 'bad_time' WHEN shipped_ts < event_ts THEN 'early'
        WHEN {sql.SHIPPED_IN_TIME} THEN 'matched' ELSE 'too_late' END AS status,
    epoch_us(shipped_ts) - epoch_us(event_ts) AS delay_micros
FROM (SELECT DISTINCT * FROM shipped) s FULL JOIN events o ON s.placed_event_id = o.event_id"""


def fulfillment_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and unshipped order counts and the exact median and p95 delay by day and priority.

    Unlike the mart, this counts each order once, using its first shipment regardless of delay.
    """
    return fulfillment.service_levels(
        bronze(spark, data_dir), read_shipments(spark, data_dir)
    )


FULFILLMENT_SERVICE_LEVELS_SQL = f"""
WITH {_FIRST_SHIPMENTS}
SELECT event_date, order_priority, count(*) AS order_count, count(*) FILTER (s <= 30) AS within_30,
    count(*) FILTER (s <= 120) AS within_120, count(*) - count(s) AS unshipped,
    list(s ORDER BY s NULLS LAST)[(count(s) + 1) // 2] AS median_seconds,
    list(s ORDER BY s NULLS LAST)[(95 * count(s) + 99) // 100] AS p95_seconds
FROM (SELECT *, {sql.FULFILLMENT_SECONDS} AS s FROM firsts) GROUP BY event_date, order_priority"""


def approx_fulfillment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 fulfillment time by region and channel from a histogram with one-second buckets."""
    return fulfillment.compute_fulfillment_quantiles(facts(spark, data_dir))


APPROX_FULFILLMENT_QUANTILES_SQL = f"""
WITH {sql.FACTS}
SELECT region, sales_channel, n AS fact_count, s[(50 * n + 99) // 100] AS p50_seconds,
    s[(90 * n + 99) // 100] AS p90_seconds, s[(99 * n + 99) // 100] AS p99_seconds
FROM (SELECT region, sales_channel, count(*) AS n, list_sort(list(fulfillment_seconds)) AS s FROM facts GROUP BY ALL)"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of placed but unshipped orders by region and minute.

    Only minutes in which an order opens or closes produce a row. Orders that never ship remain open.
    """
    return fulfillment.open_backlog(
        bronze(spark, data_dir), read_shipments(spark, data_dir)
    )


OPEN_ORDER_BACKLOG_SQL = f"""
WITH {_FIRST_SHIPMENTS},
moves AS (
    SELECT region, date_trunc('minute', event_ts) AS minute_start, 1 AS step FROM firsts
    UNION ALL SELECT region, date_trunc('minute', shipped_ts), -1 FROM firsts WHERE shipped_ts IS NOT NULL)
SELECT region, minute_start, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (PARTITION BY region ORDER BY minute_start))::BIGINT AS open_orders
FROM moves GROUP BY region, minute_start"""


def order_id_match_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false matches that replays would cause if ``order_id`` were the shipment join key.

    Returns true and false match counts for each ``order_id`` with at least one false match.
    """
    return fulfillment.order_id_ambiguity(
        bronze(spark, data_dir), read_shipments(spark, data_dir)
    )


ORDER_ID_MATCH_AMBIGUITY_SQL = f"""
WITH {sql.EVENTS}, {sql.SHIPPED}
SELECT o.order_id, count(*) FILTER (s.placed_event_id = o.event_id) AS true_pairs,
    count(*) FILTER (s.placed_event_id != o.event_id) AS false_pairs
FROM events o JOIN (SELECT DISTINCT * FROM shipped) s ON s.order_id = o.order_id AND {sql.SHIPPED_IN_TIME}
GROUP BY ALL HAVING false_pairs > 0"""
