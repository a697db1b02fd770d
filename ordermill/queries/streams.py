"""Streaming queries run over a backlog that is fully available at startup, so there is no late data.

Each query drains its streams into a fresh store, then reads back and returns the output.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.functions.columns import union_all
from ordermill.functions.times import HOUR
from ordermill.model.events import (
    EXTENDED_ORDER_EVENT,
    ORDER_EVENT,
    ORDER_PRIORITIES,
    SALES_CHANNELS,
)
from ordermill.model.tables import (
    BRONZE_ORDERS,
    DEAD_LETTERS,
    DRAFT_EVENTS,
    FULFILLMENT_FACTS,
    SHIPPED_EVENTS,
)
from ordermill.operators import live
from ordermill.operators.dead_letters import deduplicate_dead_letters, parse_envelopes
from ordermill.operators.events import SHIPMENT_OBSERVATION_NAME, decode_shipments
from ordermill.operators.gate import DEFAULT_VALIDATOR, VALID, OrderValidator
from ordermill.plans.catch_up import CatchUpJob
from ordermill.plans.recovery import MULTI_SCHEMA_VALIDATOR
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import create_store, order_log, shipment_log
from ordermill.sources.datasets import read_parquet, read_table, stream_table
from ordermill.sources.workspace import new_work_dir
from ordermill.streaming import alerts, ingest, joins, repeats, windows
from ordermill.streaming.orders_job import JobLocations, OrdersJob
from ordermill.streaming.progress import get_observed_values
from ordermill.streaming.runtime import drain

logger = logging.getLogger(__name__)


def _create_job_locations(spark: SparkSession) -> JobLocations:
    return JobLocations.under(spark, new_work_dir(spark, "stream"))


def stream_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job and reconcile its four sinks by day.

    Returns a row count and control total per sink and day: units sold for bronze, orders for the live table, raw
    bytes for dead letters and seconds for facts. The bronze and dead-letter row counts sum to that of the order log.
    """
    job = OrdersJob(
        spark, order_log(data_dir), shipment_log(data_dir), _create_job_locations(spark)
    )
    job.drain()
    return job.control_totals()


STREAM_ORDERS_JOB_SQL = f"""
WITH {sql.LOGGED_FACTS}
SELECT sink, sink_day, count(*) AS row_count, sum(amount)::BIGINT AS control_total
FROM (
    SELECT 'bronze' AS sink, event_date AS sink_day, units_sold AS amount FROM valid
    UNION ALL SELECT 'live_metrics', window_start::DATE, order_count FROM ({sql.minute_totals("valid")})
    UNION ALL SELECT 'fulfillment', event_date, fulfillment_seconds FROM facts
    UNION ALL
    SELECT 'dlq', log_ts::DATE, coalesce(octet_length(msg_value), 0) FROM gated WHERE dlq_reason IS NOT NULL)
GROUP BY ALL"""


def recovered_orders_catch_up(
    spark: SparkSession, data_dir: str, gate: OrderValidator = MULTI_SCHEMA_VALIDATOR
) -> DataFrame:
    """Run the streaming job, then accept the newer schema and backfill every table with the recovered orders.

    Orders are recovered from both the archived dead letters and the job's own, and admitted if they pass validation.
    Returns the admitted and refused counts per day and region, along with the bronze, live table and mart counts,
    which must match.
    """
    job = OrdersJob(
        spark, order_log(data_dir), shipment_log(data_dir), _create_job_locations(spark)
    )
    job.drain()
    catch_up = CatchUpJob(
        job, create_store(spark, "marts"), create_store(spark, "recovery")
    )
    catch_up.run(gate, [read_table(spark, data_dir, DEAD_LETTERS)]).raise_if_failed()
    return catch_up.summary()


RECOVERED_ORDERS_CATCH_UP_SQL = f"""
WITH {sql.VALIDATED_ORDERS}, {sql.LOGGED_SHIPMENTS}, {sql.PARSED_DEAD_LETTERS},
rejects AS (
    SELECT source_topic, source_partition, source_offset, msg_value FROM firsts
    UNION ALL
    SELECT 'orders', g.log_partition, g.log_offset, g.msg_value FROM gated g
    ANTI JOIN firsts f ON (f.source_topic, f.source_partition, f.source_offset) = ('orders', g.log_partition, g.log_offset)
    WHERE g.dlq_reason IS NOT NULL),
{sql.build_decode_ctes("older", "rejects", ORDER_EVENT)}, {sql.build_decode_ctes("newer", "rejects", EXTENDED_ORDER_EVENT)},
recovered AS (
    SELECT event_id, region, total_revenue, {sql.parse_timestamp("event_time")} AS event_ts,
        region IN ({sql.KNOWN_REGIONS}) AND sales_channel IN {SALES_CHANNELS} AND order_priority IN {ORDER_PRIORITIES}
            AND ({sql.parse_date("order_date")} IS NULL) = ({sql.parse_date("ship_date")} IS NULL) AS admitted
    FROM (SELECT * FROM older UNION ALL BY NAME SELECT * FROM newer)
    WHERE event_ts IS NOT NULL AND CASE {sql.VALUE_VALIDATION_CASES} END IS NULL),
known AS (
    SELECT *, admitted IS NOT false AS stored,
        (SELECT count(*) FROM logged_shipments s WHERE s.placed_event_id = o.event_id AND {sql.SHIPPED_IN_TIME}) AS facts
    FROM (SELECT * FROM recovered UNION ALL SELECT event_id, region, total_revenue, event_ts, NULL FROM valid) o)
SELECT event_ts::DATE AS event_date, region, count(*) FILTER (admitted) AS admitted_orders,
    count(*) FILTER (NOT admitted) AS refused_orders, count(*) FILTER (stored) AS bronze_rows,
    bronze_rows AS live_orders, bronze_rows AS mart_orders,
    {sql.total("if(stored, known.total_revenue, NULL)", 38)} AS total_revenue,
    sum(if(stored, facts, 0))::BIGINT AS fact_count
FROM known GROUP BY 1, 2"""


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the order log, and append the valid orders to bronze exactly once.

    Returns the bronze table. Late and duplicate orders are kept; only records that fail validation are rejected.
    """
    locations = _create_job_locations(spark)
    drain(
        spark,
        locations.checkpoints,
        ingest.bronze_output(order_log(data_dir).stream(spark), locations.bronze),
    )
    return read_parquet(spark, locations.bronze, BRONZE_ORDERS)


STREAM_BRONZE_INGEST_SQL = f"WITH {sql.VALIDATED_ORDERS} SELECT {sql.EVENT_FIELDS}, event_ts, event_date FROM valid"


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each rejected record to the dead-letter log with its rejection reason, source metadata and raw payload.

    Returns the parsed envelopes, deduplicated to one per rejected record.
    """
    locations = _create_job_locations(spark)
    log = order_log(data_dir)
    drain(
        spark,
        locations.checkpoints,
        ingest.dead_letter_output(log.stream(spark), log.topic, locations.dead_letters),
    )
    detail_columns = ("kafka_timestamp", "failed_at", "raw_value_base64")
    dlq_df = deduplicate_dead_letters(
        parse_envelopes(locations.dead_letters.read(spark)),
        "msg_key",
        "dlq_reason",
        *detail_columns,
    )
    return dlq_df.select(
        "source_partition",
        "source_offset",
        "msg_key",
        "dlq_reason",
        "source_topic",
        *detail_columns,
    )


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the order count and revenue per minute, region and channel in the live table.

    Each micro-batch overwrites the totals of the keys it changed, so the write is idempotent.
    """
    locations = _create_job_locations(spark)
    orders_df = DEFAULT_VALIDATOR.valid_orders(
        order_log(data_dir).stream(spark), keep=live.LIVE_FIELDS
    )
    drain(
        spark,
        locations.checkpoints,
        windows.live_metrics_output(orders_df, locations.live),
    )
    return locations.live.read()


STREAM_LIVE_METRICS_SQL = f"WITH {sql.VALIDATED_ORDERS} {sql.minute_totals('valid')}"


def stream_fulfillment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and shipment streams and write the fulfillment time of each match.

    A fact pairs a valid order with a shipment that references its ``event_id`` within two minutes.
    """
    locations = _create_job_locations(spark)
    orders_df = DEFAULT_VALIDATOR.valid_orders(
        order_log(data_dir).stream(spark), keep=joins.FACT_FIELDS
    )
    shipments_df = decode_shipments(shipment_log(data_dir).stream(spark))
    drain(
        spark,
        locations.checkpoints,
        joins.facts_output(
            joins.fulfillment_facts(orders_df, shipments_df), locations.facts
        ),
    )
    return read_parquet(spark, locations.facts, FULFILLMENT_FACTS)


STREAM_FULFILLMENT_FACTS_SQL = f"WITH {sql.LOGGED_FACTS} SELECT * FROM facts"


def decode_shipment_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shipment log into typed shipped events, counting the records that cannot be decoded."""
    root = new_work_dir(spark, "stream")
    output = ingest.shipments_output(
        shipment_log(data_dir).stream(spark), f"{root}/shipments"
    )
    progress = drain(
        spark, f"{root}/checkpoints", output, monitored=True
    ).take_progress()
    dropped, total = (
        sum(get_observed_values(progress, SHIPMENT_OBSERVATION_NAME, metric))
        for metric in ("dropped", "records")
    )
    logger.log(
        logging.WARNING if dropped else logging.INFO,
        "dropped %d of %d shipment records",
        dropped,
        total,
    )
    return read_parquet(spark, f"{root}/shipments", ingest.DECODED_SHIPMENTS)


DECODE_SHIPMENT_FRAMES_SQL = f"""
WITH {sql.LOGGED_SHIPMENTS}
SELECT log_partition, log_offset, event_id, placed_event_id, order_id, shipped_at, shipped_ts FROM logged_shipments"""


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON drafts through schema and order validation into bronze, quarantining rejected records.

    Returns each draft's outcome, plus a subset of the stored fields for valid drafts.
    """
    root = new_work_dir(spark, "stream")
    bronze_path = f"{root}/bronze"
    rejects_path = f"{root}/rejects"
    drafts_df = stream_table(spark, data_dir, DRAFT_EVENTS)
    drain(
        spark,
        f"{root}/checkpoints",
        *ingest.draft_ingest_outputs(drafts_df, bronze_path, rejects_path),
    )
    accepted_df = read_parquet(spark, bronze_path, ingest.ACCEPTED_DRAFTS).select(
        "draft_id",
        lit(VALID).alias("outcome"),
        "event_id",
        "event_ts",
        "country",
        "total_revenue",
    )
    rejected_df = read_parquet(spark, rejects_path, ingest.REJECTED_DRAFTS).selectExpr(
        "draft_id", "dlq_reason AS outcome"
    )
    return union_all([accepted_df, rejected_df])


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate and top rejection reason per five-minute window of arrival time."""
    store = create_store(spark, "stream")
    counts_table = store.table(live.OUTCOME_COUNTS)
    drain(
        spark,
        f"{store.root}/checkpoints",
        windows.outcome_counts_output(order_log(data_dir).stream(spark), counts_table),
    )
    return live.compute_reject_rates(counts_table.read())


STREAM_REJECT_RATE_SQL = f"""
WITH {sql.VALIDATED_ORDERS},
counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, log_ts) AS window_start, dlq_reason, count(*) AS n, count(dlq_reason) AS bad
    FROM gated GROUP BY ALL)
SELECT window_start, sum(n)::BIGINT AS records, sum(bad)::BIGINT AS rejected, sum(bad) / sum(n) AS reject_rate,
    first(dlq_reason ORDER BY bad DESC, dlq_reason) AS top_reason
FROM counts GROUP BY ALL"""


def stream_sliding_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the order count and revenue per region over 30-minute windows that slide every five minutes."""
    store = create_store(spark, "stream")
    table = store.table(live.SLIDING_TOTALS)
    orders_df = stream_table(spark, data_dir, BRONZE_ORDERS)
    drain(
        spark,
        f"{store.root}/checkpoints",
        windows.sliding_totals_output(orders_df, table),
    )
    return table.read()


STREAM_SLIDING_KPIS_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, region, count(*) AS order_count,
    {sql.total("total_revenue")} AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 30, 5))) AS window_start
    FROM bronze_orders)
GROUP BY ALL"""


def stream_dedup_orders(
    spark: SparkSession, data_dir: str, lateness: timedelta = HOUR
) -> DataFrame:
    """Deduplicate producer retries in the order stream so that each event is emitted once.

    The deduplication key is ``event_id`` alone. State is retained for ``lateness``.
    """
    locations = _create_job_locations(spark)
    orders_df = stream_table(spark, data_dir, BRONZE_ORDERS)
    drain(
        spark,
        locations.checkpoints,
        repeats.deduplicated_output(orders_df, locations.bronze, lateness),
    )
    return read_parquet(spark, locations.bronze, BRONZE_ORDERS)


STREAM_DEDUP_ORDERS_SQL = f"WITH {sql.EVENTS} SELECT * FROM events"


def stream_replay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producers stuck in a replay loop by finding bursts of the same ``order_id``.

    A burst is a session of at least three rows with no gap longer than ten minutes. Open sessions are included.
    """
    root = new_work_dir(spark, "stream")
    bursts_path = f"{root}/bursts"
    checkpoint_dir = f"{root}/checkpoints"
    drain(
        spark,
        checkpoint_dir,
        repeats.bursts_output(
            stream_table(spark, data_dir, BRONZE_ORDERS), bursts_path
        ),
    )
    return repeats.read_bursts(spark, bursts_path, checkpoint_dir)


STREAM_REPLAY_BURSTS_SQL = """
WITH starts AS (
    SELECT order_id, event_ts,
        coalesce(event_ts > lag(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) + INTERVAL 10 MINUTE, true)
            AS starts
    FROM bronze_orders WHERE order_id IS NOT NULL)
SELECT order_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS row_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY event_ts) AS burst FROM starts)
GROUP BY order_id, burst HAVING count(*) >= 3"""


def stream_unshipped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each order with no matching shipment within two minutes.

    Orders from the last five minutes of either stream are still pending and are excluded.
    """
    store = create_store(spark, "stream")
    streams = [
        stream_table(spark, data_dir, table)
        for table in (BRONZE_ORDERS, SHIPPED_EVENTS)
    ]
    path = f"{store.root}/alerts"
    latest_times_table = store.table(alerts.LATEST_EVENT_TIMES)
    outputs = alerts.unshipped_alerts_output(
        *streams, path
    ), alerts.latest_event_times_output(*streams, latest_times_table)
    drain(spark, f"{store.root}/checkpoints", *outputs)
    return alerts.get_due_alerts(
        read_parquet(spark, path, alerts.UNSHIPPED_ALERTS), latest_times_table.read()
    )


STREAM_UNSHIPPED_ALERTS_SQL = f"""
WITH {sql.EVENTS}, {sql.SHIPPED}
SELECT o.event_id, o.order_id, region, order_priority, event_ts, event_ts + INTERVAL 2 MINUTE AS due_ts
FROM events o ANTI JOIN shipped s ON s.placed_event_id = o.event_id AND {sql.SHIPPED_IN_TIME}
WHERE event_ts + INTERVAL 5 MINUTE <= (SELECT max(event_ts) FROM events)
    AND event_ts + INTERVAL 5 MINUTE <= (SELECT max(shipped_ts) FROM shipped)"""
