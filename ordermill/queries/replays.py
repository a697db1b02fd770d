"""Streaming queries that replay logs in batches to simulate late events and job restarts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from ordermill.functions.columns import union_all
from ordermill.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    period_number,
    period_start,
)
from ordermill.model.events import ORDERS_TOPIC, SHIPMENTS_TOPIC
from ordermill.model.tables import BATCH_PROGRESS
from ordermill.operators import live
from ordermill.operators.batch_health import extract_batch_metrics
from ordermill.operators.events import decode_shipments
from ordermill.operators.gate import DEFAULT_VALIDATOR
from ordermill.plans.lag_monitor import LagMonitor
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import create_store, order_log, shipment_log
from ordermill.sources.datasets import read_parquet
from ordermill.sources.logs import Log
from ordermill.sources.workspace import new_work_dir
from ordermill.streaming.joins import TRACED_FACTS, traced_facts_output
from ordermill.streaming.orders_job import JobLocations, OrdersJob
from ordermill.streaming.progress import HealthRecorder, get_observed_values
from ordermill.streaming.replay import LogReplay
from ordermill.streaming.runtime import TriggerMode, StreamingQueryGroup
from ordermill.streaming.windows import ORDERS_SEEN, live_metrics_output

logger = logging.getLogger(__name__)

# By default the replayed jobs are stopped around this time.
RESTART_TIME = datetime(2026, 3, 23, tzinfo=timezone.utc)


def _build_replay(spark: SparkSession, delivery: Column, *logs: Log) -> LogReplay:
    return LogReplay({log.topic: log.read(spark) for log in logs}, delivery)


def _build_hourly_replay(spark: SparkSession, *logs: Log) -> LogReplay:
    return _build_replay(spark, period_number("log_ts", HOUR), *logs)


def _build_bronze_and_live_job(spark: SparkSession, replay: LogReplay) -> OrdersJob:
    locations = JobLocations.under(
        spark, new_work_dir(spark, "stream"), keep_rejects=False
    )
    return OrdersJob(spark, replay.log(ORDERS_TOPIC), None, locations)


def _build_full_job(spark: SparkSession, replay: LogReplay) -> OrdersJob:
    locations = JobLocations.under(spark, new_work_dir(spark, "stream"))
    return OrdersJob(
        spark, replay.log(ORDERS_TOPIC), replay.log(SHIPMENTS_TOPIC), locations
    )


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live table from an hourly log replay and report the orders dropped by the watermark.

    An order is dropped if its one-minute window ended at least a minute before the latest event time in earlier
    batches. Returns the live table; the count of dropped orders is stored and logged.
    """
    replay = _build_hourly_replay(spark, order_log(data_dir))
    store = create_store(spark, "stream")
    locations = JobLocations.under(spark, store.root)
    orders_df = DEFAULT_VALIDATOR.valid_orders(
        replay.log(ORDERS_TOPIC).stream(spark), keep=live.LIVE_FIELDS
    )
    with StreamingQueryGroup(
        spark, locations.checkpoints, TriggerMode.ON_ARRIVAL, monitored=True
    ) as streams:
        streams.start([live_metrics_output(orders_df, locations.live)])
        replay.feed(streams)
    input_count = sum(
        get_observed_values(streams.take_progress(), ORDERS_SEEN, "orders")
    )
    dropped_count = (
        store.save(
            "late_drops",
            live.count_dropped_late_orders(locations.live.read(), input_count),
        )
        .first()
        .dropped_orders
    )
    logger.log(
        logging.WARNING if dropped_count else logging.INFO,
        "dropped %d of %d orders as late",
        dropped_count,
        input_count,
    )
    return locations.live.read()


STREAM_LATE_DROP_SQL = f"WITH {sql.DELIVERED_ORDERS} {sql.minute_totals('(FROM delivered WHERE NOT late)')}"


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live table against a batch aggregation of bronze to measure the impact of dropped late orders.

    The log is replayed in hourly batches. Returns only the keys whose counts differ, with the missing revenue.
    """
    replay = _build_hourly_replay(spark, order_log(data_dir))
    job = _build_bronze_and_live_job(spark, replay)
    with job.started(TriggerMode.ON_ARRIVAL) as streams:
        replay.feed(streams)
    return live.reconcile_order_counts(
        job.places.live.read(), live.compute_minute_totals(job.bronze())
    )


SPEED_BATCH_RECONCILIATION_SQL = f"""
WITH {sql.DELIVERED_ORDERS}
SELECT date_trunc('minute', event_ts) AS window_start, region, sales_channel,
    count(*) FILTER (NOT late) AS speed_count, count(*) AS batch_count,
    (sum({sql.cast_amount("total_revenue")}) FILTER (late))::DECIMAL(18,2) AS missing_revenue
FROM delivered GROUP BY ALL HAVING bool_or(late)"""


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_TIME + 30 * SECOND
) -> DataFrame:
    """Stop the job mid-window, restart it, and return per-minute order counts for each sink.

    The window that spans the restart shows that aggregation state is recovered. Any orders in bronze that are
    missing from the live table arrived late.
    """
    replay = _build_replay(
        spark, col("log_ts") >= timestamp_literal(stop_at), order_log(data_dir)
    )
    job = _build_bronze_and_live_job(spark, replay)
    with job.started(TriggerMode.ON_ARRIVAL) as streams:
        replay.feed(streams, before=1)
    live_at_stop_df = job.places.live.read()
    with job.started(TriggerMode.ON_ARRIVAL) as streams:
        replay.feed(streams)

    count_dfs = {
        "bronze_rows": job.bronze().select(period_start("event_ts", MINUTE), lit(1)),
        "live_orders_at_stop": live_at_stop_df.select("window_start", "order_count"),
        "live_orders": job.places.live.read().select("window_start", "order_count"),
    }
    combined_df = union_all(
        df.toDF("window_start", name) for name, df in count_dfs.items()
    )
    return combined_df.groupBy("window_start").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_dfs)
    )


STREAM_RESTART_RECOVERY_SQL = f"""
WITH {sql.VALIDATED_ORDERS},
halves AS (
    SELECT date_trunc('minute', event_ts) AS window_start, log_ts < TIMESTAMPTZ '2026-03-23 00:00:30+00' AS early,
        max(event_ts) FILTER (early) OVER () AS newest_at_stop
    FROM valid)
SELECT window_start, count(*) AS bronze_rows, count(*) FILTER (early) AS live_orders_at_stop,
    count(*) FILTER (early OR coalesce(window_start + INTERVAL 2 MINUTE > newest_at_stop, true)) AS live_orders
FROM halves GROUP BY ALL"""


def stream_fulfillment_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Join orders to shipments across hourly batches and a restart, identifying the source records of each match.

    A match is guaranteed to be emitted if both records are less than two minutes behind the latest event time in
    earlier batches of their respective logs.
    """
    replay = _build_hourly_replay(spark, order_log(data_dir), shipment_log(data_dir))
    locations = JobLocations.under(spark, new_work_dir(spark, "stream"))
    orders_df = DEFAULT_VALIDATOR.valid_orders(
        replay.log(ORDERS_TOPIC).stream(spark), keep=["event_id"]
    )
    shipments_df = decode_shipments(replay.log(SHIPMENTS_TOPIC).stream(spark))
    output = traced_facts_output(orders_df, shipments_df, locations.facts)
    for stop_before in ((restart_at - EPOCH) // HOUR, None):
        with StreamingQueryGroup(
            spark, locations.checkpoints, TriggerMode.ON_ARRIVAL
        ) as streams:
            streams.start([output])
            replay.feed(streams, stop_before)
    return read_parquet(spark, locations.facts, TRACED_FACTS)


def stream_progress_capture(
    spark: SparkSession, data_dir: str, site: str = "local"
) -> DataFrame:
    """Run the job on an hourly replay and record each batch's latency, throughput, state size and dropped late rows.

    Returns one row of metrics per streaming query and batch. For the live table, ``dropped_rows`` counts late orders.
    For the join it counts state rows, where each order appears twice.
    """
    replay = _build_hourly_replay(spark, order_log(data_dir), shipment_log(data_dir))
    job = _build_full_job(spark, replay)
    recorder = HealthRecorder(
        create_store(spark, "monitoring").table(BATCH_PROGRESS), site
    )
    with job.started(TriggerMode.ON_ARRIVAL, monitored=True) as streams:
        replay.feed(streams)
        job.record_health(streams, recorder)
    return extract_batch_metrics(recorder.table.read())


def stream_lag_monitor(
    spark: SparkSession,
    data_dir: str,
    down: Collection[datetime] = (RESTART_TIME - HOUR, RESTART_TIME),
) -> DataFrame:
    """Measure consumer lag after each hourly batch. Lag grows during downtime and recovers after the restart.

    Returns one row per streaming query, topic, partition and hourly batch. ``down`` holds the start times of the
    hours during which the job is stopped.
    """
    replay = _build_hourly_replay(spark, order_log(data_dir), shipment_log(data_dir))
    job = _build_full_job(spark, replay)
    monitor = LagMonitor(job, create_store(spark, "monitoring"))
    for is_down, hours in groupby(
        [EPOCH + epoch_hour * HOUR for epoch_hour in replay.waiting],
        lambda hour: hour in down,
    ):
        with StreamingQueryGroup(
            spark, job.places.checkpoints, TriggerMode.ON_ARRIVAL
        ) as streams:
            streams.start(() if is_down else job.outputs())
            for hour in hours:
                replay.feed(streams, before=(hour - EPOCH) // HOUR + 1)
                monitor.measure(hour)
    return monitor.measurements().withColumnRenamed("measured_at", "delivery_hour")


STREAM_LAG_MONITOR_SQL = f"""
WITH {sql.COMBINED_LOGS},
deliveries AS (
    SELECT hour AS delivery_hour, max(hour) FILTER (
        hour NOT IN (TIMESTAMPTZ '2026-03-22 23:00:00+00', TIMESTAMPTZ '2026-03-23 00:00:00+00')
    ) OVER (ORDER BY hour) AS worked_off
    FROM (SELECT DISTINCT hour FROM records)),
readers(query_name, topic) AS (
    VALUES ('bronze', 'orders'), ('live_metrics', 'orders'), ('dlq', 'orders'), ('bronze_fulfillment', 'orders'),
        ('bronze_fulfillment', 'order_shipped'))
SELECT query_name, topic, log_partition, delivery_hour, max(log_offset) + 1 AS end_offset,
    max(log_offset) FILTER (hour <= worked_off) + 1 AS committed_offset,
    end_offset - coalesce(committed_offset, min(log_offset)) AS lag_records
FROM records JOIN deliveries ON hour <= delivery_hour JOIN readers USING (topic) GROUP BY 1, 2, 3, 4"""
