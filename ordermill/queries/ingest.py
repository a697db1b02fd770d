"""Batch ingestion queries for CSV files, JSON drafts, framed message logs and dead letters."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.functions.columns import union_all
from ordermill.model.events import (
    EXTENDED_ORDER_EVENT,
    ORDER_EVENT,
    ORDERS_TOPIC,
    SHIPMENTS_TOPIC,
    SHIPPED_EVENT,
)
from ordermill.model.tables import (
    DEAD_LETTERS,
    DRAFT_EVENTS,
    ORDER_CSV_LINES,
    ORDER_LOG,
    SHIPMENT_LOG,
)
from ordermill.operators import csv_orders, dead_letters, drafts, log_audit
from ordermill.operators.events import inspect_log, with_event
from ordermill.operators.gate import DEFAULT_VALIDATOR
from ordermill.plans.publishing import publish_csv, republish_bronze
from ordermill.plans.recovery import replay_dead_letters
from ordermill.plans.traffic import SEND_KEY, Traffic, count_sends_by_variant
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import RUN_TIME, bronze, create_store, order_log
from ordermill.sources.datasets import read_table
from ordermill.sources.logs import FileLog

# By default, replayed traffic starts where the sample logs end.
TRAFFIC_START = datetime(2026, 3, 23, 2, tzinfo=timezone.utc)


def publish_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse source CSV lines into events and publish them as keyed, framed messages.

    Returns each published message with its file name, line number and typed fields. Columns are resolved by header
    name, and lines with a missing or unparseable field are rejected and saved separately.
    """
    store = create_store(spark, "publish")
    log = FileLog(f"{store.root}/order_log", ORDERS_TOPIC)
    published = publish_csv(
        read_table(spark, data_dir, ORDER_CSV_LINES), log, store
    ).sent
    return with_event(published, [ORDER_EVENT]).select(*published.columns, "event.*")


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per source file, grouping rejected lines by their first error.

    Each row also identifies the first line with that outcome, as an example for whoever exported the file.
    """
    return csv_orders.build_load_report(
        csv_orders.parse_lines(read_table(spark, data_dir, ORDER_CSV_LINES))
    )


def _send_traffic(
    spark: SparkSession, data_dir: str, traffic: Traffic
) -> tuple[DataFrame, FileLog, FileLog]:
    store = create_store(spark, "traffic")
    logs = [
        FileLog(f"{store.root}/{topic}", topic)
        for topic in (ORDERS_TOPIC, SHIPMENTS_TOPIC)
    ]
    return (
        traffic.send(
            read_table(spark, data_dir, ORDER_CSV_LINES), *logs, store, uuid.uuid4().hex
        ),
        *logs,
    )


def send_order_traffic(
    spark: SparkSession,
    data_dir: str,
    traffic: Traffic = Traffic(TRAFFIC_START, passes=2),
) -> DataFrame:
    """Replay the CSV orders at a fixed rate with a shipment for each, by default in two passes with a 2% fault rate.

    Returns one row per send with its fault variant, both timestamps, and the keys and frames read back from both logs.
    """
    sends, *logs = _send_traffic(spark, data_dir, traffic)
    message_cols = []
    for prefix, log in zip(("order", "shipment"), logs):
        join_keys = [f"{prefix}_key", f"{prefix}_value"]
        sends = sends.join(
            log.read(spark).select("msg_key", "msg_value").toDF(*join_keys), join_keys
        )
        message_cols += join_keys
    return sends.select(
        *SEND_KEY, "variant", "event_id", "event_ts", "shipped_ts", *message_cols
    )


def publish_drill_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV orders once as test traffic and count the orders and shipments sent per fault variant.

    The resulting dead letters must reconcile with these counts.
    """
    return count_sends_by_variant(_send_traffic(spark, data_dir, Traffic(RUN_TIME))[0])


def encode_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish bronze events to backfill a topic or bootstrap a new consumer.

    Returns one keyed frame per ``event_id``. Events with a null field are rejected and saved separately.
    """
    store = create_store(spark, "publish")
    log = FileLog(f"{store.root}/order_log", ORDERS_TOPIC)
    return republish_bronze(bronze(spark, data_dir), log, store).sent


def draft_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing, null or incorrectly typed field in the JSON drafts.

    A payload that is not a JSON object produces one row with no field name. Valid drafts produce no rows.
    """
    return drafts.find_schema_violations(read_table(spark, data_dir, DRAFT_EVENTS))


def decode_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order record with its decoded fields, without validating their values.

    Records that cannot be fully decoded keep their log position and key, with all event fields set to null.
    """
    return inspect_log(order_log(data_dir).read(spark), ORDER_EVENT)


DECODE_ORDER_FRAMES_SQL = f"""
WITH {sql.DECODED_ORDERS}
SELECT log_partition, log_offset, l.log_ts, try(decode(l.msg_key)) AS msg_key, event_id IS NOT NULL AS decoded,
    {sql.EVENT_FIELDS}
FROM order_log l LEFT JOIN decoded_orders USING (log_partition, log_offset)"""


def order_gate_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rejection reason for each order record, or null if it is valid.

    Checks run in this order: malformed bytes, negative value, out-of-range value, revenue not equal to
    units times price, swapped dates, invalid timestamp.
    """
    validated = DEFAULT_VALIDATOR.judge_log(
        order_log(data_dir).read(spark), keep=["event_id"]
    )
    return validated.select("log_partition", "log_offset", "event_id", "dlq_reason")


ORDER_GATE_REASONS_SQL = f"WITH {sql.VALIDATED_ORDERS} SELECT log_partition, log_offset, event_id, dlq_reason FROM gated"


def frame_header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in both logs by frame header to detect corrupt frames and producers using an unexpected schema."""
    return union_all(
        log_audit.summarize_headers(read_table(spark, data_dir, log), schema).select(
            lit(log.name).alias("log_name"), "*"
        )
        for log, schema in ((ORDER_LOG, ORDER_EVENT), (SHIPMENT_LOG, SHIPPED_EVENT))
    )


FRAME_HEADER_CENSUS_SQL = """
WITH classed AS (
    SELECT *, CASE WHEN h IS NULL THEN 'null_value' WHEN length(h) < 10 THEN 'short'
        WHEN h[:2] != '00' THEN 'bad_magic' ELSE 'framed' END AS header_class,
        CASE WHEN header_class = 'framed' THEN ('0x' || h[3:10])::BIGINT END AS schema_id
    FROM (
        SELECT 'order_log' AS log_name, 1 AS own_id, hex(msg_value) AS h FROM order_log
        UNION ALL SELECT 'shipment_log', 2, hex(msg_value) FROM shipment_log))
SELECT log_name, header_class, schema_id, schema_id IS NOT DISTINCT FROM own_id AS expected, count(*) AS records,
    sum(greatest(length(h) // 2 - 5, 0))::BIGINT AS body_bytes
FROM classed GROUP BY ALL"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing offset ranges in the logs, revealing data loss that a streaming query silently skips.

    Each range includes the arrival times of the adjacent records to show when the loss occurred.
    """
    records = union_all(
        read_table(spark, data_dir, log)
        .drop("msg_key", "msg_value")
        .withColumn("log_name", lit(log.name))
        for log in (ORDER_LOG, SHIPMENT_LOG, DEAD_LETTERS)
    )
    return log_audit.find_offset_gaps(records, "log_name")


LOG_OFFSET_GAPS_SQL = """
SELECT log_name, log_partition, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER w - 1 AS missing_records, lag(log_ts) OVER w AS before_ts, log_ts AS after_ts
FROM (
    SELECT 'order_log' AS log_name, log_partition, log_offset, log_ts FROM order_log
    UNION ALL SELECT 'shipment_log', log_partition, log_offset, log_ts FROM shipment_log
    UNION ALL SELECT 'dead_letters', log_partition, log_offset, log_ts FROM dead_letters)
WINDOW w AS (PARTITION BY log_name, log_partition ORDER BY log_offset)
QUALIFY missing_records > 0"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order valid events arrive, to help tune watermark delays.

    Lateness is how far an event lags the maximum event time seen before it arrived. Returns counts by arrival
    hour and lateness band.
    """
    return log_audit.count_by_lateness_band(
        DEFAULT_VALIDATOR.valid_orders(order_log(data_dir).read(spark), keep=())
    )


LATE_EVENT_AUDIT_SQL = f"""
WITH {sql.VALIDATED_ORDERS},
compared AS (
    SELECT log_ts, greatest(0, epoch_us(max(event_ts) OVER (
        ORDER BY log_ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch_us(event_ts)) AS late
    FROM valid)
SELECT date_trunc('hour', log_ts) AS hour_start,
    CASE WHEN late = 0 THEN 'in_order' WHEN late <= 60e6 THEN 'within_1m' WHEN late <= 120e6 THEN 'within_2m'
        WHEN late <= 3600e6 THEN 'within_1h' ELSE 'over_1h' END AS band,
    count(*) AS records, max(late) AS max_late_micros
FROM compared GROUP BY ALL"""


def dead_letter_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by day and reason, deduplicating dead letters for the same source record."""
    return dead_letters.summarize_dead_letters(
        read_table(spark, data_dir, DEAD_LETTERS)
    )


DEAD_LETTER_TALLY_SQL = f"""
WITH {sql.PARSED_DEAD_LETTERS}
SELECT kafka_timestamp::DATE AS reject_date, dlq_reason, count(*) AS records, sum(letters)::BIGINT AS letters
FROM firsts GROUP BY ALL
UNION ALL
SELECT NULL, 'unreadable_envelope', 0, count(*)
FROM dead_letters ANTI JOIN readable USING (log_partition, log_offset) HAVING count(*) > 0"""


def dead_letter_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate stored dead letters and compare their original and current rejection reasons."""
    return dead_letters.compare_rejection_reasons(
        read_table(spark, data_dir, DEAD_LETTERS)
    )


DEAD_LETTER_RELABEL_SQL = f"""
WITH {sql.PARSED_DEAD_LETTERS}, {sql.build_decode_ctes("restored", "firsts", ORDER_EVENT)}
SELECT firsts.dlq_reason AS stored_reason,
    CASE WHEN event_id IS NULL THEN 'malformed_bytes' {sql.VALUE_VALIDATION_CASES}
        WHEN {sql.parse_timestamp("event_time")} IS NULL THEN 'invalid_timestamp' ELSE 'valid' END AS current_reason,
    count(*) AS records
FROM firsts LEFT JOIN restored USING (log_partition, log_offset) GROUP BY ALL"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dead-lettered orders that pass validation once the extended schema is accepted.

    Returns the recovered orders with the log positions at which they were originally rejected.
    """
    store = create_store(spark, "recovery")
    replay_dead_letters(read_table(spark, data_dir, DEAD_LETTERS), store)
    recovered = store.table(dead_letters.RECOVERED_ORDERS).read()
    return recovered.select(
        *dead_letters.SOURCE_RECORD_KEY,
        "event_id",
        "order_id",
        "region",
        "total_revenue",
        "event_ts",
        "event_date",
    )


DEAD_LETTER_REPLAY_SQL = f"""
WITH {sql.PARSED_DEAD_LETTERS}, {sql.build_decode_ctes("older", "firsts", ORDER_EVENT)}, {sql.build_decode_ctes("newer", "firsts", EXTENDED_ORDER_EVENT)}
SELECT source_topic, source_partition, source_offset, event_id, order_id, region, total_revenue,
    {sql.parse_timestamp("event_time")} AS event_ts, event_ts::DATE AS event_date
FROM (SELECT * FROM older UNION ALL BY NAME SELECT * FROM newer)
WHERE event_ts IS NOT NULL AND CASE {sql.VALUE_VALIDATION_CASES} END IS NULL"""
