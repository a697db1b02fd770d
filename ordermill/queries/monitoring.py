"""Monitoring queries for running deployments: offsets, consumer lag, throughput, batch latency and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.tables import BATCH_PROGRESS, CHECKPOINT_FILES, OFFSET_SAMPLES
from ordermill.operators import batch_health, lag
from ordermill.plans.monitoring import (
    COMMITTED_OFFSETS,
    LOG_SAMPLES,
    publish_offsets,
    sample_logs,
)
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import create_store, order_log, shipment_log
from ordermill.sources.datasets import read_table

_PARTITIONS = r'\{("-?\d+":-?\d+(,"-?\d+":-?\d+)*)?\}'
_POSITIONS = f"""
lines AS (
    SELECT site, query_name, file_name::BIGINT AS batch_id, modified_at,
        unnest([json(try_cast(l AS JSON)) FOR l IN string_split(file_text, chr(10))[3:] IF l != '']) AS line
    FROM checkpoint_files
    WHERE regexp_full_match(file_name, '0|[1-9][0-9]{{0,17}}') AND split_part(file_text, chr(10), 1) = 'v1'),
offsets AS (
    SELECT site, query_name, batch_id, t.key AS topic, try_cast(p.key AS INT) AS log_partition,
        try_cast(p.value::VARCHAR AS BIGINT) AS committed_offset
    FROM lines, json_each(line) t, json_each(t.value) p),
positions AS (
    SELECT site, query_name, batch_id, modified_at
    FROM lines ANTI JOIN (
        SELECT site, query_name, batch_id FROM offsets GROUP BY site, query_name, batch_id, topic, log_partition
        HAVING count(*) > 1 OR log_partition IS NULL OR count(committed_offset) = 0
    ) USING (site, query_name, batch_id)
    GROUP BY ALL
    HAVING bool_and(coalesce(regexp_full_match(line, '\\{{("[^"]*":{_PARTITIONS},?)*\\}}'), false)))"""

_LAG = f"""{_POSITIONS},
samples AS (SELECT DISTINCT * FROM offset_samples WHERE end_offset IS NOT NULL),
in_force AS (
    SELECT site, query_name, sampled_at, max(batch_id) AS batch_id
    FROM (SELECT DISTINCT site, sampled_at FROM samples) JOIN positions USING (site)
    WHERE modified_at <= sampled_at GROUP BY ALL),
lags AS (
    SELECT site, query_name, topic, sampled_at, batch_id, count(*) AS partition_count,
        sum(end_offset - committed_offset)::BIGINT AS lag_records
    FROM in_force JOIN offsets USING (site, query_name, batch_id)
        JOIN samples USING (site, topic, log_partition, sampled_at)
    GROUP BY ALL)"""


def report_checkpoint_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each streaming query's latest checkpointed offsets to a monitoring table.

    Returns that table. Corrupt and temporary offset files are skipped.
    """
    table = create_store(spark, "monitoring").table(COMMITTED_OFFSETS)
    publish_offsets(read_table(spark, data_dir, CHECKPOINT_FILES), table)
    return table.read()


REPORT_CHECKPOINT_OFFSETS_SQL = f"""
WITH {_POSITIONS}
SELECT site, query_name, topic, log_partition, batch_id, committed_offset, modified_at AS committed_at
FROM (SELECT * FROM positions QUALIFY batch_id = max(batch_id) OVER (PARTITION BY site, query_name))
    JOIN offsets USING (site, query_name, batch_id)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag in records per streaming query, topic and sample time.

    Lag is the topic's end offsets minus the query's checkpointed offsets as of the sample. It becomes negative when
    a topic is recreated.
    """
    samples_df = read_table(spark, data_dir, OFFSET_SAMPLES)
    return lag.compute_consumer_lag(
        samples_df, read_table(spark, data_dir, CHECKPOINT_FILES)
    )


CONSUMER_LAG_SQL = f"WITH {_LAG} SELECT * FROM lags"


def lag_recovery_episodes(
    spark: SparkSession, data_dir: str, limit: int = lag.LAG_LIMIT
) -> DataFrame:
    """Find episodes of high consumer lag, with the peak lag and recovery time of each.

    An episode consists of consecutive samples with more than ``limit`` records of lag. Ongoing episodes have a null
    recovery time.
    """
    return lag.find_lag_episodes(consumer_lag(spark, data_dir), limit)


LAG_RECOVERY_EPISODES_SQL = f"""
WITH {_LAG},
marked AS (
    SELECT *, min(sampled_at) FILTER (lag_records <= 10000) OVER (
        PARTITION BY site, query_name, topic ORDER BY sampled_at DESC) AS recovered_at
    FROM lags)
SELECT site, query_name, topic, min(sampled_at) AS started_at, recovered_at, count(*) AS sample_count,
    max(lag_records) AS peak_lag, first(sampled_at ORDER BY lag_records DESC, sampled_at) AS peak_at
FROM marked WHERE lag_records > 10000 GROUP BY ALL"""


def sample_log_offsets(
    spark: SparkSession, data_dir: str, site: str = "local"
) -> DataFrame:
    """Sample each partition's end offset in the order and shipment logs every 15 seconds, for throughput charts.

    Only hours with at least one record are sampled; idle partitions are included. Returns the stored samples.
    """
    table = create_store(spark, "monitoring").table(LOG_SAMPLES)
    sample_logs(spark, (order_log(data_dir), shipment_log(data_dir)), site, table)
    return table.read()


SAMPLE_LOG_OFFSETS_SQL = f"""
WITH {sql.COMBINED_LOGS},
times AS (SELECT hour + to_seconds(15 * unnest(range(1, 241))) AS sampled_at FROM (SELECT DISTINCT hour FROM records))
SELECT 'local' AS site, topic, log_partition, sampled_at, max(log_offset) + 1 AS end_offset
FROM records JOIN times ON log_ts < sampled_at GROUP BY ALL"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per second for each topic and minute from the increase in partition end offsets."""
    return lag.compute_throughput(read_table(spark, data_dir, OFFSET_SAMPLES))


TOPIC_THROUGHPUT_SQL = """
WITH steps AS (
    SELECT *, date_trunc('minute', sampled_at) AS minute_start, end_offset - lag(end_offset) OVER (
        PARTITION BY site, topic, log_partition, minute_start ORDER BY sampled_at) AS rise
    FROM (SELECT DISTINCT * FROM offset_samples WHERE end_offset IS NOT NULL)),
rates AS (
    SELECT site, topic, minute_start, log_partition,
        sum(if(rise < 0, end_offset, rise)) * 1e6 / (epoch_us(max(sampled_at)) - epoch_us(min(sampled_at))) AS rate
    FROM steps GROUP BY ALL HAVING count(*) >= 2)
SELECT site, topic, minute_start, sum(rate) AS messages_per_second, count(*) AS partition_count
FROM rates GROUP BY ALL"""


def batch_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly batch latency, rows per second, state size and dropped late rows per streaming query."""
    return batch_health.compute_hourly_latency(
        read_table(spark, data_dir, BATCH_PROGRESS)
    )


BATCH_LATENCY_REPORT_SQL = """
SELECT site, query_name, date_trunc('hour', started_at) AS hour_start, count(*) AS batches, avg(ms) AS avg_ms,
    max(ms) AS max_ms, count(*) FILTER (ms > 10000) AS slow_batches,
    1000 * sum(input_rows) FILTER (ms IS NOT NULL) / nullif(sum(ms) FILTER (input_rows IS NOT NULL), 0)
        AS rows_per_second,
    max(coalesce(list_sum([s.rows_held FOR s IN state_stores]), 0))::BIGINT AS max_state_rows,
    sum(coalesce(list_sum([s.rows_dropped FOR s IN state_stores]), 0))::BIGINT AS dropped_rows
FROM (SELECT DISTINCT ON (run_id, batch_id) *, durations.total_ms AS ms FROM batch_progress) GROUP BY ALL"""


def restart_progress_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each streaming query restart for downtime, reprocessed batches and progress.

    A run has progressed if it read rows in a batch that no earlier run had reached.
    """
    return batch_health.audit_restarts(read_table(spark, data_dir, BATCH_PROGRESS))


RESTART_PROGRESS_AUDIT_SQL = """
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM batch_progress),
runs AS (
    SELECT site, query_name, run_id, min(started_at) AS restarted_at,
        floor((epoch_us(min(started_at)) - epoch_us(lag(max(started_at)) OVER w)) / 1e6)::BIGINT AS gap_seconds,
        max(max(batch_id)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done
    FROM reports GROUP BY site, query_name, run_id
    WINDOW w AS (PARTITION BY site, query_name ORDER BY min(started_at), run_id))
SELECT site, query_name, run_id, restarted_at, gap_seconds, count(*) FILTER (batch_id > done) AS new_batches,
    count(*) FILTER (batch_id <= done) AS redone_batches,
    coalesce(sum(input_rows) FILTER (batch_id > done), 0)::BIGINT AS new_rows, new_rows > 0 AS progressed
FROM runs JOIN reports USING (site, query_name, run_id) WHERE done IS NOT NULL
GROUP BY site, query_name, run_id, restarted_at, gap_seconds"""
