"""Lake maintenance queries: latest-partition reads, revalidation, merges, rebuilds and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.model.tables import BRONZE_ORDERS, COMMIT_FILES, LAKE_FILES
from ordermill.operators import lake_audit
from ordermill.operators.replays import build_replay_report
from ordermill.plans import lake_care, recovery
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import bronze, create_store, order_log, shipment_log
from ordermill.sources.datasets import read_table
from ordermill.sources.lake import read_latest_partition

_COMMITTED = """
entries AS (SELECT try_cast(unnest(string_split(file_text, chr(10))) AS JSON) AS j FROM commit_files),
committed AS (
    SELECT (j ->> 'path')[8:] AS file_path, true AS committed,
        max(try_cast(if(json_type(j, 'size') LIKE '%INT', j ->> 'size', NULL) AS BIGINT)) AS committed_bytes
    FROM entries WHERE (j ->> 'action') = 'add' AND (j ->> 'path') LIKE 'file://%.parquet' GROUP BY 1)"""


def newest_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as a date-partitioned table and read back only the latest partition."""
    bronze_table = create_store(spark, "lake").table(BRONZE_ORDERS)
    bronze_table.replace(bronze(spark, data_dir))
    return read_latest_partition(spark, bronze_table.path)


NEWEST_PARTITION_SCAN_SQL = "SELECT * FROM bronze_orders WHERE event_date = (SELECT max(event_date) FROM bronze_orders)"


def regate_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split history that predates validation into clean and quarantine tables, and return the quarantined rows.

    Each row is written to exactly one of the two tables. The source is not modified.
    """
    store = create_store(spark, "lake")
    quarantine_table = store.table(lake_care.QUARANTINE)
    lake_care.revalidate_history(
        bronze(spark, data_dir), store.table(BRONZE_ORDERS), quarantine_table
    )
    return quarantine_table.read().select("event_id", "event_date", "reason")


REGATE_BRONZE_HISTORY_SQL = f"""
WITH {sql.REVALIDATED_ORDERS} SELECT event_id, event_date, reason FROM regated WHERE reason IS NOT NULL"""


def bronze_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replayed order log into bronze, deduplicating by ``event_id``.

    Existing lake rows take precedence; new events use their first valid log record. ``origin`` records the source.
    """
    merged_table = create_store(spark, "lake").table(lake_care.MERGED_BRONZE)
    merged_table.replace(bronze(spark, data_dir).withColumn("origin", lit("lake")))
    lake_care.merge_log(order_log(data_dir).read(spark), merged_table)
    return merged_table.read().select(
        "event_id", "event_ts", "event_date", "order_id", "total_revenue", "origin"
    )


BRONZE_MERGE_EVENTS_SQL = f"""
WITH {sql.VALIDATED_ORDERS}, {sql.EVENTS}
SELECT event_id, event_ts, event_date, order_id, total_revenue, 'lake' AS origin FROM events
UNION ALL
SELECT event_id, event_ts, event_date, order_id, total_revenue, 'log' FROM valid ANTI JOIN events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_ts, log_partition, log_offset) = 1"""


def replayed_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that were sent more than once and the duplicate revenue they add to the marts.

    Returns one row per replayed ``order_id``, including the number of sends whose content differs from the first.
    """
    return build_replay_report(bronze(spark, data_dir))


REPLAYED_ORDER_REPORT_SQL = f"""
WITH sends AS (
    SELECT *, row_number() OVER w AS n,
        first(item_type) OVER w IS DISTINCT FROM item_type OR first(units_sold) OVER w IS DISTINCT FROM units_sold
            OR first(country) OVER w IS DISTINCT FROM country AS differs
    FROM (SELECT *, count(*) AS copies FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY order_id ORDER BY event_ts, event_id))
SELECT order_id, count(*) AS sends, sum(copies - 1)::BIGINT AS retry_rows, arg_min(event_id, n) AS first_event_id,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) FILTER (differs) AS differing_sends,
    sum({sql.cast_amount("total_revenue")}) FILTER (n > 1) AS replay_revenue
FROM sends GROUP BY order_id HAVING count(*) >= 2"""


def rebuild_marts_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake and its marts from the raw logs, and report sales and fulfillment by region.

    The report is read from the stored marts, so it verifies the pipeline end to end.
    """
    store = create_store(spark, "recovery")
    recovery.rebuild_from_logs(order_log(data_dir), shipment_log(data_dir), store)
    return recovery.build_regional_summary(store)


REBUILD_MARTS_FROM_LOGS_SQL = f"""
WITH {sql.LOGGED_FACTS},
sold AS (
    SELECT event_date, region, count(DISTINCT country) AS countries, count(*) AS order_count,
        {sql.total("total_revenue", 38)} AS total_revenue
    FROM valid GROUP BY ALL)
SELECT sold.*, count(fulfillment_seconds) AS fact_count, avg(fulfillment_seconds) AS avg_fulfillment_seconds
FROM sold LEFT JOIN facts USING (event_date, region) GROUP BY ALL"""


def orphan_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lake files with their commit logs to find files orphaned, truncated or lost by crashes.

    Returns one finding per suspect file. No files are deleted.
    """
    return lake_audit.audit_data_files(
        read_table(spark, data_dir, LAKE_FILES),
        read_table(spark, data_dir, COMMIT_FILES),
    )


ORPHAN_FILE_AUDIT_SQL = f"""
WITH {_COMMITTED}
SELECT file_path, CASE WHEN size_bytes IS NULL THEN 'missing'
        WHEN committed IS NULL THEN if(tail_bytes = 'PAR1'::BLOB, 'orphan_whole', 'orphan_broken')
        WHEN tail_bytes IS DISTINCT FROM 'PAR1'::BLOB THEN 'committed_broken'
        WHEN size_bytes != committed_bytes THEN 'size_mismatch' END AS finding,
    size_bytes, committed_bytes
FROM lake_files FULL JOIN committed USING (file_path) WHERE file_path LIKE '%.parquet' AND finding IS NOT NULL"""


def lake_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report committed data, orphan files and the target file count after compaction for each lake partition."""
    file_listing = read_table(spark, data_dir, LAKE_FILES)
    return lake_audit.compute_partition_health(
        file_listing, read_table(spark, data_dir, COMMIT_FILES)
    )


LAKE_PARTITION_HEALTH_SQL = f"""
WITH {_COMMITTED},
placed AS (
    SELECT *, split_part(file_path, '/', 3) AS site, {sql.parse_date("split_part(file_path, '/', 5)[12:]")} AS day
    FROM lake_files LEFT JOIN committed USING (file_path)
    WHERE regexp_full_match(file_path, '/lake/[^/]+/bronze/event_date=[^/]+/[^/]*[.]parquet'))
SELECT site, day AS event_date, count(committed) AS committed_files,
    sum(if(committed, size_bytes, 0))::BIGINT AS committed_bytes, count(*) - count(committed) AS orphan_files,
    sum(if(committed, 0, size_bytes))::BIGINT AS orphan_bytes,
    ceil(sum(if(committed, size_bytes, 0)) / 134217728)::BIGINT AS target_files, max(modified_at) AS last_modified
FROM placed WHERE day IS NOT NULL GROUP BY ALL"""
