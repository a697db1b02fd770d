"""Bronze data quality checks, the hourly job that depends on them, and fault injection to test the checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import HOUR
from ordermill.model.tables import BRONZE_ORDERS, FULFILLMENT_FACTS
from ordermill.operators import expectations
from ordermill.plans import drills
from ordermill.plans.hourly import HourlyJob, validate_partition
from ordermill.plans.lake_care import backfill_facts
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import (
    HISTORY_START,
    RUN_TIME,
    bronze,
    create_store,
    read_shipments,
)
from ordermill.session import run_concurrently
from ordermill.sources.lake import filter_latest_date

_RULE_COUNTS = f"""
    count(*) AS checked_rows,
    (count(*) = 0)::BIGINT AS "row_count",
    count(*) FILTER (order_id IS NULL) AS "not_null:order_id",
    count(*) FILTER (region IS NULL) AS "not_null:region",
    count(*) FILTER (units_sold IS NULL) AS "not_null:units_sold",
    count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) AS "not_null:unit_price",
    count(*) FILTER (total_revenue IS NULL OR isnan(total_revenue)) AS "not_null:total_revenue",
    count(*) FILTER (units_sold < 0) AS "non_negative:units_sold",
    count(*) FILTER (unit_price < 0) AS "non_negative:unit_price",
    count(*) FILTER (total_revenue < 0) AS "non_negative:total_revenue",
    count(*) FILTER (region NOT IN ({sql.KNOWN_REGIONS})) AS "in_set:region",
    count(*) FILTER (sales_channel NOT IN ('Offline', 'Online')) AS "in_set:sales_channel",
    count(*) FILTER (order_priority NOT IN ('C', 'H', 'L', 'M')) AS "in_set:order_priority",
    count(*) FILTER (ship_date < order_date OR (ship_date IS NULL) != (order_date IS NULL)) AS "date_order"
"""
_NEWEST = "newest AS (SELECT * FROM bronze_orders WHERE event_date = (SELECT max(event_date) FROM bronze_orders))"
_REPORT = """report AS (
    SELECT event_date, rule_name, checked_rows, failed_rows, failed_rows = 0 AS success
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (event_date, checked_rows)) INTO NAME rule_name VALUE failed_rows))"""
_VALIDATION = f"""{_NEWEST},
counts AS (
    SELECT max(event_date) AS event_date, {_RULE_COUNTS},
        coalesce(max(event_ts) < {sql.NOW} - INTERVAL 6 HOUR, true)::BIGINT AS freshness
    FROM newest), {_REPORT}"""
_DRAW = "('0x' || md5(event_id)[:8])::BIGINT"


def validate_newest_partition(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Validate the latest bronze date partition against the business rules and the freshness threshold.

    Returns the stored report, with checked and failed row counts for each rule.
    """
    result = validate_partition(
        filter_latest_date(bronze(spark, data_dir)),
        as_of,
        create_store(spark, "reports"),
    )
    return result.report.select(
        "rule_name", "event_date", "checked_rows", "failed_rows", "success"
    )


VALIDATE_NEWEST_PARTITION_SQL = f"""
WITH {_VALIDATION} SELECT rule_name, event_date, checked_rows, failed_rows, success FROM report"""


def bronze_expectations_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every bronze partition, since the marts read older partitions that hourly validation skips."""
    report_df = expectations.check_every_partition(
        bronze(spark, data_dir), expectations.bronze_suite()
    )
    return create_store(spark, "reports").save("bronze_validation_history", report_df)


BRONZE_EXPECTATIONS_HISTORY_SQL = f"""
WITH counts AS (SELECT event_date, {_RULE_COUNTS} FROM bronze_orders GROUP BY event_date), {_REPORT}
SELECT *, bool_and(success) OVER (PARTITION BY event_date) AS partition_success FROM report"""


def freshness_history(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = HISTORY_START + HOUR,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Report data freshness per region at each hourly run.

    Data is fresh if it has an order from the preceding six hours. The region ``all`` covers every row.
    """
    return expectations.check_hourly_freshness(
        bronze(spark, data_dir), first_check, as_of
    )


FRESHNESS_HISTORY_SQL = f"""
WITH checks AS (
    SELECT check_ts, unnest([{sql.KNOWN_REGIONS}, 'all']) AS region
    FROM generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', {sql.NOW}, INTERVAL 1 HOUR) t(check_ts)),
seen AS (
    SELECT region, event_ts FROM bronze_orders WHERE region != 'all'
    UNION ALL SELECT 'all', event_ts FROM bronze_orders)
SELECT check_ts, checks.region, event_ts AS newest_event_ts,
    (epoch_us(check_ts) - epoch_us(event_ts)) // 1000000 AS age_seconds,
    coalesce(event_ts >= check_ts - INTERVAL 6 HOUR, false) AS fresh
FROM checks ASOF LEFT JOIN seen ON checks.region = seen.region AND check_ts >= event_ts"""


def hourly_quality_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Load the input data into lake tables and run the hourly job: validate, then rebuild, test and publish the marts.

    Returns each mart's status: ``blocked`` (validation failed), ``failed_tests`` (key tests failed) or ``published``.
    """
    store = create_store(spark, "lake")
    orders_table = store.table(BRONZE_ORDERS)
    facts_table = store.table(FULFILLMENT_FACTS)
    run_concurrently(
        spark,
        lambda: orders_table.replace(bronze(spark, data_dir)),
        lambda: backfill_facts(
            bronze(spark, data_dir), read_shipments(spark, data_dir), facts_table
        ),
    )
    job = HourlyJob(
        spark,
        orders_table.path,
        facts_table.path,
        create_store(spark, "marts"),
        create_store(spark, "reports"),
    )
    return job.run(as_of).report


HOURLY_QUALITY_MARTS_SQL = f"""
WITH {_VALIDATION}, {sql.ALL_MART_ROWS},
built AS (
    SELECT mart, count(event_date) AS n, count(*) FILTER (null_key) AS nulls,
        (SELECT bool_and(success) FROM report) AS valid
    FROM mart_names LEFT JOIN mart_rows USING (mart) GROUP BY mart)
SELECT mart, CASE WHEN NOT valid THEN 'blocked' WHEN nulls > 0 THEN 'failed_tests' ELSE 'published' END AS status,
    if(valid, n, 0) AS built_rows, if(valid, nulls, 0) AS null_key_rows,
    if(valid AND nulls = 0, n, 0) AS published_rows
FROM built"""


def validation_negative_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt two events in a copy of the latest partition and return the rules that fail.

    Guards against validation that always passes, regardless of the data. Raises an error if no rule detects the
    corruption.
    """
    failures_df = drills.run_negative_control(
        filter_latest_date(bronze(spark, data_dir)), create_store(spark, "reports")
    )
    return failures_df.select("rule_name", "failed_rows")


VALIDATION_NEGATIVE_CONTROL_SQL = f"""
WITH {_NEWEST},
spoiled AS (
    SELECT * REPLACE (if(place = 1, -50, unit_price) AS unit_price, if(place = 2, NULL, region) AS region)
    FROM (SELECT *, dense_rank() OVER (ORDER BY event_id) AS place FROM newest)),
counts AS (SELECT max(event_date) AS event_date, {_RULE_COUNTS} FROM spoiled HAVING max(place) >= 2), {_REPORT}
SELECT rule_name, failed_rows FROM report WHERE NOT success"""


def gate_fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known faults into 2% of valid events, run the validator, and count events by fault type and outcome.

    Each fault type should produce its matching rejection reason, or ``valid`` if it left the event unchanged.
    """
    return drills.run_fault_injection(bronze(spark, data_dir)).select(
        "variant", "outcome", "event_count"
    )


_DRILLED = f"""{sql.REVALIDATED_ORDERS},
drawn AS (
    SELECT DISTINCT ON (event_id) *, {_DRAW} AS h, h // 250 % 3 AS field, if(h % 50 != 0, 'none', [
        'negative_numeric', 'invalid_date_order', 'malformed_bytes', 'extreme_outlier_numeric',
        'revenue_quantity_mismatch'][h // 50 % 5 + 1]) AS variant
    FROM regated WHERE reason IS NULL AND COLUMNS(* EXCLUDE (reason)) IS NOT NULL),
sent AS (
    SELECT variant, (order_date, units_sold, unit_price, total_revenue) AS original,
        if(variant = 'invalid_date_order', ship_date, order_date) AS order_date,
        if(variant = 'invalid_date_order', order_date, ship_date) AS ship_date,
        CASE variant || field WHEN 'negative_numeric0' THEN -abs(units_sold)
            WHEN 'extreme_outlier_numeric0' THEN 2000000000 ELSE units_sold END AS units_sold,
        CASE variant || field WHEN 'negative_numeric1' THEN -abs(unit_price)
            WHEN 'extreme_outlier_numeric1' THEN 1e9 ELSE unit_price END AS unit_price,
        CASE WHEN variant = 'revenue_quantity_mismatch' THEN round(5 * units_sold * unit_price, 2)
            WHEN variant || field = 'negative_numeric2' THEN -abs(total_revenue)
            WHEN variant || field = 'extreme_outlier_numeric2' THEN 1e12 ELSE total_revenue END AS total_revenue
    FROM drawn),
drilled AS (
    SELECT variant,
        CASE WHEN variant = 'malformed_bytes' THEN variant {sql.VALUE_VALIDATION_CASES} ELSE 'valid' END AS outcome,
        variant = 'malformed_bytes' OR original != (order_date, units_sold, unit_price, total_revenue) AS changed
    FROM sent)"""
GATE_FAULT_DRILL_SQL = f"WITH {_DRILLED} SELECT variant, outcome, count(*) AS event_count FROM drilled GROUP BY ALL"


def gate_drill_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fault injection by fault type: how many events were modified, falsely accepted or falsely rejected."""
    return drills.summarize_fault_injection(
        drills.run_fault_injection(bronze(spark, data_dir))
    )


GATE_DRILL_BALANCE_SQL = f"""
WITH {_DRILLED}
SELECT variant, count(*) AS attempted, count(*) FILTER (changed) AS effective,
    count(*) FILTER (outcome != 'valid') AS rejected,
    count(*) FILTER (changed AND outcome = 'valid') AS slipped_through,
    count(*) FILTER (NOT changed AND outcome != 'valid') AS wrongly_rejected
FROM drilled GROUP BY ALL"""


def fulfillment_delay_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a shipment 8 to 12 seconds after each order and return the resulting fulfillment mart.

    Synthetic shipments follow the same code path as real ones, so a value outside that range indicates a bug.
    """
    return drills.run_delay_simulation(bronze(spark, data_dir))


FULFILLMENT_DELAY_DRILL_SQL = f"""
WITH {sql.EVENTS},
timed AS (SELECT *, event_ts + to_milliseconds(8000 + {_DRAW} % 4001) AS shipped_ts, {sql.FULFILLMENT_SECONDS} AS s FROM events)
SELECT event_date, region, sales_channel, avg(s) AS avg_fulfillment_seconds, min(s) AS min_fulfillment_seconds,
    max(s) AS max_fulfillment_seconds, count(*) AS order_count
FROM timed GROUP BY ALL"""
