"""Fault injection and simulations that verify the pipeline's own checks. Inputs are never modified."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from ordermill.functions.columns import any_null
from ordermill.functions.times import SECOND
from ordermill.model.events import ORDER_EVENT
from ordermill.operators.copies import deduplicate_events
from ordermill.operators.events import from_bronze
from ordermill.operators.expectations import (
    ChecksFailed,
    Suite,
    ValidationResult,
    bronze_suite,
    check_partition,
)
from ordermill.operators.faults import (
    FAULT_ODDS,
    sample_faults,
    encode_with_faults,
    corrupt_two_events,
    simulate_shipments,
)
from ordermill.operators.fulfillment import FACT_DIMENSIONS, match_shipments
from ordermill.operators.gate import (
    DEFAULT_VALIDATOR,
    OrderValidator,
    validation_outcome,
)
from ordermill.operators.marts import build_fulfillment_time_mart
from ordermill.sources.folders import FolderStore


def run_fault_injection(
    bronze: DataFrame,
    validator: OrderValidator = DEFAULT_VALIDATOR,
    fault_odds: int = FAULT_ODDS,
) -> DataFrame:
    """Encode the valid events, inject known faults into a sample, and count ``validator`` outcomes per variant."""
    valid_events = bronze.filter(
        ~any_null(ORDER_EVENT.fields) & validator.history_fault().isNull()
    )
    encoded = encode_with_faults(
        from_bronze(valid_events), sample_faults(fault_odds), validator.schemas[0]
    )
    records = encoded.selectExpr(
        "event_id AS sent_id", "variant", "effective", "msg_value"
    )
    return (
        validator.judge_log(records, keep=())
        # Duplicates of an event get the same outcome, so deduplicate last, when rows are narrow.
        .select(
            "sent_id", "variant", "effective", validation_outcome().alias("outcome")
        )
        .distinct()
        .groupBy("variant", "outcome")
        .agg(
            count("*").alias("event_count"),
            count_if("effective").alias("effective_count"),
        )
    )


def summarize_fault_injection(outcome_counts: DataFrame) -> DataFrame:
    """Summarize a fault injection run per variant, including undetected faults and wrongly rejected valid events."""
    return outcome_counts.groupBy("variant").agg(
        expr("sum(event_count) AS attempted"),
        expr("sum(effective_count) AS effective"),
        expr("sum(IF(outcome != 'valid', event_count, 0)) AS rejected"),
        expr("sum(IF(outcome = 'valid', effective_count, 0)) AS slipped_through"),
        expr(
            "sum(IF(outcome != 'valid', event_count - effective_count, 0)) AS wrongly_rejected"
        ),
    )


def run_delay_simulation(
    bronze: DataFrame,
    min_delay: timedelta = 8 * SECOND,
    max_delay: timedelta = 12 * SECOND,
) -> DataFrame:
    """Build the fulfillment mart from one simulated shipment per order, with delays in the given range."""
    # Apply the join's null filters up front so that both sides reuse the same shuffle.
    non_null_events = bronze.filter(~any_null(["event_id", "event_ts"]))
    orders = deduplicate_events(
        non_null_events, "event_ts", "order_id", *FACT_DIMENSIONS
    ).drop("copies")
    return build_fulfillment_time_mart(
        match_shipments(orders, simulate_shipments(orders, min_delay, max_delay))
    )


def run_negative_control(
    partition: DataFrame, reports: FolderStore, suite: Suite | None = None
) -> DataFrame:
    """Corrupt two events in a daily bronze partition and return the rules that fail.

    Raises ``ChecksFailed`` if no rule fails. Returns no rows if the partition has fewer than two events.
    """
    target_ids = [
        row.event_id
        for row in partition.select("event_id").distinct().orderBy("event_id").take(2)
    ]
    if len(target_ids) < 2:
        return check_partition(partition, bronze_suite()).filter(lit(False))
    report = check_partition(
        corrupt_two_events(partition, *target_ids), suite or bronze_suite()
    )
    result = ValidationResult.of(
        reports.save("negative_control", report), col("rule_name")
    )
    if result.success:
        raise ChecksFailed(
            "validation passed a partition with a negative price and a missing region"
        )
    return result.report.filter("NOT success")
