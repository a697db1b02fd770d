"""Stateless outputs that decode and validate records and route them to the appropriate sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from ordermill.model.events import SHIPPED_EVENT, EventSchema
from ordermill.model.tables import BRONZE_ORDERS, DRAFT_EVENTS, ORDER_LOG, TableSpec
from ordermill.operators.dead_letters import to_dead_letters
from ordermill.operators.drafts import validate_drafts
from ordermill.operators.events import decode_shipments, to_bronze, with_shipped_ts
from ordermill.operators.gate import (
    DEFAULT_VALIDATOR,
    OrderValidator,
    get_valid_orders,
    get_rejected_records,
)
from ordermill.sources.logs import Log
from ordermill.streaming.runtime import Output
from ordermill.streaming.sinks import append_to_folder

GATE_OUTPUT = "gate"
BRONZE_OUTPUT = "bronze"
DEAD_LETTER_OUTPUT = "dlq"

VALIDATED_RECORDS = ORDER_LOG.extended(
    "judged_records", dlq_reason="string", **BRONZE_ORDERS.columns
)
DECODED_SHIPMENTS = TableSpec(
    "decoded_shipments",
    {
        "log_partition": "int",
        "log_offset": "bigint",
        **SHIPPED_EVENT.fields,
        "shipped_ts": "timestamp",
    },
)
ACCEPTED_DRAFTS = BRONZE_ORDERS.extended("accepted_drafts", draft_id="bigint")
REJECTED_DRAFTS = DRAFT_EVENTS.extended("rejected_drafts", dlq_reason="string")


def validation_output(
    order_log: DataFrame, path: str, validator: OrderValidator = DEFAULT_VALIDATOR
) -> Output:
    """Build an output of all decoded records and their validation results, for downstream outputs to read.

    Only rejected records retain their raw key and value.
    """
    raw_columns = {
        name: when(isnotnull("dlq_reason"), col(name))
        for name in ("msg_key", "msg_value")
    }
    validated_df = to_bronze(
        validator.judge_log(order_log).withColumns(raw_columns),
        *ORDER_LOG.columns,
        "dlq_reason",
    )
    return Output(GATE_OUTPUT, append_to_folder(validated_df, path, VALIDATED_RECORDS))


def bronze_output(
    order_log: DataFrame, lake_path: str, validator: OrderValidator = DEFAULT_VALIDATOR
) -> Output:
    """Build an output of valid orders, partitioned by date. Late and duplicate records are kept."""
    return Output(
        BRONZE_OUTPUT,
        append_to_folder(validator.valid_orders(order_log), lake_path, BRONZE_ORDERS),
    )


def dead_letter_output(
    order_log: DataFrame,
    source_topic: str,
    dlq: Log,
    validator: OrderValidator = DEFAULT_VALIDATOR,
) -> Output:
    """Build an output that sends rejected records to the dead-letter queue."""
    dead_letters = to_dead_letters(
        get_rejected_records(validator.judge_log(order_log, keep=())), source_topic
    )
    return Output(DEAD_LETTER_OUTPUT, dlq.stream_writer(dead_letters))


def shipments_output(
    shipment_log: DataFrame, path: str, schema: EventSchema = SHIPPED_EVENT
) -> Output:
    """Build an output of decoded shipments in the format that the batch jobs read."""
    shipments = with_shipped_ts(decode_shipments(shipment_log, schema))
    return Output("shipments", append_to_folder(shipments, path, DECODED_SHIPMENTS))


def draft_ingest_outputs(
    drafts: DataFrame,
    lake_path: str,
    rejects_path: str,
    validator: OrderValidator = DEFAULT_VALIDATOR,
) -> list[Output]:
    """Build outputs for JSON drafts: valid drafts as bronze rows, and rejected drafts with their reason and payload."""
    validated_df = validate_drafts(drafts, validator)
    return [
        Output(
            "accepted_drafts",
            append_to_folder(
                get_valid_orders(validated_df, "draft_id"), lake_path, ACCEPTED_DRAFTS
            ),
        ),
        Output(
            "rejected_drafts",
            append_to_folder(
                get_rejected_records(validated_df), rejects_path, REJECTED_DRAFTS
            ),
        ),
    ]
