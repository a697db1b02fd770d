"""Dead-letter queue (DLQ) operators: wrap rejected records with their reason, source offset and raw bytes.

Delivery is at least once, so consumers should count distinct source records rather than DLQ messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    length,
    lit,
    replace,
    struct,
    to_json,
    unbase64,
    when,
)

from ordermill.functions.columns import any_null, once
from ordermill.functions.frames import decode_message_key
from ordermill.functions.json_text import parse_json_object
from ordermill.functions.times import format_utc, parse_utc, utc_date
from ordermill.model.tables import BRONZE_ORDERS
from ordermill.operators.gate import (
    DEFAULT_VALIDATOR,
    OrderValidator,
    validation_outcome,
)

SOURCE_RECORD_KEY = ("source_topic", "source_partition", "source_offset")
UNREADABLE = "unreadable_envelope"

RECOVERED_ORDERS = BRONZE_ORDERS.extended(
    "recovered_orders",
    source_topic="string",
    source_partition="int",
    source_offset="bigint",
)

# Envelope fields and their JSON types. raw_value_base64 is omitted when the record's value is null.
ENVELOPE_FIELDS = {
    "dlq_reason": "string",
    "source_topic": "string",
    "source_partition": "int",
    "source_offset": "long",
    "kafka_timestamp": "string",
    "failed_at": "string",
    "raw_value_base64": "string",
}
_TIME_FIELDS = ("kafka_timestamp", "failed_at")


def _strip_line_breaks(encoded: Column) -> Column:
    return replace(replace(encoded, lit("\r")), lit("\n"))


def to_dead_letters(rejected_records: DataFrame, source_topic: str) -> DataFrame:
    """Convert rejected log records to DLQ records, preserving the source partition and offset."""
    envelope = struct(
        col("dlq_reason"),
        lit(source_topic).alias("source_topic"),
        col("log_partition").alias("source_partition"),
        col("log_offset").alias("source_offset"),
        format_utc("log_ts").alias("kafka_timestamp"),
        format_utc(current_timestamp()).alias("failed_at"),
        _strip_line_breaks(base64("msg_value")).alias("raw_value_base64"),
    )
    return rejected_records.select(
        "log_offset",
        "log_partition",
        current_timestamp().alias("log_ts"),
        decode_message_key(col("msg_key")).alias("msg_key"),
        to_json(envelope).alias("msg_value"),
    )


def parse_envelopes(dead_letters: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and the typed envelope fields, which are all null for an unreadable envelope."""
    timestamp_cols = {name: parse_utc(col(name)) for name in _TIME_FIELDS}
    has_required_fields = ~any_null(
        name for name in ENVELOPE_FIELDS if name != "raw_value_base64"
    )
    return (
        dead_letters.withColumn(
            "parsed", once(parse_json_object("msg_value", ENVELOPE_FIELDS))
        )
        .select(*dead_letters.columns, "parsed.typed.*")
        .withColumns(timestamp_cols)
        .withColumn(
            "envelope", once(when(has_required_fields, struct(*ENVELOPE_FIELDS)))
        )
        .select(
            *dead_letters.columns, isnotnull("envelope").alias("readable"), "envelope.*"
        )
    )


def deduplicate_dead_letters(
    envelopes: DataFrame, *columns: str, first_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` from the earliest dead letter per source record, with the message count in ``letters``.

    The ``first_by`` columns take precedence over ``failed_at`` in the sort order. Unless filtered out beforehand,
    unreadable envelopes are grouped into one extra row with a null source key.
    """
    sort_cols = (*first_by, "failed_at", "log_partition", "log_offset")
    earliest = F.min(
        struct(*sort_cols, *(name for name in columns if name not in sort_cols))
    )
    return (
        envelopes.groupBy(*SOURCE_RECORD_KEY)
        .agg(earliest.alias("first"), count("*").alias("letters"))
        .select(*SOURCE_RECORD_KEY, *(f"first.{name}" for name in columns), "letters")
    )


def decode_original_value() -> Column:
    """Decode the original message value from a parsed envelope; null if it is not valid padded base64."""
    encoded = _strip_line_breaks(col("raw_value_base64"))
    is_valid_base64 = encoded.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        length(encoded) % 4 == 0
    )
    return when(is_valid_base64, unbase64(encoded))


def revalidate_dead_letters(
    envelopes: DataFrame,
    validator: OrderValidator = DEFAULT_VALIDATOR,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Revalidate each distinct source record, keeping its original rejection reason as ``stored_reason``."""
    columns = ("log_partition", "log_offset", "dlq_reason", "raw_value_base64")
    deduplicated = deduplicate_dead_letters(
        envelopes.filter("readable"), *columns, first_by=first_by
    )
    records = deduplicated.withColumnRenamed("dlq_reason", "stored_reason").withColumn(
        "msg_value", once(decode_original_value())
    )
    return validator.judge_log(records)


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count source records and DLQ messages by rejection date and reason; unreadable envelopes get their own row."""
    deduplicated = deduplicate_dead_letters(
        parse_envelopes(dead_letters), "kafka_timestamp", "dlq_reason"
    )
    return deduplicated.groupBy(
        utc_date("kafka_timestamp").alias("reject_date"),
        coalesce("dlq_reason", lit(UNREADABLE)).alias("dlq_reason"),
    ).agg(count("source_topic").alias("records"), F.sum("letters").alias("letters"))


def compare_rejection_reasons(
    dead_letters: DataFrame, validator: OrderValidator = DEFAULT_VALIDATOR
) -> DataFrame:
    """Count source records by original rejection reason and current validation outcome."""
    revalidated = revalidate_dead_letters(parse_envelopes(dead_letters), validator)
    return revalidated.groupBy(
        "stored_reason", validation_outcome().alias("current_reason")
    ).agg(count("*").alias("records"))
