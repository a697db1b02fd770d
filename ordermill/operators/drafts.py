"""Validate JSON order drafts against the event schema before their fields are used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ordermill.functions.columns import once
from ordermill.functions.json_text import parse_json_object
from ordermill.model.events import ORDER_EVENT, EventSchema
from ordermill.operators.gate import DEFAULT_VALIDATOR, OrderValidator

MALFORMED = "malformed_json"


def find_schema_violations(
    drafts: DataFrame, schema: EventSchema = ORDER_EVENT
) -> DataFrame:
    """Return one row per missing, null or wrongly typed field, or a single row if the payload is not a JSON object."""
    malformed = struct(
        lit(None).cast("string").alias("field_name"), lit(MALFORMED).alias("violation")
    )
    violations = coalesce(
        parse_json_object("payload", schema.fields)["faults"], array(malformed)
    )
    return drafts.select("draft_id", inline(violations))


def validate_drafts(
    drafts: DataFrame, validator: OrderValidator = DEFAULT_VALIDATOR
) -> DataFrame:
    """Add each draft's parsed fields and ``dlq_reason``: its first schema violation, else the validator's result."""
    first_violation = get("event.faults", 0)
    reason = when(isnull("event"), MALFORMED).otherwise(
        concat(first_violation.violation, lit(":"), first_violation.field_name)
    )
    parsed = drafts.withColumn(
        "event", once(parse_json_object("payload", validator.schemas[0].fields))
    )
    schema_checked = parsed.select(
        *drafts.columns, "event.typed.*", reason.alias("violation")
    )
    return validator.judge_events(schema_checked, col("violation")).drop("violation")
