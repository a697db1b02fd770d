"""Tests for schema validation of JSON drafts, checked against the standard library parser."""

import json
import re
from datetime import datetime

from ordermill.model.events import ORDER_EVENT
from ordermill.model.tables import DRAFT_EVENTS
from ordermill.operators.drafts import find_schema_violations
from ordermill.queries.ingest import draft_contract_violations
from ordermill.queries.streams import stream_json_ingest
from tests.builders import timestamp_at, order, read_input_rows, table
from tests.compare import assert_rows_equal

TYPE_VALIDATORS = {
    "string": lambda value: type(value) is str,
    "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "long": lambda value: type(value) is int and -(2**63) <= value < 2**63,
    "double": lambda value: type(value) in (int, float),
}


def parse(payload):
    try:
        # NaN and Infinity are not valid JSON; int() rejects them with a ValueError.
        value = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def violations(event):
    if event is None:
        yield None, "malformed_json"
        return
    for name, field_type in ORDER_EVENT.fields.items():
        if name not in event:
            yield name, "missing_field"
        elif event[name] is None:
            yield name, "null_field"
        elif not TYPE_VALIDATORS[field_type](event[name]):
            yield name, "type_mismatch"


def parse_timestamp(text):
    try:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text
        )
        return format_match and datetime.fromisoformat(text)
    except ValueError:
        return None


def expected_reasons(event):
    for name, violation in violations(event):
        yield f"{violation}:{name}" if name else violation
    yield from (
        f"negative_value:{name}"
        for name in ("units_sold", "unit_price", "total_revenue")
        if event[name] < 0
    )
    if (
        event["units_sold"] > 1e5
        or event["unit_price"] > 1e4
        or event["total_revenue"] > 1e8
    ):
        yield "extreme_outlier_numeric"
    expected_revenue = event["units_sold"] * event["unit_price"]
    if abs(event["total_revenue"] - expected_revenue) > 0.01 * expected_revenue + 0.01:
        yield "revenue_quantity_mismatch"
    if event["order_date"] > event["ship_date"]:
        yield "invalid_date_order"
    yield "valid" if parse_timestamp(event["event_time"]) else "invalid_timestamp"


def test_reports_every_schema_violation(spark, data):
    drafts = read_input_rows(data, DRAFT_EVENTS)
    expected = [
        (draft["draft_id"], *violation)
        for draft in drafts
        for violation in violations(parse(draft["payload"]))
    ]
    assert_rows_equal(draft_contract_violations(spark, data), expected)


def test_streamed_drafts_are_stored_or_rejected_with_first_error(spark, data):
    def get_expected_outcome(event):
        if (reason := next(expected_reasons(event))) != "valid":
            return reason, None, None, None, None
        return (
            reason,
            event["event_id"],
            parse_timestamp(event["event_time"]),
            event["country"],
            float(event["total_revenue"]),
        )

    expected = [
        (draft["draft_id"], *get_expected_outcome(parse(draft["payload"])))
        for draft in read_input_rows(data, DRAFT_EVENTS)
    ]
    assert_rows_equal(stream_json_ingest(spark, data), expected)


def test_duplicate_nested_keys_are_not_malformed_json(spark):
    regions = ['{"a":1,"a":2}', '{"a":1,"a":2}, "region": "Asia"', '{"a":1,"a":}']
    payloads = (json.dumps(order()).replace('"Europe"', region) for region in regions)
    drafts = (
        {"draft_id": n, "received_at": timestamp_at(0), "payload": payload}
        for n, payload in enumerate(payloads)
    )
    violations_df = find_schema_violations(table(spark, DRAFT_EVENTS, drafts))
    assert_rows_equal(
        violations_df, [(0, "region", "type_mismatch"), (2, None, "malformed_json")]
    )
