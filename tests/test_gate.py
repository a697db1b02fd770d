"""Tests for order rejection reasons, fault injection and dead letters. All invalid events are synthetic."""

import base64
from collections import Counter
from math import nan

import pytest

from ordermill.model.events import EXTENDED_ORDER_EVENT, ORDER_EVENT, QUANTITY_FIELDS
from ordermill.model.tables import DEAD_LETTERS, ORDER_CSV_LINES, ORDER_LOG, TableSpec
from ordermill.operators.dead_letters import RECOVERED_ORDERS
from ordermill.operators.events import decode_shipments, inspect_log
from ordermill.operators.faults import FAULT_VARIANTS, sample_faults, encode_with_faults
from ordermill.operators.fulfillment import match_shipments
from ordermill.operators.gate import DEFAULT_VALIDATOR, OrderValidator
from ordermill.plans.recovery import replay_dead_letters
from ordermill.plans.traffic import Traffic, count_sends_by_variant
from ordermill.queries.ingest import (
    ORDER_GATE_REASONS_SQL,
    csv_load_report,
    publish_drill_traffic,
)
from ordermill.queries.streams import stream_dead_letters
from ordermill.sources.logs import FileLog
from tests import awkward
from tests.builders import (
    T0,
    dead_letter_envelope,
    encode_frame,
    make_log_records,
    order,
    record,
    read_input_rows,
    table,
)
from tests.compare import assert_rows_equal, connect_duckdb, collect_records

EVENTS = TableSpec("events", ORDER_EVENT.fields)

VALIDATION_CASES = [
    (order(), None),
    (order(units_sold=100_000, unit_price=1000.0, total_revenue=1e8), None),
    (order(units_sold=1, unit_price=10_000.0, total_revenue=10_100.0), None),
    (order(unit_price=-0.0, total_revenue=0.01), None),
    (order(ship_date="2025-01-05", region="Atlantis", total_cost=nan), None),
    (encode_frame(order())[:-1], "malformed_bytes"),
    (
        order(units_sold=-1, unit_price=-1.0, total_revenue=-1.0),
        "negative_value:units_sold",
    ),
    (order(units_sold=10**9, unit_price=-1.0), "negative_value:unit_price"),
    (order(total_revenue=-10.0), "negative_value:total_revenue"),
    (order(units_sold=100_001), "extreme_outlier_numeric"),
    (order(unit_price=nan), "extreme_outlier_numeric"),
    (order(total_revenue=10.12, ship_date="2020-01-01"), "revenue_quantity_mismatch"),
    (
        order(order_date="2025-9-1", ship_date="2025-10-1", event_time=""),
        "invalid_date_order",
    ),
    (order(event_time="yesterday"), "invalid_timestamp"),
]


def test_assigns_first_matching_rejection_reason(spark):
    values, reasons = zip(*VALIDATION_CASES)
    validated_df = DEFAULT_VALIDATOR.judge_log(
        table(spark, ORDER_LOG, make_log_records(*values))
    )
    assert_rows_equal(
        validated_df.select("log_offset", "dlq_reason"), enumerate(reasons)
    )


def test_limits_and_accepted_schemas_are_configurable(spark):
    extended_frame = encode_frame(
        order(units_sold=2, total_revenue=5.0, extension=""), EXTENDED_ORDER_EVENT
    )
    validator = OrderValidator(
        schemas=(ORDER_EVENT, EXTENDED_ORDER_EVENT), max_units_sold=3
    )
    validated_df = validator.judge_log(
        table(
            spark,
            ORDER_LOG,
            make_log_records(order(), extended_frame, extended_frame[:-1]),
        )
    )
    expected = ["extreme_outlier_numeric", None, "malformed_bytes"]
    assert_rows_equal(
        validated_df.select("log_offset", "dlq_reason"), enumerate(expected)
    )


def create_events_df(spark, count):
    return table(spark, EVENTS, (order(f"e{n}") for n in range(count)))


@pytest.mark.parametrize(("odds", "share"), [(50, 0.02), (1, 1)])
def test_injects_faults_at_requested_rate(spark, odds, share):
    fault_count = (
        encode_with_faults(create_events_df(spark, 20_000), sample_faults(odds))
        .filter("variant != 'none'")
        .count()
    )
    assert fault_count / 20_000 == pytest.approx(share, rel=0.15 if odds == 50 else 0)


def test_fault_modifies_only_target_fields(spark):
    messages = collect_records(
        encode_with_faults(create_events_df(spark, 300), sample_faults(1))
    )
    assert {row["variant"] for row in messages} == set(FAULT_VARIANTS)
    single_quantity_changes = [{name} for name in QUANTITY_FIELDS]
    allowed_changes = {
        "negative_numeric": single_quantity_changes,
        "extreme_outlier_numeric": single_quantity_changes,
        "invalid_date_order": [{"order_date", "ship_date"}],
        "revenue_quantity_mismatch": [{"total_revenue"}],
        "malformed_bytes": [set()],
    }
    for row in messages:
        changed_fields = {
            name for name, value in order(row["event_id"]).items() if row[name] != value
        }
        assert changed_fields in allowed_changes[row["variant"]] and row["effective"]
        assert row["msg_value"][5:] == encode_frame(row)[5:]
        assert (row["msg_value"][:5] != ORDER_EVENT.header) == (
            row["variant"] == "malformed_bytes"
        )


def test_generated_traffic_rejections_and_fulfillments_match_send_counts(
    spark, store, tmp_path
):
    header, line = awkward.CSV_LINES[:2]
    lines_df = table(
        spark,
        ORDER_CSV_LINES,
        [header, *(line | {"line_no": n} for n in range(2, 402))],
    )
    orders = FileLog(f"{tmp_path}/orders", "orders")
    shipments = FileLog(f"{tmp_path}/shipments", "shipments")
    send_counts = collect_records(
        count_sends_by_variant(
            Traffic(T0, fault_rate=0.25).send(lines_df, orders, shipments, store, "run")
        )
    )

    reasons = (
        row["dlq_reason"] or "none"
        for row in collect_records(DEFAULT_VALIDATOR.judge_log(orders.read(spark)))
    )
    reason_counts = Counter(
        "negative_numeric" if reason.startswith("negative") else reason
        for reason in reasons
    )
    assert reason_counts == {row["variant"]: row["orders_sent"] for row in send_counts}
    assert inspect_log(shipments.read(spark)).filter("msg_key = '7'").count() == 400
    assert sum(row["shipments_sent"] for row in send_counts) == 400
    facts_df = match_shipments(
        DEFAULT_VALIDATOR.valid_orders(orders.read(spark)),
        decode_shipments(shipments.read(spark)),
    )
    seconds = [fact["fulfillment_seconds"] for fact in collect_records(facts_df)]
    assert (
        len(seconds) == reason_counts["none"]
        and 5 <= min(seconds) < 8
        and 27 < max(seconds) <= 30
    )


def test_generated_traffic_covers_every_accepted_line(spark, data):
    accepted_count = sum(
        row["line_count"]
        for row in collect_records(
            csv_load_report(spark, data).filter("outcome = 'accepted'")
        )
    )
    assert (
        sum(
            row["orders_sent"]
            for row in collect_records(publish_drill_traffic(spark, data))
        )
        == accepted_count
    )


def test_dead_letters_preserve_reason_source_and_raw_bytes(spark, data):
    reasons_by_position = {
        row[:2]: row[3]
        for row in connect_duckdb(data).sql(ORDER_GATE_REASONS_SQL).fetchall()
    }
    expected = []
    for source in read_input_rows(data, ORDER_LOG):
        position = (source["log_partition"], source["log_offset"])
        key = source["msg_key"]
        value = source["msg_value"]
        if reasons_by_position[position]:
            is_utf8_key = (
                key is not None and key.decode(errors="ignore").encode() == key
            )
            encoded = None if value is None else base64.b64encode(value).decode()
            details = (
                reasons_by_position[position],
                "orders",
                source["log_ts"],
                encoded,
            )
            expected.append(
                (*position, key.decode() if is_utf8_key else None, *details)
            )
    assert_rows_equal(
        stream_dead_letters(spark, data)
        .filter("failed_at IS NOT NULL")
        .drop("failed_at"),
        expected,
    )


def test_dead_letter_replay_is_idempotent(spark, store):
    extended_frame = encode_frame(order("newer", extension="x"), EXTENDED_ORDER_EVENT)
    values = [
        dead_letter_envelope(1, extended_frame),
        dead_letter_envelope(1, extended_frame),
        dead_letter_envelope(2, encode_frame(order(units_sold=-1))),
        "{cut",
    ]
    dead_letters_df = table(
        spark,
        DEAD_LETTERS,
        (record(value, n, msg_key=None) for n, value in enumerate(values)),
    )
    for _ in range(2):
        replay_dead_letters(dead_letters_df, store)

    def read_column(table_name, column):
        return store.table(TableSpec(table_name, {column: "string"})).read()

    assert_rows_equal(
        store.table(RECOVERED_ORDERS).read().select("event_id", "source_offset"),
        [("newer", 1)],
    )
    assert_rows_equal(
        read_column("still_rejected", "dlq_reason"), [("negative_value:units_sold",)]
    )
    assert_rows_equal(read_column("unreadable_letters", "msg_value"), [("{cut",)])
