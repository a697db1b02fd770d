"""Test the traffic generator end to end against a pure-Python reference. Corrupt events are injected deliberately."""

import hashlib
import struct
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from ordermill.model.events import ORDER_EVENT, QUANTITY_FIELDS, SHIPPED_EVENT
from ordermill.model.tables import ORDER_CSV_LINES
from ordermill.operators.csv_orders import CSV_HEADERS
from ordermill.operators.events import with_event
from ordermill.operators.faults import FAULT_VARIANTS
from ordermill.plans.traffic import SEND_KEY, Traffic
from ordermill.queries.ingest import TRAFFIC_START, send_order_traffic
from ordermill.sources.logs import FileLog
from tests import awkward
from tests.builders import T0, timestamp_at, read_input_rows, table
from tests.compare import collect_records
from tests.test_csv_orders import parse_lines

MILLISECOND = timedelta(milliseconds=1)


def corrupt_event(event, variant, field):
    overrides = {
        "negative_numeric": {field: -abs(event[field])},
        "invalid_date_order": {
            "order_date": event["ship_date"],
            "ship_date": event["order_date"],
        },
        "extreme_outlier_numeric": {
            field: {"units_sold": 2e9, "unit_price": 1e9, "total_revenue": 1e12}[field]
        },
        "revenue_quantity_mismatch": {
            "total_revenue": round(5 * event["units_sold"] * event["unit_price"], 2)
        },
    }
    return event | overrides.get(variant, {})


def expected_sends(lines):
    lines_by_file = defaultdict(list)
    for file, line_no, _, key, values in sorted(
        parse_lines(lines), key=lambda line: line[:2]
    ):
        if values:
            lines_by_file[file].append((line_no, key, dict(zip(CSV_HEADERS, values))))
    for file, valid_lines in lines_by_file.items():
        sends = ((pass_no, *line) for pass_no in (1, 2) for line in valid_lines)
        for send_index, (pass_no, line_no, key, event) in enumerate(sends):
            fault_hash, variant_hash, field_hash, delay_hash = struct.unpack(
                ">4I", hashlib.md5(f"{file}:{line_no}:{pass_no}".encode()).digest()
            )
            variant = (
                FAULT_VARIANTS[variant_hash % 5]
                if fault_hash < 0.02 * 2**32
                else "none"
            )
            sent_at = TRAFFIC_START + 10 * send_index * MILLISECOND
            timestamps = sent_at, sent_at + (5000 + delay_hash % 25001) * MILLISECOND
            yield (file, line_no, pass_no), variant, timestamps, key, corrupt_event(
                event, variant, QUANTITY_FIELDS[field_hash % 3]
            )


def test_sent_orders_have_expected_timestamps_faults_and_shipments(spark, data):
    sends_df = send_order_traffic(spark, data)
    repaired_df = sends_df.selectExpr(
        "*", f"overlay(order_value, X'{ORDER_EVENT.header.hex()}', 1) AS msg_value"
    )
    orders_df = (
        with_event(repaired_df, [ORDER_EVENT])
        .withColumnRenamed("event", "order")
        .drop("msg_value")
    )
    rows = collect_records(
        with_event(
            orders_df.withColumnRenamed("shipment_value", "msg_value"), [SHIPPED_EVENT]
        )
    )
    assert len(
        {
            uuid.UUID(row[column]["event_id"])
            for row in rows
            for column in ("order", "event")
        }
    ) == 2 * len(rows)

    unmatched_rows = {tuple(row[name] for name in SEND_KEY): row for row in rows}
    for send_key, variant, timestamps, order_key, event in expected_sends(
        read_input_rows(data, ORDER_CSV_LINES)
    ):
        row = unmatched_rows.pop(send_key)
        order, shipment = row["order"], row["event"]
        assert (
            row["variant"],
            row["event_ts"],
            row["shipped_ts"],
            row["order_key"],
        ) == (variant, *timestamps, order_key)
        assert {name: order[name] for name in event} == event
        assert row["order_value"].startswith(ORDER_EVENT.header) == (
            variant != "malformed_bytes"
        )
        assert (
            tuple(
                map(
                    datetime.fromisoformat,
                    (order["event_time"], shipment["shipped_at"]),
                )
            )
            == timestamps
        )
        assert row["event_id"] == order["event_id"] == shipment["placed_event_id"]
        assert int(row["shipment_key"]) == shipment["order_id"] == order["order_id"]
    assert not unmatched_rows


@pytest.mark.parametrize("rate", [0, 0.3, 1])
def test_faults_are_injected_at_configured_rate(spark, store, tmp_path, rate):
    header, line = awkward.CSV_LINES[:2]
    lines = table(
        spark,
        ORDER_CSV_LINES,
        [header, *(line | {"line_no": 100 * n} for n in range(1, 4001))],
    )
    logs = (FileLog(f"{tmp_path}/{topic}", topic) for topic in ("orders", "shipments"))
    sends = collect_records(
        Traffic(T0, sends_per_second=4, fault_rate=rate).send(
            lines, *logs, store, "run"
        )
    )
    actual_rate = sum(send["variant"] != "none" for send in sends) / 4000
    assert actual_rate == pytest.approx(rate, abs=0.02 if 0 < rate < 1 else 0)
    assert all(
        send["event_ts"] == timestamp_at((send["line_no"] // 100 - 1) / 4)
        for send in sends
    )


@pytest.mark.parametrize(
    "setting", [{"fault_rate": 1.1}, {"passes": 0}, {"min_delay": timedelta(hours=1)}]
)
def test_traffic_generator_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Traffic(T0, **setting)
