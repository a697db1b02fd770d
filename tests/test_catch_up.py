"""Tests for backfilling recovered orders into every table across reruns and an interruption. Corrupt records are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill.model.events import EXTENDED_ORDER_EVENT
from ordermill.model.tables import DEAD_LETTERS, ORDER_LOG
from ordermill.plans.catch_up import REJECTED_ORDERS, CatchUpJob
from ordermill.plans.recovery import MULTI_SCHEMA_VALIDATOR
from ordermill.sources.logs import FileLog
from ordermill.streaming.orders_job import JobLocations, OrdersJob
from tests.builders import (
    timestamp_at,
    deliver,
    dead_letter_envelope,
    encode_frame,
    make_log_records,
    order,
    record,
    shipment,
    table,
)
from tests.compare import assert_rows_equal


def encode_extended_order(*args, **overrides):
    return encode_frame(order(*args, extension="x", **overrides), EXTENDED_ORDER_EVENT)


def test_catch_up_is_idempotent_across_all_tables(spark, store, tmp_path, monkeypatch):
    messages = [
        order("a", 600),
        encode_extended_order("closed", 0),
        encode_extended_order("open", 610),
        encode_extended_order("odd", region="Atlantis"),
        encode_extended_order("lost"),
    ]
    orders = FileLog(
        deliver(tmp_path / "orders", ORDER_LOG, make_log_records(*messages, b"junk")),
        "orders",
    )
    shipments = FileLog(
        deliver(
            tmp_path / "shipments", ORDER_LOG, make_log_records(shipment("closed", 9))
        ),
        "shipments",
    )
    job = OrdersJob(
        spark, orders, shipments, JobLocations.under(spark, f"{tmp_path}/job")
    )
    job.drain()

    # The archived dead letter for offset 4 takes precedence over the job's own, despite its later failure time.
    dead_letters = [
        dead_letter_envelope(4, b"junk", failed_at="2999-01-01 00:00:00"),
        dead_letter_envelope(99, encode_extended_order("closed", 0)),
    ]
    archive_df = table(
        spark,
        DEAD_LETTERS,
        (record(value, n, msg_key=None) for n, value in enumerate(dead_letters)),
    )
    catch_up = CatchUpJob(job, store, store)

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OrdersJob, "drain", raise_interrupted)
        catch_up.run(MULTI_SCHEMA_VALIDATOR, [archive_df])
    day = date(2026, 3, 22)
    for _ in range(2):
        assert catch_up.run(MULTI_SCHEMA_VALIDATOR, [archive_df]).success
        expected = [
            (day, "Europe", 3, 0, 4, 4, 4, Decimal("40.00"), 2),
            (day, "Atlantis", 0, 1, 0, 0, 0, None, 0),
        ]
        assert_rows_equal(catch_up.summary(), expected)
    assert spark.read.parquet(job.places.bronze).count() == 4
    assert_rows_equal(
        store.table(REJECTED_ORDERS).read().select("event_id", "broken_rule"),
        [("odd", "in_set:region")],
    )

    # A one-minute window that was still open retains its recovered order when the stream updates it.
    deliver(orders.path, ORDER_LOG, make_log_records(order("b", 620), first_offset=6))
    job.drain()
    assert_rows_equal(
        job.places.live.read().select("window_start", "order_count"),
        [(timestamp_at(0), 2), (timestamp_at(600), 3)],
    )
