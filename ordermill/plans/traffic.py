"""Simulate a producer: replay source orders at a fixed rate, inject faults, and emit a shipment for each order.

Event times are derived from each order's position in its file, so all events are generated at once without waiting.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    lit,
    md5,
    sequence,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.columns import deterministic_uuid, once
from ordermill.functions.times import SECOND, format_iso, timestamp_literal, to_micros
from ordermill.model.events import ORDER_EVENT, SHIPPED_EVENT, EventSchema
from ordermill.operators.csv_orders import ACCEPTED, parse_lines
from ordermill.operators.events import with_message
from ordermill.operators.faults import (
    NO_FAULT,
    FaultDraw,
    add_random_delay,
    encode_with_faults,
)
from ordermill.operators.running import SeriesSpec, with_preceding_sum
from ordermill.session import run_concurrently
from ordermill.sources.folders import FolderStore
from ordermill.sources.logs import Log
from ordermill.sources.workspace import materialize

logger = logging.getLogger(__name__)

SEND_KEY = ("file_name", "line_no", "pass_no")

# Lines are numbered in slices of this size so that a large file is distributed across the cluster.
_SLICE_LINES = 100_000


def _digest_word(index: int) -> Column:
    """Extract the 32-bit word at ``index`` (0-3) from the ``digest`` column."""
    return conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("bigint")


@dataclass(frozen=True)
class Traffic:
    """Generates traffic from source files. Faults and delays are seeded only by file name, line number and pass."""

    start: datetime
    sends_per_second: float = 100
    passes: int = 1
    fault_rate: float = 0.02
    min_delay: timedelta = 5 * SECOND
    max_delay: timedelta = 30 * SECOND
    order_schema: EventSchema = ORDER_EVENT
    shipment_schema: EventSchema = SHIPPED_EVENT

    def __post_init__(self) -> None:
        if not 0 <= self.fault_rate <= 1:
            raise ValueError("the fault rate must be from 0 to 1")
        if (
            self.sends_per_second <= 0
            or self.passes < 1
            or self.min_delay > self.max_delay
        ):
            raise ValueError(
                "traffic needs a positive rate, at least one pass, and its delay bounds in order"
            )

    def send(
        self,
        lines: DataFrame,
        order_log: Log,
        shipment_log: Log,
        store: FolderStore,
        run_id: str,
    ) -> DataFrame:
        """Publish parseable lines and save rejected ones. Return one row per send with its order and shipment messages.

        Event IDs are derived from ``run_id``, so they are stable across task retries but differ between runs.
        """
        is_accepted = col("outcome") == ACCEPTED
        parsed = materialize(
            parse_lines(lines).withColumn(
                "line_text", when(~is_accepted, col("line_text"))
            ),
            "lines",
        )
        sends = materialize(
            self._framed(self._timed(parsed.filter(is_accepted)), run_id), "outbox"
        )
        _, _, rejected_count, variant_counts = run_concurrently(
            lines.sparkSession,
            lambda: order_log.publish(
                sends.selectExpr("order_key AS msg_key", "order_value AS msg_value")
            ),
            lambda: shipment_log.publish(
                sends.selectExpr(
                    "shipment_key AS msg_key", "shipment_value AS msg_value"
                )
            ),
            lambda: store.save(
                "refused_lines",
                parsed.filter(~is_accepted).select(*lines.columns, "outcome"),
            ).count(),
            lambda: {
                row.variant: row.orders_sent
                for row in store.save(
                    "traffic_tally", count_sends_by_variant(sends)
                ).collect()
            },
        )
        sent_count = sum(variant_counts.values())
        no_fault_count = variant_counts.pop(NO_FAULT, 0)
        logger.info(
            "sent and shipped %d orders, %d unspoiled and %s; refused %d lines",
            sent_count,
            no_fault_count,
            variant_counts,
            rejected_count,
        )
        return sends

    def _timed(self, orders: DataFrame) -> DataFrame:
        sliced = orders.withColumn("slice", expr(f"line_no DIV {_SLICE_LINES}"))
        numbered = with_preceding_sum(
            sliced, SeriesSpec(("file_name",), ("line_no",)), lit(1), "earlier"
        )
        sends = numbered.join(orders.groupBy("file_name").count(), "file_name")
        sends = sends.withColumn("pass_no", explode(sequence(lit(1), lit(self.passes))))
        elapsed_micros = F.round(
            expr("(pass_no - 1) * count + earlier")
            * (to_micros(SECOND) / self.sends_per_second)
        )
        return sends.withColumn(
            "event_ts",
            timestamp_micros(
                unix_micros(timestamp_literal(self.start)) + elapsed_micros.cast("long")
            ),
        )

    def _framed(self, sends: DataFrame, run_id: str) -> DataFrame:
        events = sends.withColumn(
            "digest", once(md5(concat_ws(":", *SEND_KEY)))
        ).withColumns(
            {
                "event_id": deterministic_uuid(lit(run_id), col("digest")),
                "event_time": format_iso("event_ts"),
                "shipped_ts": add_random_delay(
                    "event_ts", _digest_word(3), self.min_delay, self.max_delay
                ),
                "order_key": col("msg_key"),
            }
        )
        fault_draw = FaultDraw(
            _digest_word(0) < self.fault_rate * 2**32,
            variant=_digest_word(1),
            field=_digest_word(2),
            damage=_digest_word(2),
        )
        shipments = encode_with_faults(
            events, fault_draw, self.order_schema
        ).withColumns(
            {
                "order_value": col("msg_value"),
                "placed_event_id": col("event_id"),
                "event_id": deterministic_uuid(lit("shipped"), col("event_id")),
                "shipped_at": format_iso("shipped_ts"),
            }
        )
        return with_message(shipments, self.shipment_schema).selectExpr(
            *SEND_KEY,
            "variant",
            "effective",
            "placed_event_id AS event_id",
            "event_ts",
            "shipped_ts",
            "order_key",
            "order_value",
            "msg_key AS shipment_key",
            "msg_value AS shipment_value",
        )


def count_sends_by_variant(sends: DataFrame) -> DataFrame:
    """Count orders sent, orders actually altered by the fault, and shipments sent for each fault variant."""
    return sends.groupBy("variant").agg(
        count("*").alias("orders_sent"),
        count_if("effective").alias("orders_spoiled"),
        count("shipment_value").alias("shipments_sent"),
    )
