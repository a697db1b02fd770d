"""Streaming job that reads the order and shipment logs and writes bronze, dead letters, live totals and facts.

::

    order log --> validation --> validated records --+--> dead letters
                                                     +--> bronze
                                                     +--> live table
                                                     +--> fulfillment facts <-- shipment log

Each record is decoded and validated once, then committed to a staging folder. Each output is a separate query
with its own checkpoint that reads only the columns it needs from that folder. A query that fails or lags, for
example because the serving database is down, does not block the others.

A streaming file sink does not support other writers. Orders recovered later are therefore written to a second
folder, which the bronze, live table and facts outputs also read.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, length, lit, zeroifnull

from ordermill.functions.columns import union_all
from ordermill.functions.times import MINUTE, period_start, shift_timestamp, utc_date
from ordermill.model.events import DEAD_LETTERS_TOPIC, SHIPPED_EVENT, EventSchema
from ordermill.model.tables import (
    BRONZE_ORDERS,
    DEAD_LETTERS,
    FULFILLMENT_FACTS,
    LIVE_METRICS,
    TableSpec,
)
from ordermill.operators.dead_letters import (
    RECOVERED_ORDERS,
    SOURCE_RECORD_KEY,
    parse_envelopes,
    decode_original_value,
    to_dead_letters,
)
from ordermill.operators.events import decode_shipments
from ordermill.operators.gate import (
    DEFAULT_VALIDATOR,
    OrderValidator,
    get_rejected_records,
)
from ordermill.session import map_concurrently
from ordermill.sources.datasets import read_parquet, stream_parquet
from ordermill.sources.filesystem import Folder
from ordermill.sources.folders import FolderStore
from ordermill.sources.logs import FileLog, Log
from ordermill.sources.stores import Table
from ordermill.streaming.checkpoints import FILE_OFFSET_KEY, Checkpoint
from ordermill.streaming.event_time import EVENT_TIME_SHIFT
from ordermill.streaming.ingest import (
    BRONZE_OUTPUT,
    DEAD_LETTER_OUTPUT,
    GATE_OUTPUT,
    VALIDATED_RECORDS,
    validation_output,
)
from ordermill.streaming.joins import FACTS_OUTPUT, facts_output, fulfillment_facts
from ordermill.streaming.progress import HealthRecorder
from ordermill.streaming.runtime import (
    Output,
    TriggerMode,
    Progress,
    StreamingQueryGroup,
)
from ordermill.streaming.sinks import append_to_folder
from ordermill.streaming.windows import LIVE_OUTPUT, live_metrics_output

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobLocations:
    """Output and checkpoint locations. If ``dead_letters`` is None, no dead letters are written."""

    judged: str
    admitted: str
    bronze: str
    facts: str
    dead_letters: Log | None
    live: Table
    checkpoints: str

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, keep_rejects: bool = True
    ) -> JobLocations:
        """Return locations that are all subfolders of ``root``."""
        return cls(
            judged=f"{root}/judged",
            admitted=f"{root}/admitted",
            bronze=f"{root}/bronze",
            facts=f"{root}/bronze_fulfillment",
            dead_letters=(
                FileLog(f"{root}/dead_letters", DEAD_LETTERS_TOPIC, DEAD_LETTERS)
                if keep_rejects
                else None
            ),
            live=FolderStore(spark, root).table(LIVE_METRICS),
            checkpoints=f"{root}/checkpoints",
        )


@dataclass(frozen=True)
class OrdersJob:
    """The job's sources, schemas and locations. Fulfillment facts are produced only if ``shipment_log`` is set."""

    spark: SparkSession
    order_log: Log
    shipment_log: Log | None
    places: JobLocations
    gate: OrderValidator = DEFAULT_VALIDATOR
    shipment_schema: EventSchema = SHIPPED_EVENT
    join_lanes: int = 1

    def outputs(self) -> Iterator[Output]:
        """Yield the validation output, followed by the downstream outputs that read its folder."""
        yield validation_output(
            self.order_log.stream(self.spark), self.places.judged, self.gate
        )
        yield from (replace(output, after=GATE_OUTPUT) for output in self._readers())

    def _readers(self) -> Iterator[Output]:
        def stream_recovered(spec: TableSpec) -> DataFrame:
            return stream_parquet(self.spark, self._admissions(spec), spec)

        Folder(self.spark, self.places.judged).create()
        validated_records = stream_parquet(
            self.spark, self.places.judged, VALIDATED_RECORDS
        )
        valid_orders = validated_records.filter(isnull("dlq_reason"))
        orders = union_all(
            df.select(*BRONZE_ORDERS.columns)
            for df in (valid_orders, stream_recovered(RECOVERED_ORDERS))
        )
        if self.shipment_log:
            shipments = decode_shipments(
                self.shipment_log.stream(self.spark), self.shipment_schema
            )
            facts = fulfillment_facts(valid_orders, shipments, lanes=self.join_lanes)
            yield facts_output(
                facts.unionByName(stream_recovered(FULFILLMENT_FACTS)),
                self.places.facts,
            )
        yield live_metrics_output(orders, self.places.live)
        yield Output(
            BRONZE_OUTPUT, append_to_folder(orders, self.places.bronze, BRONZE_ORDERS)
        )
        if self.places.dead_letters:
            dead_letters = to_dead_letters(
                get_rejected_records(validated_records), self.order_log.topic
            )
            yield Output(
                DEAD_LETTER_OUTPUT, self.places.dead_letters.stream_writer(dead_letters)
            )

    def logs_by_output(self) -> dict[str, tuple[Log, ...]]:
        """Map each output name to the logs it consumes, in source order."""
        output_names = [
            BRONZE_OUTPUT,
            LIVE_OUTPUT,
            *([DEAD_LETTER_OUTPUT] if self.places.dead_letters else []),
        ]
        join_logs = (
            {FACTS_OUTPUT: (self.order_log, self.shipment_log)}
            if self.shipment_log
            else {}
        )
        return dict.fromkeys(output_names, (self.order_log,)) | join_logs

    def _admissions(self, spec: TableSpec) -> str:
        return f"{self.places.admitted}/whole-*/{spec.name}"

    def admit(self, orders: DataFrame, facts: DataFrame) -> None:
        """Atomically publish recovered orders and their facts to the downstream outputs."""
        batch_id = uuid.uuid4().hex
        datasets = {
            spec.name: spec.conform(df)
            for spec, df in ((RECOVERED_ORDERS, orders), (FULFILLMENT_FACTS, facts))
        }
        map_concurrently(
            self.spark,
            lambda name: datasets[name].write.parquet(
                f"{self.places.admitted}/{batch_id}/{name}"
            ),
            datasets,
        )
        Folder(self.spark, self.places.admitted).rename(batch_id, f"whole-{batch_id}")

    def admitted(self) -> DataFrame:
        """Return all recovered orders published by :meth:`admit`."""
        if not Folder(self.spark, self._admissions(RECOVERED_ORDERS)).matches_any():
            return RECOVERED_ORDERS.empty(self.spark)
        return read_parquet(
            self.spark, self._admissions(RECOVERED_ORDERS), RECOVERED_ORDERS
        )

    @contextmanager
    def started(
        self, trigger_mode: TriggerMode, monitored: bool = False
    ) -> Iterator[StreamingQueryGroup]:
        """Start every output from its checkpoint, and stop them all when the context exits."""
        with StreamingQueryGroup(
            self.spark, self.places.checkpoints, trigger_mode, monitored
        ) as streams:
            streams.start(self.outputs())
            yield streams

    def drain(self, recorder: HealthRecorder | None = None) -> None:
        """Process the current backlog. On failure, raise ``OutputsFailed`` after the healthy outputs finish."""
        with self.started(
            TriggerMode.BACKLOG, monitored=recorder is not None
        ) as streams:
            streams.catch_up()
            if recorder:
                self.record_health(streams, recorder)
            streams.raise_failures()

    def run(
        self,
        stop_event: threading.Event,
        recorder: HealthRecorder | None = None,
        poll_seconds: float = 15,
    ) -> None:
        """Run until ``stop_event`` is set or an output fails. Failures are raised so a supervisor can restart the job."""
        with self.started(
            TriggerMode.CONTINUOUS, monitored=recorder is not None
        ) as streams:
            logger.info("running %s", ", ".join(streams.queries))
            stop_requested = False
            while not stop_requested:
                stop_requested = stop_event.wait(poll_seconds)
                if recorder:
                    self.record_health(streams, recorder)
                streams.raise_failures()

    def record_health(
        self, streams: StreamingQueryGroup, recorder: HealthRecorder
    ) -> None:
        """Record the progress reports of batches completed since the last call."""
        reports = streams.take_progress()
        for report in reports:
            for state_operator in report["stateOperators"]:
                if (
                    report["name"] == LIVE_OUTPUT
                    and state_operator["numRowsDroppedByWatermark"]
                ):
                    state_operator["numRowsDroppedByWatermark"] = self._late_orders(
                        report
                    )
        recorder.record(self.spark, reports)

    def _late_orders(self, report: Progress) -> int:
        """Count late orders in the batch's input files, since Spark counts late rows only after partial aggregation."""
        source_progress = report["sources"][0]
        start_offset, end_offset = (
            (source_progress[key] or {}).get(FILE_OFFSET_KEY, -1)
            for key in ("startOffset", "endOffset")
        )
        files = Checkpoint(
            self.spark, f"{self.places.checkpoints}/{LIVE_OUTPUT}"
        ).files(0, end_offset, after=start_offset)
        watermark = lit(report["eventTime"]["watermark"]).cast("timestamp")
        is_late = (
            shift_timestamp(period_start("event_ts", MINUTE), MINUTE + EVENT_TIME_SHIFT)
            <= watermark
        )
        return (
            self.spark.read.schema(VALIDATED_RECORDS.ddl)
            .parquet(*files)
            .filter(isnull("dlq_reason") & is_late)
            .count()
        )

    def bronze(self) -> DataFrame:
        return read_parquet(self.spark, self.places.bronze, BRONZE_ORDERS)

    def facts(self) -> DataFrame:
        if not self.shipment_log:
            return FULFILLMENT_FACTS.empty(self.spark)
        return read_parquet(self.spark, self.places.facts, FULFILLMENT_FACTS)

    def control_totals(self) -> DataFrame:
        """Return a row count and control total per sink and day, for reconciliation across outputs."""

        def select_amounts(
            sink: str, df: DataFrame, day: Column, amount_col: str
        ) -> DataFrame:
            return df.select(
                lit(sink).alias("sink"),
                day.alias("sink_day"),
                expr(f"bigint({amount_col}) amount"),
            )

        sink_amounts = [
            select_amounts("bronze", self.bronze(), col("event_date"), "units_sold"),
            select_amounts(
                "live_metrics",
                self.places.live.read(),
                utc_date("window_start"),
                "order_count",
            ),
        ]
        if self.places.dead_letters:
            dead_letters = parse_envelopes(
                self.places.dead_letters.read(self.spark)
            ).filter("readable")
            payload_size = zeroifnull(length(decode_original_value())).alias("bytes")
            records = dead_letters.select(
                *SOURCE_RECORD_KEY, "kafka_timestamp", payload_size
            ).distinct()
            sink_amounts.append(
                select_amounts("dlq", records, utc_date("kafka_timestamp"), "bytes")
            )
        if self.shipment_log:
            sink_amounts.append(
                select_amounts(
                    "fulfillment",
                    self.facts(),
                    col("event_date"),
                    "fulfillment_seconds",
                )
            )
        aggregations = count("*").alias("row_count"), F.sum("amount").alias(
            "control_total"
        )
        return union_all(sink_amounts).groupBy("sink", "sink_day").agg(*aggregations)
