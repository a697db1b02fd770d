"""Start, monitor and stop a job's streaming queries as a group."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from ordermill.session import is_local_mode, overridden, get_unset_defaults

logger = logging.getLogger(__name__)

# The progress report for one micro-batch, parsed from Spark's JSON.
Progress = dict[str, Any]

# By default Spark filters late rows using the previous batch's watermark, so which rows are dropped depends on
# whether a no-data batch happened to run in between. A query with a single stateful operator can use the
# current watermark, which reflects all previously read data.
CURRENT_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# For state that grows with traffic: keep it off-heap in RocksDB, checkpoint changelogs rather than snapshots,
# and use one state store per join partition instead of four.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a local disk, the default checkpoint file manager spawns several shell commands for each file it commits.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_start_lock = threading.Lock()

# Maximum time to wait for a progress report, since listeners receive them asynchronously.
_REPORT_TIMEOUT_SECONDS = 60


class TriggerMode(Enum):
    """Controls when queries trigger micro-batches."""

    BACKLOG = auto()
    """Process what the sources hold at the start, then stop."""
    ON_ARRIVAL = auto()
    """Stay up and start a batch as soon as there is input; for replays."""
    CONTINUOUS = auto()
    """Stay up, each output at its own interval."""


@dataclass(frozen=True)
class Output:
    """Definition of a streaming query that has not been started. ``name`` also names its checkpoint folder."""

    name: str
    writer: DataStreamWriter
    interval: str = "0 seconds"
    settings: Mapping[str, str] = field(default_factory=dict)
    # Whether the query keeps state per event, rather than per window and grouping key.
    state_per_event: bool = False
    # Whether advancing the watermark alone can emit rows, which makes no-data batches worth running.
    emits_on_watermark: bool = False
    # Name of the upstream output whose folder this query reads. The upstream output is started first.
    after: str | None = None


class OutputsFailed(RuntimeError):
    """Raised when one or more streaming queries fail. ``errors`` maps output names to their exceptions."""

    def __init__(self, errors: Mapping[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings. State partitions are capped at the core count, as each commits files every batch."""
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        **get_unset_defaults(spark, _LOCAL_CHECKPOINT_SETTINGS),
    }


@contextmanager
def _use_scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily set the scheduler pool so that, under fair scheduling, a long batch does not block other queries."""
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(key)
    sc.setLocalProperty(key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_pool)


class _ProgressListener(StreamingQueryListener):
    """Buffers the progress report of every batch in the session, since a query retains only its last 100."""

    def __init__(self) -> None:
        self._arrival = threading.Condition()
        self._waiting: list[Progress] = []
        self._last_batch: dict[str, int] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if "addBatch" in event.progress.durationMs:
            with self._arrival:
                self._waiting.append(json.loads(event.progress.json))
                self._last_batch[str(event.progress.runId)] = event.progress.batchId
                self._arrival.notify_all()

    def wait_for(self, query: StreamingQuery) -> None:
        last_batch_id = max(
            (
                report.batchId
                for report in query.recentProgress
                if "addBatch" in report.durationMs
            ),
            default=-1,
        )
        with self._arrival:
            if not self._arrival.wait_for(
                lambda: self._last_batch.get(query.runId, -1) >= last_batch_id,
                _REPORT_TIMEOUT_SECONDS,
            ):
                logger.warning(
                    "Spark has not delivered the report of batch %d of run %s",
                    last_batch_id,
                    query.runId,
                )

    def take(self) -> list[Progress]:
        with self._arrival:
            reports, self._waiting = self._waiting, []
        return reports


class StreamingQueryGroup:
    """A group of running queries, each with its own checkpoint. Exiting the ``with`` block stops them.

    If ``monitored`` is set, progress reports are buffered until :meth:`take_progress` is called, and RocksDB
    tracks the number of state rows, which costs an extra read per write.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoints: str,
        trigger_mode: TriggerMode = TriggerMode.BACKLOG,
        monitored: bool = False,
    ) -> None:
        self.spark = spark
        self.checkpoints = checkpoints
        self.pace = trigger_mode
        self.monitored = monitored
        self.queries: dict[str, StreamingQuery] = {}
        self._reports = _ProgressListener()

    def __enter__(self) -> StreamingQueryGroup:
        if self.monitored:
            self.spark.streams.addListener(self._reports)
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries.values():
            query.stop()
        if self.monitored:
            for query in self.queries.values():
                self._reports.wait_for(query)
            self.spark.streams.removeListener(self._reports)

    def start(self, outputs: Iterable[Output]) -> None:
        for output in outputs:
            writer = output.writer.option(
                "checkpointLocation", f"{self.checkpoints}/{output.name}"
            )
            if self.pace is TriggerMode.CONTINUOUS:
                writer = writer.trigger(processingTime=output.interval)
            elif self.pace is TriggerMode.BACKLOG:
                writer = writer.trigger(availableNow=True)
                if output.after:
                    self._wait_for(self.queries[output.after])
            # A query copies the session configuration when it starts.
            with _start_lock, overridden(
                self.spark, self._settings(output)
            ), _use_scheduler_pool(self.spark, output.name):
                self.queries[output.name] = writer.start()

    def _settings(self, output: Output) -> dict[str, str]:
        """Return the Spark settings for an output, preserving any state store provider set on the session."""
        settings = dict(output.settings)
        if (
            output.state_per_event
            and self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        ):
            settings |= get_unset_defaults(
                self.spark,
                {
                    **_ROCKSDB_STATE_SETTINGS,
                    _TRACK_STATE_ROWS_KEY: str(self.monitored).lower(),
                },
            )
        if is_local_mode(self.spark):
            settings |= _single_machine_settings(self.spark)
        if self.pace is not TriggerMode.CONTINUOUS:
            # No-data batches are not needed to evict expired state; the next batch with input does that.
            settings[_NO_DATA_BATCHES_KEY] = str(output.emits_on_watermark).lower()
        return settings

    def catch_up(self) -> None:
        """Wait for each query, in start order, to process its available input or fail."""
        for query in self.queries.values():
            self._wait_for(query)

    def _wait_for(self, query: StreamingQuery) -> None:
        with suppress(StreamingQueryException):
            if self.pace is TriggerMode.BACKLOG:
                query.awaitTermination()
            else:
                query.processAllAvailable()

    def raise_failures(self) -> None:
        if errors := {
            name: error
            for name, query in self.queries.items()
            if (error := query.exception())
        }:
            raise OutputsFailed(errors)

    def take_progress(self) -> list[Progress]:
        """Return the reports of batches completed since the last call, each tagged with its output's ``name``."""
        if not self.monitored:
            raise ValueError("only monitored streams keep their reports")
        for query in self.queries.values():
            self._reports.wait_for(query)
        names_by_run_id = {query.runId: name for name, query in self.queries.items()}
        return [
            report | {"name": names_by_run_id[report["runId"]]}
            for report in self._reports.take()
            if report["runId"] in names_by_run_id
        ]


def drain(
    spark: SparkSession, checkpoints: str, *outputs: Output, monitored: bool = False
) -> StreamingQueryGroup:
    """Process each output's backlog from its checkpoint. A failed output does not stop the others."""
    with StreamingQueryGroup(spark, checkpoints, monitored=monitored) as streams:
        streams.start(outputs)
        streams.catch_up()
        streams.raise_failures()
    return streams
