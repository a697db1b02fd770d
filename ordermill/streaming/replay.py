"""Replay archived logs to a running job in their original arrival batches.

A log processed as a single backlog has no late events. Replaying it incrementally advances the watermarks as
live traffic did, which shows which events a lateness threshold drops and how a job recovers from a restart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ordermill.functions.columns import union_all
from ordermill.sources.filesystem import Folder
from ordermill.sources.logs import FileLog
from ordermill.sources.workspace import new_work_dir
from ordermill.streaming.runtime import StreamingQueryGroup


class LogReplay:
    """A staged copy of logs, keyed by topic and partitioned into deliveries by ``delivery_id``.

    Each delivery is a folder with any number of files, written without a shuffle. Renaming the folder publishes
    all of them at once, so the shared filesystem must support atomic renames, as it must for checkpoints.
    """

    def __init__(self, logs: Mapping[str, DataFrame], delivery_id: Column) -> None:
        records = union_all(
            log.withColumn("topic", lit(topic)) for topic, log in logs.items()
        )
        self._path = new_work_dir(records.sparkSession, "replay")
        self._folder = Folder(records.sparkSession, self._path)
        delivery_records = records.withColumn("delivery", delivery_id.cast("bigint"))
        delivery_records.write.partitionBy("delivery", "topic").parquet(
            f"{self._path}/waiting"
        )
        self._folder.create("arrived")
        partitions = (name.partition("=") for name in self._folder.names("waiting"))
        self.waiting = sorted(
            int(value) for key, _, value in partitions if key == "delivery"
        )

    def log(self, topic: str) -> FileLog:
        """Return a log of the records delivered so far for ``topic``."""
        return FileLog(f"{self._path}/arrived/*/topic={topic}", topic)

    def deliver(self) -> int:
        """Publish the next pending delivery and return its ID."""
        delivery_id = self.waiting.pop(0)
        self._folder.rename(f"waiting/delivery={delivery_id}", f"arrived/{delivery_id}")
        return delivery_id

    def feed(self, streams: StreamingQueryGroup, before: int | None = None) -> None:
        """Publish and process pending deliveries one at a time, limited to IDs below ``before`` if given."""
        while self.waiting and (before is None or self.waiting[0] < before):
            self.deliver()
            streams.catch_up()
            streams.raise_failures()
