"""Measure the consumer lag of a deployment's streaming job against its source logs.

The monitor only reads checkpoints and logs, so it works while the job is down and cannot interfere with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from ordermill.functions.columns import union_all
from ordermill.functions.times import timestamp_literal
from ordermill.model.tables import TableSpec
from ordermill.sources.filesystem import Folder
from ordermill.sources.folders import FolderStore
from ordermill.sources.logs import FileLog
from ordermill.streaming.checkpoints import FILE_OFFSET_KEY, Checkpoint
from ordermill.streaming.orders_job import OrdersJob

LAG_MEASUREMENTS = TableSpec(
    "lag_measurements",
    {
        "query_name": "string",
        "topic": "string",
        "log_partition": "int",
        "measured_at": "timestamp",
        "end_offset": "bigint",
        "committed_offset": "bigint",
        "lag_records": "bigint",
    },
    key=("query_name", "topic", "log_partition", "measured_at"),
    daily_by="measured_at",
)

# A checkpoint lists the files of a file-based log but not their offsets, so offset ranges are cached once per file.
_FILE_OFFSETS = TableSpec(
    "file_offsets",
    {
        "file": "string",
        "log_partition": "int",
        "first_offset": "bigint",
        "end_offset": "bigint",
    },
    key=("file", "log_partition"),
)

# Identifies the query that consumed a file or offset. Rows with a null query_name describe the log itself.
_CONSUMER_KEY = ("query_name", "topic")
_CONSUMED_FILES_SCHEMA = "query_name string, topic string, file string"
_CONSUMED_OFFSETS_SCHEMA = (
    "query_name string, topic string, log_partition int, end_offset bigint"
)


def _normalize_uri(uri: str) -> str:
    """Normalize a local file URI, which Spark writes in more than one format."""
    return re.sub("^file:/+", "file:///", uri)


def _compute_offset_ranges(records: DataFrame, *keys: str) -> DataFrame:
    ranges = F.min("log_offset").alias("first_offset"), (F.max("log_offset") + 1).alias(
        "end_offset"
    )
    return records.groupBy(*keys, "log_partition").agg(*ranges)


@dataclass(frozen=True)
class LagMonitor:
    """Monitors the consumer lag of ``job`` and saves the monitoring tables in ``store``."""

    job: OrdersJob
    store: FolderStore

    def measure(self, measured_at: datetime) -> None:
        """Save a lag measurement for each query, source topic and non-empty partition.

        Lag is measured in offsets, starting from the partition's earliest offset if the query has committed none.
        """
        is_consumed = isnotnull("query_name")
        offsets = self._held().groupBy(*_CONSUMER_KEY, "log_partition")
        offsets = offsets.agg(
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
        )
        committed = offsets.filter(is_consumed).selectExpr(
            *_CONSUMER_KEY, "log_partition", "end_offset AS committed_offset"
        )
        consumers = [
            (name, log.topic)
            for name, logs in self.job.logs_by_output().items()
            for log in logs
        ]
        available = (
            offsets.filter(~is_consumed)
            .drop("query_name")
            .join(self._rows(consumers, "query_name string, topic string"), "topic")
        )
        lag = expr("greatest(end_offset - coalesce(committed_offset, first_offset), 0)")
        progress = available.join(committed, [*_CONSUMER_KEY, "log_partition"], "left")
        self.store.table(LAG_MEASUREMENTS).upsert(
            progress.withColumns(
                {"measured_at": timestamp_literal(measured_at), "lag_records": lag}
            )
        )

    def measurements(self) -> DataFrame:
        return self.store.table(LAG_MEASUREMENTS).read()

    def current_lag(self) -> DataFrame:
        """Return the latest lag measurement, summed per query and topic."""
        table = self.store.table(LAG_MEASUREMENTS)
        last_day = table.read(table.days()[-1:])
        latest = last_day.filter(
            col("measured_at") == last_day.agg(F.max("measured_at")).scalar()
        )
        return (
            latest.groupBy(*_CONSUMER_KEY, "measured_at")
            .agg(F.sum("lag_records").alias("lag_records"))
            .orderBy(*_CONSUMER_KEY)
        )

    def _held(self) -> DataFrame:
        spark, files, offsets, log_ranges = self.job.spark, [], [], []
        # Read checkpoints first, so that no query appears to be ahead of its log.
        for name, logs in self.job.logs_by_output().items():
            checkpoint = Checkpoint(spark, f"{self.job.places.checkpoints}/{name}")
            positions = checkpoint.positions()
            for source_index, log in enumerate(logs):
                position = positions.get(source_index, {})
                if FILE_OFFSET_KEY in position:
                    files += [
                        (name, log.topic, file)
                        for file in checkpoint.files(
                            source_index, position[FILE_OFFSET_KEY]
                        )
                    ]
                else:
                    offsets += [
                        (name, log.topic, int(partition), end)
                        for partition, end in position.get(log.topic, {}).items()
                    ]
        for log in filter(None, (self.job.order_log, self.job.shipment_log)):
            if not isinstance(log, FileLog):
                log_ranges.append(
                    _compute_offset_ranges(
                        log.read(spark).withColumn("topic", lit(log.topic)), "topic"
                    )
                )
            elif Folder(spark, log.path).matches_any():
                files += [
                    (None, log.topic, unquote(file))
                    for file in log.read(spark).inputFiles()
                ]
        files_df = self._rows(
            [(name, topic, _normalize_uri(file)) for name, topic, file in files],
            _CONSUMED_FILES_SCHEMA,
        )
        return union_all(
            [
                files_df.join(self._file_offsets(files_df), "file"),
                self._rows(offsets, _CONSUMED_OFFSETS_SCHEMA),
                *log_ranges,
            ]
        )

    def _file_offsets(self, files_df: DataFrame) -> DataFrame:
        offset_cache = self.store.table(_FILE_OFFSETS)
        # Safe to collect: these paths are a subset of the file listings already held on the driver.
        if new_files := {
            row.file
            for row in files_df.join(offset_cache.read(), "file", "left_anti")
            .select("file")
            .collect()
        }:
            reader = self.job.spark.read.schema(
                "log_partition int, log_offset bigint"
            ).option("recursiveFileLookup", True)
            uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
            records = reader.parquet(*new_files).withColumn(
                "file", regexp_replace(uri, "^file:/+", "file:///")
            )
            offset_cache.upsert(_compute_offset_ranges(records, "file"))
        return offset_cache.read()

    def _rows(self, rows: Iterable[Sequence], schema: str) -> DataFrame:
        names = [column.split()[0] for column in schema.split(",")]
        columns = list(zip(*rows)) or [[]] * len(names)
        return self.job.spark.createDataFrame(
            pa.table([pa.array(column) for column in columns], names), schema
        )
