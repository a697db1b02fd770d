"""Logs of keyed messages: a Kafka topic, or Parquet files with the same five columns.

Both expose ``log_offset``, ``log_partition``, ``log_ts``, ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    pmod,
    row_number,
)
from pyspark.sql.streaming import DataStreamWriter

from ordermill.model.tables import ORDER_LOG, TableSpec
from ordermill.sources.datasets import read_parquet, stream_parquet
from ordermill.sources.filesystem import Folder

# Log subfolder where publishers reserve offset ranges, with one sequentially numbered folder per claim.
_CLAIMS_DIR = "_claims"


class Log(Protocol):
    """Interface for reading from and writing to a message log."""

    topic: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the log."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows with ``msg_key`` and ``msg_value``."""

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of records with all five log columns."""


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log, such as a topic archive. ``options`` are passed to the streaming file source."""

    path: str
    topic: str
    spec: TableSpec = ORDER_LOG
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 6

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, self.spec)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, self.spec, **self.options)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, hash-partitioned by key, with contiguous offsets in each partition.

        Offsets are assigned per slice of a partition, so a skewed key is still written by multiple tasks.
        ``messages`` is evaluated twice and must be deterministic. Message order is not preserved.
        """
        spark = messages.sparkSession
        slice_cols = ["log_partition", "slice"]
        num_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = messages.withColumns(
            {
                "log_partition": pmod(F.hash("msg_key"), self.partitions),
                "slice": pmod(F.hash("msg_value"), num_slices),
            }
        )
        partition_counts, slice_offsets = Counter(), [0] * (
            self.partitions * num_slices
        )
        for partition, slice_id, count in sorted(
            partitioned_df.groupBy(slice_cols).count().collect()
        ):
            slice_offsets[partition * num_slices + slice_id] = partition_counts[
                partition
            ]
            partition_counts[partition] += count
        base_offsets = self._claim(spark, partition_counts)
        slice_offsets = [
            base_offsets[index // num_slices] + start
            for index, start in enumerate(slice_offsets)
        ]
        start = from_json(lit(json.dumps(slice_offsets)), "array<long>")[
            col("log_partition") * num_slices + col("slice")
        ]
        offset = (
            start
            + row_number().over(Window.partitionBy(slice_cols).orderBy("slice"))
            - 1
        )
        records = partitioned_df.withColumns(
            {"log_offset": offset, "log_ts": current_timestamp()}
        )
        # Spark's append mode shares one temporary directory between writers, so each publisher stages its own files.
        root = Folder(spark, self.path)
        staging_dir = f"{_CLAIMS_DIR}/records-{uuid.uuid4().hex}"
        self.spec.conform(records).write.parquet(f"{self.path}/{staging_dir}")
        for name in root.names(staging_dir):
            if name.endswith(".parquet"):
                root.rename(f"{staging_dir}/{name}", name)
        root.remove_own(staging_dir)

    def _claim(
        self, spark: SparkSession, partition_counts: Counter[int]
    ) -> Counter[int]:
        """Reserve an offset range per partition and return the base offsets. Concurrent claims never overlap."""
        claims_dir = Folder(spark, f"{self.path}/{_CLAIMS_DIR}")
        claims_dir.create()
        while True:
            if last_claim_id := max(
                (int(name) for name in claims_dir.names() if name.isdigit()), default=0
            ):
                end_offsets = json.loads(
                    claims_dir.read_text(f"{last_claim_id}/claim.json")
                )["ends"]
            else:
                end_offsets = (
                    self.read(spark)
                    .groupBy("log_partition")
                    .agg(F.max("log_offset") + 1)
                    .collect()
                )
            base_offsets = Counter(dict(end_offsets))
            staging_dir = f"draft-{uuid.uuid4().hex}"
            claim_json = json.dumps(
                {
                    "by": staging_dir,
                    "ends": list((base_offsets + partition_counts).items()),
                }
            )
            claims_dir.write_text(f"{staging_dir}/claim.json", claim_json)
            with suppress(FileExistsError):
                claims_dir.rename(staging_dir, str(last_claim_id + 1))
                # If another publisher won the race, the rename moved the staging directory inside the winning claim.
                if (
                    claims_dir.read_text(f"{last_claim_id + 1}/claim.json")
                    == claim_json
                ):
                    return base_offsets

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self.spec.conform(records)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    servers: str
    topic: str
    spec: TableSpec = ORDER_LOG
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return Kafka source options. Records deleted by retention are skipped; an offset-gap audit reports them."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def from_connector(self, kafka_df: DataFrame) -> DataFrame:
        records = kafka_df.select(
            "offset", "partition", "timestamp", "key", "value"
        ).toDF(*ORDER_LOG.columns)
        return self.spec.conform(records)

    @staticmethod
    def to_connector(messages: DataFrame) -> DataFrame:
        return messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_connector(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.from_connector(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        self.to_connector(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self.to_connector(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )
