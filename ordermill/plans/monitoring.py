"""Publish streaming checkpoint offsets, which are not visible to broker-side tools, and log end-offset samples."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.tables import OFFSET_SAMPLES, TableSpec
from ordermill.operators.lag import sample_end_offsets, get_latest_offsets
from ordermill.sources.logs import Log
from ordermill.sources.stores import Table
from ordermill.sources.workspace import materialize

COMMITTED_OFFSETS = TableSpec(
    "committed_offsets",
    {
        "site": "string",
        "query_name": "string",
        "topic": "string",
        "log_partition": "int",
        "batch_id": "bigint",
        "committed_offset": "bigint",
        "committed_at": "timestamp",
    },
    key=("site", "query_name", "topic", "log_partition"),
)
LOG_SAMPLES = replace(
    OFFSET_SAMPLES,
    key=("site", "topic", "log_partition", "sampled_at"),
    daily_by="sampled_at",
)


def publish_offsets(checkpoint_files: DataFrame, table: Table) -> int:
    """Upsert new or changed committed offsets and return the number of rows upserted."""
    table.ensure()
    changed_offsets = get_latest_offsets(checkpoint_files).join(
        table.read(), [*table.spec.key, "committed_offset"], "left_anti"
    )
    changed_offsets = materialize(changed_offsets, "moved-offsets")
    changed_count = changed_offsets.count()
    if changed_count:
        table.upsert(changed_offsets)
    return changed_count


def sample_logs(
    spark: SparkSession, logs: Iterable[Log], site: str, table: Table
) -> None:
    """Upsert new or changed end-offset samples for ``logs``. Reruns do not create duplicates."""
    table.ensure()
    samples = sample_end_offsets({log.topic: log.read(spark) for log in logs}, site)
    table.upsert(samples.join(table.read(), list(table.spec.columns), "left_anti"))
