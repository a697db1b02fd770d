"""Lake maintenance jobs: backfill, revalidation, merging and compaction.

Each stages its output alongside the current data and switches readers over atomically.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ordermill.model.tables import BRONZE_ORDERS, FULFILLMENT_FACTS, TableSpec
from ordermill.operators.copies import expand_duplicates
from ordermill.operators.expectations import ChecksFailed
from ordermill.operators.fulfillment import match_shipments
from ordermill.operators.gate import DEFAULT_VALIDATOR, OrderValidator
from ordermill.operators.lake_audit import TARGET_FILE_BYTES
from ordermill.operators.replays import (
    get_earliest_records,
    filter_new_events,
    find_duplicate_events,
    deduplicate_stored_events,
)
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources.folders import FolderStore, FolderTable
from ordermill.sources.lake import rebalance_by_date, read_lake
from ordermill.sources.workspace import materialize

BACKFILLED_FACTS = TableSpec(
    FULFILLMENT_FACTS.name,
    {
        "placed_event_id": "string",
        "shipped_event_id": "string",
        **FULFILLMENT_FACTS.columns,
    },
    daily_by="event_date",
)
QUARANTINE = BRONZE_ORDERS.extended("quarantine", reason="string")
MERGED_BRONZE = BRONZE_ORDERS.extended(BRONZE_ORDERS.name, origin="string")
_COPIED_FILES = TableSpec(
    "copied_files",
    {"event_date": "string", "files_before": "bigint"},
    key=("event_date",),
)


def backfill_facts(orders: DataFrame, shipments: DataFrame, facts: FolderTable) -> None:
    """Recompute the fulfillment facts from the full history and overwrite the table."""
    matched = match_shipments(orders, shipments).select(*facts.spec.columns, "copies")
    facts.replace(expand_duplicates(matched, spread_by=["event_date"]))


def revalidate_history(
    history: DataFrame,
    clean: FolderTable,
    quarantine: FolderTable,
    validator: OrderValidator = DEFAULT_VALIDATOR,
) -> None:
    """Revalidate stored orders and split them into ``clean`` and ``quarantine``, without a shuffle."""
    checked = history.withColumn("reason", validator.history_fault())
    filters = {clean: isnull("reason"), quarantine: isnotnull("reason")}
    map_concurrently(
        history.sparkSession,
        lambda table: table.replace(checked.filter(filters[table])),
        filters,
    )


def merge_log(
    order_log: DataFrame,
    lake: FolderTable,
    validator: OrderValidator = DEFAULT_VALIDATOR,
) -> None:
    """Merge the log's valid orders into the lake and deduplicate, so that each event is stored exactly once.

    History is compared by id only. New events are appended, with ``origin`` set to ``log`` if the lake has that column,
    and only partitions with duplicates are rewritten. Each of the two steps leaves the lake in a consistent state.
    """
    incoming = materialize(validator.valid_orders(order_log), "arriving-orders")
    new_events, duplicates = run_concurrently(
        lake.spark,
        lambda: filter_new_events(incoming, lake.read()),
        lambda: find_duplicate_events(lake.read()),
    )
    if dates := _collect_dates(duplicates):
        lake.replace_days(
            rebalance_by_date(deduplicate_stored_events(lake.read(dates), duplicates))
        )
    lake.append(
        rebalance_by_date(
            get_earliest_records(new_events).withColumn("origin", lit("log"))
        )
    )


def _collect_dates(df: DataFrame) -> list[str]:
    return [str(row.event_date) for row in df.select("event_date").distinct().collect()]


def _compute_partition_stats(lake: DataFrame) -> DataFrame:
    """Compute each date partition's file count, size in bytes and order-independent row fingerprint."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*lake.columns, *map(isnull, lake.columns)).cast("decimal(19,0)")
    file_stats = lake.groupBy(
        "event_date", "_metadata.file_path", "_metadata.file_size"
    ).agg(count("*").alias("rows"), F.sum(row_hash).alias("hashes"))
    partition_stats = file_stats.groupBy("event_date").agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        struct(F.sum("rows"), F.sum("hashes")).alias("fingerprint"),
    )
    return materialize(partition_stats, "lake-layout")


def compact(lake: FolderTable, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each date partition into files of about ``file_bytes``. Returns the file counts per date.

    Partitions at or below the target file count are skipped without reading any data columns.
    """
    if not lake.days():
        return _empty_compaction_report(lake)
    files = (
        lake.read()
        .select("event_date", "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    stats = files.groupBy("event_date").agg(
        count("*").alias("files_before"), F.sum("file_size").alias("bytes")
    )
    stats = materialize(stats, "lake-files")
    needs_compaction = col("files_before") > ceil(col("bytes") / file_bytes)
    counts = stats.filter(~needs_compaction).selectExpr(
        "event_date", "files_before", "files_before AS files_after"
    )
    if dates := _collect_dates(stats.filter(needs_compaction)):
        counts = counts.unionByName(
            _rewrite_partitions(lake.read(dates), lake, file_bytes)
        )
    return counts


def _empty_compaction_report(lake: FolderTable) -> DataFrame:
    return lake.spec.empty(lake.spark).selectExpr(
        "event_date", "0L AS files_before", "0L AS files_after"
    )


def _rewrite_partitions(
    lake: DataFrame, target: FolderTable, file_bytes: int
) -> DataFrame:
    """Write the date partitions of ``lake``, which must be a direct file scan, to ``target`` as compacted files.

    Each output file is written by its own task. The files are published only if every partition's rows are unchanged.
    """
    source_stats = _compute_partition_stats(lake)
    buckets = source_stats.select(
        "event_date", least("files", ceil(col("bytes") / file_bytes)).alias("slots")
    )
    buckets = buckets.withColumn(
        "first_slot", F.sum("slots").over(Window.orderBy("event_date")) - col("slots")
    )
    partition_id = (col("first_slot") + pmod("file_hash", "slots")).cast("int")
    bucketed = lake.withColumn("file_hash", xxhash64("_metadata.file_path")).join(
        buckets, "event_date"
    )
    staged = target.stage_days(
        bucketed.repartitionById(buckets.agg(F.sum("slots")).first()[0], partition_id)
    )

    comparison = source_stats.alias("before").join(
        _compute_partition_stats(staged.rows).alias("after"), "event_date", "full"
    )
    if not comparison.filter("NOT before.fingerprint <=> after.fingerprint").isEmpty():
        raise ChecksFailed(
            "the compacted lake does not hold the same rows and was not published"
        )
    staged.publish()
    return comparison.selectExpr(
        "event_date", "before.files AS files_before", "after.files AS files_after"
    )


@dataclass(frozen=True)
class CompactedCopy:
    """A compacted copy of the lake at ``path``, which is owned by a stream and must not be rewritten by other jobs.

    The stream is append-only, so a copied partition is up to date as long as its source file count is unchanged.
    """

    path: str
    store: FolderStore

    def refresh(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the changed partitions into the copy, and return their file counts."""
        _, changed = self._split()
        compacted_table = self.store.table(BRONZE_ORDERS)
        if changed.isEmpty():
            return _empty_compaction_report(compacted_table)
        counts = _rewrite_partitions(changed, compacted_table, file_bytes)
        self.store.table(_COPIED_FILES).upsert(counts)
        return counts

    def read(self) -> DataFrame:
        """Read the full lake, using the copy for up-to-date partitions and the stream's files for the rest."""
        synced_dates, changed = self._split()
        return (
            changed.unionByName(self.store.table(BRONZE_ORDERS).read(synced_dates))
            if synced_dates
            else changed
        )

    def _split(self) -> tuple[list[str], DataFrame]:
        lake = read_lake(self.store.spark, self.path)
        file_counts = Counter(
            re.findall("event_date=([^/]+)/[^/]+$", file)[0]
            for file in lake.inputFiles()
        )
        synced_dates = [
            day
            for day, copied_count in self.store.table(_COPIED_FILES).read().collect()
            if file_counts[day] == copied_count
        ]
        return synced_dates, lake.filter(
            ~col("event_date").cast("string").isin(synced_dates)
        )
