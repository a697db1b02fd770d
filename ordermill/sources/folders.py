"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place exposes partial writes to readers and loses the old data if the job fails.
Instead, each write goes to a new subfolder, and a numbered commit file then lists the subfolders that make up
the table::

    <table>/_commits/7.json
    <table>/write=v0000000007-1f0c29ab/event_date=2026-03-22/part-....parquet

Nothing is overwritten, so earlier versions stay readable. Only a writer that upserts repeatedly, such as a stream,
deletes files: it removes its own writes from the current run once they are compacted and a grace period has passed.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from ordermill.functions.times import timestamp_literal, utc_date
from ordermill.model.tables import TableSpec
from ordermill.sources.filesystem import Folder
from ordermill.sources.stores import StagedWrite, Table

COMMITS = "_commits"

# Each upsert adds a layer that is merged on read. A daily partition with more layers than this is compacted.
MAX_LAYERS = 16

# How long compacted layers are retained for readers that still have an earlier version open.
READER_GRACE = timedelta(hours=1)


def _parse_partition_day(folder: str) -> str:
    """Return the partition date in a subfolder path, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _get_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by day to avoid small files, since aggregates arrive partitioned by their key.

    A rebalance requires adaptive query execution, which is off in streaming micro-batches. Those contain only
    updated aggregates, so a plain repartition is enough.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return (
        df.hint("rebalance", partition_col)
        if aqe_enabled
        else df.repartition(partition_col)
    )


class FolderTable(Table):
    """A versioned Parquet table stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        reader_grace: timedelta = READER_GRACE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.reader_grace = reader_grace
        self._root = Folder(spark, path)
        # Track the subfolders written by this instance, and when each one became unreferenced.
        self._own_writes: set[str] = set()
        self._retired: dict[str, float] = {}

    def version(self) -> int:
        """Return the latest commit number. Commits are consecutive, so binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(f"{COMMITS}/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def days(self) -> list[str]:
        """Return the partition dates as ``yyyy-MM-dd``, using only commit metadata."""
        return sorted(
            {_parse_partition_day(folder) for folder in self._folders(self.version())}
        )

    def ensure(self) -> None:
        if self.version() == 0:
            self._commit(0, [])

    def read(
        self, days: Iterable[date | str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or given version, optionally limited to ``days``. Later commits are not visible."""
        folders = self._folders(self.version() if version is None else version)
        if days is not None:
            requested_days = set(map(str, days))
            folders = [
                folder
                for folder in folders
                if _parse_partition_day(folder) in requested_days
            ]
        return self._rows(folders)

    def read_since(self, start_time: datetime) -> DataFrame:
        first_day = str(start_time.astimezone(timezone.utc).date())
        recent_df = self.read(day for day in self.days() if day >= first_day)
        return recent_df.filter(
            col(self.spec.daily_by) >= timestamp_literal(start_time)
        )

    def stage(self, rows: DataFrame) -> StagedWrite:
        base_version = self.version()
        new_folders = self._write(base_version, rows)
        return StagedWrite(
            self._rows(new_folders), lambda: self._commit(base_version, new_folders)
        )

    def stage_days(self, rows: DataFrame) -> StagedWrite:
        """Stage an overwrite of the daily partitions present in ``rows``, leaving other partitions untouched."""
        base_version = self.version()
        new_folders = self._write(base_version, rows)
        replaced_days = set(map(_parse_partition_day, new_folders))
        retained = [
            folder
            for folder in self._folders(base_version)
            if _parse_partition_day(folder) not in replaced_days
        ]
        return StagedWrite(
            self._rows(new_folders),
            lambda: self._commit(base_version, retained + new_folders),
        )

    def replace_days(self, rows: DataFrame) -> None:
        self.stage_days(rows).publish()

    def append(self, rows: DataFrame) -> None:
        base_version = self.version()
        self._commit(
            base_version, self._folders(base_version) + self._write(base_version, rows)
        )

    def upsert(self, rows: DataFrame) -> None:
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert by")
        self.append(rows)
        folders = self._folders(self.version())
        if days_to_compact := [
            day
            for day, count in Counter(map(_parse_partition_day, folders)).items()
            if count > MAX_LAYERS
        ]:
            self.replace_days(self.read(days_to_compact))
            self._retire(
                _get_write_ids(folders) - _get_write_ids(self._folders(self.version()))
            )

    def _retire(self, write_ids: set[str]) -> None:
        now = time.monotonic()
        self._retired |= dict.fromkeys(write_ids & self._own_writes, now)
        self._own_writes -= write_ids
        for write_id, retired_at in list(self._retired.items()):
            if now - retired_at >= self.reader_grace.total_seconds():
                self._root.remove_own(write_id)
                del self._retired[write_id]

    def unused_writes(self) -> list[str]:
        """Return the paths of superseded or failed writes that are unreferenced and eligible for cleanup."""
        version = self.version()
        active_writes = _get_write_ids(self._folders(version))
        past_writes = (
            name
            for name in self._root.names()
            if "write=" < name < self._write_prefix(version)
        )
        return [
            f"{self.path}/{name}" for name in past_writes if name not in active_writes
        ]

    @staticmethod
    def _write_prefix(base_version: int) -> str:
        return f"write=v{base_version + 1:010d}"

    def _write(self, base_version: int, rows: DataFrame) -> list[str]:
        write_id = f"{self._write_prefix(base_version)}-{uuid.uuid4().hex[:8]}"
        rows, partition_col = self.spec.conform(rows), self.spec.daily_by
        if partition_col and self.spec.columns[partition_col] == "timestamp":
            rows, partition_col = rows.withColumn("day", utc_date(partition_col)), "day"
        if partition_col and self.spec.key:
            rows = _repartition_for_write(rows, partition_col)
        rows.write.parquet(f"{self.path}/{write_id}", partitionBy=partition_col)
        self._own_writes.add(write_id)
        if not partition_col:
            return [write_id]
        return [
            f"{write_id}/{child}"
            for child in self._root.names(write_id)
            if child.startswith(f"{partition_col}=")
        ]

    def _commit(self, base_version: int, folders: list[str]) -> None:
        """Commit the version after ``base_version``. Fails if a concurrent writer has already committed it."""
        temp_path = f"{COMMITS}/draft-{uuid.uuid4().hex}"
        self._root.write_text(
            temp_path,
            json.dumps({"columns": dict(self.spec.columns), "folders": folders}),
        )
        self._root.rename(temp_path, f"{COMMITS}/{base_version + 1}.json")

    def _folders(self, version: int) -> list[str]:
        return (
            json.loads(self._root.read_text(f"{COMMITS}/{version}.json"))["folders"]
            if version
            else []
        )

    def _rows(self, folders: list[str]) -> DataFrame:
        """Read ``folders``, keeping the latest row per key. Only multi-layer partitions of keyed tables are shuffled."""
        if not folders:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.ddl).option("basePath", self.path)
        layer_counts = (
            Counter(map(_parse_partition_day, folders)) if self.spec.key else Counter()
        )
        direct_paths = [
            f"{self.path}/{folder}"
            for folder in folders
            if layer_counts[_parse_partition_day(folder)] <= 1
        ]
        merge_paths = [
            f"{self.path}/{folder}"
            for folder in folders
            if layer_counts[_parse_partition_day(folder)] > 1
        ]
        if not merge_paths:
            return reader.parquet(*direct_paths).selectExpr(*self.spec.columns)
        recency_rank = row_number().over(
            Window.partitionBy(*self.spec.key).orderBy(desc("write"))
        )
        df = (
            reader.parquet(*merge_paths)
            .withColumn("recency", recency_rank)
            .filter("recency = 1")
            .drop("recency")
        )
        if direct_paths:
            df = df.unionByName(reader.parquet(*direct_paths))
        return df.selectExpr(*self.spec.columns)


@dataclass(frozen=True)
class FolderStore:
    """A store that keeps each table in a subfolder of ``root`` named after the table."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> FolderTable:
        return FolderTable(self.spark, f"{self.root}/{spec.name}", spec)

    def save(self, spec: TableSpec | str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows. If ``spec`` is a name, the schema is taken from ``rows``."""
        table = self.table(TableSpec.of(spec, rows) if isinstance(spec, str) else spec)
        staged = table.stage(rows)
        staged.publish()
        return staged.rows
