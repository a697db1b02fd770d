"""Read-only audits that compare data lake files with the streaming sink's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    split,
    substr,
)

from ordermill.functions.columns import first_match, once
from ordermill.functions.json_text import parse_json_object
from ordermill.functions.times import parse_iso_date

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Matches a file in a site's bronze date partition. Captures the site and the event date.
BRONZE_PATH_PATTERN = r"\A/lake/([^/]+)/bronze/event_date=([^/]+)/[^/]+\z"

# URI prefix of the file paths recorded in the commit log.
LOCAL_URI_PREFIX = "file://"

_PARQUET_MAGIC = b"PAR1"
_COMMIT_ENTRY_FIELDS = {"path": "string", "size": "long", "action": "string"}


def _filter_data_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_path").endswith(".parquet"))


def get_committed_files(
    commit_logs: DataFrame, prefix: str = LOCAL_URI_PREFIX
) -> DataFrame:
    """Return each data file added in the commit logs, with its maximum recorded size.

    A compacted log repeats all earlier entries in one large file. Deduplicating the lines first parses each
    entry only once and distributes the work across the cluster. Entries whose path does not start with the
    lake's file system ``prefix`` are ignored.
    """
    lines = commit_logs.select(
        explode(split("file_text", "\n")).alias("line")
    ).distinct()
    entries = lines.select(
        once(parse_json_object("line", _COMMIT_ENTRY_FIELDS)).alias("entry")
    ).select("entry.typed.*")
    added_files = entries.filter(
        (col("action") == "add") & col("path").startswith(prefix)
    ).select(substr("path", lit(len(prefix) + 1)).alias("file_path"), "size")
    file_sizes = (
        _filter_data_files(added_files)
        .groupBy("file_path")
        .agg(F.max("size").alias("committed_bytes"))
    )
    return file_sizes.withColumn("committed", lit(True))


def audit_data_files(
    listing: DataFrame, commit_logs: DataFrame, prefix: str = LOCAL_URI_PREFIX
) -> DataFrame:
    """Report data files that are missing, orphaned, corrupt or of the wrong size. Healthy files are omitted."""
    is_orphan = isnull("committed")
    is_corrupt = ~col("tail_bytes").eqNullSafe(lit(_PARQUET_MAGIC))
    findings = [
        ("missing", isnull("listed")),
        ("orphan_broken", is_orphan & is_corrupt),
        ("orphan_whole", is_orphan),
        ("committed_broken", is_corrupt),
        ("size_mismatch", col("size_bytes") != col("committed_bytes")),
    ]
    return (
        _filter_data_files(listing)
        .withColumn("listed", lit(True))
        .join(get_committed_files(commit_logs, prefix), "file_path", "full")
        .select(
            "file_path",
            first_match(findings).alias("finding"),
            "size_bytes",
            "committed_bytes",
        )
        .filter(isnotnull("finding"))
    )


def compute_partition_health(
    listing: DataFrame,
    commit_logs: DataFrame,
    path_pattern: str = BRONZE_PATH_PATTERN,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Summarize committed and orphaned files and bytes per site and date, with the file count after compaction."""
    partitioned_files = (
        _filter_data_files(listing)
        .withColumn("date_text", once(regexp_extract("file_path", path_pattern, 2)))
        .withColumn("event_date", once(parse_iso_date(col("date_text"))))
        .withColumn("site", regexp_extract("file_path", path_pattern, 1))
    )
    committed_bytes = "sum(IF(committed, size_bytes, 0))"
    return (
        partitioned_files.filter(isnotnull("event_date"))
        .join(
            get_committed_files(commit_logs).drop("committed_bytes"),
            "file_path",
            "left",
        )
        .groupBy("site", "event_date")
        .agg(
            count("committed").alias("committed_files"),
            expr(committed_bytes).alias("committed_bytes"),
            count_if(isnull("committed")).alias("orphan_files"),
            expr("sum(IF(committed, 0, size_bytes))").alias("orphan_bytes"),
            expr(
                f"({committed_bytes} + {target_file_bytes - 1}) div {target_file_bytes}"
            ).alias("target_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )
