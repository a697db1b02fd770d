"""Exact deduplication using Grace hashing.

Records are spilled to the shared workspace and partitioned into buckets by content hash. A bucket that fits the memory
budget is deduplicated in one open-addressing hash table that compares full contents. Oversized buckets are recursively
spilled and repartitioned with a different hash until all fit. No hash can separate duplicates, so each spill first
deduplicates within batches: even a text that makes up a third of the corpus reaches its bucket at most once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ordermill.llm.corpus import filter_kept_documents, store, text_fingerprint

# Only hash collisions, or a single text near the memory budget, can leave a bucket oversized after this many splits.
_MAX_SPLITS = 6

# Per-record memory overhead, excluding content.
_RECORD_BYTES = 128

# Approximate number of duplicates of a text sent to each task when an oversized bucket is salted and repartitioned.
_COPIES_PER_TASK = 1024

_RECORD = "record long, doc_id long, mark long, hash long, copies long, content binary, text_sha256 string"
_SPILLED = f"{_RECORD}, leader long, bytes long"
_VERDICT = "record long, winner long, keep_id long, group_size long"


def find_first_occurrences(
    hashes: np.ndarray, contents: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Map each row to the first index with equal content, using linear probing with a load factor of at most 0.5."""
    mask = (2 << len(hashes).bit_length()) - 1
    slots = [-1] * (mask + 1)
    row_hashes = hashes.tolist()
    first_indices = np.empty(len(row_hashes), np.int64)
    for row, row_hash in enumerate(row_hashes):
        slot = row_hash & mask
        while (entry := slots[slot]) >= 0 and not (
            row_hashes[entry] == row_hash and contents[entry].equals(contents[row])
        ):
            slot = (slot + 1) & mask
        if entry < 0:
            entry = slots[slot] = row
        first_indices[row] = entry
    return first_indices


def _select_representatives(
    records: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per record, the index of its duplicate group's representative (largest id) and the total group size."""
    group_ids = find_first_occurrences(records["hash"].to_numpy(), records["content"])
    ranked_indices = pc.sort_indices(
        records, [("doc_id", "descending"), ("mark", "ascending")]
    ).to_numpy()
    unique_groups, first_ranks = np.unique(group_ids[ranked_indices], return_index=True)
    group_sizes = np.zeros(len(group_ids), np.int64)
    np.add.at(group_sizes, group_ids, records["copies"].to_numpy())
    return (
        ranked_indices[first_ranks][np.searchsorted(unique_groups, group_ids)].astype(
            np.int64
        ),
        group_sizes[group_ids],
    )


def _to_hashed_records(rows: pa.RecordBatch) -> pa.RecordBatch:
    contents = pc.ascii_lower(rows["text"]).cast(pa.binary())
    digests = [hashlib.sha256(content.as_buffer()).hexdigest() for content in contents]
    return pa.record_batch(
        {
            **{name: rows[name] for name in ("record", "doc_id", "mark")},
            "hash": pa.array([int(digest[:15], 16) for digest in digests], pa.int64()),
            "copies": np.ones(len(digests), np.int64),
            "content": contents,
            "text_sha256": pa.array(digests, pa.string()),
        }
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each record's ``leader`` to its representative within the batch. Only representatives keep their content."""
    for records in batches:
        representatives, group_sizes = _select_representatives(records)
        row_indices = np.arange(len(representatives))
        yield pa.record_batch(
            {
                **dict(zip(records.column_names, records.columns)),
                "copies": group_sizes,
                "content": records["content"].take(
                    pa.array(row_indices, mask=representatives != row_indices)
                ),
                "leader": records["record"].take(representatives),
                "bytes": pc.binary_length(records["content"])
                .to_numpy()
                .astype(np.int64)
                + _RECORD_BYTES,
            }
        )


def _judge_bucket(records: pa.Table) -> pa.Table:
    representatives, group_sizes = _select_representatives(records)
    return pa.table(
        {
            "record": records["record"],
            "winner": records["record"].take(representatives),
            "keep_id": records["doc_id"].take(representatives),
            "group_size": group_sizes,
        }
    )


def _resolve_duplicates(
    batch_deduped: DataFrame, bucket_bytes: int, depth: int = 0
) -> DataFrame:
    """Spill the records and join each to its duplicate group's result, recursively splitting oversized buckets."""
    spilled = store(batch_deduped, "dedup-spill")
    leaders = spilled.filter("record = leader")
    total_bytes = leaders.agg(F.sum("bytes")).first()[0] or 0
    # Use several buckets per task to balance the load.
    min_buckets = 4 * int(
        batch_deduped.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(2 * total_bytes // bucket_bytes, min_buckets) * 4**depth
    leaders = leaders.withColumn(
        "bucket", pmod(xxhash64("hash", lit(depth)), lit(num_buckets))
    )
    bucket_sizes = leaders.groupBy("bucket").agg(
        F.sum("bytes").alias("held"), count("*").alias("records")
    )
    oversized = store(
        bucket_sizes.filter((col("held") > bucket_bytes) & (col("records") > 2)),
        "dedup-oversized",
    )

    if depth == _MAX_SPLITS or oversized.isEmpty():
        verdicts = leaders.groupBy("bucket").applyInArrow(_judge_bucket, _VERDICT)
    else:
        resolved = (
            leaders.join(oversized, "bucket", "left_anti")
            .groupBy("bucket")
            .applyInArrow(_judge_bucket, _VERDICT)
        )
        salt = pmod(xxhash64("record"), ceil(col("records") / _COPIES_PER_TASK))
        salted = (
            leaders.join(oversized, "bucket")
            .repartition("hash", salt)
            .sortWithinPartitions("hash")
        )
        unresolved = salted.drop(
            "bucket", "held", "records", "leader", "bytes"
        ).mapInArrow(_deduplicate_batches, _SPILLED)
        verdicts = resolved.unionByName(
            _resolve_duplicates(unresolved, bucket_bytes, depth + 1).select(
                resolved.columns
            )
        )
    return spilled.join(verdicts.withColumnRenamed("record", "leader"), "leader")


def _flag_duplicates(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    records = docs.select(
        monotonically_increasing_id().alias("record"),
        col("doc_id").cast("long"),
        text_fingerprint().alias("mark"),
        coalesce("text", lit("")).alias("text"),
    )
    batch_deduped = records.mapInArrow(
        lambda batches: _deduplicate_batches(map(_to_hashed_records, batches)), _SPILLED
    )
    return _resolve_duplicates(batch_deduped, bucket_bytes).withColumn(
        "kept", col("record") == col("winner")
    )


def find_exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are normalised before hashing and comparison: ASCII letters are lowercased and null is treated as empty.
    Exactly one row per group is kept, the one with the largest ``doc_id``, even if that row is duplicated. Null ids
    rank lowest. Other columns are ignored, and empty input gives empty output. ``bucket_bytes`` is the target maximum
    content size of one hash table.
    """
    return _flag_duplicates(docs, bucket_bytes).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` flags as ``kept``, with all their columns."""
    kept_keys = (
        _flag_duplicates(docs, bucket_bytes)
        .filter("kept")
        .select("doc_id", "mark", "kept")
    )
    return filter_kept_documents(docs, store(kept_keys, "dedup-kept"))
