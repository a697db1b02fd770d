"""Represent duplicate rows as weighted rows.

A retry storm can fill a large part of a table with duplicates of one event. Collapsing them into a
``copies`` count before a shuffle reduces skew, and lets a join multiply two counts instead of producing
the Cartesian product of the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, count, explode, expr, lit, sequence
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Maximum rows per chunk when expanding a collapsed row.
CHUNK_ROWS = 100_000


def deduplicate_events(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate on ``event_id`` and the given columns, recording each group's row count in ``copies``."""
    return df.groupBy("event_id", *columns).agg(count("*").alias("copies"))


def weight(df: DataFrame) -> Column:
    """Return the row weight: the ``copies`` column if present, otherwise 1."""
    return col("copies") if "copies" in df.columns else lit(1)


def collapse_batch_duplicates(
    df: DataFrame, key_cols: Sequence[str], listed: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``key_cols`` within each Arrow batch, without a shuffle or state.

    Streaming joins and deduplication have no map-side combine of their own. After this step, a hot key
    reaches its state partition as one row per batch of thousands, with a ``copies`` count. The ``listed``
    columns are collected into arrays with one value per input row; all others come from the first row.
    """
    key_cols, listed = list(key_cols), list(listed)
    aggregates = [
        ("row", "min"),
        ("row", "count"),
        *((name, "list") for name in listed),
    ]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(key_cols, use_threads=False).aggregate(aggregates)
            first_indices, *agg_arrays = (
                groups["_".join(aggregate)].combine_chunks() for aggregate in aggregates
            )
            deduped = batch.drop_columns(listed).take(first_indices)
            yield pa.record_batch(
                [*deduped.columns, *agg_arrays],
                [*deduped.column_names, "copies", *listed],
            )

    array_fields = [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in listed
    ]
    schema = StructType(
        [*df.drop(*listed).schema, StructField("copies", LongType()), *array_fields]
    )
    return df.mapInArrow(collapse, schema)


def expand_duplicates(df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Repeat each row ``copies`` times.

    If ``spread_by`` is set, chunks are rebalanced on those columns and the chunk index before expansion,
    so that no single task has to produce all the copies of a heavily duplicated row.
    """
    last_chunk = expr(f"(copies - 1) div {CHUNK_ROWS}")
    chunks = df.withColumn(
        "_chunk", explode(sequence(lit(0).cast("bigint"), last_chunk))
    )
    if spread_by:
        chunks = chunks.hint("rebalance", *spread_by, "_chunk")
    chunk_size = expr(
        f"CAST(least(copies - _chunk * {CHUNK_ROWS}, {CHUNK_ROWS}) AS INT)"
    )
    return chunks.withColumn("_copy", explode(array_repeat(lit(0), chunk_size))).drop(
        "copies", "_chunk", "_copy"
    )
