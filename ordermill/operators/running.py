"""Running maxima and sums over series that are too large for one task.

A plain window function sorts each series in a single task. Here each series is split into ordered slices.
The window runs within each slice, and the aggregate of all preceding slices is joined in from a summary
with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, zeroifnull

from ordermill.sources.workspace import materialize


@dataclass(frozen=True)
class SeriesSpec:
    """The key, sort and slice columns of a series. All must be non-null, and slice ids must follow the sort order."""

    keys: Sequence[str]
    order: Sequence[str]
    slice: str = "slice"


def with_preceding_max(
    df: DataFrame, series: SeriesSpec, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` over the preceding rows of the series, or null if there are none."""
    return _with_preceding_aggregate(df, series, value, output_col, F.max, greatest)


def with_preceding_sum(
    df: DataFrame, series: SeriesSpec, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the preceding rows of the series, or 0 if there are none."""
    return _with_preceding_aggregate(
        df, series, value, output_col, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_range_slices(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add a slice column by range-partitioning into roughly equal slices, for series without a natural one.

    Range boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    partitioned = df.repartitionByRange(*series.keys, *series.order)
    return materialize(
        partitioned.withColumn(series.slice, spark_partition_id()), "sliced"
    )


def _with_preceding_aggregate(
    df: DataFrame,
    series: SeriesSpec,
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_keys = [*series.keys, series.slice]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*series.keys)
        .orderBy(series.slice)
        .rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*series.order)
        .rowsBetween(*frame_bounds)
    )
    prefix_aggregates = (
        df.groupBy(*slice_keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate(col("_carried")).over(preceding_slices))
    )
    return (
        df.withColumn(output_col, aggregate(value).over(preceding_rows))
        .join(prefix_aggregates, slice_keys)
        .withColumn(output_col, combine(col("_carried"), col(output_col)))
        .drop("_carried")
    )
