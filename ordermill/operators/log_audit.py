"""Audits of the message logs: frame headers, offset gaps and event lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    ifnull,
    lag,
    length,
    lit,
    struct,
)

from ordermill.functions.columns import first_match
from ordermill.functions.frames import (
    HEADER_BYTES,
    extract_schema_id,
    has_header,
    classify_header,
)
from ordermill.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
)
from ordermill.model.events import EventSchema
from ordermill.operators.running import (
    SeriesSpec,
    with_preceding_max,
    with_range_slices,
)
from ordermill.sources.workspace import materialize

# Gap detection groups offsets into blocks of this size, so one log partition can be processed in parallel.
OFFSETS_PER_BLOCK = 1 << 16

# Maps each lateness band to its inclusive upper bound.
LATENESS_BANDS = {
    "in_order": 0 * MINUTE,
    "within_1m": MINUTE,
    "within_2m": 2 * MINUTE,
    "within_1h": HOUR,
}
OVERFLOW_BAND = "over_1h"


def summarize_headers(log: DataFrame, schema: EventSchema) -> DataFrame:
    """Count records and payload bytes per header class and schema id, flagging headers that match ``schema``."""
    value = col("msg_value")
    return log.groupBy(
        classify_header(value).alias("header_class"),
        extract_schema_id(value).alias("schema_id"),
        ifnull(has_header(value, schema), lit(False)).alias("expected"),
    ).agg(
        count("*").alias("records"),
        F.sum(greatest(length(value) - HEADER_BYTES, lit(0))).alias("body_bytes"),
    )


def find_offset_gaps(
    log: DataFrame, *keys: str, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges between the records of each log partition. ``keys`` identify the log.

    Gaps occur either within a block or at the boundary between two consecutive blocks.
    """
    partition_cols = (*keys, "log_partition")
    record = struct("log_offset", "log_ts")
    records = log.select(
        *partition_cols,
        "log_offset",
        "log_ts",
        expr(f"log_offset div {block_size} AS block"),
    )
    offset_window = Window.partitionBy(*partition_cols, "block").orderBy("log_offset")
    intra_block_pairs = records.select(
        *partition_cols,
        lag(record).over(offset_window).alias("before"),
        record.alias("after"),
    )
    block_bounds = records.groupBy(*partition_cols, "block").agg(
        expr(
            "struct(min(log_offset) log_offset, min_by(log_ts, log_offset) log_ts) AS after"
        ),
        expr(
            "struct(max(log_offset) log_offset, max_by(log_ts, log_offset) log_ts) AS last"
        ),
    )
    block_window = Window.partitionBy(*partition_cols).orderBy("block")
    inter_block_pairs = block_bounds.select(
        *partition_cols, lag("last").over(block_window).alias("before"), "after"
    )
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .selectExpr(
            *partition_cols,
            "before.log_offset + 1 AS first_missing",
            "after.log_offset - 1 AS last_missing",
            "after.log_offset - before.log_offset - 1 AS missing_records",
            "before.log_ts AS before_ts",
            "after.log_ts AS after_ts",
        )
        .filter("missing_records > 0")
    )


def count_by_lateness_band(orders: DataFrame) -> DataFrame:
    """Count orders per arrival hour and lateness band, measured against the maximum event time seen before each.

    The whole log is one series, so it is range-partitioned into even slices to avoid a single-task sort.
    """
    arrival_series = SeriesSpec(
        keys=(), order=("log_ts", "log_partition", "log_offset")
    )
    # Range partitioning reads its input twice, so materialize a narrow projection to avoid decoding the log again.
    timestamps = materialize(
        orders.select(*arrival_series.order, "event_ts"), "arrival-times"
    )
    with_max_ts = with_preceding_max(
        with_range_slices(timestamps, arrival_series),
        arrival_series,
        col("event_ts"),
        "newest_ts",
    )
    lateness = greatest(micros_between("event_ts", "newest_ts"), lit(0))
    band = first_match(
        (name, lateness <= to_micros(bound)) for name, bound in LATENESS_BANDS.items()
    )
    return with_max_ts.groupBy(
        period_start("log_ts", HOUR).alias("hour_start"),
        band.otherwise(OVERFLOW_BAND).alias("band"),
    ).agg(count("*").alias("records"), F.max(lateness).alias("max_late_micros"))
