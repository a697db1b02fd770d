"""Health reports built from the per-batch progress records of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_start,
    floor_div_interval,
)
from ordermill.operators.lag import QUERY_KEY

# A batch that takes longer than the trigger interval makes its query fall behind.
SLOW_BATCH_MS = 10_000


def extract_batch_metrics(progress: DataFrame) -> DataFrame:
    """Flatten and deduplicate progress records into duration, input rows, state rows and dropped late rows."""

    def sum_state_metric(metric: str) -> str:
        return f"zeroifnull(aggregate(state_stores.{metric}, 0L, (total, rows) -> total + zeroifnull(rows)))"

    metrics = progress.selectExpr(
        *QUERY_KEY,
        "run_id",
        "batch_id",
        "started_at",
        "input_rows",
        "durations.total_ms",
        f"{sum_state_metric('rows_held')} AS state_rows",
        f"{sum_state_metric('rows_dropped')} AS dropped_rows",
    )
    return metrics.distinct().withColumn(
        "rows_per_second", expr("try_divide(1000D * input_rows, total_ms)")
    )


def compute_hourly_latency(
    progress: DataFrame, slow_ms: int = SLOW_BATCH_MS
) -> DataFrame:
    """Aggregate batch duration, processing rate, peak state size and dropped late rows per query and hour."""
    input_rows = col("input_rows")
    total_ms = col("total_ms")
    has_rate = input_rows.isNotNull() & total_ms.isNotNull()
    return (
        extract_batch_metrics(progress)
        .groupBy(*QUERY_KEY, period_start("started_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("batches"),
            avg(total_ms).alias("avg_ms"),
            F.max(total_ms).alias("max_ms"),
            count_if(total_ms > slow_ms).alias("slow_batches"),
            try_divide(
                F.sum(when(has_rate, input_rows)) * 1000.0,
                F.sum(when(has_rate, total_ms)),
            ).alias("rows_per_second"),
            F.max("state_rows").alias("max_state_rows"),
            F.sum("dropped_rows").alias("dropped_rows"),
        )
    )


def audit_restarts(progress: DataFrame) -> DataFrame:
    """Report the gap before each restart, the batches it reprocessed, and whether it processed any new rows."""
    run_key = (*QUERY_KEY, "run_id")
    run_window = Window.partitionBy(*QUERY_KEY).orderBy("restarted_at", "run_id")
    gap_micros = micros_between(lag("last_started_at").over(run_window), "restarted_at")
    restarts = (
        progress.groupBy(*run_key)
        .agg(
            F.min("started_at").alias("restarted_at"),
            F.max("started_at").alias("last_started_at"),
            F.max("batch_id").alias("last_batch"),
        )
        .select(
            *run_key,
            "restarted_at",
            floor_div_interval(gap_micros, SECOND).alias("gap_seconds"),
            F.max("last_batch")
            .over(run_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("done_before"),
        )
        .filter(isnotnull("done_before"))
    )
    is_new = col("batch_id") > col("done_before")
    return (
        progress.select(*run_key, "batch_id", "input_rows")
        .distinct()
        .join(restarts, list(run_key))
        .groupBy(*run_key, "restarted_at", "gap_seconds")
        .agg(
            count_if(is_new).alias("new_batches"),
            count_if(~is_new).alias("redone_batches"),
            zeroifnull(F.sum(when(is_new, col("input_rows")))).alias("new_rows"),
        )
        .withColumn("progressed", col("new_rows") > 0)
    )
