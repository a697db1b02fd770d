"""Data profiling for the bronze layer: distinct order counts, hot keys, numeric ranges and categorical drift."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    spark_partition_id,
)

from ordermill.functions.columns import union_all
from ordermill.sources.workspace import materialize

NUMERIC_FIELDS = (
    "units_sold",
    "unit_price",
    "unit_cost",
    "total_revenue",
    "total_cost",
    "total_profit",
)
CATEGORICAL_FIELDS = (
    "region",
    "country",
    "item_type",
    "sales_channel",
    "order_priority",
)

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# The per-task frequency sketches are merged by this many reducers before the final merge.
_MERGE_BUCKETS = 256


def build_daily_order_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of non-null ``order_id`` values per day and region."""
    sketch = hll_sketch_agg("order_id", _DISTINCT_SKETCH_BITS).alias("sketch")
    orders_with_id = orders.filter(isnotnull("order_id"))
    return orders_with_id.groupBy("event_date", "region").agg(
        count("*").alias("row_count"), sketch
    )


def distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per day and region, per region, and overall, across the days in ``sketches``."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'day_region' WHEN 1 THEN 'region' ELSE 'all' END"
    )
    estimates = sketches.rollup("region", "event_date").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_orders"),
    )
    return estimates.select(
        "grain", "event_date", "region", "row_count", "distinct_orders"
    )


def find_hot_keys(
    orders: DataFrame, key: str = "order_id", share: float = 0.002
) -> DataFrame:
    """Return every key with at least ``share`` of the rows, and no key with less than half that share.

    Each task builds a frequent-items sketch to avoid shuffling by key. The sketch is sized for an error
    below ``share / 8``, and keys are reported when their estimated share reaches ``0.75 * share``.
    """
    max_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    # Spark cannot merge zero sketches, so add a null-key row to guarantee at least one.
    keys = union_all(
        [
            orders.select(key).dropna(),
            orders.sparkSession.range(1, numPartitions=1).select(),
        ]
    )
    partial_sketches = keys.groupBy(
        (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    ).agg(
        expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS sketch"),
        count(key).alias("rows"),
    )
    merged = partial_sketches.selectExpr(
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        "sum(rows) AS total_rows",
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(
            isnotnull("item") & (col("count") >= col("total_rows") * (0.75 * share))
        )
        .toDF(key, "estimated_rows", "total_rows")
    )


def _column_stats(name: str) -> Column:
    finite = f"IF(abs(double({name})) < double('Infinity'), double({name}) + 0D, NULL)"
    return expr(
        f"struct(count_if({name} IS NULL) null_rows, count({name}) - count({finite}) non_finite_rows, "
        f"count({finite}) finite_rows, min({finite}) min_value, max({finite}) max_value, "
        f"percentile_approx({finite}, array(0.5D, 0.99D), {_QUANTILE_ACCURACY}) quantiles) AS {name}"
    )


def profile_numeric_fields(
    orders: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute exact counts, min and max, and the approximate median and 99th percentile per day and field."""
    wide_df = orders.groupBy("event_date").agg(*map(_column_stats, fields))
    long_df = wide_df.unpivot("event_date", list(fields), "column_name", "profile")
    quantiles = ("profile.quantiles[0] AS p50", "profile.quantiles[1] AS p99")
    return long_df.selectExpr(
        "event_date", "column_name", "profile.*", *quantiles
    ).drop("quantiles")


def compute_categorical_drift(
    orders: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Compute, per field, the total variation distance between each day's distribution and that of all prior days.

    Both distributions sum to one, so the distance is the sum of the increases in share. Values absent on a day
    can only have decreased and need no row. The windows run over daily counts, at most one row per date.
    """
    long_df = orders.unpivot("event_date", list(fields), "column_name", "label")
    counts = materialize(
        long_df.groupBy("event_date", "column_name", "label").count(), "label-counts"
    )

    def sum_preceding_days(count_col: str, *keys: str) -> Column:
        preceding_days = (
            Window.partitionBy(*keys)
            .orderBy("event_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(count_col).over(preceding_days)

    daily_totals = (
        counts.groupBy("event_date", "column_name")
        .agg(F.sum("count").alias("day_rows"))
        .withColumn("earlier_rows", sum_preceding_days("day_rows", "column_name"))
        .filter(isnotnull("earlier_rows"))
    )
    return (
        counts.withColumn(
            "earlier", sum_preceding_days("count", "column_name", "label")
        )
        .join(daily_totals, ["event_date", "column_name"])
        .groupBy("event_date", "column_name")
        .agg(
            expr(
                "least(sum(greatest(count / day_rows - zeroifnull(earlier) / earlier_rows, 0D)), 1D) AS drift"
            ),
            count("*").alias("distinct_values"),
            count_if(isnull("earlier")).alias("new_values"),
        )
    )
