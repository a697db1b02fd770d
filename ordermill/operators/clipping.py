"""Revenue limits derived from historical orders by sigma clipping, to cross-check the fixed validation limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from ordermill.sources.workspace import materialize

# Keep values exactly on the limit regardless of floating-point error in the standard deviation.
_ROUNDING_TOLERANCE = 1 + 1e-12


def _compute_stats(revenue_counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute revenue statistics per item type, using min-max scaled values so that squaring cannot overflow."""
    ranges = revenue_counts.groupBy("item").agg(
        F.min("revenue").alias("least"), F.max("revenue").alias("greatest")
    )
    scaled_revenue = expr("zeroifnull(try_divide(revenue - least, greatest - least))")
    first_moment, second_moment = (
        f"sum(rows * pow(place, {power})) / sum(rows)" for power in (1, 2)
    )
    return (
        revenue_counts.select("item", "revenue", "rows", *passthrough_cols)
        .join(ranges, "item")
        .withColumn("place", scaled_revenue)
        .groupBy("item", "least", "greatest", *passthrough_cols)
        .agg(
            F.sum("rows").alias("kept_rows"),
            expr(f"least + (greatest - least) * ({first_moment}) AS mean"),
            expr(
                f"(greatest - least) * sqrt(abs({second_moment} - pow({first_moment}, 2))) AS deviation"
            ),
        )
    )


def compute_revenue_limits(
    orders: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute revenue limits per item type, removing outliers until convergence or ``max_iterations``.

    Orders are scanned once to count each revenue value. An item type's inliers always form a contiguous range,
    so the loop state is one row per item type, and converged item types are skipped in later iterations.
    """
    revenue = col("total_revenue")
    valid_orders = orders.filter((revenue >= 0) & (revenue < float("inf")))
    # Wrap the item type in a struct to make the join key null-safe.
    counts = valid_orders.groupBy(
        struct("item_type").alias("item"), revenue.alias("revenue")
    ).count()
    revenue_counts = materialize(
        counts.withColumnRenamed("count", "rows"), "revenue-counts"
    )
    threshold = col("deviation") * num_stddevs
    has_outliers = (
        expr("greatest(mean - least, greatest - mean)")
        > threshold * _ROUNDING_TOLERANCE
    )

    def checkpoint(state: DataFrame) -> tuple[DataFrame, bool]:
        observation = Observation()
        materialized = materialize(
            state.observe(observation, count_if(has_outliers).alias("unsettled")),
            "clipping",
        )
        return materialized, observation.get["unsettled"] == 0

    state, converged = checkpoint(
        _compute_stats(revenue_counts).withColumns(
            {"all_rows": col("kept_rows"), "passes": lit(0)}
        )
    )
    for iteration in range(1, max_iterations + 1):
        if converged:
            break
        inliers = revenue_counts.join(state.filter(has_outliers), "item").filter(
            expr("revenue BETWEEN least AND greatest")
            & (expr("abs(revenue - mean)") <= threshold * _ROUNDING_TOLERANCE)
        )
        clipped = _compute_stats(inliers, "all_rows").withColumn(
            "passes", lit(iteration)
        )
        state, converged = checkpoint(state.filter(~has_outliers).unionByName(clipped))

    return state.select(
        "item.item_type",
        "kept_rows",
        expr("all_rows - kept_rows AS dropped_rows"),
        col("passes").alias("rounds"),
        col("mean").alias("mean_revenue"),
        (col("mean") + threshold).alias("upper_limit"),
    )
