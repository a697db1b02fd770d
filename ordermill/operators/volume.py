"""Hourly order volume per region: anomaly detection, and a forecast for capacity planning.

Orders are first aggregated to one count per region and hour. All later steps work on this grid, whose
size depends only on the time range.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    median,
    nvl,
    percentile,
    pmod,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from ordermill.functions.columns import first_match, union_all
from ordermill.functions.times import (
    DAY,
    HOUR,
    hourly_range,
    timestamp_literal,
    period_number,
    period_start,
    utc_date,
)
from ordermill.model.events import REGIONS

# Each hour is compared with the same hour on this many preceding days.
BASELINE_DAYS = 7

# An hour is anomalous if it deviates from the baseline by more than this factor, and by at least this many orders.
ANOMALY_FACTOR = 2
ANOMALY_MIN_DIFFERENCE = 10


def count_hourly_events(
    orders: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Count distinct events per known region and hour from ``first_hour`` to ``last_hour``, zero-filling gaps."""
    ts = col("event_ts")
    events = (
        orders.filter(
            col("region").isin(*REGIONS)
            & (ts >= timestamp_literal(first_hour))
            & (ts < timestamp_literal(last_hour + HOUR))
        )
        .select("region", period_start(ts, HOUR).alias("hour_start"), "event_id")
        .distinct()
    )
    grid = hourly_range(
        orders.sparkSession, first_hour, last_hour, "hour_start"
    ).withColumn("region", explode(lit(list(REGIONS))))
    counts = (
        union_all([events, grid])
        .groupBy("region", "hour_start")
        .agg(F.count("event_id").alias("order_count"))
    )
    return counts.withColumn("hour_of_day", pmod(period_number("hour_start", HOUR), 24))


def detect_anomalies(
    orders: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Classify each region's hours as ``rush``, ``drop`` or ``normal`` against the prior week's same-hour median."""
    baseline_window = (
        Window.partitionBy("region", "hour_of_day")
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    count = col("order_count")
    baseline = col("usual_count")
    is_large_deviation = F.abs(count - baseline) >= ANOMALY_MIN_DIFFERENCE
    anomaly_rules = [
        ("rush", is_large_deviation & (count > baseline * ANOMALY_FACTOR)),
        ("drop", is_large_deviation & (count * ANOMALY_FACTOR < baseline)),
    ]
    return (
        count_hourly_events(orders, first_hour - BASELINE_DAYS * DAY, last_hour)
        .withColumn(
            "usual_count", percentile(count, 0.5).over(baseline_window).cast("bigint")
        )
        .filter(col("hour_start") >= timestamp_literal(first_hour))
        .select(
            "region",
            "hour_start",
            count,
            baseline,
            first_match(anomaly_rules).otherwise("normal").alias("verdict"),
        )
    )


def _with_hourly_seasonality(grid: DataFrame) -> DataFrame:
    """Add the mean ``known`` count per region and hour of day, with outliers (``baseline_orders``) and without (``rhythm``)."""
    region_hour_window = Window.partitionBy("region", "hour_of_day")
    return (
        grid.withColumn(
            "total",
            F.sum("known").over(Window.partitionBy("hour_of_day", "hour_start")),
        )
        .withColumn("typical", median("total").over(Window.partitionBy("hour_of_day")))
        # Outlier threshold: a third of the median allows for trend and weekends, the square root for random noise.
        .withColumn(
            "ordinary",
            expr("abs(total - typical) <= typical / 3 + 3 * sqrt(typical + 1)"),
        )
        .withColumn(
            "baseline_orders", zeroifnull(avg("known").over(region_hour_window))
        )
        .withColumn(
            "rhythm",
            nvl(
                avg(expr("IF(ordinary, known, NULL)")).over(region_hour_window),
                "baseline_orders",
            ),
        )
    )


def _with_level(grid: DataFrame) -> DataFrame:
    """Add ``level``: the ratio of orders to the seasonal mean, fitted as weekday and weekend lines with a shared slope."""
    day_type_window = Window.partitionBy("weekend")
    global_window = Window.partitionBy()

    def ratio_of_sums(numerator: str, denominator: str, window: WindowSpec) -> Column:
        sums = (
            F.sum(when(col("ordinary"), expr(term))).over(window)
            for term in (numerator, denominator)
        )
        return try_divide(*sums)

    slope = ratio_of_sums(
        "(known - rhythm * mean_level) * days_off",
        "rhythm * days_off * days_off",
        global_window,
    )
    fitted = nvl(col("mean_level") + zeroifnull(slope) * col("days_off"), lit(1.0))
    return (
        grid.withColumn("day", period_number("hour_start", DAY))
        .withColumn(
            "weekend", weekday(utc_date("hour_start")) >= calendar.SATURDAY.value
        )
        .withColumn("mean_level", ratio_of_sums("known", "rhythm", day_type_window))
        .withColumn(
            "days_off",
            col("day") - ratio_of_sums("rhythm * day", "rhythm", day_type_window),
        )
        # Clamp at zero so that a downward trend cannot predict negative orders.
        .withColumn("level", greatest(fitted, lit(0.0)))
    )


def forecast_volume(
    orders: DataFrame, train_start: datetime, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return actual, predicted and baseline order counts from ``first_hour`` to ``last_hour``.

    Training uses only hours before ``first_hour`` and excludes outliers, since a past spike or outage does not
    predict future volume. A prediction is the region's seasonal mean for that hour of day, multiplied by the
    day's fitted level. The baseline is the simple mean for the same hour of day.
    """
    training_count = when(
        col("hour_start") < timestamp_literal(first_hour), col("order_count")
    )
    grid = (
        count_hourly_events(orders, train_start, last_hour)
        .withColumn("known", training_count)
        .repartition("hour_of_day")
    )
    return (
        _with_level(_with_hourly_seasonality(grid))
        .filter(isnull("known"))
        .withColumns(
            {
                "actual_orders": col("order_count"),
                "predicted_orders": col("rhythm") * col("level"),
            }
        )
        .select(
            "region",
            "hour_start",
            "actual_orders",
            "predicted_orders",
            "baseline_orders",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the total absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "sum(abs(actual_orders - predicted_orders)) AS forecast_error",
        "sum(abs(actual_orders - baseline_orders)) AS baseline_error",
    )
