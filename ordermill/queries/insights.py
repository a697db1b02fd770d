"""Data profiling, anomaly detection and ML queries over bronze history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import DAY, HOUR
from ordermill.operators import profiling, volume
from ordermill.operators.clipping import compute_revenue_limits
from ordermill.operators.markets import cluster_countries
from ordermill.plans import learning
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import (
    HISTORY_START,
    RUN_TIME,
    bronze,
    create_store,
    read_shipments,
)

# Default train/test cutoffs: models are trained on earlier orders and evaluated on the rest.
FORECAST_FROM = datetime(2026, 3, 20, tzinfo=timezone.utc)
SCORE_FROM = datetime(2026, 3, 17, tzinfo=timezone.utc)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per day, region and overall from stored sketches.

    The sketches are small and mergeable, so any date range can be estimated without rescanning bronze.
    """
    sketches = profiling.build_daily_order_sketches(bronze(spark, data_dir))
    return profiling.distinct_orders(
        create_store(spark, "sketches").save("daily_order_sketches", sketches)
    )


def approx_hot_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot message keys that cause log partition skew.

    Returns every ``order_id`` with at least 0.2% of the rows, and none with less than 0.1%.
    """
    return profiling.find_hot_keys(bronze(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric fields by day to compare observed values with the validation thresholds."""
    return profiling.profile_numeric_fields(bronze(spark, data_dir))


def bronze_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's categorical distributions from all prior history.

    ``drift`` ranges from 0 (identical) to 1 (disjoint). New category values often indicate a producer change.
    """
    return profiling.compute_categorical_drift(bronze(spark, data_dir))


BRONZE_CATEGORY_DRIFT_SQL = """
WITH counts AS (
    SELECT event_date AS day, column_name, label, count(*) AS n
    FROM bronze_orders
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (region, country, item_type, sales_channel, order_priority))
    GROUP BY ALL),
sides AS (
    SELECT event_date, column_name, label, sum(if(day = event_date, n, 0)) AS today,
        sum(if(day < event_date, n, 0)) AS earlier
    FROM (SELECT DISTINCT event_date FROM bronze_orders) JOIN counts ON day <= event_date
    WHERE event_date > (SELECT min(day) FROM counts) GROUP BY ALL),
shares AS (
    SELECT *, today / sum(today) OVER w AS p, earlier / sum(earlier) OVER w AS q
    FROM sides WINDOW w AS (PARTITION BY event_date, column_name))
SELECT event_date, column_name, sum(abs(p - q)) / 2 AS drift, count(*) FILTER (today > 0) AS distinct_values,
    count(*) FILTER (earlier = 0) AS new_values
FROM shares GROUP BY ALL"""


def hourly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: datetime = HISTORY_START + volume.BASELINE_DAYS * DAY,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Flag spikes and drops in each region's hourly order volume.

    The baseline is the median for the same hour over the previous seven days.
    """
    return volume.detect_anomalies(bronze(spark, data_dir), first, as_of - HOUR)


HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH grid AS (
    SELECT hour_start, unnest([{sql.KNOWN_REGIONS}]) AS region
    FROM range(TIMESTAMPTZ '2026-03-02 00:00:00+00', {sql.NOW}, INTERVAL 1 HOUR) t(hour_start)),
counts AS (
    SELECT grid.region, hour_start, count(DISTINCT event_id) AS order_count
    FROM grid LEFT JOIN bronze_orders b ON b.region = grid.region AND date_trunc('hour', event_ts) = hour_start
    GROUP BY ALL)
SELECT *, quantile_disc(order_count, 0.5) OVER (
        PARTITION BY region, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_count,
    CASE WHEN abs(order_count - usual_count) < 10 THEN 'normal' WHEN order_count > 2 * usual_count THEN 'rush'
        WHEN order_count < usual_count / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM counts QUALIFY hour_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00'"""


def outlier_limits_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a revenue limit per item type using iterative sigma clipping.

    The limit is the clipped mean plus three standard deviations, a cross-check on the validator's fixed threshold.
    """
    return compute_revenue_limits(bronze(spark, data_dir))


def country_mix_clusters(
    spark: SparkSession, data_dir: str, markets: int = 4
) -> DataFrame:
    """Cluster countries into markets by the distribution of item types they order.

    Uses k-means with centroids initialized from the largest countries, so results are deterministic.
    """
    return cluster_countries(bronze(spark, data_dir), markets)


def forecast_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    learn_from: datetime = HISTORY_START,
    first: datetime = FORECAST_FROM,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Forecast each region's hourly order volume from historical seasonality for capacity planning.

    Returns forecast and actual counts for each hour from ``first`` onward. These hours are held out from training.
    """
    report_store = create_store(spark, "forecast")
    result = learning.forecast_orders(
        bronze(spark, data_dir), learn_from, first, as_of - HOUR, report_store
    )
    return result.predictions.drop("baseline_orders")


def predict_missed_fulfillment(
    spark: SparkSession, data_dir: str, learn_before: datetime = SCORE_FROM
) -> DataFrame:
    """Train a model to predict misses of the two-minute fulfillment SLA, and score later orders from their own fields.

    Returns each later order's miss probability and actual outcome. The model and its evaluation metrics are saved.
    """
    store = create_store(spark, "miss-risk")
    orders = bronze(spark, data_dir)
    result = learning.score_miss_risk(
        orders,
        read_shipments(spark, data_dir),
        learn_before,
        f"{store.root}/model",
        store,
    )
    return result.predictions.select("event_id", "missed", "miss_probability")
