"""Tests comparing estimates with exact counts, iterative algorithms with reference implementations, and models with baselines."""

from collections import Counter, defaultdict
from math import isfinite
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, timestamp_seconds

from ordermill.functions.times import DAY, HOUR, timestamp_literal
from ordermill.model.events import REGIONS
from ordermill.model.tables import BRONZE_ORDERS
from ordermill.operators import profiling, volume
from ordermill.operators.clipping import compute_revenue_limits
from ordermill.plans import learning
from ordermill.queries import insights
from ordermill.queries import sql_terms as sql
from ordermill.queries.common import HISTORY_START, RUN_TIME, bronze, read_shipments
from tests import builders
from tests.builders import read_input_rows
from tests.compare import assert_rows_equal, connect_duckdb, collect_records


def test_distinct_orders_are_estimated_within_five_percent(spark, data):
    groups = defaultdict(list)
    for row in read_input_rows(data, BRONZE_ORDERS):
        day, region = row["event_date"], row["region"]
        if row["order_id"] is not None:
            for key in (
                ("day_region", day, region),
                ("region", None, region),
                ("all", None, None),
            ):
                groups[key].append(row["order_id"])
    estimates = collect_records(insights.approx_distinct_orders(spark, data))
    assert len(estimates) == len(groups)
    for row in estimates:
        ids = groups[row["grain"], row["event_date"], row["region"]]
        assert row["row_count"] == len(ids)
        assert row["distinct_orders"] == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def assert_hot_keys(hot_keys_df, ids):
    counts = Counter(ids)
    rows = collect_records(hot_keys_df)
    assert {key for key, count in counts.items() if count >= 0.002 * len(ids)} <= {
        row["order_id"] for row in rows
    }
    for row in rows:
        assert row["total_rows"] == len(ids) and counts[row["order_id"]] >= 0.001 * len(
            ids
        )
        assert abs(row["estimated_rows"] - counts[row["order_id"]]) <= 0.001 * len(ids)


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data):
    ids = [
        row["order_id"]
        for row in read_input_rows(data, BRONZE_ORDERS)
        if row["order_id"] is not None
    ]
    assert_hot_keys(insights.approx_hot_order_keys(spark, data), ids)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    # Key k has 2k + 1 rows, so there are keys close to both thresholds.
    orders_df = spark.range(500_000, numPartitions=5).selectExpr(
        "IF(id < 300000, bigint(sqrt(id)), id) AS order_id"
    )
    assert_hot_keys(
        profiling.find_hot_keys(orders_df), orders_df.toArrow()["order_id"].to_pylist()
    )


def test_numeric_profile_has_exact_counts_and_approximate_quantiles(spark, data):
    groups = defaultdict(list)
    for row in read_input_rows(data, BRONZE_ORDERS):
        for name in profiling.NUMERIC_FIELDS:
            groups[row["event_date"], name].append(row[name])
    profiles = collect_records(insights.approx_numeric_profile(spark, data))
    assert len(profiles) == len(groups)
    for row in profiles:
        values = groups[row["event_date"], row["column_name"]]
        finite = [value for value in values if value is not None and isfinite(value)]
        assert (row["null_rows"], row["finite_rows"]) == (
            values.count(None),
            len(finite),
        )
        assert row["non_finite_rows"] == len(values) - len(finite) - values.count(None)
        assert (row["min_value"], row["max_value"]) == (
            min(finite, default=None),
            max(finite, default=None),
        )
        for estimate, quantile in ((row["p50"], 0.5), (row["p99"], 0.99)):
            assert estimate in (finite or [None])
            assert sum(value < estimate for value in finite) <= (
                quantile + 0.002
            ) * len(finite)
            assert sum(value <= estimate for value in finite) >= (
                quantile - 0.002
            ) * len(finite)


def sigma_clipped_stats(values):
    retained, iterations = values, 0
    while iterations < 20:
        mean, max_deviation = fmean(retained), 3 * pstdev(retained)
        inliers = [
            value
            for value in retained
            if abs(value - mean) <= max_deviation or not max_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(retained),
        len(values) - len(retained),
        iterations,
        fmean(retained),
        fmean(retained) + 3 * pstdev(retained),
    )


def test_sigma_clipping_matches_reference_per_item_type(spark, data):
    revenues = defaultdict(list)
    for row in read_input_rows(data, BRONZE_ORDERS):
        if row["total_revenue"] is not None and 0 <= row["total_revenue"] < float(
            "inf"
        ):
            revenues[row["item_type"]].append(row["total_revenue"])
    expected = [
        (item, *sigma_clipped_stats(values)) for item, values in revenues.items()
    ]
    assert_rows_equal(insights.outlier_limits_clipping(spark, data), expected)


def test_sigma_clipping_handles_extreme_revenues_and_scans_orders_once(spark):
    revenues = {
        "Tents": [9.0, 11.0] * 50 + [1e200],
        "Ropes": [1.0] * 9 + [11.0],
        None: [2.0] * 99 + [1e3, 1e6, 1e308],
    }
    rows = (
        builders.bronze_order(item_type=item, total_revenue=amount)
        for item in revenues
        for amount in revenues[item]
    )
    orders_df = builders.bronze(spark, *rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The highest "Ropes" revenue is exactly three standard deviations from the mean, so it is retained.
    expected = [
        ("Tents", 100, 1, 1, 10.0, 13.0),
        ("Ropes", 10, 0, 0, 2.0, 11.0),
        (None, 99, 3, 3, 2.0, 2.0),
    ]
    assert_rows_equal(
        compute_revenue_limits(orders_df.mapInArrow(count_rows, orders_df.schema)),
        expected,
    )
    assert rows_read.value == sum(map(len, revenues.values()))


def test_forecast_extrapolates_linear_growth_beyond_double_volume(spark):
    hours_df = spark.range(10 * 24).selectExpr(
        "id AS hour", "explode(sequence(1, 80 + 4 * (id DIV 24))) AS n"
    )
    event_ts = timestamp_seconds(
        col("hour") * 3600 + int(HISTORY_START.timestamp())
    ).alias("event_ts")
    orders_df = hours_df.select(
        concat_ws("/", "hour", "n").alias("event_id"),
        lit("Asia").alias("region"),
        event_ts,
    )
    last_hour = HISTORY_START + 60 * DAY
    forecast_df = volume.forecast_volume(
        orders_df, HISTORY_START, HISTORY_START + 10 * DAY, last_hour
    )
    last_hour_df = forecast_df.where(
        (col("hour_start") == timestamp_literal(last_hour)) & (col("region") == "Asia")
    )
    assert_rows_equal(last_hour_df.select("predicted_orders"), [(320.0,)])


def test_country_clusters_match_dense_k_means(spark, data):
    pair_counts = Counter(
        (row["country"], row["item_type"])
        for row in read_input_rows(data, BRONZE_ORDERS)
    )
    countries, items = (
        sorted({pair[axis] for pair in pair_counts if None not in pair})
        for axis in (0, 1)
    )
    counts = {
        country: np.array([pair_counts[country, item] for item in items])
        for country in countries
    }

    def compute_item_mix(*members):
        total = sum(counts[country] for country in members)
        return total / total.sum()

    centroids = [
        compute_item_mix(c)
        for c in sorted(countries, key=lambda c: -counts[c].sum())[:4]
    ]
    assignments = {}
    for _ in range(20):
        for country in countries:
            distances = np.square(np.array(centroids) - compute_item_mix(country)).sum(
                axis=1
            )
            assignments[country] = int(np.argmax(distances <= distances.min() + 1e-12))
        for cluster_id in set(assignments.values()):
            centroids[cluster_id] = compute_item_mix(
                *(
                    country
                    for country in countries
                    if assignments[country] == cluster_id
                )
            )

    row_counts = {country: int(counts[country].sum()) for country in countries}
    cluster_sizes = {
        cluster_id: sum(
            row_counts[c] for c in countries if assignments[c] == cluster_id
        )
        for cluster_id in assignments.values()
    }
    expected = [
        (
            country,
            row_counts[country],
            assignments[country] + 1,
            cluster_sizes[assignments[country]],
        )
        for country in countries
    ]
    assert_rows_equal(insights.country_mix_clusters(spark, data), expected)


def test_forecast_covers_every_hour_within_tolerance_of_baseline_error(spark, data):
    events = {
        row["event_id"]: row for row in read_input_rows(data, BRONZE_ORDERS)
    }.values()
    counts = Counter(
        (e["region"], (e["event_ts"] - HISTORY_START) // HOUR) for e in events
    )
    forecasts = collect_records(insights.forecast_hourly_orders(spark, data))
    assert (
        len({(row["region"], row["hour_start"]) for row in forecasts})
        == len(forecasts)
        == 70 * len(REGIONS)
    )

    forecast_error = baseline_error = 0
    for row in forecasts:
        hour = (row["hour_start"] - HISTORY_START) // HOUR
        assert row["actual_orders"] == counts[row["region"], hour]
        assert 0 <= row["predicted_orders"] < float("inf")
        baseline = fmean(
            counts[row["region"], 24 * day + hour % 24] for day in range(18)
        )
        forecast_error += abs(row["actual_orders"] - row["predicted_orders"])
        baseline_error += abs(row["actual_orders"] - baseline)
    assert len(events) < 5000 or forecast_error <= 1.1 * baseline_error


def test_forecast_beats_baseline_without_data_leakage(spark, large_sample, store):
    orders_df = bronze(spark, large_sample)
    period = (HISTORY_START, insights.FORECAST_FROM, RUN_TIME - HOUR)
    result = learning.forecast_orders(orders_df, *period, store)
    (errors,) = collect_records(result.quality)
    assert errors["forecast_error"] < errors["baseline_error"]
    history_only_forecast_df = volume.forecast_volume(
        orders_df.where(col("event_ts") < timestamp_literal(insights.FORECAST_FROM)),
        *period,
    )
    assert_rows_equal(
        history_only_forecast_df.drop("actual_orders"),
        collect_records(result.predictions.drop("actual_orders")),
    )


def test_every_holdout_order_has_label_and_probability(spark, data):
    scored_df = insights.predict_missed_fulfillment(spark, data).where(
        "miss_probability BETWEEN 0 AND 1"
    )
    labels = connect_duckdb(data).sql(
        f"""WITH {sql.FACTS} SELECT DISTINCT event_id, event_id NOT IN (SELECT placed_event_id FROM facts)
        FROM bronze_orders WHERE event_ts >= TIMESTAMPTZ '{insights.SCORE_FROM}'"""
    )
    assert_rows_equal(scored_df.select("event_id", "missed"), labels.fetchall())


def test_risk_model_beats_baseline_without_label_leakage(spark, large_sample, store):
    orders_df = bronze(spark, large_sample)
    shipments_df = read_shipments(spark, large_sample)
    split_time = insights.SCORE_FROM
    result = learning.score_miss_risk(
        orders_df, shipments_df, split_time, f"{store.root}/model", store
    )
    auc_by_scorer = {
        row["scorer"]: row["roc_area"] for row in collect_records(result.quality)
    }
    assert auc_by_scorer["miss_probability"] > auc_by_scorer["baseline"] > 0.5

    scores = result.predictions.toArrow().to_pandas()
    num_positives = scores.missed.sum()
    num_negatives = (~scores.missed).sum()
    rank_sum = scores.miss_probability.rank()[scores.missed].sum()
    assert auc_by_scorer["miss_probability"] == pytest.approx(
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / (num_positives * num_negatives)
    )

    train_ids_df = orders_df.where(
        col("event_ts") < timestamp_literal(split_time)
    ).selectExpr("event_id AS placed_event_id")
    train_shipments_df = shipments_df.join(train_ids_df, "placed_event_id", "left_semi")
    train_only_result = learning.score_miss_risk(
        orders_df, train_shipments_df, split_time, f"{store.root}/blind", store
    )
    assert_rows_equal(
        *(
            collect_records(r.predictions.select("event_id", "miss_probability"))
            for r in (train_only_result, result)
        )
    )
