"""Tests for consumer lag and lag episodes, covering shuffled columns and the handling of null and duplicate rows."""

import json

from ordermill.model.tables import CHECKPOINT_FILES, OFFSET_SAMPLES
from ordermill.operators.lag import compute_consumer_lag, find_lag_episodes
from ordermill.queries.monitoring import consumer_lag
from tests.builders import HOUR_SECONDS as HOUR
from tests.builders import timestamp_at, table
from tests.compare import assert_rows_equal, get_shuffled_columns


def offset_sample(seconds, partition, offset, **overrides):
    base_fields = {"site": "a", "topic": "orders", "log_partition": partition}
    return (
        base_fields
        | {"sampled_at": timestamp_at(seconds), "end_offset": offset}
        | overrides
    )


def checkpoint_file(batch_id, seconds, offsets, **overrides):
    base_fields = {
        "site": "a",
        "query_name": "bronze",
        "file_name": str(batch_id),
        "modified_at": timestamp_at(seconds),
    }
    return base_fields | {"file_text": f"v1\n{{}}\n{json.dumps(offsets)}"} | overrides


def compute_lag(spark, samples, checkpoints):
    return compute_consumer_lag(
        table(spark, OFFSET_SAMPLES, samples),
        table(spark, CHECKPOINT_FILES, checkpoints),
    )


def test_does_not_shuffle_individual_offsets_or_their_sums(spark, sample):
    shuffles = get_shuffled_columns(consumer_lag(spark, sample))
    assert shuffles and not any(
        {"committed_offset", "sum"} & columns for columns in shuffles
    )


def test_counts_only_partitions_both_sampled_and_checkpointed(spark):
    samples = [
        offset_sample(9, 0, 10),
        offset_sample(9, 0, 10),
        offset_sample(9, 1, 20),
        offset_sample(9, 2, 30),
        offset_sample(9, 0, 7, topic="b"),
    ]
    samples += [
        offset_sample(9, 0, 1000, **{name: None}) for name in OFFSET_SAMPLES.columns
    ]
    checkpoints = [
        checkpoint_file(
            1, 0, {"orders": {0: 1, 1: 2, 3: 4}, "b": {0: 9}, "unsampled": {0: 0}}
        ),
        checkpoint_file(2, 0, {"orders": {2: 5}, "b": {1: 0}}, query_name="live"),
        checkpoint_file(3, 0, {}, query_name="idle"),
        checkpoint_file(4, 0, {"orders": {0: 0}}, query_name=None),
        checkpoint_file(5, 0, {"orders": {0: 0}}, site=None),
    ]
    expected = [
        ("bronze", "orders", 1, 2, 27),
        ("bronze", "b", 1, 1, -2),
        ("live", "orders", 2, 1, 25),
    ]
    assert_rows_equal(
        compute_lag(spark, samples, checkpoints).drop("site", "sampled_at"), expected
    )


def test_duplicate_checkpoints_each_join_every_distinct_partition_sample(spark):
    lag_df = compute_lag(
        spark,
        [offset_sample(9, 0, 10), offset_sample(9, 0, 20)],
        [checkpoint_file(1, 0, {"orders": {0: 1}})] * 2,
    )
    assert_rows_equal(
        lag_df.select("partition_count", "lag_records"), [(4, 2 * (9 + 19))]
    )


def test_first_sample_within_limit_ends_episode_across_hour_boundaries(spark):
    end_offsets = {
        0: 1,
        1: 1,
        2: 8,
        3: 1,
        4: 1,
        5: 7,
        HOUR: 9,
        3 * HOUR: 1,
        3 * HOUR + 1: 1,
        4 * HOUR: 1,
        4 * HOUR + 1: 6,
    }
    lag_df = compute_lag(
        spark,
        [offset_sample(seconds, 0, offset) for seconds, offset in end_offsets.items()],
        [checkpoint_file(1, 0, {"orders": {0: 0}})],
    )
    episodes_df = find_lag_episodes(lag_df, limit=5).select(
        "started_at", "recovered_at", "sample_count", "peak_lag"
    )
    assert_rows_equal(
        episodes_df,
        [
            (timestamp_at(2), timestamp_at(3), 1, 8),
            (timestamp_at(5), timestamp_at(3 * HOUR), 2, 9),
            (timestamp_at(4 * HOUR + 1), None, 1, 6),
        ],
    )
