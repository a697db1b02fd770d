"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from ordermill.model.tables import BRONZE_ORDERS, TOP_ITEMS
from ordermill.operators import fulfillment
from ordermill.operators.gate import DEFAULT_VALIDATOR
from ordermill.operators.marts import build_sales_mart
from ordermill.operators.miss_risk import labelled_orders
from ordermill.queries import catalog
from ordermill.queries.common import bronze, order_log, read_shipments
from ordermill.sources.lake import read_latest_partition
from tests import builders
from tests.compare import get_shuffled_columns

ROW_LEVEL_REPORTS = [
    "shipment_match_audit",
    "fulfillment_service_levels",
    "open_order_backlog",
    "order_id_match_ambiguity",
    "replayed_order_report",
    "regional_sales_rollup",
    "log_offset_gaps",
    "consumer_lag",
    "lag_recovery_episodes",
    "csv_load_report",
    "dead_letter_relabel",
    "freshness_history",
]


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", ROW_LEVEL_REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward, plan, name
):
    forbidden = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    assert not re.search(forbidden, plan(catalog()[name](spark, awkward)))


def test_global_running_max_shuffles_only_slice_aggregates_to_single_partition(
    spark, awkward, plan
):
    plan_text = plan(catalog()["late_event_audit"](spark, awkward))
    (exchange_input,) = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan_text
    )
    assert re.findall(r"(\w+)#", exchange_input) == ["slice", "_carried"]


def test_validator_decodes_each_record_once_without_shuffle(spark, sample, plan):
    plan_text = plan(DEFAULT_VALIDATOR.valid_orders(order_log(sample).read(spark)))
    assert plan_text.count("decode_avro(") == 1
    assert "Exchange" not in plan_text


def test_mart_prunes_columns_and_shuffles_only_partial_aggregates(spark, sample, plan):
    plan_text = plan(build_sales_mart(bronze(spark, sample), TOP_ITEMS))
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )
    assert scanned_columns == {
        "event_date",
        "item_type",
        "units_sold",
        "total_revenue",
        "total_profit",
    }
    assert plan_text.count("hashpartitioning") == 1 and "partial_sum" in plan_text


def test_order_id_ambiguity_counts_pairs_from_narrow_per_timestamp_aggregates(
    spark, sample
):
    shuffles = get_shuffled_columns(
        catalog()["order_id_match_ambiguity"](spark, sample)
    )
    order_cols, shipment_cols, timeline_cols, _ = (
        columns for columns in shuffles if not columns & {"event_id", "placed_event_id"}
    )
    assert order_cols == {"order_id", "event_ts", "count"} and shipment_cols == {
        "order_id",
        "shipped_ts",
        "count",
    }
    assert timeline_cols == {"order_id", "at", "step", "count"}


def test_recent_views_push_down_time_filter(spark, sample, plan):
    plan_text = plan(catalog()["live_orders_by_channel"](spark, sample))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_ts", plan_text)


def test_read_latest_partition_prunes_older_partitions(spark, store, tmp_path, plan):
    orders = builders.bronze(
        spark,
        builders.bronze_order("old", -builders.DAY_SECONDS),
        builders.bronze_order("new"),
    )
    orders.write.partitionBy("event_date").parquet(f"{tmp_path}/plain")
    plan_text = plan(read_latest_partition(spark, f"{tmp_path}/plain"))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2026-03-22", plan_text)
    store.save(BRONZE_ORDERS, orders)
    (file,) = read_latest_partition(spark, store.table(BRONZE_ORDERS).path).inputFiles()
    assert "event_date=2026-03-22" in file


@pytest.mark.parametrize(
    ("join", "sent", "rows"),
    [
        (fulfillment.match_shipments, 3000, 3000),
        (fulfillment.first_shipments, 3000, 3000),
        (fulfillment.match_audit, 3000, 3999),
        (fulfillment.service_levels, 3000, 1),
        (fulfillment.open_backlog, 3000, 1),
        # This join shuffles narrow rows, so more rows are needed to outweigh the shuffle block header overhead.
        (fulfillment.order_id_ambiguity, 90_000, 1),
        (labelled_orders, 3000, 3000),
    ],
)
def test_skewed_shipment_joins_are_split_across_tasks(
    spark, tmp_path, plan, join, sent, rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    orders = builders.bronze(
        session, *(builders.bronze_order(f"e{n}") for n in range(3000))
    )
    orders.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    session.range(sent, numPartitions=4).selectExpr(
        "md5(string(id)) AS event_id",
        "concat('e', IF(id % 3 = 0, 0, id)) AS placed_event_id",
        "1001L AS order_id",
        "format_string('2026-03-22T21:00:09.%06dZ', id) AS shipped_at",
    ).write.parquet(f"{tmp_path}/shipped_events.parquet")
    original_conf = dict(session.conf.getAll)
    joined_df = join(
        bronze(session, str(tmp_path)), read_shipments(session, str(tmp_path))
    )
    assert len(joined_df.collect()) == rows
    assert "skew=true" in plan(joined_df)
    assert dict(session.conf.getAll) == original_conf
