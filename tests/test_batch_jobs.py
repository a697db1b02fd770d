"""Test the batch jobs' operational guarantees: quality gates, idempotent reruns and preservation of existing data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import count_if, isnull, lit

from ordermill.model.tables import (
    BRONZE_ORDERS,
    CHECKPOINT_FILES,
    FULFILLMENT_FACTS,
    LIVE_METRICS,
    MARTS,
    ORDER_LOG,
    REGIONAL_SALES,
    SHIPPED_EVENTS,
    TOP_ITEMS,
)
from ordermill.operators.expectations import ChecksFailed
from ordermill.operators.live import compute_minute_totals
from ordermill.operators.marts import build_sales_mart
from ordermill.plans import export, lake_care
from ordermill.plans.drills import run_negative_control
from ordermill.plans.hourly import HourlyJob, validate_partition
from ordermill.plans.live_table import compute_changed_totals, upsert_totals
from ordermill.plans.marts import add_orders_and_refresh, rebuild_marts
from ordermill.plans.monitoring import COMMITTED_OFFSETS, publish_offsets
from ordermill.sources.folders import FolderStore
from ordermill.sources.lake import read_latest_partition
from tests import awkward
from tests.builders import (
    DAY_SECONDS,
    HOUR_SECONDS,
    timestamp_at,
    bronze,
    make_log_records,
    order,
    shipment,
    bronze_order,
    table,
)
from tests.compare import assert_rows_equal, collect_records


def test_hourly_job_publishes_only_marts_that_pass_checks(spark, store, tmp_path):
    lake = store.table(BRONZE_ORDERS)
    facts = store.table(FULFILLMENT_FACTS)
    serving = FolderStore(spark, f"{tmp_path}/serving")
    job = HourlyJob(spark, lake.path, facts.path, serving, store)
    lake.replace(bronze(spark, bronze_order("a")))
    lake_care.backfill_facts(
        lake.read(), table(spark, SHIPPED_EVENTS, [shipment("a", 9)]), facts
    )
    successful_run = job.run(timestamp_at(60))
    assert successful_run.success
    assert_rows_equal(
        successful_run.report, [(mart.name, "published", 1, 0, 1) for mart in MARTS]
    )

    # A bad row in an older partition is missed by validation, but fails the key tests of the affected mart.
    lake.append(bronze(spark, bronze_order("b", -DAY_SECONDS, country=None)))
    partial_run = job.run(timestamp_at(60))
    assert partial_run.failed == ("regional_sales/not_null:country",)
    assert_rows_equal(
        partial_run.report.filter("mart IN ('regional_sales', 'top_items')"),
        [
            ("regional_sales", "failed_tests", 2, 1, 1),
            ("top_items", "published", 2, 0, 2),
        ],
    )

    lake.append(bronze(spark, bronze_order("c", unit_price=-1.0, item_type="Ropes")))
    blocked_run = job.run(timestamp_at(60))
    assert {row["status"] for row in collect_records(blocked_run.report)} == {"blocked"}
    assert serving.table(TOP_ITEMS).read().count() == 2
    with pytest.raises(ChecksFailed, match="non_negative:unit_price"):
        blocked_run.raise_if_failed()


@pytest.mark.parametrize(
    ("age", "failed"),
    [(6 * HOUR_SECONDS, ()), (6 * HOUR_SECONDS + 1e-6, ("freshness",))],
)
def test_freshness_threshold_is_exactly_six_hours(spark, store, age, failed):
    assert (
        validate_partition(
            bronze(spark, bronze_order()), timestamp_at(age), store
        ).failed
        == failed
    )


def test_reports_lake_without_partitions(spark, store, caplog):
    lake = store.table(BRONZE_ORDERS)
    with pytest.raises(FileNotFoundError):
        read_latest_partition(spark, lake.path)
    lake.ensure()
    lake.stage(bronze(spark, bronze_order("never published")))
    result = validate_partition(
        read_latest_partition(spark, lake.path), timestamp_at(0), store
    )
    assert result.failed == ("freshness", "row_count")
    assert "has no partitions" in caplog.text


def test_negative_control_raises_when_checks_detect_nothing(spark, store):
    ineffective_checks = {"has_an_id": count_if(isnull("event_id"))}
    with pytest.raises(ChecksFailed):
        run_negative_control(
            bronze(spark, bronze_order("a"), bronze_order("b")),
            store,
            ineffective_checks,
        )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, store):
    existing_orders = [
        bronze_order("old", -2 * DAY_SECONDS),
        bronze_order("known", -DAY_SECONDS),
    ]
    new_orders = [
        bronze_order("late", -DAY_SECONDS),
        bronze_order("today"),
        bronze_order("today"),
    ]
    lake = store.table(BRONZE_ORDERS)
    mart = store.table(replace(REGIONAL_SALES, daily_by="event_date"))
    lake.replace(bronze(spark, *existing_orders))
    mart.replace(build_sales_mart(lake.read(), REGIONAL_SALES))
    untouched_files = mart.read(["2026-03-20"]).inputFiles()

    incoming_df = bronze(spark, existing_orders[1], *new_orders)
    assert add_orders_and_refresh(incoming_df, lake, mart) == [
        date(2026, 3, 21),
        date(2026, 3, 22),
    ]
    assert add_orders_and_refresh(incoming_df, lake, mart) == []
    assert mart.read(["2026-03-20"]).inputFiles() == untouched_files
    assert_rows_equal(lake.read(), existing_orders + new_orders)
    assert_rows_equal(
        mart.read(), collect_records(build_sales_mart(lake.read(), REGIONAL_SALES))
    )


def test_live_table_upsert_is_idempotent(spark, store):
    history_df = bronze(spark, bronze_order("a"), bronze_order("b", 60))
    live_table = store.table(LIVE_METRICS)
    live_table.replace(compute_minute_totals(history_df))
    for _ in range(2):
        upsert_totals(
            compute_changed_totals(
                bronze(
                    spark,
                    bronze_order("a"),
                    bronze_order("c", 61),
                    bronze_order("d", 120),
                ),
                history_df,
            ),
            live_table,
        )
    assert_rows_equal(
        live_table.read().select("window_start", "order_count"),
        [(timestamp_at(0), 1), (timestamp_at(60), 2), (timestamp_at(120), 1)],
    )


def test_merge_rewrites_only_partitions_with_duplicates_and_is_idempotent(spark, store):
    lake = store.table(BRONZE_ORDERS)
    lake.replace(
        bronze(
            spark,
            bronze_order("old", -DAY_SECONDS),
            bronze_order("a"),
            bronze_order("a"),
        )
    )
    untouched_files = lake.read(["2026-03-21"]).inputFiles()
    log_df = table(
        spark,
        ORDER_LOG,
        make_log_records(
            order("a", 5), order("b", 1), order("b", 2), order("c", units_sold=-1)
        ),
    )
    files_per_run = []
    for _ in range(2):
        lake_care.merge_log(log_df, lake)
        assert_rows_equal(
            lake.read(),
            [
                bronze_order("old", -DAY_SECONDS),
                bronze_order("a"),
                bronze_order("b", 1),
            ],
        )
        files_per_run.append(set(lake.read().inputFiles()))
    assert files_per_run[0] == files_per_run[1] > set(untouched_files)


def test_compaction_skips_already_compacted_partitions(spark, store):
    lake = store.table(BRONZE_ORDERS)
    for row in (
        bronze_order("old", -DAY_SECONDS),
        bronze_order("a"),
        bronze_order("b"),
    ):
        lake.append(bronze(spark, row))
    untouched_files = lake.read(["2026-03-21"]).inputFiles()
    assert_rows_equal(
        lake_care.compact(lake), [(date(2026, 3, 21), 1, 1), (date(2026, 3, 22), 2, 1)]
    )
    version = lake.version()
    assert_rows_equal(
        lake_care.compact(lake), [(date(2026, 3, 21), 1, 1), (date(2026, 3, 22), 1, 1)]
    )
    assert (
        lake.version() == version
        and lake.read(["2026-03-21"]).inputFiles() == untouched_files
    )


def test_compacted_copy_serves_only_up_to_date_partitions(spark, store, tmp_path):
    rows = [
        bronze_order("a", -DAY_SECONDS),
        bronze_order("b", -DAY_SECONDS),
        bronze_order("c"),
        bronze_order("d"),
    ]
    compacted_copy = lake_care.CompactedCopy(f"{tmp_path}/lake", store)
    for row in rows:
        bronze(spark, row).write.partitionBy("event_date").parquet(
            compacted_copy.path, "append"
        )
        if row["event_id"] == "c":
            assert_rows_equal(
                compacted_copy.refresh(),
                [(date(2026, 3, 21), 2, 1), (date(2026, 3, 22), 1, 1)],
            )
    assert_rows_equal(compacted_copy.read(), rows)
    assert sum(store.root in file for file in compacted_copy.read().inputFiles()) == 1
    assert_rows_equal(compacted_copy.refresh(), [(date(2026, 3, 22), 2, 1)])
    assert_rows_equal(compacted_copy.refresh(), [])
    assert_rows_equal(compacted_copy.read(), rows)


def test_compaction_splits_large_partition_and_preserves_all_rows(spark, store):
    rows = [bronze_order(f"e{n % 50}", n % 50) for n in range(60)]
    lake = store.table(BRONZE_ORDERS)
    lake.replace(bronze(spark, *rows).repartition(12))
    total_bytes = sum(
        file.stat().st_size for file in Path(lake.path).rglob("*.parquet")
    )
    (file_counts,) = collect_records(
        lake_care.compact(lake, file_bytes=total_bytes // 2 + 1)
    )
    assert file_counts["files_before"] == 12 and file_counts["files_after"] <= 2
    assert_rows_equal(lake.read(), rows)


def test_compaction_that_modifies_rows_is_not_published(spark, store, monkeypatch):
    lake = store.table(BRONZE_ORDERS)
    for _ in range(2):
        lake.append(bronze(spark, bronze_order()))
    original_stage_days = lake.stage_days
    monkeypatch.setattr(
        lake,
        "stage_days",
        lambda df: original_stage_days(df.withColumn("country", lit("Chad"))),
    )
    with pytest.raises(ChecksFailed):
        lake_care.compact(lake)
    assert_rows_equal(lake.read(), [bronze_order()] * 2)


def test_export_overwrites_warehouse_and_preserves_other_run_dates(
    spark, store, tmp_path
):
    warehouse = FolderStore(spark, f"{tmp_path}/warehouse")
    empty_facts_df = FULFILLMENT_FACTS.empty(spark)
    for day, items in (
        (21, ["Tents"]),
        (22, ["Ropes"]),
        (22, ["Ropes", "Pegs", "Poles"]),
    ):
        rebuild_marts(
            bronze(spark, *(bronze_order(item, item_type=item) for item in items)),
            empty_facts_df,
            store,
        )
        export.export_marts(
            spark, store, str(tmp_path), warehouse, date(2026, 3, day), rows_per_file=1
        )

    def read_export(day):
        return spark.read.option("recursiveFileLookup", True).parquet(
            f"{tmp_path}/marts_export/top_items/2026-03-{day}"
        )

    files = set(read_export(22).inputFiles())
    export.export_marts(
        spark, store, str(tmp_path), warehouse, date(2026, 3, 22), rows_per_file=1
    )
    assert set(read_export(22).inputFiles()) == files and len(files) == 3
    assert read_export(22).columns == list(TOP_ITEMS.columns)
    for df in (
        read_export(22),
        warehouse.table(export.get_export_spec(TOP_ITEMS)).read(),
    ):
        assert_rows_equal(
            df,
            [
                ("2026-03-22", item, 1, 4, Decimal("10.00"), Decimal("4.00"))
                for item in items
            ],
        )
    assert_rows_equal(read_export(21).select("item_type"), [("Tents",)])


def test_snapshot_overwrites_existing_target_data(spark, store, tmp_path):
    target = FolderStore(spark, f"{tmp_path}/target")
    orders_df = bronze(spark, bronze_order("in", 0), bronze_order("out", -1))
    target.table(TOP_ITEMS).replace(build_sales_mart(orders_df, TOP_ITEMS))
    store.table(LIVE_METRICS).replace(compute_minute_totals(orders_df))
    export.sync_snapshot(spark, store, target, timestamp_at(DAY_SECONDS))
    assert_rows_equal(
        target.table(LIVE_METRICS).read().select("window_start"), [(timestamp_at(0),)]
    )
    assert target.table(TOP_ITEMS).read().isEmpty()


def test_offsets_are_published_only_when_changed(spark, store):
    offsets = store.table(COMMITTED_OFFSETS)
    files = awkward.CHECKPOINT_FILES
    assert publish_offsets(table(spark, CHECKPOINT_FILES, files), offsets) == 3
    version = offsets.version()
    assert publish_offsets(table(spark, CHECKPOINT_FILES, files), offsets) == 0
    assert offsets.version() == version
    newer_file = files[0] | {
        "file_name": "20",
        "file_text": 'v1\n{}\n{"orders":{"0":99,"1":4}}',
    }
    assert (
        publish_offsets(table(spark, CHECKPOINT_FILES, [*files, newer_file]), offsets)
        == 1
    )
    assert_rows_equal(offsets.read().select("committed_offset"), [(99,), (4,), (2,)])
