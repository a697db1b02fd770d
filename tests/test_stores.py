"""Check that folder, JDBC and catalog tables behave consistently. The database is embedded in the Spark driver."""

import uuid
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from ordermill.model.tables import BRONZE_ORDERS, DEAD_LETTERS, LIVE_METRICS
from ordermill.sources import folders, workspace
from ordermill.sources.catalog import CatalogStore
from ordermill.sources.jdbc import JdbcStore
from ordermill.sources.logs import FileLog, KafkaLog
from tests.builders import DAY_SECONDS, timestamp_at, bronze, bronze_order, table
from tests.compare import assert_rows_equal


def minute_metrics_row(seconds, order_count, region="Europe"):
    window = {
        "window_start": timestamp_at(seconds),
        "window_end": timestamp_at(seconds + 60),
    }
    return window | {
        "region": region,
        "sales_channel": "Online",
        "order_count": order_count,
        "revenue": Decimal("1.50"),
    }


@pytest.fixture(params=["folder", "database", "catalog"])
def live(request, spark, store):
    db_name = f"test_{uuid.uuid4().hex}"
    if request.param == "database":
        store = JdbcStore(
            spark,
            f"jdbc:derby:memory:{db_name};create=true",
            types={"string": "VARCHAR(200)"},
        )
    elif request.param == "catalog":
        spark.sql(f"CREATE DATABASE {db_name}")
        store = CatalogStore(spark, db_name)
    return store.table(LIVE_METRICS)


def test_ensure_creates_empty_table_with_declared_schema(live):
    live.ensure()
    live.ensure()
    assert live.read().dtypes == list(LIVE_METRICS.columns.items())
    assert live.read().isEmpty()


def test_upsert_overwrites_existing_keys_and_is_idempotent(spark, live):
    live.upsert(
        table(
            spark,
            LIVE_METRICS,
            [
                minute_metrics_row(-DAY_SECONDS, 1),
                minute_metrics_row(0, 2),
                minute_metrics_row(0, 3, "Asia"),
            ],
        )
    )
    for _ in range(2):
        live.upsert(
            table(
                spark,
                LIVE_METRICS,
                [minute_metrics_row(0, 5), minute_metrics_row(60, 1)],
            )
        )
    expected_today = [
        minute_metrics_row(0, 5),
        minute_metrics_row(0, 3, "Asia"),
        minute_metrics_row(60, 1),
    ]
    assert_rows_equal(
        live.read(), [minute_metrics_row(-DAY_SECONDS, 1), *expected_today]
    )
    assert_rows_equal(live.read_since(timestamp_at(0)), expected_today)


def test_staged_rows_are_visible_only_after_publish(spark, live):
    live.replace(table(spark, LIVE_METRICS, [minute_metrics_row(0, 1)]))
    staged = live.stage(table(spark, LIVE_METRICS, [minute_metrics_row(60, 2)]))
    assert_rows_equal(staged.rows, [minute_metrics_row(60, 2)])
    assert_rows_equal(live.read(), [minute_metrics_row(0, 1)])
    staged.publish()
    assert_rows_equal(live.read(), [minute_metrics_row(60, 2)])
    live.replace(LIVE_METRICS.empty(spark))
    assert live.read().isEmpty()


def test_failed_write_preserves_existing_rows(spark, live):
    df = table(
        spark, LIVE_METRICS, [minute_metrics_row(0, 1), minute_metrics_row(60, 2)]
    )
    live.replace(df)
    failing_expr = when(
        col("order_count") == 2, raise_error("lost on the way")
    ).otherwise(9)
    with pytest.raises(Exception, match="lost on the way"):
        live.replace(df.repartition(2).withColumn("order_count", failing_expr))
    assert_rows_equal(
        live.read(), [minute_metrics_row(0, 1), minute_metrics_row(60, 2)]
    )


def test_upserts_are_compacted_when_max_layers_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(folders, "MAX_LAYERS", 2)
    metrics_table = store.table(LIVE_METRICS)
    for order_count in range(1, 4):
        metrics_table.upsert(
            table(spark, LIVE_METRICS, [minute_metrics_row(0, order_count)])
        )
    assert_rows_equal(metrics_table.read(), [minute_metrics_row(0, 3)])
    assert len(metrics_table.read().inputFiles()) == 1
    assert len(metrics_table.unused_writes()) == 3


def test_upsert_from_multiple_partitions_writes_one_file_per_day(spark, store):
    metrics_table = store.table(LIVE_METRICS)
    metrics_table.upsert(
        table(
            spark, LIVE_METRICS, (minute_metrics_row(600 * n, 1) for n in range(40))
        ).repartition(8)
    )
    assert len(metrics_table.read().inputFiles()) == len(metrics_table.days()) == 2


def test_replace_days_preserves_other_partitions_and_earlier_versions(spark, store):
    bronze_table = store.table(BRONZE_ORDERS)
    bronze_table.replace(
        bronze(spark, bronze_order("old", -DAY_SECONDS), bronze_order("replaced"))
    )
    original_files = bronze_table.read(["2026-03-21"]).inputFiles()
    bronze_table.replace_days(bronze(spark, bronze_order("new")))
    assert bronze_table.read(["2026-03-21"]).inputFiles() == original_files
    assert_rows_equal(
        bronze_table.read(), [bronze_order("old", -DAY_SECONDS), bronze_order("new")]
    )
    assert_rows_equal(
        bronze_table.read(version=1),
        [bronze_order("old", -DAY_SECONDS), bronze_order("replaced")],
    )


def test_second_concurrent_writer_fails_to_publish(spark, store):
    bronze_table = store.table(BRONZE_ORDERS)
    first, second = (
        bronze_table.stage(bronze(spark, bronze_order(event_id)))
        for event_id in ("first", "second")
    )
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert_rows_equal(bronze_table.read(), [bronze_order("first")])


def test_jdbc_read_is_partitioned_across_connections(spark):
    database = JdbcStore(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        types={"string": "VARCHAR(200)"},
    )
    rows = [minute_metrics_row(3600 * hour, hour) for hour in range(40)]
    metrics_table = database.table(LIVE_METRICS)
    metrics_table.replace(table(spark, LIVE_METRICS, rows))
    assert_rows_equal(metrics_table.read(), rows)
    assert (
        metrics_table.read().select(spark_partition_id()).distinct().count()
        == database.max_connections
    )


@pytest.mark.parametrize(
    ("grace", "left_over"), [(timedelta(0), 1), (timedelta(hours=1), 3)]
)
def test_writer_deletes_only_its_own_compacted_layers_after_grace_period(
    spark, tmp_path, monkeypatch, grace, left_over
):
    monkeypatch.setattr(folders, "MAX_LAYERS", 2)
    previous_writer, current_writer = (
        folders.FolderTable(spark, str(tmp_path), LIVE_METRICS, grace) for _ in range(2)
    )
    for writer, order_count in (
        (previous_writer, 1),
        (current_writer, 2),
        (current_writer, 3),
    ):
        writer.upsert(table(spark, LIVE_METRICS, [minute_metrics_row(0, order_count)]))
    assert len(current_writer.unused_writes()) == left_over
    assert_rows_equal(current_writer.read(), [minute_metrics_row(0, 3)])
    assert_rows_equal(current_writer.read(version=1), [minute_metrics_row(0, 1)])


def test_scratch_cleanup_deletes_only_tables_created_in_its_scope(spark):
    def write_temp_table():
        (file,) = workspace.materialize(
            spark.range(1, numPartitions=1), "numbers"
        ).inputFiles()
        return Path(file.removeprefix("file://"))

    existing_file = write_temp_table()
    with workspace.scratch_room(spark):
        scoped_file = write_temp_table()
    assert (
        existing_file.exists()
        and not scoped_file.exists()
        and write_temp_table().exists()
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = workspace.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("rows", [10, 200_000])
def test_file_log_read_avoids_shuffle_regardless_of_size(spark, tmp_path, capsys, rows):
    pq.write_table(pa.table({"log_offset": range(rows)}), tmp_path / "log.parquet")
    FileLog(f"{tmp_path}/log.parquet", "orders").read(spark).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_kafka_log_maps_between_connector_and_log_schemas(spark):
    kafka_log = KafkaLog(
        "broker.example:9092", "orders_dlq", DEAD_LETTERS, {"failOnDataLoss": "true"}
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    log_df = kafka_log.from_connector(
        spark.createDataFrame(
            [(b"7", b"{}", "orders_dlq", 2, 9, timestamp_at(0))], kafka_schema
        )
    )
    assert_rows_equal(log_df, [(9, 2, timestamp_at(0), "7", "{}")])
    assert kafka_log.to_connector(log_df).columns == ["key", "value"]
    assert (
        kafka_log.read_options().items()
        >= {"startingOffsets": "earliest", "failOnDataLoss": "true"}.items()
    )
