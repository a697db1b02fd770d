"""Build, test, publish and refresh the marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from ordermill.functions.columns import union_all
from ordermill.model.tables import FULFILLMENT_TIME, MARTS
from ordermill.operators.expectations import ValidationResult
from ordermill.operators.marts import (
    build_all_sales_marts,
    build_fulfillment_time_mart,
    build_sales_mart,
    drop_null_keys,
)
from ordermill.operators.replays import filter_new_events
from ordermill.operators.table_checks import compare_versions, run_key_tests
from ordermill.session import map_concurrently
from ordermill.sources.folders import FolderStore, FolderTable
from ordermill.sources.lake import rebalance_by_date
from ordermill.sources.stores import Store
from ordermill.sources.workspace import materialize

# Mart DataFrames, keyed by mart name.
Marts = Mapping[str, DataFrame]


def build_marts(orders: DataFrame, facts: DataFrame) -> Marts:
    """Build and materialize all five marts in one job, so that testing and publishing them is cheap."""
    fulfillment = build_fulfillment_time_mart(facts).withColumn(
        "mart", lit(FULFILLMENT_TIME.name)
    )
    all_marts = materialize(
        union_all([build_all_sales_marts(orders), fulfillment]), "built-marts"
    )
    return {
        mart.name: all_marts.filter(col("mart") == mart.name).select(*mart.columns)
        for mart in MARTS
    }


def check_keys(marts: Marts, reports: FolderStore) -> ValidationResult:
    """Run every mart's key tests and save the report. Failed tests are named ``<mart>/<test>``."""
    report = reports.save(
        "key_tests", union_all(run_key_tests(marts[mart.name], mart) for mart in MARTS)
    )
    return ValidationResult.of(report, concat_ws("/", "mart", "test_name"))


def publish_tested_marts(
    orders: DataFrame, facts: DataFrame, serving: Store, reports: FolderStore
) -> ValidationResult:
    """Build and test all marts, and atomically publish each one that passes. Failing marts keep their existing rows."""
    marts = build_marts(orders, facts)
    staged_writes = map_concurrently(
        orders.sparkSession,
        lambda mart: serving.table(mart).stage(marts[mart.name]),
        MARTS,
    )
    staged = dict(zip(marts, staged_writes))
    test_result = check_keys(
        {name: mart.rows for name, mart in staged.items()}, reports
    )
    for name in staged.keys() - {test.partition("/")[0] for test in test_result.failed}:
        staged[name].publish()
    return test_result


def rebuild_marts(orders: DataFrame, facts: DataFrame, store: Store) -> None:
    """Overwrite all five marts, dropping rows with a null key instead of rejecting the whole mart."""
    marts = build_marts(orders, facts)
    map_concurrently(
        orders.sparkSession,
        lambda mart: store.table(mart).replace(drop_null_keys(marts[mart.name], mart)),
        MARTS,
    )


def check_rebuild_idempotence(
    orders: DataFrame, facts: DataFrame, store: FolderStore
) -> DataFrame:
    """Rebuild twice into the same tables, and compare each mart's two stored versions in both directions."""
    rebuild_marts(orders, facts, store)
    first_versions = {mart.name: store.table(mart).version() for mart in MARTS}
    rebuild_marts(orders, facts, store)

    def compare_builds(table: FolderTable) -> DataFrame:
        first_build = table.read(version=first_versions[table.spec.name])
        return compare_versions(first_build, table.read()).select(
            lit(table.spec.name).alias("mart"), "*"
        )

    return union_all(compare_builds(store.table(mart)) for mart in MARTS)


def add_orders_and_refresh(
    incoming: DataFrame, lake: FolderTable, mart: FolderTable
) -> list[date]:
    """Append new orders to the lake and rebuild only the affected partitions of a sales mart. Returns their dates.

    The mart is written first. If the job fails before the lake append, a retry still sees the orders as new
    and rewrites the same partitions. In the reverse order, a retry would find no new orders and leave the mart stale.
    """
    if mart.spec.daily_by != "event_date":
        raise ValueError(
            f"{mart.spec.name} must be stored by event_date to be refreshed by date"
        )
    new_orders = filter_new_events(
        materialize(lake.spec.conform(incoming), "arriving-orders"), lake.read()
    )
    affected_dates = sorted(
        row.event_date for row in new_orders.select("event_date").distinct().collect()
    )
    if affected_dates:
        mart.replace_days(
            build_sales_mart(
                lake.read(affected_dates).unionByName(new_orders), mart.spec
            )
        )
        lake.append(rebalance_by_date(new_orders))
    return affected_dates
