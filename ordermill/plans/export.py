"""Export serving tables: dated exports for a warehouse, and a snapshot for a second serving store."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from ordermill.functions.columns import union_all
from ordermill.model.tables import LIVE_METRICS, MARTS, MONEY_TOTAL, TableSpec
from ordermill.session import map_concurrently
from ordermill.sources.filesystem import Folder
from ordermill.sources.stores import Store

SERVING_TABLES = (LIVE_METRICS, *MARTS)
SNAPSHOT_LOOKBACK = timedelta(hours=24)
EXPORT_ROWS_PER_FILE = 1_000_000

# In-progress exports and those replaced by a rerun. Kept outside the export folder so that loaders never read them.
PENDING_EXPORTS = "marts_export_pending"
SUPERSEDED_EXPORTS = "marts_export_superseded"


def export_folder(mart: TableSpec, run_date: date) -> str:
    return f"marts_export/{mart.name}/{run_date}"


def get_export_spec(mart: TableSpec) -> TableSpec:
    """Return a mart's warehouse spec: all of its columns, with the date as a ``yyyy-MM-dd`` string."""
    return mart.extended(mart.name, event_date="string")


def _dataframes_equal(left: DataFrame, right: DataFrame) -> bool:
    return (
        left.dtypes == right.dtypes
        and left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
    )


def export_marts(
    spark: SparkSession,
    serving: Store,
    bucket: str,
    warehouse: Store,
    run_date: date,
    rows_per_file: int = EXPORT_ROWS_PER_FILE,
) -> None:
    """Write each mart to its folder for ``run_date``, then overwrite the warehouse table from that folder.

    The folder holds plain Parquet files with each row stored once, so any tool can load it. If a mart has changed
    since an earlier run for the same date, the new folder is fully staged and then replaces the old one, which is
    archived under ``SUPERSEDED_EXPORTS``. Unchanged exports and those of other dates are left untouched.
    """
    root = Folder(spark, bucket)

    def write_export(df: DataFrame, folder: str, export_id: str) -> None:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{bucket}/{PENDING_EXPORTS}/{export_id}"
        )
        if root.exists(folder):
            root.create(SUPERSEDED_EXPORTS)
            root.rename(folder, f"{SUPERSEDED_EXPORTS}/{export_id}")
        root.create(folder.rpartition("/")[0])
        root.rename(f"{PENDING_EXPORTS}/{export_id}", folder)

    def export_and_load(mart: TableSpec) -> None:
        folder = export_folder(mart, run_date)
        current = get_export_spec(mart).conform(serving.table(mart).read())
        if not (
            root.exists(folder)
            and _dataframes_equal(current, spark.read.parquet(f"{bucket}/{folder}"))
        ):
            write_export(current, folder, f"{mart.name}-{run_date}-{uuid.uuid4().hex}")
        exported = spark.read.parquet(f"{bucket}/{folder}")
        warehouse.table(replace(mart, columns=dict(exported.dtypes))).replace(exported)

    map_concurrently(spark, export_and_load, MARTS)


def sync_snapshot(
    spark: SparkSession,
    source: Store,
    target: Store,
    as_of: datetime,
    lookback: timedelta = SNAPSHOT_LOOKBACK,
) -> None:
    """Overwrite the target's tables with all marts and the recent live rows. A failed copy leaves its table unchanged."""

    def copy_table(spec: TableSpec) -> None:
        source_table = source.table(spec)
        target_table = target.table(spec)
        target_table.ensure()
        target_table.replace(
            source_table.read_since(as_of - lookback)
            if spec is LIVE_METRICS
            else source_table.read()
        )

    map_concurrently(spark, copy_table, SERVING_TABLES)


def _control_totals(spec: TableSpec) -> list[Column]:
    """Return aggregates for reconciling a copy with its source. Measures that the table lacks are null."""
    orders_expr = "order_count" if "order_count" in spec.columns else "NULL"
    revenue_expr = next(
        (name for name in ("revenue", "total_revenue") if name in spec.columns), "NULL"
    )
    return [
        count("*").alias("row_count"),
        expr(f"sum(bigint({orders_expr})) AS order_count"),
        expr(f"sum(CAST({revenue_expr} AS {MONEY_TOTAL})) AS revenue"),
    ]


def compute_warehouse_totals(warehouse: Store, run_date: date) -> DataFrame:
    """Compute row, order and revenue totals per loaded mart and date."""
    return union_all(
        warehouse.table(get_export_spec(mart))
        .read()
        .groupBy(
            lit(mart.name).alias("mart"),
            "event_date",
            lit(export_folder(mart, run_date)).alias("export_folder"),
        )
        .agg(*_control_totals(mart))
        for mart in MARTS
    )


def compute_store_totals(store: Store) -> DataFrame:
    """Compute row, order and revenue totals per serving table, including empty tables."""
    return union_all(
        store.table(spec)
        .read()
        .select(lit(spec.name).alias("table_name"), *_control_totals(spec))
        for spec in SERVING_TABLES
    )
