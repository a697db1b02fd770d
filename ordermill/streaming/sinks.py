"""Append and upsert sinks for streaming queries. Both are idempotent when a batch is retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.model.tables import TableSpec
from ordermill.sources.stores import Table


def append_to_folder(df: DataFrame, path: str, spec: TableSpec) -> DataStreamWriter:
    """Build an exactly-once Parquet append writer. A file is visible only once the sink's commit log lists it."""
    writer = (
        df.selectExpr(*spec.columns).writeStream.format("parquet").option("path", path)
    )
    return writer.partitionBy(spec.daily_by) if spec.daily_by else writer


def upsert_into(totals: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that upserts full totals for the keys each batch changed, overwriting rather than incrementing."""
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
