"""Batch and streaming readers for Parquet inputs, using their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.tables import TableSpec
from ordermill.sources.filesystem import Folder


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet data at ``path``. For streaming sink output, Spark skips uncommitted files."""
    return spark.read.schema(spec.ddl).parquet(path).selectExpr(*spec.columns)


def stream_parquet(
    spark: SparkSession, path: str, spec: TableSpec, **options: str
) -> DataFrame:
    """Stream the Parquet data at ``path``, including files added later."""
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so wrap a single file name in a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(spec.ddl).options(**options).parquet(path)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, spec), spec)


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, spec), spec)
