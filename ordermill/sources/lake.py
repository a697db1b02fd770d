"""Reading and writing lakes: folders of Parquet files, partitioned by ``event_date``."""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.functions.times import date_literal
from ordermill.model.tables import BRONZE_ORDERS, TableSpec
from ordermill.sources.datasets import read_parquet
from ordermill.sources.filesystem import Folder
from ordermill.sources.folders import COMMITS, FolderTable

logger = logging.getLogger(__name__)

_PARTITION_NAME_PATTERN = re.compile(r"event_date=(\d{4}-\d\d-\d\d)")


def read_lake(
    spark: SparkSession, path: str, spec: TableSpec = BRONZE_ORDERS
) -> DataFrame:
    """Read the committed rows of a lake written by either a streaming or a batch job.

    Always pass the root and filter on ``event_date``. Reading a partition directory directly bypasses the
    commit log and picks up uncommitted files left by failed writers.
    """
    root = Folder(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"there is no lake at {path}")
    if root.exists(COMMITS):
        return FolderTable(spark, path, spec).read()
    return read_parquet(spark, path, spec)


def read_latest_partition(
    spark: SparkSession, path: str, spec: TableSpec = BRONZE_ORDERS
) -> DataFrame:
    """Read the committed rows of the latest date partition without opening files in older partitions."""
    root = Folder(spark, path)
    if root.exists(COMMITS):
        table = FolderTable(spark, path, spec)
        if days := table.days():
            return table.read(days[-1:])
    else:
        lake_df = read_lake(spark, path, spec)
        # A failed writer can leave a newer partition directory with no committed files.
        for match in filter(
            None, map(_PARTITION_NAME_PATTERN.fullmatch, reversed(root.names()))
        ):
            partition_df = lake_df.filter(
                col("event_date") == date_literal(date.fromisoformat(match[1]))
            )
            if not partition_df.isEmpty():
                return partition_df
    logger.warning("the lake at %s has no partitions", path)
    return spec.empty(spark)


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Filter to the latest ``event_date``. The date is passed as a literal to enable partition pruning."""
    latest_date = df.agg(F.max("event_date")).first()[0]
    return df.filter(col("event_date") == date_literal(latest_date))


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ``event_date`` before a write to reduce the number of files per partition.

    Unlike a repartition, a rebalance splits a skewed date across multiple tasks.
    """
    return df.hint("rebalance", "event_date")
