"""The hourly job: validate the latest bronze partition, then rebuild, test and publish the marts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from ordermill.functions.columns import union_all
from ordermill.model.tables import FULFILLMENT_FACTS, MARTS
from ordermill.operators.expectations import (
    ValidationResult,
    bronze_suite,
    check_partition,
    freshness_rule,
)
from ordermill.plans.lake_care import CompactedCopy
from ordermill.plans.marts import publish_tested_marts
from ordermill.sources.folders import FolderStore
from ordermill.sources.lake import read_lake, read_latest_partition
from ordermill.sources.stores import Store

logger = logging.getLogger(__name__)


def validate_partition(
    partition: DataFrame, as_of: datetime, reports: FolderStore
) -> ValidationResult:
    """Check a daily bronze partition against the expectations and the freshness limit, and save the report."""
    report = check_partition(partition, {**bronze_suite(), **freshness_rule(as_of)})
    return ValidationResult.of(
        reports.save("bronze_validation", report), col("rule_name")
    )


@dataclass(frozen=True)
class HourlyJob:
    """Builds marts from date-partitioned lakes, publishes them to ``serving``, and saves reports to ``reports``.

    If a ``compacted`` copy of bronze is given, history is read from it for every partition that is up to date.
    """

    spark: SparkSession
    bronze: str
    facts: str
    serving: Store
    reports: FolderStore
    compacted: CompactedCopy | None = None

    def run(self, as_of: datetime) -> ValidationResult:
        """Run the job once. The result lists every failed check, and its report has one row per mart.

        A failed validation blocks all marts. A mart that fails its key tests keeps its published rows,
        and each of the others is replaced atomically, so the job is safe to retry after a failure at any step.
        """
        result = self._validate_and_publish(as_of)
        if not result.success:
            logger.error(
                "the hourly run for %s failed: %s", as_of, ", ".join(result.failed)
            )
        return result

    def _validate_and_publish(self, as_of: datetime) -> ValidationResult:
        for mart in MARTS:
            self.serving.table(mart).ensure()

        # List the input files first, so that the marts exclude any file that arrives after validation.
        orders = (
            self.compacted.read()
            if self.compacted
            else read_lake(self.spark, self.bronze)
        )
        validation = validate_partition(
            read_latest_partition(self.spark, self.bronze), as_of, self.reports
        )
        if not validation.success:
            return ValidationResult(self._summary(None), validation.failed)

        facts = read_lake(self.spark, self.facts, FULFILLMENT_FACTS)
        test_result = publish_tested_marts(orders, facts, self.serving, self.reports)
        return ValidationResult(self._summary(test_result.report), test_result.failed)

    def _summary(self, test_report: DataFrame | None) -> DataFrame:
        """Return each mart's publish status, built row count and currently published row count."""
        if test_report is None:
            marts = self.spark.range(1).select(
                explode(lit([mart.name for mart in MARTS])).alias("mart")
            )
            build_stats = marts.selectExpr(
                "mart", "boolean(NULL) success", "0L mart_rows", "0L null_key_rows"
            )
        else:
            build_stats = test_report.select(
                "mart", "success", "mart_rows", "null_key_rows"
            )
        published_dfs = (
            self.serving.table(mart)
            .read()
            .select(lit(mart.name).alias("mart"), lit(True).alias("served"))
            for mart in MARTS
        )
        status = "CASE bool_and(success) WHEN true THEN 'published' WHEN false THEN 'failed_tests' ELSE 'blocked' END"
        return (
            union_all([build_stats, *published_dfs])
            .groupBy("mart")
            .agg(
                expr(status).alias("status"),
                F.max("mart_rows").alias("built_rows"),
                F.max("null_key_rows").alias("null_key_rows"),
                count("served").alias("published_rows"),
            )
        )
