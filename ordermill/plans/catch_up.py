"""Reprocess dead letters with a relaxed validator and propagate the recovered orders to every table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, zeroifnull

from ordermill.functions.columns import first_match, union_all
from ordermill.functions.times import utc_date
from ordermill.model.tables import (
    FULFILLMENT_FACTS,
    FULFILLMENT_TIME,
    MONEY_TOTAL,
    REGIONAL_SALES,
)
from ordermill.operators.copies import expand_duplicates
from ordermill.operators.dead_letters import RECOVERED_ORDERS, SOURCE_RECORD_KEY
from ordermill.operators.events import decode_shipments
from ordermill.operators.expectations import (
    ValidationResult,
    bronze_suite,
    check_every_partition,
    row_rules,
)
from ordermill.operators.fulfillment import match_shipments
from ordermill.operators.gate import OrderValidator
from ordermill.operators.live import recompute_affected_minute_totals
from ordermill.plans.marts import publish_tested_marts
from ordermill.plans.recovery import recover_orders
from ordermill.session import run_concurrently
from ordermill.sources.folders import FolderStore
from ordermill.sources.stores import Store
from ordermill.sources.workspace import materialize
from ordermill.streaming.orders_job import OrdersJob

REJECTED_ORDERS = replace(
    RECOVERED_ORDERS.extended("refused_orders", broken_rule="string"), daily_by=None
)


@dataclass(frozen=True)
class CatchUpJob:
    """Updates the outputs of ``job``, publishes marts to ``serving``, and saves reports and rejected orders to ``aside``."""

    job: OrdersJob
    serving: Store
    aside: FolderStore

    def run(
        self, validator: OrderValidator, archives: Sequence[DataFrame] = ()
    ) -> ValidationResult:
        """Recover dead letters that pass ``validator``, from ``archives`` and the job itself, and run quality checks.

        The streaming job must be stopped, because this drains its backlog to write the valid orders to bronze and the
        facts exactly once. Each source record is ingested once across all runs, and live totals and marts are
        recomputed, so a run is safe to retry after a failure at any step. Returns the result of the marts' key tests.
        """
        job = self.job
        dead_letters = self.job.places.dead_letters
        recovered = recover_orders(
            [*archives, *([dead_letters.read(job.spark)] if dead_letters else [])],
            self.aside,
            validator,
        )
        checked = recovered.withColumn("broken_rule", first_match(row_rules().items()))
        valid_orders = checked.filter(isnull("broken_rule"))
        _, _, new_orders = run_concurrently(
            job.spark,
            lambda: self.aside.save(
                "recovery_validation", check_every_partition(recovered, bronze_suite())
            ),
            lambda: self.aside.save(
                REJECTED_ORDERS, checked.filter(isnotnull("broken_rule"))
            ),
            lambda: materialize(
                valid_orders.join(job.admitted(), list(SOURCE_RECORD_KEY), "left_anti"),
                "admitted-orders",
            ),
        )
        if not new_orders.isEmpty():
            job.admit(new_orders, self._facts(new_orders))
        job.drain()
        _, result = run_concurrently(
            job.spark,
            lambda: job.places.live.upsert(
                recompute_affected_minute_totals(job.bronze(), job.admitted())
            ),
            lambda: publish_tested_marts(
                job.bronze(), job.facts(), self.serving, self.aside
            ),
        )
        return result

    def _facts(self, orders: DataFrame) -> DataFrame:
        job = self.job
        if not job.shipment_log:
            return FULFILLMENT_FACTS.empty(job.spark)
        matched = match_shipments(
            orders,
            decode_shipments(job.shipment_log.read(job.spark), job.shipment_schema),
        )
        return expand_duplicates(
            matched.select(*FULFILLMENT_FACTS.columns, "copies"),
            spread_by=["event_date"],
        )

    def summary(self) -> DataFrame:
        """Return accepted and rejected order counts per day and region, alongside each stored table's totals."""
        keys, one = ("event_date", "region"), lit(1)
        live = self.job.places.live.read().withColumn(
            "event_date", utc_date("window_start")
        )
        sales, fulfillment = (
            self.serving.table(mart).read()
            for mart in (REGIONAL_SALES, FULFILLMENT_TIME)
        )
        counts_by_metric = {
            "admitted_orders": self.job.admitted().select(*keys, one),
            "refused_orders": self.aside.table(REJECTED_ORDERS)
            .read()
            .select(*keys, one),
            "bronze_rows": self.job.bronze().select(*keys, one),
            "live_orders": live.select(*keys, "order_count"),
            "mart_orders": sales.select(*keys, "order_count"),
            "fact_count": fulfillment.select(*keys, "order_count"),
        }
        metric_dfs = [
            *(df.toDF(*keys, name) for name, df in counts_by_metric.items()),
            sales.select(*keys, "total_revenue"),
        ]
        *order_counts, fact_count = (
            zeroifnull(F.sum(name)).alias(name) for name in counts_by_metric
        )
        revenue = F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue")
        return (
            union_all(metric_dfs).groupBy(*keys).agg(*order_counts, revenue, fact_count)
        )
