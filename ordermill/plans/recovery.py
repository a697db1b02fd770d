"""Recovery jobs: rebuild the lake from the raw logs, or reprocess orders from the dead-letter log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ordermill.functions.columns import union_all
from ordermill.model.events import (
    EXTENDED_ORDER_EVENT,
    ORDER_EVENT,
    SHIPPED_EVENT,
    EventSchema,
)
from ordermill.model.tables import (
    BRONZE_ORDERS,
    DEAD_LETTERS,
    FULFILLMENT_FACTS,
    FULFILLMENT_TIME,
    MONEY_TOTAL,
    REGIONAL_SALES,
)
from ordermill.operators.dead_letters import (
    RECOVERED_ORDERS,
    SOURCE_RECORD_KEY,
    revalidate_dead_letters,
    parse_envelopes,
    to_dead_letters,
)
from ordermill.operators.events import decode_shipments
from ordermill.operators.gate import (
    DEFAULT_VALIDATOR,
    OrderValidator,
    get_valid_orders,
    get_rejected_records,
)
from ordermill.plans.lake_care import backfill_facts
from ordermill.plans.marts import rebuild_marts
from ordermill.session import run_concurrently
from ordermill.sources.folders import FolderStore
from ordermill.sources.lake import rebalance_by_date
from ordermill.sources.logs import Log
from ordermill.sources.workspace import materialize

# Also accepts the extended schema used by newer producers.
MULTI_SCHEMA_VALIDATOR = OrderValidator(schemas=(ORDER_EVENT, EXTENDED_ORDER_EVENT))


def rebuild_from_logs(
    order_log: Log,
    shipment_log: Log,
    store: FolderStore,
    validator: OrderValidator = DEFAULT_VALIDATOR,
    shipment_schema: EventSchema = SHIPPED_EVENT,
) -> None:
    """Rebuild bronze, dead letters, fulfillment facts and the five marts from a full read of both logs.

    This runs in batch: there is no late data, and a batch join is much cheaper than maintaining streaming state.
    """
    spark = store.spark
    bronze = store.table(BRONZE_ORDERS)
    facts = store.table(FULFILLMENT_FACTS)
    records = order_log.read(spark)

    def rebuild_bronze_and_downstream() -> None:
        bronze.replace(validator.valid_orders(records))
        backfill_facts(
            bronze.read(),
            decode_shipments(shipment_log.read(spark), shipment_schema),
            facts,
        )
        rebuild_marts(bronze.read(), facts.read(), store)

    def rebuild_dead_letters() -> None:
        rejected = get_rejected_records(validator.judge_log(records, keep=()))
        store.table(DEAD_LETTERS).replace(to_dead_letters(rejected, order_log.topic))

    run_concurrently(spark, rebuild_bronze_and_downstream, rebuild_dead_letters)


def build_regional_summary(store: FolderStore) -> DataFrame:
    """Aggregate the stored sales and fulfillment marts by day and region to verify a completed rebuild."""
    keys = ["event_date", "region"]
    grouped_sales = store.table(REGIONAL_SALES).read().groupBy(*keys)
    grouped_fulfillment = store.table(FULFILLMENT_TIME).read().groupBy(*keys)
    sales_summary = grouped_sales.agg(
        count("*").alias("countries"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    )
    fulfillment_summary = grouped_fulfillment.agg(
        F.sum("order_count").alias("fact_count"),
        expr(
            "sum(avg_fulfillment_seconds * order_count) / sum(order_count) AS avg_fulfillment_seconds"
        ),
    )
    return sales_summary.join(fulfillment_summary, keys, "left").fillna(
        {"fact_count": 0}
    )


def recover_orders(
    logs: Sequence[DataFrame],
    store: FolderStore,
    validator: OrderValidator = MULTI_SCHEMA_VALIDATOR,
) -> DataFrame:
    """Return dead-lettered orders that now pass validation, with their source record keys.

    A record found in several ``logs`` is taken from the first. Records that still fail validation are saved to
    ``still_rejected``, and unparseable envelopes to ``unreadable_letters``.
    """
    dead_letters = union_all(
        log.withColumn("log_no", lit(index)) for index, log in enumerate(logs)
    )
    unparseable_payload = when(~col("readable"), col("msg_value"))
    parsed = materialize(
        parse_envelopes(dead_letters).withColumn("msg_value", unparseable_payload),
        "opened-letters",
    )
    validated = materialize(
        revalidate_dead_letters(parsed, validator, first_by=["log_no"]).drop(
            "raw_value_base64"
        ),
        "judged-letters",
    )
    still_rejected = get_rejected_records(validated).select(
        *SOURCE_RECORD_KEY, "stored_reason", "dlq_reason", "msg_value"
    )
    run_concurrently(
        store.spark,
        lambda: store.save("still_rejected", still_rejected),
        lambda: store.save(
            "unreadable_letters",
            parsed.filter("NOT readable").select(*dead_letters.columns),
        ),
    )
    return get_valid_orders(validated, *SOURCE_RECORD_KEY)


def replay_dead_letters(
    dead_letters: DataFrame,
    store: FolderStore,
    validator: OrderValidator = MULTI_SCHEMA_VALIDATOR,
) -> None:
    """Append orders that now pass validation to ``recovered_orders``, deduplicated by source record across replays."""
    recovered_table = store.table(RECOVERED_ORDERS)
    new_orders = recover_orders([dead_letters], store, validator).join(
        recovered_table.read(), list(SOURCE_RECORD_KEY), "left_anti"
    )
    recovered_table.append(rebalance_by_date(new_orders))
