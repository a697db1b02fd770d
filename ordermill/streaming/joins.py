"""Stream-stream join of orders and shipments that produces fulfillment facts.

Both sides are watermarked and the join has a time range condition, so Spark can evict a buffered event
after the maximum delay plus the allowed lateness. Every row is stored in state, so each side is pruned
to the required columns.

Stream-stream joins do not use adaptive query execution, so skew from orders with many shipments is handled here.
An order's shipments are grouped into one row per second before the shuffle. The join key includes a time bucket
sized to the maximum delay, and each order is replicated to its own bucket and the next. With ``lanes`` above one,
each bucket is also salted by second.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    explode,
    expr,
    isnotnull,
    pmod,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
)

from ordermill.functions.columns import once
from ordermill.functions.times import MINUTE, SECOND, to_micros, period_number, utc_date
from ordermill.model.tables import FULFILLMENT_FACTS, TableSpec
from ordermill.operators.copies import collapse_batch_duplicates, expand_duplicates
from ordermill.operators.events import with_shipped_ts
from ordermill.operators.fulfillment import (
    MAX_SHIPMENT_DELAY,
    fulfillment_seconds,
    shipped_within,
)
from ordermill.streaming.event_time import restore_event_times, with_shifted_watermark
from ordermill.streaming.runtime import CURRENT_WATERMARK_SETTINGS, Output
from ordermill.streaming.sinks import append_to_folder

FACTS_OUTPUT = "bronze_fulfillment"
JOIN_LATENESS = 2 * MINUTE

# Order columns required by a fact, in addition to the event timestamp.
FACT_FIELDS = ("event_id", "region", "sales_channel")

TRACED_FACTS = TableSpec(
    "traced_facts",
    {
        "order_partition": "int",
        "order_offset": "bigint",
        "shipment_partition": "int",
        "shipment_offset": "bigint",
        "placed_event_id": "string",
        "fulfillment_seconds": "bigint",
    },
)


def _group_shipments_by_second(shipments: DataFrame, *collect_cols: str) -> DataFrame:
    """Group nearby shipment rows by order and second, using the latest of their ``times`` as ``shipped_ts``."""
    timestamped = with_shipped_ts(shipments).filter(isnotnull("shipped_ts"))
    second = period_number("shipped_ts", SECOND).alias("second")
    shipped_micros = unix_micros("shipped_ts").alias("times")
    projected = timestamped.select(
        "placed_event_id", second, shipped_micros, *collect_cols
    )
    collapsed = collapse_batch_duplicates(
        projected, ["placed_event_id", "second"], listed=["times", *collect_cols]
    )
    return collapsed.drop("second", "copies").withColumn(
        "shipped_ts", timestamp_micros(array_max("times"))
    )


def _is_within_bound(shipped_micros: Column, max_delay: timedelta) -> Column:
    return (shipped_micros - unix_micros("event_ts")).between(0, to_micros(max_delay))


def _join_orders_to_shipments(
    orders: DataFrame,
    shipments: DataFrame,
    max_delay: timedelta,
    lateness: timedelta,
    lanes: int,
) -> DataFrame:
    """Join each order to the per-second shipment groups that may contain a shipment within ``max_delay``."""
    if max_delay < timedelta(0) or lateness < timedelta(0) or lanes < 1:
        raise ValueError(
            "a stream join needs a lane, and a bound and a lateness allowance that are not negative"
        )
    bucket_size = SECOND * max(-(-max_delay // SECOND), 1)
    first_lane = period_number("event_ts", bucket_size) * lanes
    orders = orders.withColumn(
        "lane", explode(sequence(first_lane, first_lane + 2 * lanes - 1))
    )
    shipment_lane = period_number("shipped_ts", bucket_size) * lanes + pmod(
        period_number("shipped_ts", SECOND), lanes
    )
    joined = with_shifted_watermark(orders, "event_ts", lateness).join(
        with_shifted_watermark(
            shipments.withColumn("shipped_lane", shipment_lane), "shipped_ts", lateness
        ),
        expr("event_id = placed_event_id AND lane = shipped_lane")
        & shipped_within(max_delay + SECOND),
    )
    return restore_event_times(joined, "event_ts", "shipped_ts").select(
        "*", fulfillment_seconds()
    )


def _build_append_output(
    name: str, facts: DataFrame, path: str, spec: TableSpec
) -> Output:
    return Output(
        name,
        append_to_folder(facts, path, spec),
        settings=CURRENT_WATERMARK_SETTINGS,
        state_per_event=True,
    )


def fulfillment_facts(
    orders: DataFrame,
    shipments: DataFrame,
    max_delay: timedelta = MAX_SHIPMENT_DELAY,
    lateness: timedelta = JOIN_LATENESS,
    lanes: int = 1,
) -> DataFrame:
    """Emit one fact per order-shipment pair within ``max_delay``, as soon as both events have arrived.

    ``lanes`` is the number of salt values in the join key. Each order is stored in state twice per lane, and
    the number cannot change after the query's first start.
    """
    projected = orders.select("event_ts", *FACT_FIELDS)
    joined = _join_orders_to_shipments(
        collapse_batch_duplicates(projected, projected.columns),
        _group_shipments_by_second(shipments),
        max_delay,
        lateness,
        lanes,
    )
    match_count = size(
        F.filter(
            "times", lambda shipped_micros: _is_within_bound(shipped_micros, max_delay)
        )
    )
    facts = joined.withColumns(
        {"event_date": utc_date("event_ts"), "copies": col("copies") * match_count}
    )
    facts = facts.select(
        *FULFILLMENT_FACTS.columns, once(col("copies")).alias("copies")
    ).filter("copies > 0")
    return expand_duplicates(facts)


def facts_output(facts: DataFrame, path: str) -> Output:
    """Build an output that appends :func:`fulfillment_facts` to a folder, partitioned by date."""
    return _build_append_output(FACTS_OUTPUT, facts, path, FULFILLMENT_FACTS)


def traced_facts_output(
    orders: DataFrame,
    shipments: DataFrame,
    path: str,
    max_delay: timedelta = MAX_SHIPMENT_DELAY,
    lateness: timedelta = JOIN_LATENESS,
    lanes: int = 1,
) -> Output:
    """Build an output of the :func:`fulfillment_facts` pairs with each source record's log partition and offset."""

    def prefix_position_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"log_partition": f"{prefix}_partition", "log_offset": f"{prefix}_offset"}
        )

    order_key = ("event_id", "event_ts")
    order_position_cols = ("order_partition", "order_offset")
    shipment_position_cols = ("shipment_partition", "shipment_offset")
    grouped_orders = collapse_batch_duplicates(
        prefix_position_columns(orders, "order").select(
            *order_key, *order_position_cols
        ),
        order_key,
        order_position_cols,
    )
    facts = (
        _join_orders_to_shipments(
            grouped_orders.drop("copies"),
            _group_shipments_by_second(
                prefix_position_columns(shipments, "shipment"), *shipment_position_cols
            ),
            max_delay,
            lateness,
            lanes,
        )
        .withColumn("shipment", explode(arrays_zip("times", *shipment_position_cols)))
        .filter(_is_within_bound(col("shipment.times"), max_delay))
        .withColumn("order", explode(arrays_zip(*order_position_cols)))
        .select("order.*", "shipment.*", "placed_event_id", "fulfillment_seconds")
    )
    return _build_append_output(TRACED_FACTS.name, facts, path, TRACED_FACTS)
