"""Join orders to their shipments and build fulfillment reports.

The join key is the order's ``event_id``. The ``order_id`` repeats whenever a producer replays a file,
so it must not be used as the key. Orders are deduplicated by event before every join, so each shipment
matches at most one order and adaptive query execution (AQE) can split skewed keys on the shipment side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stack,
    when,
)

from ordermill.functions.columns import any_null, first_match, union_all
from ordermill.functions.times import (
    MINUTE,
    SECOND,
    format_duration,
    to_micros,
    micros_between,
    period_number,
    period_start,
    shift_timestamp,
)
from ordermill.operators.copies import deduplicate_events, weight
from ordermill.operators.events import with_shipped_ts

# Maximum delay between an order and a shipment for the shipment to count as its fulfillment.
MAX_SHIPMENT_DELAY = timedelta(minutes=2)

FACT_DIMENSIONS = ("event_date", "region", "sales_channel")


def shipped_within(bound: timedelta = MAX_SHIPMENT_DELAY) -> Column:
    """Check that ``shipped_ts`` is in ``[event_ts, event_ts + bound]``, in a form that bounds streaming join state."""
    return expr(
        f"shipped_ts >= event_ts AND shipped_ts <= event_ts + INTERVAL {format_duration(bound)}"
    )


def fulfillment_seconds() -> Column:
    """Return the seconds from order to shipment, flooring both timestamps to whole seconds first."""
    seconds = period_number("shipped_ts", SECOND) - period_number("event_ts", SECOND)
    return seconds.alias("fulfillment_seconds")


def _prepare_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_events(orders, "event_ts", *columns).withColumnRenamed(
        "event_id", "placed_event_id"
    )


def _prepare_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    timestamped = with_shipped_ts(shipments)
    return timestamped.select(
        "placed_event_id",
        col("event_id").alias("shipped_event_id"),
        "shipped_ts",
        *columns,
    )


def match_shipments(
    orders: DataFrame, shipments: DataFrame, bound: timedelta = MAX_SHIPMENT_DELAY
) -> DataFrame:
    """Return one fulfillment fact per shipment within ``bound``; ``copies`` counts the order rows it matches."""
    joined = _prepare_shipments(shipments).join(
        _prepare_orders(orders, *FACT_DIMENSIONS), "placed_event_id"
    )
    return joined.filter(shipped_within(bound)).select(
        "placed_event_id",
        "shipped_event_id",
        *FACT_DIMENSIONS,
        fulfillment_seconds(),
        "copies",
    )


def first_shipments(
    orders: DataFrame, shipments: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per order with the earliest ``shipped_ts`` at or after the order time, or null if there is none.

    AQE cannot split skewed partitions on the nullable side of an outer join, so this uses an inner join and
    adds the unshipped orders back with a union.
    """
    order_cols = ("event_id", "event_ts", *columns)
    joined = (
        _prepare_shipments(shipments)
        .join(_prepare_orders(orders, *columns), "placed_event_id")
        .filter("shipped_ts >= event_ts")
    )
    shipped_orders = joined.withColumnRenamed("placed_event_id", "event_id").select(
        *order_cols, "shipped_ts"
    )
    return (
        union_all([orders.select(*order_cols), shipped_orders])
        .groupBy(*order_cols)
        .agg(F.min("shipped_ts").alias("shipped_ts"))
    )


def match_audit(
    orders: DataFrame, shipments: DataFrame, bound: timedelta = MAX_SHIPMENT_DELAY
) -> DataFrame:
    """Return the match status of every shipment, plus the orders that no shipment references.

    A full outer join would give the same result, but AQE cannot split skewed keys in one.
    """
    delay_micros = micros_between("event_ts", "shipped_ts")
    mismatch_rules = [
        ("no_order", isnull("event_ts")),
        ("bad_time", isnull("shipped_ts")),
        ("early", delay_micros < 0),
        ("too_late", delay_micros > to_micros(bound)),
    ]
    shipment_statuses = (
        _prepare_shipments(shipments)
        .distinct()
        .join(_prepare_orders(orders, "event_date"), "placed_event_id", "left")
        .select(
            "placed_event_id",
            "shipped_event_id",
            "event_date",
            first_match(mismatch_rules).otherwise("matched").alias("status"),
            delay_micros.alias("delay_micros"),
        )
    )
    order_refs = [
        orders.select(
            col("event_id").alias("placed_event_id"),
            "event_date",
            lit(False).alias("named"),
        ),
        shipments.select("placed_event_id", lit(True).alias("named")),
    ]
    unshipped_orders = (
        union_all(order_refs)
        .groupBy("placed_event_id")
        .agg(F.max("event_date").alias("event_date"), bool_or("named").alias("named"))
        .filter("NOT named")
        .select("placed_event_id", "event_date", lit("unshipped").alias("status"))
    )
    return union_all([shipment_statuses, unshipped_orders])


def _seconds_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a per-group histogram of ``fulfillment_seconds``, with cumulative and total counts of non-null values.

    Whole seconds have low cardinality, so exact quantiles cost no more than an approximate sketch.
    """
    group_window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(isnotnull("fulfillment_seconds"), col("rows")))
    counts = df.groupBy(*keys, "fulfillment_seconds").agg(
        F.sum(weight(df)).alias("rows")
    )
    return counts.withColumns(
        {
            "up_to": non_null_count.over(group_window.orderBy("fulfillment_seconds")),
            "timed": non_null_count.over(group_window),
        }
    )


def _percentile(percent: int) -> Column:
    return F.min(
        when(col("up_to") * 100 >= col("timed") * percent, col("fulfillment_seconds"))
    )


def compute_fulfillment_quantiles(facts: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 fulfillment seconds per region and sales channel."""
    keys = ("region", "sales_channel")
    quantiles = (
        _percentile(percent).alias(f"p{percent}_seconds") for percent in (50, 90, 99)
    )
    return (
        _seconds_histogram(facts, keys)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("fact_count"), *quantiles)
    )


def service_levels(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count orders shipped within 30s, within 120s or never, per day and priority, with exact delay quantiles."""
    keys = ("event_date", "order_priority")
    delays = first_shipments(orders, shipments, *keys).select(
        *keys, fulfillment_seconds()
    )

    def count_orders_where(condition: str) -> Column:
        return expr(f"sum(IF(fulfillment_seconds {condition}, rows, 0))")

    return (
        _seconds_histogram(delays, keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("order_count"),
            count_orders_where("<= 30").alias("within_30"),
            count_orders_where("<= 120").alias("within_120"),
            count_orders_where("IS NULL").alias("unshipped"),
            _percentile(50).alias("median_seconds"),
            _percentile(95).alias("p95_seconds"),
        )
    )


def open_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count orders opened, closed and still open per region and minute, using a running sum of per-minute totals."""
    minute_counts = (
        first_shipments(orders, shipments, "region")
        .select(
            "region", posexplode(array("event_ts", "shipped_ts")).alias("closing", "at")
        )
        .filter(isnotnull("at"))
        .groupBy("region", period_start("at", MINUTE).alias("minute_start"))
        .agg(
            F.sum(1 - col("closing")).alias("opened"), F.sum("closing").alias("closed")
        )
    )
    running_window = Window.partitionBy("region").orderBy("minute_start")
    return minute_counts.withColumn(
        "open_orders", F.sum(col("opened") - col("closed")).over(running_window)
    )


def _count_pairs_by_order_id(
    orders: DataFrame, shipments: DataFrame, bound: timedelta
) -> DataFrame:
    """Count order-shipment ``pairs`` with the same ``order_id`` within ``bound``, without materializing the join.

    Uses a sweep line: each order adds 1 to the active count at its timestamp and subtracts 1 after ``bound``, and a
    shipment pairs with every active order. Time is split into buckets of length ``bound``, so the orders active at
    the start of a bucket are those that expire in it. Buckets are counted independently, which spreads a skewed
    ``order_id`` across the cluster.
    """
    # Pre-aggregate events with the same timestamp before shuffling, since time bucketing cannot spread them out.
    order_counts = orders.groupBy("order_id", "event_ts").count()
    shipment_counts = shipments.groupBy(
        "order_id", col("shipped_ts").alias("at")
    ).count()
    order_deltas = stack(
        lit(2), "event_ts", lit(1), shift_timestamp("event_ts", bound), lit(-1)
    ).alias("at", "step")
    sweep_events = [
        order_counts.select("order_id", order_deltas, "count"),
        shipment_counts.withColumn("step", lit(0)),
    ]
    bucket_id = period_number("at", bound)
    # These rows take far more space in the sort than in the shuffle, so AQE must not coalesce their partitions.
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        union_all(sweep_events)
        .repartition(num_partitions, "order_id", bucket_id)
        .withColumn("slot", bucket_id)
    )
    # The range is inclusive: on timestamp ties, shipments sort after increments and before decrements.
    bucket_window = Window.partitionBy("order_id", "slot").orderBy("at", desc("step"))
    full_window, running_window = (
        bucket_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, 0)
    )
    active_count = expr("sum(IF(step < 0, count, 0))").over(full_window) + expr(
        "sum(step * count)"
    ).over(running_window)
    matched_shipments = bucketed.withColumn("waiting", active_count).filter(
        "step = 0 AND waiting > 0"
    )
    return matched_shipments.selectExpr("order_id", "waiting * count AS pairs")


def order_id_ambiguity(
    orders: DataFrame, shipments: DataFrame, bound: timedelta = MAX_SHIPMENT_DELAY
) -> DataFrame:
    """Count the true and false matches a join on ``order_id`` would produce, for each ID with any false match."""
    # Apply the join's null filters up front so that both uses of each side reuse the same shuffle.
    prepared_orders = _prepare_orders(
        orders.filter(~any_null(["event_id", "event_ts", "order_id"])), "order_id"
    )
    prepared_shipments = (
        _prepare_shipments(shipments, "order_id")
        .filter(~any_null(["placed_event_id", "shipped_ts", "order_id"]))
        .distinct()
    )
    true_pairs = (
        prepared_shipments.join(prepared_orders, ["placed_event_id", "order_id"])
        .filter(shipped_within(bound))
        .select("order_id", lit(True).alias("is_true"))
    )
    return (
        union_all(
            [
                _count_pairs_by_order_id(prepared_orders, prepared_shipments, bound),
                true_pairs,
            ]
        )
        .groupBy("order_id")
        .agg(
            count("is_true").alias("true_pairs"),
            (F.sum("pairs") - count("is_true")).alias("false_pairs"),
        )
        .filter("false_pairs > 0")
    )
