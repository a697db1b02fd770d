"""Detection and deduplication of orders that arrive more than once.

A *retry* resends an event with the same ``event_id``. A *replay* resends the same ``order_id`` as a new
event. Neither is a transport error, but both inflate the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by, struct

from ordermill.functions.money import to_money
from ordermill.model.tables import BRONZE_ORDERS, MONEY_TOTAL
from ordermill.operators.copies import deduplicate_events
from ordermill.sources.workspace import materialize

# A replay that differs from the original event in any of these fields is not a plain duplicate.
ORDER_CONTENT_FIELDS = ("item_type", "units_sold", "country")


def filter_new_events(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``orders``, including retries, whose ``event_id`` is not in ``stored``.

    Only ids are joined against history. Full rows are anti-joined with the overlapping ids, a set that is
    usually small enough for Spark to broadcast.
    """
    stored_ids, incoming_ids = (
        df.select("event_id").distinct() for df in (stored, orders)
    )
    overlapping_ids = materialize(
        stored_ids.join(incoming_ids, "event_id", "left_semi"), "known-events"
    )
    return orders.join(overlapping_ids, "event_id", "left_anti")


def get_earliest_records(log_records: DataFrame) -> DataFrame:
    """Return the earliest valid record for each event, ordered by arrival time, log partition and offset."""
    value_cols = [name for name in BRONZE_ORDERS.columns if name != "event_id"]
    earliest = min_by(
        struct(*value_cols), struct("log_ts", "log_partition", "log_offset")
    )
    return (
        log_records.groupBy("event_id")
        .agg(earliest.alias("first"))
        .select("event_id", "first.*")
    )


def find_duplicate_events(stored: DataFrame) -> DataFrame:
    """Find events stored more than once, reading only the ``event_id`` and ``event_date`` columns."""
    return materialize(
        deduplicate_events(stored, "event_date").filter("copies > 1"), "repeated-events"
    )


def deduplicate_stored_events(stored: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return one row per event, aggregating only the rows of the events in ``duplicate_ids``."""
    unique_df, duplicates_df = (
        stored.join(duplicate_ids, "event_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["event_id"]))


def build_replay_report(orders: DataFrame) -> DataFrame:
    """Report the send count, retry count and revenue added by replays for each order sent at least twice.

    Events are first aggregated by order content. The group containing the earliest event then gives the number
    of sends that match it, so a hot ``order_id`` needs neither a window nor a join.
    """
    events = deduplicate_events(
        orders.filter(isnotnull("order_id")),
        "order_id",
        "event_ts",
        *ORDER_CONTENT_FIELDS,
        to_money("total_revenue").alias("amount"),
    )
    content_totals = events.groupBy("order_id", *ORDER_CONTENT_FIELDS).agg(
        count("*").alias("sends"),
        F.sum("copies").alias("rows"),
        F.min(struct("event_ts", "event_id", "amount")).alias("send"),
        F.max("event_ts").alias("last_ts"),
        F.sum("amount").alias("revenue"),
        count("amount").alias("amounts"),
    )
    order_totals = content_totals.groupBy("order_id").agg(
        F.min(struct("send", "sends")).alias("first"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in ("sends", "rows", "revenue", "amounts")),
    )
    has_replay_amounts = "amounts > IF(first.send.amount IS NULL, 0, 1)"
    replay_revenue = f"CAST(revenue - zeroifnull(first.send.amount) AS {MONEY_TOTAL})"
    return order_totals.filter("sends >= 2").selectExpr(
        "order_id",
        "sends",
        "rows - sends AS retry_rows",
        "first.send.event_id AS first_event_id",
        "first.send.event_ts AS first_ts",
        "last_ts",
        "sends - first.sends AS differing_sends",
        f"IF({has_replay_amounts}, {replay_revenue}, NULL) AS replay_revenue",
    )
