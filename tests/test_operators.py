"""Unit tests for operators, using inputs with easily verified results."""

import random
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, expr, lit

from ordermill.model.tables import ORDER_LOG, SHIPPED_EVENTS, TOP_ITEMS
from ordermill.operators import copies
from ordermill.operators.fulfillment import match_shipments, order_id_ambiguity
from ordermill.operators.log_audit import find_offset_gaps
from ordermill.operators.marts import (
    SALES_MARTS,
    build_all_sales_marts,
    build_fulfillment_time_mart,
    build_sales_mart,
)
from ordermill.operators.running import (
    SeriesSpec,
    with_preceding_max,
    with_preceding_sum,
    with_range_slices,
)
from ordermill.operators.table_checks import (
    compare_versions,
    run_key_tests,
    diff_by_key,
)
from tests import awkward
from tests.builders import bronze, record, shipment, bronze_order, table
from tests.compare import assert_rows_equal, collect_records


def test_match_shipments_uses_inclusive_bounds_and_counts_second_boundaries(spark):
    orders = bronze(
        spark,
        bronze_order("a", 10),
        bronze_order("b", 50.9),
        bronze_order("c", 60),
        bronze_order("d", 60),
    )
    shipment_times = [
        ("a", 20.9),
        ("b", 51),
        ("b", 170.9),
        ("c", 180.000001),
        ("c", 59.999999),
        ("d", 60),
    ]
    facts = match_shipments(
        orders,
        table(spark, SHIPPED_EVENTS, (shipment(*event) for event in shipment_times)),
    )
    assert_rows_equal(
        facts.select("placed_event_id", "fulfillment_seconds"),
        [("a", 10), ("b", 1), ("b", 120), ("d", 0)],
    )


def test_duplicate_pairs_are_counted_without_join_explosion(spark):
    def duplicate_rows(df):
        return copies.expand_duplicates(
            df.withColumn("copies", lit(250_000).cast("bigint"))
        )

    orders = bronze(spark, bronze_order("a"))
    shipments = table(spark, SHIPPED_EVENTS, [shipment("a", 9)])
    mart = build_fulfillment_time_mart(
        match_shipments(duplicate_rows(orders), duplicate_rows(shipments))
    )
    assert_rows_equal(
        mart.select("avg_fulfillment_seconds", "order_count"), [(9.0, 250_000**2)]
    )


def test_order_id_ambiguity_matches_brute_force_count_for_hot_key(spark):
    rng = random.Random(2)
    placed = {f"e{n}": rng.randrange(0, 1500, 10) for n in range(300)}
    shipped = {
        event_id: seconds + rng.randrange(-20, 150, 10)
        for event_id, seconds in placed.items()
    }
    id_matches = [
        a == b
        for a, start in placed.items()
        for b, end in shipped.items()
        if 0 <= end - start <= 120
    ]
    orders = bronze(spark, *(bronze_order(*event) for event in placed.items()))
    shipments = table(
        spark, SHIPPED_EVENTS, (shipment(*event) for event in shipped.items())
    )
    assert_rows_equal(
        order_id_ambiguity(orders, shipments),
        [(1001, id_matches.count(True), id_matches.count(False))],
    )


def test_order_id_ambiguity_excludes_nulls_and_duplicates_but_keeps_simultaneous_events(
    spark,
):
    orders = [
        bronze_order("a"),
        bronze_order("a"),
        bronze_order("a", 1),
        bronze_order("b"),
        bronze_order("c", order_id=None),
        bronze_order(None),
    ]
    orders += [bronze_order("d") | {"event_ts": None}, bronze_order("e", order_id=7)]
    shipments = [
        shipment("a", 120),
        shipment("a", 120),
        shipment("b", 0),
        shipment("b", 0, event_id="another"),
    ]
    shipments += [
        shipment("c", 9, order_id=None),
        shipment(None, 9),
        shipment("a", 9, shipped_at=None),
    ]
    shipments += [
        shipment("e", 9, order_id=7),
        shipment("unknown", 9, order_id=7, event_id=None),
    ]
    match_counts = order_id_ambiguity(
        bronze(spark, *orders), table(spark, SHIPPED_EVENTS, shipments)
    )
    assert_rows_equal(match_counts, [(1001, 4, 3), (7, 1, 1)])


def test_collapse_and_expand_duplicates_round_trip(spark):
    collapsed = copies.collapse_batch_duplicates(
        bronze(spark, *awkward.BRONZE_ORDERS).coalesce(1), ["event_id"]
    )
    assert collapsed.count() == len({row["event_id"] for row in awkward.BRONZE_ORDERS})
    assert_rows_equal(
        copies.expand_duplicates(collapsed, spread_by=["event_date"]),
        awkward.BRONZE_ORDERS,
    )


def test_combined_marts_match_individual_marts_regardless_of_row_order(spark):
    combined_df = build_all_sales_marts(
        bronze(spark, *reversed(awkward.BRONZE_ORDERS)).repartition(5)
    )
    for mart in SALES_MARTS:
        mart_df = build_sales_mart(bronze(spark, *awkward.BRONZE_ORDERS), mart)
        assert_rows_equal(
            combined_df.filter(col("mart") == mart.name).select(*mart.columns),
            collect_records(mart_df),
        )


def test_running_aggregates_carry_across_slices(spark):
    values = random.Random(3).choices(range(-50, 50), k=200)
    df = spark.createDataFrame(list(enumerate(values)), "n int, value int")
    series = SeriesSpec((), ("n",))
    sums = with_preceding_sum(
        df.withColumn("slice", expr("n div 7")), series, col("value"), "before"
    )
    assert_rows_equal(
        sums.select("n", "before"), enumerate([0, *accumulate(values[:-1])])
    )
    maxima = with_preceding_max(
        with_range_slices(df, series), series, col("value"), "before"
    )
    assert_rows_equal(
        maxima.select("n", "before"), enumerate([None, *accumulate(values[:-1], max)])
    )


def test_finds_offset_gaps_within_and_between_blocks(spark):
    offsets = sorted(random.Random(4).sample(range(300), 90))
    gaps = find_offset_gaps(
        table(spark, ORDER_LOG, (record(None, offset) for offset in offsets)),
        block_size=4,
    )
    expected = [(a + 1, b - 1) for a, b in pairwise(offsets) if b - a > 1]
    assert_rows_equal(gaps.select("first_missing", "last_missing"), expected)


def test_run_key_tests_counts_null_and_duplicate_keys(spark):
    keys = [
        (date(2026, 3, 22), item)
        for item in ("", "Tents", "Tents", "Tents", None, None)
    ]
    report = run_key_tests(
        spark.createDataFrame(keys, "event_date date, item_type string"), TOP_ITEMS
    )
    expected = [
        ("not_null:event_date", 0, True),
        ("not_null:item_type", 2, False),
        ("unique", 2, False),
    ]
    assert_rows_equal(report.select("test_name", "failures", "success"), expected)


def test_compare_versions_uses_multiset_semantics_and_rounds_doubles(spark):
    first_df = spark.createDataFrame(
        [("a", 0.3), ("b", 1.0), ("b", 1.0), (None, None)], "k string, v double"
    )
    second_df = spark.createDataFrame(
        [("a", 0.1 + 0.2), ("b", 1.0), (None, None), ("c", 1.0), ("d", 1.0)],
        first_df.schema,
    )
    assert_rows_equal(compare_versions(first_df, second_df), [(4, 5, 1, 2, False)])


def test_diff_by_key_matches_null_keys(spark):
    old_df = spark.createDataFrame(
        [(None, 1), ("same", None), ("gone", 1)], "k string, v int"
    )
    new_df = spark.createDataFrame(
        [(None, 2), ("same", None), ("new", 1)], old_df.schema
    )
    expected = [
        (None, "changed", 1, 2),
        ("gone", "removed", 1, None),
        ("new", "added", None, 1),
    ]
    assert_rows_equal(diff_by_key(old_df, new_df, ["k"]), expected)
