"""Tests for strict date and timestamp parsing, UTC arithmetic and exact monetary sums."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from math import inf, isfinite, nan

from pyspark.sql.functions import col

from ordermill.functions.money import to_money, money_sum
from ordermill.functions.times import (
    HOUR,
    format_utc,
    parse_utc,
    period_start,
    parse_iso_date,
    parse_iso_timestamp,
    utc_date,
)
from tests.compare import assert_rows_equal, collect_records


def test_parse_iso_timestamp_requires_full_timestamp_with_timezone(spark):
    valid_inputs = [
        "2026-03-08T02:30:00Z",
        "2026-03-22T23:59:59.999999-08:00",
        "2024-02-29T00:00:00.1+05:45",
    ]
    invalid_inputs = [
        *(
            "2026-03-22T10:00:00",
            "2026-03-22 10:00:00Z",
            "2026-03-22T10:00Z",
            "2026-03-22T10:00:00+0100",
        ),
        *(
            "2026-02-29T10:00:00Z",
            "2026-03-22T24:00:00Z",
            "2026-03-22T23:59:60Z",
            "2026-03-22T10:00:00+01:60",
        ),
        *(
            "2026-03-22T10:00:00.1234567Z",
            "2026-03-22T10:00:00Z\n",
            " 2026-03-22T10:00:00Z",
            "now",
            "",
            None,
        ),
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid_inputs + invalid_inputs], "text string"
    )
    expected = [(text, datetime.fromisoformat(text)) for text in valid_inputs] + [
        (text, None) for text in invalid_inputs
    ]
    assert_rows_equal(df.withColumn("ts", parse_iso_timestamp(col("text"))), expected)


def test_parse_iso_date_requires_valid_zero_padded_date(spark):
    df = spark.createDataFrame(
        [("2024-02-29",), ("2025-02-29",), ("2025-1-5",), ("2025-01-05 ",)],
        "text string",
    )
    assert_rows_equal(
        df.select(parse_iso_date(col("text"))),
        [(date(2024, 2, 29),), (None,), (None,), (None,)],
    )


def test_calendar_arithmetic_uses_utc_and_floors_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
        datetime(2026, 3, 8, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp")
    result_df = df.select(
        parse_utc(format_utc("ts")), utc_date("ts"), period_start("ts", HOUR)
    )
    assert_rows_equal(
        result_df,
        [
            (ts, ts.date(), ts.replace(minute=0, second=0, microsecond=0))
            for ts in timestamps
        ],
    )


def round_to_cents(amount):
    if amount is None or not isfinite(amount) or abs(amount) >= 1e16:
        return None
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amounts_round_from_shortest_decimal_repr_and_sum_exactly(spark):
    rng = random.Random(1)
    amounts = [
        None,
        nan,
        inf,
        -inf,
        -0.0,
        0.005,
        -0.005,
        1.005,
        2.675,
        0.1 + 0.2,
        9.999e15,
        1e16,
        5e-324,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 4))
        for _ in range(5000)
    ]
    df = spark.createDataFrame(list(enumerate(amounts)), "n int, amount double")
    rounded = [
        row["cents"]
        for row in collect_records(
            df.orderBy("n").select(to_money("amount").alias("cents"))
        )
    ]
    assert rounded == [round_to_cents(amount) for amount in amounts]
    assert df.agg(money_sum("amount")).first()[0] == sum(filter(None, rounded))


def test_money_sum_returns_null_on_overflow_or_no_valid_amounts(spark):
    df = spark.createDataFrame(
        [("large", 9e15)] * 2000 + [("empty", nan)], "kind string, amount double"
    )
    sums = df.groupBy("kind").agg(
        money_sum("amount", "decimal(18,2)"), money_sum("amount")
    )
    assert_rows_equal(sums, [("large", None, Decimal("18e18")), ("empty", None, None)])
