"""Test reports against hand-computed results on small datasets that cover boundary values and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import nan
from typing import NamedTuple

import pytest

from ordermill.queries import catalog
from tests import awkward
from tests.builders import DAY_SECONDS as DAY
from tests.builders import HOUR_SECONDS as HOUR
from tests.builders import timestamp_at, deliver, record, shipment, bronze_order
from tests.compare import assert_rows_equal, collect_records

TODAY = date(2026, 3, 22)
YESTERDAY = date(2026, 3, 21)
PARTITION_DIR = "/lake/a/bronze/event_date=2026-03-22"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    only: str = "true"


def samples(partition, *end_offsets):
    partition_key = {"site": "a", "topic": "orders", "log_partition": partition}
    return [
        partition_key | {"sampled_at": timestamp_at(seconds), "end_offset": offset}
        for seconds, offset in end_offsets
    ]


def checkpoint_file(batch_id, seconds, offset):
    metadata = {
        "site": "a",
        "query_name": "bronze",
        "file_name": str(batch_id),
        "modified_at": timestamp_at(seconds),
    }
    return metadata | {"file_text": f'v1\n{{}}\n{{"orders":{{"0":{offset}}}}}'}


def sale(event_id, seconds, revenue, **overrides):
    return bronze_order(event_id, seconds, total_revenue=float(revenue), **overrides)


def make_same_hour_orders(region, *counts_by_day):
    """Build the given number of orders in the same hour of each day, starting today and going backward."""
    daily_counts = enumerate(counts_by_day)
    return [
        bronze_order(f"{region}{days_ago}/{n}", -days_ago * DAY, region=region)
        for days_ago, count in daily_counts
        for n in range(count)
    ]


# The most recent 30-minute window starts at timestamp_at(1800).
RECENT_SALES_TABLES = {
    "bronze_orders": [
        sale("old", 1799.999999, 500),
        *[sale("edge", 1800, 1.005)] * 2,
        sale("same-minute", 1859, 7, region="europe", sales_channel="Offline"),
        sale("future", 2 * HOUR, nan, region="Asia"),
        sale("keyless", 1900, 9, region=None),
    ]
}
SHIPPING_TABLES = {
    "bronze_orders": [bronze_order(event_id, 0.5) for event_id in "aabcdef"],
    "shipped_events": [
        *[shipment("a", 0.5)] * 2,
        shipment("b", 0.499999),
        shipment("b", 30.9),
        shipment("c", 120.5),
        shipment("d", 121),
        shipment("e", 5, shipped_at="soon"),
        shipment("nobody", 5, shipped_at="soon"),
    ],
}
LAKE_TABLES = {
    "lake_files": awkward.LAKE_FILES,
    "commit_files": [
        *awkward.COMMIT_FILES,
        {
            "file_path": "9",
            "file_text": f'{{"path": "hdfs://other{PARTITION_DIR}/orphan.parquet", "action": "add"}}',
        },
    ],
}
TIED_SALES_TABLES = {
    "bronze_orders": [
        sale("a", 0, 2, region="b", sales_channel="b"),
        sale("b", -DAY, 3, region="b", sales_channel="b"),
        sale("c", 0, 5, region="Z", sales_channel="Z"),
        sale("d", 0, nan, region="A", sales_channel="A"),
        sale(
            "e", 0, 99, region="b", sales_channel="b", country=None, order_priority=None
        ),
    ]
}

EXAMPLES = {
    "consumer_lag": Example(
        {
            "offset_samples": [
                *samples(0, (0, 5), (15, 30), (15, 30), (30, None), (45, 3)),
                *samples(1, (15, 999)),
            ],
            "checkpoint_files": [
                checkpoint_file(2, 15, 10),
                checkpoint_file(10, 40, 20),
                checkpoint_file(9, 44, 15),
            ],
        },
        [
            ("a", "bronze", "orders", timestamp_at(15), 2, 1, 20),
            ("a", "bronze", "orders", timestamp_at(45), 10, 1, -17),
        ],
    ),
    "lag_recovery_episodes": Example(
        {
            "offset_samples": samples(
                0,
                (0, 10_000),
                (15, 10_001),
                (30, 20_000),
                (HOUR, 20_000),
                (DAY, 10_000),
            )
            + samples(0, (DAY + 15, 10_002)),
            "checkpoint_files": [checkpoint_file(0, 0, 0)],
        },
        [
            (
                "a",
                "bronze",
                "orders",
                timestamp_at(15),
                timestamp_at(DAY),
                3,
                20_000,
                timestamp_at(30),
            ),
            (
                "a",
                "bronze",
                "orders",
                timestamp_at(DAY + 15),
                None,
                1,
                10_002,
                timestamp_at(DAY + 15),
            ),
        ],
    ),
    "topic_throughput": Example(
        {
            "offset_samples": [
                *samples(0, (0, 100), (10, 130), (20, 10), (60, 999)),
                *samples(1, (58, 0), (59.5, 6)),
            ]
        },
        [("a", "orders", timestamp_at(0), 2.0 + 4.0, 2)],
    ),
    "sample_log_offsets": Example(
        {
            "order_log": [record(None, 7, 15), record(None, 3, 31)],
            "shipment_log": [record(None, 0, 2 * HOUR)],
        },
        [
            *(
                ("local", "orders", 0, timestamp_at(15 * step), 8)
                for step in (*range(2, 241), *range(481, 721))
            ),
            *(
                ("local", "order_shipped", 0, timestamp_at(15 * step), 1)
                for step in range(481, 721)
            ),
        ],
    ),
    "batch_latency_report": Example(
        {"batch_progress": awkward.BATCH_PROGRESS},
        [
            ("a", "bronze", timestamp_at(0), 4, 10_000.5, 10_001, 1, 1.0, 10, 2),
            ("a", "bronze", timestamp_at(HOUR), 1, 0.0, 0, 0, None, 0, 0),
        ],
    ),
    "restart_progress_audit": Example(
        {"batch_progress": awkward.BATCH_PROGRESS},
        [
            ("a", "bronze", "r2", timestamp_at(100), -1, 0, 1, 0, False),
            ("a", "bronze", "r3", timestamp_at(100), 0, 1, 1, 3, True),
        ],
    ),
    "freshness_history": Example(
        {
            "bronze_orders": [
                bronze_order("a", -6 * HOUR),
                bronze_order("b", -6 * HOUR - 1e-6, region="Asia"),
            ]
        },
        [
            (timestamp_at(0), "Europe", timestamp_at(-6 * HOUR), 6 * HOUR, True),
            (timestamp_at(0), "all", timestamp_at(-6 * HOUR), 6 * HOUR, True),
            (timestamp_at(0), "Asia", timestamp_at(-6 * HOUR - 1e-6), 6 * HOUR, False),
            (timestamp_at(0), "North America", None, None, False),
        ],
        only="check_ts = '2026-03-22 21:00:00Z' AND region IN ('Europe', 'all', 'Asia', 'North America')",
    ),
    "bronze_category_drift": Example(
        {
            "bronze_orders": [
                bronze_order(f"{days_ago}{country}", -days_ago * DAY, country=country)
                for days_ago, country in (
                    (2, "Chad"),
                    (1, "Chad"),
                    (1, None),
                    (1, None),
                    (0, "chad"),
                    (0, None),
                )
            ]
        },
        [(YESTERDAY, "country", 2 / 3, 2, 1), (TODAY, "country", 0.5, 2, 1)],
        only="column_name = 'country'",
    ),
    "hourly_volume_anomalies": Example(
        {
            "bronze_orders": 2 * make_same_hour_orders("Asia", 20, 10, 10, 10, 10)
            + make_same_hour_orders("Europe", 10, 50, 50, 50)
            + make_same_hour_orders("North America", 9, 19, 19, 19, 19)
            + make_same_hour_orders("Sub-Saharan Africa", 9)
        },
        [
            ("Asia", timestamp_at(0), 20, 10, "normal"),
            ("Europe", timestamp_at(0), 10, 0, "rush"),
            ("North America", timestamp_at(0), 9, 19, "drop"),
            ("Sub-Saharan Africa", timestamp_at(0), 9, 0, "normal"),
        ],
        only="hour_start = '2026-03-22 21:00:00Z' AND order_count > 0",
    ),
    "regional_sales_rollup": Example(
        {
            "bronze_orders": [
                *[sale("a", 0, 1.5)] * 2,
                sale("b", 0, 1, country=None),
                sale("c", 0, 0, region=None),
            ]
        },
        [
            ("country", "Europe", "Norway", 2, 1, 3, 0.75),
            ("country", "Europe", None, 1, 1, 1, 0.25),
            ("country", None, "Norway", 1, 1, 0, None),
            ("region", "Europe", None, 3, 1, 4, 1.0),
            ("region", None, None, 1, 1, 0, 0.0),
            ("all", None, None, 4, 1, 4, None),
        ],
    ),
    "replayed_order_report": Example(
        {
            "bronze_orders": [
                *[sale("b", 0, 2)] * 3,
                sale("a", 0, 1, country=None),
                sale("c", 9, 4, country=None),
            ]
        },
        [(1001, 3, 2, "a", timestamp_at(0), timestamp_at(9), 1, 6)],
    ),
    "fulfillment_service_levels": Example(
        SHIPPING_TABLES, [(TODAY, "H", 6, 2, 3, 2, 30, 121)]
    ),
    "open_order_backlog": Example(
        SHIPPING_TABLES,
        [("Europe", timestamp_at(0), 6, 2, 4), ("Europe", timestamp_at(120), 0, 2, 2)],
    ),
    "shipment_match_audit": Example(
        SHIPPING_TABLES,
        [
            ("a", "a@0.5", TODAY, "matched", 0),
            ("b", "b@0.499999", TODAY, "early", -1),
            ("b", "b@30.9", TODAY, "matched", 30_400_000),
            ("c", "c@120.5", TODAY, "matched", 120_000_000),
            ("d", "d@121", TODAY, "too_late", 120_500_000),
            ("e", "e@5", TODAY, "bad_time", None),
            ("f", None, TODAY, "unshipped", None),
            ("nobody", "nobody@5", None, "no_order", None),
        ],
    ),
    "lake_partition_health": Example(
        LAKE_TABLES, [("a", TODAY, 4, 134_217_750, 2, 9, 2, timestamp_at(134_217_729))]
    ),
    "orphan_file_audit": Example(
        LAKE_TABLES,
        [
            (f"{PARTITION_DIR}/cut.parquet", "committed_broken", 3, 9),
            (f"{PARTITION_DIR}/gone.parquet", "missing", None, 9),
            (f"{PARTITION_DIR}/orphan.parquet", "orphan_whole", 9, None),
            (f"{PARTITION_DIR}/resized.parquet", "size_mismatch", 9, 10),
            (f"{PARTITION_DIR}/stub.parquet", "orphan_broken", 0, None),
            (f"{PARTITION_DIR}/_temporary/deep.parquet", "orphan_whole", 9, None),
            (
                "/lake/a/bronze/event_date=2026-02-30/odd.parquet",
                "orphan_whole",
                9,
                None,
            ),
        ],
    ),
    "live_recent_windows": Example(
        RECENT_SALES_TABLES,
        [
            (
                timestamp_at(2 * HOUR),
                timestamp_at(2 * HOUR + 60),
                "Asia",
                "Online",
                1,
                None,
                1,
            ),
            (
                timestamp_at(1800),
                timestamp_at(1860),
                "Europe",
                "Online",
                2,
                Decimal("2.02"),
                2,
            ),
            (timestamp_at(1800), timestamp_at(1860), "europe", "Offline", 1, 7, 2),
        ],
    ),
    "live_kpis": Example(RECENT_SALES_TABLES, [(4, Decimal("9.02"), 2, 5)]),
    "live_revenue_by_region": Example(
        RECENT_SALES_TABLES,
        [
            (timestamp_at(1800), 0, 0, 0, Decimal("2.02"), 0, 0, 0, 7),
            (timestamp_at(2 * HOUR), *[0] * 8),
        ],
    ),
    "live_orders_by_channel": Example(
        RECENT_SALES_TABLES, [("Online", 3), ("Offline", 1)]
    ),
    "serve_region_revenue": Example(
        TIED_SALES_TABLES, [("Z", 5, 1), ("b", 5, 2), ("A", None, 3)]
    ),
    "serve_channel_revenue": Example(
        TIED_SALES_TABLES, [("Z", 5, 1), ("b", 5, 2), ("A", None, 3)]
    ),
    "serve_top_items": Example(
        {
            "bronze_orders": [
                sale(str(item), 0, 1 + (item == "k"), item_type=item)
                for item in (*"abcdefghijk", None)
            ]
        },
        [("k", 2, 1), *((item, 1, rank) for rank, item in enumerate("abcdefghi", 2))],
    ),
    "serve_fulfillment_mean": Example(
        {
            "bronze_orders": [*[bronze_order("a")] * 3, bronze_order("b", -DAY)],
            "shipped_events": [
                shipment("a", 10),
                shipment("b", 120 - DAY),
                shipment("b", 120.000001 - DAY),
            ],
        },
        [("Europe", 65.0, 37.5, 2)],
    ),
    "serve_margin_mean": Example(
        {
            "bronze_orders": [
                sale("a", 0, 12),
                sale("b", -DAY, 400),
                sale("c", -2 * DAY, 0),
            ]
        },
        [("Tents", (33.333 + 1) / 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by query name. Queries run concurrently because one small query cannot use all cores."""
    root = tmp_path_factory.mktemp("examples")
    specs = {spec.name: spec for spec, _ in awkward.TABLES}

    def run_query(name):
        for table, rows in EXAMPLES[name].tables.items():
            deliver(root / name / f"{table}.parquet", specs[table], rows)
        return collect_records(
            catalog()[name](spark, str(root / name)).filter(EXAMPLES[name].only)
        )

    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {name: pool.submit(run_query, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name].expected)
