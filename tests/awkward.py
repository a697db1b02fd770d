"""Small edge-case datasets for all input tables. Every row is synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
from math import inf, nan

from ordermill.model import tables
from ordermill.model.events import EXTENDED_ORDER_EVENT
from ordermill.operators.csv_orders import CSV_HEADERS
from tests.builders import (
    DAY_SECONDS,
    HOUR_SECONDS,
    UNIX_EPOCH_OFFSET_SECONDS,
    timestamp_at,
    dead_letter_envelope,
    encode_frame,
    order,
    record,
    shipment,
    bronze_order,
)

YESTERDAY_OFFSET_SECONDS = -DAY_SECONDS

BRONZE_ORDERS = [
    *[bronze_order("hot", 1800.5)] * 30,
    *(bronze_order(f"loop{n}", 600 * n, order_id=7) for n in range(4)),
    bronze_order("loop4", 2400.000001, order_id=7, units_sold=8, total_revenue=20.0),
    bronze_order("on-the-hour", HOUR_SECONDS, region="Asia", sales_channel="Offline"),
    bronze_order("just-not-recent", 1799.999999, total_cost=-0.0),
    bronze_order("future", HOUR_SECONDS + 500, order_id=-5),
    *(
        bronze_order(f"null-{name}", YESTERDAY_OFFSET_SECONDS + n, **{name: None})
        for n, name in enumerate(list(tables.BRONZE_ORDERS.columns)[2:16])
    ),
    *(
        bronze_order(
            f"amount{n}",
            2 * YESTERDAY_OFFSET_SECONDS + 61 * n,
            country=f"c{n}",
            item_type=f"i{n}",
            total_revenue=amount,
        )
        for n, amount in enumerate(
            [
                nan,
                inf,
                -inf,
                0.0,
                0.005,
                -0.005,
                1.005,
                2.675,
                1e13,
                9e15,
                1e16,
                1e300,
                0.01,
            ]
        )
    ),
    *[
        bronze_order(
            "overflowing",
            3 * YESTERDAY_OFFSET_SECONDS,
            total_revenue=9e15,
            total_profit=-9e15,
        )
    ]
    * 2,
    bronze_order(
        "padded",
        4 * YESTERDAY_OFFSET_SECONDS,
        region=" Europe",
        sales_channel="online",
        order_priority="",
    ),
    bronze_order(
        "named-all",
        4 * YESTERDAY_OFFSET_SECONDS,
        region="all",
        country="Co\u0302te",
        item_type="x" * 5000,
    ),
    bronze_order(
        "swapped",
        4 * YESTERDAY_OFFSET_SECONDS,
        country="Côte",
        order_date="2025-02-01",
        unit_price=nan,
    ),
    bronze_order("negative", 15 * YESTERDAY_OFFSET_SECONDS, units_sold=-(2**31)),
    bronze_order(
        "before-history", 40 * YESTERDAY_OFFSET_SECONDS, region="North America"
    ),
    *(
        bronze_order(f"unset{n}", UNIX_EPOCH_OFFSET_SECONDS - n, order_id=8)
        for n in (0, 0, 1, 2)
    ),
    bronze_order(
        "last-century", UNIX_EPOCH_OFFSET_SECONDS - 20_000 * DAY_SECONDS + 0.5
    ),
]

SHIPMENTS = [
    *[shipment("hot", 1810.4)] * 5,
    *(
        shipment("hot", seconds)
        for seconds in (1800.499999, 1800.5, 1920.5, 1920.500001)
    ),
    shipment("loop0", -1, order_id=7),
    shipment("loop1", 630, order_id=7),
    shipment("loop1", 1230, order_id=7),
    shipment("loop2", 0, shipped_at="2026-03-23T02:50:09.5+05:30", order_id=7),
    shipment("loop3", 0, shipped_at="2026-03-22 21:30:05Z"),
    shipment("null-region", YESTERDAY_OFFSET_SECONDS + 30),
    shipment("null-sales_channel", YESTERDAY_OFFSET_SECONDS + 35),
    shipment("padded", 0),
    shipment("nobody", 2700.000001, shipped_at="2026-02-30T00:00:00Z"),
    shipment("HOT", 2700.000001),
    shipment("unset1", UNIX_EPOCH_OFFSET_SECONDS, order_id=8),
]

_ORDER_VALUES = [
    (0, order("hot", 1800.5, total_revenue=10.01)),
    *[(10, order("resent", 5))] * 20,
    (20, order("limits", 20, units_sold=100_000, unit_price=1000.0, total_revenue=1e8)),
    (
        21,
        order(
            "free",
            21,
            unit_price=-0.0,
            total_revenue=0.005,
            total_cost=nan,
            order_id=-(2**63),
        ),
    ),
    (
        22,
        order(
            "odd-labels",
            22,
            region="",
            country="Ünï 🙂",
            order_date="1/5/25",
            ship_date="2025-02-30",
        ),
    ),
    (23, order("days-late", 2 * YESTERDAY_OFFSET_SECONDS)),
    *((24, order(f"unset{n}", UNIX_EPOCH_OFFSET_SECONDS - n)) for n in (0, 1, 90)),
    (25, order("first-year", event_time="0001-01-02T00:00:00Z")),
    (30, order(units_sold=-1, unit_price=-1.0)),
    (31, order(unit_price=-inf)),
    (32, order(total_revenue=-0.001)),
    (33, order(unit_price=nan)),
    (34, order(total_revenue=10.12)),
    (35, order(ship_date="2025-01-04")),
    (36, order(event_time="2026-03-22T21:00:00")),
    (37, order(country=b"\xc3\x28")),
    (38, order(units_sold=2**31)),
    *(
        (400, value)
        for value in (
            None,
            b"",
            b"\x00\x01",
            b"\xff" + encode_frame(order())[1:],
            encode_frame(order())[:-1],
            b"{}",
        )
    ),
    (401, encode_frame(order() | {"extension": "x"}, EXTENDED_ORDER_EVENT)),
    (402, encode_frame(order("trailing", 402)) + b"more"),
    (3590, order("newest-of-hour", 3600)),
    (3601, order("barely-late", 3539.999999)),
    (3602, order("barely-kept", 3540)),
    (2 * HOUR_SECONDS, None),
    (3 * HOUR_SECONDS + 29, order("before-stop", 3 * HOUR_SECONDS + 29)),
    (3 * HOUR_SECONDS + 30, order("after-stop", 3 * HOUR_SECONDS + 30)),
    (3 * HOUR_SECONDS + 31, order("late-after-stop", 3 * HOUR_SECONDS - 61)),
]
ORDER_LOG = [
    record(
        value,
        n + n // 7 * 70_000,
        seconds,
        log_partition=n % 2,
        msg_key=[b"1", None, b"\xff"][n % 3],
    )
    for n, (seconds, value) in enumerate(_ORDER_VALUES)
]

_SHIPMENT_VALUES = [
    *[(15, shipment("resent", 14.9))] * 3,
    (140, shipment("limits", 140)),
    (142, shipment("free", 141.000001)),
    (143, shipment("odd-labels", 0, shipped_at="soon")),
    *(
        (143, shipment(f"unset{n}", UNIX_EPOCH_OFFSET_SECONDS - n // 2))
        for n in (0, 1, 90)
    ),
    (143, shipment("first-year", 0, shipped_at="0001-01-02T00:00:07Z")),
    *(
        (143, shipment("hot", seconds))
        for seconds in (1800.499999, 1800.5, 1800.9, 1920.1, 1920.5, 1920.500001)
    ),
    (144, None),
    (145, order()),
    (3610, shipment("newest-of-hour", 3610)),
]
SHIPMENT_LOG = [
    record(value, 3 * n, seconds) for n, (seconds, value) in enumerate(_SHIPMENT_VALUES)
]

_DEAD_LETTER_VALUES = [
    *[
        dead_letter_envelope(
            1,
            encode_frame(order(units_sold=10**9)),
            dlq_reason="revenue_quantity_mismatch",
        )
    ]
    * 9,
    dead_letter_envelope(
        2, b"late copy", failed_at="2026-03-11 00:00:01.000001", dlq_reason="later"
    ),
    dead_letter_envelope(
        2, encode_frame(order("newer") | {"extension": "x"}, EXTENDED_ORDER_EVENT)
    ),
    dead_letter_envelope(3, encode_frame(order("sound"))),
    dead_letter_envelope(4, None),
    dead_letter_envelope(5, b"", raw_value_base64="not base64!"),
    dead_letter_envelope(6, b"", source_partition="0"),
    dead_letter_envelope(7, b"", failed_at="2026-03-11T00:00:01"),
    dead_letter_envelope(8, b"")[:-1],
    dead_letter_envelope(9, b"") + " {}",
    "[]",
    None,
]
DEAD_LETTERS = [
    record(value, n, msg_key=None) for n, value in enumerate(_DEAD_LETTER_VALUES)
]

_CSV_HEADER = ",".join(CSV_HEADERS.values())
_VALID_CSV_LINE = "7,Europe,Norway,Tents,Online,H,1/5/2025,01/09/2025,4,2.5,1.5,10,6,4"


def _replace_csv_field(index: int, replacement: str) -> str:
    return ",".join(
        replacement if n == index else field
        for n, field in enumerate(_VALID_CSV_LINE.split(","))
    )


_CSV_FILES = {
    "plain.csv": [
        *(
            _CSV_HEADER,
            _VALID_CSV_LINE,
            _VALID_CSV_LINE,
            "",
            " ",
            _CSV_HEADER,
            _VALID_CSV_LINE + ",surplus",
            _VALID_CSV_LINE[:-2],
            _VALID_CSV_LINE[:-1],
        ),
        *(
            _replace_csv_field(0, text)
            for text in (" +07 ", '"7"', "7.0", "\t7", "٧", str(2**63), str(-(2**63)))
        ),
        *(
            _replace_csv_field(2, text)
            for text in (
                '"Korea, South"',
                '"5"" nails"',
                '5" nails',
                '"open',
                '""',
                "",
                ' "a',
            )
        ),
        *(
            _replace_csv_field(6, text)
            for text in ("2/29/2024", "2/29/2025", "13/1/2025", "1/5/25", " 1/5/2025")
        ),
        *(_replace_csv_field(8, text) for text in ("-4", str(2**31), "1e3")),
        *(
            _replace_csv_field(9, text)
            for text in ("-1.5E+2", "1e999", "NaN", "2.5d", "0x10", '"1,5"', "-0")
        ),
        *(
            _replace_csv_field(10, text)
            for text in (".5", "5.", "-.5e1", "5.E-1", ".", "+.", ".e1")
        ),
        _replace_csv_field(3, '"' + 'long, ""text"" ' * 5000 + '"'),
    ],
    "reversed.csv": [
        ",".join(reversed(line.split(","))) for line in (_CSV_HEADER, _VALID_CSV_LINE)
    ],
    "twice.csv": [
        _CSV_HEADER + ',"Region"',
        _VALID_CSV_LINE + ",Asia",
        _VALID_CSV_LINE,
    ],
    "lacking.csv": [_CSV_HEADER.replace("Country", "country"), _VALID_CSV_LINE],
    "only-a-header.csv": [_CSV_HEADER],
}
CSV_LINES = [
    {"file_name": name, "line_no": line_no, "line_text": text}
    for name, lines in _CSV_FILES.items()
    for line_no, text in enumerate(lines, 1)
] + [{"file_name": "headless.csv", "line_no": 2, "line_text": _VALID_CSV_LINE}]

_DRAFT = json.dumps(order())
_PAYLOADS = [
    *(
        _DRAFT,
        f" {_DRAFT}\n",
        json.dumps(order(), indent=1),
        json.dumps(order(), sort_keys=True),
    ),
    *(
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{_DRAFT}]",
        _DRAFT[:-1],
        _DRAFT + "x",
        _DRAFT + _DRAFT,
        f"{_DRAFT},{_DRAFT}",
    ),
    *(
        _DRAFT + "]}",
        _DRAFT.replace('"', "'"),
        _DRAFT.replace(", ", " ", 1),
        _DRAFT.replace(", ", "", 1),
    ),
    *(
        _DRAFT[:-1] + suffix
        for suffix in (
            ",}",
            ', "a": {"region": 1}}',
            ', "a": tru}',
            ', "_seal": [], "_damage": 1}',
        )
    ),
    *(
        _DRAFT[:-1] + suffix
        for suffix in (', "region": 5}', ', "region": null}', ', "country": "Chad"}')
    ),
    *(_DRAFT[:-1] + f', "units_sold": {2**31}}}', '{"region": 5, ' + _DRAFT[1:]),
    *(
        _DRAFT.replace('"Europe"', text)
        for text in ('{"a":1,"a":2}', '[{"a":{},"a":"}"}], "region": "Asia"', '{"a"}')
    ),
    *(_DRAFT.replace("Norway", text) for text in ("{", r"{\"a\": [")),
    *(_DRAFT.replace("Norway", text) for text in (r"\u00e9\"\\", r"\x", "a\tb", "")),
    *(_DRAFT.replace('"region"', name) for name in ('"Region"', r'"\u0072egion"')),
    *(
        _DRAFT.replace("1001", text)
        for text in (
            "1001.0",
            "1e3",
            '"1001"',
            "true",
            "01",
            "-0",
            str(2**63),
            "9" * 60,
        )
    ),
    *(
        _DRAFT.replace("2.5", text)
        for text in ("25e-1", "NaN", '"NaN"', "1e999", "9" * 60, "2.", "-2.5", "[2.5]")
    ),
    json.dumps(
        order(units_sold=2**31, event_time="noon", country=None, order_id=2**63 - 1)
    ),
    json.dumps(order(event_time="noon", total_revenue=10)),
]
DRAFTS = [
    {"draft_id": n, "received_at": timestamp_at(n), "payload": payload}
    for n, payload in enumerate(_PAYLOADS)
]

_END_OFFSETS = [
    (0, 5),
    (15, 10_011),
    (15, 10_011),
    (30, None),
    (45, 30_000),
    (60, 30_000),
    (75, 3),
    (300, 50_000),
]
OFFSET_SAMPLES = [
    {
        "site": site,
        "topic": topic,
        "log_partition": partition,
        "sampled_at": timestamp_at(seconds),
        "end_offset": end_offset,
    }
    for site, topic, partition in (
        ("a", "orders", 0),
        ("a", "orders", 9),
        ("a", "other", 0),
        ("b", "orders", 0),
    )
    for seconds, end_offset in [*_END_OFFSETS, (2 * HOUR_SECONDS, 50_000)]
]

_CHECKPOINTS = [
    ("bronze", "0", 15, 'v1\n{}\n{"orders":{"0":10}}'),
    ("bronze", "9", 70, 'v1\n\n{"orders":{"0":11}}\n\n'),
    (
        "bronze",
        "10",
        45,
        'v1\nanything\n{"orders":{"0":12,"1":4}}\n{"order_shipped":{"0":2}}',
    ),
    ("bronze", "11", 46, 'v1\n{}\n{"orders":{"0":1'),
    ("bronze", "12", 46, 'v1\n{}\n{"orders":{"0":1}}\n{"orders":{"0":2}}'),
    ("bronze", "13", 46, 'v2\n{}\n{"orders":{"0":1}}'),
    ("bronze", "14", 46, 'v1\n{}\n{"orders":{"0":"1"}}'),
    ("bronze", "015", 46, 'v1\n{}\n{"orders":{"0":1}}'),
    ("bronze", ".16.tmp", 46, 'v1\n{}\n{"orders":{"0":1}}'),
    ("dlq", "1", 0, None),
    ("dlq", "2", 0, "v1\n{}\n"),
]
CHECKPOINT_FILES = [
    {
        "site": "a",
        "query_name": query,
        "file_name": name,
        "modified_at": timestamp_at(seconds),
        "file_text": text,
    }
    for query, name, seconds, text in _CHECKPOINTS
]

_STATE_STORE_METRICS = {"store_name": "join", "rows_held": 5, "rows_dropped": 1}
_PROGRESS_REPORTS = [
    *[
        (
            "r1",
            0,
            0,
            10,
            {"total_ms": 10_000},
            [_STATE_STORE_METRICS, _STATE_STORE_METRICS],
        )
    ]
    * 2,
    ("r1", 5, 100.5, None, {"total_ms": 10_001}, [None, {"rows_held": None}]),
    ("r2", 4, 100, 7, None, None),
    ("r3", 5, 100, 7, {"total_ms": None}, []),
    ("r3", 6, HOUR_SECONDS, 3, {"total_ms": 0}, []),
]
BATCH_PROGRESS = [
    {
        "site": "a",
        "query_name": "bronze",
        "run_id": run_id,
        "batch_id": batch_id,
        "started_at": timestamp_at(seconds),
    }
    | {"input_rows": input_rows, "durations": durations, "state_stores": state_stores}
    for run_id, batch_id, seconds, input_rows, durations, state_stores in _PROGRESS_REPORTS
]

_PARTITION_DIR = "/lake/a/bronze/event_date=2026-03-22"
_FILES = {
    f"{_PARTITION_DIR}/sound.parquet": (134_217_729, b"PAR1"),
    f"{_PARTITION_DIR}/resized.parquet": (9, b"PAR1"),
    f"{_PARTITION_DIR}/unsized.parquet": (9, b"PAR1"),
    f"{_PARTITION_DIR}/cut.parquet": (3, None),
    f"{_PARTITION_DIR}/orphan.parquet": (9, b"PAR1"),
    f"{_PARTITION_DIR}/stub.parquet": (0, b""),
    f"{_PARTITION_DIR}/.sound.parquet.crc": (8, b"crc!"),
    f"{_PARTITION_DIR}/_temporary/deep.parquet": (9, b"PAR1"),
    "/lake/a/bronze/event_date=2026-02-30/odd.parquet": (9, b"PAR1"),
}
LAKE_FILES = [
    {
        "file_path": path,
        "size_bytes": size,
        "modified_at": timestamp_at(size),
        "tail_bytes": tail_bytes,
    }
    for path, (size, tail_bytes) in _FILES.items()
]
_COMMIT_LOG_ENTRIES = [
    json.dumps(
        {
            "path": f"file://{_PARTITION_DIR}/{name}.parquet",
            "size": size,
            "action": action,
        }
    )
    for name, size, action in (
        ("sound", 1, "add"),
        ("sound", 134_217_729, "add"),
        ("resized", 10, "add"),
        ("unsized", None, "add"),
        ("cut", 9, "add"),
        ("gone", 9, "add"),
        ("orphan", 9, "delete"),
    )
]
COMMIT_FILES = [
    {
        "file_path": f"/lake/a/bronze/_spark_metadata/{n}",
        "modified_at": timestamp_at(0),
        "file_text": text,
    }
    for n, text in enumerate(
        [
            "\n".join(["v1", *_COMMIT_LOG_ENTRIES]),
            f"v1\n{_COMMIT_LOG_ENTRIES[1]}\n{_COMMIT_LOG_ENTRIES[2][:-9]}",
            "v1",
            None,
        ]
    )
]

TABLES = [
    (tables.BRONZE_ORDERS, BRONZE_ORDERS),
    (tables.SHIPPED_EVENTS, SHIPMENTS),
    (tables.ORDER_LOG, ORDER_LOG),
    (tables.SHIPMENT_LOG, SHIPMENT_LOG),
    (tables.DEAD_LETTERS, DEAD_LETTERS),
    (tables.ORDER_CSV_LINES, CSV_LINES),
    (tables.DRAFT_EVENTS, DRAFTS),
    (tables.OFFSET_SAMPLES, OFFSET_SAMPLES),
    (tables.CHECKPOINT_FILES, CHECKPOINT_FILES),
    (tables.BATCH_PROGRESS, BATCH_PROGRESS),
    (tables.LAKE_FILES, LAKE_FILES),
    (tables.COMMIT_FILES, COMMIT_FILES),
]
