"""Shared SQL fragments for the DuckDB reference queries.

The reference SQL favors simplicity over scalability and shares no logic with the Spark code. Tests compare
the results of the two. It expects the tables to be registered as views and the session time zone to be UTC.
Uppercase constants are common table expressions (CTEs) unless noted otherwise.
"""

from __future__ import annotations

from ordermill.model.events import ORDER_EVENT, REGIONS, SHIPPED_EVENT, EventSchema
from ordermill.model.tables import MARTS

_DATE_PATTERN = r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

# SQL expressions and comma-separated lists.
NOW = "TIMESTAMPTZ '2026-03-22 22:00:00+00'"
KNOWN_REGIONS = ", ".join(f"'{region}'" for region in REGIONS)
EVENT_FIELDS = ", ".join(ORDER_EVENT.fields)


def parse_timestamp(expr: str) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"


def parse_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}') THEN try_cast({expr} AS DATE) END"


def cast_amount(expr: str) -> str:
    return f"try_cast({expr}::VARCHAR AS DECIMAL(18,2))"


def total(expr: str, precision: int = 18) -> str:
    return f"try_cast(sum({cast_amount(expr)}) AS DECIMAL({precision},2))"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch(date_trunc('second', {end})) - epoch(date_trunc('second', {start})))::BIGINT"


def build_decode_ctes(name: str, source: str, schema: EventSchema) -> str:
    """Build a chain of CTEs ending in ``name``, which holds the decodable rows of ``source``, one column per field.

    ``rest`` is the unparsed remainder of the payload in hex. Each field consumes its bytes from the start of it.
    """
    steps = [
        f"SELECT *, hex(msg_value)[11:] AS rest FROM {source} WHERE hex(msg_value)[:10] = '{schema.header.hex()}'"
    ]

    def add_step(columns: str, condition: str = "true") -> None:
        steps.append(f"SELECT {columns} FROM {name}_{len(steps) - 1} WHERE {condition}")

    for field, field_type in schema.fields.items():
        if field_type == "double":
            big_endian = " || ".join(
                f"rest[{pos}:{pos + 1}]" for pos in range(15, 0, -2)
            )
            add_step(
                f"*, ('0x' || {big_endian})::UBIGINT::HUGEINT AS bits",
                "length(rest) >= 16",
            )
            exponent = "((bits >> 52) % 2048)::INT"
            fraction = f"(bits % {1 << 52})::DOUBLE"
            add_step(
                f"""* EXCLUDE (bits) REPLACE (rest[17:] AS rest), if(bits >> 63 = 1, -1, 1) * CASE {exponent}
                WHEN 2047 THEN if({fraction} = 0, 'inf', 'nan')::DOUBLE
                WHEN 0 THEN {fraction} * pow(2, -1074)
                ELSE (1 + {fraction} / {1 << 52}) * pow(2, {exponent} - 1023) END AS {field}"""
            )
            continue
        add_step("*, regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS digits")
        varint_groups = "[(('0x' || digits[2*i+1:2*i+2])::INT % 128)::HUGEINT << (7*i) FOR i IN range(length(digits) // 2)]"
        add_step(
            f"* EXCLUDE (digits) REPLACE (rest[length(digits) + 1:] AS rest), list_sum({varint_groups}) AS zigzag",
            "digits != ''",
        )
        add_step(
            "* EXCLUDE (zigzag), try_cast(if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) "
            f"AS {'BIGINT' if field_type == 'long' else 'INT'}) AS n"
        )
        if field_type == "string":
            add_step(
                f"* EXCLUDE (n) REPLACE (rest[2*n+1:] AS rest), try(decode(unhex(left(rest, 2*n)))) AS {field}",
                "n BETWEEN 0 AND length(rest) // 2",
            )
        else:
            add_step(f"* RENAME (n AS {field})")
    all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in schema.fields)
    ctes = [
        f"{name}_{index} AS MATERIALIZED ({select})"
        for index, select in enumerate(steps)
    ]
    return ",\n".join(
        [
            *ctes,
            f"{name} AS (SELECT * EXCLUDE (rest) FROM {name}_{len(steps) - 1} WHERE {all_not_null})",
        ]
    )


# WHEN branches of the CASE expression that returns an order's rejection reason.
VALUE_VALIDATION_CASES = """
    WHEN units_sold < 0 THEN 'negative_value:units_sold'
    WHEN unit_price < 0 THEN 'negative_value:unit_price'
    WHEN total_revenue < 0 THEN 'negative_value:total_revenue'
    WHEN units_sold > 100000 OR unit_price > 10000 OR total_revenue > 100000000 THEN 'extreme_outlier_numeric'
    WHEN abs(total_revenue - units_sold * unit_price) > 0.01 * abs(units_sold * unit_price) + 0.01
        THEN 'revenue_quantity_mismatch'
    WHEN order_date > ship_date THEN 'invalid_date_order'"""

DECODED_ORDERS = build_decode_ctes("decoded_orders", "order_log", ORDER_EVENT)

VALIDATED_ORDERS = f"""{DECODED_ORDERS},
gated AS (
    SELECT l.*, {EVENT_FIELDS}, {parse_timestamp("event_time")} AS event_ts,
        CASE WHEN event_id IS NULL THEN 'malformed_bytes' {VALUE_VALIDATION_CASES}
            WHEN event_ts IS NULL THEN 'invalid_timestamp' END AS dlq_reason
    FROM order_log l LEFT JOIN decoded_orders USING (log_partition, log_offset)),
valid AS (
    SELECT * REPLACE ({parse_date("order_date")} AS order_date, {parse_date("ship_date")} AS ship_date),
        event_ts::DATE AS event_date
    FROM gated WHERE dlq_reason IS NULL)"""

# ``delivered`` flags the orders that arrive late when the log is replayed in hourly batches.
DELIVERED_ORDERS = f"""{VALIDATED_ORDERS},
delivered AS (
    SELECT *, coalesce(date_trunc('minute', event_ts) + INTERVAL 2 MINUTE <= max(event_ts) OVER (
        ORDER BY date_trunc('hour', log_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), false) AS late
    FROM valid)"""

LOGGED_SHIPMENTS = f"""{build_decode_ctes("decoded_shipments", "shipment_log", SHIPPED_EVENT)},
logged_shipments AS (SELECT *, {parse_timestamp("shipped_at")} AS shipped_ts FROM decoded_shipments)"""

SHIPPED_IN_TIME = "s.shipped_ts BETWEEN o.event_ts AND o.event_ts + INTERVAL 2 MINUTE"
FULFILLMENT_SECONDS = seconds_between("event_ts", "shipped_ts")

LOGGED_FACTS = f"""{VALIDATED_ORDERS}, {LOGGED_SHIPMENTS},
facts AS (
    SELECT event_date, region, sales_channel, {FULFILLMENT_SECONDS} AS fulfillment_seconds
    FROM valid o JOIN logged_shipments s ON s.placed_event_id = o.event_id AND {SHIPPED_IN_TIME})"""

SHIPPED = f"shipped AS (SELECT *, {parse_timestamp('shipped_at')} AS shipped_ts FROM shipped_events)"

EVENTS = "events AS (SELECT DISTINCT ON (event_id) * FROM bronze_orders)"

FACTS = f"""{SHIPPED},
facts AS (
    SELECT placed_event_id, s.event_id AS shipped_event_id, event_date, region, sales_channel,
        {FULFILLMENT_SECONDS} AS fulfillment_seconds
    FROM bronze_orders o JOIN shipped s ON s.placed_event_id = o.event_id AND {SHIPPED_IN_TIME})"""

REVALIDATED_ORDERS = f"""regated AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_field:order_id'
        WHEN region IS NULL THEN 'null_field:region'
        WHEN units_sold IS NULL THEN 'null_field:units_sold'
        WHEN unit_price IS NULL THEN 'null_field:unit_price'
        WHEN total_revenue IS NULL THEN 'null_field:total_revenue' {VALUE_VALIDATION_CASES} END AS reason
    FROM bronze_orders)"""

# ``combined`` unions bronze with the logged orders not yet in it, which are flagged ``is_new``.
BRONZE_AND_NEW = f"""{VALIDATED_ORDERS},
combined AS (
    SELECT *, false AS is_new FROM bronze_orders
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM valid ANTI JOIN bronze_orders USING (event_id))"""


def minute_totals(source: str, *extra_columns: str) -> str:
    """Build a SELECT that aggregates the orders in ``source`` into the live table's per-minute totals."""
    return f"""
    SELECT date_trunc('minute', event_ts) AS window_start,
        date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end, region, sales_channel,
        {", ".join(["count(*) AS order_count", f"{total('total_revenue', 15)} AS revenue", *extra_columns])}
    FROM {source} WHERE region IS NOT NULL AND sales_channel IS NOT NULL GROUP BY ALL"""


LIVE_TOTALS = f"live AS ({minute_totals('bronze_orders')})"

# Aggregate expressions shared by the regional sales and top items marts.
SALES_MEASURES = f"""count(*) AS order_count, sum(units_sold)::BIGINT AS total_units_sold,
    {total("total_revenue")} AS total_revenue, {total("total_profit")} AS total_profit"""


def _rounded_ratio(dividend: str, divisor: str) -> str:
    """Build an expression that divides two integers and rounds to the nearest integer, with ties away from zero."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"sign({dividend}) * sign({divisor}) * ({magnitude})"


_MARGIN = _rounded_ratio(
    "(total_profit * 100::HUGEINT)::HUGEINT * 100000",
    "(total_revenue * 100::HUGEINT)::HUGEINT",
)
_ORDER_VALUE = _rounded_ratio("(total_revenue * 100::HUGEINT)::HUGEINT", "order_count")

BUILT_MARTS = f"""{FACTS},
regional_sales AS (SELECT event_date, region, country, {SALES_MEASURES} FROM bronze_orders GROUP BY ALL),
top_items AS (SELECT event_date, item_type, {SALES_MEASURES} FROM bronze_orders GROUP BY ALL),
fulfillment_time AS (
    SELECT event_date, region, sales_channel, avg(fulfillment_seconds) AS avg_fulfillment_seconds,
        min(fulfillment_seconds) AS min_fulfillment_seconds, max(fulfillment_seconds) AS max_fulfillment_seconds,
        count(*) AS order_count
    FROM facts GROUP BY ALL),
profit_margin AS (
    SELECT *, try_cast(({_MARGIN})::DECIMAL(30,0) * 0.001 AS DECIMAL(6,3)) AS profit_margin_pct
    FROM (
        SELECT event_date, item_type, sales_channel, {total("total_revenue")} AS total_revenue,
            {total("total_cost")} AS total_cost, {total("total_profit")} AS total_profit
        FROM bronze_orders GROUP BY ALL)),
channel_performance AS (
    SELECT *, (({_ORDER_VALUE})::DECIMAL(30,0) * 0.01)::DECIMAL(18,2) AS avg_order_value
    FROM (
        SELECT event_date, sales_channel, order_priority, count(*) AS order_count,
            {total("total_revenue")} AS total_revenue
        FROM bronze_orders GROUP BY ALL))"""

# ``mart_rows`` unions all marts, adding the ``mart`` name and a ``null_key`` flag to each row.
ALL_MART_ROWS = f"""{BUILT_MARTS},
mart_names AS (SELECT unnest({[mart.name for mart in MARTS]}) AS mart),
mart_rows AS ({
    " UNION ALL BY NAME ".join(
        f"SELECT '{mart.name}' AS mart, {' OR '.join(f'{key} IS NULL' for key in mart.key)} AS null_key, * "
        f"FROM {mart.name}"
        for mart in MARTS
    )
})"""

_ENVELOPE_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"

# ``firsts`` holds the earliest parseable dead letter per source record, with the raw payload as ``msg_value``.
PARSED_DEAD_LETTERS = f"""
objects AS (SELECT log_partition, log_offset, try_cast(msg_value AS JSON) AS j FROM dead_letters),
envelopes AS (
    SELECT log_partition, log_offset,
        if(json_type(j, 'dlq_reason') = 'VARCHAR', j ->> 'dlq_reason', NULL) AS dlq_reason,
        if(json_type(j, 'source_topic') = 'VARCHAR', j ->> 'source_topic', NULL) AS source_topic,
        try_cast(if(json_type(j, 'source_partition') LIKE '%INT', j ->> 'source_partition', NULL) AS INT)
            AS source_partition,
        try_cast(if(json_type(j, 'source_offset') LIKE '%INT', j ->> 'source_offset', NULL) AS BIGINT)
            AS source_offset,
        try_cast(regexp_extract(j ->> 'kafka_timestamp', '^{_ENVELOPE_TIME_PATTERN}$') AS TIMESTAMP) AS kafka_timestamp,
        try_cast(regexp_extract(j ->> 'failed_at', '^{_ENVELOPE_TIME_PATTERN}$') AS TIMESTAMP) AS failed_at,
        try(from_base64(translate(j ->> 'raw_value_base64', chr(13) || chr(10), ''))) AS msg_value
    FROM objects),
readable AS (SELECT * FROM envelopes WHERE COLUMNS(* EXCLUDE (msg_value)) IS NOT NULL),
firsts AS (
    SELECT *, count(*) OVER record AS letters FROM readable
    WINDOW record AS (PARTITION BY source_topic, source_partition, source_offset)
    QUALIFY row_number() OVER (record ORDER BY failed_at, log_partition, log_offset) = 1)"""

COMBINED_LOGS = """records AS (
    SELECT *, date_trunc('hour', log_ts) AS hour
    FROM (SELECT 'orders' AS topic, * FROM order_log UNION ALL SELECT 'order_shipped', * FROM shipment_log))"""
