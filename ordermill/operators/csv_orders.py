"""Parse lines of source CSV files into typed order events."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, reverse, struct

from ordermill.functions.columns import deterministic_uuid, first_match, once
from ordermill.functions.csv_text import (
    parse_finite_double,
    split_line,
    parse_us_date,
    parse_integer,
)
from ordermill.model.events import DATE_FIELDS, ORDER_EVENT
from ordermill.sources.workspace import materialize

ACCEPTED = "accepted"

# Maps each event field to its source CSV header, in event schema order.
CSV_HEADERS = {
    "order_id": "Order ID",
    "region": "Region",
    "country": "Country",
    "item_type": "Item Type",
    "sales_channel": "Sales Channel",
    "order_priority": "Order Priority",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "units_sold": "Units Sold",
    "unit_price": "Unit Price",
    "unit_cost": "Unit Cost",
    "total_revenue": "Total Revenue",
    "total_cost": "Total Cost",
    "total_profit": "Total Profit",
}


def _get_header_positions(lines: DataFrame) -> DataFrame:
    """Return each expected header's column index per file: the last occurrence if duplicated, null if missing."""
    headers = lines.filter("line_no = 1").select(
        "file_name", once(reverse(split_line("line_text"))).alias("reversed")
    )
    index_exprs = (
        f"int(size(reversed) - nullif(array_position(reversed, '{h}'), 0))"
        for h in CSV_HEADERS.values()
    )
    return headers.select(
        "file_name", expr(f"array({', '.join(index_exprs)})").alias("layout")
    )


def _parse_field(name: str, text: Column) -> Column:
    dtype = ORDER_EVENT.fields[name]
    if name in DATE_FIELDS:
        return parse_us_date(text).cast("string")
    if dtype == "double":
        return parse_finite_double(text)
    return text if dtype == "string" else parse_integer(text, dtype)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line, adding its typed fields, ``msg_key`` and validation ``outcome``.

    Headers are joined to the lines rather than read with each file, so large files are parsed in parallel. They are
    materialized first; if Spark then finds them small enough to broadcast, the lines are not shuffled.
    """
    fields_sql = ", ".join(
        f"get(fields, layout[{index}]) AS {name}"
        for index, name in enumerate(CSV_HEADERS)
    )
    typed_fields = struct(
        *(_parse_field(name, col(f"texts.{name}")).alias(name) for name in CSV_HEADERS)
    )
    error_checks = [("blank", col("line_text") == "")]
    for name in CSV_HEADERS:
        error_checks.append((f"missing_field:{name}", isnull(f"texts.{name}")))
        error_checks.append((f"type_mismatch:{name}", isnull(f"typed.{name}")))
    return (
        lines.filter("line_no > 1")
        .join(
            materialize(_get_header_positions(lines), "csv-layouts"),
            "file_name",
            "left",
        )
        .withColumn("fields", once(split_line("line_text")))
        .withColumn("texts", once(expr(f"struct({fields_sql})")))
        .withColumn("typed", once(typed_fields))
        .select(
            *lines.columns,
            first_match(error_checks).otherwise(ACCEPTED).alias("outcome"),
            col("texts.order_id").cast("binary").alias("msg_key"),
            "typed.*",
        )
    )


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Summarize :func:`parse_lines` output with the line count and first line number per file and outcome."""
    return parsed.groupBy("file_name", "outcome").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def to_events(accepted: DataFrame, run_id: str, published_at: datetime) -> DataFrame:
    """Add ``event_id`` and ``event_time`` columns to accepted lines.

    Ids are deterministic per run, file and line: task retries produce the same ids, while a new run gets new ones.
    """
    event_time = published_at.astimezone(timezone.utc).isoformat(
        timespec="microseconds"
    )
    event_id = deterministic_uuid(lit(run_id), col("line_no"), col("file_name"))
    return accepted.withColumns({"event_id": event_id, "event_time": lit(event_time)})
