"""Tests for CSV-to-event ingestion, checked against a line-by-line standard library parser."""

import csv
import re
import uuid
from collections import defaultdict
from datetime import datetime
from math import isfinite

from pyspark import TaskContext

from ordermill.model.events import DATE_FIELDS, ORDER_EVENT
from ordermill.model.tables import ORDER_CSV_LINES, ORDER_LOG
from ordermill.operators.csv_orders import CSV_HEADERS
from ordermill.plans.publishing import publish_csv
from ordermill.queries.ingest import csv_load_report, publish_csv_orders
from ordermill.session import map_concurrently
from ordermill.sources.listings import read_csv_lines
from ordermill.sources.logs import FileLog
from tests import awkward
from tests.builders import deliver, encode_frame, record, read_input_rows, table
from tests.compare import assert_rows_equal, collect_records


def parse_field(name, text):
    """Parse a CSV field into its schema type, raising ``ValueError`` if it is invalid."""
    field_type = ORDER_EVENT.fields[name]
    if name in DATE_FIELDS:
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            return str(datetime.strptime(text, "%m/%d/%Y").date())
    elif field_type == "string":
        return text
    elif field_type == "double":
        if re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ) and isfinite(float(text)):
            return float(text)
    elif re.fullmatch(r" *[+-]?[0-9]+ *", text):
        bound = 2**31 if field_type == "int" else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    raise ValueError(text)


def parse_line(header, line):
    """Parse a CSV line and return its outcome, message key and field values."""
    if not line:
        return "blank", None, None
    columns, fields = (next(csv.reader([text])) for text in (header, line))
    indexes = {column: index for index, column in enumerate(columns)}
    values = []
    for name, column in CSV_HEADERS.items():
        if indexes.get(column, len(fields)) >= len(fields):
            return f"missing_field:{name}", None, None
        try:
            values.append(parse_field(name, fields[indexes[column]]))
        except ValueError:
            return f"type_mismatch:{name}", None, None
    return "accepted", fields[indexes["Order ID"]].encode(), values


def parse_lines(rows):
    headers = {
        row["file_name"]: row["line_text"] for row in rows if row["line_no"] == 1
    }
    return [
        (
            row["file_name"],
            row["line_no"],
            *parse_line(headers.get(row["file_name"], ""), row["line_text"]),
        )
        for row in rows
        if row["line_no"] > 1
    ]


def test_load_report_groups_lines_by_first_error(spark, data):
    line_numbers = defaultdict(list)
    for file_name, line_no, outcome, _, _ in parse_lines(
        read_input_rows(data, ORDER_CSV_LINES)
    ):
        line_numbers[file_name, outcome].append(line_no)
    assert_rows_equal(
        csv_load_report(spark, data),
        [(*key, len(lines), min(lines)) for key, lines in line_numbers.items()],
    )


def test_accepted_lines_become_keyed_frames_with_unique_event_ids(spark, data):
    published_df = publish_csv_orders(spark, data)
    lines = parse_lines(read_input_rows(data, ORDER_CSV_LINES))
    expected = [
        (file_name, line_no, key, *values)
        for file_name, line_no, _, key, values in lines
        if values
    ]
    assert_rows_equal(
        published_df.select("file_name", "line_no", "msg_key", *CSV_HEADERS), expected
    )

    messages = collect_records(published_df)
    assert all(message["msg_value"] == encode_frame(message) for message in messages)
    assert all(
        datetime.fromisoformat(message["event_time"]).tzinfo for message in messages
    )
    assert len({uuid.UUID(message["event_id"]) for message in messages}) == len(
        messages
    )


def test_publishing_twice_appends_new_events_and_quarantines_rejected_lines(
    spark, store
):
    lines_df = table(spark, ORDER_CSV_LINES, awkward.CSV_LINES)
    log = FileLog(f"{store.root}/log", "orders")
    publish_csv(lines_df, log, store)
    result = publish_csv(lines_df, log, store)

    outcomes = [line[:3] for line in parse_lines(awkward.CSV_LINES)]
    rejected = [line for line in outcomes if line[2] != "accepted"]
    assert (result.sent_rows, result.refused_rows) == (
        len(outcomes) - len(rejected),
        len(rejected),
    )
    assert_rows_equal(result.refused.drop("line_text"), rejected)
    log_records = collect_records(log.read(spark))
    assert (
        len({(r["log_partition"], r["log_offset"]) for r in log_records})
        == 2 * result.sent_rows
    )
    assert len({r["msg_value"] for r in log_records}) == 2 * result.sent_rows


def make_skewed_messages(spark, start, stop):
    """Build a DataFrame of messages in which one third share the same key."""
    ids_df = spark.range(start, stop, numPartitions=3)
    return ids_df.selectExpr(
        "binary(string(IF(id % 3 = 0, 0, id))) msg_key", "binary(string(id)) msg_value"
    )


def assert_logged_once_by_key_without_gaps(log_records, expected_count):
    assert sorted(int(row["msg_value"]) for row in log_records) == list(
        range(expected_count)
    )
    assert len({(row["msg_key"], row["log_partition"]) for row in log_records}) == len(
        {row["msg_key"] for row in log_records}
    )
    offsets_by_partition = defaultdict(list)
    for row in log_records:
        offsets_by_partition[row["log_partition"]].append(row["log_offset"])
    assert len(offsets_by_partition) > 1 and all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_task_retries_during_publish_do_not_lose_or_duplicate_messages(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    messages_df = make_skewed_messages(spark, 0, 45_000)
    log = FileLog(f"{tmp_path}/log", "orders")
    log.publish(messages_df.mapInArrow(fail_first_attempt, messages_df.schema))
    assert_logged_once_by_key_without_gaps(collect_records(log.read(spark)), 45_000)


def test_concurrent_publishers_get_unique_offsets(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log", "orders")
    map_concurrently(
        spark,
        lambda n: log.publish(make_skewed_messages(spark, 100 * n, 100 * n + 100)),
        range(4),
    )
    assert_logged_once_by_key_without_gaps(collect_records(log.read(spark)), 400)


def test_publish_continues_offsets_of_externally_written_log(spark, tmp_path):
    log = FileLog(
        deliver(tmp_path, ORDER_LOG, [record(b"old", offset=41)]),
        "orders",
        partitions=1,
    )
    log.publish(make_skewed_messages(spark, 0, 2))
    assert_rows_equal(log.read(spark).select("log_offset"), [(41,), (42,), (43,)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "large.csv": [f"line {n}" * (n % 3) for n in range(3000)] + ["end"],
        "small.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    actual = collect_records(read_csv_lines(session, str(tmp_path)))
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        [row | {"file_name": row["file_name"].rpartition("/")[2]} for row in actual],
        expected,
    )
