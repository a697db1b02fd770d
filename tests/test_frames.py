"""Tests for the wire format, checked against a byte-level reference encoder and decoder. Corrupt frames are synthetic."""

import io
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ordermill.functions import avro
from ordermill.functions.frames import extract_schema_id, classify_header
from ordermill.model.events import DATE_FIELDS, ORDER_EVENT, EventSchema
from ordermill.model.tables import BRONZE_ORDERS, ORDER_LOG
from ordermill.operators.events import inspect_log
from ordermill.queries.ingest import encode_order_frames
from tests.builders import (
    encode_frame,
    make_log_records,
    order,
    read_input_rows,
    table,
    encode_varint,
)
from tests.compare import assert_rows_equal, collect_records

READING_SCHEMA = EventSchema(
    77,
    {
        "place": "string",
        "count": "int",
        "serial": "long",
        "level": "double",
        "note": "string",
    },
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
}

reading_strategy = st.fixed_dictionaries(
    {
        "place": st.text(max_size=200),
        "count": st.integers(-(2**31), 2**31 - 1),
        "serial": st.integers(-(2**63), 2**63 - 1),
        "level": st.floats(allow_nan=False),
        "note": st.text(max_size=3),
    }
)


def read_exactly(stream, size):
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise ValueError("past the end")
    return stream.read(size)


def read_varint(stream, bits):
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = read_exactly(stream, 1)
        zigzag += byte % 128 << shift
        if byte < 128 and zigzag < 2**bits:
            return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
        if byte < 128:
            break
    raise ValueError("too large")


def reference_decode(body):
    stream = io.BytesIO(body)
    readers = {
        "string": lambda: read_exactly(stream, read_varint(stream, 64)).decode(),
        "int": lambda: read_varint(stream, 32),
        "long": lambda: read_varint(stream, 64),
        "double": lambda: struct.unpack("<d", read_exactly(stream, 8))[0],
    }
    try:
        return {
            name: readers[field_type]()
            for name, field_type in READING_SCHEMA.fields.items()
        }
    except ValueError:
        return None


def decode(bodies):
    # Slice the array so it has a nonzero buffer offset, like the batches of a large partition.
    sliced = pa.array([b"skipped", *bodies], pa.binary())[1:]
    return avro.decode_records(
        sliced, READING_SCHEMA.fields, list(READING_SCHEMA.fields)
    ).to_pylist()


@st.composite
def damaged_bodies(draw):
    body = encode_frame(draw(reading_strategy), READING_SCHEMA)[5:]
    splice_index = draw(st.integers(0, len(body)))
    return (
        body[:splice_index]
        + draw(st.binary(max_size=12))
        + body[splice_index + draw(st.integers(0, 12)) :]
    )


@settings(deadline=None)
@given(st.lists(reading_strategy))
def test_encoding_is_minimal_and_round_trips(events):
    columns = [
        pa.array([e[name] for e in events], ARROW_TYPES[field_type])
        for name, field_type in READING_SCHEMA.fields.items()
    ]
    bodies = avro.encode_records(
        columns, list(READING_SCHEMA.fields.values())
    ).to_pylist()
    assert bodies == [encode_frame(event, READING_SCHEMA)[5:] for event in events]
    assert decode(bodies) == events


@settings(deadline=None, max_examples=300)
@given(st.lists(damaged_bodies() | st.binary(max_size=30)))
def test_corrupt_body_does_not_affect_other_records_in_batch(bodies):
    assert repr(decode(bodies)) == repr([reference_decode(body) for body in bodies])


@pytest.mark.parametrize(
    "body",
    [
        None,
        encode_varint(-1) + bytes(20),
        encode_varint(2**62) + bytes(20),
        encode_varint(0) + encode_varint(2**31) + bytes(20),
        encode_varint(0) + encode_varint(0) + encode_varint(2**63) + bytes(20),
        encode_varint(3) + b"\xed\xa0\x80" + bytes(20),
    ],
    ids=[
        "null",
        "negative length",
        "huge length",
        "int overflow",
        "long overflow",
        "surrogate",
    ],
)
def test_record_with_unreadable_field_decodes_to_null(body):
    assert decode([body]) == [None]


def test_decodes_custom_flat_avro_schema(spark):
    avsc = {
        "type": "record",
        "fields": [
            {"name": name, "type": field_type}
            for name, field_type in READING_SCHEMA.fields.items()
        ],
    }
    event = {"place": "pier", "count": -3, "serial": 2**40, "level": 0.5, "note": ""}
    log_df = table(
        spark, ORDER_LOG, make_log_records(encode_frame(event, READING_SCHEMA), order())
    )
    decoded_df = inspect_log(
        log_df, EventSchema.from_avro(77, json.dumps(avsc))
    ).select("decoded", *READING_SCHEMA.fields)
    assert_rows_equal(decoded_df, [(True, *event.values()), (False, *[None] * 5)])


def test_rejects_schema_with_optional_fields():
    with pytest.raises(ValueError, match="note"):
        EventSchema(1, {"note": ["null", "string"]})


def test_classifies_headers_without_reading_body(spark):
    log_df = table(
        spark,
        ORDER_LOG,
        make_log_records(None, b"\x00\x01", b"\x01" * 9, b"\x00" + b"\xff" * 4),
    )
    classified_df = log_df.select(
        classify_header(col("msg_value")), extract_schema_id(col("msg_value"))
    )
    assert_rows_equal(
        classified_df,
        [
            ("null_value", None),
            ("short", None),
            ("bad_magic", None),
            ("framed", 2**32 - 1),
        ],
    )


def test_republished_frames_match_reference_encoder(spark, data):
    complete_rows = (
        row for row in read_input_rows(data, BRONZE_ORDERS) if None not in row.values()
    )
    events = (
        row | {name: str(row[name]) for name in DATE_FIELDS} for row in complete_rows
    )
    expected = {
        (e["event_id"], str(e["order_id"]).encode(), encode_frame(e, ORDER_EVENT))
        for e in events
    }
    assert_rows_equal(collect_records(encode_order_frames(spark, data)), expected)
