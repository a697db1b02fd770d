"""Wire format for log message values: a five-byte header with the schema id, followed by an Avro body."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from ordermill.functions import avro
from ordermill.functions.columns import first_match
from ordermill.model.events import EventSchema

HEADER_BYTES = 5

# Pickle the Avro kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro)


def has_header(value: Column, schema: EventSchema) -> Column:
    """Return whether the value starts with the exact header of ``schema``."""
    return substring(value, 1, HEADER_BYTES) == lit(schema.header)


def frame_body(value: Column) -> Column:
    """Return the bytes after the header, or empty bytes if the value is no longer than a header."""
    return substr(value, lit(HEADER_BYTES + 1))


def classify_header(value: Column) -> Column:
    """Return ``framed`` if the value has a well-formed header for any schema, otherwise an error code."""
    error_rules = [
        ("null_value", value.isNull()),
        ("short", length(value) < HEADER_BYTES),
        ("bad_magic", substring(value, 1, 1) != lit(b"\x00")),
    ]
    return first_match(error_rules).otherwise("framed")


def extract_schema_id(value: Column) -> Column:
    """Return the schema id from the header, or null if there is no valid header."""
    schema_id = conv(F.hex(substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "bigint"
    )
    return when(classify_header(value) == "framed", schema_id)


def decode_frame(
    value: Column, schema: EventSchema, keep: Iterable[str] | None = None
) -> Column:
    """Decode a frame into an event struct, or null if the header does not match or the body is malformed.

    The entire body is always validated. ``keep`` only selects which fields are returned to Spark.
    """
    fields = dict(schema.fields)
    names = list(fields if keep is None else keep)

    @arrow_udf(", ".join(f"`{name}` {fields[name]}" for name in names))
    def decode_avro(bodies: pa.Array) -> pa.Array:
        return avro.decode_records(bodies, fields, names)

    return decode_avro(when(has_header(value, schema), frame_body(value)))


def encode_frame(schema: EventSchema) -> Column:
    """Encode the columns matching the schema's field names as a frame, or null if any of them is null."""
    data_types = list(schema.fields.values())

    @arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        return avro.encode_records(columns, data_types)

    typed_columns = [
        col(name).cast(data_type) for name, data_type in schema.fields.items()
    ]
    return concat(lit(schema.header), encode_avro(*typed_columns))


def encode_message_key(order_id: Column) -> Column:
    """Encode the order id as a UTF-8 message key."""
    return order_id.cast("string").cast("binary")


def decode_message_key(key: Column) -> Column:
    """Decode a message key to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(key.cast("string"))
