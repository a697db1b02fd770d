"""Vectorized Avro encoding and decoding of flat records, one field at a time across an Arrow batch.

Spark's own Avro functions require a package that is not bundled with Spark, and they accept invalid
UTF-8. These kernels depend only on NumPy and Arrow, and flag malformed records individually.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VARINT_BYTES = 10


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_utf8(raw: bytes) -> bool:
    return raw.decode(errors="ignore").encode() == raw


class _BatchReader:
    """Avro reader with one cursor per record. Malformed records are flagged and never read past their end."""

    def __init__(self, bodies: pa.Array) -> None:
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        # Pad the buffer so that reading a double at the very end stays in bounds.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.position, self.end = bounds[:-1], bounds[1:]
        self.sound = bodies.is_valid().to_numpy(zero_copy_only=False)

    def _advance(self, size: np.ndarray | int) -> np.ndarray:
        start = self.position
        self.sound = self.sound & (size >= 0) & (size <= self.end - start)
        self.position = start + np.where(self.sound, size, 0)
        return start

    def read_long(self) -> np.ndarray:
        first_byte = self.data[self._advance(1)]
        zigzag = (first_byte & 0x7F).astype(np.uint64)
        active_rows = np.flatnonzero(self.sound & (first_byte >= 0x80))
        for index in range(1, _MAX_VARINT_BYTES):
            if not active_rows.size:
                break
            byte = self.data[self.position[active_rows]]
            is_valid = self.position[active_rows] < self.end[active_rows]
            if index == _MAX_VARINT_BYTES - 1:
                is_valid &= byte <= 1
            self.sound[active_rows] = is_valid
            self.position[active_rows] += is_valid
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * index
            )
            active_rows = active_rows[is_valid & (byte >= 0x80)]
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def read_int(self) -> np.ndarray:
        int64_values = self.read_long()
        int32_values = int64_values.astype(np.int32)
        self.sound &= int32_values == int64_values
        return int32_values

    def read_double(self) -> np.ndarray:
        unaligned_doubles = np.ndarray(
            len(self.data) - 7, "<f8", buffer=self.data, strides=(1,)
        )
        return unaligned_doubles[self._advance(8)]

    def read_string(self) -> pa.Array:
        start = self._advance(self.read_long())
        bounds = np.append(np.column_stack([start, self.position]), len(self.data))
        strings_and_gaps = _to_binary_array(bounds, self.data)
        raw = strings_and_gaps.take(np.arange(0, len(strings_and_gaps), 2))
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            non_ascii = raw.filter(
                pc.invert(pc.string_is_ascii(raw.view(pa.large_string())))
            ).unique()
            is_invalid_utf8 = pc.is_in(
                raw,
                non_ascii.filter(
                    [not _is_utf8(value) for value in non_ascii.to_pylist()]
                ),
            )
            self.sound &= ~is_invalid_utf8.to_numpy(zero_copy_only=False)
            return pc.if_else(is_invalid_utf8, None, raw).cast(pa.string())


def decode_records(
    bodies: pa.Array, fields: Mapping[str, str], keep: Sequence[str]
) -> pa.StructArray:
    """Decode each Avro body into a struct of the ``keep`` fields, or null if any of ``fields`` fails to decode."""
    batch_reader = _BatchReader(bodies)
    readers = {
        "string": batch_reader.read_string,
        "int": batch_reader.read_int,
        "long": batch_reader.read_long,
        "double": batch_reader.read_double,
    }
    values = {name: readers[data_type]() for name, data_type in fields.items()}
    return pa.StructArray.from_arrays(
        [values[name] for name in keep], keep, mask=pa.array(~batch_reader.sound)
    )


def _encode_varints(numbers: pa.Array) -> pa.Array:
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    remaining = zigzag[:, None] >> shifts
    byte_mask = (remaining > 0) | (shifts == 0)
    encoded = remaining.astype(np.uint8) | (remaining >= 0x80).astype(np.uint8) << 7
    return _to_binary_array(
        np.concatenate([[0], byte_mask.sum(axis=1).cumsum()]), encoded[byte_mask]
    )


def _encode_doubles(numbers: pa.Array) -> pa.Array:
    values = numbers.fill_null(0).to_numpy()
    canonical_values = np.where(np.isnan(values), np.nan, values).astype("<f8")
    return _to_binary_array(
        np.arange(len(values) + 1, dtype=np.int64) * 8, canonical_values
    )


def encode_records(columns: Sequence[pa.Array], data_types: Sequence[str]) -> pa.Array:
    """Encode each row of ``columns`` as an Avro body, or null if any field is null."""
    parts, all_non_null = [], pa.scalar(True)
    for values, data_type in zip(columns, data_types, strict=True):
        all_non_null = pc.and_(all_non_null, values.is_valid())
        if data_type == "string":
            parts += [
                _encode_varints(pc.binary_length(values)),
                values.cast(pa.large_binary()),
            ]
        else:
            parts.append(
                _encode_doubles(values)
                if data_type == "double"
                else _encode_varints(values)
            )
    bodies = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
    return pc.if_else(all_non_null, bodies, None).cast(pa.binary())
