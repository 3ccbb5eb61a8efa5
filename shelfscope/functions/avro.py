"""Encode and decode listing topic messages: schemaless Avro records whose fields are all ``["null", "string"]``.

Each field is either byte 0 (null) or byte 2 followed by a length and that many UTF-8 bytes. The length is a zigzag
varint: doubled, then written in 7-bit groups, least significant first. This module does not require ``spark-avro``.
Unlike ``from_avro``, the decoder rejects values with trailing bytes or invalid UTF-8.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    lit,
    octet_length,
    shiftright,
    unhex,
    when,
)

from shelfscope.functions.binding import ColumnOrName

_NULL_TAG = 0
_STRING_TAG = 2
_MAX_LENGTH_BYTES = 5
_CONTINUATION_BIT = 0x80


def _length_prefix(zigzag: Column, remaining_bytes: int = _MAX_LENGTH_BYTES) -> Column:
    last_byte = unhex(F.hex(zigzag))
    if remaining_bytes == 1:
        return last_byte
    high_bytes = _length_prefix(shiftright(zigzag, 7), remaining_bytes - 1)
    return when(zigzag < _CONTINUATION_BIT, last_byte).otherwise(
        concat(unhex(F.hex(zigzag % _CONTINUATION_BIT + _CONTINUATION_BIT)), high_bytes)
    )


def encode_record(fields: ColumnOrName) -> Column:
    """Encode an array of string fields as a binary Avro record."""

    def append_field(acc: Column, field: Column) -> Column:
        prefix = _length_prefix(octet_length(field).cast("long") * 2)
        encoded_field = concat(lit(bytes([_STRING_TAG])), prefix, field.cast("binary"))
        return concat(
            acc, when(field.isNull(), lit(bytes([_NULL_TAG]))).otherwise(encoded_field)
        )

    return aggregate(fields, lit(b""), append_field)


def _read_lengths(
    raw_bytes: np.ndarray, position: np.ndarray, active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each ``active`` position. Return the lengths (-1 if malformed) and the next positions."""
    zigzag = np.zeros(len(position), np.int64)
    for byte_index in range(_MAX_LENGTH_BYTES):
        if active.any():
            byte = np.where(active, raw_bytes.take(position, mode="clip"), 0).astype(
                np.int64
            )
            zigzag |= byte % _CONTINUATION_BIT << 7 * byte_index
            position = position + active
            active = byte >= _CONTINUATION_BIT
    return np.where(active | (zigzag % 2 == 1), -1, zigzag // 2), position


def _find_invalid_utf8(values: pa.Array, offset: int = 0) -> list[int]:
    """Return the indexes of invalid UTF-8 values. Arrow only validates whole arrays, so failing arrays are bisected."""
    try:
        values.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(values) // 2
        return (
            _find_invalid_utf8(values[:mid], offset)
            + _find_invalid_utf8(values[mid:], offset + mid)
            if mid
            else [offset]
        )
    return []


def _decode_batch(values: pa.Array, field_count: int) -> pa.Array:
    """Decode a batch by locating each field in all records at once, then slicing the values from the data buffer."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    raw_bytes = np.append(np.frombuffer(data, np.uint8), np.uint8(_CONTINUATION_BIT))
    position, end = offsets[:-1], offsets[1:]
    valid = np.ones(len(values), bool)
    present = np.empty((len(values), field_count), bool)
    bounds = np.empty((len(values), field_count, 2), np.int64)
    for field_index in range(field_count):
        tag = raw_bytes.take(position, mode="clip")
        present[:, field_index] = tag == _STRING_TAG
        length, start = _read_lengths(raw_bytes, position + 1, present[:, field_index])
        valid &= (
            (present[:, field_index] | (tag == _NULL_TAG))
            & (length >= 0)
            & (start + length <= end)
        )
        position = np.where(valid, start + length, end)
        bounds[:, field_index, 0], bounds[:, field_index, 1] = (
            np.where(valid, start, end),
            position,
        )
    valid &= position == end

    # Using the bounds as Arrow offsets puts field values at even indexes and the bytes between them at odd indexes.
    slices = pa.Array.from_buffers(
        pa.large_binary(), max(bounds.size - 1, 0), [None, pa.py_buffer(bounds), data]
    )

    def take_fields() -> pa.Array:
        return slices.take(
            pa.array(
                np.arange(0, bounds.size, 2), mask=~(present & valid[:, None]).ravel()
            )
        )

    valid[[index // field_count for index in _find_invalid_utf8(take_fields())]] = False
    list_offsets = np.arange(0, present.size + 1, field_count, dtype=np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, take_fields().cast(pa.string()), mask=pa.array(~valid)
    )


def decode_record(value: ColumnOrName, field_count: int) -> Column:
    """Decode an Avro record into an array of strings. Return null unless the input is exactly one valid record.

    Each field's offset depends on all preceding fields. Spark can only run such a loop in interpreted mode, which is
    over ten times slower than this vectorized UDF. The UDF is pickled by value, so executors do not need this package
    installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @arrow_udf("array<string>")
    def decode_avro(values: pa.Array) -> pa.Array:
        return _decode_batch(values, field_count)

    return decode_avro(value)
