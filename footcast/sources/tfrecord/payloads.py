"""Vectorized conversion between serialized ``Example`` payloads and Arrow columns.

An example has five levels of nested protobuf messages: the example, its feature map, a map entry, the entry's
feature, and the feature's value list, which stores its values in one or more chunks.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footcast.sources.tfrecord.framing import (
    concat,
    to_fixed_width_binary,
    build_length_prefixes,
    get_bytes_and_offsets,
)
from footcast.sources.tfrecord.schema import Feature

# Protobuf wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5
_MAX_VARINT_BYTES = 10

# Per value type: the field number of its list in a feature, and the wire type of an unpacked value.
_LIST_FIELD = {"BYTES": 1, "FLOAT": 2, "INT": 3}
_UNPACKED_WIRE_TYPES = {"BYTES": _DELIMITED, "FLOAT": _FIXED32, "INT": _VARINT}


class _Fields(NamedTuple):
    """Protobuf fields at one nesting level, with their content offsets. ``parent`` indexes the enclosing level."""

    parent: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> _Fields:
        return self if mask.all() else self.take(np.flatnonzero(mask))

    def take(self, indices: np.ndarray) -> _Fields:
        return _Fields(*(column.take(indices) for column in self))

    def messages(self, *field_numbers: int) -> _Fields:
        return self.where(
            np.logical_or.reduce([self.tag == _tag(number) for number in field_numbers])
        )


def encode(batch: pa.RecordBatch, features: tuple[Feature, ...]) -> pa.Array:
    """Serialize each row as an ``Example`` payload."""
    parts = []
    for feature in features:
        values = _encode_values(batch[feature.column], feature)
        parts += [
            build_length_prefixes(values, partial(_encode_entry_header, feature)),
            values,
        ]
    return _wrap_as_first_field(concat(*parts))


def decode(payloads: pa.Array, features: tuple[Feature, ...]) -> list[pa.Array]:
    """Decode payloads into one column per feature.

    A value is null if the payload is malformed, or if the feature is missing or has the wrong type or length.
    """
    data, offsets = get_bytes_and_offsets(payloads)
    data = np.concatenate([data, np.zeros(2 * _MAX_VARINT_BYTES, np.uint8)])
    record_indices = np.arange(len(payloads))
    is_valid = np.ones(len(payloads), bool)

    def parse_children(messages: _Fields) -> _Fields:
        fields, error_offsets = _read_fields(data, messages)
        is_valid[np.searchsorted(offsets, error_offsets, side="right") - 1] = False
        return fields

    maps = parse_children(
        _Fields(record_indices, record_indices, offsets[:-1], offsets[1:])
    ).messages(1)
    entries = parse_children(maps).messages(1)
    entry_fields = parse_children(entries)
    names = entry_fields.messages(1)
    feature_messages = entry_fields.messages(2)
    lists = parse_children(feature_messages).messages(*_LIST_FIELD.values())
    chunks = parse_children(lists)
    # A truncated packed value invalidates the whole payload, even if its feature was not requested.
    list_tag = lists.tag[chunks.parent]
    size = chunks.end - chunks.start
    truncated_float = (list_tag == _tag(_LIST_FIELD["FLOAT"])) & (size % 4 != 0)
    truncated_int = (
        (list_tag == _tag(_LIST_FIELD["INT"]))
        & (size > 0)
        & (data[chunks.end - 1] > 0x7F)
    )
    is_valid[
        np.searchsorted(
            offsets,
            chunks.start[(chunks.tag == _tag(1)) & (truncated_float | truncated_int)],
            "right",
        )
        - 1
    ] = False

    requested_names = pa.array(
        [feature.name.encode() for feature in features], pa.large_binary()
    )
    entry_to_record = maps.parent[entries.parent]
    entry_to_feature = np.full(len(entries.start), -1, np.int32)
    names = names.take(np.argsort(names.start, kind="stable"))
    entry_to_feature[names.parent] = pc.index_in(
        _extract_field_contents(data, names), requested_names
    ).fill_null(-1)
    # Deduplicate map entries by name, keeping the last occurrence.
    last_start = np.zeros((len(payloads), len(features) + 1), np.int64)
    np.maximum.at(last_start, (entry_to_record, entry_to_feature), entries.start)
    entry_to_feature[entries.start < last_start[entry_to_record, entry_to_feature]] = -1

    chunk_to_entry = feature_messages.parent[lists.parent[chunks.parent]]
    chunk_to_feature = entry_to_feature[chunk_to_entry]
    chunks = chunks._replace(parent=entry_to_record[chunk_to_entry])
    columns = []
    for feature_index, feature in enumerate(features):
        indices = np.flatnonzero(chunk_to_feature == feature_index)
        indices = indices[list_tag[indices] == _tag(_LIST_FIELD[feature.value_type])]
        columns.append(
            _decode_values(
                data,
                chunks.take(indices[np.argsort(chunks.start[indices], kind="stable")]),
                feature,
                is_valid,
            )
        )
    return columns


def _tag(number: int, wire_type: int = _DELIMITED) -> int:
    return number << 3 | wire_type


def _read_fields(data: np.ndarray, messages: _Fields) -> tuple[_Fields, np.ndarray]:
    """Return the messages' fields and the offsets of malformed ones. Each iteration parses one field per message."""
    remaining = messages._replace(parent=np.arange(len(messages.start)))
    parsed = [remaining.take(remaining.parent[:0])]
    error_offsets = [remaining.start[:0]]
    while (remaining := remaining.where(remaining.start < remaining.end)).start.size:
        tag, tag_end = _read_varints(data, remaining.start)
        length, start = _read_varints(data, tag_end)
        end = start + np.minimum(length.view(np.uint64), len(data)).view(np.int64)
        if (non_delimited := np.flatnonzero(tag & 7 != _DELIMITED)).size:
            wire_type = tag[non_delimited] & 7
            varint_size = start[non_delimited] - tag_end[non_delimited]
            type_masks = [
                wire_type == _VARINT,
                wire_type == _FIXED32,
                wire_type == _FIXED64,
            ]
            start[non_delimited] = tag_end[non_delimited]
            end[non_delimited] = start[non_delimited] + np.select(
                type_masks, [varint_size, 4, 8], default=len(data)
            )
        is_valid = (end <= remaining.end) & (tag >= _tag(1, _VARINT))
        error_offsets.append(remaining.start[~is_valid])
        parsed.append(_Fields(remaining.parent, tag, start, end).where(is_valid))
        remaining = remaining._replace(start=end).where(is_valid)
    return _Fields(*map(np.concatenate, zip(*parsed))), np.concatenate(error_offsets)


def _read_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at ``offsets`` and return their values and exclusive end offsets."""
    digits = data.take(offsets)
    values = (digits & 0x7F).astype(np.int64)
    ends = offsets + 1
    pending = np.flatnonzero(digits > 0x7F)
    for byte_index in range(1, _MAX_VARINT_BYTES):
        if not pending.size:
            break
        digits = data[ends[pending]]
        values[pending] |= (digits & 0x7F).astype(np.int64) << (7 * byte_index)
        ends[pending] += 1
        pending = pending[digits > 0x7F]
    return values, ends


def _extract_field_contents(data: np.ndarray, fields: _Fields) -> pa.Array:
    """Extract the contents of fields sorted by offset, via an array that alternates between gaps and contents."""
    offsets = np.concatenate([[0], np.column_stack([fields.start, fields.end]).ravel()])
    slices = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return slices.take(np.arange(1, len(slices), 2))


def _decode_values(
    data: np.ndarray, chunks: _Fields, feature: Feature, is_valid: np.ndarray
) -> pa.Array:
    """Decode a feature's value chunks into a column. Each chunk's ``parent`` must be its record index."""
    chunks = chunks.where(
        (chunks.tag == _tag(1))
        | (chunks.tag == _tag(1, _UNPACKED_WIRE_TYPES[feature.value_type]))
    )
    chunks = chunks.where(is_valid[chunks.parent])

    values = _extract_field_contents(data, chunks)
    record_indices = chunks.parent
    packed, byte_offsets = get_bytes_and_offsets(values)
    if feature.value_type == "FLOAT":
        values = pa.array(packed.view("<f4"))
        record_indices = np.repeat(record_indices, np.diff(byte_offsets) // 4)
    elif feature.value_type == "INT":
        starts = np.flatnonzero(np.roll(packed, 1) <= 0x7F)
        values = pa.array(_read_varints(packed, starts)[0])
        record_indices = np.repeat(record_indices, np.diff(byte_offsets))[starts]
    else:
        values = values.cast(pa.binary())

    counts = np.bincount(record_indices, minlength=len(is_valid))
    null_mask = ~is_valid | (counts != feature.num_values)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if feature.num_values == 1:
        return values.take(pa.array(offsets[:-1], mask=null_mask))
    return pa.ListArray.from_arrays(offsets, values).take(
        pa.array(np.arange(len(is_valid)), mask=null_mask)
    )


def _encode_values(column: pa.Array, feature: Feature) -> pa.Array:
    """Encode each row as packed numbers or, for a bytes feature, as the full body of a ``BytesList``."""
    count = feature.num_values
    values = column if count == 1 else column.flatten()
    lengths = (
        {1} if count == 1 else set(pc.unique(pc.list_value_length(column)).to_pylist())
    )
    if values.null_count or lengths - {count}:
        raise ValueError(
            f"every example needs {count} non-null value(s) of {feature.name}"
        )
    if feature.value_type == "FLOAT":
        return to_fixed_width_binary(
            values.to_numpy().astype("<f4"), len(column), 4 * count
        )
    encoded = (
        _encode_varints(values.to_numpy())
        if feature.value_type == "INT"
        else _wrap_as_first_field(values.cast(pa.binary()))
    )
    if count == 1:
        return encoded
    return pc.binary_join(
        pa.ListArray.from_arrays(np.arange(len(column) + 1) * count, encoded), b""
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode integers as little-endian base-128 varints, with the continuation bit set on all but the last byte."""
    unsigned = values.astype(np.int64).view(np.uint64)
    shifts = np.arange(
        0, max(int(unsigned.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = unsigned[:, None] >> shifts
    is_used = (shifted > 0) | (shifts == 0)
    digits = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(is_used.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(values),
        [None, pa.py_buffer(offsets), pa.py_buffer(digits[is_used])],
    )


def _wrap_as_first_field(contents: pa.Array) -> pa.Array:
    return concat(
        build_length_prefixes(contents, partial(_encode_field_header, 1)), contents
    )


def _encode_entry_header(feature: Feature, length: int) -> bytes:
    """Encode the part of a feature's map entry that precedes ``length`` bytes of values, innermost field first."""
    header = b"" if feature.value_type == "BYTES" else _encode_field_header(1, length)
    for number in (_LIST_FIELD[feature.value_type], 2):
        header = _encode_field_header(number, len(header) + length) + header
    name = feature.name.encode()
    header = _encode_field_header(1, len(name)) + name + header
    return _encode_field_header(1, len(header) + length) + header


def _encode_field_header(number: int, length: int) -> bytes:
    """Encode the tag and length prefix of a length-delimited field."""
    header = bytearray([_tag(number)])
    while length > 0x7F:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*header, length])
