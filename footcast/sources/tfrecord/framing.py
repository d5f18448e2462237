"""TFRecord framing: each record consists of a length, a length checksum, a payload and a payload checksum."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HEADER_BYTES = 12
CHECKSUM_BYTES = 4

# End statuses indicating why reading a shard stopped.
CLEAN = "clean"
BAD_LENGTH = "bad_length"
CUT_OFF = "cut_off"

# The reflected (LSB-first) CRC-32C polynomial, and the masking constant that TFRecord adds to the rotated CRC.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_UINT32_MASK = 0xFFFFFFFF

# With fewer values than this remaining, a scalar loop is faster than one vectorized operation per byte.
_MIN_VECTORIZED_SIZE = 64


def _build_crc_table() -> list[int]:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    return table.tolist()


_CRC_TABLE = _build_crc_table()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous data buffer and the offsets of its values within that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compute_checksums(values: pa.Array) -> pa.Array:
    """Compute the 4-byte masked CRC-32C of each value, vectorized across values one byte position at a time."""
    data, offsets = get_bytes_and_offsets(values)
    starts, lengths = offsets[:-1], np.diff(offsets)
    table = np.array(_CRC_TABLE, np.uint32)
    crc = np.full(len(values), _UINT32_MASK, np.uint32)
    bytes_processed = 0
    while (
        active_rows := np.flatnonzero(lengths > bytes_processed)
    ).size >= _MIN_VECTORIZED_SIZE:
        state = crc[active_rows]
        active_starts = starts[active_rows]
        min_length = lengths[active_rows].min()
        for byte_index in range(bytes_processed, min_length):
            state = table.take(
                state.astype(np.uint8) ^ data[byte_index:].take(active_starts)
            ) ^ (state >> 8)
        crc[active_rows], bytes_processed = state, min_length
    for row in active_rows:
        crc[row] = _update_crc(
            int(crc[row]),
            data[starts[row] + bytes_processed : offsets[row + 1]].tobytes(),
        )
    return to_fixed_width_binary(
        _finalize_crc(crc).astype("<u4"), len(values), CHECKSUM_BYTES
    )


def _update_crc(state: int, data: bytes) -> int:
    for byte in data:
        state = _CRC_TABLE[(state ^ byte) & 0xFF] ^ (state >> 8)
    return state


def _finalize_crc(state: int | np.ndarray) -> int | np.ndarray:
    crc = state ^ _UINT32_MASK
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & _UINT32_MASK


def to_fixed_width_binary(values: np.ndarray, count: int, width: int) -> pa.Array:
    """Convert an array's raw bytes to ``count`` binary values of ``width`` bytes each."""
    return pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(values.tobytes())]
    ).cast(pa.binary())


def record_head(length: int) -> bytes:
    length_bytes = struct.pack("<Q", length)
    return length_bytes + struct.pack(
        "<I", _finalize_crc(_update_crc(_UINT32_MASK, length_bytes))
    )


def build_length_prefixes(
    values: pa.Array, encode_length: Callable[[int], bytes]
) -> pa.Array:
    """Build the length prefix for each value, calling ``encode_length`` once per distinct length."""
    lengths = pc.binary_length(values).dictionary_encode()
    return pa.array(
        map(encode_length, lengths.dictionary.to_pylist()), pa.binary()
    ).take(lengths.indices)


def concat(*arrays: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*arrays, b"")


def split_records(
    stream: BinaryIO, remaining_bytes: int
) -> Iterator[tuple[bytes, int, str | None]]:
    """Read a shard of size ``remaining_bytes``, yielding ``(payload + checksum, record size, None)`` per record.

    The final item is a sentinel with an empty payload, the number of unread bytes and the end status.
    """
    size_by_header: dict[bytes, int] = {}
    end_status = CUT_OFF
    while remaining_bytes >= HEADER_BYTES:
        header = stream.read(HEADER_BYTES)
        if header not in size_by_header:
            (length,) = struct.unpack_from("<Q", header)
            if header != record_head(length):
                end_status = BAD_LENGTH
                break
            size_by_header[header] = HEADER_BYTES + length + CHECKSUM_BYTES
        record_size = size_by_header[header]
        if record_size > remaining_bytes:
            break
        yield stream.read(record_size - HEADER_BYTES), record_size, None
        remaining_bytes -= record_size
    yield b"", remaining_bytes, end_status if remaining_bytes else CLEAN


def verify_records(record_bodies: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the payloads of record bodies from ``split_records``, and a boolean mask of valid checksums."""
    payloads = pc.binary_slice(record_bodies, 0, -CHECKSUM_BYTES)
    return payloads, pc.equal(
        record_bodies, concat(payloads, compute_checksums(payloads))
    )


def frame_records(payloads: pa.Array) -> np.ndarray:
    """Serialize payloads as TFRecord bytes, adding a header and checksum to each."""
    return get_bytes_and_offsets(
        concat(
            build_length_prefixes(payloads, record_head),
            payloads,
            compute_checksums(payloads),
        )
    )[0]
