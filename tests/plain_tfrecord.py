"""A simple, unoptimized reference reader and writer for TFRecord shards that shares no code with the library."""

from __future__ import annotations

import struct
from collections import Counter

from footcast.feature_spec import CENSUS

FEATURES = [*CENSUS.numeric, *CENSUS.categories, "label"]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0x82F63B78 if crc & 1 else crc >> 1
    return crc ^ 0xFFFFFFFF


def checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + checksum(length) + payload + checksum(payload)


def varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + varint(number // 128)
    )


def field(number: int, content: bytes) -> bytes:
    return varint(number * 8 + 2) + varint(len(content)) + content


def encode_feature_entry(name: str, values: list) -> bytes:
    if all(isinstance(value, float) for value in values):
        feature = field(2, field(1, struct.pack(f"<{len(values)}f", *values)))
    elif isinstance(values[0], int):
        feature = field(3, field(1, b"".join(map(varint, values))))
    else:
        feature = field(1, b"".join(field(1, value) for value in values))
    return field(1, field(1, name.encode()) + field(2, feature))


def example(features: dict[str, list]) -> bytes:
    return field(
        1,
        b"".join(
            encode_feature_entry(name, values) for name, values in features.items()
        ),
    )


def make_census_features(number: int) -> dict[str, list]:
    features = {name: [(number + i) / 8] for i, name in enumerate(CENSUS.numeric)}
    features |= {name: [number * 100 + i] for i, name in enumerate(CENSUS.categories)}
    return features | {"label": [float(number % 2), float(1 - number % 2)]}


def read_shard(content: bytes) -> tuple[dict[int, tuple], Counter, str, int]:
    """Return valid census examples by record number, error counts, the end-of-file status and the unread byte count."""
    valid_examples = {}
    error_counts = Counter()
    record_number = 0
    while content:
        if len(content) < 12:
            return valid_examples, error_counts, "cut_off", len(content)
        if checksum(content[:8]) != content[8:12]:
            return valid_examples, error_counts, "bad_length", len(content)
        payload_end = 12 + struct.unpack("<Q", content[:8])[0]
        if payload_end + 4 > len(content):
            return valid_examples, error_counts, "cut_off", len(content)
        record_number += 1
        if checksum(content[12:payload_end]) != content[payload_end : payload_end + 4]:
            error_counts["checksum"] += 1
        else:
            try:
                valid_examples[record_number] = _decode_census_example(
                    content[12:payload_end]
                )
            except (KeyError, IndexError, ValueError, struct.error):
                error_counts["schema"] += 1
        content = content[payload_end + 4 :]
    return valid_examples, error_counts, "clean", 0


def expected_export_rows(shards: list[tuple[str, bytes]], mode: str) -> list[tuple]:
    """Return the valid records for ``mode`` in the row format of the export jobs."""
    return sorted(
        (path, record_number, *values[:-1], values[-1][0])
        for path, content in shards
        if path.startswith(mode)
        for record_number, values in read_shard(content)[0].items()
    )


def _decode_census_example(payload: bytes) -> tuple:
    entries = [
        dict(_parse_fields(content))
        for _, content in _parse_fields(dict(_parse_fields(payload))[1])
    ]
    features = {
        entry[1].decode(): dict(_parse_fields(entry.get(2, b""))) for entry in entries
    }

    def get_packed_values(name: str, kind: int) -> bytes:
        return dict(_parse_fields(features[name][kind]))[1]

    ids = [_read_varint(get_packed_values(name, 3)) for name in CENSUS.categories]
    if any(remaining for _, remaining in ids):
        raise ValueError("more than one id")
    return (
        *(
            struct.unpack("<f", get_packed_values(name, 2))[0]
            for name in CENSUS.numeric
        ),
        *((unsigned_id + 2**63) % 2**64 - 2**63 for unsigned_id, _ in ids),
        list(struct.unpack("<2f", get_packed_values("label", 2))),
    )


def _parse_fields(message: bytes) -> list[tuple[int, bytes]]:
    fields = []
    while message:
        tag, message = _read_varint(message)
        length, message = _read_varint(message)
        if tag % 8 != 2 or length > len(message):
            raise ValueError("not a length-delimited field")
        fields.append((tag // 8, message[:length]))
        message = message[length:]
    return fields


def _read_varint(data: bytes) -> tuple[int, bytes]:
    if data[0] < 128:
        return data[0], data[1:]
    high_bits, remaining = _read_varint(data[1:])
    return data[0] - 128 + high_bits * 128, remaining
