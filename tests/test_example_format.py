"""Test the TFRecord format against a reference implementation and the protobuf library."""

import io
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footcast.sources.tfrecord import Feature, framing, payloads
from tests import plain_tfrecord as plain

FEATURES = (
    Feature("a-float", "FLOAT"),
    Feature("floats", "FLOAT", 3),
    Feature("an-id", "INT"),
    Feature("ids", "INT", 2),
    Feature("text", "BYTES"),
    Feature("téxts", "BYTES", 2),
)
ARROW_TYPES = {"FLOAT": pa.float32(), "INT": pa.int64(), "BYTES": pa.binary()}
VALUES = {
    "FLOAT": st.floats(width=32, allow_nan=False),
    "INT": st.integers(-(2**63), 2**63 - 1),
    "BYTES": st.binary(max_size=200),
}
EXAMPLE = st.fixed_dictionaries(
    {
        f.name: st.lists(
            VALUES[f.value_type], min_size=f.num_values, max_size=f.num_values
        )
        for f in FEATURES
    }
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def encode(examples):
    columns = {}
    for feature in FEATURES:
        list_array = pa.array(
            [example[feature.name] for example in examples],
            pa.list_(ARROW_TYPES[feature.value_type]),
        )
        columns[feature.column] = (
            list_array.flatten() if feature.num_values == 1 else list_array
        )
    return payloads.encode(pa.record_batch(columns), FEATURES).to_pylist()


def decode(encoded, features=FEATURES):
    columns = [
        column.to_pylist()
        for column in payloads.decode(pa.array(encoded, pa.binary()), features)
    ]
    return [
        {
            f.name: [value] if f.num_values == 1 else value
            for f, value in zip(features, row)
            if value is not None
        }
        for row in zip(*columns)
    ]


@pytest.fixture(scope="module")
def example_class():
    """Build the protobuf message class for ``Example``."""
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="example.proto", syntax="proto3"
    )
    feature = file_proto.message_type.add(name="Feature", oneof_decl=[{"name": "kind"}])
    for number, field_type in enumerate(
        [field_proto.TYPE_BYTES, field_proto.TYPE_FLOAT, field_proto.TYPE_INT64],
        start=1,
    ):
        value_field = {
            "name": "value",
            "number": 1,
            "type": field_type,
            "label": field_proto.LABEL_REPEATED,
        }
        file_proto.message_type.add(name=f"List{number}", field=[value_field])
        feature.field.add(
            name=f"list{number}",
            number=number,
            type_name=f"List{number}",
            oneof_index=0,
        )
    features = file_proto.message_type.add(name="Features")
    entry = features.nested_type.add(name="FeatureEntry", options={"map_entry": True})
    entry.field.add(name="key", number=1, type=field_proto.TYPE_STRING)
    entry.field.add(name="value", number=2, type_name="Feature")
    features.field.add(
        name="feature",
        number=1,
        type_name="FeatureEntry",
        label=field_proto.LABEL_REPEATED,
    )
    file_proto.message_type.add(
        name="Example",
        field=[{"name": "features", "number": 1, "type_name": "Features"}],
    )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Example"))


def test_reference_crc32c_matches_standard_check_value():
    assert plain.crc32c(b"123456789") == 0xE3069283


def test_checksums_match_reference_for_variable_length_values():
    values = [bytes(range(n % 7, n % 200)) for n in range(400)] + [b"\xff" * 5000]
    assert framing.compute_checksums(pa.array(values).slice(3)).to_pylist() == [
        plain.checksum(value) for value in values[3:]
    ]


@deterministic_settings
@given(st.lists(EXAMPLE, max_size=4))
def test_encoding_round_trips_and_matches_reference(examples):
    encoded = encode(examples)
    assert encoded == [
        plain.example({f.name: example[f.name] for f in FEATURES})
        for example in examples
    ]
    assert decode(encoded) == examples
    assert framing.frame_records(pa.array(encoded, pa.binary())).tobytes() == b"".join(
        map(plain.record, encoded)
    )


@deterministic_settings
@given(example=EXAMPLE)
def test_examples_round_trip_through_protobuf(example_class, example):
    message = example_class.FromString(encode([example])[0])
    features = message.features.feature
    assert {
        name: list(getattr(f, f.WhichOneof("kind")).value)
        for name, f in features.items()
    } == example
    assert decode([message.SerializeToString()]) == [example]


@deterministic_settings
@given(EXAMPLE, st.integers(0, 400), st.binary(max_size=12), st.integers(0, 30))
def test_corrupt_payload_does_not_affect_adjacent_records(
    example, offset, random_bytes, num_removed
):
    valid = plain.example(example)
    corrupt = valid[:offset] + random_bytes + valid[offset + num_removed :]
    assert decode([corrupt, valid, corrupt[:offset], valid, random_bytes])[1::2] == [
        example,
        example,
    ]


def test_decodes_non_canonical_protobuf_encodings():
    def encode_entry(name, field_number, content):
        return plain.field(
            1, plain.field(2, plain.field(field_number, content)) + plain.field(1, name)
        )

    unknown_fields = (
        b"\x78\x05"
        + b"\x79"
        + bytes(8)
        + b"\x7d"
        + bytes(4)
        + plain.field(9, b"anything")
    )
    mixed_packing_ids = encode_entry(
        b"ids", 3, b"\x08\x07" + plain.field(1, b"\x81\x01")
    )
    unpacked_float = encode_entry(b"a-float", 2, b"\x0d" + struct.pack("<f", 1.5))
    duplicate_entries = plain.encode_feature_entry(
        "an-id", [1]
    ) + plain.encode_feature_entry("an-id", [2])
    payload = (
        plain.field(1, mixed_packing_ids + unknown_fields)
        + unknown_fields
        + plain.field(1, unpacked_float + duplicate_entries)
    )
    assert decode([payload]) == [{"ids": [7, 129], "a-float": [1.5], "an-id": [2]}]
    assert decode(
        [plain.field(1, encode_entry(b"a-float", 2, plain.field(1, bytes(5))))]
    ) == [{}]
    assert decode(
        [plain.field(1, encode_entry(b"an-id", 3, plain.field(1, b"\x81")))]
    ) == [{}]


@pytest.mark.parametrize(("kind", "packed"), [(2, bytes(3)), (3, b"\x81")])
def test_truncated_numbers_in_extra_feature_invalidate_payload(
    example_class, kind, packed
):
    # The packed values are intentionally truncated.
    extra = plain.field(
        1,
        plain.field(1, b"extra")
        + plain.field(2, plain.field(kind, plain.field(1, packed))),
    )
    valid, corrupt = (
        plain.field(1, plain.encode_feature_entry("an-id", [1]) + entry)
        for entry in (plain.encode_feature_entry("extra", [2]), extra)
    )
    assert decode([corrupt, valid]) == [{}, {"an-id": [1]}]
    with pytest.raises(Exception, match="Error parsing"):
        example_class.FromString(corrupt)


def test_shard_truncated_at_any_offset_yields_complete_records():
    records = [plain.record(payload) for payload in (b"first", b"", b"third one")]
    content = b"".join(records)
    boundaries = [0, 21, 37, 62]
    for size in range(len(content) + 1):
        *parsed, (_, unread_bytes, end_status) = framing.split_records(
            io.BytesIO(content[:size]), size
        )
        assert [body for body, _, _ in parsed] == [
            r[12:] for r, end in zip(records, boundaries[1:]) if end <= size
        ]
        assert (unread_bytes, end_status) == (
            size - boundaries[len(parsed)],
            "clean" if size in boundaries else "cut_off",
        )


def test_oversized_length_is_reported_as_truncated_without_allocating():
    length = struct.pack("<Q", 2**64 - 1)
    content = length + plain.checksum(length) + b"rest"
    assert list(framing.split_records(io.BytesIO(content), len(content))) == [
        (b"", 16, "cut_off")
    ]


@pytest.mark.parametrize("values", [[None], [[1.0]], [[1.0, None]]])
def test_encode_rejects_incomplete_examples(values):
    with pytest.raises(ValueError, match="every example needs 2"):
        payloads.encode(
            pa.record_batch({"x": pa.array(values, pa.list_(pa.float32()))}),
            (Feature("x", "FLOAT", 2),),
        )
