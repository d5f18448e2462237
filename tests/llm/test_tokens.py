"""Tests that encoding, decoding and token files exactly match the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from footcast.llm import chunked_bpe, queries, token_files
from footcast.llm.arrays import to_utf8_buffers
from footcast.llm.token_files import TokenSequences, read_token_files, write_token_files
from footcast.llm.tokenizer import WordCachingTokenizer, read_tokenizer
from tests.llm.support import (
    assert_same_rows,
    documents,
    reference_token_ids,
    generate_text,
    sha256,
    tokenizer_path,
    with_edge_case_rows,
)
from tests.support import make_dataframe, collect_sorted_rows, read_table_rows

SHARED_TEXT = generate_text(0, 400)
ROWS = with_edge_case_rows(
    [
        (n, f"{generate_text(n, 5 * n)} {SHARED_TEXT} {generate_text(-n, 9)}")
        for n in range(1, 12)
    ]
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'s:-1aBé×́  \u0085\x1c日🙂Σ",
    "  ",
    "'ll",
    "the ",
    "ing",
    "<|endoftext|>",
]
EMPTY_CHUNK_TABLE = pa.table(
    {"text": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int32()))}
)


@pytest.fixture(
    scope="module",
    params=[
        "word ends",
        "bytes",
        "bytes without splitting",
        "bytes with a leading blank",
    ],
)
def library(request):
    tokenizer = Tokenizer.from_file(
        tokenizer_path(*([] if request.param == "word ends" else ["byte_bpe_50k.json"]))
    )
    if request.param == "bytes without splitting":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
    if request.param == "bytes with a leading blank":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer


@pytest.fixture(scope="module")
def encoder(library):
    return chunked_bpe._ChunkEncoder(library.to_str(), EMPTY_CHUNK_TABLE, chunk_bytes=6)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=90).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert encoder.tokenizer.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_chunk_boundaries_are_content_defined_and_can_split_words():
    def find_boundaries(prefix):
        return {
            offset - len(prefix)
            for offset in chunked_bpe._find_chunk_boundaries(
                *to_utf8_buffers(pa.array([prefix + SHARED_TEXT])), 64
            )[1]
        }

    inner_boundaries = {offset for offset in find_boundaries("") if offset > 60}
    assert len(inner_boundaries) > 15 and inner_boundaries <= find_boundaries(
        "some other beginning "
    )
    assert any(
        SHARED_TEXT[offset - 1 : offset + 1].isalpha() for offset in inner_boundaries
    )


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("footcast.llm.tokenizer.MAX_CACHED_WORDS", 20)
    tokenizer = WordCachingTokenizer(read_tokenizer())
    assert tokenizer.splits_words
    assert [
        tokenizer.encode(pa.array([SHARED_TEXT]))[0].as_py() for _ in range(2)
    ] == reference_token_ids([SHARED_TEXT] * 2)


def test_find_shared_chunks_returns_distinct_repeated_chunks(spark):
    shared_chunks = collect_sorted_rows(
        chunked_bpe.find_shared_chunks(documents(spark, ROWS[:11]), None, 64, 1000)
    )
    chunks, ids = zip(*shared_chunks)
    corpus = "|".join(text for _, text in ROWS[:11])
    assert len({*chunks}) == len(chunks) and all(
        corpus.count(chunk) > 1 for chunk in chunks
    )
    assert sum(map(len, chunks)) > 0.8 * len(SHARED_TEXT) and list(
        ids
    ) == reference_token_ids(chunks)


@pytest.mark.parametrize("max_shared_chunks", [0, 1000])
def test_document_encoding_and_decoding_match_reference_tokenizer(
    spark, max_shared_chunks
):
    ids = reference_token_ids([text for _, text in ROWS])
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded_df = chunked_bpe.encode_documents(
        documents(spark, ROWS), None, 64, max_shared_chunks, decode=True
    )
    assert_same_rows(
        encoded_df,
        [
            (row[0], token_ids, reference_tokenizer.decode(token_ids, False))
            for row, token_ids in zip(ROWS, ids)
        ],
    )


def test_byte_level_bpe_round_trip_is_lossless(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    decoded_df = chunked_bpe.decode_documents(
        chunked_bpe.encode_documents(documents(spark, ROWS), path), path
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in ROWS])


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = make_dataframe(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, None), (2, []), (None, [320, None, -1, 10**6])],
    )
    assert_same_rows(
        chunked_bpe.decode_documents(encoded_df), [(1, ""), (2, ""), (None, "a</w>")]
    )


def expected_stored_documents(rows, end_id):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ids = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids([row[1] for row in sorted_rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids)
        for row, token_ids, offset in zip(sorted_rows, ids, offsets)
    ]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_pack_documents_in_order_into_fixed_length_sequences(
    spark, out, end_id
):
    index_df = write_token_files(
        documents(spark, ROWS),
        out,
        end_id,
        sequence_length=50,
        batch_sequences=3,
        file_tokens=9,
    )
    expected = expected_stored_documents(ROWS, end_id)
    assert_same_rows(read_token_files(spark, out), expected)

    sequences = TokenSequences(out)
    columns = {
        name: [row[name].to_numpy(zero_copy_only=False) for row in sequences]
        for name in sequences[0]
    }
    ids, mask, start_flags = (
        np.stack(columns[name])
        for name in ("input_ids", "attention_mask", "document_start")
    )
    assert (
        ids.shape == (len(sequences), 50)
        and (~mask.all(axis=1)).sum() <= index_df.count()
    )
    assert ids[mask].tolist() == [
        token for *_, token_ids in expected for token in token_ids
    ]
    assert np.flatnonzero(start_flags[mask]).tolist() == [
        offset for _, offset, *_ in expected
    ]


def test_sequence_reads_are_zero_copy(spark, out):
    write_token_files(
        documents(spark, ROWS[:5]), out, 1, sequence_length=64, batch_sequences=2
    )
    sequences = TokenSequences(out)
    allocated_before = pa.total_allocated_bytes()
    last_sequence = sequences[len(sequences) - 1]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and len(last_sequence["input_ids"].to_numpy(zero_copy_only=True)) == 64
    )
    assert not last_sequence["input_ids"].buffers()[1].is_mutable


def test_files_from_failed_task_attempts_are_ignored(
    spark, out, monkeypatch, configure
):
    original_close = token_files._FileWriter.close

    def close_and_fail_once(writer):
        entry = original_close(writer)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return entry

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    failing_writer_cls = type(
        "FailingWriter", (token_files._FileWriter,), {"close": close_and_fail_once}
    )
    monkeypatch.setattr(token_files, "_FileWriter", failing_writer_cls)
    index_df = write_token_files(documents(spark, ROWS[:9]), out, 1)
    assert len(list(Path(out).rglob("*.arrows"))) == 2 * index_df.count() > 2
    assert_same_rows(
        read_token_files(spark, out), expected_stored_documents(ROWS[:9], 1)
    )


def test_job_digests_match_reference_tokenizer(spark, sample):
    rows = read_table_rows(sample, "documents")
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected_docs = expected_stored_documents(rows, 1)
    checksums = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4").tobytes()))
        for row in expected_docs
    ]
    assert_same_rows(queries.token_file_export(spark, sample), checksums)
    digests = [
        (
            doc_id,
            num_tokens - 1,
            sha256(" ".join(map(str, ids[:-1]))),
            sha256(reference_tokenizer.decode(ids[:-1], False)),
        )
        for doc_id, _, num_tokens, ids in expected_docs
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample), digests)
