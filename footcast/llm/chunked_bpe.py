"""Chunked BPE encoding that reuses token ids for text shared across documents, plus decoding.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby bytes, so a passage
produces the same chunks at any offset. Chunks repeated across the corpus are encoded once. A boundary may fall inside
a token, so the words around each boundary are re-encoded and spliced in. A splice is accepted only if its edges match
both chunks; otherwise the two chunks are merged and re-encoded until every boundary is valid. The resulting ids are
therefore identical to those from encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, xxhash64

from footcast.llm.arrays import (
    flat,
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    ranges,
    sum_segments,
    slice_batches,
    to_string_array,
    to_utf8_buffers,
)
from footcast.llm.corpus import select_texts
from footcast.llm.tasks import Batches, WorkerCachedBroadcast
from footcast.llm.tokenizer import WordCachingTokenizer, read_tokenizer, find_word_ends
from footcast.runtime import releasing_shuffles, repartition_by_key

MAX_SHARED_CHUNK_BYTES = 2048

_HASH_WINDOW = 16
_BYTE_HASHES = hash_columns(np.arange(256)).astype(np.uint32)
_HASH_BASE = 0x9E3779B1


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    max_shared_chunks: int = 16_384,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, plus the ``decoded`` text if ``decode`` is set.

    ``chunk_bytes`` is the mean chunk size. The ``max_shared_chunks`` chunks that save the most work are encoded once
    for the whole corpus and broadcast; all others are encoded once per batch they appear in. Neither setting affects
    the result. Null or empty texts produce no tokens. Duplicate rows and null document ids are passed through.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    shared_chunks = find_shared_chunks(
        documents, tokenizer_path, chunk_bytes, max_shared_chunks
    )
    with releasing_shuffles(spark):
        shared_table = shared_chunks.toArrow()
    encoder = WorkerCachedBroadcast(
        spark, partial(_ChunkEncoder, definition, shared_table, chunk_bytes)
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.get().encode(batch["text"])}
            )
            yield (
                result.append_column(
                    "decoded", encoder.get().tokenizer.decode(result["ids"])
                )
                if decode
                else result
            )

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return (
        select_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, schema)
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded``. Null lists are treated as empty; unknown ids are skipped."""
    tokenizer = WorkerCachedBroadcast(
        encoded.sparkSession,
        partial(WordCachingTokenizer, read_tokenizer(tokenizer_path)),
    )

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": tokenizer.get().decode(batch["ids"]),
                }
            )

    ids = F.filter("ids", lambda token_id: token_id >= 0).cast("array<int>")
    ids_df = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def find_shared_chunks(
    documents: DataFrame, tokenizer_path: str | None, chunk_bytes: int, max_chunks: int
) -> DataFrame:
    """Return ``text`` and ``ids`` for the chunks that account for the most duplicate bytes, aggregated by hash."""
    tokenizer = WorkerCachedBroadcast(
        documents.sparkSession,
        partial(WordCachingTokenizer, read_tokenizer(tokenizer_path)),
    )

    def split_into_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = to_utf8_buffers(batch["text"])
            yield pa.record_batch(
                {
                    "text": to_string_array(
                        data,
                        np.union1d(
                            offsets,
                            _find_chunk_boundaries(data, offsets, chunk_bytes)[1],
                        ),
                    )
                }
            )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column("ids", tokenizer.get().encode(batch["text"]))

    chunks = (
        select_texts(documents)
        .select("text")
        .mapInArrow(split_into_chunks, "text string")
    )
    chunks = chunks.where(octet_length("text") <= MAX_SHARED_CHUNK_BYTES).withColumn(
        "hash", xxhash64("text")
    )
    top_hashes = (
        chunks.groupBy("hash")
        .agg((F.sum(octet_length("text")) - F.max(octet_length("text"))).alias("saved"))
        .where(col("saved") > 0)
        .orderBy(desc("saved"), "hash")
        .limit(max_chunks)
    )
    top_chunks = (
        chunks.join(broadcast(top_hashes), "hash", "left_semi")
        .select("text")
        .distinct()
    )
    return repartition_by_key(top_chunks, xxhash64("text")).mapInArrow(
        encode_batches, "text string, ids array<int>"
    )


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return a (3, n) array of byte offsets: the context start, split point and context end of each boundary.

    The context covers at least one whole word on each side, stays within its text and does not overlap the next one.
    """
    hashes, width = _BYTE_HASHES[data], 1
    while width < _HASH_WINDOW:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32)) + hashes[width:]
        )
        width *= 2
    splits = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + _HASH_WINDOW
    word_ends = find_word_ends(data, offsets)
    context_starts = word_ends.take(
        np.searchsorted(word_ends, splits, side="right") - 2, mode="clip"
    )
    context_ends = word_ends.take(np.searchsorted(word_ends, splits) + 1, mode="clip")
    text_idx = np.searchsorted(offsets, splits, side="right") - 1
    in_bounds = (
        np.minimum(context_starts, splits - _HASH_WINDOW) >= offsets[text_idx]
    ) & (context_ends <= offsets[text_idx + 1])
    is_char_boundary = data[splits] & 0xC0 != 0x80
    boundaries = np.stack([context_starts, splits, context_ends])[
        :, in_bounds & is_char_boundary
    ]
    return boundaries[:, boundaries[0] >= np.append(0, boundaries[2])[:-1]]


class _ChunkEncoder:
    def __init__(
        self, definition: str, shared_chunks: pa.Table, chunk_bytes: int
    ) -> None:
        self.tokenizer = WordCachingTokenizer(definition)
        self._shared_numbers = {
            text: idx for idx, text in enumerate(shared_chunks["text"].to_pylist())
        }
        self._shared_ids = to_list_array(*flat(shared_chunks["ids"].combine_chunks()))
        self._chunk_bytes = chunk_bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        return self._encode(
            data, offsets, _find_chunk_boundaries(data, offsets, self._chunk_bytes)
        )

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> pa.ListArray:
        """Encode and splice chunks, dropping boundaries whose context tokens do not match the adjacent chunks."""
        while True:
            context_starts, splits, context_ends = boundaries
            chunk_offsets = np.union1d(offsets, splits)
            ids, id_offsets = flat(
                self._encode_chunks(to_string_array(data, chunk_offsets))
            )
            starts = np.concatenate([context_starts, splits, context_starts])
            stops = np.concatenate([splits, context_ends, context_ends])
            contexts = to_string_array(
                data[ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
            )
            context_ids, context_id_offsets = flat(self.tokenizer.encode(contexts))
            left_starts, right_starts, splice_starts = (
                context_id_offsets[:-1] + len(ids)
            ).reshape(3, -1)
            n_left, n_right, n_splice = np.diff(context_id_offsets).reshape(3, -1)
            ids = np.concatenate([ids, context_ids, [-1]], dtype=np.int32)

            next_chunk = np.searchsorted(chunk_offsets, splits)
            interior_starts = id_offsets[:-1].copy()
            interior_ends = id_offsets[1:].copy()
            interior_starts[next_chunk] += n_right
            interior_ends[next_chunk - 1] -= n_left
            ones = np.ones_like(splits)
            is_valid = (
                (np.minimum.reduce([n_left, n_right, n_splice]) > 0)
                & (interior_starts <= interior_ends)[[next_chunk - 1, next_chunk]].all(
                    axis=0
                )
                & _ranges_equal(ids, interior_ends[next_chunk - 1], left_starts, n_left)
                & _ranges_equal(ids, id_offsets[next_chunk], right_starts, n_right)
                & _ranges_equal(ids, splice_starts, left_starts, ones)
                & _ranges_equal(
                    ids, splice_starts + n_splice - 1, right_starts + n_right - 1, ones
                )
            )
            if is_valid.all():
                break
            boundaries = boundaries[:, is_valid]

        # For each chunk, emit the splice for its preceding boundary, if any, followed by its interior ids.
        starts, lengths = np.zeros((2, len(interior_starts), 2), np.int64)
        starts[next_chunk, 0], lengths[next_chunk, 0] = splice_starts, n_splice
        starts[:, 1], lengths[:, 1] = interior_starts, interior_ends - interior_starts
        spliced_ids = ids[ranges(starts.ravel(), lengths.ravel())]
        return to_list_array(
            spliced_ids,
            lengths_to_offsets(lengths.sum(axis=1))[
                np.searchsorted(chunk_offsets, offsets)
            ],
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        cache_indices = pa.array(
            map(self._shared_numbers.get, chunks.to_numpy(zero_copy_only=False)),
            pa.int32(),
        )
        is_cache_miss = cache_indices.is_null().to_numpy(zero_copy_only=False)
        uncached_chunks = chunks.filter(is_cache_miss).dictionary_encode()
        cached_ids = self._shared_ids.take(pc.drop_null(cache_indices))
        take_indices = np.cumsum(~is_cache_miss) - 1
        take_indices[is_cache_miss] = (
            len(cached_ids) + uncached_chunks.indices.to_numpy()
        )
        return pa.concat_arrays(
            [cached_ids, self.tokenizer.encode(uncached_chunks.dictionary)]
        ).take(take_indices)


def _ranges_equal(
    values: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of ``values`` slices starting at ``left_starts`` and ``right_starts`` is equal."""
    mismatches = values.take(ranges(left_starts, lengths), mode="clip") != values.take(
        ranges(right_starts, lengths), mode="clip"
    )
    return sum_segments(mismatches, lengths_to_offsets(lengths)) == 0
