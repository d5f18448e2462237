"""Whole batches of text as NumPy arrays, so that tasks need no Python loop over words or bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21
MAX_SLICE_ROWS = 4096

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about so many bytes of ``text``, which bounds the memory of whatever follows."""
    for batch in filter(len, batches):
        yield from (
            piece for _, piece in _split_at_slice_boundaries([batch], max_bytes)
        )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``slices``, but as if the batches were one, so that the slices do not depend on how the rows arrive."""
    for _, pieces in groupby(
        _split_at_slice_boundaries(filter(len, batches), max_bytes), itemgetter(0)
    ):
        yield from pa.Table.from_batches(
            piece for _, piece in pieces
        ).combine_chunks().to_batches()


def _split_at_slice_boundaries(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches, cut wherever a slice ends, each piece with the number of its slice."""
    done = 0
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), -(-max_bytes // MAX_SLICE_ROWS)
        )
        offsets = done + lengths_to_offsets(sizes)
        numbers = offsets[:-1] // max_bytes
        done = offsets[-1]
        for start, stop in pairwise([*run_starts(numbers), len(batch)]):
            yield numbers[start], batch.slice(start, stop - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets at which they start and the last one ends."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts between the offsets, without a copy of their bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flat(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, end to end, and their offsets. A null list is empty."""
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, by the SplitMix64 finaliser."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column.astype(np.uint64, copy=False)) + _HASH_MULTIPLIER
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


class TokenizedBatch:
    """The words of a batch of texts: the runs of bytes between ASCII blanks. ``bounds`` are the texts' word offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = to_utf8_buffers(texts)
        self.in_word = ~is_ascii_whitespace(self.data)
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self.in_word[1:] & self.in_word[:-1]
        joined[self.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~joined[:-1])
        self.lengths = np.flatnonzero(self.in_word & ~joined[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its blocks of eight bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = (self.lengths + 7) // 8
        done = 8 * ranges(0, blocks)
        left = np.repeat(self.lengths, blocks) - done
        values = eight_bytes_at[np.repeat(self.starts, blocks) + done] << (
            8 * np.maximum(8 - left, 0)
        ).view(np.uint64)
        return np.add.reduceat(
            hash_columns(values, left), lengths_to_offsets(blocks)[:-1]
        )


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """A polynomial hash of every ``size`` consecutive words of one text, and the texts' window offsets."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = ranges(bounds[:-1], counts)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (sums[starts + size] - sums[starts]) * inverses[starts], lengths_to_offsets(
        counts
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
