"""Wrapper around a ``tokenizers`` tokenizer that caches token IDs per distinct word."""

from __future__ import annotations

import os
from array import array
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footcast.llm.arrays import (
    flat,
    is_ascii_whitespace,
    to_list_array,
    lengths_to_offsets,
    to_string_array,
    to_utf8_buffers,
)

DEFAULT_FILE = "word_bpe_49k.json"
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_LENGTH = 40
_TEXTS_PER_CALL = 2048

# Synthetic text covering every kind of word boundary, used to detect tokenizers that merge across boundaries.
_PROBE_TEXT = (
    "It's the end.\nOf the  line,\tin 2024; e.g. don't:\r\n\r\nÜber café!? (a) - 'b'\n\n"
    " c\x0bd\x0c e.com, 1,000.5 ... "
)


def _byte_set(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_CLAUSE_PUNCTUATION = _byte_set(b".,;:!?")
_ALPHANUMERIC = _byte_set(bytes(byte for byte in range(128) if chr(byte).isalnum()))


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to ``DEFAULT_FILE`` under ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        encoding="utf-8"
    )


def find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of text and word boundaries.

    A word ends before its first trailing whitespace character or its closing punctuation. Non-ASCII whitespace always
    has the UTF-8 lead byte C2 or E1 to E3, so no word boundary is placed after characters with those lead bytes.
    """
    is_end = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[3:] <= ord("?")) + 3
    current = data[positions]
    prev = data[positions - 1]
    prev3 = data[positions - 3]
    after_space = (
        (prev <= 0x20)
        | (data[positions - 2] == 0xC2)
        | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_end[positions] = (is_ascii_whitespace(current) & ~after_space) | (
        _CLAUSE_PUNCTUATION[current] & _ALPHANUMERIC[prev]
    )
    is_end[offsets] = True
    return np.flatnonzero(is_end)


class WordCachingTokenizer:
    """Encodes Arrow strings to the same token IDs as ``tokenizers``, without special tokens, truncation or padding.

    Most tokenizers never merge across word boundaries, and words repeat in a corpus, so only cache misses are sent to
    the underlying tokenizer. Falls back to encoding whole texts if the tokenizer does merge across boundaries.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._library.id_to_token, range(self.size)), pa.string()
        )
        self._cache: dict[str, bytes] = {}
        added_token_texts = [
            f"a {token.content} b"
            for token in self._library.get_added_tokens_decoder().values()
        ]
        probe = [_PROBE_TEXT, *added_token_texts]
        self.splits_words = self._encode_words(pa.array(probe)).equals(
            _to_token_id_lists(self._ask_library(probe))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_words(texts)
            if self.splits_words
            else _to_token_id_lists(self._ask_library(texts.to_pylist()))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ID lists, keeping special tokens. Null lists decode to "", and unknown IDs are skipped."""
        values, offsets = flat(ids)
        if (
            self._library.decoder is None
            and not self._tokens.null_count
            and values.max(initial=0) < self.size
        ):
            return pc.binary_join(
                to_list_array(self._tokens.take(values), offsets), " "
            )
        return pa.array(
            self._library.decode_batch(
                to_list_array(values, offsets).to_pylist(), False
            ),
            pa.string(),
        )

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        word_ends = find_word_ends(data, offsets)
        words = to_string_array(data, word_ends).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._ask_library([distinct_words[index] for index in cache_misses]),
        ):
            encoded[index] = ids
            if len(distinct_words[index]) <= _MAX_CACHED_LENGTH:
                self._cache[distinct_words[index]] = ids
        if len(self._cache) > MAX_CACHED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            self._cache = dict(islice(self._cache.items(), MAX_CACHED_WORDS * 3 // 4))
        values, word_offsets = flat(_to_token_id_lists(encoded).take(words.indices))
        return to_list_array(values, word_offsets[np.searchsorted(word_ends, offsets)])

    def _ask_library(self, texts: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


def _to_token_id_lists(encoded: list[bytes]) -> pa.ListArray:
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    return to_list_array(
        np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(lengths)
    )
