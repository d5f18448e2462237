"""Language identification by kernel ridge regression on a string kernel.

A text's *spectrum* is the set of hashed byte n-grams, of length one to four, of the lowercased text. The kernel is the
cosine similarity of two spectra: the number of shared n-grams divided by the geometric mean of their sizes. Each
language is fitted one-vs-rest on the kernel values against a small set of *landmark* texts (the Nystrom method).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from footcast.llm.arrays import (
    flat,
    to_list_array,
    offsets_to_segment_ids,
    run_starts,
    slice_batches,
    to_utf8_buffers,
)
from footcast.llm.corpus import drop_documents, select_texts
from footcast.llm.tasks import Batches, WorkerCachedBroadcast, sum_over_partitions
from footcast.operators.ranking import top_n_per_group
from footcast.runtime import collect_bounded, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAM_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 4
_BLOCK_CELLS = 2**22

# Regression targets are one-hot. This scale maps a margin of 1 to softmax odds of about 3,000 to 1.
_SOFTMAX_SCALE = 8.0


@dataclass(frozen=True)
class _NgramMatrix:
    """A row-sparse matrix indexed by n-gram hash. Rows not listed in ``grams`` are zero."""

    grams: np.ndarray
    values: np.ndarray

    def multiply(self, spectra: pa.ListArray) -> np.ndarray:
        """Multiply the spectra, as L2-normalized binary vectors, by this matrix, densifying one block at a time."""
        ngrams, offsets = flat(spectra)
        ngram_to_row = np.full(2**_NGRAM_HASH_BITS, len(self.grams), np.int32)
        ngram_to_row[self.grams] = np.arange(len(self.grams))
        product = np.empty((len(spectra), self.values.shape[1]))
        block_size = max(_BLOCK_CELLS // (len(self.grams) + 1), 1)
        for start, stop in pairwise(
            [*range(0, len(spectra), block_size), len(spectra)]
        ):
            indicators = np.zeros((stop - start, len(self.grams) + 1), np.float32)
            indicators[
                offsets_to_segment_ids(offsets[start : stop + 1]),
                ngram_to_row[ngrams[offsets[start] : offsets[stop]]],
            ] = 1
            product[start:stop] = indicators[:, :-1] @ self.values
        return product / np.sqrt(np.diff(offsets))[:, None]


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier, with the landmarks and their coefficients premultiplied into per-n-gram weights."""

    languages: list[str]
    weights: _NgramMatrix | None

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``lang_pred`` and its probability ``score`` for each row.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Texts are not truncated, duplicate rows are preserved, other columns
        are ignored, and empty input returns no rows.
        """
        texts_df = select_texts(documents)
        if not self.languages:
            return texts_df.drop("text").withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
        languages, weights = self.languages, self.weights
        weights_bc = WorkerCachedBroadcast(documents.sparkSession, lambda: weights)

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                _score_batch(batch, languages, weights_bc.get())
                for batch in slice_batches(batches)
            )

        schema = "doc_id bigint, text_hash bigint, lang_pred string, score double"
        return texts_df.withColumn("has_letter", _has_letter()).mapInArrow(
            score_partition, schema
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Keep rows classified as a known language with probability at least ``min_score``, including duplicates.

        A model with no languages only filters out texts without letters.
        """
        if not self.languages:
            return documents.where(_has_letter())
        rejected_df = self.predict(documents).where(
            (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
        )
        return drop_documents(documents, materialize(rejected_df, "unidentified"))


def fit_language_classifier(
    documents: DataFrame,
    n_landmarks: int = 256,
    rows_per_language: int = 20_000,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit a classifier on the rows that have a ``lang`` label and at least one letter in their text.

    Languages with more than ``rows_per_language`` rows are downsampled by hash to roughly that size. Landmarks are
    split evenly across languages. The normal equations are accumulated on the executors, so the training rows are not
    collected to the driver.
    """
    spark = documents.sparkSession
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
    labelled_df = documents.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", uniform_hash.alias("draw")
    )
    counts = dict(
        collect_bounded(labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    if not (languages := sorted(counts)):
        return LanguageClassifier([], None)
    fractions = create_map(
        *map(lit, chain(*((lang, rows_per_language / n) for lang, n in counts.items())))
    )
    sample_df = labelled_df.where(col("draw") < fractions[col("lang")])

    landmarks_df = top_n_per_group(
        sample_df, "lang", ["draw"], max(n_landmarks // len(languages), 1), "rank"
    )
    landmark_spectra = _collect_landmark_spectra(landmarks_df)
    # The landmark matrix is mostly zeros, so broadcast the spectra and build it on each worker.
    landmarks_bc = WorkerCachedBroadcast(
        spark, lambda: _build_ngram_matrix(landmark_spectra)
    )
    n_features = len(landmark_spectra)
    shape = (n_features, n_features + len(languages))

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in slice_batches(batches):
            kernel = landmarks_bc.get().multiply(compute_ngram_spectra(batch["text"]))
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        return sums

    gram, moments = np.hsplit(
        sum_over_partitions(sample_df, accumulate_normal_equations, np.empty(shape)),
        [n_features],
    )
    landmark_matrix = _build_ngram_matrix(landmark_spectra)
    # Whitening with the landmark kernel reduces this to ordinary ridge regression and drops redundant landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmark_matrix.multiply(landmark_spectra)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)
    weights = landmark_matrix.values @ coefficients.astype(np.float32)
    # Quantize the weights so that their sums are exact and a text's score does not depend on its batch.
    quantization_step = 2 ** np.ceil(np.log2(np.abs(weights).sum(axis=0).max()) - 23)
    return LanguageClassifier(
        languages,
        _NgramMatrix(
            landmark_matrix.grams,
            np.rint(weights / quantization_step) * quantization_step,
        ),
    )


def compute_ngram_spectra(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct n-gram hashes of each text in a batch slice.

    Texts are padded with spaces, so no spectrum is empty.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), *[space] * _MAX_NGRAM_LENGTH, separator
        )
    )
    byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    # Overwrite windows that cross a text boundary with spaces, so no n-gram spans two texts.
    byte_windows[(offsets[1:-1, None] - np.arange(1, _MAX_NGRAM_LENGTH)).ravel()] = (
        0x20202020
    )
    text_prefixes = (
        offsets_to_segment_ids(offsets)[: len(byte_windows)] << _NGRAM_HASH_BITS
    ).astype(np.uint32)
    keys = np.empty((_MAX_NGRAM_LENGTH, len(byte_windows)), np.uint32)
    for n in range(_MAX_NGRAM_LENGTH):
        keys[n] = ((byte_windows & (256 ** (n + 1) - 1)) * np.uint32(0x9E3779B1)) >> (
            32 - _NGRAM_HASH_BITS
        ) | text_prefixes
    keys = keys.ravel()
    keys.sort()
    keys = keys[run_starts(keys)]
    spectrum_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
    )
    return to_list_array(
        (keys & (2**_NGRAM_HASH_BITS - 1)).astype(np.int32), spectrum_offsets
    )


def _score_batch(
    batch: pa.RecordBatch, languages: list[str], weights: _NgramMatrix
) -> pa.RecordBatch:
    logits = _SOFTMAX_SCALE * weights.multiply(compute_ngram_spectra(batch["text"]))
    predictions = pa.array(languages).take(logits.argmax(axis=1))
    probability = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    result = batch.select(["doc_id", "text_hash"])
    result = result.append_column(
        "lang_pred", pc.if_else(batch["has_letter"], predictions, UNDETERMINED)
    )
    return result.append_column(
        "score", pc.if_else(batch["has_letter"], probability, 0.0)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _collect_landmark_spectra(landmarks_df: DataFrame) -> pa.ListArray:
    """Collect the landmark spectra to the driver. Their size is bounded by the hash space regardless of text length."""

    def compute_partition_spectra(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"draw": batch["draw"], "grams": compute_ngram_spectra(batch["text"])}
            )

    spectra_table = landmarks_df.mapInArrow(
        compute_partition_spectra, "draw double, grams array<int>"
    ).toArrow()
    return spectra_table.sort_by("draw")["grams"].combine_chunks()


def _build_ngram_matrix(spectra: pa.ListArray) -> _NgramMatrix:
    ngrams, offsets = flat(spectra)
    unique_ngrams, row_indices = np.unique(ngrams, return_inverse=True)
    values = np.zeros((len(unique_ngrams), len(spectra)), np.float32)
    values[row_indices, offsets_to_segment_ids(offsets)] = np.repeat(
        np.diff(offsets) ** -0.5, np.diff(offsets)
    )
    return _NgramMatrix(unique_ngrams, values)
