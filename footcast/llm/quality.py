"""Document quality scoring with surface text features and an interpretable additive model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from footcast.llm.additive_model import AdditiveModel, fit_additive_model
from footcast.llm.arrays import (
    MAX_SLICE_ROWS,
    TokenizedBatch,
    flat,
    to_list_array,
    offsets_to_segment_ids,
    run_starts,
    sum_segments,
    slice_batches,
    window_hashes,
)
from footcast.llm.corpus import select_texts
from footcast.llm.tasks import Batches
from footcast.runtime import broadcast_if_small

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`|~",
    "quotes_and_brackets": b"\"'()[]{}",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
REPEAT_LENGTHS = (1, 2, 5, 10)
FEATURES = (
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    *(f"repeated_{length}_grams" for length in REPEAT_LENGTHS),
    *BYTE_CLASSES,
)

_ROW_BITS = MAX_SLICE_ROWS.bit_length()


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
) -> AdditiveModel:
    """Fit a model to the ``quality`` labels (0 or 1) of at most ``max_training_rows`` documents, joined on ``doc_id``.

    Documents are sampled by a hash of the id, and their features, not their text, are collected to the driver. Null
    and unmatched labels are ignored, multiple labels for a document are averaged, and documents are deduplicated.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("double")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )

    def featurize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = to_list_array(
                extract_text_features(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * len(FEATURES),
            )
            yield batch.select(["doc_id", "text_hash", "label"]).append_column(
                "features", features
            )

    training_data = (
        select_texts(documents)
        .join(broadcast_if_small(sampled_labels, max_training_rows), "doc_id")
        .mapInArrow(
            featurize_partition,
            "doc_id bigint, text_hash bigint, label double, features array<double>",
        )
        .dropDuplicates(["doc_id", "text_hash"])
        .orderBy(xxhash64("doc_id", "text_hash"))
        .limit(max_training_rows)
        .toArrow()
    )
    features, _ = flat(training_data["features"].combine_chunks())
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), training_data["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of good quality) for every row, including duplicates and null ids.

    Null text is scored as empty, and long text is scored in full. Other columns are ignored. Empty input gives no rows.
    """

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probability(extract_text_features(batch["text"])),
                }
            )

    return (
        select_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(score_partition, "doc_id bigint, score double")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each text in a batch slice. All but the first two are ratios; empty text gives zeros."""
    words = TokenizedBatch(texts)
    hashes, bounds = words.hashes(), words.bounds
    n_words = np.diff(bounds)
    word_text_ids = offsets_to_segment_ids(bounds)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )
    counts = [
        sum_segments(values, bounds)
        for values in (
            words.lengths,
            words.lengths <= 3,
            words.lengths >= 15,
            repeats_previous,
        )
    ]

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_ngrams(hashes, bounds))
    counts.append(top_word_counts)
    for length in REPEAT_LENGTHS:
        text_ids, occurrences = _count_ngrams(*window_hashes(hashes, bounds, length))
        counts.append(np.bincount(text_ids, occurrences - 1, len(texts)))

    byte_counts = np.bincount(
        offsets_to_segment_ids(words.offsets) * 256 + words.data,
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    class_counts = [
        byte_counts[:, list(byte_class)].sum(axis=1)
        for byte_class in BYTE_CLASSES.values()
    ]
    per_word = counts / np.maximum(n_words, 1)
    per_byte = class_counts / np.maximum(np.diff(words.offsets), 1)
    return np.vstack([np.log1p(n_words), per_word, per_byte]).T


def _count_ngrams(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, n-gram hash) pair."""
    keys = np.sort(
        offsets_to_segment_ids(bounds).astype(np.uint64) << (64 - _ROW_BITS)
        | hashes >> _ROW_BITS
    )
    starts = run_starts(keys)
    return (keys[starts] >> (64 - _ROW_BITS)).astype(np.int64), np.diff(
        starts, append=len(keys)
    )
