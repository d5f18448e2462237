"""Tests that the language model bounds its memory usage and that batching does not change its results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from footcast.llm import arrays, lm_scoring, maxent, queries, tasks
from footcast.llm.maxent import MaxentModel
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus


def test_training_copies_weights_only_once():
    model = MaxentModel.from_frequencies(np.ones(100), hash_bits=18)
    tracemalloc.start()
    try:
        update = model.local_update([(np.arange(100), np.array([0, 100]))])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert update.any() and peak < 1.5 * model.weights.nbytes


def test_update_changes_exactly_the_active_weight_rows():
    rng = np.random.default_rng(0)
    model = MaxentModel.from_frequencies(np.ones(100), hash_bits=13)
    model.weights[:] = rng.normal(size=model.weights.shape)
    update = model.local_update([(rng.integers(0, 100, 500), np.array([0, 500]))])
    active_mask = update[:, -1] > 0
    assert 0 < active_mask.mean() < 1
    np.testing.assert_array_equal(update[:, :-1].any(axis=1), active_mask)


def test_job_destroys_broadcasts_and_restores_spark_conf(spark, tmp_path, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    conf_keys = (
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "spark.sql.parquet.columnarReaderBatchSize",
    )
    original_values = [spark.conf.get(key) for key in conf_keys]

    def broadcast_spy(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    data_dir = write_corpus(
        tmp_path, documents=[(n, generate_text(n, 20)) for n in range(20)]
    )
    scores_df = queries.language_model_scores(spark, data_dir)
    assert broadcasts and not any(
        broadcast._jbroadcast.isValid() for broadcast in broadcasts
    )
    assert len(scores_df.collect()) == 20
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_long_texts_use_small_arrow_batches(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)]})

    df = spark.range(0, 200, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    with tasks.small_batches(spark):
        batch_sizes = [
            row.n_rows
            for row in df.mapInArrow(count_batch_rows, "n_rows bigint").collect()
        ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 20


def test_rebatching_is_independent_of_input_batch_size():
    batch = pa.record_batch({"text": ["x" * (n * 37 % 300) for n in range(100)]})
    expected = list(arrays.slice_batches([batch], 250))
    for size in 1, 7, 100:
        batches = [batch.slice(start, size) for start in range(0, 120, size)]
        assert list(arrays.rebatch_by_size(batches, 250)) == expected


def test_tokenization_appends_one_end_token_per_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["  Leading", "trailing\r\n", ""]
    tokens, offsets = lm_scoring._tokens(pa.array(texts))
    expected = [
        [*(word.decode() for word in text.encode().lower().split()), ""]
        for text in texts
    ]
    assert arrays.to_list_array(tokens, offsets).to_pylist() == expected


@pytest.mark.parametrize("ahead", range(-1, 5))
def test_scores_are_unchanged_across_hash_batch_boundary(ahead):
    rng = np.random.default_rng(0)
    model = MaxentModel.from_frequencies(np.ones(100), hash_bits=10)
    model.weights[:] = rng.normal(size=model.weights.shape)
    start = maxent._HASH_BATCH_SIZE - ahead
    symbols = rng.integers(0, 100, start + 10)
    batched_scores = model.log_probabilities(
        (symbols, np.array([0, start, start + 10]))
    )
    standalone_scores = model.log_probabilities((symbols[start:], np.array([0, 10])))
    np.testing.assert_allclose(batched_scores[start:], standalone_scores, rtol=1e-5)
