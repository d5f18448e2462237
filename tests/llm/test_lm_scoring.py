"""Tests for language model scoring: exact counts, normalized probabilities, and gains on held-out text."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from footcast.llm import lm_scoring, maxent, queries
from footcast.llm.lm_scoring import fit_corpus_model
from footcast.llm.maxent import MaxentModel
from footcast.runtime import ScratchSpace
from tests.llm.support import (
    documents,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows, read_table_rows

N_SYMBOLS = 1024


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def counted(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_tokens = tokens(text)
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        sum(log10((counts[token] + 0.5) / total) for token in doc_tokens),
    )


def test_probabilities_sum_to_one_and_skip_gram_feature_is_learned():
    rng, model = np.random.default_rng(0), MaxentModel.from_frequencies(
        np.ones(N_SYMBOLS), hash_bits=14
    )
    for _ in range(2):
        first_symbols = rng.integers(0, 8, (2, 20_000))
        partitions = np.stack(
            [
                first_symbols,
                rng.integers(0, N_SYMBOLS, first_symbols.shape),
                100 * first_symbols + 1,
            ],
            axis=2,
        ).reshape(2, -1)
        model = model.mixed(
            sum(
                model.local_update([(symbols, np.arange(0, len(symbols) + 1, 3))])
                for symbols in partitions
            )
        )
    query = np.column_stack(
        [np.full(N_SYMBOLS, 5), np.full(N_SYMBOLS, 77), np.arange(N_SYMBOLS)]
    ).ravel()
    next_symbol_probs = np.exp(
        model.log_probabilities((query, np.arange(0, len(query) + 1, 3)))
    )[2::3]
    assert (
        next_symbol_probs.sum() == pytest.approx(1, abs=1e-4)
        and next_symbol_probs[501] > 0.5
    )


def test_gradients_are_summed_into_one_update_per_weight_row():
    rng = np.random.default_rng(0)
    features = rng.zipf(1.2, (5, 3000)) % 2**14
    gradients = np.vstack(
        [rng.integers(-9, 9, (3000, maxent.WIDTH)), np.zeros(maxent.WIDTH)]
    )
    expected, actual = np.zeros((2, 2**14, maxent.WIDTH))
    for row_indices in features:
        np.add.at(expected, row_indices, gradients[:-1])
    rows, counts, *index_arrays = maxent._group_decisions_by_row(features)
    for chunk, sums in maxent._sum_gradients_by_row(gradients, counts, *index_arrays):
        actual[rows[chunk]] = sums
    assert sorted(zip(rows, counts)) == sorted(Counter(features.ravel()).items())
    np.testing.assert_array_equal(actual, expected)


def test_counts_are_exact_beyond_broadcast_vocabulary_and_on_edge_cases(spark):
    train_rows = with_edge_case_rows([(n, generate_text(n, 80)) for n in range(30)])
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    model = fit_corpus_model(
        documents(spark, train_rows), hash_bits=12, broadcast_tokens=600
    )
    assert (model.n_tokens, model.n_distinct, len(model.commonest)) == (
        counts.total(),
        len(counts),
        600,
    )

    rows = [*train_rows, (50, generate_text(50, 80).upper()), (51, "never seen before")]
    scores = collect_sorted_rows(model.score(documents(spark, rows)))
    expected = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert [row[0] for row in scores] == [doc_id for doc_id, _ in expected]
    unigram_stats = [counted(text, counts) for _, text in expected]
    np.testing.assert_allclose([row[1:4] for row in scores], unigram_stats, rtol=1e-10)
    assert all(-np.inf < row[4] < 0 for row in scores)


def test_job_encodes_each_document_once(spark, tmp_path, monkeypatch):
    rows = with_edge_case_rows([(n, generate_text(n, 80)) for n in range(30)])
    encoded_doc_ids = []
    original_encode = lm_scoring._encode

    def encode_spy(df, *args):
        encoded_doc_ids.extend(collect_sorted_rows(df.select("doc_id")))
        return original_encode(df, *args)

    monkeypatch.setattr(lm_scoring, "_encode", encode_spy)
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    scored_doc_ids = collect_sorted_rows(
        queries.language_model_scores(spark, data_dir).select("doc_id")
    )
    assert (
        Counter(encoded_doc_ids)
        == Counter(scored_doc_ids)
        == Counter(row[:1] for row in rows)
    )


def test_cached_training_rows_score_the_same_as_reencoded_rows(spark):
    train_rows = with_edge_case_rows([(n, generate_text(n, 80)) for n in range(30)])
    unseen_rows = [(50, generate_text(50, 80))]
    with ScratchSpace() as scratch:
        model = fit_corpus_model(
            documents(spark, train_rows),
            hash_bits=12,
            broadcast_tokens=600,
            keep_in=scratch,
        )
        cached_scores = collect_sorted_rows(
            model.score(documents(spark, unseen_rows), with_training=True)
        )
    reencoded_scores = collect_sorted_rows(
        model.score(documents(spark, train_rows + unseen_rows))
    )
    assert [row[:3] for row in cached_scores] == [row[:3] for row in reencoded_scores]
    np.testing.assert_allclose(
        [row[3:] for row in cached_scores],
        [row[3:] for row in reencoded_scores],
        rtol=1e-6,
    )


def test_word_order_affects_model_score_but_not_unigram_score(spark):
    cycle = [f"w{n}" for n in range(12)]
    rng = random.Random(0)
    train_rows = [(n, " ".join((cycle * 60)[n % 12 :])) for n in range(120)]
    model = fit_corpus_model(documents(spark, train_rows), hash_bits=12)
    rows = [(1, " ".join(cycle * 3)), (2, " ".join(rng.sample(cycle * 3, 36)))]
    ordered, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_learns_word_order_for_rare_words_with_similar_spelling(spark):
    frequent_words = [f"w{n}" for n in range(600)]
    texts = [" ".join(frequent_words)] * 80 + [
        "station cart",
        "stolen cast",
        "stallion cat",
    ] * 60
    model = fit_corpus_model(
        documents(spark, list(enumerate(texts))), broadcast_tokens=600
    )
    assert set(model.commonest["token"].to_pylist()) <= {"", *frequent_words}
    query_texts = ["station cart", "stolen cart", "stallion cart", "station cast"]
    seen_bigram, *unseen_bigrams = (
        model.score(documents(spark, list(enumerate(query_texts))))
        .orderBy("doc_id")
        .collect()
    )
    for unseen in unseen_bigrams:
        assert (
            unseen.base_score == pytest.approx(seen_bigram.base_score)
            and seen_bigram.score > unseen.score + 1
        )


@pytest.mark.parametrize("n_groups", [1, 3])
@pytest.mark.parametrize("repeats", [(1, 1, 0, 0), (1, 30, 1, 1), (1, 40_000, 700, 3)])
def test_assigns_per_symbol_probabilities_at_any_tree_depth(repeats, n_groups):
    frequencies = np.array([0.5, 1.5, 20.5, 9000.5])[np.nonzero(repeats)]
    repeats = np.trim_zeros(np.array(repeats))
    model = MaxentModel.from_frequencies(
        frequencies, 14, repeats, np.arange(len(frequencies)) % n_groups
    )
    symbols = np.arange(repeats.sum())
    query = np.column_stack([np.ones_like(symbols), symbols]).ravel(), 2 * np.arange(
        len(symbols) + 1
    )
    priors = np.repeat(frequencies, repeats) / (frequencies @ repeats)
    np.testing.assert_allclose(
        np.exp(model.log_probabilities(query))[1::2], priors, rtol=1e-4
    )
    model = model.mixed(
        model.local_update([(np.array([1, 1]), np.array([0, 2]))] * 200)
    )
    next_symbol_probs = np.exp(model.log_probabilities(query))[1::2]
    assert (
        next_symbol_probs.sum() == pytest.approx(1, abs=1e-4)
        and next_symbol_probs[1] > 0.5
    )


def test_tree_stays_small_for_billions_of_symbols():
    model = MaxentModel.from_frequencies(
        np.array([1.0, 5e6]), 4, np.array([5 * 10**9, 1000])
    )
    log_probs = model.log_probabilities(
        (np.array([0, 5 * 10**9 - 1, 5 * 10**9]), np.array([0, 3]))
    )
    assert len(model.tree.priors) < 100 and np.exp(log_probs) == pytest.approx(
        [1e-10, 1e-10, 5e-4], rel=1e-4, abs=0
    )


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    (row,) = (
        fit_corpus_model(documents(spark, []), hash_bits=10)
        .score(documents(spark, [(1, "a b")]))
        .collect()
    )
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -np.inf < row.score < 0


def test_job_fits_on_train_split_and_beats_unigram_baseline_on_held_out_split(
    spark, sample
):
    texts = {row[0]: row[1] for row in read_table_rows(sample, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    scores = queries.language_model_scores(spark, sample).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out and len(
        scores
    ) == len(texts)
    for row in scores:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            counted(texts[row.doc_id], counts)
        )
        assert row.train_tokens == counts.total()
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
