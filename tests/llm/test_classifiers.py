"""Tests for language identification and quality scoring, evaluated on held-out rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from footcast.llm import language_id, quality, queries
from footcast.llm.additive_model import fit_additive_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import make_dataframe, collect_sorted_rows, read_table_rows

LANGUAGES = list(SYLLABLES)
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def remainder(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def make_multilingual_rows(doc_ids):
    return [
        (n, generate_text(n, 4 + n % 40, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


def make_quality_labelled_rows(doc_ids):
    """Generate synthetic (doc_id, text, label) rows, with a quarter of the texts corrupted and labelled 0."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]
    texts = [generate_text(n, 30 + n % 70) for n in doc_ids]
    return [
        (n, text, 1) if n % 4 else (n, corruptions[n % 3](text), 0)
        for n, text in zip(doc_ids, texts)
    ]


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text.lower()}    ".encode()
        return {
            padded[start : start + n]
            for start in range(len(padded))
            for n in range(1, 5)
        }

    texts = ["Banana band", "bandana", "öl", ""]
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / (len(extract_ngrams(a)) * len(extract_ngrams(b))) ** 0.5
            for a in texts
        ]
        for b in texts
    ]
    spectra = language_id.compute_ngram_spectra(pa.array(texts))
    np.testing.assert_allclose(
        language_id._build_ngram_matrix(spectra).multiply(spectra), expected, rtol=1e-6
    )


def test_predicts_language_for_unseen_texts_and_edge_cases(spark):
    train_df = documents(
        spark,
        [*make_multilingual_rows(range(150)), (900, None, "xd"), (901, "abc", None)],
        LABELLED_SCHEMA,
    )
    model = language_id.fit_language_classifier(
        train_df, n_landmarks=30, rows_per_language=25
    )
    assert model.languages == LANGUAGES

    unseen = make_multilingual_rows(range(200, 290))
    rows = with_edge_case_rows([row[:2] for row in unseen])
    predictions = model.predict(documents(spark, rows)).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        by_id[doc_id].lang_pred == lang and by_id[doc_id].score > 0.5
        for doc_id, _, lang in unseen
    )
    for index, text in enumerate(EDGE_CASE_TEXTS):
        assert (by_id[1000 + index].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )


def test_filters_out_texts_in_unknown_languages(spark):
    rows = [
        *make_multilingual_rows(range(60)),
        (60, "日本語のテキストです", None),
        (61, "12 34", "xa"),
        (None, generate_text(0, 30), None),
    ]
    df = documents(spark, [*rows, rows[0]], LABELLED_SCHEMA)
    identified_df = language_id.fit_language_classifier(df).keep_identified(df)
    assert identified_df.columns == df.columns
    assert collect_sorted_rows(identified_df.select("doc_id")) == [
        (None,),
        (0,),
        *((n,) for n in range(60)),
    ]


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    df = documents(
        spark,
        [(1, "some text", None), (2, "1 2", None), (3, None, None)],
        LABELLED_SCHEMA,
    )
    model = language_id.fit_language_classifier(df)
    assert collect_sorted_rows(
        model.predict(df).select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]
    assert collect_sorted_rows(model.keep_identified(df).select("doc_id")) == [(1,)]


def test_language_job_does_not_leak_held_out_labels(spark, tmp_path):
    rows = make_multilingual_rows(range(120))
    masked_rows = [
        (n, text, "zz" if remainder(n, 3) == 1 else lang) for n, text, lang in rows
    ]
    actual = collect_sorted_rows(
        queries.language_predictions(
            spark, write_corpus(tmp_path, documents=masked_rows)
        )
    )
    assert [row[:3] for row in actual] == [
        (n, remainder(n, 3) == 1, lang) for n, _, lang in rows
    ]


def test_learning_feature_interaction_requires_pairwise_term():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean()

    pairwise_model = fit_additive_model(features[:2000], labels[:2000], n_pairs=1)
    assert [term for term in pairwise_model.tables if len(term) == 2] == [
        (1, 3)
    ] and accuracy(pairwise_model) > 0.9
    assert accuracy(fit_additive_model(features[:2000], labels[:2000], n_pairs=0)) < 0.6


def test_text_features_match_hand_computed_values():
    features = quality.extract_text_features(pa.array(["", "a a a B7!", "B7!"]))
    empty_features, text_features, _ = (
        dict(zip(quality.FEATURES, row)) for row in features
    )
    assert not any(empty_features.values())
    expected = {
        "mean_word_length": 6 / 4,
        "short_words": 1,
        "doubled_words": 2 / 4,
        "commonest_word": 3 / 4,
    }
    expected |= {
        "repeated_1_grams": 2 / 4,
        "repeated_2_grams": 1 / 4,
        "lower_case": 3 / 9,
    }
    expected |= {
        "log_words": np.log(5),
        "upper_case": 1 / 9,
        "digits": 1 / 9,
        "exclamations": 1 / 9,
    }
    assert text_features == pytest.approx(empty_features | expected)


def test_scores_quality_for_unseen_texts_and_edge_cases(spark):
    train_rows = make_quality_labelled_rows(range(300))
    labels = [
        *((n, label) for n, _, label in train_rows * 2),
        (0, None),
        (None, 1),
        (9999, 0),
    ]
    train_df = documents(spark, with_edge_case_rows([row[:2] for row in train_rows]))
    model = quality.fit_quality_model(
        train_df,
        make_dataframe(spark, "doc_id bigint, quality int", labels),
        max_training_rows=200,
    )

    unseen = make_quality_labelled_rows(range(400, 500))
    rows = with_edge_case_rows([row[:2] for row in unseen])
    scores = collect_sorted_rows(quality.score_quality(documents(spark, rows), model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [int(dict(scores)[n] >= 0.7) for n, _, _ in unseen] == [
        label for _, _, label in unseen
    ]


def test_quality_job_does_not_leak_held_out_labels(spark, tmp_path):
    rows = make_quality_labelled_rows(range(300))
    rng = random.Random(0)
    labels = [
        (n, rng.randrange(2) if remainder(n, 4) == 2 else label) for n, _, label in rows
    ]
    data_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in rows], labels=labels
    )
    actual = collect_sorted_rows(queries.quality_scores(spark, data_dir).drop("score"))
    assert actual == [(n, remainder(n, 4) == 2, label) for n, _, label in rows]


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    languages = {row[0]: row[2] for row in read_table_rows(sample, "documents")}
    predictions = collect_sorted_rows(
        queries.language_predictions(spark, sample).where("held_out")
    )
    assert (
        np.mean([languages[doc_id] == lang for doc_id, _, lang, _ in predictions])
        > 0.95
    )

    labels = {row[0]: row[1] for row in read_table_rows(sample, "labels")}
    scores = collect_sorted_rows(
        queries.quality_scores(spark, sample).where("held_out")
    )
    assert (
        np.mean([labels[row[0]] == row[3] for row in scores if row[0] in labels]) > 0.9
    )
