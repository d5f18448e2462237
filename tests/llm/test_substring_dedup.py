"""Tests for repeated span removal, against a brute-force sliding-window reference."""

import random
from itertools import count, repeat

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footcast.llm import queries, substring_dedup
from footcast.llm.queries_sql import REPEATED_SPAN_REMOVAL
from footcast.llm.substring_dedup import drop_repeated_text, remove_repeated_spans
from footcast.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.support import collect_sorted_rows

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def brute_force_dedup(rows, window_size):
    """Return (word count, removed word count, remaining words) for each distinct row, keyed by document id."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        doc_words, removed = words(row[1]), set()
        for start in range(len(doc_words) - window_size + 1):
            if (window := tuple(doc_words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results[row[0]] = (
            len(doc_words),
            len(removed),
            [
                word
                for position, word in enumerate(doc_words)
                if position not in removed
            ],
        )
    return results


def assert_matches_brute_force(result, rows, window_size):
    actual = result.select("doc_id", "n_words", "n_removed", "text").collect()
    expected = brute_force_dedup(rows, window_size)
    assert len(actual) == len(rows)
    for doc_id, n_words, n_removed, text in actual:
        assert (n_words, n_removed, words(text)) == expected[doc_id]


@given(st.lists(WORDS, max_size=3), WORDS)
def test_matching_statistics_are_longest_suffix_match_lengths(passages, query):
    text = b"-".join(map(b"".join, passages))
    query_text = b"".join(query)
    expected = [
        max(n for n in range(end + 1) if query_text[end - n : end] in text)
        for end in range(1, len(query_text) + 1)
    ]
    assert (
        SuffixAutomaton(build_automaton(passages)).matching_statistics(
            query, repeat(10**6)
        )
        == expected
    )


@given(WORDS)
def test_self_match_counts_only_earlier_occurrences(passage):
    text = b"".join(passage)
    expected = [
        max(n for n in range(end) if text[end - n : end] in text[: end - 1])
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton(build_automaton([passage])).matching_statistics(
            passage, count()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "fan_out"),
    [(2**22, 2**14), (0, 3)],
    ids=["small", "as if large"],
)
def test_deduplicates_highly_repetitive_small_vocabulary_texts(
    spark, monkeypatch, broadcast_bytes, fan_out
):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(
        substring_dedup, "MAX_BROADCAST_REFERENCE_BYTES", broadcast_bytes
    )
    rng = random.Random(1)
    rows = [
        (n * 7 % 101, " ".join(rng.choices("abcd", k=rng.randrange(90))))
        for n in range(80)
    ]
    result = remove_repeated_spans(
        documents(spark, rows), min_words=6, passage_windows=4, shard_passages=8
    )
    assert_matches_brute_force(result, rows, 6)


def test_handles_edge_cases_and_skew_from_shared_passage(spark):
    hot_passage = generate_text(0, 55)
    short_passage = generate_text(-5, 19)
    rows = [
        (
            n,
            f"{generate_text(n, 3 * n)} {hot_passage if n % 3 == 0 else short_passage} end{n}",
        )
        for n in range(1, 90)
    ]
    rows = with_edge_case_rows(
        [
            *rows,
            (200, "la " * 700),
            (201, hot_passage.replace(" ", "\t\n")),
            (202, hot_passage.upper()),
        ]
    )
    result = remove_repeated_spans(
        documents(spark, rows).withColumnRenamed("row", "N_Words")
    )
    assert_matches_brute_force(result, rows, 20)
    assert result.where("doc_id = 200").first().removed_spans == [(1, 700)]


def test_keeps_one_span_occurrence_across_duplicate_doc_ids(spark):
    rows = [(1, f"{prefix} {generate_text(0, 30)}") for prefix in ("first", "second")]
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows)).select("n_removed")
    ) == [(0,), (30,)]


def test_drop_repeated_text_preserves_whitespace_columns_and_blank_texts(spark):
    passage = generate_text(0, 25)
    rows = [
        (1, f" {passage}\n"),
        (2, passage),
        (3, f"Head:\n{passage}\n\nTail  end"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_repeated_text(
        documents(spark, rows).withColumnRenamed("row", "removed_spans")
    )
    extra = ("extra",) * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        deduped_df,
        [(*row, *extra) for row in (rows[0], (3, "Head:\nTail  end"), *rows[3:])],
    )


def test_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert_same_rows(
            queries.repeated_span_removal(spark, sample),
            connection.sql(REPEATED_SPAN_REMOVAL).fetchall(),
        )
