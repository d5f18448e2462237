"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import pytest

from footcast import runtime
from footcast.llm import decontamination, queries
from footcast.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import make_dataframe, collect_sorted_rows, read_table_rows

QUESTION_TEMPLATE = "{a} walks {x} {u} to the mill, and {b} walks {y} {u}. How much farther than {b} does {a} have to walk?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Alma", b="Boris", x=12, y=5, u="km")
NUMERIC_ITEM = "4 8 15 16 23 42 4 8 15 16 23 42 99 100"
SHORT_ITEM = "which of the rivers is the longest of all"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, NUMERIC_ITEM),
    (3, SHORT_ITEM),
    (4, "too short"),
    (5, None),
    (None, generate_text(-9, 30)),
]

# doc_id -> (embedded passage, expected item ids, whether the items' values were substituted).
CASES = {
    1: (BENCHMARK_ITEM, [1], False),
    2: (BENCHMARK_ITEM.lower().replace(",", " -").replace(" ", "\n"), [1], False),
    3: (BENCHMARK_ITEM.upper(), [1], False),
    4: (
        QUESTION_TEMPLATE.format(
            a="Émile", b="Yara", x="1,250.5", y="seven", u="miles"
        ),
        [1],
        True,
    ),
    5: (QUESTION_TEMPLATE.format(a="Boris", b="Alma", x=5, y=12, u="km"), [1], True),
    6: (f"{NUMERIC_ITEM} and {SHORT_ITEM}?", [2, 3], False),
    7: (" ".join(BENCHMARK_ITEM.split()[2:15]), [1], False),
    8: ("too short", [4], False),
    # Non-matches: too little overlap, merged names, a split name, mismatched units, a changed word, different numbers.
    10: (" ".join(BENCHMARK_ITEM.split()[2:14]), [], False),
    11: (QUESTION_TEMPLATE.format(a="Cleo", b="Cleo", x=3, y=4, u="km"), [], False),
    12: (
        QUESTION_TEMPLATE.replace("does {a}", "does Eli").format(
            a="Cleo", b="Dan", x=3, y=4, u="km"
        ),
        [],
        False,
    ),
    13: (
        QUESTION_TEMPLATE.replace("{y} {u}", "{y} kg").format(
            a="Cleo", b="Dan", x=3, y=4, u="km"
        ),
        [],
        False,
    ),
    14: (BENCHMARK_ITEM.replace("walks", "rides"), [], False),
    15: ("1 2 3 4 5 6 1 2 3 4 5 6 7 8 " * 50, [], False),
}
ROWS = with_edge_case_rows(
    [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(-n - 50, 20)}")
        for n, (passage, *_) in CASES.items()
    ]
)


@pytest.fixture
def benchmark(spark):
    return make_dataframe(spark, "item_id bigint, text string", BENCHMARK)


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_only_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    cases = [(doc_id, *CASES.get(doc_id, ("", [], False))[1:]) for doc_id, _ in ROWS]
    flags_df = flag_contaminated(documents(spark, ROWS), benchmark).drop("coverage")
    assert_same_rows(
        flags_df,
        [
            (doc_id, bool(item_ids), item_ids, is_variant)
            for doc_id, item_ids, is_variant in cases
        ],
    )


def test_match_reports_position_and_coverage(spark, benchmark):
    rows = [
        (1, f"three words before {BENCHMARK_ITEM} {BENCHMARK_ITEM}"),
        (None, generate_text(-9, 15)),
    ]
    matches_df = benchmark_matches(documents(spark, rows), benchmark).drop("text_hash")
    assert collect_sorted_rows(matches_df) == [
        (None, None, 0, 15, 0.5, True),
        (1, 1, 3, 22, 1.0, True),
        (1, 1, 25, 22, 1.0, True),
    ]


def test_item_shorter_than_window_requires_full_verbatim_match(spark):
    question = "Who wrote the novel Moby Dick?"
    benchmark_df = make_dataframe(
        spark,
        "item_id bigint, text string",
        [(1, question), (1, question), (2, "Ahab"), (3, "?!")],
    )
    texts = [
        question,
        f"so, {question.upper()} ahab",
        "Who wrote the novel Jane Eyre?!",
        question[:-5],
        None,
    ]
    matches_df = benchmark_matches(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).drop("text_hash")
    assert collect_sorted_rows(matches_df) == [
        (0, 1, 0, 6, 1.0, True),
        (1, 1, 1, 6, 1.0, True),
        (1, 2, 7, 1, 1.0, True),
    ]


def test_merges_matching_spans_at_nearby_offsets(spark):
    format_farm_item = "{} took a cart to the market with {} eggs and then {} sold all of them there".format
    item = format_farm_item("Alma", 12, "Alma")
    phrase = "how far is it from here to there"
    prefix, suffix = item.split(" 12 ")
    format_gift_item = "the baker gave a loaf of bread to {} and asked for nothing at all in return".format
    items = [
        (1, item),
        (2, format_gift_item("Mary Ann")),
        (3, f"{phrase} and {phrase}"),
        (4, BENCHMARK_ITEM),
    ]
    # text -> (item id, start token, covered token count, coverage, whether the match is verbatim).
    expected_matches = {
        format_farm_item("Cleo", "twenty five", "Cleo"): (1, 0, 18, 1.0, False),
        item.replace("eggs", "brown eggs"): (1, 0, 18, 1.0, True),
        item.replace("eggs", ""): (1, 0, 17, 17 / 18, True),
        "Question: "
        + format_farm_item("Cleo", "two hundred five", "Cleo"): (1, 1, 18, 1.0, False),
        format_gift_item("Cleo"): (2, 0, 17, 17 / 18, True),
        "Question: "
        + BENCHMARK_ITEM.replace("Alma", "Mary Ann").replace("Boris", "Dan"): (
            4,
            2,
            19,
            19 / 22,
            False,
        ),
    }
    # Non-matches: spans with inconsistent names, out of order or too far apart, and a phrase that would count twice.
    clean_texts = [
        format_farm_item("Cleo", "twenty five", "Dan"),
        f"{suffix} {prefix}",
        f"{prefix} {generate_text(1, 40)} {suffix}",
        phrase,
    ]
    texts = [*expected_matches, *clean_texts, f"{prefix} {prefix}"]
    benchmark_df = make_dataframe(spark, "item_id bigint, text string", items)
    matches_df = benchmark_matches(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).drop("text_hash")
    assert collect_sorted_rows(matches_df) == [
        (n, *match) for n, match in enumerate(expected_matches.values())
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, benchmark):
    df = documents(spark, ROWS)
    clean_df = drop_contaminated(df, benchmark)
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in ROWS if row[0] not in range(1, 9)],
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return f" {' '.join(''.join(c if c.isalnum() else ' ' for c in text.lower()).split())} "

    items = [
        (item_id, normalize(text))
        for item_id, text in read_table_rows(sample, "benchmark")
    ]
    texts = [
        (row[0], normalize(row[1])) for row in read_table_rows(sample, "documents")
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample).select("doc_id", "item_ids"),
        expected,
    )
