"""End-to-end pipeline tests on a synthetic corpus that gives each stage something to remove."""

import pytest

import corpus_pipeline
from footcast.llm import queries
from footcast.llm.corpus import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

ITEM = generate_text(100, 30)
PASSAGE = generate_text(101, 60)
CLEAN_TEXTS = {n: generate_text(n, 150, ("xa", "xb")[n % 2]) for n in range(20)} | {
    20: f"{generate_text(20, 99)} {PASSAGE}"
}
REJECTED_TEXTS = {
    30: "12 34 56",
    31: None,
    32: CLEAN_TEXTS[0],
    33: CLEAN_TEXTS[2].replace(" ", "  ").capitalize(),
    34: f"{PASSAGE} {generate_text(34, 99)}",
    35: f"{generate_text(35, 50)} {ITEM}",
}
ROWS = [
    (n, text, ("xa", "xb")[n % 2] if n in CLEAN_TEXTS else None, "made up", 0)
    for n, text in (CLEAN_TEXTS | REJECTED_TEXTS).items()
]


def test_pipeline_applies_all_filters_and_preserves_clean_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[*ROWS, ROWS[5]], benchmark=[(1, ITEM)])
    expected_texts = CLEAN_TEXTS | {34: generate_text(34, 99)}
    result = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(result.select("doc_id", "ids")) == list(
        zip(expected_texts, reference_token_ids(list(expected_texts.values())))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, stage):
    edge_case_rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2]
    df = documents(spark, [*ROWS, *edge_case_rows], SCHEMAS["documents"])
    result = stage(
        spark, df, write_corpus(tmp_path, benchmark=[(1, ITEM), (None, None)])
    )
    assert result.dtypes == df.dtypes
    assert CLEAN_TEXTS.items() <= set(
        collect_sorted_rows(result.select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.token_file_export,
        queries.quality_scores,
        queries.repeated_span_removal,
        queries.benchmark_contamination,
        queries.bpe_round_trip,
        queries.near_duplicates,
        queries.language_predictions,
        queries.language_model_scores,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
