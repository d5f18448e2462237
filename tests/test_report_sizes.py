"""Test that cell-level reports compress to a fraction of their raw size without losing rows."""

import gzip
from pathlib import Path

from footcast.plans import (
    csv_profiles,
    csv_profiles_sql,
    extracts,
    extracts_sql,
    report_run,
    report_run_sql,
)
from tests.support import assert_matches_sql, get_data_file_mtimes


def assert_saved_compactly(directory):
    file_contents = [
        Path(directory, name).read_bytes() for name in get_data_file_mtimes(directory)
    ]
    assert 8 * sum(map(len, file_contents)) < sum(
        len(gzip.decompress(content)) for content in file_contents
    )


def test_report_run_writes_compressed_files(spark, sample, out):
    summary_df = report_run.shift_report_run(spark, sample, output_dir=out)
    assert_matches_sql(summary_df, sample, report_run_sql.SHIFT_REPORT_RUN)
    assert_saved_compactly(out)


def test_gender_age_shift_uses_compressed_extracts(spark, sample, out):
    assert_matches_sql(
        extracts.gender_age_shift(spark, sample, output_dir=out),
        sample,
        extracts_sql.GENDER_AGE_SHIFT,
    )
    assert_saved_compactly(out)


def test_schema_is_inferred_from_compressed_files(spark, sample, out):
    columns_df = csv_profiles.report_csv_inference(spark, sample, output_dir=out)
    assert_matches_sql(columns_df, sample, csv_profiles_sql.REPORT_CSV_INFERENCE)
    assert_saved_compactly(out)
    assert not [*Path(out).rglob("*.json")]


def test_report_union_uses_compressed_files(spark, sample, out):
    assert_matches_sql(
        extracts.report_csv_union(spark, sample, output_dir=out),
        sample,
        extracts_sql.REPORT_CSV_UNION,
    )
    assert_saved_compactly(out)


def test_extract_chunks_are_compressed(spark, sample, out):
    extract_df = extracts.hourly_actuals_extract(spark, sample, output_dir=out)
    assert_matches_sql(extract_df, sample, extracts_sql.HOURLY_ACTUALS_EXTRACT)
    assert_saved_compactly(out)
