"""Tests for report job output, restart behavior and parameters."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from footcast.operators.accuracy import join_date_windows
from footcast.operators.imputation import mask_closed
from footcast.period import Period
from footcast.plans import (
    accuracy,
    accuracy_sql,
    extracts,
    extracts_sql,
    quality,
    report_run,
    report_run_sql,
    reports,
)
from footcast.plans.csv_profiles import describe_csv
from tests.awkward import EARLY_DATE
from tests.support import (
    assert_matches_sql,
    read_csv_rows,
    get_data_file_mtimes,
    day,
    days,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    stopping_at,
    write_warehouse,
)


def test_missing_baseline_is_imputed_with_peer_average_or_zero(spark, tmp_path):
    tuesday = day("2022-03-15")
    data_dir = write_warehouse(
        tmp_path,
        pois=[(1, 6, 1, 0)],
        sites=[(1, 6, EARLY_DATE)],
        poi_mapping=[(1, 6, 0)],
        target_groups=[(1, "female", "0-4", 0)],
        opening_hours=[
            (1, 6, 1, [8, 9, 10, 11]),
            (2, 6, 1, [9, 10]),
            (3, 6, 1, [9, 10]),
        ],
        special_opening_hours=[(2, 6, tuesday)],
        predictions=[
            *(("evaluation", tuesday, hour, 1, 6, 1, 1.0) for hour in range(7, 12)),
            ("baseline", tuesday, 8, 1, 6, 1, 4.25),
            *[("baseline", tuesday, 9, 2, 6, 1, 2.0)] * 3,
            ("baseline", tuesday, 9, 3, 6, 1, 3.0),
            ("baseline", tuesday, 10, 2, 6, 1, -0.5),
            ("baseline", tuesday, 11, 2, 6, 1, 99.0),
        ],
        trackings=[
            (tuesday, 8, 1, 6, 1, count, datetime(2022, 3, report_day))
            for count, report_day in ((5, 17), (9, 16))
        ],
    )
    hourly_df = extracts.hourly_model_comparison(spark, data_dir)
    assert collect_sorted_rows(
        hourly_df.select(
            "hour_local",
            "prediction_type_baseline",
            "prediction_baseline",
            "num_tracking",
        )
    ) == [
        (8, "prediction", 4.25, 5),
        (9, "average", 3.0, None),
        (10, "average", -1.0, None),
        (11, "average", 0.0, None),
    ]
    assert collect_sorted_rows(reports.weekly_model_comparison(spark, data_dir)) == [
        ("202211", 5, 6.25, 4.0, day("2022-03-14"))
    ]


def test_mask_closed_preserves_null_counts_when_open(spark):
    cells_df = make_dataframe(
        spark, "is_open int, count bigint", [(0, None), (0, 3), (1, None), (1, 3)]
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            cells_df.withColumn("masked", mask_closed(col("count")))
        )
    ] == [0, 0, None, 3]


def test_weekly_comparison_is_sorted_and_limit_returns_earliest_weeks(spark, awkward):
    weeks = reports.weekly_model_comparison(spark, awkward).collect()
    assert [week.year_week for week in weeks] == sorted(
        week.year_week for week in weeks
    )
    assert (
        reports.weekly_model_comparison(spark, awkward, limit=3).collect() == weeks[:3]
    )


def test_timeline_is_written_in_date_order(spark, awkward, out):
    timeline_df = reports.daily_shift_timeline(spark, awkward, output_dir=out)
    header, rows = read_csv_rows(out)
    assert header == timeline_df.columns
    assert [row[0] for row in rows] == [
        str(row[0]) for row in collect_sorted_rows(timeline_df)
    ]


def test_interrupted_extract_preserves_completed_chunks(spark, awkward, out):
    with stopping_at(
        extracts, "write_report", lambda _, folder, mode: folder.endswith("2022-03-24")
    ):
        extracts.hourly_actuals_extract(spark, awkward, chunk_days=5, output_dir=out)
    completed_mtimes = get_data_file_mtimes(out)
    partial_chunk_dir = Path(out, "hourly_actuals", "chunk=2022-03-20..2022-03-24")
    partial_chunk_dir.mkdir()
    (partial_chunk_dir / "part-left-over.csv").write_text("calendar_dt\n2022-03-20\n")

    extract_df = extracts.hourly_actuals_extract(
        spark, awkward, chunk_days=5, output_dir=out
    )
    assert_matches_sql(extract_df, awkward, extracts_sql.HOURLY_ACTUALS_EXTRACT)
    assert (
        completed_mtimes
        and completed_mtimes.items() < get_data_file_mtimes(out).items()
    )
    assert max(get_data_file_mtimes(out)).startswith(
        "hourly_actuals/chunk=2022-03-30..2022-03-30/"
    )
    header, rows = read_csv_rows(out)
    assert header == extract_df.columns and len(rows) == extract_df.count()

    limited_df = extracts.hourly_actuals_extract(
        spark, awkward, chunk_days=5, limit=1000, output_dir=out
    )
    assert collect_sorted_rows(limited_df) == collect_sorted_rows(extract_df)[:1000]
    with pytest.raises(ValueError, match="choose another folder"):
        extracts.hourly_actuals_extract(
            spark,
            awkward,
            period=Period.parse("2022-03-16..2022-03-18"),
            output_dir=out,
        )


def test_extract_reads_from_written_chunks_and_stops_at_limit(spark, awkward, out):
    limited_rows = collect_sorted_rows(
        extracts.hourly_actuals_extract(spark, awkward, limit=10, output_dir=out)
    )
    assert [path.name for path in Path(out, "hourly_actuals").glob("chunk=*")] == [
        "chunk=2022-03-15..2022-03-16"
    ]
    extract_df = extracts.hourly_actuals_extract(spark, awkward, output_dir=out)
    assert limited_rows == collect_sorted_rows(extract_df)[:10] and all(
        path.endswith(".csv.gz") for path in extract_df.inputFiles()
    )


def test_reversed_period_returns_empty_extract(spark, awkward):
    assert extracts.hourly_actuals_extract(
        spark, awkward, period=Period.parse("2022-03-30..2022-03-15")
    ).isEmpty()


def test_resumed_report_run_writes_only_missing_reports(spark, awkward, out):
    with stopping_at(
        report_run,
        "write_report",
        lambda _, folder, mode: folder.endswith("/gender_shift"),
    ):
        report_run.shift_report_run(spark, awkward, output_dir=out)
    completed_mtimes = get_data_file_mtimes(out)
    assert len({path.split("/")[0] for path in completed_mtimes}) == 7

    summary_df = report_run.shift_report_run(spark, awkward, output_dir=out)
    assert_matches_sql(summary_df, awkward, report_run_sql.SHIFT_REPORT_RUN)
    assert completed_mtimes.items() < get_data_file_mtimes(out).items()


def test_report_run_validates_input_schemas_before_writing(spark, tmp_path, out):
    data_dir = write_warehouse(tmp_path / "tables")
    pq.write_table(
        pa.table({"site_id": ["1"], "provider_id": [6]}), f"{data_dir}/sites.parquet"
    )
    with pytest.raises(
        ValueError,
        match="site_id should be bigint but is string.*batch_import_dt .* is missing",
    ):
        report_run.shift_report_run(spark, data_dir, output_dir=out)
    assert not Path(out).exists()


def test_describe_csv_profiles_all_values_in_external_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,share,flag,note\n9007199254740992,1,true,\n9007199254740993,,TRUE,\n"
    )
    (tmp_path / "b.csv").write_text('id,share,flag,note\n,2.5,true,""\n')
    assert collect_sorted_rows(describe_csv(spark, csv_dir=str(tmp_path))) == [
        ("flag", "other", 3, 0, 2, None, None, None),
        ("id", "whole", 3, 1, 2, *[2.0**53] * 3),
        ("note", "empty", 3, 3, 0, None, None, None),
        ("share", "real", 3, 1, 2, 1.0, 2.5, 1.75),
    ]


@pytest.mark.parametrize(("length", "step"), [(16, 7), (3, 7), (1, 1)])
def test_join_date_windows_matches_rows_to_containing_windows(spark, length, step):
    start_date = day("2022-03-15")
    dates = days("2022-02-01", "2022-04-30")
    windows = [
        (
            start_date + timedelta(n * step),
            start_date + timedelta(n * step + length - 1),
        )
        for n in range(-60, 60)
    ]
    joined_df = join_date_windows(
        make_dataframe(spark, "calendar_dt date", [(d,) for d in dates]),
        Period(*windows[60]),
        step,
    )
    assert collect_sorted_rows(joined_df) == [
        (d, start, end) for d in dates for start, end in windows if start <= d <= end
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_approx_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {accuracy_sql.SCORED} SELECT model_name, hour_local, list(abs_error) FROM scored GROUP BY ALL"
    errors = {
        (model, hour): values
        for model, hour, values in zip(*run_sql(data_dir, sql).to_pydict().values())
    }
    estimates = collect_sorted_rows(accuracy.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(errors)
    for model, hour, count, *quantiles in estimates:
        values = errors[model, hour]
        assert count == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert sum(value < estimate for value in values) <= (q + 0.002) * count + 1
            assert sum(value <= estimate for value in values) >= (q - 0.002) * count - 1


def test_approx_distinct_poi_counts_are_within_five_percent(spark, tmp_path):
    tracking_rows = [
        (date, 8, poi + day_index * 1000, provider, group, None, datetime(2022, 3, 1))
        for day_index, date in enumerate(days("2022-01-29", "2022-02-02"))
        for group, num_pois in ((1, 9000), (99, 3))
        for poi in range(num_pois)
        for provider in (6, 7)
    ]
    expected_pois = defaultdict(set)
    for date, _, poi, provider, group, *_ in tracking_rows:
        for grain, start in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("month", date.replace(day=1)),
        ):
            expected_pois[grain, start, group].add((poi, provider))
    data_dir = write_warehouse(tmp_path, trackings=tracking_rows + tracking_rows[:500])
    estimates = collect_sorted_rows(quality.approx_reporting_pois(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(expected_pois.keys())
    assert all(
        row[3] == pytest.approx(len(expected_pois[row[:3]]), rel=0.05)
        for row in estimates
    )
