"""Tests for streaming jobs and incremental merges: corrections, late data, batch boundaries and restarts."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footcast.period import Period
from footcast.plans.weekly_totals import WeeklyTotals
from footcast.sources.dated_table import DateBlocks, DatePartitionedTable
from footcast.sources.versioned_table import VersionedTable
from footcast.sources.warehouse import SCHEMAS, Warehouse
from footcast.streaming import (
    counts,
    counts_sql,
    scoring,
    scoring_sql,
    training_examples,
)
from footcast.streaming.batches import BatchPartitionedTable
from footcast.streaming.count_views import (
    MicroBatch,
    ForecastErrors,
    LatestCounts,
    PoiDaySums,
    ShiftAlerts,
    ShiftTimeline,
)
from footcast.streaming.replay import run_available_now
from tests import plain_tfrecord as plain
from tests.awkward import GROUPS, make_census_line
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_data_file_mtimes,
    day,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    stopping_at,
    read_table_rows,
    write_warehouse,
)

MONDAY = day("2022-03-07")
YOUNG, OLD = 1, 3


def report(day_offset, group, count, version=0):
    return (
        MONDAY + timedelta(day_offset),
        8,
        1,
        6,
        group,
        count,
        datetime(2023, 1, 1, version),
    )


def append_file(data_dir, table_name, rows):
    """Write the rows to a new Parquet file in the table directory and return the directory path."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def run_monitor_with_reports(monitor, tmp_path, *reports):
    """Ingest the reports and return the rows of the monitor's only view. Each call restarts the stream."""
    source_dir = append_file(tmp_path / "arrivals", "trackings", list(reports))
    run_available_now(
        monitor.follow(
            monitor.spark.readStream.schema(SCHEMAS["trackings"]).parquet(source_dir)
        )
    )
    (view,) = monitor.views.values()
    return collect_sorted_rows(view.read())


def test_upsert_keeps_latest_report_regardless_of_arrival_order(
    spark, empty, tmp_path, out
):
    monitor = counts.CountMonitor(Warehouse(spark, empty), out, [LatestCounts])
    view = monitor.views[LatestCounts]
    unrelated_report = report(200, OLD, 1)
    assert run_monitor_with_reports(
        monitor, tmp_path, report(0, OLD, 9, 2), unrelated_report
    ) == [report(0, OLD, 9, 2), unrelated_report]
    unrelated_files = view.read(
        Period(unrelated_report[0], unrelated_report[0])
    ).inputFiles()
    assert run_monitor_with_reports(
        monitor, tmp_path, report(0, OLD, 50, 1), report(0, OLD, 9, 2)
    )[0] == report(0, OLD, 9, 2)
    assert run_monitor_with_reports(monitor, tmp_path, report(0, OLD, None, 3)) == [
        report(0, OLD, None, 3),
        unrelated_report,
    ]
    assert (
        view.read(Period(unrelated_report[0], unrelated_report[0])).inputFiles()
        == unrelated_files
    )


@pytest.mark.parametrize("block_days", [1, 7, 28])
def test_late_correction_to_baseline_week_retracts_alert(
    spark, tmp_path, out, block_days
):
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path / "tables", target_groups=GROUPS)
    )
    monitor = counts.CountMonitor(warehouse, out, [ShiftAlerts], DateBlocks(block_days))
    reports_at_threshold = [
        report(0, YOUNG, 80),
        report(0, OLD, 20),
        report(28, YOUNG, 70),
        report(28, OLD, 30),
    ]
    assert run_monitor_with_reports(monitor, tmp_path, *reports_at_threshold) == []
    assert run_monitor_with_reports(monitor, tmp_path, report(34, OLD, 1)) == [
        (1, 6, MONDAY + timedelta(28), 101, 31, 100, 20)
    ]
    assert (
        run_monitor_with_reports(monitor, tmp_path, report(0, OLD, 21, version=1)) == []
    )


def test_retracting_only_count_removes_daily_forecast_error(spark, tmp_path, out):
    predictions = [("model", *report(0, OLD, 0)[:5], 4.5)] * 2
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path / "tables", predictions=predictions)
    )
    monitor = counts.CountMonitor(warehouse, out, [ForecastErrors])
    assert run_monitor_with_reports(monitor, tmp_path, report(0, OLD, 3)) == [
        ("model", MONDAY, 1, 3, 4.5, 1.5)
    ]
    assert (
        run_monitor_with_reports(monitor, tmp_path, report(0, OLD, None, version=1))
        == []
    )


@pytest.mark.parametrize("last_view", [LatestCounts, PoiDaySums, ShiftTimeline])
def test_count_stream_resumes_after_crash(spark, awkward, out, last_view):
    with stopping_at(
        last_view, "refresh", lambda _, batch: batch.number == 1, after=True
    ):
        counts.stream_shift_timeline(spark, awkward, output_dir=out)
    resumed_df = counts.stream_shift_timeline(spark, awkward, output_dir=out)
    assert_matches_sql(resumed_df, awkward, counts_sql.STREAM_SHIFT_TIMELINE)
    assert len(get_data_file_mtimes(f"{out}/checkpoint/commits")) == 3


@pytest.fixture
def opened(monkeypatch):
    """Record the files read from date-partitioned tables."""
    files = []
    original_read_blocks = DatePartitionedTable.read_blocks

    def read_blocks_spy(table, starts):
        df = original_read_blocks(table, starts)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DatePartitionedTable, "read_blocks", read_blocks_spy)
    return files


def test_single_row_batch_prunes_count_partitions_and_rewrites_no_files(
    spark, awkward, out, opened
):
    monitor = counts.CountMonitor(Warehouse(spark, awkward), out)
    monitor.merge(
        make_dataframe(
            spark, SCHEMAS["trackings"], [report(n, OLD, 5) for n in range(20)]
        ),
        0,
    )
    mtimes_before = get_data_file_mtimes(out)
    opened.clear()
    monitor.merge(
        make_dataframe(spark, SCHEMAS["trackings"], [report(3, OLD, 7, version=1)]), 1
    )
    assert {Path(path).parent.name for path in opened if "latest_counts" in path} == {
        "block_1d=2022-03-10"
    }
    assert mtimes_before.items() < get_data_file_mtimes(out).items()
    assert [
        row[2] for row in collect_sorted_rows(monitor.views[ShiftTimeline].read())
    ] == [5] * 3 + [7] + [5] * 16


def test_compaction_removes_superseded_reports_after_crash(
    spark, empty, out, monkeypatch
):
    def merge_version(version):
        monitor.merge(
            make_dataframe(
                spark, SCHEMAS["trackings"], [report(0, OLD, version, version)]
            ),
            version,
        )

    monkeypatch.setattr("footcast.sources.versioned_table.MAX_DELTAS", 3)
    monitor = counts.CountMonitor(Warehouse(spark, empty), out, [LatestCounts])
    merge_version(0)
    merge_version(1)
    with stopping_at(DatePartitionedTable, "write_blocks", lambda *_: True):
        merge_version(2)
    merge_version(2)
    assert collect_sorted_rows(
        monitor.views[LatestCounts].table.versions([MONDAY])
    ) == [report(0, OLD, 2, 2)]


def test_batch_above_broadcast_threshold_shuffles_once_per_view(
    spark, awkward, out, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(spark, awkward)
    monitor = counts.CountMonitor(warehouse, out, blocks=DateBlocks())
    reports_df = warehouse["trackings"]
    is_late = "calendar_dt < '2022-04-01' AND pmod(hash(poi_id, hour_local, reported_at), 3) = 0"
    monkeypatch.setattr(
        "footcast.runtime.MAX_BROADCAST_ROWS", reports_df.where(is_late).count() // 2
    )
    monitor.merge(reports_df.where(f"NOT ({is_late})"), 0)
    monitor.merge(reports_df.where(is_late), 1)
    for view_class, sql in {
        LatestCounts: counts_sql.STREAM_TRACKINGS_UPSERT,
        ShiftTimeline: counts_sql.STREAM_SHIFT_TIMELINE,
        ShiftAlerts: counts_sql.STREAM_SHIFT_ALERTS,
        ForecastErrors: counts_sql.STREAM_FORECAST_ERROR,
    }.items():
        assert_matches_sql(monitor.views[view_class].read(), awkward, sql)

    monkeypatch.setattr("footcast.runtime.MAX_BROADCAST_ROWS", 0)
    for view in (
        monitor.views[LatestCounts],
        monitor.views[ShiftAlerts],
        monitor.views[ForecastErrors].upstream,
    ):
        plan = physical_plan(view.derive(MicroBatch.of(reports_df, 2)))
        assert plan.count("Exchange") == 1 and "Join" not in plan


def test_micro_batches_respect_max_batch_bytes(spark, tmp_path, out, monkeypatch):
    for version in range(4):
        table_dir = append_file(tmp_path, "trackings", [report(0, OLD, 5, version)])
    file_bytes = next(Path(table_dir).iterdir()).stat().st_size
    monkeypatch.setattr(
        "footcast.streaming.replay.MAX_BATCH_BYTES", file_bytes * 5 // 2
    )
    stored_df = counts.stream_trackings_upsert(
        spark, str(tmp_path), batches=1, output_dir=out
    )
    assert (
        collect_sorted_rows(stored_df) == [report(0, OLD, 5, 3)]
        and len(get_data_file_mtimes(f"{out}/checkpoint/commits")) == 2
    )


def test_deduplicating_late_store_day_reads_only_its_date_partition(
    spark, awkward, out, opened
):
    calendar_df = scoring.calendar_feature_table(spark, awkward, horizon_years=0)
    scores_table = scoring.DailyScoresTable(
        spark, out, calendar_df, scoring.load_network(spark, None)
    )
    rows = [(1, 6, MONDAY + timedelta(n), n) for n in range(9)]
    scores_table.append(make_dataframe(spark, SCHEMAS["daily_customers"], rows[:8]), 0)
    opened.clear()
    scores_table.append(
        make_dataframe(spark, SCHEMAS["daily_customers"], [rows[0], rows[8]]), 1
    )
    assert [Path(path).parent.name for path in opened] == [f"block_1d={MONDAY}"]
    assert [row[:4] for row in collect_sorted_rows(scores_table.read())] == rows


def test_stream_picks_up_files_appended_to_single_file_table(spark, tmp_path, out):
    for version, count in enumerate([5, 2]):
        append_file(tmp_path, "trackings", [report(0, OLD, count, version)])
        stored_df = counts.stream_trackings_upsert(spark, str(tmp_path), output_dir=out)
        assert collect_sorted_rows(stored_df) == [report(0, OLD, count, version)]


def test_scoring_resumes_after_crash(spark, awkward, out):
    with stopping_at(
        scoring.DailyScoresTable,
        "append",
        lambda _, __, batch_id: batch_id == 1,
        after=True,
    ):
        scoring.stream_daily_scoring(spark, awkward, output_dir=out)
    resumed_df = scoring.stream_daily_scoring(spark, awkward, output_dir=out)
    assert_matches_sql(resumed_df, awkward, scoring_sql.STREAM_DAILY_SCORING)


def test_dates_outside_precomputed_calendar_are_scored(spark, awkward, tmp_path, out):
    calendar_df = scoring.calendar_feature_table(spark, awkward, horizon_years=0)
    scores_table = scoring.DailyScoresTable(
        spark, out, calendar_df, scoring.load_network(spark, None)
    )
    rows = [(1, 6, day("2019-05-05"), 3), (1, 6, day("2021-05-05"), None)]
    scores_table.append(make_dataframe(spark, SCHEMAS["daily_customers"], rows), 0)
    assert_matches_sql(
        scores_table.read(),
        write_warehouse(tmp_path, daily_customers=rows),
        scoring_sql.STREAM_DAILY_SCORING,
    )


def test_new_census_lines_are_encoded_without_refitting(spark, tmp_path, out):
    def encode():
        encoded_df = training_examples.stream_census_encode(
            spark, str(tmp_path), batches=2, output_dir=out
        )
        return collect_sorted_rows(encoded_df.select("line_id", "age"))

    append_file(
        tmp_path,
        "census_lines",
        [
            (n, "train", "a", n, make_census_line(f0=age))
            for n, age in ((1, "20"), (2, "60"))
        ],
    )
    append_file(
        tmp_path,
        "census_lines",
        [(3, "test", "b", 1, "header"), (4, "test", "b", 2, make_census_line(f0="30"))],
    )
    assert encode() == [(4, 0.25)]
    append_file(
        tmp_path,
        "census_lines",
        [
            (5, "train", "a", 3, make_census_line(f0="99")),
            (6, "test", "b", 3, "too, short"),
        ],
    )
    append_file(
        tmp_path, "census_lines", [(7, "test", "b", 4, make_census_line(f0="70"))]
    )
    assert encode() == [(4, 0.25), (7, 1.25)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/invalid_lines").select("line_id", "reason")
    ) == [(6, "field_count")]


def test_streaming_sample_is_independent_of_batch_boundaries_and_restarts(
    spark, awkward, tmp_path, out
):
    shards = read_table_rows(awkward, "example_shards")
    reversed_data_dir = write_warehouse(
        tmp_path / "backwards", example_shards=shards[::-1]
    )
    single_batch_sample = collect_sorted_rows(
        training_examples.stream_example_sample(spark, reversed_data_dir, batches=1)
    )
    assert Counter(row[0] for row in {*single_batch_sample}) == {
        "train": 500,
        "test": 6,
    }
    assert {*single_batch_sample} <= {
        (mode, *row)
        for mode in ("train", "test")
        for row in plain.expected_export_rows(shards, mode)
    }

    with stopping_at(
        BatchPartitionedTable,
        "write",
        lambda _, __, batch_id: batch_id == 1,
        after=True,
    ):
        training_examples.stream_example_sample(spark, awkward, output_dir=out)
    assert (
        collect_sorted_rows(
            training_examples.stream_example_sample(spark, awkward, output_dir=out)
        )
        == single_batch_sample
    )


def test_merge_updates_only_affected_weeks_and_is_idempotent(spark, out):
    totals = WeeklyTotals(spark, out, DateBlocks(7))
    next_monday = MONDAY + timedelta(7)
    totals.merge(
        make_dataframe(
            spark,
            SCHEMAS["trackings"],
            [report(0, OLD, 5), report(7, OLD, 6), report(8, OLD, None)],
        ),
        0,
    )
    first_week_files = totals.table.read(Period(MONDAY, MONDAY)).inputFiles()
    late_df = make_dataframe(
        spark, SCHEMAS["trackings"], [report(7, OLD, 2, version=1)] * 2
    )
    with stopping_at(DatePartitionedTable, "write_blocks", lambda *_: True):
        totals.merge(late_df, 1)

    assert collect_sorted_rows(totals.merge(late_df, 1)) == [
        (1, 6, next_monday, "update", 2, 6, 2, 2)
    ]
    assert totals.merge(late_df, 2).isEmpty()
    assert collect_sorted_rows(totals.table.read()) == [
        (1, 6, MONDAY, 1, 5),
        (1, 6, next_monday, 2, 2),
    ]
    assert totals.table.read(Period(MONDAY, MONDAY)).inputFiles() == first_week_files


def test_merge_interrupted_after_last_write_must_be_retried_first_and_applies_once(
    spark, out
):
    totals = WeeklyTotals(spark, out)
    first_df, second_df = (
        make_dataframe(spark, SCHEMAS["trackings"], [report(n, OLD, 5)])
        for n in range(2)
    )
    with stopping_at(VersionedTable, "add", lambda *_: True, after=True):
        totals.merge(first_df, 0)
    with pytest.raises(RuntimeError, match="delivery 0 was stopped"):
        totals.merge(second_df, 1)

    expected_inserts = [(1, 6, MONDAY, "insert", None, None, 1, 5)]
    assert collect_sorted_rows(totals.merge(first_df, 0)) == expected_inserts
    assert collect_sorted_rows(totals.merge(second_df, 1)) == [
        (1, 6, MONDAY, "update", 1, 5, 2, 10)
    ]
    assert collect_sorted_rows(totals.merge(first_df, 0)) == expected_inserts
    assert collect_sorted_rows(totals.table.read()) == [(1, 6, MONDAY, 2, 10)]


def test_merge_discards_superseded_reports(spark, out, monkeypatch):
    monkeypatch.setattr("footcast.sources.versioned_table.MAX_DELTAS", 2)
    totals = WeeklyTotals(spark, out)
    totals.merge(
        make_dataframe(
            spark,
            SCHEMAS["trackings"],
            [report(0, OLD, n, version=n) for n in range(20)],
        ),
        0,
    )
    changes_df = totals.merge(
        make_dataframe(spark, SCHEMAS["trackings"], [report(0, OLD, None, version=21)]),
        1,
    )
    assert collect_sorted_rows(changes_df) == [(1, 6, MONDAY, "update", 1, 19, 1, 0)]
    assert pq.read_table(f"{out}/cells").num_rows == 1
