"""Tests for the properties that let jobs scale to large and skewed tables."""

import random
import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from footcast import defaults, runtime
from footcast.keys import CELL_KEY
from footcast.operators import cells
from footcast.operators.ranking import limit_rows, top_n_per_group
from footcast.operators.series import store_days
from footcast.plans import (
    accuracy,
    accuracy_sql,
    census,
    drift,
    examples,
    extracts,
    extracts_sql,
    grid,
    grid_sql,
    holidays,
    holidays_sql,
    reports,
    reports_sql,
)
from tests.awkward import make_census_line
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    day,
    physical_plan,
    collect_sorted_rows,
    write_warehouse,
)


def count_shuffled_rows(df):
    """Execute a DataFrame with a single shuffle and return the number of shuffle records written."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize(
    "one_row_each", [cells.latest_reports, cells.distinct_predictions, store_days]
)
def test_skewed_key_is_partially_aggregated_before_shuffle(spark, one_row_each):
    skewed_df = spark.range(30_000, numPartitions=4).withColumns(
        {
            "poi_id": expr("if(id % 3 = 0, -1, id)"),
            "calendar_dt": lit(day("2022-03-15")),
            "reported_at": lit(datetime(2022, 3, 15)),
            **dict.fromkeys(
                ["model_name", "hour_local", "provider_id", "target_group_id"], lit(1)
            ),
            **dict.fromkeys(["num_tracking", "prediction", "customers"], lit(7)),
        }
    )
    assert count_shuffled_rows(one_row_each(skewed_df)) == 20_000 + 4


def test_weekly_comparison_scans_and_shuffles_facts_once(spark, sample, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(reports.weekly_model_comparison(spark, sample))
    for table in ("trackings", "predictions"):
        (pushed_filters,) = re.findall(
            rf"/{table}.parquet.*PushedFilters: (.*), ReadSchema", plan
        )
        assert (
            "GreaterThanOrEqual(calendar_dt,2022-01-01)" in pushed_filters
            and "EqualTo(provider_id,6)" in pushed_filters
        )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(calendar_dt#\d+, hour_local#\d+, poi_id",
                plan,
            )
        )
        == 1
    )
    assert "Generate" not in plan


def test_cell_facts_scale_partitions_with_input_and_skip_map_side_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", 500)
    num_rows = 2000 * runtime.parallelism(spark)
    predictions_df = spark.range(num_rows, numPartitions=1).withColumns(
        {
            "model_name": lit("a"),
            "prediction": lit(1.0),
            **dict.fromkeys(CELL_KEY, col("id")),
        }
    )
    facts_df = cells.build_cell_facts(predictions_df, {"prediction": "a"})
    assert "Aggregate" not in physical_plan(facts_df).rpartition("Exchange")[2]
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            facts_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 650


@pytest.mark.parametrize(
    "job",
    [
        grid.dense_cell_grid,
        grid.imputed_predictions,
        holidays.closed_day_calendar,
        holidays.closed_periods,
        holidays.holiday_encoding_regional,
        holidays.holiday_encoding_8d,
    ],
)
def test_explode_runs_in_parallel_with_no_downstream_shuffle_or_sort(
    spark, awkward, job
):
    result_df = job(spark, awkward)
    downstream_plan, generate_match, _ = physical_plan(result_df).partition("Generate ")
    assert generate_match and not re.search(r"Exchange|Sort |Window", downstream_plan)
    assert len({*collect_sorted_rows(result_df.select(spark_partition_id()))}) > 1


def test_closed_periods_are_computed_once_per_store_without_broadcast(
    spark, sample, configure
):
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = physical_plan(
        holidays.closed_day_distance(spark, sample).where("days_since_last = 1")
    )
    assert "BroadcastExchange" not in plan and plan.count("zip_with") == 1


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (extracts.hourly_model_comparison, extracts_sql.HOURLY_MODEL_COMPARISON),
        (reports.gender_shift, reports_sql.GENDER_SHIFT),
        (grid.imputed_predictions, grid_sql.IMPUTED_PREDICTIONS),
        (holidays.holiday_encoding_8d, holidays_sql.HOLIDAY_ENCODING_8D),
        (holidays.holiday_encoding_refresh, holidays_sql.HOLIDAY_ENCODING_REFRESH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward, configure, monkeypatch, job, sql
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(runtime, "MAX_LOOKUP_BYTES", 0)
    result_df = job(spark, awkward)
    assert_matches_sql(result_df, awkward, sql)
    assert "Broadcast" not in physical_plan(result_df)


@pytest.mark.parametrize(
    "job",
    [
        reports.weekly_model_comparison,
        reports.forecast_distribution,
        accuracy.model_error_by_segment,
        drift.shift_date_detection,
        drift.share_corrected_forecast,
        grid.imputed_predictions,
    ],
)
def test_facts_are_not_shuffled_by_low_cardinality_group_keys(
    spark, awkward, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(job(spark, awkward))
    assert not re.search(
        r"hashpartitioning\((provider_id#\w+, )?target_group_id#\w+, \d+\)", plan
    )


def test_scores_match_sql_when_model_count_exceeds_pivot_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_MODELS_SIDE_BY_SIDE", 1)
    assert_matches_sql(
        accuracy.model_error_by_segment(spark, awkward),
        awkward,
        accuracy_sql.MODEL_ERROR_BY_SEGMENT,
    )
    assert_matches_sql(
        accuracy.transfer_goal_check(spark, awkward),
        awkward,
        accuracy_sql.TRANSFER_GOAL_CHECK,
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_ranks_skewed_group_in_two_stages(spark, size):
    skewed_df = spark.range(40_000).withColumn(
        "group", expr("if(id < 2, 'tiny', 'huge')")
    )
    top_df = top_n_per_group(skewed_df, "group", [desc("id")], size, "place")
    assert re.search(r"WindowGroupLimit .* Partial|xxhash64", physical_plan(top_df))
    expected = [(40_000 - rank, "huge", rank) for rank in range(size, 0, -1)]
    assert collect_sorted_rows(top_df) == [(0, "tiny", 2), (1, "tiny", 1), *expected]


def test_large_limit_avoids_single_partition_sort(spark, monkeypatch):
    monkeypatch.setattr("footcast.operators.ranking.MAX_ROWS_SORTED_IN_ONE_TASK", 10)
    limited_df = limit_rows(spark.range(999, -1, -1), 700, ["id"])
    assert limited_df.collect() == [
        (n,) for n in range(700)
    ] and "TakeOrdered" not in physical_plan(limited_df)


@pytest.mark.parametrize(
    ("job", "kept"),
    [(census.census_preprocess, ["checked-lines"]), (examples.example_export_full, [])],
)
def test_only_expected_temp_tables_are_retained_until_cleanup(
    spark, awkward, out, tmp_path, monkeypatch, job, kept
):
    # Use an isolated directory, since other applications may be writing to the session's shared folder.
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    with runtime.releasing_tables():
        job(spark, awkward, output_dir=out)
        assert [
            table_dir.name.rpartition("-")[0]
            for table_dir in {file.parent for file in shared_dir.rglob("part-*")}
        ] == kept
    assert not [*shared_dir.glob("footcast/*")]


def test_single_small_file_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        (n, "train", "a", n, make_census_line(f2=rng.randbytes(200).hex()))
        for n in range(2000)
    ]
    parsed_df = census.census_parse(
        spark, write_warehouse(tmp_path, census_lines=lines)
    )
    assert "RLIKE" not in physical_plan(parsed_df).partition("Exchange")[2]
    partition_ids = collect_sorted_rows(parsed_df.select(spark_partition_id()))
    assert len(partition_ids) == 2000 and len({*partition_ids}) > 1


def test_small_encoding_writes_one_file_per_date_partition(spark, awkward, out):
    holidays.holiday_encoding_4d(spark, awkward, output_dir=out)
    assert len(get_data_file_mtimes(out)) == len(
        holidays.QUARTERS.starts(defaults.ENCODING_PERIOD)
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 groups"):
        runtime.collect_bounded(spark.range(10**12), 5, "groups")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_mock_session({}))
