"""Summary reports for analyzing a distribution shift and evaluating the model refitted after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from footcast import defaults
from footcast.functions.dates import iso_year_week, monday_of, week_start, year_week
from footcast.functions.opening import is_live, is_open
from footcast.keys import POI_KEY
from footcast.operators import drift
from footcast.operators.cells import (
    build_cell_facts,
    get_latest_non_null_counts,
    latest_reports,
)
from footcast.operators.comparison import (
    PREDICTION_COLUMNS,
    aggregate_comparison_totals,
    is_evaluable,
    model_columns,
)
from footcast.operators.grid import add_group_labels
from footcast.operators.ranking import limit_rows
from footcast.operators.schedule import (
    filter_covered_by_model,
    filter_active,
    filter_regular_hours,
)
from footcast.period import Period
from footcast.plans.scope import ReportScope
from footcast.runtime import broadcast_lookup_if_small, new_output_dir
from footcast.sources.csv_reports import publish_report
from footcast.sources.warehouse import Warehouse


def weekly_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.FORECAST_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    limit: int = 0,
    providers: Sequence[int] = defaults.PROVIDERS,
    unknown_group: int = defaults.UNKNOWN_GROUP,
    published_dir: str | None = None,
) -> DataFrame:
    """Sum hourly actuals and predictions by calendar week, in chronological order, excluding the unknown group."""
    scope = ReportScope(Warehouse(spark, data_dir, published_dir), period, providers)
    facts = build_cell_facts(
        scope["predictions"], model_columns(baseline, evaluation), scope["trackings"]
    )
    weekly_totals = aggregate_comparison_totals(
        _filter_classified(scope, facts, unknown_group),
        year_week("calendar_dt").alias("year_week"),
    )
    report = weekly_totals.select(
        "year_week",
        "num_tracking",
        *PREDICTION_COLUMNS,
        week_start("year_week").alias("year_week_dt"),
    )
    return limit_rows(report.orderBy("year_week"), limit, ["year_week"])


def seasonality_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.FORECAST_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    providers: Sequence[int] = defaults.PROVIDERS,
    unknown_group: int = defaults.UNKNOWN_GROUP,
    published_dir: str | None = None,
) -> DataFrame:
    """Sum both models' predictions by Monday-to-Sunday week to check that the refit preserves yearly seasonality."""
    scope = ReportScope(Warehouse(spark, data_dir, published_dir), period, providers)
    facts = build_cell_facts(scope["predictions"], model_columns(baseline, evaluation))
    weekly_totals = aggregate_comparison_totals(
        _filter_classified(scope, facts, unknown_group),
        monday_of("calendar_dt").alias("year_week_dt"),
    )
    return weekly_totals.select("year_week_dt", *PREDICTION_COLUMNS)


def daily_shift_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.AROUND_SHIFT,
    evaluation: str = defaults.EVALUATION_MODEL,
    cohort_live_by: date = defaults.COHORT_GO_LIVE_CUTOFF,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV report of daily totals around the shift, overall and for older age groups, sorted by date.

    Uses a fixed cohort of POIs that were already live, so that newly added POIs are not mistaken for the shift.
    """
    timeline = cohort_timeline(
        ReportScope(Warehouse(spark, data_dir), period, providers),
        evaluation,
        cohort_live_by,
    )
    output_dir = output_dir or new_output_dir(spark, "timeline")
    return publish_report(timeline, output_dir, "daily_shift_timeline", compress=False)


def gender_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.VALIDATION_PERIOD,
    post: Period = defaults.VALIDATION_AFTER_SHIFT,
    providers: Sequence[int] = defaults.PROVIDERS,
) -> DataFrame:
    """Compare the gender distribution in open cells before and after the shift, including unknown gender."""
    return drift.compute_shift_shares(
        group_totals(Warehouse(spark, data_dir), pre, post, providers), "desc_gender"
    )


def forecast_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_AFTER_SHIFT,
    evaluation: str = defaults.EVALUATION_MODEL,
    providers: Sequence[int] = defaults.PROVIDERS,
    published_dir: str | None = None,
) -> DataFrame:
    """Compare actual and predicted gender-age shares to check that the refitted model matches the new distribution."""
    scope = ReportScope(Warehouse(spark, data_dir, published_dir), period, providers)
    facts = build_cell_facts(
        scope["predictions"], {"prediction_evaluation": evaluation}, scope["trackings"]
    )
    known_groups = drift.filter_known_segments(add_group_labels(scope["target_groups"]))
    cells = (
        scope.with_status(facts)
        .where(is_evaluable())
        .join(broadcast_lookup_if_small(known_groups), "target_group_id")
    )
    totals = drift.aggregate_by_segment(
        cells, "gender_age", "num_tracking", "prediction_evaluation"
    )
    return drift.add_percent_shares(
        totals,
        {"share_actual": "num_tracking", "share_prediction": "prediction_evaluation"},
    )


def group_totals(
    warehouse: Warehouse, pre: Period, post: Period, providers: Sequence[int]
) -> DataFrame:
    """Return per-group totals of the hourly extracts for two periods, as ``total_pre`` and ``total_post``.

    Sums the counts in open cells directly, which gives the same totals without building the extracts. As in the
    extracts, every group is included as long as each period has at least one open cell.
    """
    scope = ReportScope(warehouse, Period.covering([pre, post]), providers)
    open_counts = scope.with_status(
        get_latest_non_null_counts(scope["trackings"])
    ).where(is_live() & is_open())
    open_days = scope.live_days().where(col("open_mask") != 0)
    return (
        add_group_labels(scope["target_groups"])
        .join(
            drift.sum_by_period(open_counts, ["target_group_id"], pre, post),
            "target_group_id",
            "left",
        )
        .where(open_days.agg(bool_or(pre.holds()) & bool_or(post.holds())).scalar())
        .withColumnsRenamed({"pre": "total_pre", "post": "total_post"})
    )


def cohort_timeline(scope: ReportScope, model: str, live_by: date) -> DataFrame:
    """Return date-ordered daily totals over regular hours for POIs covered by ``model`` and live by ``live_by``."""
    active_pois = filter_active(
        scope.warehouse["poi_mapping"], scope.providers, imported_by=live_by
    )
    cohort = filter_covered_by_model(active_pois, scope.warehouse["predictions"], model)
    cohort_hours = scope["opening_hours"].join(cohort, POI_KEY, "left_semi")
    return (
        filter_regular_hours(latest_reports(scope["trackings"]), cohort_hours)
        .join(broadcast_lookup_if_small(scope["target_groups"]), "target_group_id")
        .groupBy("calendar_dt")
        .agg(
            iso_year_week("calendar_dt").alias("year_week"),
            *drift.timeline_aggs(defaults.OLDER_GROUP_MIN_AGE, defaults.UNKNOWN_GROUP),
        )
        .orderBy("calendar_dt")
    )


def _filter_classified(
    scope: ReportScope, facts: DataFrame, unknown_group: int
) -> DataFrame:
    """Filter facts to known target groups and add the status columns required by ``aggregate_comparison_totals``."""
    known_groups = scope["target_groups"].where(col("target_group_id") != unknown_group)
    return scope.with_status(
        facts.join(
            broadcast_lookup_if_small(known_groups), "target_group_id", "left_semi"
        )
    )
