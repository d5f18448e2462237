"""Run the full shift analysis as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from footcast import defaults
from footcast.functions.numbers import total
from footcast.operators import drift
from footcast.operators.comparison import PREDICTION_COLUMNS
from footcast.period import Period
from footcast.plans import reports
from footcast.plans.extracts import actual_cells
from footcast.plans.scope import ReportScope
from footcast.runtime import (
    new_output_dir,
    materialize,
    run_concurrently,
    union_by_name,
)
from footcast.sources.csv_reports import read_report, report_is_complete, write_report
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse

_INPUT_TABLES = (
    "trackings",
    "predictions",
    "pois",
    "sites",
    "poi_mapping",
    "target_groups",
    "opening_hours",
    "special_opening_hours",
)


class _Report(NamedTuple):
    name: str
    summed_column: str
    build: Callable[[], DataFrame]


def shift_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.VALIDATION_PERIOD,
    post: Period = defaults.VALIDATION_AFTER_SHIFT,
    timeline: Period = defaults.AROUND_SHIFT,
    weeks: Period = defaults.FORECAST_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    cohort_live_by: date = defaults.COHORT_GO_LIVE_CUTOFF,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full shift analysis, write its eight reports as CSV, and return a row count and a total for each.

    Reports completed by an earlier run with the same settings are skipped. The summary is computed by reading the
    files back, so it verifies the saved output.
    """
    tables = Warehouse(spark, data_dir)
    tables.check(_INPUT_TABLES)
    output_dir = output_dir or new_output_dir(spark, "shift-reports")
    storage = Storage(spark)
    comparison_options = {
        "baseline": baseline,
        "evaluation": evaluation,
        "providers": providers,
    }
    storage.claim(
        output_dir,
        {
            "data": data_dir,
            "dates": [pre, post, timeline, weeks, cohort_live_by],
            **comparison_options,
        },
    )

    build_scope = partial(ReportScope, tables, providers=providers)
    build_daily_timeline = partial(
        reports.cohort_timeline, build_scope(timeline), evaluation, cohort_live_by
    )
    build_weekly_comparison = partial(
        reports.weekly_model_comparison,
        spark,
        data_dir,
        period=weeks,
        **comparison_options,
    )

    def build_forecast_distribution() -> DataFrame:
        return reports.forecast_distribution(
            spark, data_dir, period=post, evaluation=evaluation, providers=providers
        )

    def build_seasonality_comparison() -> DataFrame:
        weekly_df = read_report(spark, f"{output_dir}/weekly_model_comparison")
        return drift.aggregate_by_segment(
            weekly_df, "year_week_dt", *PREDICTION_COLUMNS
        )

    @cache
    def get_group_totals() -> DataFrame:
        return materialize(
            reports.group_totals(tables, pre, post, providers), "group-totals"
        )

    def build_gender_age_shift() -> DataFrame:
        return drift.compute_shift_shares(
            drift.filter_known_segments(get_group_totals()), "gender_age"
        )

    # Chains run concurrently. Reports within a chain run sequentially because each reuses the previous one's results.
    chains = [
        [
            _Report(
                "pre_update_data",
                "num_tracking",
                partial(actual_cells, build_scope(pre)),
            )
        ],
        [
            _Report(
                "post_update_data",
                "num_tracking",
                partial(actual_cells, build_scope(post)),
            )
        ],
        [
            _Report("weekly_model_comparison", "num_tracking", build_weekly_comparison),
            _Report(
                "seasonality_comparison",
                "prediction_evaluation",
                build_seasonality_comparison,
            ),
        ],
        [
            _Report("gender_age_shift", "total_post", build_gender_age_shift),
            _Report(
                "gender_shift",
                "total_post",
                lambda: drift.compute_shift_shares(get_group_totals(), "desc_gender"),
            ),
        ],
        [_Report("update_data", "num_tracking", build_daily_timeline)],
        [_Report("forecast_distribution", "num_tracking", build_forecast_distribution)],
    ]
    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(_save_pending_reports, spark, chain, output_dir)
                for chain in chains
            ],
        )
    )


def _save_pending_reports(
    spark: SparkSession, chain: Sequence[_Report], output_dir: str
) -> DataFrame:
    """Write any missing or incomplete reports, then summarise the saved output of every report in the chain."""
    storage, summaries = Storage(spark), []
    for name, summed_column, build in chain:
        report_dir = f"{output_dir}/{name}"
        if not report_is_complete(storage, report_dir):
            write_report(build(), report_dir, mode="overwrite")
        agg_exprs = [
            count("*").alias("num_rows"),
            total(summed_column).cast("double").alias("total"),
        ]
        summaries.append(
            read_report(spark, report_dir).agg(lit(name).alias("report"), *agg_exprs)
        )
    return union_by_name(summaries)
