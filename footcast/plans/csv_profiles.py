"""Schema inference and column profiling for CSV files without a schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footcast import defaults
from footcast.operators.profiling import profile_columns
from footcast.period import Period
from footcast.plans.extracts import actual_cells, compared_cells
from footcast.plans.reports import cohort_timeline
from footcast.plans.scope import ReportScope
from footcast.runtime import new_output_dir, run_concurrently, union_by_name
from footcast.sources.csv_reports import read_plain_csv, write_plain_csv
from footcast.sources.warehouse import Warehouse


def describe_csv(spark: SparkSession, *, csv_dir: str) -> DataFrame:
    """Read a directory of CSV files with headers, infer the schema from the data and profile each column."""
    return profile_columns(read_plain_csv(spark, csv_dir))


def report_csv_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_PERIOD,
    timeline: Period = defaults.AROUND_SHIFT,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export three reports as CSV without a schema and profile them as a consumer would read them, inferring types."""
    output_dir = output_dir or new_output_dir(spark, "reports")
    make_scope = partial(ReportScope, Warehouse(spark, data_dir), providers=providers)
    reports = {
        "hourly_actuals_extract": partial(actual_cells, make_scope(period)),
        "hourly_model_comparison": partial(
            compared_cells, make_scope(period), baseline, evaluation
        ),
        "daily_shift_timeline": partial(
            cohort_timeline,
            make_scope(timeline),
            evaluation,
            defaults.COHORT_GO_LIVE_CUTOFF,
        ),
    }

    def export_and_profile(
        name: str, build_report: Callable[[], DataFrame]
    ) -> DataFrame:
        write_plain_csv(build_report(), f"{output_dir}/{name}", mode="overwrite")
        return describe_csv(spark, csv_dir=f"{output_dir}/{name}").select(
            lit(name).alias("report"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(export_and_profile, *report) for report in reports.items()]
        )
    )
