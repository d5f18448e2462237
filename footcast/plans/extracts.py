"""Cell-level CSV extracts of actual counts and forecasts, and the reports derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footcast import defaults
from footcast.functions.dates import HOURS_PER_DAY, format_date_hour
from footcast.keys import CELL_KEY
from footcast.operators import drift
from footcast.operators.cells import build_cell_facts, get_latest_non_null_counts
from footcast.operators.comparison import (
    PREDICTION_TYPE_COLUMNS,
    PREDICTION_COLUMNS,
    compare_cells,
    model_columns,
)
from footcast.operators.grid import (
    add_group_labels,
    expand_groups,
    join_packed_cells,
    live_days,
    expand_open_slots,
)
from footcast.operators.imputation import compute_peer_averages
from footcast.operators.ranking import limit_rows
from footcast.period import Period
from footcast.plans.scope import ReportScope
from footcast.runtime import (
    ScratchSpace,
    broadcast_lookup_if_small,
    broadcast_if_small,
    new_output_dir,
    run_concurrently,
    union_by_name,
)
from footcast.sources.csv_reports import (
    publish_report,
    read_report,
    report_is_complete,
    write_report,
)
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse

_CELL_COLUMNS = [
    "calendar_dt",
    "hour_local",
    "calendar_dt_hour",
    "poi_id",
    "provider_id",
    "target_group_id",
    "desc_gender",
    "min_age",
    "age_bucketized",
    "is_special_dt",
    "is_open",
]


def hourly_actuals_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_PERIOD,
    limit: int = 0,
    chunk_days: int = 2,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every open cell in ``period`` and its count (null if missing) to CSV, in chunks of ``chunk_days`` days.

    Each chunk is scanned, joined and committed independently to a directory under ``hourly_actuals``, so a restart
    writes only the missing chunks. Returns the saved chunks, unioned by column name. If ``limit`` is set, processing
    stops at the chunk that reaches it, and the first ``limit`` rows are written to ``hourly_actuals_head``.
    """
    output_dir = output_dir or new_output_dir(spark, "extract")
    scope = ReportScope(Warehouse(spark, data_dir), period, providers)
    if not period.num_days:
        return publish_report(actual_cells(scope), output_dir, "hourly_actuals_head")

    storage = Storage(spark)
    report_dir = f"{output_dir}/hourly_actuals"
    storage.claim(
        report_dir,
        {
            "data": data_dir,
            "period": period,
            "chunk_days": chunk_days,
            "providers": providers,
        },
    )
    chunk_dirs = {
        chunk: f"{report_dir}/chunk={chunk}" for chunk in period.chunks(chunk_days)
    }
    with ScratchSpace() as scratch:
        pois = scratch.table(scope.scheduled_pois(), "scheduled-pois")
        chunk_loaders = [
            partial(_load_or_write_chunk, replace(scope, period=chunk), pois, path)
            for chunk, path in chunk_dirs.items()
        ]
        if not limit:
            return union_by_name(run_concurrently(spark, chunk_loaders))
        chunk_dfs, remaining_rows = [], limit
        for load_chunk in chunk_loaders:
            row_count = (chunk_df := load_chunk()).count()
            chunk_dfs.append(
                chunk_df
                if row_count <= remaining_rows
                else limit_rows(chunk_df, remaining_rows, CELL_KEY)
            )
            if (remaining_rows := remaining_rows - row_count) <= 0:
                break
    return publish_report(union_by_name(chunk_dfs), output_dir, "hourly_actuals_head")


def hourly_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    limit: int = 0,
    providers: Sequence[int] = defaults.PROVIDERS,
    published_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV report of the actual count and both forecasts for every open cell the evaluation model predicts.

    Missing baseline predictions are imputed with peer averages so that both models are evaluated on the same cells.
    """
    report = compared_cells(
        ReportScope(Warehouse(spark, data_dir, published_dir), period, providers),
        baseline,
        evaluation,
    )
    output_dir = output_dir or new_output_dir(spark, "comparison")
    return publish_report(
        limit_rows(report, limit, CELL_KEY), output_dir, "hourly_model_comparison"
    )


def gender_age_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.VALIDATION_PERIOD,
    post: Period = defaults.VALIDATION_AFTER_SHIFT,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the pre-shift and post-shift hourly extracts and compare their gender-age distributions."""
    output_dir = output_dir or new_output_dir(spark, "extracts")
    warehouse = Warehouse(spark, data_dir)

    def publish_extract(name: str, period: Period) -> DataFrame:
        extract = publish_report(
            actual_cells(ReportScope(warehouse, period, providers)), output_dir, name
        )
        return drift.filter_known_segments(extract)

    extract_tasks = [
        partial(publish_extract, "pre_update_data", pre),
        partial(publish_extract, "post_update_data", post),
    ]
    return drift.compute_distribution_shift(
        *run_concurrently(spark, extract_tasks), "gender_age"
    )


def report_csv_union(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    providers: Sequence[int] = defaults.PROVIDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the hourly extract and the hourly comparison, read both back and union them by column name."""
    output_dir = output_dir or new_output_dir(spark, "reports")
    scope = ReportScope(Warehouse(spark, data_dir), period, providers)

    def publish_and_tag(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        return publish_report(build_report(), output_dir, name).select(
            lit(name).alias("report"), "*"
        )

    report_tasks = [
        partial(publish_and_tag, "actuals", partial(actual_cells, scope)),
        partial(
            publish_and_tag,
            "comparison",
            partial(compared_cells, scope, baseline, evaluation),
        ),
    ]
    return union_by_name(run_concurrently(spark, report_tasks))


def actual_cells(
    scope: ReportScope, scheduled_pois: DataFrame | None = None
) -> DataFrame:
    """Return every open cell of the live POIs with its labels and actual count (null if missing).

    Pass ``scheduled_pois`` to reuse an already materialized POI table.
    """
    days = (
        scope.live_days()
        if scheduled_pois is None
        else live_days(scheduled_pois, scope.period)
    )
    # Format the label before the join's shuffle. Otherwise Spark would recompute it for every cell in the slot.
    labelled_slots = expand_open_slots(days).withColumn(
        "calendar_dt_hour", format_date_hour(col("calendar_dt"), col("hour_local"))
    )
    slots = join_packed_cells(
        labelled_slots, get_latest_non_null_counts(scope["trackings"]), "num_tracking"
    )
    cells = expand_groups(
        slots, add_group_labels(scope["target_groups"]), packed=["num_tracking"]
    )
    return cells.select(*_CELL_COLUMNS, "num_tracking", "gender_age")


def compared_cells(scope: ReportScope, baseline: str, evaluation: str) -> DataFrame:
    """Return every evaluable cell with its labels, actual count and both models' predictions."""
    groups = add_group_labels(scope["target_groups"])
    predictions = scope["predictions"].join(
        broadcast_lookup_if_small(groups), "target_group_id", "left_semi"
    )
    peer_averages = compute_peer_averages(
        build_cell_facts(predictions, {"prediction": baseline}), scope["opening_hours"]
    )
    max_peer_rows = (
        scope.period.num_days * HOURS_PER_DAY * len(scope.providers) * groups.count()
    )
    facts = build_cell_facts(
        predictions, model_columns(baseline, evaluation), scope["trackings"]
    )
    return (
        compare_cells(
            scope.with_status(facts), broadcast_if_small(peer_averages, max_peer_rows)
        )
        .join(broadcast_lookup_if_small(groups), "target_group_id")
        .withColumn(
            "calendar_dt_hour", format_date_hour(col("calendar_dt"), col("hour_local"))
        )
        .select(
            *_CELL_COLUMNS,
            *PREDICTION_TYPE_COLUMNS,
            "num_tracking",
            *PREDICTION_COLUMNS,
        )
    )


def _load_or_write_chunk(
    scope: ReportScope, scheduled_pois: DataFrame, folder: str
) -> DataFrame:
    """Read a chunk from ``folder``, writing it first unless a previous run completed it."""
    spark = scope.warehouse.spark
    if not report_is_complete(Storage(spark), folder):
        write_report(actual_cells(scope, scheduled_pois), folder, mode="overwrite")
    return read_report(spark, folder)
