"""Jobs that expose the intermediate tables of the forecast reports: live POIs, the cell grid and imputed values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from footcast import defaults
from footcast.functions.dates import weekday_index, year_month
from footcast.keys import CELL_KEY, POI_KEY, REGION_KEY
from footcast.operators.cells import (
    build_cell_facts,
    distinct_predictions,
    get_model_date_ranges,
)
from footcast.operators.grid import (
    expand_groups,
    expand_hour_slots,
    add_validation_flag,
)
from footcast.operators.imputation import (
    count_imputation_sources,
    impute_grid,
    compute_peer_averages,
)
from footcast.operators.schedule import get_active_pois, unnest_opening_hours
from footcast.period import Period
from footcast.plans.scope import ReportScope
from footcast.runtime import broadcast_lookup_if_small
from footcast.sources.warehouse import Warehouse

GRID_PERIOD = defaults.VALIDATION_PERIOD.padded(1, 1)


def live_pois(
    spark: SparkSession,
    data_dir: str,
    *,
    providers: Sequence[int] = defaults.PROVIDERS,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
    cohort_live_by: date = defaults.COHORT_GO_LIVE_CUTOFF,
) -> DataFrame:
    """Return the active POIs with their go-live date, names, region and model coverage flags.

    ``in_cohort`` marks the shift timeline cohort: POIs covered by the evaluation model and live by ``cohort_live_by``.
    """
    warehouse = Warehouse(spark, data_dir)
    model = col("model_name")
    coverage = (
        warehouse["predictions"]
        .where(
            model.isin(baseline, evaluation) & col("provider_id").isin(list(providers))
        )
        .groupBy(POI_KEY)
        .agg(
            bool_or(model == baseline).alias("in_baseline"),
            bool_or(model == evaluation).alias("in_evaluation"),
        )
    )
    flag_columns = ["in_baseline", "in_evaluation", "in_cohort"]
    return (
        get_active_pois(
            warehouse["pois"], warehouse["sites"], warehouse["poi_mapping"], providers
        )
        .join(coverage, POI_KEY, "left")
        .withColumn(
            "in_cohort",
            col("in_evaluation") & (col("batch_import_dt") <= cohort_live_by),
        )
        .fillna(False, flag_columns)
        .select(
            *POI_KEY,
            "site_id",
            "go_live_dt",
            "poi_name",
            "site_name",
            "state_code",
            "country_code",
            *flag_columns,
        )
    )


def opening_hour_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the weekly schedules. ``times_listed`` above 1 marks a duplicate hour that would fan out a plain join."""
    return unnest_opening_hours(Warehouse(spark, data_dir)["opening_hours"])


def dense_cell_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = GRID_PERIOD,
    validation: Period = defaults.VALIDATION_PERIOD,
    providers: Sequence[int] = defaults.PROVIDERS,
) -> DataFrame:
    """Build the dense grid of open and closed cells for the live POIs, with calendar keys, region and flags."""
    scope = ReportScope(Warehouse(spark, data_dir), period, providers)
    days = add_validation_flag(scope.live_days(*REGION_KEY), validation).withColumns(
        {
            "dayofweek": weekday_index("calendar_dt"),
            "year_month": year_month("calendar_dt"),
        }
    )
    flag_columns = ["is_special_dt", "is_open", "is_in_validation"]
    return expand_groups(
        expand_hour_slots(days), scope["target_groups"].select("target_group_id")
    ).select(
        *CELL_KEY,
        "dayofweek",
        "year_month",
        "state_code",
        "country_code",
        *flag_columns,
    )


def peer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's provider-wide average, used to impute missing POI predictions."""
    warehouse = Warehouse(spark, data_dir)
    return compute_peer_averages(
        distinct_predictions(warehouse["predictions"]),
        warehouse["opening_hours"],
        by=["model_name"],
    )


def imputed_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.VALIDATION_PERIOD,
    model: str = defaults.BASELINE_MODEL,
    providers: Sequence[int] = defaults.PROVIDERS,
) -> DataFrame:
    """Fill the grid with the model's predictions, falling back to the peer average, then 0, and mask closed cells."""
    scope = ReportScope(Warehouse(spark, data_dir), period, providers)
    groups = scope["target_groups"].select("target_group_id")
    known_group_predictions = scope["predictions"].join(
        broadcast_lookup_if_small(groups), "target_group_id", "left_semi"
    )
    model_predictions = build_cell_facts(known_group_predictions, {"prediction": model})
    cells = impute_grid(
        expand_hour_slots(scope.live_days()),
        groups,
        model_predictions,
        scope["opening_hours"],
        len(providers) * period.num_days,
    )
    return cells.select(
        *CELL_KEY, "is_open", "prediction_type", "prediction", "masked_prediction"
    )


def imputation_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.FORECAST_PERIOD,
    providers: Sequence[int] = defaults.PROVIDERS,
) -> DataFrame:
    """Count the open cells per model and month that are predicted directly, imputed from peers or zero-filled."""
    warehouse = Warehouse(spark, data_dir)
    scope = ReportScope(warehouse, period, providers)
    cells = scope.with_status(
        distinct_predictions(scope["predictions"].dropna(subset="prediction"))
    )
    return count_imputation_sources(
        cells,
        scope.live_days(),
        warehouse["target_groups"],
        list(get_model_date_ranges(warehouse["predictions"])),
    )
