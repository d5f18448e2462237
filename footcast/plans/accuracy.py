"""Accuracy reports for the stored forecast models.

A cell is scored for a model if it has both a prediction and an actual count in its latest report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    percentile_approx,
    sqrt,
    when,
)

from footcast import defaults
from footcast.functions.dates import monday_of
from footcast.functions.opening import is_open
from footcast.functions.segments import age_bucket
from footcast.keys import CELL_KEY
from footcast.operators import accuracy
from footcast.operators.cells import (
    build_cell_facts,
    get_model_date_ranges,
    pair_predictions_with_counts,
    scored_cells,
)
from footcast.operators.ranking import top_n_per_group
from footcast.operators.schedule import filter_active, join_schedule
from footcast.period import Period
from footcast.runtime import (
    broadcast_lookup_if_small,
    create_local_dataframe,
    materialize,
)
from footcast.sources.warehouse import Warehouse

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def model_error_by_segment(
    spark: SparkSession, data_dir: str, *, shift_date: date = defaults.SHIFT_DATE
) -> DataFrame:
    """Report each model's error by gender and age bucket, before and after the distribution shift."""
    tables = Warehouse(spark, data_dir)
    groups_df = tables["target_groups"].withColumn(
        "age_bucketized", age_bucket(col("min_age"), between_bands="other")
    )
    period = when(col("calendar_dt") < shift_date, "pre").otherwise("post")
    return (
        _load_scored_cells(tables)
        .join(broadcast_lookup_if_small(groups_df), "target_group_id")
        .groupBy("model_name", period.alias("period"), "desc_gender", "age_bucketized")
        .agg(
            *accuracy.error_summary(),
            sqrt(avg(col("abs_error") * col("abs_error"))).alias("rmse"),
        )
    )


def site_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    shift_date: date = defaults.SHIFT_DATE,
    baseline: str = defaults.BASELINE_MODEL,
    evaluation: str = defaults.EVALUATION_MODEL,
) -> DataFrame:
    """Compare the refitted model with the baseline per site, on cells within opening hours that both predict."""
    tables = Warehouse(spark, data_dir)
    is_post_shift = col("calendar_dt") >= shift_date
    models = {"prediction_baseline": baseline, "prediction_evaluation": evaluation}
    last_actual_date = (
        tables["trackings"].where(is_post_shift).agg(F.max("calendar_dt")).scalar()
    )
    predictions_df = tables["predictions"].where(
        is_post_shift & (col("calendar_dt") <= last_actual_date)
    )
    facts_df = build_cell_facts(
        predictions_df, models, tables["trackings"].where(is_post_shift)
    ).dropna()
    cells_df = join_schedule(
        facts_df,
        tables["opening_hours"],
        tables["special_opening_hours"].where(is_post_shift),
    )
    return accuracy.compare_per_site(
        cells_df.where(is_open()), filter_active(tables["pois"], providers=None)
    )


def worst_forecast_cells(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """List each model's largest absolute errors for inspection, breaking ties by cell key."""
    top_errors_df = top_n_per_group(
        _load_scored_cells(Warehouse(spark, data_dir)),
        "model_name",
        [desc("abs_error"), *CELL_KEY],
        top,
        "error_rank",
    )
    return top_errors_df.select(
        "model_name", "error_rank", *CELL_KEY, "num_tracking", "prediction", "abs_error"
    )


def rolling_validation_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window: Period = defaults.VALIDATION_PERIOD,
    step_days: int = 7,
) -> DataFrame:
    """Evaluate each model over sliding validation windows to show when its accuracy degrades."""
    return accuracy.errors_per_window(
        _load_scored_cells(Warehouse(spark, data_dir)), window, step_days
    ).select(
        "model_name",
        "from_dt",
        "to_dt",
        "num_cells",
        "num_pois",
        "total_actual",
        "total_prediction",
        "mae",
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error per hour of day.

    Mergeable quantile sketches avoid a full sort. The relative rank error is at most ``rank_error``.
    """
    quantiles = percentile_approx(
        "abs_error", list(ERROR_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        _load_scored_cells(Warehouse(spark, data_dir))
        .groupBy("model_name", "hour_local")
        .agg(
            count("*").alias("num_cells"),
            *(quantiles[i].alias(name) for i, name in enumerate(ERROR_QUANTILES)),
        )
    )


def transfer_goal_check(
    spark: SparkSession,
    data_dir: str,
    *,
    shift_date: date = defaults.SHIFT_DATE,
    baseline: str = defaults.BASELINE_MODEL,
    unknown_group: int = defaults.UNKNOWN_GROUP,
) -> DataFrame:
    """Score each stored model on both refit goals: matching the new group distribution and baseline yearly seasonality.

    Both metrics are derived from sums per model, week and group, computed in a single pass over the cells.
    """
    tables = Warehouse(spark, data_dir)
    models = list(get_model_date_ranges(tables["predictions"]))
    actuals_df = tables["trackings"].where(col("calendar_dt") >= shift_date)
    prediction = col("prediction")
    weekly_totals_df = materialize(
        pair_predictions_with_counts(
            actuals_df, tables["predictions"], models, beside={"baseline": baseline}
        )
        .where(col("target_group_id") != unknown_group)
        .groupBy(
            "model_name", monday_of("calendar_dt").alias("week_dt"), "target_group_id"
        )
        .agg(
            F.sum("num_tracking").alias("counted"),
            F.sum(when(isnotnull("num_tracking"), prediction)).alias("beside_count"),
            F.sum("baseline").alias("baseline"),
            F.sum(when(isnotnull("baseline"), prediction)).alias("beside_baseline"),
        ),
        "goal-sums",
    )
    return (
        create_local_dataframe(spark, "model_name string", model_name=models)
        .join(
            accuracy.distribution_fit(
                weekly_totals_df, "model_name", "counted", "beside_count"
            ),
            "model_name",
            "left",
        )
        .join(
            accuracy.seasonality_fit(
                weekly_totals_df, "model_name", "beside_baseline", "baseline"
            ),
            "model_name",
            "left",
        )
        .fillna(0, "num_weeks")
        .select("model_name", "share_distance", "num_weeks", "seasonality_corr")
    )


def _load_scored_cells(tables: Warehouse) -> DataFrame:
    return scored_cells(tables["trackings"], tables["predictions"])
