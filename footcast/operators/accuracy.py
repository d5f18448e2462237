"""Forecast accuracy metrics and refit evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from footcast.keys import POI_KEY, SITE_KEY
from footcast.operators.cells import absolute_error
from footcast.operators.drift import share_distance
from footcast.period import Period


def error_summary() -> list[Column]:
    """Return aggregate expressions for the scored cell count, actual and predicted totals, and mean absolute error."""
    is_scored = col("abs_error").isNotNull()
    return [
        count("abs_error").alias("num_cells"),
        F.sum("num_tracking").alias("total_actual"),
        F.sum(when(is_scored, col("prediction"))).alias("total_prediction"),
        avg("abs_error").alias("mae"),
    ]


def join_date_windows(df: DataFrame, window: Period, step_days: int) -> DataFrame:
    """Explode each row into one row per sliding window containing its date, adding ``from_dt`` and ``to_dt``.

    The windows are ``window`` shifted by any multiple of ``step_days``. They are derived with date arithmetic to avoid
    a nested loop range join.
    """
    if step_days < 1:
        raise ValueError(f"windows must be at least one day apart, got {step_days}")
    min_offset = pmod(datediff("calendar_dt", lit(window.first)), lit(step_days))
    offsets = sequence(min_offset, lit(window.num_days - 1), lit(step_days))
    return (
        df.withColumn(
            "days_into_window", explode(when(min_offset < window.num_days, offsets))
        )
        .withColumn("from_dt", date_sub("calendar_dt", "days_into_window"))
        .withColumn("to_dt", date_add("from_dt", window.num_days - 1))
        .drop("days_into_window")
    )


def errors_per_window(
    scored_df: DataFrame, window: Period, step_days: int
) -> DataFrame:
    """Compute error metrics and the distinct POI count per model and sliding window."""
    return (
        join_date_windows(scored_df, window, step_days)
        .groupBy("model_name", "from_dt", "to_dt")
        .agg(*error_summary(), count_distinct(*POI_KEY).alias("num_pois"))
    )


def compare_per_site(cells: DataFrame, pois: DataFrame) -> DataFrame:
    """Compare baseline and evaluation errors per site, pre-aggregating by POI to avoid skew from large sites."""
    baseline_error = absolute_error("prediction_baseline")
    evaluation_error = absolute_error("prediction_evaluation")
    poi_totals = cells.groupBy(POI_KEY).agg(
        count("*").alias("cells"),
        F.sum("num_tracking").alias("actual"),
        F.sum(baseline_error).alias("baseline_error"),
        F.sum(evaluation_error).alias("evaluation_error"),
        count_if(evaluation_error < baseline_error).alias("wins"),
    )
    return (
        poi_totals.join(pois.where(col("site_id").isNotNull()), POI_KEY)
        .groupBy(SITE_KEY)
        .agg(
            count("*").alias("num_pois"),
            F.sum("cells").alias("num_cells"),
            F.sum("actual").alias("total_actual"),
            (F.sum("baseline_error") / F.sum("cells")).alias("mae_baseline"),
            (F.sum("evaluation_error") / F.sum("cells")).alias("mae_evaluation"),
            F.sum("wins").alias("evaluation_wins"),
        )
    )


def distribution_fit(
    df: DataFrame, group_col: str, actual_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``share_distance`` between actual and predicted target groups per ``group_col`` (first refit goal)."""
    window = Window.partitionBy(group_col)
    return (
        df.groupBy(group_col, "target_group_id")
        .agg(
            F.sum(actual_col).alias("actual"), F.sum(prediction_col).alias("predicted")
        )
        .withColumns(
            {
                "all_actual": F.sum("actual").over(window),
                "all_predicted": F.sum("predicted").over(window),
            }
        )
        .groupBy(group_col)
        .agg(
            share_distance("actual", "all_actual", "predicted", "all_predicted").alias(
                "share_distance"
            )
        )
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Return a Pearson correlation aggregate, which is null for fewer than two rows or a constant series."""
    has_variance = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    corr = try_divide(covar_pop(x_col, y_col), sqrt(var_pop(x_col) * var_pop(y_col)))
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), corr)))


def seasonality_fit(
    df: DataFrame, group_col: str, prediction_col: str, base_col: str
) -> DataFrame:
    """Compare weekly totals with a base model's by correlation and amplitude, per ``group_col`` (second refit goal)."""
    return (
        df.dropna(subset=[prediction_col, base_col])
        .groupBy(group_col, "week_dt")
        .agg(F.sum(prediction_col).alias("own"), F.sum(base_col).alias("base"))
        .groupBy(group_col)
        .agg(
            count("*").alias("num_weeks"),
            correlation("own", "base").alias("seasonality_corr"),
            try_divide(stddev_pop("own"), stddev_pop("base")).alias("amplitude_ratio"),
        )
    )
