"""Detect where and when the target group distribution shifted, and apply two corrections that need no retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footcast import defaults
from footcast.keys import CELL_KEY
from footcast.operators import drift
from footcast.operators.cells import build_cell_facts, get_latest_non_null_counts
from footcast.period import Period
from footcast.runtime import materialize
from footcast.sources.warehouse import Warehouse


def poi_distribution_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.BEFORE_SHIFT,
    post: Period = defaults.AFTER_SHIFT,
    older_from: int = defaults.OLDER_GROUP_MIN_AGE,
    unknown_group: int = defaults.UNKNOWN_GROUP,
) -> DataFrame:
    """Measure the shift in each POI's target group distribution, from 0 (identical) to 100 (disjoint)."""
    tables = Warehouse(spark, data_dir)
    groups_df = tables["target_groups"].where(col("target_group_id") != unknown_group)
    return drift.compute_shift_per_poi(
        get_latest_non_null_counts(tables["trackings"]),
        groups_df,
        pre,
        post,
        older_from,
    )


def shift_date_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    older_from: int = defaults.OLDER_GROUP_MIN_AGE,
    min_days: int = 14,
) -> DataFrame:
    """Detect the date of the strongest change point in each POI's share of older people."""
    tables = Warehouse(spark, data_dir)
    return drift.detect_change_points(
        get_latest_non_null_counts(tables["trackings"]),
        tables["target_groups"],
        older_from,
        min_days,
    )


def share_corrected_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.BEFORE_SHIFT,
    post: Period = defaults.AFTER_SHIFT,
    model: str = defaults.BASELINE_MODEL,
) -> DataFrame:
    """Rescale a model's post-shift forecast by the change in each group's share of the counts."""
    tables = Warehouse(spark, data_dir)
    forecast_df = build_cell_facts(
        tables["predictions"].where(col("calendar_dt") >= post.first),
        {"prediction": model},
    )
    return drift.join_factors(
        forecast_df, _materialize_factors(tables, pre, post)
    ).select(
        *CELL_KEY,
        "prediction",
        "factor",
        (col("prediction") * col("factor")).alias("corrected"),
    )


def shift_adapted_history(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Period = defaults.BEFORE_SHIFT,
    post: Period = defaults.AFTER_SHIFT,
) -> DataFrame:
    """Reweight pre-shift counts to the new group distribution so that a model can be trained on the full history."""
    tables = Warehouse(spark, data_dir)
    history_df = get_latest_non_null_counts(
        tables["trackings"].where(col("calendar_dt") < post.first)
    )
    return drift.reweight_counts(
        history_df, _materialize_factors(tables, pre, post)
    ).select(*CELL_KEY, "num_tracking", "adapted")


def _materialize_factors(tables: Warehouse, pre: Period, post: Period) -> DataFrame:
    """Materialize the factors so their size is known, to avoid shuffling the cells on a low-cardinality join key."""
    return materialize(
        drift.share_factors(get_latest_non_null_counts(tables["trackings"]), pre, post),
        "share-factors",
    )
