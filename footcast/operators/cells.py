"""Deduplicate raw hourly facts and apply corrections to produce one row per cell.

Every operator here is a single aggregation by cell, so a hot key with many sensor reports needs only one row of task
memory. Except in ``build_cell_facts``, Spark also performs partial aggregation before the shuffle. The output has at
most one row per POI, date, hour and group, which makes it safe to join or partition by POI.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, max_by, when

from footcast.keys import CELL_KEY
from footcast.period import EMPTY_PERIOD, Period
from footcast.runtime import collect_bounded, run_concurrently, repartition_by_key

MAX_MODELS = 100_000

# Pivoting more models than this into columns would make the rows too wide.
MAX_MODELS_SIDE_BY_SIDE = 32


def latest_count(among: Column | None = None) -> Column:
    """Return an aggregate for the latest reported count, even if null. ``among`` optionally filters the reports."""
    return max_by(
        "num_tracking",
        col("reported_at") if among is None else when(among, col("reported_at")),
    )


def latest_reports(trackings: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the latest for each cell."""
    return trackings.groupBy(CELL_KEY).agg(
        latest_count().alias("num_tracking"), F.max("reported_at").alias("reported_at")
    )


def get_latest_non_null_counts(trackings: DataFrame) -> DataFrame:
    """Return the latest count for each cell, dropping cells where that count is null."""
    return (
        latest_reports(trackings)
        .where(col("num_tracking").isNotNull())
        .drop("reported_at")
    )


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions, keeping the maximum for each model and cell."""
    return predictions.groupBy("model_name", *CELL_KEY).agg(
        F.max("prediction").alias("prediction")
    )


def build_cell_facts(
    predictions: DataFrame,
    models: Mapping[str, str],
    trackings: DataFrame | None = None,
    shuffle_by: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Pivot predictions and counts into one row for each cell present in either input.

    ``models`` maps each output column to a model name. The result is equivalent to a chain of full outer joins, but
    a union followed by one aggregation needs a single shuffle and no sort. ``shuffle_by`` may be a subset of the cell
    key, so the result can be grouped by those columns without another shuffle.

    Rows are counted and repartitioned first to bound the number of cells per task. Map-side aggregation would hold
    all cells of an input split in memory (tens of millions) while barely reducing the row count.
    """
    df = predictions.where(col("model_name").isin(list(models.values())))
    agg_exprs = [
        F.max(when(col("model_name") == model, col("prediction"))).alias(column)
        for column, model in models.items()
    ]
    if trackings is not None:
        df = df.unionByName(trackings, allowMissingColumns=True)
        agg_exprs.insert(0, latest_count().alias("num_tracking"))
    return (
        repartition_by_key(df, *shuffle_by, num_rows=df.count())
        .groupBy(CELL_KEY)
        .agg(*agg_exprs)
    )


def get_date_range(df: DataFrame) -> Period:
    """Return the range of ``calendar_dt``, or an empty period if the DataFrame is empty."""
    min_date, max_date = df.agg(F.min("calendar_dt"), F.max("calendar_dt")).first()
    return Period(min_date, max_date) if min_date else EMPTY_PERIOD


def get_model_date_ranges(predictions: DataFrame) -> dict[str, Period]:
    """Return the date range of each stored model's predictions, keyed by model name."""
    ranges = predictions.groupBy("model_name").agg(
        F.min("calendar_dt"), F.max("calendar_dt")
    )
    return {
        name: Period(first, last)
        for name, first, last in sorted(collect_bounded(ranges, MAX_MODELS, "models"))
    }


def pair_predictions_with_counts(
    trackings: DataFrame,
    predictions: DataFrame,
    models: Sequence[str],
    beside: Mapping[str, str] | None = None,
    shuffle_by: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Return one row per model and predicted cell, with the actual count where available.

    ``models`` must list all stored models. Up to ``MAX_MODELS_SIDE_BY_SIDE`` need a single shuffle; more need a join.
    ``beside`` maps extra prediction columns, added to every row, to model names. See ``build_cell_facts`` for
    ``shuffle_by``, which applies only to the single-shuffle path.
    """
    valid_df = predictions.where(col("prediction").isNotNull())
    if len(models) > MAX_MODELS_SIDE_BY_SIDE:
        return distinct_predictions(valid_df).join(
            build_cell_facts(valid_df, beside or {}, trackings), CELL_KEY, "left"
        )
    columns = {f"model_{i}": model for i, model in enumerate(models)}
    model_map = create_map(
        *(
            expr
            for column, model in columns.items()
            for expr in (lit(model), col(column))
        )
    )
    return (
        build_cell_facts(valid_df, {**columns, **(beside or {})}, trackings, shuffle_by)
        .select(
            "*",
            explode(model_map.cast("map<string, double>")).alias(
                "model_name", "prediction"
            ),
        )
        .where(col("prediction").isNotNull())
        .drop(*columns)
    )


def absolute_error(prediction: str = "prediction") -> Column:
    return F.abs(col(prediction) - col("num_tracking"))


def scored_cells(trackings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute ``abs_error`` for each model and cell that has both a count and a prediction.

    Counts are historical and predictions are mostly for future dates, so both inputs are filtered to their
    overlapping date range before the shuffle.
    """
    tracking_range, model_ranges = run_concurrently(
        trackings.sparkSession,
        [lambda: get_date_range(trackings), lambda: get_model_date_ranges(predictions)],
    )
    in_overlap = tracking_range.overlap(Period.covering(model_ranges.values())).holds()
    return (
        pair_predictions_with_counts(
            trackings.where(in_overlap),
            predictions.where(in_overlap),
            list(model_ranges),
        )
        .where(col("num_tracking").isNotNull())
        .withColumn("abs_error", absolute_error())
    )
