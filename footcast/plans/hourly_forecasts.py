"""Jobs to train, validate and publish the hourly forecaster.

Models are saved under ``models`` in the output directory. Forecasts are written to ``predictions.parquet`` in the same
directory, using the layout of the warehouse table of that name. Pass the directory to a report as ``published_dir``
to evaluate them like any other model.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from footcast import defaults
from footcast.functions.dates import week_start, year_month, year_week
from footcast.keys import CELL_KEY
from footcast.models.hourly import HourlyForecaster
from footcast.operators.cells import (
    absolute_error,
    get_date_range,
    get_latest_non_null_counts,
)
from footcast.operators.comparison import PREDICTION_COLUMNS
from footcast.period import Period
from footcast.plans.extracts import compared_cells
from footcast.plans.scope import ReportScope
from footcast.runtime import new_output_dir, releasing_tables
from footcast.sources.model_table import validate_model_name, publish_model
from footcast.sources.warehouse import Warehouse


def hourly_cell_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    validation: Period = defaults.VALIDATION_PERIOD,
    model_name: str = "hourly_validation",
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on all counts before the validation period and score the validation cells that have a non-null count."""
    output_dir = output_dir or new_output_dir(spark, "hourly-model")
    trackings = Warehouse(spark, data_dir)["trackings"]
    model = _train_and_save(
        trackings.where(col("calendar_dt") < validation.first),
        output_dir,
        model_name,
        seed,
    )
    forecast_df = model.predict(
        get_latest_non_null_counts(trackings.where(validation.holds())), validation
    )
    publish_model(
        forecast_df.select(*CELL_KEY, "prediction"),
        f"{output_dir}/predictions.parquet",
        model_name,
    )
    return forecast_df


def forecast_horizon_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Period = defaults.HOURLY_HORIZON,
    shift_date: date = defaults.SHIFT_DATE,
    model_name: str = "production",
    model_dir: str | None = None,
    providers: Sequence[int] | None = None,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a forecast for every open cell of every live POI over the horizon.

    Loads the model from ``model_dir`` if given. Otherwise, fits yearly, weekly and daily seasonality on all days before
    the horizon, and the target group distribution on the days since ``shift_date``. The output table is much larger
    than the history, so the job returns a summary: the cell count and total prediction per month and target group.
    Each prediction is the expected count *conditional on the cell reporting*. Most cells do not report, so the total
    is useful for validating the table and comparing months, but greatly overestimates the actual count.
    """
    horizon.require_days("horizon")
    output_dir = output_dir or new_output_dir(spark, "hourly-model")
    tables = Warehouse(spark, data_dir)
    if model_dir:
        model = HourlyForecaster.load(spark, model_dir, model_name)
    else:
        history_df = tables["trackings"].where(col("calendar_dt") < horizon.first)
        model = _train_and_save(
            history_df, output_dir, model_name, seed, mix_since=shift_date
        )
    forecast_df = model.predict_grid(
        ReportScope(tables, horizon, providers).scheduled_pois(),
        tables["target_groups"],
        horizon,
    )
    return (
        publish_model(forecast_df, f"{output_dir}/predictions.parquet", model_name)
        .groupBy("model_name", "calendar_dt", "target_group_id")
        .agg(count("*").alias("cells"), F.sum("prediction").alias("people"))
        .groupBy(
            "model_name",
            year_month("calendar_dt").alias("year_month"),
            "target_group_id",
        )
        .agg(
            F.sum("cells").alias("num_cells"), F.sum("people").alias("total_prediction")
        )
    )


def published_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    refit: Period = defaults.AFTER_SHIFT,
    period: Period = defaults.FORECAST_PERIOD,
    baseline: str = defaults.BASELINE_MODEL,
    challenger: str = "challenger",
    providers: Sequence[int] = defaults.PROVIDERS,
    unknown_group: int = defaults.UNKNOWN_GROUP,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a challenger on pre-shift data, refit it on post-shift data, then publish and evaluate its predictions.

    The challenger scores every cell predicted by any stored model and uses no counts after ``refit``. Returns the
    weekly comparison with the baseline, plus total and scored cell counts and each model's mean absolute error.
    """
    if challenger == baseline:
        raise ValueError("the challenger needs a name of its own")
    output_dir = output_dir or new_output_dir(spark, "hourly-model")
    tables = Warehouse(spark, data_dir)
    model = _train_and_save(
        tables["trackings"], output_dir, challenger, seed, refit=refit
    )
    cells_df = tables["predictions"].select(CELL_KEY)
    publish_model(
        model.predict(cells_df.distinct(), get_date_range(cells_df)),
        f"{output_dir}/predictions.parquet",
        challenger,
    )

    scope = ReportScope(
        Warehouse(spark, data_dir, published_dir=output_dir), period, providers
    )
    return (
        compared_cells(scope, baseline, challenger)
        .where(col("target_group_id") != unknown_group)
        .withColumn("year_week", year_week("calendar_dt"))
        .groupBy("year_week")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("num_tracking", *PREDICTION_COLUMNS)
            ),
            week_start("year_week").alias("year_week_dt"),
            count("*").alias("num_cells"),
            count("num_tracking").alias("scored_cells"),
            *(
                avg(absolute_error(name)).alias(name.replace("prediction", "mae"))
                for name in PREDICTION_COLUMNS
            ),
        )
        .orderBy("year_week")
    )


@releasing_tables()
def _train_and_save(
    trackings: DataFrame,
    output_dir: str,
    name: str,
    seed: int,
    mix_since: date | None = None,
    refit: Period | None = None,
) -> HourlyForecaster:
    """Fit, save and reload a model. If ``refit`` is given, fit on the days before that period, then refit on it."""
    validate_model_name(name)
    counts_df = get_latest_non_null_counts(trackings)
    model = HourlyForecaster.fit(
        counts_df.where(col("calendar_dt") < refit.first) if refit else counts_df,
        seed,
        mix_since,
    )
    (model.refit(counts_df, refit) if refit else model).save(output_dir, name)
    return HourlyForecaster.load(trackings.sparkSession, output_dir, name)
