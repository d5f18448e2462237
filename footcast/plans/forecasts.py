"""Jobs that forecast daily customer counts per store from seasonal features.

Models are trained only on days with customers. Except for the per-store models, the label is the daily customer count
relative to the store's mean over the training period, which covers the earliest dates in the table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from footcast import defaults
from footcast.functions.dates import date_parts
from footcast.functions.seasons import COMMON_PRIORS, SEASONS, SeasonPrior
from footcast.keys import POI_DAY_KEY
from footcast.models.network import Network
from footcast.models.per_poi import forecast_each_store
from footcast.models.training import Adam, error_and_gradient, fit
from footcast.models.training_set import aggregate_examples, training_set
from footcast.operators import series
from footcast.operators.grid import date_spine
from footcast.operators.seasonality import (
    distinct_dates,
    join_calendar_features,
    build_seasonal_features,
)
from footcast.period import Period
from footcast.runtime import (
    new_output_dir,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SEASONAL_MODEL = "seasonal"
CANDIDATE_PRIORS = (SeasonPrior(2, 3), SeasonPrior(4, 0), *COMMON_PRIORS)


def seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = defaults.EPOCHS,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a single network on seasonal features across all stores and predict the days after the training period.

    The network is saved for ``score_forecaster``, and the loss per epoch is written to ``training_loss.json``.
    """
    daily = Warehouse(spark, data_dir)["daily_customers"]
    train_period, full_period = series.get_train_and_full_periods(daily, train_days)
    calendar = build_seasonal_features(date_spine(spark, full_period))
    daily_labels = _aggregate_labels_by_date(
        daily.where(train_period.holds()), train_period
    )
    network, losses = fit(
        training_set(join_calendar_features(daily_labels, calendar), SEASONS),
        [hidden_units],
        epochs,
        seed,
    )

    output_dir = output_dir or new_output_dir(spark, "seasonal-model")
    storage = Storage(spark)
    network.save(storage, output_dir, SEASONAL_MODEL)
    storage.write_json(f"{output_dir}/training_loss.json", dict(enumerate(losses)))
    test_days = series.add_relative_labels(
        series.filter_trading_days(daily), train_period
    ).where(~train_period.holds())
    predictions = join_calendar_features(
        test_days, network.score(calendar, SEASONS, "prediction")
    )
    return predictions.select(*POI_DAY_KEY, "label", "prediction")


def store_seasonal_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    min_train_days: int = 365,
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = defaults.EPOCHS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train a seasonal network per store with at least ``min_train_days`` training days and predict its test days."""
    daily = Warehouse(spark, data_dir)["daily_customers"]
    train_period, full_period = series.get_train_and_full_periods(daily, train_days)
    days = join_calendar_features(
        series.filter_trading_days(daily),
        build_seasonal_features(date_spine(spark, full_period)),
    )
    days = days.withColumn("is_train", train_period.holds())
    return forecast_each_store(
        days, SEASONS, min_train_days, hidden_units, epochs, seed
    )


def score_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    train_days: int = defaults.TRAIN_DAYS,
) -> DataFrame:
    """Score every store-day with the seasonal network in ``model_dir`` and scale by the store's training mean."""
    network = load_network(spark, model_dir)
    daily = Warehouse(spark, data_dir)["daily_customers"]
    train_period, full_period = series.get_train_and_full_periods(daily, train_days)
    scores = network.score(
        build_seasonal_features(date_spine(spark, full_period)), SEASONS, "score"
    )
    days = series.store_days(daily).withColumn(
        "level", series.store_level(train_period)
    )
    return join_calendar_features(days, scores).select(
        *POI_DAY_KEY, "score", (col("score") * col("level")).alias("prediction")
    )


def load_network(spark: SparkSession, model_dir: str | None) -> Network:
    """Load the seasonal network from ``model_dir``. If unset, save and load an untrained network with fixed weights."""
    storage = Storage(spark)
    if not model_dir:
        logger.warning(
            "no model_dir is given, so the untrained starting network is used"
        )
        model_dir = new_output_dir(spark, "seasonal-model")
        _build_initial_network().save(storage, model_dir, SEASONAL_MODEL)
    return Network.load(storage, model_dir, SEASONAL_MODEL)


def forecaster_training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    epochs: int = defaults.EPOCHS,
    rate: float = 0.01,
    save_every: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the seasonal network from fixed initial weights and return the training and test MSE per epoch.

    The optimiser state and loss curve are checkpointed every ``save_every`` epochs. A restart, or a run with more
    epochs, resumes from the latest checkpoint and produces the same result as an uninterrupted run.
    """
    output_dir = output_dir or new_output_dir(spark, "seasonal-model")
    storage = Storage(spark)
    checkpoint_dir = f"{output_dir}/training_states"
    storage.claim(
        checkpoint_dir, {"data": data_dir, "train_days": train_days, "rate": rate}
    )
    optimiser = Adam(_build_initial_network())
    loss_curve = []
    checkpoint_files = [
        name
        for name in storage.names(checkpoint_dir)
        if name <= _checkpoint_file_name(epochs)
    ]
    if checkpoint_files:
        latest_checkpoint = storage.read_json(
            f"{checkpoint_dir}/{checkpoint_files[-1]}"
        )
        optimiser = Adam.from_json(latest_checkpoint["optimiser"])
        loss_curve = latest_checkpoint["earlier_errors"]

    daily = Warehouse(spark, data_dir)["daily_customers"]
    train_period, full_period = series.get_train_and_full_periods(daily, train_days)
    calendar = build_seasonal_features(date_spine(spark, full_period))
    examples = materialize(
        join_calendar_features(
            _aggregate_labels_by_date(daily, train_period), calendar
        ),
        "daily-labels",
    )
    split_tasks = [
        partial(training_set, examples.where(condition), SEASONS)
        for condition in (train_period.holds(), ~train_period.holds())
    ]
    train_set, test_set = run_concurrently(spark, split_tasks)

    while len(loss_curve) <= epochs:
        train_error, gradient = error_and_gradient(optimiser.network, train_set)
        loss_curve.append(
            (train_error, error_and_gradient(optimiser.network, test_set)[0])
        )
        if optimiser.epoch < epochs:
            optimiser = optimiser.step(gradient, rate)
            if optimiser.epoch % save_every == 0 or optimiser.epoch == epochs:
                checkpoint = {
                    "optimiser": optimiser.to_json(),
                    "earlier_errors": loss_curve,
                }
                storage.write_json(
                    f"{checkpoint_dir}/{_checkpoint_file_name(optimiser.epoch)}",
                    checkpoint,
                )
    optimiser.network.save(storage, output_dir, SEASONAL_MODEL)
    train_mse, test_mse = zip(*loss_curve)
    schema = "epoch int, train_mse double, test_mse double"
    return create_local_dataframe(
        spark,
        schema,
        epoch=range(len(loss_curve)),
        train_mse=train_mse,
        test_mse=test_mse,
    )


def season_prior_search(
    spark: SparkSession,
    data_dir: str,
    *,
    priors: Sequence[SeasonPrior] = CANDIDATE_PRIORS,
    train_days: int = defaults.TRAIN_DAYS,
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = 300,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare season definitions by training the seasonal network with each prior and reporting its errors.

    Labels are aggregated by date once and reused for all priors. ``is_best`` marks the lowest MSE on the held-out days.
    """
    daily = Warehouse(spark, data_dir)["daily_customers"]
    train_period, full_period = series.get_train_and_full_periods(daily, train_days)
    daily_labels = materialize(
        _aggregate_labels_by_date(daily, train_period), "daily-labels"
    )

    def evaluate_prior(prior: SeasonPrior) -> tuple[float | None, float | None]:
        examples = join_calendar_features(
            daily_labels, build_seasonal_features(date_spine(spark, full_period), prior)
        )
        network, losses = fit(
            training_set(examples.where(train_period.holds()), prior.names),
            [hidden_units],
            epochs,
            seed,
        )
        return (
            losses[-1],
            error_and_gradient(
                network,
                training_set(examples.where(~train_period.holds()), prior.names),
            )[0],
        )

    errors = run_concurrently(
        spark, [partial(evaluate_prior, prior) for prior in priors]
    )
    best_test_error = min(
        (test_error for _, test_error in errors if test_error is not None),
        default=math.nan,
    )
    return create_local_dataframe(
        spark,
        "splits int, month_shift int, train_mse double, test_mse double, is_best boolean",
        splits=[prior.splits for prior in priors],
        month_shift=[prior.month_shift for prior in priors],
        train_mse=[train_error for train_error, _ in errors],
        test_mse=[test_error for _, test_error in errors],
        is_best=[test_error == best_test_error for _, test_error in errors],
    )


def short_history_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train: Period = Period.parse("2020-01-01..2020-10-31"),
    test_months: Sequence[int] = (11, 12),
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = 300,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Predict months absent from the training data, once from raw date components and once from seasonal features.

    Month numbers place December far from January, whereas the seasonal features encode them as adjacent.
    """
    daily = Warehouse(spark, data_dir)["daily_customers"]
    is_test = (col("calendar_dt") > train.last) & month("calendar_dt").isin(
        *test_months
    )
    train_test_days = daily.where(train.holds() | is_test)
    days = series.add_relative_labels(
        series.filter_trading_days(train_test_days), train
    )
    date_components = date_parts("calendar_dt")
    examples = materialize(
        join_calendar_features(
            aggregate_examples(days, ["calendar_dt"]),
            build_seasonal_features(distinct_dates(train_test_days)),
        ),
        "daily-labels",
    ).withColumns(date_components)

    features_by_output = {
        "prediction_components": list(date_components),
        "prediction_seasonal": SEASONS,
    }
    scored = examples
    for output_column, feature_columns in features_by_output.items():
        network, _ = fit(
            training_set(examples.where(train.holds()), feature_columns),
            [hidden_units],
            epochs,
            seed,
        )
        scored = network.score(scored, feature_columns, output_column)
    return join_calendar_features(
        days, scored.select("calendar_dt", *features_by_output)
    ).drop("customers")


def _aggregate_labels_by_date(daily: DataFrame, train: Period) -> DataFrame:
    return aggregate_examples(
        series.add_relative_labels(series.filter_trading_days(daily), train),
        ["calendar_dt"],
    )


def _build_initial_network() -> Network:
    return Network.sinusoidal(len(SEASONS), defaults.HIDDEN_UNITS)


def _checkpoint_file_name(epoch: int) -> str:
    return f"epoch-{epoch:08d}.json"
