"""Transfer learning jobs that adapt a forecast model to a distribution shift using only a few weeks of new data.

The new data captures the new group distribution but not yearly seasonality. The early layers, which learned the
seasonality from the full history, are therefore frozen, and only the final layers are refitted. Unless specified, the
regularization strength (``stiffness``) is selected by validation error on the last third of the ``refit`` period.

All comparison jobs report the same metrics for each network. ``refit_mse`` is the error on the ``refit`` period, while
``holdout_mse`` and ``share_distance`` are measured on the labelled days after it, which no network was trained on.
``seasonality_corr`` and ``amplitude_ratio`` compare weekly totals with the base network's over the period's last 52
full weeks. The recommended network has the lowest holdout error among those that preserve yearly seasonality.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from footcast import defaults
from footcast.functions.dates import monday_of
from footcast.functions.seasons import SEASONS
from footcast.models.group_series import (
    GroupSeries,
    restate_labels,
    compute_share_ratios,
)
from footcast.models.network import Network
from footcast.models.per_poi import refit_each_poi
from footcast.models.training import (
    select_regularization_strength,
    fit,
    refit_output_layer,
    train,
)
from footcast.models.training_set import TrainingSet
from footcast.operators import accuracy, grid
from footcast.operators.cells import get_latest_non_null_counts
from footcast.operators.seasonality import (
    join_calendar_features,
    build_seasonal_features,
)
from footcast.period import Period
from footcast.plans.forecasts import load_network
from footcast.runtime import new_output_dir, materialize, run_concurrently
from footcast.sources.model_table import validate_model_name, publish_model
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_YEARS = Period.parse("2021-01-01..2023-12-31")
EPOCHS = 200

# Correlation and amplitude thresholds, relative to the base model, for a refit to count as preserving seasonality.
MIN_SEASONALITY_CORR = 0.9
MAX_AMPLITUDE_CHANGE = 2.0


def transfer_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MODEL_YEARS,
    refit: Period = defaults.AFTER_SHIFT,
    base_name: str = "base",
    transfer_name: str = "transfer",
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = EPOCHS,
    stiffness: float | None = None,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each group's daily count per POI with a base network, before and after refitting its output layer.

    The base network is trained on the days before ``refit``. Both networks are saved under ``models`` and their
    forecasts under ``daily_predictions``, keyed by model name.
    """
    if validate_model_name(base_name) == validate_model_name(transfer_name):
        raise ValueError("the refitted model needs a name of its own")
    output_dir, storage = output_dir or new_output_dir(spark, "transfer"), Storage(
        spark
    )
    series = _load_group_series(spark, data_dir, period)
    history, *refit_sets = series.training_sets(
        col("calendar_dt") < refit.first, *_refit_splits(refit)
    )
    fit(history, [hidden_units], epochs, seed)[0].save(storage, output_dir, base_name)
    base_network = Network.load(storage, output_dir, base_name)
    transfer_network = _refit_network(base_network, history, refit_sets, stiffness)
    transfer_network.save(storage, output_dir, transfer_name)

    forecasts = materialize(
        series.predict(
            {"prediction_base": base_network, "prediction_transfer": transfer_network}
        ),
        "group-forecasts",
    )

    def publish_forecast(prediction_col: str, model_name: str) -> None:
        forecast = forecasts.select(
            "calendar_dt", "target_group_id", col(prediction_col).alias("prediction")
        )
        publish_model(forecast, f"{output_dir}/daily_predictions", model_name)

    run_concurrently(
        spark,
        [
            partial(publish_forecast, "prediction_base", base_name),
            partial(publish_forecast, "prediction_transfer", transfer_name),
        ],
    )
    return forecasts


def transfer_depth_search(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MODEL_YEARS,
    refit: Period = defaults.AFTER_SHIFT,
    hidden_units: Sequence[int] = (16, 16, 8),
    epochs: int = EPOCHS,
    refit_rate: float = 0.01,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fine-tune the last 0, 1, 2, ... layers of a deep base network on post-shift data and evaluate each depth."""
    series = _load_group_series(spark, data_dir, period)
    history, post_shift = series.training_sets(
        col("calendar_dt") < refit.first, refit.holds()
    )
    base_network, _ = fit(history, hidden_units, epochs, seed, rate=0.02)
    num_layers = len(base_network.layers)
    networks = {"0": base_network}
    networks |= {
        str(n): train(base_network, post_shift, epochs, refit_rate, num_layers - n)[0]
        for n in range(1, num_layers + 1)
    }
    scores = _evaluate_networks(series, networks, "layers_retrained", refit, period)
    return scores.withColumn(
        "layers_retrained", col("layers_retrained").cast("int")
    ).orderBy("layers_retrained")


def shift_remedy_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MODEL_YEARS,
    before: Period = defaults.BEFORE_SHIFT,
    refit: Period = defaults.AFTER_SHIFT,
    hidden_units: int = defaults.HIDDEN_UNITS,
    epochs: int = EPOCHS,
    stiffness: float | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare shift mitigation strategies with each other and with the unchanged base network (``none``).

    ``new_data_only`` trains a new network on post-shift data only. ``corrected_output`` multiplies the base forecast
    by the ratio of each group's share in ``refit`` to its share in ``before``. ``adapted_history`` rescales historical
    labels by those ratios and trains on the result. ``transfer`` refits the base network's output layer.
    """
    series = _load_group_series(spark, data_dir, period)
    is_history = col("calendar_dt") < refit.first
    history, pre_shift, post_shift, *tuning_sets = series.training_sets(
        is_history, before.holds(), *_refit_splits(refit)
    )
    share_ratios = compute_share_ratios(pre_shift, post_shift)

    def fit_network(training_set: TrainingSet) -> Network:
        return fit(training_set, [hidden_units], epochs, seed)[0]

    base_network = fit_network(history)
    networks = {
        "none": base_network,
        "new_data_only": fit_network(post_shift),
        "corrected_output": base_network.with_output_layer(
            base_network.layers[-1] * share_ratios
        ),
        "adapted_history": fit_network(
            history.map(partial(restate_labels, share_ratios))
        ),
        "transfer": _refit_network(
            base_network, history, [post_shift, *tuning_sets], stiffness
        ),
    }
    return _evaluate_networks(series, networks, "remedy", refit, period)


def last_layer_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    refit: Period = defaults.AFTER_SHIFT,
    penalty: float = 1.0,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit the saved seasonal network's output layer separately for each POI on its post-shift counts.

    ``penalty`` regularizes the weights towards their original values, so for a POI with few observations it is mostly
    the bias that changes.
    """
    network = load_network(spark, model_dir)
    calendar, hidden_features = network.with_hidden(
        build_seasonal_features(grid.date_spine(spark, refit)), SEASONS
    )
    counts = get_latest_non_null_counts(
        Warehouse(spark, data_dir)["trackings"].where(refit.holds())
    )
    return refit_each_poi(
        join_calendar_features(counts, calendar),
        hidden_features,
        "num_tracking",
        network,
        penalty,
    )


def _load_group_series(
    spark: SparkSession, data_dir: str, period: Period
) -> GroupSeries:
    warehouse = Warehouse(spark, data_dir)
    return GroupSeries.of(warehouse["trackings"], warehouse["target_groups"], period)


def _refit_splits(refit: Period) -> list[Column]:
    """Return filters for the full refit period, its train split (first two thirds) and its validation split."""
    train_period = refit.padded(0, -(refit.num_days // 3))
    return [
        refit.holds(),
        train_period.holds(),
        train_period.followed_through(refit.last).holds(),
    ]


def _refit_network(
    base_network: Network,
    history: TrainingSet,
    refit_sets: Sequence[TrainingSet],
    stiffness: float | None,
) -> Network:
    post_shift, training_set, validation_set = refit_sets
    if stiffness is None:
        stiffness = select_regularization_strength(
            base_network, training_set, validation_set, history
        )
        logger.info("refitting with the stiffness %g", stiffness)
    return refit_output_layer(base_network, post_shift, stiffness)


def _evaluate_networks(
    series: GroupSeries,
    networks: Mapping[str, Network],
    key: str,
    refit: Period,
    period: Period,
) -> DataFrame:
    """Return one row of metrics per network, with the network's name in the ``key`` column.

    The first entry in ``networks`` is the base network. Negative predictions are clipped to 0.
    """
    base_name = next(iter(networks))
    squared_error = (col("prediction") - col("label")) ** 2
    forecasts = materialize(
        series.predict(networks)
        .withColumns({"base": col(base_name), "week_dt": monday_of("calendar_dt")})
        .unpivot(
            ["calendar_dt", "week_dt", "target_group_id", "label", "base"],
            list(networks),
            key,
            "prediction",
        )
        .withColumns(
            {name: greatest(name, lit(0.0)) for name in ("prediction", "base")}
        ),
        "candidate-forecasts",
    )
    is_holdout = (col("calendar_dt") > refit.last) & isnotnull("label")
    error_metrics = forecasts.groupBy(key).agg(
        avg(when(refit.holds(), squared_error)).alias("refit_mse"),
        avg(when(is_holdout, squared_error)).alias("holdout_mse"),
    )
    distribution_metrics = accuracy.distribution_fit(
        forecasts.where(is_holdout), key, "label", "prediction"
    )
    seasonality_metrics = accuracy.seasonality_fit(
        forecasts.where(_last_52_weeks(period).holds()), key, "prediction", "base"
    )
    has_similar_amplitude = col("amplitude_ratio").between(
        1 / MAX_AMPLITUDE_CHANGE, MAX_AMPLITUDE_CHANGE
    )
    keeps_seasonality = (
        col("seasonality_corr") >= MIN_SEASONALITY_CORR
    ) & has_similar_amplitude
    scores = materialize(
        error_metrics.join(distribution_metrics, key, "left")
        .join(seasonality_metrics.drop("num_weeks"), key, "left")
        .withColumn(
            "keeps_seasonality", coalesce(keeps_seasonality, col(key) == base_name)
        ),
        "candidate-scores",
    )
    best_name = (
        scores.where("keeps_seasonality")
        .agg(min_by(key, struct("holdout_mse", "refit_mse", key)))
        .scalar()
    )
    return scores.withColumn("is_recommended", col(key) == best_name)


def _last_52_weeks(period: Period) -> Period:
    """Return the last 52 full Monday-to-Sunday weeks ending on or before the end of ``period``."""
    days_since_sunday = (period.last.weekday() + 1) % 7
    return Period(period.last, period.last).padded(
        days_since_sunday + 52 * 7 - 1, -days_since_sunday
    )
