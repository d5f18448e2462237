"""Daily store customer forecasts based on closure and seasonal features.

A single network is trained for all stores. The label is daily customers divided by the store's training-period mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, isnotnull, least, lit, when

from footcast import defaults
from footcast.functions.numbers import zero_if_null
from footcast.functions.seasons import SEASONS
from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.models.network import Network
from footcast.models.training import fit
from footcast.models.training_set import aggregate_examples, training_set
from footcast.operators import closed_days, series
from footcast.operators.cells import get_date_range
from footcast.operators.closed_days import (
    COMBINED_ENCODING_COLUMNS,
    DISTANCE_COLUMNS,
    ENCODING_COLUMNS,
    STORE_REGION_PREFIXES,
    join_encoding,
)
from footcast.operators.grid import date_spine
from footcast.operators.seasonality import (
    join_calendar_features,
    build_seasonal_features,
)
from footcast.period import Period
from footcast.plans.holidays import get_mapped_closures
from footcast.runtime import new_output_dir, materialize, releasing_tables
from footcast.sources.model_table import validate_model_name, publish_model
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse

HIDDEN_UNITS = 16
EPOCHS = 150

# Feature caps: distances beyond a week and closures longer than four days add no useful signal.
MAX_DISTANCE_DAYS = 8
MAX_CLOSURE_DAYS = 4

# The published forecast also uses regional closures, which affect a store's traffic even if it stays open.
_PUBLISHED_INPUTS = [*COMBINED_ENCODING_COLUMNS, "region_is_closed"]


def holiday_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    hidden_units: int = HIDDEN_UNITS,
    epochs: int = EPOCHS,
    seed: int = defaults.SEED,
    encoded: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
) -> DataFrame:
    """Train on the earliest days and score the holdout period to show that pre-closure peaks are predictable."""
    tables = Warehouse(spark, data_dir)
    daily_df = tables["daily_customers"]
    train_period, history_period = series.get_train_and_full_periods(
        daily_df, train_days
    )
    encoded_df = join_encoding(
        series.filter_trading_days(daily_df),
        get_mapped_closures(tables, seen),
        encoded,
        seen,
    )
    labelled_df = series.add_relative_labels(encoded_df, train_period).where(
        isnotnull("is_closed")
    )
    examples_df = materialize(
        _build_examples(labelled_df, ENCODING_COLUMNS), "holiday-examples"
    )
    network = _fit_network(
        examples_df, ENCODING_COLUMNS, train_period, hidden_units, epochs, seed
    )
    scored_df = network.score(
        _add_seasonal_features(
            examples_df.where(~train_period.holds()), history_period
        ),
        [*ENCODING_COLUMNS, *SEASONS],
        "prediction",
    )
    return scored_df.select(*POI_DAY_KEY, "label", "prediction")


@releasing_tables()
def store_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Period = defaults.DAILY_HORIZON,
    model_name: str = "holiday_season",
    hidden_units: int = HIDDEN_UNITS,
    epochs: int = EPOCHS,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on all days before the horizon and publish a daily customer forecast for each store over the horizon.

    Closures are known in advance, so peaks around movable holidays are forecast on next year's dates. Features cover
    both store closures and regional Sundays and holidays. The prediction is 0 on days when the store is closed. The
    network is saved under ``models`` and the forecast under ``store_predictions``.
    """
    validate_model_name(model_name)
    horizon.require_days("horizon")
    output_dir = output_dir or new_output_dir(spark, "store-forecast")
    tables = Warehouse(spark, data_dir)
    daily_df = tables["daily_customers"].where(col("calendar_dt") < horizon.first)
    history_period = get_date_range(daily_df)
    trading_days_df = series.filter_trading_days(daily_df)
    seen = Period.covering([history_period, horizon]).padded(
        2 * MAX_DISTANCE_DAYS, 2 * MAX_DISTANCE_DAYS
    )
    stores_df = materialize(
        _join_store_and_region_closures(trading_days_df, tables, seen), "stores"
    )

    labelled_df = series.add_relative_labels(
        join_encoding(
            trading_days_df, stores_df, history_period, seen, STORE_REGION_PREFIXES
        ),
        history_period,
    )
    network = _fit_network(
        _build_examples(labelled_df, _PUBLISHED_INPUTS),
        _PUBLISHED_INPUTS,
        history_period,
        hidden_units,
        epochs,
        seed,
    )
    network.save(Storage(spark), output_dir, model_name)

    future_df = closed_days.encode_closures(
        stores_df, [*POI_KEY, "level"], horizon, seen, STORE_REGION_PREFIXES
    )
    # Sort by date to enable data skipping when the saved table is read.
    future_df = _add_seasonal_features(
        _to_model_inputs(
            future_df.sortWithinPartitions("calendar_dt"), _PUBLISHED_INPUTS
        ),
        horizon,
    )
    is_closed = col("store_is_closed")
    customers = when(is_closed, 0.0).otherwise(
        greatest("score", lit(0.0)) * col("level")
    )
    forecast_df = network.score(
        future_df, [*_PUBLISHED_INPUTS, *SEASONS], "score"
    ).select(*POI_DAY_KEY, is_closed.alias("is_closed"), customers.alias("prediction"))
    return publish_model(forecast_df, f"{output_dir}/store_predictions", model_name)


def _join_store_and_region_closures(
    trading_days_df: DataFrame, tables: Warehouse, seen: Period
) -> DataFrame:
    """Return each store's mean customers (``level``) with its store and regional closures.

    For unmapped stores, regional closures include only Sundays.
    """
    levels_df = trading_days_df.groupBy(POI_KEY).agg(avg("customers").alias("level"))
    mapped_df = levels_df.join(tables["poi_mapping"], POI_KEY, "left")
    stores_df = materialize(closed_days.poi_regions(mapped_df, "level"), "levels")
    store_closures_df = closed_days.store_closures(
        stores_df, tables["opening_hours"], tables["special_opening_hours"]
    )
    region_closures_df = closed_days.region_closures(
        stores_df, tables["public_holidays"].where(seen.holds())
    )
    return closed_days.join_region_closures(store_closures_df, region_closures_df)


def _build_examples(
    labelled_df: DataFrame, encoding_columns: Sequence[str]
) -> DataFrame:
    return _to_model_inputs(labelled_df, encoding_columns).select(
        *POI_DAY_KEY, "label", *encoding_columns
    )


def _to_model_inputs(
    encoded_df: DataFrame, encoding_columns: Sequence[str]
) -> DataFrame:
    """Cap all features and invert the distances. A null distance (no closure) is treated as the maximum distance."""
    capped_features = {
        name: least(zero_if_null(col(name).cast("int")), lit(MAX_CLOSURE_DAYS))
        for name in encoding_columns
    }
    inverse_distances = {
        name: 1 / least(name, lit(MAX_DISTANCE_DAYS))
        for name in encoding_columns
        if name.endswith(tuple(DISTANCE_COLUMNS))
    }
    return encoded_df.withColumns(capped_features | inverse_distances)


def _add_seasonal_features(df: DataFrame, period: Period) -> DataFrame:
    return join_calendar_features(
        df, build_seasonal_features(date_spine(df.sparkSession, period))
    )


def _fit_network(
    examples_df: DataFrame,
    encoding_columns: Sequence[str],
    train_period: Period,
    hidden_units: int,
    epochs: int,
    seed: int,
) -> Network:
    aggregated_df = aggregate_examples(
        examples_df.where(train_period.holds()), ["calendar_dt", *encoding_columns]
    )
    return fit(
        training_set(
            _add_seasonal_features(aggregated_df, train_period),
            [*encoding_columns, *SEASONS],
        ),
        [hidden_units],
        epochs,
        seed,
    )[0]
