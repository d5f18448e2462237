"""Jobs that prepare the daily series for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footcast import defaults
from footcast.functions.seasons import SEASONS
from footcast.keys import POI_DAY_KEY
from footcast.operators import series
from footcast.operators.closed_days import ENCODING_COLUMNS, join_encoding
from footcast.operators.seasonality import distinct_dates, join_calendar_features
from footcast.period import Period
from footcast.plans.holidays import get_mapped_closures
from footcast.plans.seasons import calendar_feature_table
from footcast.runtime import new_output_dir, run_concurrently, save_table
from footcast.sources.warehouse import Warehouse


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save train and test splits of the daily series, using one global cutoff so no test day precedes a train day."""
    daily_customers = Warehouse(spark, data_dir)["daily_customers"]
    indexed_days = series.add_day_index(
        series.store_days(daily_customers), distinct_dates(daily_customers)
    )
    split_days = indexed_days.withColumn(
        "dataset", series.dataset_name(col("day_index") < train_days)
    )
    return _save_splits(
        split_days, f"{output_dir or new_output_dir(spark, 'split')}/daily_series"
    )


def shuffle_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    buffer_size: int = 100,
    batch_size: int = 10,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Assign each store's labelled days to batches, shuffling train days within a buffer of nearby dates."""
    daily_customers = Warehouse(spark, data_dir)["daily_customers"]
    train_period, _ = series.get_train_and_full_periods(daily_customers, train_days)
    return series.assign_batches(
        _add_dataset_split(daily_customers, train_period), buffer_size, batch_size, seed
    )


def store_series_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale customer counts to [0, 1] per store, so that stores of different sizes are comparable."""
    return series.scale_per_store(
        series.store_days(Warehouse(spark, data_dir)["daily_customers"])
    )


def store_series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's trading days into trend, weekly and yearly seasonality, and residual (holiday effects)."""
    return series.decompose(
        series.filter_trading_days(Warehouse(spark, data_dir)["daily_customers"])
    )


def forecast_training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    encoded: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the labelled store-days with seasonal features and holiday encoding, partitioned by train/test split.

    Seasonal features come from the calendar table in ``output_dir``, which is extended first if needed. Stores and
    dates without a holiday encoding are retained, with nulls in the encoding columns.
    """
    warehouse = Warehouse(spark, data_dir)
    daily_customers = warehouse["daily_customers"]
    output_dir = output_dir or new_output_dir(spark, "training-table")
    calendar, (train_period, _) = run_concurrently(
        spark,
        [
            lambda: calendar_feature_table(spark, data_dir, output_dir=output_dir),
            lambda: series.get_train_and_full_periods(daily_customers, train_days),
        ],
    )
    encoded_days = join_encoding(
        _add_dataset_split(daily_customers, train_period),
        get_mapped_closures(warehouse, seen),
        encoded,
        seen,
    )
    training_table = join_calendar_features(encoded_days, calendar).select(
        *POI_DAY_KEY, "customers", "dataset", *SEASONS, "is_closed", *ENCODING_COLUMNS
    )
    return _save_splits(training_table, f"{output_dir}/training_table")


def _add_dataset_split(daily_customers: DataFrame, train_period: Period) -> DataFrame:
    return series.store_days(daily_customers.dropna(subset="customers")).withColumn(
        "dataset", series.dataset_name(train_period.holds())
    )


def _save_splits(df: DataFrame, table_path: str) -> DataFrame:
    return save_table(df, table_path, mode="overwrite", partition_by=["dataset"])
