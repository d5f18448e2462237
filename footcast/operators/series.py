"""Daily time series per store: cleaning, chronological splitting, scaling and batching.

After deduplication a store has at most one row per day, so per-store windows are bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    dayofyear,
    floor,
    isnotnull,
    posexplode,
    row_number,
    unix_date,
    weekday,
    when,
)

from footcast.functions.numbers import scale_min_max, uniform, zero_if_null
from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.operators.seasonality import distinct_dates, join_calendar_features
from footcast.period import EMPTY_PERIOD, Period

TRAIN, TEST = "train", "test"

_MAX_DAYS_IN_YEAR = 366


def store_days(daily_customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per store and date, keeping the maximum customer count."""
    return daily_customers.groupBy(POI_DAY_KEY).agg(
        F.max("customers").alias("customers")
    )


def filter_trading_days(daily_customers: DataFrame) -> DataFrame:
    """Return store-days with customers. Closed days carry no demand signal, so they are excluded from training."""
    return store_days(daily_customers.where(col("customers") > 0))


def get_train_and_full_periods(df: DataFrame, train_days: int) -> tuple[Period, Period]:
    """Return the period spanning the first ``train_days`` distinct dates and the period spanning all dates."""
    if train_days < 1:
        raise ValueError(f"training needs at least one day, got {train_days}")
    dates = array_sort(collect_list("calendar_dt"))
    bounds = (
        F.min("calendar_dt"),
        array_max(F.slice(dates, 1, train_days)),
        F.max("calendar_dt"),
    )
    start, train_end, end = distinct_dates(df).agg(*bounds).first()
    return (
        (Period(start, train_end), Period(start, end))
        if start
        else (EMPTY_PERIOD, EMPTY_PERIOD)
    )


def dataset_name(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def add_day_index(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add ``day_index``, the zero-based index of each row's date among the distinct dates in ``dates_df``."""
    sorted_dates_df = dates_df.agg(
        array_sort(collect_list("calendar_dt")).alias("dates")
    )
    return join_calendar_features(
        df,
        sorted_dates_df.select(posexplode("dates").alias("day_index", "calendar_dt")),
    )


def store_level(train_period: Period) -> Column:
    """Return each store's mean customer count over its trading days in the training period, or null if it has none."""
    customers = col("customers")
    return avg(when(train_period.holds() & (customers > 0), customers)).over(
        Window.partitionBy(POI_KEY)
    )


def add_relative_labels(df: DataFrame, train_period: Period) -> DataFrame:
    """Add ``dataset`` and ``label``, the customer count normalized by the store mean so one model fits all stores.

    Stores with no trading days in the training period are dropped.
    """
    label = col("customers") / store_level(train_period)
    return df.withColumns(
        {"dataset": dataset_name(train_period.holds()), "label": label}
    ).where(isnotnull("label"))


def scale_per_store(df: DataFrame) -> DataFrame:
    """Add each store's minimum and maximum customer count, and ``scaled``, the count min-max scaled to [0, 1]."""
    store_window = Window.partitionBy(POI_KEY)
    return df.withColumns(
        {
            "min_customers": F.min("customers").over(store_window),
            "max_customers": F.max("customers").over(store_window),
        }
    ).withColumn(
        "scaled",
        scale_min_max(col("customers"), col("min_customers"), col("max_customers")),
    )


def assign_batches(
    df: DataFrame, buffer_size: int, batch_size: int, seed: int
) -> DataFrame:
    """Add ``date_rank``, ``position`` and ``batch_no`` within each store and dataset. Only training rows are shuffled.

    Each training row is sorted by its rank plus a random jitter below ``buffer_size``. As with a shuffle buffer of
    that size, a row can therefore move ahead of fewer than ``buffer_size`` earlier rows.
    """
    if buffer_size < 1 or batch_size < 1:
        raise ValueError(
            f"buffer and batch need at least one row, got {buffer_size} and {batch_size}"
        )
    window = Window.partitionBy(*POI_KEY, "dataset")
    jitter = when(
        col("dataset") == TRAIN, uniform(seed, *POI_DAY_KEY) * buffer_size
    ).otherwise(0)
    return (
        df.withColumn("date_rank", row_number().over(window.orderBy("calendar_dt")) - 1)
        .withColumn(
            "position",
            row_number().over(window.orderBy(col("date_rank") + jitter, "date_rank"))
            - 1,
        )
        .withColumn("batch_no", floor(col("position") / batch_size).cast("int"))
    )


def decompose(
    df: DataFrame, trend_radius: int = 182, yearly_radius: int = 15
) -> DataFrame:
    """Decompose trading-day customer counts into multiplicative ``trend``, ``weekly``, ``yearly`` and ``remainder``.

    The trend is a centered moving average over +/- ``trend_radius`` days, with the window shifted inwards near the ends
    of the series. The weekly component is the mean detrended value per weekday. The yearly component is the mean
    residual within ``yearly_radius`` days of the day of year. All windows partition by store and share one shuffle.
    """
    window = Window.partitionBy(POI_KEY)
    day = unix_date("calendar_dt")
    customers = col("customers").cast("double")
    since_first = col("since_first")
    until_last = col("until_last")
    trend = (
        when(
            since_first < trend_radius,
            avg(when(since_first <= 2 * trend_radius, customers)).over(window),
        )
        .when(
            until_last < trend_radius,
            avg(when(until_last <= 2 * trend_radius, customers)).over(window),
        )
        .otherwise(_rolling_mean(customers, "day", [(-trend_radius, trend_radius)]))
    )
    detrended = customers / col("trend")
    weekday_adjusted = detrended / col("weekly")
    yearly_ranges = [
        (shift - yearly_radius, shift + yearly_radius)
        for shift in (-_MAX_DAYS_IN_YEAR, 0, _MAX_DAYS_IN_YEAR)
    ]
    return (
        df.withColumns({"day": day, "day_of_year": dayofyear("calendar_dt")})
        .withColumns(
            {
                "since_first": day - F.min(day).over(window),
                "until_last": F.max(day).over(window) - day,
            }
        )
        .withColumn("trend", trend)
        .withColumn(
            "weekly",
            avg(detrended).over(Window.partitionBy(*POI_KEY, weekday("calendar_dt"))),
        )
        .withColumn(
            "yearly", _rolling_mean(weekday_adjusted, "day_of_year", yearly_ranges)
        )
        .select(
            *df.columns,
            "trend",
            "weekly",
            "yearly",
            (weekday_adjusted / col("yearly")).alias("remainder"),
        )
    )


def _rolling_mean(
    value: Column, order_col: str, offset_ranges: list[tuple[int, int]]
) -> Column:
    """Compute a per-store rolling mean over offset ranges. Cumulative sums make the cost independent of range width."""
    window = Window.partitionBy(POI_KEY).orderBy(order_col)

    def sum_over_ranges(aggregate: Column) -> Column:
        def cumulative_sum(offset: int) -> Column:
            return zero_if_null(
                aggregate.over(window.rangeBetween(Window.unboundedPreceding, offset))
            )

        return sum(
            cumulative_sum(end) - cumulative_sum(start - 1)
            for start, end in offset_ranges
        )

    return sum_over_ranges(F.sum(value)) / sum_over_ranges(count(value))
