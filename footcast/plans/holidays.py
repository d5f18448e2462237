"""Holiday feature encodings for POIs, and reports on their predictive value.

A POI is closed on its special days and on weekdays without opening hours. Its region is closed on Sundays and public
holidays. ``seen`` is the closure lookup period, and closure runs are truncated at its boundaries. It is configured
separately so that a date's feature values do not depend on the period being encoded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    isnotnull,
    month,
    trunc,
    when,
)

from footcast import defaults
from footcast.functions.dates import weekday_index
from footcast.keys import POI_DAY_KEY, POI_KEY, REGION_KEY
from footcast.operators import closed_days
from footcast.operators.cells import get_date_range
from footcast.operators.closed_days import (
    COMBINED_ENCODING_COLUMNS,
    DISTANCE_COLUMNS,
    ENCODING_COLUMNS,
    STORE_REGION_PREFIXES,
)
from footcast.operators.lookup_models import compare_encodings
from footcast.operators.series import (
    get_train_and_full_periods,
    store_days,
    filter_trading_days,
)
from footcast.period import Period
from footcast.runtime import (
    broadcast_lookup_if_small,
    new_output_dir,
    coalesce_for_write,
    materialize,
)
from footcast.sources.dated_table import DateBlocks, DatePartitionedTable
from footcast.sources.warehouse import Warehouse

ENCODING_SCHEMA = (
    "poi_id bigint, provider_id bigint, calendar_dt date, is_closed boolean, "
    "days_until_next int, days_since_last int, next_length int, last_length int"
)
QUARTERS = DateBlocks(91)


def encoding_table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the holiday encoding table, which training jobs join on POI and date."""
    return DatePartitionedTable(
        spark, f"{output_dir}/holiday_encoding", ENCODING_SCHEMA, blocks=QUARTERS
    )


def closed_day_calendar(
    spark: SparkSession, data_dir: str, *, period: Period = defaults.ENCODING_PERIOD
) -> DataFrame:
    """Flag each POI's weekly closing days, special days and public holidays."""
    return closed_days.build_closure_calendar(
        _get_closures_with_region(Warehouse(spark, data_dir), period), period
    )


def closed_periods(
    spark: SparkSession, data_dir: str, *, seen: Period = defaults.CLOSURE_LOOKUP_PERIOD
) -> DataFrame:
    """Return each POI's runs of consecutive closed days, with the number of special days per run."""
    runs_df = closed_days.find_closure_runs(
        get_mapped_closures(Warehouse(spark, data_dir), seen), POI_KEY, seen
    )
    return runs_df.withColumnRenamed("listed_days", "special_days")


def closed_day_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days until the next closure and since the last closure to the daily series, with no distance limit."""
    tables = Warehouse(spark, data_dir)
    daily_df = tables["daily_customers"]
    period = get_date_range(daily_df)
    stores_df = daily_df.select(POI_KEY).distinct()
    closures_df = closed_days.store_closures(
        stores_df, tables["opening_hours"], tables["special_opening_hours"]
    )
    encoded_df = closed_days.join_encoding(
        store_days(daily_df), closures_df, period, seen=period.padded(7, 7)
    )
    return encoded_df.select(*POI_DAY_KEY, "customers", *DISTANCE_COLUMNS)


def holiday_encoding_4d(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode each POI and date by the distance to, and length of, the previous and next closure runs.

    Overwrites the dates in ``period`` in the encoding table and leaves other dates unchanged.
    """
    target_table = encoding_table(
        spark, output_dir or new_output_dir(spark, "holidays")
    )
    tables = Warehouse(spark, data_dir)
    _write_encoding(
        closed_days.encode_closures(
            get_mapped_closures(tables, seen), POI_KEY, period, seen
        ),
        tables,
        target_table,
        period,
    )
    return target_table.read(period)


def holiday_encoding_regional(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
) -> DataFrame:
    """Encode closures with a regional fallback for POIs that never close, since holidays still affect their traffic."""
    closures_df = closed_days.fall_back_to_region(
        _get_closures_with_region(Warehouse(spark, data_dir), seen)
    )
    encoded_df = closed_days.encode_closures(
        closures_df, [*POI_KEY, "source"], period, seen
    )
    return encoded_df.select(*POI_DAY_KEY, "source", *ENCODING_COLUMNS)


def holiday_encoding_8d(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
) -> DataFrame:
    """Encode each date with both POI and regional closure features, for models trained across all store types."""
    closures_df = _get_closures_with_region(Warehouse(spark, data_dir), seen)
    encoded_df = closed_days.encode_closures(
        closures_df, POI_KEY, period, seen, STORE_REGION_PREFIXES
    )
    return encoded_df.select(*POI_DAY_KEY, *COMBINED_ENCODING_COLUMNS)


def holiday_encoding_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    announced_from: date = date(2023, 7, 1),
    period: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert encoding changes caused by special days on or after ``announced_from`` and return the changed rows.

    An empty table is first backfilled without those special days. The refresh is incremental: it covers only POIs
    with a new special day, and only dates whose next closure run is adjacent to or extends past ``announced_from``.
    """
    tables = Warehouse(spark, data_dir)
    target_table = encoding_table(
        spark, output_dir or new_output_dir(spark, "holidays")
    )
    target_table.recover()
    special_days_df = tables["special_opening_hours"].where(seen.holds())
    is_new = col("calendar_dt") >= announced_from
    pois_df = tables["poi_mapping"].select(POI_KEY)

    def encode_pois(
        selected_pois_df: DataFrame, selected_special_days_df: DataFrame
    ) -> DataFrame:
        closures_df = closed_days.store_closures(
            selected_pois_df, tables["opening_hours"], selected_special_days_df
        )
        return closed_days.encode_closures(closures_df, POI_KEY, period, seen)

    if target_table.is_empty():
        _write_encoding(
            encode_pois(pois_df, special_days_df.where(~is_new)),
            tables,
            target_table,
            period,
        )

    affected_pois_df = pois_df.join(
        special_days_df.where(is_new).select(POI_KEY).distinct(), POI_KEY, "left_semi"
    )
    next_reopening_date = date_add(
        "calendar_dt", col("days_until_next") + col("next_length")
    )
    needs_refresh = is_new | (next_reopening_date > announced_from)
    recomputed_df = encode_pois(affected_pois_df, special_days_df).where(needs_refresh)
    existing_df = target_table.read(period).where(needs_refresh)
    changes_df = materialize(recomputed_df.exceptAll(existing_df), "encoding-changes")
    target_table.upsert(changes_df, POI_DAY_KEY)
    return changes_df


def holiday_effect_profile(
    spark: SparkSession, data_dir: str, *, reach_days: int = 7
) -> DataFrame:
    """Compute customer lift around each public holiday, relative to the store's mean for the same weekday."""
    tables = Warehouse(spark, data_dir)
    customers = col("customers")
    weekday_mean = avg(when(customers > 0, customers)).over(
        Window.partitionBy(*POI_KEY, weekday_index("calendar_dt"))
    )
    holiday_offsets_df = closed_days.days_around_holidays(
        tables["public_holidays"], reach_days
    )
    return (
        store_days(tables["daily_customers"].dropna(subset="customers"))
        .withColumn("lift", customers / weekday_mean)
        .dropna(subset="lift")
        .join(tables["poi_mapping"].select(*POI_KEY, *REGION_KEY), POI_KEY)
        .join(
            broadcast_lookup_if_small(holiday_offsets_df),
            ["country_code", "calendar_dt"],
        )
        .where(col("nationwide") | array_contains("states", col("state_code")))
        .groupBy("holiday_name", "day_offset")
        .agg(
            count("*").alias("num_pairs"),
            count_distinct(*POI_KEY).alias("num_stores"),
            avg("lift").alias("mean_lift"),
        )
    )


def holiday_encoding_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    train_days: int = defaults.TRAIN_DAYS,
    period: Period = defaults.ENCODING_PERIOD,
    seen: Period = defaults.CLOSURE_LOOKUP_PERIOD,
) -> DataFrame:
    """Compare five date encodings by holdout error when predicting daily customers relative to the monthly mean."""
    tables = Warehouse(spark, data_dir)
    daily_df = tables["daily_customers"]
    train_period, _ = get_train_and_full_periods(daily_df, train_days)
    month_window = Window.partitionBy(*POI_KEY, trunc("calendar_dt", "month"))
    examples_df = (
        closed_days.join_encoding(
            filter_trading_days(daily_df),
            _get_closures_with_region(tables, seen),
            period,
            seen,
            STORE_REGION_PREFIXES,
        )
        .withColumn("label", col("customers") / avg("customers").over(month_window))
        .where(isnotnull("store_is_closed"))
        .withColumns(
            {"weekday": weekday_index("calendar_dt"), "month": month("calendar_dt")}
        )
    )
    columns_by_encoding = {
        "weekday": ["weekday"],
        "weekday_month": ["weekday", "month"],
        "distance_2d": [f"store_{name}" for name in DISTANCE_COLUMNS],
        "period_4d": [f"store_{name}" for name in ENCODING_COLUMNS],
        "combined_8d": COMBINED_ENCODING_COLUMNS,
    }
    return compare_encodings(
        examples_df, columns_by_encoding, is_train=train_period.holds(), fallback=1.0
    )


def get_mapped_closures(tables: Warehouse, seen: Period) -> DataFrame:
    """Return the closures and ``region`` of every mapped POI, including inactive POIs."""
    special_days_df = tables["special_opening_hours"].where(seen.holds())
    return closed_days.store_closures(
        closed_days.poi_regions(tables["poi_mapping"]),
        tables["opening_hours"],
        special_days_df,
    )


def _get_closures_with_region(tables: Warehouse, seen: Period) -> DataFrame:
    regions_df = closed_days.poi_regions(tables["poi_mapping"])
    region_closures_df = closed_days.region_closures(
        regions_df, tables["public_holidays"].where(seen.holds())
    )
    return closed_days.join_region_closures(
        get_mapped_closures(tables, seen), region_closures_df
    )


def _write_encoding(
    encoded_df: DataFrame,
    tables: Warehouse,
    target_table: DatePartitionedTable,
    period: Period,
) -> None:
    target_table.replace_dates(
        coalesce_for_write(encoded_df, tables["poi_mapping"].count() * period.num_days),
        period,
    )
