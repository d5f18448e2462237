"""Jobs that compute seasonal similarity and other date features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    month,
    size,
    struct,
)

from footcast.functions import dates
from footcast.functions.seasons import (
    COMMON_PRIORS,
    SeasonPrior,
    harmonic_term,
    season_of_day,
    season_time,
)
from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.operators import seasonality
from footcast.operators.cells import get_date_range, latest_reports
from footcast.operators.grid import date_spine
from footcast.operators.series import store_days, filter_trading_days
from footcast.period import Period
from footcast.runtime import new_output_dir, repartition_for_compute
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse


def calendar_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_years: int = 10,
    splits: int = 4,
    month_shift: int = 2,
    sigma_days: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write seasonal features for every date from the start of the history to ``horizon_years`` past its final year.

    The load is incremental: only missing dates are computed and appended, so a longer horizon just extends the table.
    """
    prior = SeasonPrior(splits, month_shift)
    period = get_date_range(Warehouse(spark, data_dir)["daily_customers"])
    if period.num_days:
        period = Period(period.first, date(period.last.year + horizon_years, 12, 31))
    output_dir = output_dir or new_output_dir(spark, "calendar")
    table_path = f"{output_dir}/calendar_features"
    Storage(spark).claim(table_path, {"prior": prior, "sigma_days": sigma_days})
    missing_dates = date_spine(spark, period).join(
        load_calendar_features(spark, output_dir), "calendar_dt", "left_anti"
    )
    seasonality.build_seasonal_features(missing_dates, prior, sigma_days).write.parquet(
        table_path, mode="append"
    )
    return load_calendar_features(spark, output_dir)


def load_calendar_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table that ``calendar_feature_table`` wrote to ``output_dir``."""
    table_path = f"{output_dir}/calendar_features"
    prior = SeasonPrior.parse(Storage(spark).settings(table_path)["prior"])
    schema = ", ".join(
        ["calendar_dt date", *(f"{name} double" for name in prior.names)]
    )
    return spark.read.schema(schema).parquet(table_path)


def hourly_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four seasonal features to each cell's latest count, as input for a forecast model."""
    trackings = Warehouse(spark, data_dir)["trackings"]
    calendar = seasonality.build_seasonal_features(
        seasonality.distinct_dates(trackings)
    )
    return seasonality.join_calendar_features(
        latest_reports(trackings).drop("reported_at"), calendar
    )


def season_vectors_by_splits(
    spark: SparkSession, data_dir: str, *, priors: Sequence[SeasonPrior] = COMMON_PRIORS
) -> DataFrame:
    """Encode each date in the daily series as a similarity vector per prior (default: 3-, 2- and 1-month seasons)."""
    series_dates = seasonality.distinct_dates(
        Warehouse(spark, data_dir)["daily_customers"]
    )
    return seasonality.build_season_vectors(
        series_dates.select("calendar_dt", _explode_priors(priors))
    )


def season_features_custom_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each country's trading dates by their similarity to the intervals between its national holidays."""
    warehouse = Warehouse(spark, data_dir)
    year = F.year("calendar_dt").alias("year")
    anchors = (
        warehouse["public_holidays"]
        .where(col("state_code").isNull())
        .groupBy("country_code", year)
        .agg(array_sort(collect_set("calendar_dt")).alias("anchors"))
        .where(size("anchors") >= 2)
    )
    country_dates = (
        warehouse["daily_customers"]
        .groupBy(POI_KEY)
        .agg(collect_set("calendar_dt").alias("dates"))
        .join(warehouse["poi_mapping"], POI_KEY)
        .select("country_code", explode("dates").alias("calendar_dt"))
        .distinct()
    )
    anchored_dates = (
        country_dates.select("*", year)
        .join(anchors, ["country_code", "year"])
        .drop("year")
    )
    return seasonality.compute_anchor_similarity(
        repartition_for_compute(anchored_dates, "country_code", "calendar_dt")
    )


def seasonal_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: int = 4,
    month_shift: int = 2,
    sigma_days: float | None = None,
) -> DataFrame:
    """Return the daily Gaussian densities underlying each date's seasonal features, to plot or validate a prior."""
    prior = SeasonPrior(splits, month_shift)
    series_dates = seasonality.distinct_dates(
        Warehouse(spark, data_dir)["daily_customers"]
    )
    season = get(lit(prior.names), "anchor_no")
    return seasonality.compute_gaussian_curves(
        series_dates.withColumn("anchors", prior.anchors("calendar_dt")), sigma_days
    ).select("calendar_dt", "day_no", season.alias("season"), "density")


def store_season_profile(
    spark: SparkSession, data_dir: str, *, priors: Sequence[SeasonPrior] = COMMON_PRIORS
) -> DataFrame:
    """Compute each store's seasonal indices (season mean divided by overall mean) to help choose a prior."""
    num_days = F.sum("num_days")
    total_customers = F.sum("total_customers")
    store_prior_window = Window.partitionBy(*POI_KEY, "splits")
    anchor_month = month(season_of_day(col("calendar_dt"), col("anchors")))
    # Seasons consist of whole months, so pre-aggregate by store and month of year and keep one representative date.
    monthly_totals = (
        filter_trading_days(Warehouse(spark, data_dir)["daily_customers"])
        .groupBy(*POI_KEY, month("calendar_dt"))
        .agg(
            F.min("calendar_dt").alias("calendar_dt"),
            count("*").alias("num_days"),
            F.sum("customers").alias("total_customers"),
        )
    )
    overall_mean = total_customers.over(store_prior_window) / num_days.over(
        store_prior_window
    )
    return (
        monthly_totals.repartition(*POI_KEY)
        .select("*", _explode_priors(priors))
        .groupBy(*POI_KEY, "splits", anchor_month.alias("anchor_month"))
        .agg(num_days.alias("num_days"), total_customers.alias("total_customers"))
        .withColumn(
            "season_index", col("total_customers") / col("num_days") / overall_mean
        )
    )


def date_key_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add standard date parts and the calendar and ISO week keys to the daily series."""
    date_col = "calendar_dt"
    features = {
        **dates.date_parts(date_col),
        "dayofweek": dates.weekday_index(date_col),
        "year_month": dates.year_month(date_col),
        "month_day": dates.month_day(date_col),
        "year_week": dates.year_week(date_col),
        "iso_year_week": dates.iso_year_week(date_col),
        "week_start_dt": dates.monday_of(date_col),
        "day_ordinal": dates.date_ordinal(date_col),
    }
    return (
        Warehouse(spark, data_dir)["daily_customers"]
        .select(POI_DAY_KEY)
        .distinct()
        .withColumns(features)
    )


def harmonic_term_feature(
    spark: SparkSession,
    data_dir: str,
    *,
    period_days: int = 365,
    phase_days: int = 230,
    amplitude: float = 10.0,
) -> DataFrame:
    """Add a fixed harmonic term with two peaks per year to the daily series, as a feature that needs no fitting."""
    cycle_fraction = season_time(
        dates.date_ordinal("calendar_dt"), period_days, phase_days
    )
    return store_days(Warehouse(spark, data_dir)["daily_customers"]).withColumns(
        {
            "season_time": cycle_fraction,
            "harmonic": harmonic_term(cycle_fraction, amplitude),
        }
    )


def _explode_priors(priors: Sequence[SeasonPrior]) -> Column:
    """Generate one row per prior with its ``splits``, ``month_shift`` and ``anchors`` for the input row's year."""
    if len({prior.splits for prior in priors}) < len(priors):
        raise ValueError(
            "priors are told apart by their number of splits, so no two may have the same"
        )
    prior_structs = (
        struct(
            lit(prior.splits).alias("splits"),
            lit(prior.month_shift).alias("month_shift"),
            prior.anchors("calendar_dt").alias("anchors"),
        )
        for prior in priors
    )
    return inline(array(*prior_structs))
