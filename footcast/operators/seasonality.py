"""Seasonal features that encode a date by its similarity to each season.

A wrapped Gaussian is centred on the date, and each season's value is the density summed over that season's days.
Adjacent dates get similar values, including across the year boundary, and the values for a date sum to about 1.

This takes a few hundred terms per date, so features are computed once per distinct date and then joined to the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    dayofyear,
    explode_outer,
    get,
    lit,
    make_date,
    posexplode,
    sequence,
    size,
    struct,
    when,
    year,
)

from footcast.functions.numbers import total
from footcast.functions.seasons import FOUR_SEASONS, SeasonPrior, wrapped_gaussian


def distinct_dates(df: DataFrame) -> DataFrame:
    return df.select("calendar_dt").distinct()


def compute_gaussian_curves(
    dates: DataFrame, sigma_days: float | None = None
) -> DataFrame:
    """Evaluate each date's Gaussian, returning one row per ``day_no`` of the year with its ``density`` and anchor.

    ``dates`` must have ``calendar_dt`` and ``anchors``, two or more distinct days of that year in ascending order. The
    standard deviation is ``sigma_days``, defaulting to half the gap between the first two anchors. The period is the
    distance from 1 January to 31 December, so the year's last day wraps to day 0 and has no row. An anchor left with
    no days as a result gets one row with null ``day_no`` and ``density``.
    """
    if sigma_days is not None and sigma_days <= 0:
        raise ValueError(f"a curve needs a positive width, got {sigma_days}")
    period = col("period")
    anchor_no = col("anchor_no")
    day = col("day_no")
    first_day = dayofyear("anchor_dt")
    next_start = coalesce(
        dayofyear(get("anchors", anchor_no + 1)), dayofyear(get("anchors", 0)) + period
    )
    curve_params = {
        "mean": dayofyear("calendar_dt"),
        "sigma": (
            lit(sigma_days)
            if sigma_days
            else datediff(get("anchors", 1), get("anchors", 0)) / 2
        ),
        "period": dayofyear(make_date(year("calendar_dt"), lit(12), lit(31))) - 1,
    }
    return (
        dates.withColumns(curve_params)
        .select("*", posexplode("anchors").alias("anchor_no", "anchor_dt"))
        .withColumn(
            "day_no",
            explode_outer(
                when(first_day < next_start, sequence(first_day, next_start - 1))
            ),
        )
        .withColumn("day_no", when(day > period, day - period).otherwise(day))
        .withColumn("density", wrapped_gaussian(day, col("mean"), col("sigma"), period))
        .drop("anchors", *curve_params)
    )


def compute_anchor_similarity(dates: DataFrame) -> DataFrame:
    """Compute ``similarity`` per input row and ``anchor_dt``. See ``compute_gaussian_curves`` for the input schema."""
    keys = [name for name in dates.columns if name != "anchors"]
    return (
        compute_gaussian_curves(dates)
        .groupBy(*keys, "anchor_dt")
        .agg(total("density").alias("similarity"))
    )


def build_season_vectors(dates: DataFrame) -> DataFrame:
    """Return similarity arrays: ``features`` in anchor order, ``features_from_january`` from the 1 January season on."""
    keys = [name for name in dates.columns if name != "anchors"]
    sorted_pairs = array_sort(collect_list(struct("anchor_dt", "similarity")))
    similarities = col("in_order.similarity")
    rotated = concat(
        F.slice(similarities, -1, 1), F.slice(similarities, 1, size(similarities) - 1)
    )
    from_january = when(
        dayofyear(get("in_order.anchor_dt", 0)) == 1, similarities
    ).otherwise(rotated)
    return (
        compute_anchor_similarity(dates)
        .groupBy(keys)
        .agg(sorted_pairs.alias("in_order"))
        .select(
            *keys,
            similarities.alias("features"),
            from_january.alias("features_from_january"),
        )
    )


def build_seasonal_features(
    dates: DataFrame, prior: SeasonPrior = FOUR_SEASONS, sigma_days: float | None = None
) -> DataFrame:
    """Build one column per season in ``prior`` for distinct dates. A smaller ``sigma_days`` gives less smoothing."""
    season_aggs = (
        total("density", col("anchor_no") == idx).alias(name)
        for idx, name in enumerate(prior.names)
    )
    curves = compute_gaussian_curves(
        dates.select("calendar_dt", prior.anchors("calendar_dt").alias("anchors")),
        sigma_days,
    )
    return curves.groupBy("calendar_dt").agg(*season_aggs)


def join_calendar_features(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the facts to a calendar table with one row per date.

    The calendar table's size is bounded by the number of dates, so it is broadcast to avoid shuffling the facts.
    """
    return facts.join(broadcast(calendar), "calendar_dt", "left").select(
        *facts.columns, *(name for name in calendar.columns if name != "calendar_dt")
    )
