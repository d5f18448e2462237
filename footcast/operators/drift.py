"""Operators to measure demographic drift, detect its change point, and correct for it.

Inputs have one row per cell. Windows cover one POI's groups or days, or one POI-day's cells, so partition sizes are
bounded by the number of dates and target groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from footcast.functions.dates import monday_of
from footcast.functions.numbers import percent, total, zero_if_null
from footcast.functions.segments import UNKNOWN_SEGMENT
from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.period import Period
from footcast.runtime import broadcast_lookup_if_small

FACTOR_KEY = ["provider_id", "target_group_id"]

_SHIFT_SHARES = {"share_pre": "total_pre", "share_post": "total_post"}


def filter_known_segments(df: DataFrame) -> DataFrame:
    return df.where(col("gender_age") != UNKNOWN_SEGMENT)


def aggregate_by_segment(cells: DataFrame, key: str, *measures: str) -> DataFrame:
    """Sum each measure by segment, excluding rows with a null segment. Null sums default to 0."""
    return (
        cells.where(col(key).isNotNull())
        .groupBy(key)
        .agg(*(total(name).alias(name) for name in measures))
    )


def add_percent_shares(totals: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """Add percent-of-total columns to a small aggregate table; ``shares`` maps output column to measure."""
    global_window = Window.partitionBy()
    return totals.withColumns(
        {
            share: percent(name, F.sum(name).over(global_window))
            for share, name in shares.items()
        }
    )


def compute_distribution_shift(pre: DataFrame, post: DataFrame, key: str) -> DataFrame:
    """Return pre- and post-shift totals and shares of ``num_tracking`` for segments present in both inputs."""
    period_totals = [
        aggregate_by_segment(cells, key, "num_tracking").withColumnRenamed(
            "num_tracking", name
        )
        for cells, name in ((pre, "total_pre"), (post, "total_post"))
    ]
    return add_percent_shares(
        period_totals[0].join(period_totals[1], key), _SHIFT_SHARES
    )


def compute_shift_shares(totals: DataFrame, key: str) -> DataFrame:
    """Roll up finer-grained ``total_pre`` and ``total_post`` into the output of ``compute_distribution_shift``."""
    return add_percent_shares(
        aggregate_by_segment(totals, key, *_SHIFT_SHARES.values()), _SHIFT_SHARES
    )


def sum_by_period(
    cells: DataFrame, keys: list[str], pre: Period, post: Period
) -> DataFrame:
    """Sum the people count per key for each of two periods, as ``pre`` and ``post``."""
    return (
        cells.where(pre.holds() | post.holds())
        .groupBy(keys)
        .agg(
            total("num_tracking", pre.holds()).alias("pre"),
            total("num_tracking", post.holds()).alias("post"),
        )
    )


def people_count_aggs(age_cutoff: int, unknown_group_id: int) -> list[Column]:
    """Return aggregate expressions for the total, older and classified people counts. Requires ``min_age``."""
    count = col("num_tracking")
    return [
        F.sum(count).alias("num_tracking"),
        F.sum(when(col("min_age") >= age_cutoff, count).otherwise(0)).alias(
            "num_above_50"
        ),
        F.sum(
            when(col("target_group_id") != unknown_group_id, count).otherwise(0)
        ).alias("num_actuals"),
    ]


def timeline_aggs(age_cutoff: int, unknown_group_id: int) -> list[Column]:
    """Return ``people_count_aggs`` plus a distinct count of POIs."""
    return [
        *people_count_aggs(age_cutoff, unknown_group_id),
        count_distinct(*POI_KEY).alias("num_pois"),
    ]


def share_distance(
    first_count: str, first_total: str, second_count: str, second_total: str
) -> Column:
    """Return an aggregate for the total variation distance between two segment distributions, in percent."""
    return (
        F.sum(
            F.abs(
                percent(first_count, first_total) - percent(second_count, second_total)
            )
        )
        / 2
    )


def compute_shift_per_poi(
    cells: DataFrame, groups: DataFrame, pre: Period, post: Period, age_cutoff: int
) -> DataFrame:
    """Measure the shift in target group distribution for each POI with a positive count in both periods."""
    poi_window = Window.partitionBy(POI_KEY)
    is_older = col("min_age") >= age_cutoff
    return (
        sum_by_period(cells, [*POI_KEY, "target_group_id"], pre, post)
        .join(broadcast_lookup_if_small(groups), "target_group_id")
        .withColumns(
            {
                "total_pre": F.sum("pre").over(poi_window),
                "total_post": F.sum("post").over(poi_window),
            }
        )
        .where((col("total_pre") > 0) & (col("total_post") > 0))
        .groupBy(*POI_KEY, "total_pre", "total_post")
        .agg(
            percent(total("pre", is_older), "total_pre").alias("above_50_pre"),
            percent(total("post", is_older), "total_post").alias("above_50_post"),
            share_distance("pre", "total_pre", "post", "total_post").alias(
                "share_distance"
            ),
        )
    )


def detect_change_points(
    cells: DataFrame, groups: DataFrame, age_cutoff: int, min_days: int
) -> DataFrame:
    """Find the highest-scoring change point in each POI's share of older people.

    Each candidate split is scored by the squared difference between the shares before and after it, weighted by sample
    size. Only days with a positive count for a known age are included, and each side needs at least ``min_days``.
    """
    age = col("min_age")
    daily_totals = (
        cells.join(
            broadcast_lookup_if_small(groups).where(age.isNotNull()), "target_group_id"
        )
        .groupBy(POI_DAY_KEY)
        .agg(
            total("num_tracking").alias("people"),
            total("num_tracking", age >= age_cutoff).alias("older"),
        )
        .where(col("people") > 0)
    )
    date_window = Window.partitionBy(POI_KEY).orderBy("calendar_dt")
    prior_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = {"days": F.count("*"), "people": F.sum("people"), "older": F.sum("older")}
    split_cols = {
        f"{name}_before": agg.over(prior_window) for name, agg in aggs.items()
    }
    split_cols |= {
        f"{name}_after": agg.over(full_window) - agg.over(prior_window)
        for name, agg in aggs.items()
    }

    n_before = col("people_before").cast("double")
    n_after = col("people_after").cast("double")
    share_delta = col("share_after") - col("share_before")
    rank_window = Window.partitionBy(POI_KEY).orderBy(desc("score"), "calendar_dt")
    return (
        daily_totals.withColumns(split_cols)
        .where(
            (col("days_before") >= max(min_days, 1)) & (col("days_after") >= min_days)
        )
        .withColumns(
            {
                "share_before": col("older_before") / n_before,
                "share_after": col("older_after") / n_after,
            }
        )
        .withColumn(
            "score",
            n_before * n_after / (n_before + n_after) * (share_delta * share_delta),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            *POI_KEY,
            col("calendar_dt").alias("shift_dt"),
            "share_before",
            "share_after",
            "score",
        )
    )


def compute_weekly_age_totals(daily_totals: DataFrame, lookback_days: int) -> DataFrame:
    """Roll up POI-day totals to weekly counts of all and older people, with trailing sums over the lookback window."""
    lookback = (
        Window.partitionBy(POI_KEY)
        .orderBy(unix_date("week_dt"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_totals.groupBy(*POI_KEY, monday_of("calendar_dt").alias("week_dt"))
        .agg(
            F.sum("num_tracking").alias("total"),
            F.sum("num_above_50").alias("above_50"),
        )
        .withColumns(
            {
                f"prior_{name}": zero_if_null(F.sum(name).over(lookback))
                for name in ("total", "above_50")
            }
        )
    )


def share_factors(cells: DataFrame, pre: Period, post: Period) -> DataFrame:
    """Return the ratio of post-shift to pre-shift share per provider and group, or null where undefined."""
    provider_window = Window.partitionBy("provider_id")
    share_pre, share_post = (
        try_divide(name, F.sum(name).over(provider_window)) for name in ("pre", "post")
    )
    return sum_by_period(cells, FACTOR_KEY, pre, post).select(
        *FACTOR_KEY, try_divide(share_post, share_pre).alias("factor")
    )


def join_factors(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join each cell's ``factor``, defaulting to 1 where it is missing."""
    return cells.join(
        broadcast_lookup_if_small(factors), FACTOR_KEY, "left"
    ).withColumn("factor", coalesce("factor", lit(1.0)))


def reweight_counts(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``adapted``: the count reweighted to the new group distribution, preserving each POI-day's total."""
    day_window = Window.partitionBy(POI_DAY_KEY)
    count = col("num_tracking")
    weight = count * col("factor")
    reweighted = try_divide(weight, F.sum(weight).over(day_window)) * F.sum(count).over(
        day_window
    )
    return (
        join_factors(cells, factors)
        .withColumn("adapted", coalesce(reweighted, count))
        .drop("factor")
    )
