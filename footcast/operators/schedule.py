"""Operators for POI active status and opening schedules.

POI attributes are aggregated into one narrow row before being joined to the facts, so a single join on the POI key
provides live, open and special-day status without fan-out. These tables grow with the number of POIs and have no
broadcast hint: Spark broadcasts them while they are small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    explode,
    expr,
    first,
    lit,
    size,
)

from footcast.functions.dates import WEEKDAYS
from footcast.functions.opening import hours_mask, in_regular_hours
from footcast.keys import POI_DAY_KEY, POI_KEY, SITE_KEY
from footcast.runtime import union_by_name


def filter_active(
    pois: DataFrame, providers: Sequence[int] | None, imported_by: date | None = None
) -> DataFrame:
    """Return active POIs, optionally filtered by provider and latest go-live date. A null flag counts as inactive."""
    active_pois = pois.where(col("inactive") == 0)
    if providers is not None:
        active_pois = active_pois.where(col("provider_id").isin(list(providers)))
    if imported_by is not None:
        active_pois = active_pois.where(col("batch_import_dt") <= imported_by)
    return active_pois


def get_active_pois(
    pois: DataFrame,
    sites: DataFrame,
    mapping: DataFrame,
    providers: Sequence[int] | None = None,
) -> DataFrame:
    """Return POIs active in both ``pois`` and ``mapping``, with their site's ``go_live_dt`` and the mapping columns."""
    go_live_dates = sites.select(
        *SITE_KEY, col("batch_import_dt").alias("go_live_dt")
    ).dropna()
    return (
        filter_active(pois, providers)
        .drop("inactive")
        .join(go_live_dates, SITE_KEY)
        .join(filter_active(mapping, providers).drop("inactive"), POI_KEY)
    )


def filter_covered_by_model(
    pois: DataFrame, predictions: DataFrame, model_name: str
) -> DataFrame:
    """Keep rows whose POI has at least one prediction row for the given model."""
    covered_pois = (
        predictions.where(col("model_name") == model_name).select(POI_KEY).distinct()
    )
    return pois.join(covered_pois, POI_KEY, "left_semi")


def unnest_opening_hours(opening_hours: DataFrame) -> DataFrame:
    """Return one row per POI, weekday and distinct open hour, with the hour's occurrence count in ``open_hours``."""
    slots = opening_hours.withColumn("open_hour", explode(array_distinct("open_hours")))
    times_listed = size("open_hours") - size(
        array_remove("open_hours", col("open_hour"))
    )
    return slots.select(
        *POI_KEY, "dayofweek", "open_hour", times_listed.alias("times_listed")
    )


def build_schedules(
    opening_hours: DataFrame, special_opening_hours: DataFrame, *poi_dims: DataFrame
) -> DataFrame:
    """Return one row per POI in any input, with its ``hour_masks`` and ``special_days``; see ``functions.opening``.

    Special days are deduplicated, so the calendar bounds the array size. Each table in ``poi_dims`` must have one row
    per POI and contributes its columns. A union and a single aggregation replace a chain of full outer joins.
    """
    dim_cols = (name for df in poi_dims for name in df.columns if name not in POI_KEY)
    unioned = union_by_name(
        [
            _daily_masks(opening_hours),
            special_opening_hours.select(POI_DAY_KEY),
            *poi_dims,
        ]
    )
    return unioned.groupBy(POI_KEY).agg(
        _hour_masks(),
        collect_set("calendar_dt").alias("special_days"),
        *(first(name, ignorenulls=True).alias(name) for name in dim_cols),
    )


def scheduled_pois(
    pois: DataFrame, opening_hours: DataFrame, special_opening_hours: DataFrame
) -> DataFrame:
    """Add the schedule to a table that has one row per POI."""
    flagged_pois = pois.withColumn("is_wanted", lit(True))
    return (
        build_schedules(opening_hours, special_opening_hours, flagged_pois)
        .where("is_wanted")
        .drop("is_wanted")
    )


def join_schedule(
    cells: DataFrame,
    opening_hours: DataFrame,
    special_opening_hours: DataFrame,
    *poi_dims: DataFrame,
) -> DataFrame:
    """Left join cells to the output of ``build_schedules``, keeping cells whose POI has no schedule."""
    return cells.join(
        build_schedules(opening_hours, special_opening_hours, *poi_dims),
        POI_KEY,
        "left",
    )


def filter_regular_hours(cells: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Keep cells within their POI's regular weekly opening hours. Special days are not excluded."""
    weekly_hours = _daily_masks(opening_hours).groupBy(POI_KEY).agg(_hour_masks())
    return (
        cells.join(weekly_hours, POI_KEY).where(in_regular_hours()).drop("hour_masks")
    )


def _daily_masks(opening_hours: DataFrame) -> DataFrame:
    return opening_hours.select(
        *POI_KEY, "dayofweek", hours_mask("open_hours").alias("mask")
    )


def _hour_masks() -> Column:
    masks = ", ".join(
        f"coalesce(bit_or(mask) FILTER (WHERE dayofweek = {weekday}), 0)"
        for weekday in WEEKDAYS
    )
    return expr(f"array({masks}) AS hour_masks")
