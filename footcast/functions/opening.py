"""Predicates on a POI's opening schedule, as built by ``operators.schedule``.

A schedule has two columns. ``hour_masks`` holds one bitmask per weekday, with bit h set if the POI is open in hour
h, and ``special_days`` lists full-day closure dates. Both are null for a POI without a schedule, which is treated as
always closed. The expressions read the row's ``calendar_dt`` and ``hour_local`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_REGULAR_HOURS = "coalesce(hour_masks[weekday(calendar_dt)], 0)"


def hours_mask(hours_col: str) -> Column:
    """Convert an array column of hours to a bitmask, ignoring order and duplicates."""
    return expr(
        f"aggregate(`{hours_col}`, 0, (mask, hour) -> mask | shiftleft(1, hour))"
    )


def mask_contains_hour(mask_expr: str) -> Column:
    return expr(f"bit_get({mask_expr}, hour_local) = 1")


def closed_weekdays() -> Column:
    """Return the weekdays with no scheduled opening hours."""
    return expr("filter(sequence(0, 6), day -> coalesce(hour_masks[day], 0) = 0)")


def regular_hours_mask() -> Column:
    """Return the bitmask of regular opening hours for the row's date."""
    return expr(_REGULAR_HOURS)


def in_regular_hours() -> Column:
    """Return whether the row's hour is within regular opening hours, ignoring special days."""
    return mask_contains_hour(_REGULAR_HOURS)


def is_special_day() -> Column:
    return expr("array_contains(special_days, calendar_dt) IS TRUE")


def is_open() -> Column:
    """Return whether the POI is open at the row's date and hour."""
    return in_regular_hours() & ~is_special_day()


def is_live() -> Column:
    """Return whether the row's date is on or after ``go_live_dt``, which is null for POIs that are not in service."""
    return expr("(calendar_dt >= go_live_dt) IS TRUE")
