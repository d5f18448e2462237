"""Calendar keys and date components, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_sub,
    dayofmonth,
    dayofyear,
    extract,
    floor,
    lit,
    lpad,
    make_date,
    month,
    sequence,
    substring,
    unix_date,
    weekday,
    weekofyear,
    when,
)

WEEKDAYS = range(7)
SUNDAY = 6
HOURS_PER_DAY = 24

# Ordinal of 1970-01-01, where 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163


def weekday_index(day: Column | str) -> Column:
    """Return the day of the week, from Monday (0) to Sunday (6)."""
    return weekday(day)


def monday_of(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def format_date_hour(day: Column, hour: Column) -> Column:
    """Format a date and hour as a string, e.g. ``2022-03-15 07:00``."""
    return concat(day.cast("string"), lit(" "), _zero_pad(hour, 2), lit(":00"))


def year_month(day: Column | str) -> Column:
    """Return the year-month key, e.g. ``202203``."""
    return _zero_pad(F.year(day) * 100 + month(day), 6)


def month_day(day: Column | str) -> Column:
    """Return the month-day key, e.g. ``03-15``."""
    return concat(_zero_pad(month(day), 2), lit("-"), _zero_pad(dayofmonth(day), 2))


def year_week(day: Column | str) -> Column:
    """Return the calendar year-week key. Week 01 starts on the year's first Monday; earlier days are in week 00."""
    week = floor((dayofyear(day) + 6 - weekday(day)) / 7)
    return _zero_pad(F.year(day) * 100 + week, 6)


def iso_year_week(day: Column | str) -> Column:
    """Return the ISO year-week key. Unlike ``year_week``, this does not split a week at the year boundary."""
    return _zero_pad(extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day), 6)


def week_start(week_key: Column | str) -> Column:
    """Return the Monday of a ``year_week`` key. For week 00, it falls in the previous December."""
    year = substring(week_key, 1, 4).cast("int")
    week = substring(week_key, 5, 2).cast("int")
    first_monday = monday_of(make_date(year, lit(1), lit(7)))
    return date_add(first_monday, (week - 1) * 7)


def date_ordinal(day: Column | str) -> Column:
    """Return the proleptic Gregorian ordinal, where 0001-01-01 is day 1."""
    return unix_date(day) + EPOCH_ORDINAL


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return year, month and day-of-year expressions, keyed by column name."""
    return {
        "cal_year": F.year(day),
        "cal_month": month(day),
        "day_of_year": dayofyear(day),
    }


def days_between(start_date: Column, end_date: Column) -> Column:
    """Return the inclusive date range as an array. An empty range returns null, which explodes to no rows."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
