"""Date features based on nearby closed days.

People stock up before closed days, especially before several in a row. Encoding a date by its distance to the nearest
closed days and the lengths of their runs (consecutive closed days) lets a model learn this, even for movable holidays.

Distances are measured to the nearest closed day strictly after and before the date, so they are never 0. Lengths cover
the entire run containing that closed day, even if it includes the date itself. Both are null if no such day exists.

The operators take *closures*: one row per store or region, with its recurring ``closed_weekdays`` and additional
``closed_dates``. Only these compact rows are shuffled. Runs are computed within each row as arrays bounded by the
calendar length, and each date finds its adjacent runs by array lookup, avoiding a sort or window over daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from footcast.functions.dates import SUNDAY, weekday_index
from footcast.functions.opening import closed_weekdays
from footcast.keys import POI_DAY_KEY, POI_KEY, REGION_KEY
from footcast.operators.schedule import scheduled_pois
from footcast.period import Period
from footcast.runtime import (
    hint_shuffle_join,
    repartition_for_compute,
    repartition_by_key,
)

DISTANCE_COLUMNS = ["days_until_next", "days_since_last"]
LENGTH_COLUMNS = ["next_length", "last_length"]
ENCODING_COLUMNS = [*DISTANCE_COLUMNS, *LENGTH_COLUMNS]

# A row may hold several sets of closures, distinguished by a column prefix that also applies to their encodings.
STORE_REGION_PREFIXES = ("store_", "region_")
COMBINED_ENCODING_COLUMNS = [
    prefix + name for prefix in STORE_REGION_PREFIXES for name in ENCODING_COLUMNS
]

_CLOSURE_COLUMNS = ["closed_weekdays", "closed_dates"]


def store_closures(
    pois: DataFrame, opening_hours: DataFrame, special_opening_hours: DataFrame
) -> DataFrame:
    """Return each POI's closures: weekdays without opening hours, and its special days."""
    return scheduled_pois(pois, opening_hours, special_opening_hours).select(
        *pois.columns,
        closed_weekdays().alias("closed_weekdays"),
        col("special_days").alias("closed_dates"),
    )


def poi_regions(mapping: DataFrame, *extra_cols: str) -> DataFrame:
    """Combine each POI's country and state codes into a ``region`` struct, for use as a null-safe join key."""
    return mapping.select(*POI_KEY, struct(*REGION_KEY).alias("region"), *extra_cols)


def region_closures(
    regions: DataFrame, holidays: DataFrame, rest_weekdays: Sequence[int] = (SUNDAY,)
) -> DataFrame:
    """Return each region's closures: weekly rest days, plus its national and state holidays."""
    condition = expr(
        "country_code = region.country_code AND (state_code IS NULL OR state_code = region.state_code)"
    )
    return (
        regions.select("region")
        .distinct()
        .join(holidays, condition, "left")
        .groupBy("region")
        .agg(
            lit(list(rest_weekdays)).cast("array<int>").alias("closed_weekdays"),
            collect_set("calendar_dt").alias("closed_dates"),
        )
    )


def join_region_closures(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each store's closures with its region's, prefixing the closure columns with ``STORE_REGION_PREFIXES``."""
    prefixed_stores, prefixed_regions = (
        closures.withColumnsRenamed({name: prefix + name for name in _CLOSURE_COLUMNS})
        for closures, prefix in zip((stores, regions), STORE_REGION_PREFIXES)
    )
    return prefixed_stores.join(prefixed_regions, "region").drop("region")


def fall_back_to_region(joined_closures: DataFrame) -> DataFrame:
    """Select each store's closures, falling back to its region's if it has none.

    Expects the output of ``join_region_closures``. The ``source`` column records which set was used.
    """
    has_closures = size("store_closed_weekdays") + size("store_closed_dates") > 0
    return joined_closures.select(
        *POI_KEY,
        when(has_closures, "store").otherwise("region").alias("source"),
        *(
            when(has_closures, col(f"store_{name}"))
            .otherwise(col(f"region_{name}"))
            .alias(name)
            for name in _CLOSURE_COLUMNS
        ),
    )


def build_closure_calendar(joined_closures: DataFrame, period: Period) -> DataFrame:
    """Expand the output of ``join_region_closures`` to one row per store-day, with store and region closure flags."""
    day = col("calendar_dt")
    weekday = weekday_index("calendar_dt")
    weekly = array_contains("store_closed_weekdays", weekday)
    special = array_contains("store_closed_dates", day)
    holiday = array_contains("region_closed_dates", day)
    return (
        repartition_for_compute(joined_closures, *POI_KEY)
        .withColumn("calendar_dt", explode(period.days()))
        .select(
            *POI_DAY_KEY,
            weekday.alias("dayofweek"),
            weekly.alias("is_weekly_closed"),
            special.alias("is_special_day"),
            holiday.alias("is_public_holiday"),
            (weekly | special).alias("store_closed"),
            (holiday | array_contains("region_closed_weekdays", weekday)).alias(
                "region_closed"
            ),
        )
    )


def find_closure_runs(
    closures: DataFrame, keys: Sequence[str], seen: Period
) -> DataFrame:
    """Return one row per maximal run of closed days, with ``first_dt``, ``last_dt`` and ``num_days``.

    ``listed_days`` counts the days of the run that appear in ``closed_dates``.
    """
    listed_dates = array_intersect("closed_dates", sequence("first_dt", "last_dt"))
    return (
        _add_closure_runs(repartition_for_compute(closures, *keys), seen)
        .select(*keys, "closed_dates", inline_outer("runs"))
        .where(isnotnull("first_dt"))
        .withColumn("listed_days", size(listed_dates))
        .drop("closed_dates")
    )


def encode_closures(
    closures: DataFrame,
    keys: Sequence[str],
    period: Period,
    seen: Period,
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Compute ``is_closed`` and the ``ENCODING_COLUMNS`` for each store or region and each day of the period."""
    return (
        _index_runs(repartition_for_compute(closures, *keys), period, seen, prefixes)
        .withColumn("calendar_dt", explode(period.days()))
        .select(
            *keys,
            "calendar_dt",
            *(
                column
                for prefix in prefixes
                for column in _lookup_encoding(period, prefix)
            ),
        )
    )


def join_encoding(
    store_days: DataFrame,
    closures: DataFrame,
    period: Period,
    seen: Period,
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Add the ``encode_closures`` features to distinct store-days, without generating rows for missing days.

    The features are null for unmatched stores and dates outside the period. ``is_closed`` is null only in those cases.
    """
    indexed_closures = _index_runs(
        repartition_by_key(closures, *POI_KEY), period, seen, prefixes
    )
    return store_days.join(hint_shuffle_join(indexed_closures), POI_KEY, "left").select(
        *store_days.columns,
        *(column for prefix in prefixes for column in _lookup_encoding(period, prefix)),
    )


def days_around_holidays(holidays: DataFrame, max_offset: int) -> DataFrame:
    """Return one row per country, holiday and date within ``max_offset`` days of the holiday, with its ``day_offset``.

    Duplicate holiday entries are merged; ``nationwide`` and ``states`` record where the holiday is observed.
    """
    return (
        holidays.groupBy("country_code", "holiday_name", "calendar_dt")
        .agg(
            bool_or(isnull("state_code")).alias("nationwide"),
            collect_set("state_code").alias("states"),
        )
        .withColumn("day_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("calendar_dt", date_add("calendar_dt", "day_offset"))
    )


def _add_closure_runs(closures: DataFrame, seen: Period, prefix: str = "") -> DataFrame:
    """Add ``runs``, a date-ordered array of structs with ``first_dt``, ``last_dt`` and ``num_days``.

    Closed days are all ``closed_dates`` plus the closed weekdays within ``seen``. A run starts at a closed day whose
    previous day is open and ends at one whose next day is open (gaps and islands).
    """
    first_date = lit(seen.first)
    last_date = lit(seen.last)

    def generate_weekly_dates(weekday: Column) -> Column:
        start = date_add(first_date, pmod(weekday - seen.first.weekday(), lit(7)))
        return when(
            start <= last_date, sequence(start, last_date, expr("INTERVAL 7 DAYS"))
        )

    def find_boundaries(offset: int) -> Column:
        return sort_array(
            array_except(
                "closed_days", transform("closed_days", lambda d: date_add(d, offset))
            )
        )

    def build_run(start: Column, end: Column) -> Column:
        return struct(
            start.alias("first_dt"),
            end.alias("last_dt"),
            (datediff(end, start) + 1).alias("num_days"),
        )

    weekly_dates = flatten(
        array_compact(transform(f"{prefix}closed_weekdays", generate_weekly_dates))
    )
    return (
        closures.withColumn(
            "closed_days", concat(weekly_dates, f"{prefix}closed_dates")
        )
        .withColumn(
            f"{prefix}runs",
            _as_non_nullable(
                zip_with(find_boundaries(1), find_boundaries(-1), build_run)
            ),
        )
        .drop("closed_days")
    )


def _index_runs(
    closures: DataFrame, period: Period, seen: Period, prefixes: Sequence[str]
) -> DataFrame:
    """Add ``runs`` and ``run_of_day``: the index of the latest run started by each day of the period, or -1 if none."""
    if period.overlap(seen).num_days < period.num_days:
        raise ValueError(
            f"the days that are seen, {seen}, must include the period {period}"
        )
    for prefix in prefixes:
        run_indices = _run_index_by_day(f"{prefix}runs", period)
        closures = _add_closure_runs(closures, seen, prefix).withColumn(
            f"{prefix}run_of_day", run_indices
        )
    return closures


def _run_index_by_day(runs_col: str, period: Period) -> Column:
    def repeat_run_index(run_idx: Column) -> Column:
        start = greatest(get(runs_col, run_idx).first_dt, lit(period.first))
        end_exclusive = least(
            get(runs_col, run_idx + 1).first_dt, date_add(lit(period.last), 1)
        )
        return array_repeat(run_idx, datediff(end_exclusive, start))

    return _as_non_nullable(
        flatten(transform(sequence(lit(-1), size(runs_col) - 1), repeat_run_index))
    )


def _lookup_encoding(period: Period, prefix: str) -> list[Column]:
    """Look up ``is_closed`` and the ``ENCODING_COLUMNS`` for each row's date in the ``_index_runs`` columns."""
    day = col("calendar_dt")
    run_idx = get(f"{prefix}run_of_day", datediff(day, lit(period.first)))
    prev_run, run, next_run = (
        get(f"{prefix}runs", i) for i in (run_idx - 1, run_idx, run_idx + 1)
    )
    run_end, run_length = run.last_dt, run.num_days
    is_before_end = day < run_end
    is_after_start = day > run.first_dt
    last_closed_date = when(is_after_start, least(run_end, date_sub(day, 1))).otherwise(
        prev_run.last_dt
    )
    features = {
        "is_closed": (run_idx >= 0) & (day <= run_end),
        "days_until_next": when(is_before_end, 1).otherwise(
            datediff(next_run.first_dt, day)
        ),
        "days_since_last": datediff(day, last_closed_date),
        "next_length": when(is_before_end, run_length).otherwise(next_run.num_days),
        "last_length": when(is_after_start, run_length).otherwise(prev_run.num_days),
    }
    return [column.alias(prefix + name) for name, column in features.items()]


def _as_non_nullable(array: Column) -> Column:
    """Make an array non-nullable, so Spark cannot infer a null check from a later filter and keep recomputing it."""
    return coalesce(array, F.array())
