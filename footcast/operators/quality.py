"""Data quality checks for warehouse issues that would silently bias the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count_if, isnull, lit, size

from footcast.functions.numbers import total
from footcast.functions.opening import in_regular_hours, is_special_day
from footcast.keys import CELL_KEY, POI_DAY_KEY, POI_KEY, SITE_KEY
from footcast.runtime import broadcast_lookup_if_small


def sum_by_opening_status(scheduled_cells: DataFrame) -> DataFrame:
    """Break down each POI-day's people count into open hours, closed hours and special days."""
    is_special = col("special")
    is_regular = col("regular")
    return (
        scheduled_cells.withColumns(
            {"special": is_special_day(), "regular": in_regular_hours()}
        )
        .groupBy(POI_DAY_KEY)
        .agg(
            total("num_tracking").alias("num_tracking"),
            total("num_tracking", is_regular & ~is_special).alias("in_open_hours"),
            total("num_tracking", ~is_regular & ~is_special).alias("in_closed_hours"),
            total("num_tracking", is_special).alias("on_special_day"),
        )
    )


def find_reporting_gaps(expected_days: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each POI's maximal runs of expected days with no data. Other days neither split nor extend a gap."""
    reported_days = (
        counts.select(POI_DAY_KEY).distinct().withColumn("reported", lit(True))
    )
    running_window = (
        Window.partitionBy(POI_KEY)
        .orderBy("calendar_dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        expected_days.join(reported_days, POI_DAY_KEY, "left")
        .withColumn("reported_so_far", F.count("reported").over(running_window))
        .where(col("reported").isNull())
        .groupBy(*POI_KEY, "reported_so_far")
        .agg(
            F.min("calendar_dt").alias("first_dt"),
            F.max("calendar_dt").alias("last_dt"),
            F.count("*").cast("int").alias("missing_days"),
        )
        .drop("reported_so_far")
    )


def count_duplicate_rows(df: DataFrame, check_name: str) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    return _count_violations(
        df.groupBy(df.columns).count(), **{check_name: total(col("count") - 1)}
    )


def audit_trackings(
    trackings: DataFrame, pois: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count duplicate and superseded reports, and cells with unknown POIs or groups, in one scan of ``trackings``."""
    poi_stats = (
        trackings.groupBy(trackings.columns)
        .count()
        .groupBy(CELL_KEY)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("reports"))
        .join(
            _select_keys_with_flag(
                broadcast_lookup_if_small(groups), ["target_group_id"], "known_group"
            ),
            "target_group_id",
            "left",
        )
        .groupBy(POI_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("reports").alias("reports"),
            F.count("*").alias("cells"),
            F.count("known_group").alias("cells_in_known_group"),
        )
    )
    return _count_violations(
        poi_stats.join(
            _select_keys_with_flag(pois, POI_KEY, "known_poi"), POI_KEY, "left"
        ),
        trackings_repeated=total(col("rows") - col("reports")),
        trackings_replaced=total(col("reports") - col("cells")),
        trackings_unknown_poi=total("cells", col("known_poi").isNull()),
        trackings_unknown_group=total(col("cells") - col("cells_in_known_group")),
    )


def audit_pois(
    pois: DataFrame, sites: DataFrame, mapping: DataFrame, opening_hours: DataFrame
) -> DataFrame:
    """Count POIs that reports would drop for a missing go-live date, mapping or hours, and ``inactive`` mismatches."""
    dated_sites = _select_keys_with_flag(
        sites.where(col("batch_import_dt").isNotNull()), SITE_KEY, "has_go_live"
    )
    with_hours = _select_keys_with_flag(
        opening_hours.where(size("open_hours") > 0), POI_KEY, "has_hours"
    ).distinct()
    mapped = mapping.select(
        *POI_KEY,
        lit(True).alias("has_mapping"),
        col("inactive").alias("mapped_inactive"),
    )
    flags_differ = ~col("inactive").eqNullSafe(col("mapped_inactive"))
    return _count_violations(
        pois.join(dated_sites, SITE_KEY, "left")
        .join(mapped, POI_KEY, "left")
        .join(with_hours, POI_KEY, "left"),
        poi_without_go_live=count_if(isnull("has_go_live")),
        poi_without_mapping=count_if(isnull("has_mapping")),
        poi_without_hours=count_if(isnull("has_hours")),
        inactive_mismatch=count_if(col("has_mapping") & flags_differ),
    )


def count_schedules_with_duplicate_hours(opening_hours: DataFrame) -> DataFrame:
    """Count weekday schedules that contain duplicate hours."""
    has_duplicates = size("open_hours") > size(array_distinct("open_hours"))
    return _count_violations(opening_hours, open_hour_repeated=count_if(has_duplicates))


def _select_keys_with_flag(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
    return df.select(*keys, lit(True).alias(flag_col))


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    counts = df.agg(*(count.alias(name) for name, count in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "num_faults")
