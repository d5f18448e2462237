"""Data quality reports for the warehouse tables that the forecast reports depend on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from footcast import defaults
from footcast.functions.dates import monday_of
from footcast.keys import POI_KEY
from footcast.operators import quality
from footcast.operators.cells import (
    get_date_range,
    get_latest_non_null_counts,
    latest_reports,
)
from footcast.operators.schedule import join_schedule
from footcast.plans.scope import ReportScope
from footcast.runtime import union_by_name
from footcast.sources.warehouse import Warehouse


def closed_hours_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the traffic that the opening hours filter includes in and excludes from reports, per POI and day."""
    tables = Warehouse(spark, data_dir)
    cells_df = latest_reports(tables["trackings"])
    return quality.sum_by_opening_status(
        join_schedule(
            cells_df, tables["opening_hours"], tables["special_opening_hours"]
        )
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, providers: Sequence[int] = defaults.PROVIDERS
) -> DataFrame:
    """Find consecutive open days with no counts from a live POI. These gaps make every model appear to overpredict."""
    tables = Warehouse(spark, data_dir)
    scope = ReportScope(tables, get_date_range(tables["trackings"]), providers)
    return quality.find_reporting_gaps(
        scope.live_days().where(col("open_mask") != 0),
        get_latest_non_null_counts(scope["trackings"]),
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and referential integrity violations that would silently fan out or drop rows in a join."""
    tables = Warehouse(spark, data_dir)
    return union_by_name(
        [
            quality.audit_trackings(
                tables["trackings"], tables["pois"], tables["target_groups"]
            ),
            quality.count_duplicate_rows(tables["predictions"], "predictions_repeated"),
            quality.count_duplicate_rows(
                tables["special_opening_hours"], "special_days_repeated"
            ),
            quality.audit_pois(
                tables["pois"],
                tables["sites"],
                tables["poi_mapping"],
                tables["opening_hours"],
            ),
            quality.count_schedules_with_duplicate_hours(tables["opening_hours"]),
        ]
    )


def approx_reporting_pois(
    spark: SparkSession, data_dir: str, *, precision_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct POIs with any tracking row, per target group at day, week and month grain.

    Daily HyperLogLog sketches are merged into weeks and months, so only sketches are shuffled. The default
    precision has a standard error of about 1%.
    """
    day = col("calendar_dt")
    period_start_by_grain = create_map(
        lit("day"), day, lit("week"), monday_of(day), lit("month"), trunc(day, "month")
    )
    return (
        Warehouse(spark, data_dir)["trackings"]
        .groupBy(day, "target_group_id")
        .agg(hll_sketch_agg(xxhash64(*POI_KEY), precision_bits).alias("sketch"))
        .select(
            explode(period_start_by_grain).alias("grain", "period_dt"),
            "target_group_id",
            "sketch",
        )
        .groupBy("grain", "period_dt", "target_group_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_pois"))
    )
