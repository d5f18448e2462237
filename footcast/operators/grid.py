"""Operators to build the dense grid of dates, hours, POIs and groups, including cells without data.

The grid is thousands of times larger than its inputs, so cells are generated within partitions and never shuffled: POIs
are exploded to days, days to hour slots, and slots to cells. Sparse facts are packed into one map per slot and joined
before the final explode, after which each cell's value is a map lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from footcast.functions.dates import HOURS_PER_DAY, days_between
from footcast.functions.opening import (
    is_special_day,
    mask_contains_hour,
    regular_hours_mask,
)
from footcast.functions.segments import age_bucket, gender_age_key
from footcast.keys import POI_KEY, SLOT_KEY
from footcast.period import Period
from footcast.runtime import (
    collect_bounded,
    repartition_for_compute,
    repartition_by_key,
)

MAX_TARGET_GROUPS = 10_000


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period. The result is small, and a single partition lets grouping skip a shuffle."""
    return spark.range(period.num_days, numPartitions=1).select(
        date_add(lit(period.first), col("id").cast("int")).alias("calendar_dt")
    )


def hour_spine() -> Column:
    """Return a generator column that emits the hours 0 to 23."""
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))


def live_days(
    scheduled_pois: DataFrame, period: Period, num_rows: int = 0
) -> DataFrame:
    """Return one row per POI and day of the period on or after its ``go_live_dt``.

    The schedule is resolved into ``is_special_dt`` and ``open_mask``, a bitmask of the POI's open hours that day.
    Callers that sort the result should pass an upper bound on its row count as ``num_rows`` to get enough parallelism.
    """
    start_date = greatest("go_live_dt", lit(period.first))
    return (
        repartition_for_compute(
            scheduled_pois.where(col("go_live_dt") <= period.last),
            *POI_KEY,
            num_rows=num_rows,
        )
        .withColumn("calendar_dt", explode(days_between(start_date, lit(period.last))))
        .withColumn("is_special_dt", is_special_day().cast("int"))
        .withColumn(
            "open_mask",
            when(col("is_special_dt") == 0, regular_hours_mask()).otherwise(0),
        )
        .drop("hour_masks", "special_days", "go_live_dt")
    )


def expand_hour_slots(days: DataFrame) -> DataFrame:
    """Explode each row into 24 hour slots, setting ``is_open`` to 1 or 0 from its ``open_mask``."""
    return (
        days.withColumn("hour_local", hour_spine())
        .withColumn("is_open", mask_contains_hour("open_mask").cast("int"))
        .drop("open_mask")
    )


def expand_open_slots(days: DataFrame) -> DataFrame:
    return expand_hour_slots(days).where(col("is_open") == 1)


def pack_by_group(cells: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Aggregate ``measure`` into one map per key, from target group to value. The cells must be deduplicated."""
    entries = collect_list(struct("target_group_id", measure))
    return (
        cells.where(col(measure).isNotNull())
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias(measure))
    )


def join_packed_cells(slots: DataFrame, cells: DataFrame, measure: str) -> DataFrame:
    """Left join each slot to a map of its cell values, for ``expand_groups`` to unpack."""
    packed = pack_by_group(repartition_by_key(cells, *SLOT_KEY), SLOT_KEY, measure)
    return repartition_by_key(slots, *SLOT_KEY).join(packed, SLOT_KEY, "left")


def add_group_labels(target_groups: DataFrame) -> DataFrame:
    """Return the target groups with their report labels."""
    return target_groups.select(
        "target_group_id",
        "desc_gender",
        "min_age",
        age_bucket(col("min_age")).alias("age_bucketized"),
        gender_age_key("desc_gender", "min_age").alias("gender_age"),
    )


def expand_groups(
    slots: DataFrame, groups: DataFrame, packed: Sequence[str] = ()
) -> DataFrame:
    """Explode slots by group, adding the group's columns and resolving each ``packed`` map to a cell value or null.

    The group list is small and static, so it is embedded in the query plan as a literal to avoid a join.
    """
    json_rows = collect_bounded(
        groups.select(to_json(struct("*"))), MAX_TARGET_GROUPS, "target groups"
    )
    groups_literal = from_json(
        lit(f"[{','.join(row[0] for row in json_rows)}]"), ArrayType(groups.schema)
    )
    return slots.select("*", inline(groups_literal)).withColumns(
        {measure: try_element_at(measure, col("target_group_id")) for measure in packed}
    )


def add_validation_flag(cells: DataFrame, validation_period: Period) -> DataFrame:
    """Add ``is_in_validation``, 1 within the validation period and 0 outside it."""
    return cells.withColumn("is_in_validation", validation_period.holds().cast("int"))
