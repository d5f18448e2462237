"""Materialized views of count reports. Each view recomputes only the rows that a micro-batch can affect.

Cells are aggregated per POI and day, and those aggregates feed the reporting tables. A late report therefore requires
only the cells of its own POI-day and one row per POI for that date, regardless of the length of the history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from footcast import defaults
from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.operators import drift
from footcast.operators.accuracy import error_summary
from footcast.operators.cells import (
    absolute_error,
    latest_reports,
    get_model_date_ranges,
    pair_predictions_with_counts,
)
from footcast.period import Period
from footcast.runtime import (
    broadcast_lookup_if_small,
    fits_broadcast,
    repartition_by_key,
    estimate_num_partitions,
)
from footcast.sources.dated_table import DAILY_BLOCKS, DateBlocks
from footcast.sources.versioned_table import VersionedTable
from footcast.sources.warehouse import SCHEMAS, Warehouse

_POI_DAY_SCHEMA = "calendar_dt date, poi_id bigint, provider_id bigint"
_PEOPLE_COUNTS_SCHEMA = "num_tracking bigint, num_above_50 bigint, num_actuals bigint"
_ERROR_METRICS_SCHEMA = (
    "num_cells bigint, total_actual bigint, total_prediction double, mae double"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of reports with its batch ID, affected dates and POI ID range.

    ``quiet_days`` holds the dates with the fewest reports, as many as fit within the broadcast limit together.
    """

    number: int
    reports: DataFrame
    days: list[date]
    quiet_days: list[date]
    poi_ids: tuple[int, int]
    num_reports: int

    @classmethod
    def of(cls, reports: DataFrame, batch_id: int) -> MicroBatch:
        daily_stats = reports.groupBy("calendar_dt").agg(
            count("*").alias("size"),
            F.min("poi_id").alias("lowest"),
            F.max("poi_id").alias("highest"),
        )
        days_by_size = sort_array(
            collect_list(when(isnotnull("calendar_dt"), struct("size", "calendar_dt")))
        )
        day_sizes, min_poi_id, max_poi_id = daily_stats.agg(
            days_by_size, F.min("lowest"), F.max("highest")
        ).first()
        sizes = [size for size, _ in day_sizes]
        days = [day for _, day in day_sizes]
        broadcast_days = [
            day
            for day, running_total in zip(days, accumulate(sizes))
            if fits_broadcast(running_total)
        ]
        return cls(
            batch_id,
            reports,
            sorted(days),
            broadcast_days,
            (min_poi_id, max_poi_id),
            sum(sizes),
        )

    def narrow(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Filter to a superset of the rows whose POI or POI-day is in the batch, pushing down the POI ID range.

        Dates outside ``quiet_days`` are filtered by that range only. Recomputing an unaffected row is idempotent and
        cheaper than the shuffle and sort needed to exclude it.
        """
        df = df.where(col("poi_id").between(*self.poi_ids)).dropna(subset=key)
        is_broadcast_day = DAILY_BLOCKS.hold(self.quiet_days)
        batch_keys = broadcast(
            self.reports.where(is_broadcast_day).select(key).distinct()
        )
        if len(self.quiet_days) == len(self.days):
            return df.join(batch_keys, key, "left_semi")
        if not self.quiet_days or "calendar_dt" not in key:
            return df
        return df.where(~is_broadcast_day).unionByName(
            df.where(is_broadcast_day).join(batch_keys, key, "left_semi")
        )


class CountView(ABC):
    """A materialized view stored in the subdirectory ``name`` and derived from an upstream view of type ``source``."""

    name: str
    schema: str
    key: list[str]
    source: type[CountView] | None

    def __init__(
        self,
        tables: Warehouse,
        output_dir: str,
        blocks: DateBlocks,
        upstream: CountView | None,
    ) -> None:
        self.tables, self.upstream = tables, upstream
        self.table = self._open(f"{output_dir}/{self.name}", blocks)

    def needs_report(self) -> Column:
        """Return a predicate matching the reports that can affect this view."""
        return self.upstream.needs_report() if self.upstream else lit(True)

    def refresh(self, batch: MicroBatch) -> None:
        self.table.add(
            self.derive(batch).withColumn("batch_id", lit(batch.number).cast("bigint")),
            self.days(batch),
        )

    def read(self, period: Period | None = None) -> DataFrame:
        return self.table.read(period).drop("batch_id")

    def days(self, batch: MicroBatch) -> Collection[date]:
        """Return the dates of the rows that the batch can affect."""
        return batch.days

    @abstractmethod
    def derive(self, batch: MicroBatch) -> DataFrame:
        """Recompute the rows that the batch can affect. Previously written keys must still produce a row."""

    def _open(self, path: str, blocks: DateBlocks) -> VersionedTable:
        schema = f"{self.schema}, batch_id bigint"
        return VersionedTable(
            self.tables.spark, path, schema, self.key, "batch_id", blocks
        )


class LatestCounts(CountView):
    """The latest report for each cell."""

    name = "latest_counts"
    schema = SCHEMAS["trackings"]
    key = ["calendar_dt", *POI_KEY, "hour_local", "target_group_id"]
    source = None

    def refresh(self, batch: MicroBatch) -> None:
        self.table.add(self.derive(batch), batch.days, regroup=False)

    def derive(self, batch: MicroBatch) -> DataFrame:
        """Deduplicate the batch. One range shuffle co-locates reports by cell and cells by date partition."""
        num_partitions = estimate_num_partitions(self.tables.spark, batch.num_reports)
        return latest_reports(
            batch.reports.repartitionByRange(num_partitions, *self.key)
        )

    def _open(self, path: str, blocks: DateBlocks) -> VersionedTable:
        return VersionedTable(
            self.tables.spark, path, self.schema, self.key, "reported_at", blocks
        )


class PoiDaySums(CountView):
    """Daily counts of all, older and classified people per POI, limited to the groups in ``target_groups``."""

    name = "poi_day_sums"
    schema = f"{_POI_DAY_SCHEMA}, {_PEOPLE_COUNTS_SCHEMA}"
    key = ["calendar_dt", *POI_KEY]
    source = LatestCounts

    def derive(self, batch: MicroBatch) -> DataFrame:
        return (
            self.upstream.table.current(
                batch.days, partial(batch.narrow, key=POI_DAY_KEY)
            )
            .join(
                broadcast_lookup_if_small(self.tables["target_groups"]),
                "target_group_id",
            )
            .fillna(0, "num_tracking")
            .groupBy(self.key)
            .agg(
                *drift.people_count_aggs(
                    defaults.OLDER_GROUP_MIN_AGE, defaults.UNKNOWN_GROUP
                )
            )
        )


class ShiftTimeline(CountView):
    """Daily counts of all, older and classified people per provider, along with the number of POIs."""

    name = "shift_timeline"
    schema = f"provider_id bigint, calendar_dt date, {_PEOPLE_COUNTS_SCHEMA}, num_pois bigint"
    key = ["calendar_dt", "provider_id"]
    source = PoiDaySums

    def derive(self, batch: MicroBatch) -> DataFrame:
        poi_day_sums = self.upstream.table.current(batch.days)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("num_tracking", "num_above_50", "num_actuals")
        )
        return poi_day_sums.groupBy(self.key).agg(
            *sum_exprs, count("*").alias("num_pois")
        )


class ShiftAlerts(CountView):
    """POI-weeks in which the share of older people spiked relative to the preceding weeks.

    Every week is stored with an ``in_alert`` flag, so a correction can retract an alert by overwriting the flag.
    """

    name = "shift_alerts"
    schema = (
        "poi_id bigint, provider_id bigint, week_dt date, total bigint, above_50 bigint, prior_total bigint, "
        "prior_above_50 bigint, in_alert boolean"
    )
    key = ["week_dt", *POI_KEY]
    source = PoiDaySums
    prior_days = 28
    min_people = 100
    jump = Fraction(3, 2)

    def days(self, batch: MicroBatch) -> Collection[date]:
        """Return the Mondays of the batch's weeks and of later weeks whose lookback window includes them."""
        week_starts = DateBlocks(7).of_days(batch.days)
        return {
            start + timedelta(offset)
            for start in week_starts
            for offset in range(0, self.prior_days + 1, 7)
        }

    def derive(self, batch: MicroBatch) -> DataFrame:
        week_starts = self.days(batch)
        sums_table = self.upstream.table
        input_dates = {
            start + timedelta(offset)
            for start in week_starts
            for offset in range(-self.prior_days, 7)
        }
        # Deduplication, the weekly aggregation and the lookback window share a single shuffle by POI.
        versions = sums_table.versions(input_dates)
        partitioned_df = repartition_by_key(
            batch.narrow(versions, POI_KEY), *POI_KEY, num_rows=versions.count()
        )
        weekly_totals = drift.compute_weekly_age_totals(
            sums_table.winners(partitioned_df), self.prior_days
        )
        return weekly_totals.where(
            DAILY_BLOCKS.hold(week_starts, "week_dt")
        ).withColumn("in_alert", self._in_alert())

    def read(self, period: Period | None = None) -> DataFrame:
        return super().read(period).where("in_alert").drop("in_alert")

    def _in_alert(self) -> Column:
        """Build the alert condition, cross-multiplying the shares as decimals to avoid rounding errors and overflow."""
        current = (
            col("above_50").cast("decimal(38, 0)")
            * col("prior_total")
            * self.jump.denominator
        )
        threshold = (
            col("prior_above_50").cast("decimal(38, 0)")
            * col("total")
            * self.jump.numerator
        )
        return (least("total", "prior_total") >= self.min_people) & (
            current > threshold
        )


class PoiDayErrors(CountView):
    """Error metrics per stored model, POI and day. Assumes that predictions do not change while the job runs.

    Days with predictions but no counts are stored with zero cells, so retracting a day's last count clears its metrics.
    """

    name = "poi_day_errors"
    schema = f"model_name string, {_POI_DAY_SCHEMA}, {_ERROR_METRICS_SCHEMA}"
    key = ["calendar_dt", *POI_KEY, "model_name"]
    source = LatestCounts

    def needs_report(self) -> Column:
        return Period.covering(self._models.values()).holds()

    def derive(self, batch: MicroBatch) -> DataFrame:
        prediction_period = Period.covering(self._models.values())
        days = [
            day
            for day in batch.days
            if prediction_period.first <= day <= prediction_period.last
        ]
        cells = batch.narrow(self.upstream.table.versions(days), POI_DAY_KEY)
        predictions = batch.narrow(
            self.tables["predictions"].where(DAILY_BLOCKS.hold(days)), POI_DAY_KEY
        )
        paired_df = pair_predictions_with_counts(
            cells, predictions, list(self._models), shuffle_by=POI_DAY_KEY
        )
        return (
            paired_df.withColumn("abs_error", absolute_error())
            .groupBy(self.key)
            .agg(*error_summary())
        )

    @cached_property
    def _models(self) -> dict[str, Period]:
        return get_model_date_ranges(self.tables["predictions"])


class ForecastErrors(CountView):
    """Daily error metrics for each stored model."""

    name = "forecast_errors"
    schema = f"model_name string, calendar_dt date, {_ERROR_METRICS_SCHEMA}"
    key = ["calendar_dt", "model_name"]
    source = PoiDayErrors

    def derive(self, batch: MicroBatch) -> DataFrame:
        errors = self.upstream.table.current(batch.days)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("num_cells", "total_actual", "total_prediction")
        )
        mae = try_divide(F.sum(col("mae") * col("num_cells")), F.sum("num_cells"))
        return errors.groupBy(self.key).agg(*sum_exprs, mae.alias("mae"))

    def read(self, period: Period | None = None) -> DataFrame:
        return super().read(period).where(col("num_cells") > 0)
