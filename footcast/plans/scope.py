"""A view of the warehouse filtered to a report's providers and period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from footcast.keys import POI_KEY
from footcast.operators import grid
from footcast.operators.schedule import join_schedule, get_active_pois, scheduled_pois
from footcast.period import Period
from footcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportScope:
    """A period filter and an optional provider filter, applied to each table at scan time, before any joins."""

    warehouse: Warehouse
    period: Period
    providers: Sequence[int] | None

    def __getitem__(self, name: str) -> DataFrame:
        table = self.warehouse[name]
        if self.providers is not None and "provider_id" in table.columns:
            table = table.where(self._of_providers)
        return table.where(self._in_period) if "calendar_dt" in table.columns else table

    def live_pois(self, *attributes: str) -> DataFrame:
        """Return active POIs with their ``go_live_dt`` and the requested ``poi_mapping`` columns."""
        tables = (self[name] for name in ("pois", "sites", "poi_mapping"))
        return get_active_pois(*tables).select(*POI_KEY, "go_live_dt", *attributes)

    def scheduled_pois(self, *attributes: str) -> DataFrame:
        """Return ``live_pois`` joined with their opening schedules."""
        return scheduled_pois(
            self.live_pois(*attributes),
            self["opening_hours"],
            self["special_opening_hours"],
        )

    def live_days(self, *attributes: str) -> DataFrame:
        """Return one row per active POI and date on which it is live, as the basis for the dense grid."""
        return grid.live_days(self.scheduled_pois(*attributes), self.period)

    def with_status(self, cells: DataFrame) -> DataFrame:
        """Add the columns required by ``is_live`` and ``is_open`` to sparse cells, preserving all rows."""
        return join_schedule(
            cells,
            self["opening_hours"],
            self["special_opening_hours"],
            self.live_pois(),
        )

    @cached_property
    def _of_providers(self) -> Column:
        return col("provider_id").isin(list(self.providers))

    @cached_property
    def _in_period(self) -> Column:
        return self.period.holds()
