"""Streaming jobs that incrementally maintain materialized views of hourly counts.

A report can correct a cell of any age, so no watermark is safe and aggregates cannot simply be incremented. Instead,
each micro-batch upserts its cells, keeping the latest report for each, and the affected aggregates are recomputed.
Results are therefore independent of arrival order, batch boundaries and restarts, and no in-memory state is needed.
Each table partition spans ``block_days`` days; see ``choose_output_partitioning``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from footcast import defaults
from footcast.runtime import new_output_dir, run_concurrently, union_by_name
from footcast.sources.dated_table import DAILY_BLOCKS, DateBlocks
from footcast.sources.storage import Storage
from footcast.sources.warehouse import Warehouse
from footcast.streaming.count_views import (
    MicroBatch,
    CountView,
    ForecastErrors,
    LatestCounts,
    ShiftAlerts,
    ShiftTimeline,
)
from footcast.streaming.replay import (
    run_available_now,
    choose_output_partitioning,
    replay,
)

ALL_VIEWS = (LatestCounts, ShiftTimeline, ShiftAlerts, ForecastErrors)


class CountMonitor:
    """Maintains the given views and their upstream dependencies from a single stream, in a dedicated directory."""

    def __init__(
        self,
        tables: Warehouse,
        output_dir: str,
        view_types: Sequence[type[CountView]] = ALL_VIEWS,
        blocks: DateBlocks = DAILY_BLOCKS,
    ) -> None:
        self.spark, self.folder = tables.spark, output_dir
        # Pin the set of views: one added later would be missing any rows that subsequent batches do not affect.
        Storage(self.spark).claim(
            output_dir,
            {"views": sorted(v.name for v in view_types), "block_days": blocks.days},
        )
        self._opened: dict[type[CountView], CountView] = {}

        def open_view(cls: type[CountView]) -> CountView:
            if cls not in self._opened:
                self._opened[cls] = cls(
                    tables, output_dir, blocks, cls.source and open_view(cls.source)
                )
            return self._opened[cls]

        self.views = {cls: open_view(cls) for cls in view_types}

    def follow(self, reports: DataFrame) -> DataStreamWriter:
        """Build a writer that refreshes the views from a ``trackings`` stream. Callers set a trigger and start it."""
        filtered = reports.where(
            reduce(or_, (view.needs_report() for view in self.views.values()))
        )
        return filtered.writeStream.foreachBatch(self.merge).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def merge(self, reports: DataFrame, batch_id: int) -> None:
        if (batch := MicroBatch.of(reports, batch_id)).days:
            self._refresh(self._opened[LatestCounts], batch)

    def _refresh(self, view: CountView, batch: MicroBatch) -> None:
        view.refresh(batch)
        downstream_views = (
            other for other in self._opened.values() if other.upstream is view
        )
        run_concurrently(
            self.spark,
            [
                partial(self._refresh, downstream, batch)
                for downstream in downstream_views
            ],
        )


def stream_trackings_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a stream of new, duplicate, late and corrected reports into the hourly counts table."""
    (view,) = _refresh_views(
        [LatestCounts], Warehouse(spark, data_dir), batches, block_days, output_dir
    )
    return view.read()


def stream_shift_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each provider's daily totals, overall and for older people, as counts arrive."""
    (view,) = _refresh_views(
        [ShiftTimeline], Warehouse(spark, data_dir), batches, block_days, output_dir
    )
    return view.read()


def stream_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a POI's weekly share of older people is over 1.5 times that of its previous four weeks."""
    (view,) = _refresh_views(
        [ShiftAlerts], Warehouse(spark, data_dir), batches, block_days, output_dir
    )
    return view.read()


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each stored model's daily error as counts arrive, to detect model drift early."""
    (view,) = _refresh_views(
        [ForecastErrors], Warehouse(spark, data_dir), batches, block_days, output_dir
    )
    return view.read()


def stream_count_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update counts, timeline, alerts and errors from one stream, and return each table's row count and date range."""
    return union_by_name(
        view.read().agg(
            lit(view.name).alias("table_name"),
            count("*").alias("num_rows"),
            F.min(view.key[0]).alias("first_dt"),
            F.max(view.key[0]).alias("last_dt"),
        )
        for view in _refresh_views(
            ALL_VIEWS, Warehouse(spark, data_dir), batches, block_days, output_dir
        )
    )


def _refresh_views(
    view_types: Sequence[type[CountView]],
    tables: Warehouse,
    batches: int,
    block_days: int | None,
    output_dir: str | None,
) -> list[CountView]:
    """Process all available ``trackings`` data and return the refreshed views."""
    output_dir = output_dir or new_output_dir(tables.spark, "stream")
    monitor = CountMonitor(
        tables,
        output_dir,
        view_types,
        choose_output_partitioning(tables, "trackings", output_dir, block_days),
    )
    run_available_now(
        monitor.follow(replay(tables, "trackings", monitor.folder, batches))
    )
    return list(monitor.views.values())
