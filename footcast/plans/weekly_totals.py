"""Persisted weekly totals per POI, updated incrementally with late-arriving and corrected counts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from footcast.functions.dates import monday_of
from footcast.functions.numbers import total, zero_if_null
from footcast.keys import CELL_KEY, POI_KEY, POI_WEEK_KEY
from footcast.operators.cells import latest_count, latest_reports
from footcast.runtime import ScratchSpace, new_output_dir, save_table
from footcast.sources.dated_table import DAILY_BLOCKS, DateBlocks, DatePartitionedTable
from footcast.sources.storage import Storage
from footcast.sources.versioned_table import VersionedTable
from footcast.sources.warehouse import SCHEMAS, Warehouse

_WEEK_KEY_SCHEMA = "poi_id bigint, provider_id bigint, week_dt date"
_TOTALS_SCHEMA = f"{_WEEK_KEY_SCHEMA}, num_cells bigint, total bigint"
_CHANGES_SCHEMA = f"{_WEEK_KEY_SCHEMA}, change_type string, old_cells bigint, old_total bigint, new_cells bigint, new_total bigint"


class WeeklyTotals:
    """The number of cells and the sum of their latest counts, per POI and week (Monday to Sunday).

    The latest report for each cell is stored alongside the totals, and compaction removes superseded reports. A merge
    therefore reads only the cells for the affected dates, regardless of history size or duplicate sensor reports.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, blocks: DateBlocks = DateBlocks(7)
    ) -> None:
        blocks.require_whole_weeks()
        self.table = DatePartitionedTable(
            spark, f"{base_dir}/weekly_totals", _TOTALS_SCHEMA, "week_dt", blocks
        )
        self._cells = VersionedTable(
            spark,
            f"{base_dir}/cells",
            SCHEMAS["trackings"],
            CELL_KEY,
            "reported_at",
            blocks,
        )
        self._folder = base_dir
        self._storage = Storage(spark)

    def merge(self, reports_df: DataFrame, delivery: int) -> DataFrame:
        """Merge a numbered delivery and return the changed weeks, rewriting only the affected totals partitions.

        The change set is persisted before either table is modified, so an interrupted merge can be retried. It must be
        retried before another merge starts. Merging is idempotent: a replayed delivery returns its original changes.
        """
        changes_dir = f"{self._folder}/changes/delivery-{delivery}"
        state_path = f"{self._folder}/_state.json"
        changes_reader = self.table.spark.read.schema(_CHANGES_SCHEMA)
        pending_delivery = self._storage.read_json(
            state_path, default={"pending": None}
        )["pending"]
        if pending_delivery != delivery and self._storage.is_finished(changes_dir):
            return changes_reader.parquet(changes_dir)
        if pending_delivery not in (None, delivery):
            raise RuntimeError(
                f"the merge of delivery {pending_delivery} was stopped halfway; run it again first"
            )

        self._storage.write_json(state_path, {"pending": delivery})
        with ScratchSpace() as scratch:
            cells_df = scratch.table(latest_reports(reports_df), "delivered-cells")
            affected_dates = DAILY_BLOCKS.touched_by(cells_df, "calendar_dt")
            if not self._storage.is_finished(changes_dir):
                save_table(
                    self._changes(cells_df, affected_dates),
                    changes_dir,
                    mode="overwrite",
                )
            changes_df = changes_reader.parquet(changes_dir)
            new_totals_df = changes_df.select(
                *POI_WEEK_KEY, "new_cells", "new_total"
            ).toDF(*self.table.columns)
            self.table.upsert(new_totals_df, POI_WEEK_KEY)
            self._cells.add(cells_df, affected_dates)
        self._storage.write_json(state_path, {"pending": None})
        return changes_df

    def _changes(self, cells_df: DataFrame, dates: Collection[date]) -> DataFrame:
        """Return old and new aggregates for the weeks ``cells_df`` would change. All cells must fall on ``dates``."""
        deltas_df = (
            self._cells.versions(dates)
            .withColumn("stored", lit(True))
            .unionByName(cells_df.withColumn("stored", lit(False)))
            .groupBy(CELL_KEY)
            .agg(
                bool_or("stored").alias("existed"),
                latest_count(among=col("stored")).alias("old"),
                latest_count().alias("new"),
            )
            .groupBy(*POI_KEY, monday_of("calendar_dt").alias("week_dt"))
            .agg(
                count_if(~col("existed")).alias("more_cells"),
                (total("new") - total("old")).alias("more_people"),
            )
            .where("more_cells != 0 OR more_people != 0")
        )
        return deltas_df.join(
            self.table.read_blocks(self.table.blocks.of_days(dates)),
            POI_WEEK_KEY,
            "left",
        ).select(
            *POI_WEEK_KEY,
            when(isnull("num_cells"), "insert")
            .otherwise("update")
            .alias("change_type"),
            col("num_cells").alias("old_cells"),
            col("total").alias("old_total"),
            (zero_if_null(col("num_cells")) + col("more_cells")).alias("new_cells"),
            (zero_if_null(col("total")) + col("more_people")).alias("new_total"),
        )


def late_rows_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2022, 5, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the weekly totals as of ``cutoff``, merge in all later reports, and return the changed weeks."""
    output_dir = output_dir or new_output_dir(spark, "weekly-totals")
    Storage(spark).claim(output_dir, {"data": data_dir, "cutoff": cutoff})
    trackings_df = Warehouse(spark, data_dir)["trackings"]
    is_before_cutoff = col("reported_at") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    totals = WeeklyTotals(spark, output_dir)
    totals.merge(trackings_df.where(is_before_cutoff), delivery=0)
    return totals.merge(trackings_df.where(~is_before_cutoff), delivery=1)
