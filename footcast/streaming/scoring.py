"""Streaming inference for store-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count
from pyspark.sql.streaming import DataStreamWriter

from footcast import defaults
from footcast.functions.seasons import SEASONS
from footcast.keys import POI_DAY_KEY
from footcast.models.network import Network
from footcast.operators.cells import get_date_range
from footcast.operators.grid import date_spine
from footcast.operators.seasonality import (
    join_calendar_features,
    build_seasonal_features,
)
from footcast.operators.series import store_days
from footcast.period import Period
from footcast.plans.forecasts import load_network
from footcast.plans.seasons import calendar_feature_table
from footcast.runtime import broadcast_if_small, new_output_dir, run_concurrently
from footcast.sources.dated_table import DAILY_BLOCKS, DateBlocks, DatePartitionedTable
from footcast.sources.storage import Storage
from footcast.sources.warehouse import SCHEMAS, Warehouse
from footcast.streaming.replay import (
    run_available_now,
    choose_output_partitioning,
    replay,
)

_FOLDER = "daily_scores"
_SCORED_SCHEMA = ", ".join(
    [SCHEMAS["daily_customers"], *(f"{name} double" for name in (*SEASONS, "score"))]
)


class DailyScoresTable:
    """A table with one row per store-day, holding its customer count, seasonal features and network score.

    Duplicates can arrive arbitrarily late. To avoid unbounded streaming state, each batch is deduplicated against
    the rows already stored for its dates, reading only those partitions. This also makes appends idempotent:
    a batch retried after a restart adds only the rows that its first attempt did not write.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        calendar: DataFrame,
        network: Network,
        blocks: DateBlocks = DAILY_BLOCKS,
    ) -> None:
        self.spark = spark
        self.folder = f"{output_dir}/{_FOLDER}"
        Storage(spark).claim(self.folder, {"block_days": blocks.days})
        self._calendar = calendar
        self._calendar_span = get_date_range(calendar)
        self._network = network
        self._table = DatePartitionedTable(
            spark, f"{self.folder}/table", _SCORED_SCHEMA, blocks=blocks
        )

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that scores a ``daily_customers`` stream. Callers set a trigger and start it."""
        return stream_df.writeStream.foreachBatch(self.append).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        dates, num_rows = batch_df.agg(collect_set("calendar_dt"), count("*")).first()
        if not num_rows:
            return
        batch_period = Period(min(dates), max(dates))
        incoming_df = store_days(batch_df)
        existing_df = self._table.read_days(dates)
        duplicates_df = existing_df.join(
            broadcast_if_small(incoming_df, num_rows), POI_DAY_KEY, "left_semi"
        )
        new_df = incoming_df.join(
            broadcast_if_small(duplicates_df, num_rows), POI_DAY_KEY, "left_anti"
        )
        # Compute seasonal features on the fly if the saved calendar does not cover the batch's dates.
        is_covered = batch_period.overlap(self._calendar_span) == batch_period
        calendar = (
            self._calendar
            if is_covered
            else build_seasonal_features(date_spine(self.spark, batch_period))
        )
        self._table.append(
            join_calendar_features(
                new_df, self._network.score(calendar, SEASONS, "score")
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def stream_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    batches: int = defaults.REPLAY_BATCHES,
    block_days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming store-days and enrich them with saved seasonal features and the saved network's score."""
    output_dir, tables = output_dir or new_output_dir(spark, "stream"), Warehouse(
        spark, data_dir
    )
    blocks = choose_output_partitioning(
        tables, "daily_customers", f"{output_dir}/{_FOLDER}", block_days
    )
    calendar, stream_df = run_concurrently(
        spark,
        [
            lambda: calendar_feature_table(spark, data_dir, output_dir=output_dir),
            lambda: replay(tables, "daily_customers", output_dir, batches),
        ],
    )
    scores_table = DailyScoresTable(
        spark, output_dir, calendar, load_network(spark, model_dir), blocks
    )
    run_available_now(scores_table.follow(stream_df))
    return scores_table.read()
