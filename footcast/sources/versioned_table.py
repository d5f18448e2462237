"""Merge-on-read tables, where the cost of an upsert scales with the changed rows rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from footcast.period import Period
from footcast.runtime import union_by_name
from footcast.sources.dated_table import DateBlocks, DatePartitionedTable
from footcast.sources.storage import Storage

MAX_DELTAS = 8


class VersionedTable:
    """A table that resolves each key to the row with the highest ``version``. The first key column must be a date.

    Upserts are appended to their date partitions as *deltas* and deduplicated on read. A partition that reaches
    ``MAX_DELTAS`` is compacted to the latest row per key. Writes are idempotent, so any step can be retried after
    a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: str,
        blocks: DateBlocks,
    ) -> None:
        self.key, self.version = key, version
        self._rows = DatePartitionedTable(spark, folder, schema, key[0], blocks)
        self._storage = Storage(spark)
        self._counts_path = f"{folder}/_deltas.json"

    def add(self, df: DataFrame, days: Iterable[date], regroup: bool = True) -> None:
        """Upsert rows, which must have unique keys and fall on the given days. See ``DatePartitionedTable.append``."""
        self._rows.recover()
        counts = self._delta_counts()
        counts |= {
            start: counts.get(start, 0) + 1 for start in self._rows.blocks.of_days(days)
        }
        # Save the counts before appending: an overcount only causes unnecessary deduplication on read.
        self._save_delta_counts(counts)
        self._rows.append(df, order=self.key, regroup=regroup)
        if partitions_to_compact := [
            start for start, count in counts.items() if count >= MAX_DELTAS
        ]:
            self._rows.rewrite(
                self.winners(self._rows.read_blocks(partitions_to_compact))
            )
            self._save_delta_counts(counts | dict.fromkeys(partitions_to_compact, 1))

    def versions(self, days: Collection[date]) -> DataFrame:
        """Return all rows for the given days, including superseded ones, for filtering before ``winners`` shuffles."""
        return self._rows.read_days(days)

    def winners(self, versions_df: DataFrame) -> DataFrame:
        value_columns = (name for name in self._rows.columns if name not in self.key)
        latest_df = versions_df.groupBy(*self.key).agg(
            *(max_by(name, self.version).alias(name) for name in value_columns)
        )
        return latest_df.select(self._rows.columns)

    def current(
        self,
        days: Collection[date],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key for the given days, optionally restricted by ``key_filter``.

        Only days in partitions with multiple deltas are shuffled.
        """
        counts = self._delta_counts()
        blocks = self._rows.blocks
        single_delta_days = {
            day
            for day in days
            if all(counts.get(start) == 1 for start in blocks.of_days([day]))
        }
        dfs = self.versions(single_delta_days), self.versions(
            {*days} - single_delta_days
        )
        single_delta_df, multi_delta_df = map(key_filter, dfs) if key_filter else dfs
        return union_by_name([single_delta_df, self.winners(multi_delta_df)])

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the latest row per key, optionally within a period. Single-delta partitions need no shuffle."""
        self._rows.require_whole()
        counts = self._delta_counts()
        starts = (
            counts.keys()
            if period is None
            else counts.keys() & self._rows.blocks.starts(period)
        )
        single_delta_starts = {start for start in starts if counts[start] == 1}
        df = union_by_name(
            [
                self._rows.read_blocks(single_delta_starts),
                self.winners(self._rows.read_blocks(starts - single_delta_starts)),
            ]
        )
        return df if period is None else df.where(period.holds(self.key[0]))

    def _delta_counts(self) -> dict[date, int]:
        return {
            date.fromisoformat(start): n
            for start, n in self._storage.read_json(self._counts_path, {}).items()
        }

    def _save_delta_counts(self, counts: dict[date, int]) -> None:
        self._storage.write_json(
            self._counts_path, {str(start): count for start, count in counts.items()}
        )
