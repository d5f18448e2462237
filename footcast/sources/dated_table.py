"""Date-partitioned Parquet tables that limit reads and writes to the relevant partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_sub, datediff, expr, lit, pmod
from pyspark.sql.types import StructType

from footcast.period import Period
from footcast.runtime import broadcast_if_small, collect_bounded, create_local_dataframe
from footcast.sources.storage import Storage

_EPOCH_MONDAY = date(1970, 1, 5)
_MAX_DATE_ORDINAL = date.max.toordinal()

# When a file contains multiple dates, small pages let a reader filtering on one date skip the others.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}


@dataclass(frozen=True)
class DateBlocks:
    """A partitioning scheme that groups dates into fixed-length blocks, with one partition per block.

    Whole-week blocks start on Mondays, so a week never spans two partitions. Shorter blocks make small updates
    cheaper; longer blocks produce fewer files.
    """

    days: int = 28

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a block needs at least one day, got {self.days}")

    @property
    def column(self) -> str:
        return f"block_{self.days}d"

    def start(self, date_column: str) -> Column:
        """Return the start date of the block containing each value of ``date_column``."""
        return date_sub(
            date_column, pmod(datediff(date_column, lit(_EPOCH_MONDAY)), lit(self.days))
        ).alias(self.column)

    def starts(self, period: Period) -> list[date]:
        """Return the start dates of the blocks that overlap ``period``."""
        if not period.num_days:
            return []
        aligned_period = period.padded(
            (period.first - _EPOCH_MONDAY).days % self.days, 0
        )
        return [block.first for block in aligned_period.chunks(self.days)]

    def period(self, start: date) -> Period:
        return Period(start, start + timedelta(self.days - 1))

    def of_days(self, dates: Iterable[date]) -> set[date]:
        """Return the start dates of the blocks containing ``dates``."""
        return {
            day - timedelta((day - _EPOCH_MONDAY).days % self.days) for day in dates
        }

    def require_whole_weeks(self) -> None:
        if self.days % 7:
            raise ValueError(
                f"weekly figures need blocks of whole weeks, got {self.days} days"
            )

    def touched_by(self, df: DataFrame, date_column: str) -> list[date]:
        """Return the sorted start dates of the blocks present in ``df``."""
        return sorted(
            row[0]
            for row in collect_bounded(
                df.select(self.start(date_column)).distinct(),
                _MAX_DATE_ORDINAL,
                "blocks",
            )
        )

    def hold(
        self, block_starts: Collection[date], date_column: str = "calendar_dt"
    ) -> Column:
        """Build a predicate for dates in the given blocks. Both the IN list and the range filter are pushed down."""
        dates = (
            start + timedelta(offset)
            for start in block_starts
            for offset in range(self.days)
        )
        in_predicate = expr(
            f"`{date_column}` IN ({', '.join(f'DATE {str(day)!r}' for day in dates) or 'NULL'})"
        )
        return (
            Period.covering(map(self.period, block_starts)).holds(date_column)
            & in_predicate
        )


DAILY_BLOCKS = DateBlocks(1)


class DatePartitionedTable:
    """A table in a dedicated directory, partitioned by date block. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        date_column: str = "calendar_dt",
        blocks: DateBlocks = DateBlocks(),
    ) -> None:
        self.spark = spark
        self.folder = table_dir
        self.schema = schema
        self.date_column = date_column
        self.blocks = blocks
        self.columns = StructType.fromDDL(schema).names
        self._storage = Storage(spark)
        self._staged = f"{table_dir}/_staged"
        self._stored_blocks()

    def is_empty(self) -> bool:
        return not self._stored_blocks()

    def require_whole(self) -> None:
        if self._has_pending_change():
            raise RuntimeError(
                f"a change to {self.folder} was stopped halfway; run it again or call recover()"
            )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the whole table, or only the rows in ``period`` using partition pruning."""
        self.require_whole()
        if period is None:
            return self.read_blocks(self._stored_blocks())
        return self.read_blocks(self.blocks.starts(period)).where(
            period.holds(self.date_column)
        )

    def read_blocks(self, block_starts: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files in any others."""
        paths = [
            f"{self.folder}/{self.blocks.column}={start}"
            for start in sorted(self._stored_blocks() & set(block_starts))
        ]
        if not paths:
            return create_local_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .select(self.columns)
        )

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for ``dates``, scanning only the partitions that contain them."""
        return self.read_blocks(self.blocks.of_days(dates)).where(
            DAILY_BLOCKS.hold(dates, self.date_column)
        )

    def append(
        self, df: DataFrame, order: Sequence[str] = (), regroup: bool = True
    ) -> None:
        """Append rows to their partitions as new files, sorted to enable data skipping.

        Pass ``regroup=False`` to skip the rebalance if ``df`` is already range-partitioned by date.
        """
        df = df.select(*self.columns, self.blocks.start(self.date_column))
        df = df.hint("rebalance", self.blocks.column) if regroup else df
        writer = df.sortWithinPartitions(self.blocks.column, *order).write.partitionBy(
            self.blocks.column
        )
        writer = writer.options(**(_SMALL_PAGE_OPTIONS if self.blocks.days > 1 else {}))
        writer.parquet(self.folder, mode="append", compression="zstd")

    def write_blocks(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Rows are rebalanced first to produce well-sized files. Pass ``regroup=False`` to skip that shuffle if every
        task already has enough rows for each partition it writes.
        """
        df = df.select(*self.columns, self.blocks.start(self.date_column))
        writer = (
            df.hint("rebalance", self.blocks.column) if regroup else df
        ).write.partitionBy(self.blocks.column)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )

    def replace_dates(self, df: DataFrame, period: Period) -> None:
        """Replace the existing rows in ``period`` with ``df``, which must cover every date in the period."""
        self.recover()
        block_starts = self.blocks.starts(period)
        boundary_blocks = self._stored_blocks().intersection(
            block_starts[:1] + block_starts[-1:]
        )
        if boundary_blocks:
            unchanged_df = self.read_blocks(boundary_blocks).where(
                ~period.holds(self.date_column)
            )
            self.rewrite(df.unionByName(unchanged_df))
        else:
            self.write_blocks(df, regroup=False)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. The key must include the date column."""
        self.recover()
        affected_blocks = self.blocks.touched_by(df, self.date_column)
        if affected_blocks:
            upsert_keys_df = broadcast_if_small(df.select(*key), df.count())
            unchanged_df = self.read_blocks(affected_blocks).join(
                upsert_keys_df, list(key), "left_anti"
            )
            self.rewrite(df.unionByName(unchanged_df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with data derived from this table, staging it first so a failed write is recoverable."""
        df.write.parquet(f"{self._staged}/rows", mode="overwrite")
        self._storage.write_json(f"{self._staged}/state.json", {"pending": True})
        self.recover()

    def recover(self) -> None:
        """Complete a pending or interrupted partition overwrite from the staged data."""
        if self._has_pending_change():
            self.write_blocks(
                self.spark.read.schema(self.schema).parquet(f"{self._staged}/rows")
            )
            self._storage.write_json(f"{self._staged}/state.json", {"pending": False})

    def _has_pending_change(self) -> bool:
        return self._storage.read_json(
            f"{self._staged}/state.json", default={"pending": False}
        )["pending"]

    def _stored_blocks(self) -> set[date]:
        """Return the start dates of existing partitions, raising ``ValueError`` if the partitioning scheme differs."""
        partitions = [name.partition("=") for name in self._storage.names(self.folder)]
        if any(column != self.blocks.column for column, _, _ in partitions):
            raise ValueError(
                f"{self.folder} holds something other than blocks of {self.blocks.days} days"
            )
        return {date.fromisoformat(start) for _, _, start in partitions}
