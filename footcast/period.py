"""Inclusive date ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, sequence


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from a string such as ``2022-03-15..2022-03-30``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that contains all the given periods."""
        non_empty = [period for period in periods if period.num_days]
        return (
            cls(min(p.first for p in non_empty), max(p.last for p in non_empty))
            if non_empty
            else EMPTY_PERIOD
        )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def num_days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def holds(self, date_col: str = "calendar_dt") -> Column:
        """Return a predicate testing whether ``date_col`` is in the period. Literal bounds allow predicate pushdown."""
        return expr(
            f"`{date_col}` >= DATE '{self.first}' AND `{date_col}` <= DATE '{self.last}'"
        )

    def days(self) -> Column:
        """Return all dates in the period as a constant array column."""
        return (
            sequence(lit(self.first), lit(self.last))
            if self.num_days
            else array().cast("array<date>")
        )

    def chunks(self, chunk_days: int) -> list[Period]:
        """Split into consecutive chunks of ``chunk_days`` days. The last chunk is truncated at the period's end."""
        if chunk_days < 1:
            raise ValueError(f"a chunk needs at least one day, got {chunk_days}")
        starts = (
            self.first + timedelta(offset)
            for offset in range(0, self.num_days, chunk_days)
        )
        return [
            Period(start, min(start + timedelta(chunk_days - 1), self.last))
            for start in starts
        ]

    def followed_through(self, end_date: date) -> Period:
        """Return the period from the day after this one through ``end_date``. The result is empty if this period is."""
        return (
            Period(self.last + timedelta(1), end_date)
            if self.num_days
            else EMPTY_PERIOD
        )

    def require_days(self, description: str) -> None:
        if not self.num_days:
            raise ValueError(f"the {description} {self} holds no day")

    def overlap(self, other: Period) -> Period:
        return Period(max(self.first, other.first), min(self.last, other.last))

    def padded(self, days_before: int, days_after: int) -> Period:
        return Period(
            self.first - timedelta(days_before), self.last + timedelta(days_after)
        )


EMPTY_PERIOD = Period(date(1970, 1, 2), date(1970, 1, 1))
