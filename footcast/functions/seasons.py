"""Season anchor dates and smooth seasonality functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    cos,
    exp,
    lit,
    make_date,
    pmod,
)

# Meteorological seasons, keyed by start month.
SEASON_NAMES = {3: "spring", 6: "summer", 9: "autumn", 12: "winter"}
SEASONS = list(SEASON_NAMES.values())


@dataclass(frozen=True)
class SeasonPrior:
    """A division of the year into ``splits`` whole-month seasons, starting ``month_shift`` months after January."""

    splits: int = 4
    month_shift: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.splits <= 12:
            raise ValueError(
                f"a year needs between 2 and 12 anchors, got {self.splits}"
            )
        if self.months[0] < 1 or self.months[-1] > 12:
            raise ValueError(
                f"anchor months must lie between 1 and 12, got {self.months}"
            )

    @classmethod
    def parse(cls, text: str) -> SeasonPrior:
        """Parse a prior in ``SPLITS+SHIFT`` format, e.g. ``4+2``."""
        splits, _, month_shift = text.partition("+")
        return cls(int(splits), int(month_shift or 0))

    def __str__(self) -> str:
        return f"{self.splits}+{self.month_shift}"

    @property
    def months(self) -> list[int]:
        first_month = 1 + self.month_shift
        step = 12 // self.splits
        return list(range(first_month, first_month + self.splits * step, step))

    @property
    def names(self) -> list[str]:
        """The column name for each season."""
        return (
            SEASONS
            if self.months == list(SEASON_NAMES)
            else [f"from_month_{month:02d}" for month in self.months]
        )

    def anchors(self, day: Column | str) -> Column:
        """Return the season start dates in the same year as ``day``, in ascending order."""
        year, first_day = F.year(day), lit(1)
        return array(*(make_date(year, lit(month), first_day) for month in self.months))


FOUR_SEASONS = SeasonPrior(4, 2)
COMMON_PRIORS = (FOUR_SEASONS, SeasonPrior(6, 0), SeasonPrior(12, 0))


def season_of_day(day: Column, anchors: Column) -> Column:
    """Return the latest anchor on or before a date. Dates before the first anchor wrap around to the last."""
    return coalesce(
        array_max(F.filter(anchors, lambda anchor: anchor <= day)), array_max(anchors)
    )


def wrapped_gaussian(x: Column, mean: Column, sigma: Column, period: Column) -> Column:
    """Compute a wrapped normal density, so that the end of one year is close to the start of the next."""
    distance = x - mean
    z_scores = [
        (distance - period) / sigma,
        distance / sigma,
        (distance + period) / sigma,
    ]
    left_term, center_term, right_term = (exp(z * z / -2) for z in z_scores)
    return (left_term + center_term + right_term) / (sigma * math.sqrt(2 * math.pi))


def season_time(time: Column, period: int, phase: int) -> Column:
    """Return the fractional position within a cycle, in [0, 1)."""
    return pmod(time + phase, lit(period)) / period


def harmonic_term(position: Column, amplitude: float) -> Column:
    """Compute a harmonic term with two peaks per cycle, the higher one at position 0."""
    return amplitude * (cos(4 * math.pi * position) + 0.5 * cos(2 * math.pi * position))
