"""Synthetic tables with patterns a model should detect and noisy rows it must tolerate."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from tests.awkward import GROUPS
from tests.support import day, days


def yearly_seasonality(dt: date) -> float:
    """Return a seasonal multiplier centered on 1, with a primary peak in winter and a secondary peak in summer."""
    angle = 2 * math.pi * dt.timetuple().tm_yday / 365
    return 1 + 0.3 * math.cos(angle) + 0.2 * math.cos(2 * angle)


def make_seasonal_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    original_ts = datetime(2023, 1, 1)
    correction_ts = datetime(2023, 1, 2)

    # Group 3 accounts for 20% of visitors before the shift date and 50% from then on.
    trackings = []
    for dt in days("2021-01-01", "2022-08-31"):
        older_share = 0.5 if dt >= day("2022-04-21") else 0.2
        for group, share in ((1, 1 - older_share), (3, older_share)):
            trackings += [
                (
                    dt,
                    8,
                    1,
                    6,
                    group,
                    round(1000 * yearly_seasonality(dt) * share),
                    correction_ts,
                )
            ] * rng.choice([1, 2])
        superseded_row = (dt, 8, 1, 6, 3, 99_999, original_ts)
        unknown_group_row = (dt, 8, 1, 6, 77, 5, original_ts)
        retracted_rows = [
            (dt, 9, 1, 6, 1, 99_999, original_ts),
            (dt, 9, 1, 6, 1, None, correction_ts),
        ]
        trackings += rng.choice(
            [[], [superseded_row], [unknown_group_row], retracted_rows]
        )

    # Two stores of very different size, with gaps, duplicates, nulls and zeros, plus one with no training data.
    customers = [(2, 6, dt, 70) for dt in days("2022-11-01", "2022-11-30")]
    for dt in days("2020-01-01", "2022-12-30"):
        for provider, baseline in ((6, 200), (7, 90_000)):
            count = rng.choice(
                [None, 0, *[round(baseline * yearly_seasonality(dt))] * 18]
            )
            customers += [(1, provider, dt, count)] * rng.choice([0, *[1] * 8, 3])
    return {
        "trackings": trackings,
        "target_groups": GROUPS,
        "daily_customers": customers,
    }
