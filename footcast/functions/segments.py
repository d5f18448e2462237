"""Segment keys and age bands for gender-age groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

# Segment key used when both gender and age are unknown.
UNKNOWN_SEGMENT = "unknown_00"

# Name, minimum age and maximum age of each band; the last band has no upper bound.
AGE_BANDS = (
    ("kids", 0, 10),
    ("young_adults", 15, 30),
    ("adults", 35, 60),
    ("pensioner", 65, None),
)


def age_bucket(min_age: Column, between_bands: str | None = None) -> Column:
    """Map a group's minimum age to its band, using ``unknown`` for null and ``between_bands`` if no band matches."""
    bucket = when(min_age.isNull(), "unknown")
    for name, lower, upper in AGE_BANDS:
        bucket = bucket.when(
            min_age >= lower if upper is None else min_age.between(lower, upper), name
        )
    return bucket.otherwise(between_bands)


def gender_age_key(gender: Column | str, min_age: Column | str) -> Column:
    """Build a segment key, e.g. ``female_05`` or ``male_100``. A null age defaults to 0."""
    return format_string("%s_%02d", gender, coalesce(min_age, lit(0)))
