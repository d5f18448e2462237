"""Numeric column expressions and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(measure: Column | str, where: Column | None = None) -> Column:
    """Sum a measure, optionally filtered by ``where``. Return 0 instead of null if there are no values to sum."""
    measure = col(measure) if isinstance(measure, str) else measure
    return zero_if_null(F.sum(measure if where is None else when(where, measure)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def scale_min_max(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale to [0, 1] without clipping. If the bounds are equal, values map to 0.5. Nulls are preserved."""
    return when(
        min_value != max_value, (value - min_value) / (max_value - min_value)
    ).when(value.isNotNull() & (min_value == max_value), 0.5)


def random_key(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the seed and the key columns.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return xxhash64(lit(seed).cast("bigint"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Map ``random_key`` to a uniform value in [0, 1)."""
    return shiftrightunsigned(random_key(seed, *keys), 11) / float(2**53)
