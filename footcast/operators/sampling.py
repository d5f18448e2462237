"""Deterministic uniform sampling.

Each row is assigned a hash of the seed and its key, which must be unique. A sample consists of the rows with the lowest
hashes, so it is independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned, struct, when

from footcast.functions.numbers import random_key, uniform
from footcast.operators.ranking import top_n_per_group
from footcast.runtime import collect_bounded

# Maximum number of rows selected by sort and limit, whose final stage runs in a single task.
MAX_SORTED_ROWS = 1_000

_DRAW_BITS = 60
_HISTOGRAM_BITS = 12


def sample(df: DataFrame, size: float, key: Sequence[str], seed: int) -> DataFrame:
    """Sample rows, treating ``size`` as a fraction if below 1 and as a row count otherwise. 0 returns all rows."""
    _validate_sample_size(size)
    if size == 0:
        return df
    return (
        sample_fraction(df, size, key, seed)
        if size < 1
        else sample_fixed(df, int(size), key, seed)
    )


def prefilter_for_sample(
    df: DataFrame, is_eligible: Column, size: float, key: Sequence[str], seed: int
) -> DataFrame:
    """In a single pass, drop eligible rows that ``sample`` would not select. Ineligible rows are retained."""
    _validate_sample_size(size)
    if size == 0 or size >= MAX_SORTED_ROWS:
        return df
    if size < 1:
        return df.where(~is_eligible | (uniform(seed, *key) < size))
    keyed_df = df.withColumn("_group", when(~is_eligible, struct(*key)))
    return sample_per_group(keyed_df, "_group", int(size), key, seed).drop("_group")


def sample_fraction(
    df: DataFrame, probability: float, key: Sequence[str], seed: int
) -> DataFrame:
    """Return a Bernoulli sample, keeping each row independently with the given probability."""
    return df.where(uniform(seed, *key) < probability)


def sample_fixed(df: DataFrame, size: int, key: Sequence[str], seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer.

    For large samples, histograms of the hashes narrow the range containing the cutoff. Rows below that range are
    selected with a filter, and only the small remainder needs a sort. Each histogram scans the keys and shrinks the
    range by a factor of 4,096, so ``df`` should be cheap to rescan.
    """
    row_hash = _sampling_hash(seed, key)
    lower_bound, range_bits = 0, _DRAW_BITS

    def get_candidates() -> DataFrame:
        return df.where(row_hash.between(lower_bound, lower_bound + 2**range_bits - 1))

    while size > MAX_SORTED_ROWS and range_bits:
        histogram = (
            get_candidates()
            .groupBy(shiftright(row_hash, range_bits - _HISTOGRAM_BITS))
            .count()
        )
        range_bits -= _HISTOGRAM_BITS
        for bucket, count in sorted(
            collect_bounded(histogram, 2**_HISTOGRAM_BITS, "buckets")
        ):
            if count >= size:
                lower_bound = bucket << range_bits
                break
            size -= count
        else:
            return df
    remainder = get_candidates().orderBy(row_hash, *key).limit(size)
    return (
        df.where(row_hash < lower_bound).unionByName(remainder)
        if lower_bound
        else remainder
    )


def sample_per_group(
    df: DataFrame, group: str, size: int, key: Sequence[str], seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, or the whole group if it has fewer.

    Resampling the union of a sample and new rows equals sampling all rows, so a sample can be updated incrementally.
    """
    return top_n_per_group(
        df, group, [_sampling_hash(seed, key), *key], size, "_place"
    ).drop("_place")


def _validate_sample_size(size: float) -> None:
    if size < 0 or (size > 1 and size != int(size)):
        raise ValueError(
            f"a sample size is 0, a fraction below 1 or a whole number, got {size}"
        )


def _sampling_hash(seed: int, key: Sequence[str]) -> Column:
    return shiftrightunsigned(random_key(seed, *key), 64 - _DRAW_BITS)
