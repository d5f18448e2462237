"""64-bit SimHash fingerprints, computed from term hashes with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
)

BITS = 64

# Each 64-bit sum packs the counters for two bit positions that are 32 apart.
_LANES = 32
_LANE_MASK = 1 << _LANES | 1


def aggregate_fingerprints(
    terms: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``hash`` and ``weight`` into one ``fingerprint`` per group, along with any extra aggregates.

    Each bit is a weighted majority vote: it is set if the terms whose hash has that bit set carry more than half of
    the total weight. A tie or no votes leaves it unset. A group's weights must sum to less than 2^31.
    """
    lane_sums = [
        expr(f"sum((shiftright(hash, {lane}) & {_LANE_MASK}) * weight) AS lane_{lane}")
        for lane in range(_LANES)
    ]
    sums = terms.groupBy(*group_keys).agg(
        F.sum("weight").alias("total"), *lane_sums, *extra_aggs
    )
    votes = [
        f"shiftright(lane_{bit % _LANES}, {bit - bit % _LANES}) & {2**_LANES - 1}"
        for bit in range(BITS)
    ]
    bits = [
        f"shiftleft(bigint(2 * ({votes[bit]}) > total), {bit})" for bit in range(BITS)
    ]
    fingerprint = expr(
        " | ".join(
            f"({' | '.join(bits[start : start + 8])})" for start in range(0, BITS, 8)
        )
    )
    return sums.withColumn("fingerprint", fingerprint).drop(
        "total", *(f"lane_{lane}" for lane in range(_LANES))
    )


def shingle_starts(words: Column, size: int) -> Column:
    """Return the start index of each shingle. A text with fewer than ``size`` words, or none, has one shingle."""
    return sequence(lit(0), greatest(F.size(words) - size, lit(0)))


def shingle(words: Column, start: Column, size: int) -> Column:
    return concat_ws(" ", *(get(words, start + offset) for offset in range(size)))


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def to_signed_long(value: int) -> int:
    """Reinterpret an unsigned 64-bit value as the signed long that Spark stores."""
    return value - (value >> BITS - 1 << BITS)
