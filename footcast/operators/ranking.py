"""Ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from footcast.functions.numbers import zero_if_null
from footcast.runtime import materialize, parallelism

MAX_ROWS_SORTED_IN_ONE_TASK = 100_000


def top_n_per_group(
    rows: DataFrame, group: str, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``rank_col``. The ordering must have no ties.

    Below the window group limit threshold, Spark prunes each partition to its top rows before the shuffle. For larger
    ``n``, a first pass over salted groups has the same effect.
    """
    spark = rows.sparkSession
    if n >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*rows.columns), lit(parallelism(spark)))
        rows = _top_n_by_row_number(rows, [group, salt], order, n, rank_col)
    return _top_n_by_row_number(rows, [group], order, n, rank_col)


def number_in_one_task(
    rows: DataFrame, group: str, order: Sequence[Column | str], number: str
) -> DataFrame:
    """Add a 0-based row number within each group. Use only for groups that are known to be small."""
    return rows.withColumn(
        number,
        F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint")
        - 1,
    )


def number_in_ranges(
    rows: DataFrame, group: str, order: Sequence[Column | str], number: str
) -> DataFrame:
    """Add a 0-based row number within groups of any size.

    Rows are range partitioned, numbered within each partition, and offset by the row counts of preceding partitions.
    Range boundaries are sampled, so the partitioned data is materialized to keep both of its reads consistent.
    """
    partitioned = rows.repartitionByRange(parallelism(rows.sparkSession), group, *order)
    partitioned = materialize(
        partitioned.withColumn("range_no", spark_partition_id()), "ranges"
    )
    prior_window = (
        Window.partitionBy(group)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group, "range_no")
        .count()
        .select(
            group,
            "range_no",
            zero_if_null(F.sum("count").over(prior_window)).alias("range_offset"),
        )
    )
    return (
        partitioned.withColumn(
            number,
            F.row_number().over(Window.partitionBy(group, "range_no").orderBy(*order)),
        )
        .join(offsets, [group, "range_no"])
        .withColumn(number, col("range_offset") + col(number) - 1)
        .drop("range_no", "range_offset")
    )


def limit_rows(rows: DataFrame, limit: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows in the given order, or the input unchanged if ``limit`` is 0."""
    if limit < 0:
        raise ValueError(f"a row limit cannot be negative, got {limit}")
    if limit <= MAX_ROWS_SORTED_IN_ONE_TASK:
        return rows.orderBy(*order).limit(limit) if limit else rows
    numbered = number_in_ranges(
        rows.withColumn("_all", lit(0)), "_all", order, "_place"
    )
    return numbered.where(col("_place") < limit).select(rows.columns).orderBy(*order)


def _top_n_by_row_number(
    rows: DataFrame,
    partition_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)
