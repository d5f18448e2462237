"""Read text files into a DataFrame with line numbers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from footcast.functions.numbers import zero_if_null
from footcast.runtime import broadcast_if_small, materialize, union_by_name


def read_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read each dataset's files as ``line_id``, ``dataset``, ``file_name``, ``line_no`` (1-based) and ``line``.

    Large files are read as parallel splits. IDs are consecutive within a split, so a line number is derived from its
    offset in the split plus the line count of preceding splits. The IDs are materialized to keep them stable.
    ``transform`` runs before materialization and may replace ``line`` with other columns, but must map rows one-to-one.
    """
    file_key = ["dataset", "file_name"]
    raw_df = union_by_name(
        spark.read.text(path).select(
            lit(dataset).alias("dataset"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            col("value").alias("line"),
        )
        for dataset, path in paths.items()
    )
    lines_df = materialize(
        transform(raw_df.withColumn("line_id", monotonically_increasing_id())), "lines"
    )
    preceding_splits = (
        Window.partitionBy(file_key)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = materialize(
        lines_df.groupBy(*file_key, "piece")
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_id"))
        .withColumn(
            "shift",
            zero_if_null(F.sum("lines").over(preceding_splits)) - col("first_id") + 1,
        )
        .drop("lines", "first_id"),
        "line-shifts",
    )
    data_columns = [
        name for name in lines_df.columns if name not in ("line_id", "piece", *file_key)
    ]
    return lines_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), [*file_key, "piece"]
    ).select(
        "line_id",
        *file_key,
        (col("line_id") + col("shift")).alias("line_no"),
        *data_columns,
    )
