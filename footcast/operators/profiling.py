"""Column-level profiling for any DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count_if,
    isnull,
    lit,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from footcast.functions.numbers import total
from footcast.runtime import create_local_dataframe

WHOLE = "whole"
REAL = "real"
OTHER = "other"
EMPTY = "empty"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``kind``, its row, null and exact distinct counts, and its min, max and mean if numeric.

    Value counts for all columns are computed in a single pass, so only distinct values are shuffled.
    """
    kinds = [_classify_data_type(field.dataType) for field in df.schema]
    renamed_df = df.toDF(*(f"column_{idx}" for idx in range(len(kinds))))
    null_str = lit(None).cast("string")
    null_num = lit(None).cast("double")
    # Compare integers as strings, because casting large values to double loses precision.
    stack_rows = [
        (
            lit(idx),
            null_str if kind == REAL else col.cast("string"),
            null_num if kind == OTHER else col.cast("double"),
        )
        for idx, (col, kind) in enumerate(zip(map(F.col, renamed_df.columns), kinds))
    ]
    stacked = stack(lit(len(stack_rows)), *(expr for row in stack_rows for expr in row))
    all_positions = create_local_dataframe(
        df.sparkSession, "position int", position=range(len(kinds))
    )
    is_null = isnull("text") & isnull("number")
    position = F.col("position")
    return (
        renamed_df.select(stacked.alias("position", "text", "number"))
        .groupBy("position", "text", "number")
        .count()
        .unionByName(all_positions, allowMissingColumns=True)
        .groupBy(position)
        .agg(
            lit(df.columns)[position].alias("column_name"),
            when(bool_and(is_null), EMPTY)
            .otherwise(lit(kinds)[position])
            .alias("kind"),
            total("count").alias("num_rows"),
            total("count", is_null).alias("num_nulls"),
            count_if(~is_null).alias("num_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            try_divide(
                F.sum(F.col("number") * F.col("count")), total("count", ~is_null)
            ).alias("mean_value"),
        )
        .drop("position")
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return WHOLE
    return REAL if isinstance(data_type, NumericType) else OTHER
