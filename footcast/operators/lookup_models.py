"""Evaluation of feature encodings with a baseline model that predicts the mean training label for each code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
)

from footcast.functions.numbers import total
from footcast.runtime import create_local_dataframe


def compare_encodings(
    examples: DataFrame,
    encodings: Mapping[str, Sequence[str]],
    is_train: Column,
    fallback: float,
) -> DataFrame:
    """Return each encoding's test MSE on ``label``. ``encodings`` maps each encoding name to its integer columns.

    Test rows with a code unseen in training are predicted as ``fallback``. Test rows that share a code get the same
    prediction, so their squared error can be derived from their count, sum and sum of squares. This takes a single
    scan of the examples and avoids joining predictions back to them.
    """
    label = col("label")
    aggs = {
        "train_rows": count_if(is_train),
        "train_sum": total(label, is_train),
        "test_rows": count_if(~is_train),
        "test_sum": total(label, ~is_train),
        "test_squares": total(label * label, ~is_train),
    }
    code_cols = list(
        dict.fromkeys(name for cols in encodings.values() for name in cols)
    )
    code_map = create_map(
        *(
            expr
            for name, cols in encodings.items()
            for expr in (lit(name), array(*cols))
        )
    )
    code_stats = (
        examples.groupBy(code_cols)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(explode(code_map).alias("encoding", "code"), *aggs)
        .groupBy("encoding", "code")
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )
    y_pred = coalesce(try_divide("train_sum", "train_rows"), lit(fallback))
    squared_error = (
        col("test_squares")
        - 2 * y_pred * col("test_sum")
        + col("test_rows") * y_pred * y_pred
    )
    all_encodings = create_local_dataframe(
        examples.sparkSession, "encoding string", encoding=list(encodings)
    )
    return (
        code_stats.unionByName(all_encodings, allowMissingColumns=True)
        .groupBy("encoding")
        .agg(
            count_if(col("train_rows") > 0).alias("train_codes"),
            total("test_rows").alias("test_rows"),
            total("test_rows", col("train_rows") == 0).alias("unseen_rows"),
            try_divide(F.sum(squared_error), F.sum("test_rows")).alias("test_mse"),
        )
    )
