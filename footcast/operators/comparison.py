"""Compare actual counts with predictions from a baseline and an evaluation model.

A cell is evaluable if its POI is live and open and the evaluation model has a non-imputed prediction for it. This is a
filter on the sparse facts, so neither comparison builds the dense grid. Both expect one row per cell with
``prediction_baseline``, ``prediction_evaluation``, and the POI's schedule and ``go_live_dt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from footcast.functions.numbers import total, zero_if_null
from footcast.functions.opening import in_regular_hours, is_live, is_open
from footcast.keys import PEER_KEY
from footcast.operators.imputation import impute_prediction, peer_mean, prediction_type

PREDICTION_COLUMNS = ["prediction_baseline", "prediction_evaluation"]
PREDICTION_TYPE_COLUMNS = ["prediction_type_baseline", "prediction_type_evaluation"]


def model_columns(baseline_model: str, evaluation_model: str) -> dict[str, str]:
    """Map each of the ``PREDICTION_COLUMNS`` to its model name."""
    return dict(zip(PREDICTION_COLUMNS, (baseline_model, evaluation_model)))


def is_evaluable() -> Column:
    return col("prediction_evaluation").isNotNull() & is_live() & is_open()


def compare_cells(cells: DataFrame, baseline_peer_means: DataFrame) -> DataFrame:
    """Return evaluable cells with their prediction types, imputing missing baseline values from peer means."""
    return (
        cells.where(is_evaluable())
        .join(baseline_peer_means, PEER_KEY, "left")
        .withColumns({"is_special_dt": lit(0), "is_open": lit(1)})
        .withColumns(
            {
                "prediction_type_baseline": prediction_type("prediction_baseline"),
                "prediction_type_evaluation": prediction_type("prediction_evaluation"),
                "prediction_baseline": impute_prediction("prediction_baseline"),
            }
        )
    )


def aggregate_comparison_totals(cells: DataFrame, key: Column) -> DataFrame:
    """Compute totals equivalent to summing the output of ``compare_cells`` by ``key``, a date-based expression.

    All missing values in a peer group get the same imputed value, so a single pass multiplies their count by the peer
    mean instead of joining the means back to the cells. Actual counts are summed if ``num_tracking`` is present.
    """
    evaluable = col("evaluable")
    baseline = col("prediction_baseline")
    sum_cols = [
        name
        for name in ("num_tracking", "prediction_evaluation")
        if name in cells.columns
    ]
    fill_value = zero_if_null(peer_mean(when(in_regular_hours(), baseline)))
    return (
        cells.withColumn("evaluable", is_evaluable())
        .where(evaluable | baseline.isNotNull())
        .groupBy(PEER_KEY)
        .agg(
            *(F.sum(when(evaluable, col(name))).alias(name) for name in sum_cols),
            (
                total(baseline, evaluable)
                + count_if(evaluable & baseline.isNull()) * fill_value
            ).alias("baseline"),
        )
        .where(col("prediction_evaluation").isNotNull())
        .groupBy(key)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.sum("baseline").alias("prediction_baseline"),
        )
    )
