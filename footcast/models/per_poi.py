"""Fit one small model per POI, for any number of POIs, in a single distributed pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, element_at, expr

from footcast.keys import POI_DAY_KEY, POI_KEY
from footcast.models.network import Network, lists_to_matrix, matrix_to_lists
from footcast.models.training import fit, solve_output_layer
from footcast.models.training_set import Examples
from footcast.runtime import repartition_by_key


def forecast_each_store(
    store_days: DataFrame,
    input_cols: Sequence[str],
    min_train_days: int,
    hidden_units: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Train a network per store on its ``is_train`` days and predict ``customers`` for the remaining days.

    Each task loads one store at a time, with at most one row per day. Stores with fewer than ``min_train_days``
    training days are skipped.
    """
    passthrough_cols = [*POI_DAY_KEY, "customers"]

    def fit_predict(store: pa.Table) -> pa.Table:
        store = store.sort_by("calendar_dt")
        is_train = store["is_train"].to_numpy()
        if is_train.sum() < min_train_days or is_train.all():
            return (
                store.select(passthrough_cols)
                .slice(0, 0)
                .append_column("prediction", pa.array([], pa.float64()))
            )
        features = np.column_stack([store[name] for name in input_cols])
        labels = store["customers"].to_numpy()[is_train, None].astype(float)
        train_data = Examples(
            features[is_train], labels, np.ones(len(labels)), np.zeros(len(labels))
        )
        network, _ = fit(train_data, [hidden_units], epochs, seed)
        predictions = network.activations(features[~is_train])[-1][:, 0]
        return (
            store.filter(~is_train)
            .select(passthrough_cols)
            .append_column("prediction", pa.array(predictions))
        )

    schema = f"{store_days.select(passthrough_cols).schema.toDDL()}, prediction double"
    partitioned_df = repartition_by_key(
        store_days.select(*passthrough_cols, "is_train", *input_cols), *POI_KEY
    )
    return partitioned_df.groupBy(POI_KEY).applyInArrow(fit_predict, schema)


def refit_each_poi(
    examples: DataFrame,
    hidden_cols: Sequence[str],
    label_col: str,
    network: Network,
    penalty: float,
) -> DataFrame:
    """Refit the output layer per POI, with an L2 ``penalty`` on deviations from the network's current weights.

    ``hidden_cols`` holds the frozen layer's activations. Spark aggregates their cross-products per POI, and the
    resulting normal equations are solved in batches of POIs.
    """
    if penalty <= 0:
        raise ValueError(
            f"without a positive penalty the best layer is not unique, got {penalty}"
        )
    terms = [*hidden_cols, "1D", f"CAST({label_col} AS DOUBLE)"]
    triu = np.triu_indices(len(terms))
    cross_products = expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(*triu))})"
    )

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        matrices = np.empty((len(sums), len(terms), len(terms)))
        matrices[:, triu[0], triu[1]] = matrices[:, triu[1], triu[0]] = lists_to_matrix(
            sums, len(triu[0])
        )
        layers = solve_output_layer(
            matrices[:, :-1, :-1], matrices[:, :-1, -1:], network.layers[-1], penalty
        )
        return matrix_to_lists(layers[:, :, 0])

    return (
        examples.groupBy(POI_KEY)
        .agg(count("*").alias("num_examples"), cross_products.alias("sums"))
        .withColumn("layer", solve("sums"))
        .select(
            *POI_KEY,
            "num_examples",
            element_at("layer", -1).alias("bias"),
            F.slice("layer", 1, len(hidden_cols)).alias("weights"),
        )
    )
