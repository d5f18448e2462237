"""A small regression network: ReLU hidden layers and a linear output layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from footcast.sources.storage import Storage

# Beyond this many weights the generated code gets too long for the JVM to compile well.
MAX_INLINED_WEIGHTS = 120


@dataclass(frozen=True, eq=False)
class Network:
    """A feedforward network. Each layer is a matrix of shape (inputs + 1, units), with the biases in the last row."""

    layers: tuple[np.ndarray, ...]

    @classmethod
    def random(cls, layer_sizes: Sequence[int], seed: int) -> Network:
        """Initialise a network with random weights. ``layer_sizes`` includes the input and output layers."""
        rng = np.random.default_rng(seed)
        shapes = (
            (num_inputs + 1, num_units)
            for num_inputs, num_units in pairwise(layer_sizes)
        )
        return cls(tuple(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes))

    @classmethod
    def sinusoidal(cls, inputs: int, units: int) -> Network:
        """Initialise weights deterministically: sin(i*j) from input i to unit j, and cos(j) from j to the output."""
        i = np.arange(1, inputs + 1)
        j = np.arange(1, units + 1)
        return cls(
            (
                np.vstack([np.sin(np.outer(i, j)), np.full(units, 0.1)]),
                np.append(np.cos(j), 1.0)[:, None],
            )
        )

    @classmethod
    def from_lists(cls, layers: Sequence) -> Network:
        return cls(tuple(np.array(layer, float) for layer in layers))

    def to_lists(self) -> list:
        return [layer.tolist() for layer in self.layers]

    @classmethod
    def load(cls, storage: Storage, folder: str, name: str) -> Network:
        return cls.from_lists(storage.read_json(f"{folder}/models/{name}.json"))

    def save(self, storage: Storage, folder: str, name: str) -> None:
        storage.write_json(f"{folder}/models/{name}.json", self.to_lists())

    @property
    def weights(self) -> np.ndarray:
        """All weights and biases flattened into one vector, in layer order."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def with_weights(self, weights: np.ndarray) -> Network:
        layers = []
        for layer in self.layers:
            layers.append(weights[: layer.size].reshape(layer.shape))
            weights = weights[layer.size :]
        return Network(tuple(layers))

    def with_output_layer(self, layer: np.ndarray) -> Network:
        return Network((*self.layers[:-1], layer))

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on one row per example. Return the inputs, each hidden activation and the outputs."""
        values = [inputs]
        for layer in self.layers[:-1]:
            values.append(np.maximum(values[-1] @ layer[:-1] + layer[-1], 0))
        return [*values, values[-1] @ self.layers[-1][:-1] + self.layers[-1][-1]]

    def with_hidden(
        self, df: DataFrame, input_cols: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Add a column per unit of the last hidden layer. Return the DataFrame and the new column names."""
        columns, names = df.columns, [f"input_{i}" for i in range(len(input_cols))]
        # Null inputs become NaN and propagate to the output. This also avoids a null check per weight in codegen.
        df = df.selectExpr(
            "*",
            *(
                f"{_nan_if_null(column)} AS {alias}"
                for column, alias in zip(input_cols, names)
            ),
        )
        for depth, layer in enumerate(self.layers[:-1]):
            sum_exprs = _weighted_sums(layer, names)
            names = [f"hidden_{depth}_{unit}" for unit in range(len(sum_exprs))]
            df = df.select(
                *columns,
                *(
                    expr(f"greatest({sql}, 0D) AS {name}")
                    for sql, name in zip(sum_exprs, names)
                ),
            )
        return df, names

    def score_all(
        self, df: DataFrame, input_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add an array column of all network outputs, which are NaN if any input is null.

        Small networks use native column expressions and larger ones use an Arrow UDF, with the same results.
        """
        if self.weights.size <= MAX_INLINED_WEIGHTS:
            hidden_df, names = self.with_hidden(df, input_cols)
            outputs = expr(
                f"array({', '.join(_weighted_sums(self.layers[-1], names))})"
            ).cast("array<double>")
            return hidden_df.select(*df.columns, outputs.alias(output_col))

        @arrow_udf("array<double>")
        def predict(features: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self.activations(lists_to_matrix(features, len(input_cols)))[-1]
            )

        return df.withColumn(
            output_col,
            predict(expr(f"array({', '.join(map(_nan_if_null, input_cols))})")),
        )

    def score(
        self, df: DataFrame, input_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a scalar prediction column for a single-output network."""
        return self.score_all(df, input_cols, output_col).withColumn(
            output_col, col(output_col)[0]
        )


def lists_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _nan_if_null(column: str) -> str:
    return f"coalesce(double(`{column}`), double('NaN'))"


def _weighted_sums(layer: np.ndarray, columns: Sequence[str]) -> list[str]:
    """Build a SQL expression for each unit's weighted input sum plus bias."""
    return [
        " + ".join(
            [
                f"{bias!r}D",
                *(
                    f"{weight!r}D * `{name}`"
                    for weight, name in zip(weights, columns, strict=True)
                ),
            ]
        )
        for *weights, bias in layer.T.tolist()
    ]
