"""In-memory and distributed training sets that provide the sums needed for full-batch training.

Under squared error loss, rows with identical inputs are equivalent to one weighted row with their mean label.
``aggregate_examples`` performs this reduction in Spark. For date-based features it leaves one row per day, regardless
of the number of stores. Small datasets are summed in memory. Larger ones stay distributed, and each sum runs as one
Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, var_pop

from footcast.models.network import lists_to_matrix
from footcast.runtime import materialize

MAX_IN_MEMORY_VALUES = 2_000_000


@dataclass(frozen=True, eq=False)
class Examples:
    """In-memory examples, one per row. ``scatter`` is the within-group sum of squares of the aggregated labels."""

    inputs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_arrow(
        cls, batch: pa.RecordBatch | pa.Table, shape: tuple[int, int]
    ) -> Examples:
        values = (
            batch["values"].combine_chunks()
            if isinstance(batch, pa.Table)
            else batch["values"]
        )
        matrix = lists_to_matrix(values, sum(shape) + 2)
        return cls(
            matrix[:, : shape[0]],
            matrix[:, shape[0] : -2],
            matrix[:, -2],
            matrix[:, -1],
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of input features and the number of labels."""
        return self.inputs.shape[1], self.labels.shape[1]

    def map(self, transform: Callable[[Examples], Examples]) -> Examples:
        return transform(self)

    def sum(self, aggregate: Callable[[Examples], np.ndarray]) -> np.ndarray:
        return aggregate(self)


@dataclass(frozen=True)
class DistributedExamples:
    """Examples in a materialized DataFrame. Tasks compute partial sums per batch, which Spark adds element-wise."""

    rows: DataFrame
    shape: tuple[int, int]
    changes: tuple[Callable[[Examples], Examples], ...] = ()

    def map(self, transform: Callable[[Examples], Examples]) -> DistributedExamples:
        return replace(self, changes=(*self.changes, transform))

    def sum(self, aggregate: Callable[[Examples], np.ndarray]) -> np.ndarray:
        shape, transforms = self.shape, self.changes

        def aggregate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                examples = Examples.from_arrow(batch, shape)
                for transform in transforms:
                    examples = transform(examples)
                vector = aggregate(examples)
                yield pa.record_batch(
                    {"position": np.arange(len(vector)), "value": vector}
                )

        partial_sums = self.rows.mapInArrow(
            aggregate_batches, "position bigint, value double"
        )
        totals = (
            partial_sums.groupBy("position")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        return totals.sort_by("position")["value"].to_numpy()


TrainingSet = Examples | DistributedExamples


def aggregate_examples(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``weight``, mean ``label`` and ``scatter`` per key. The keys must uniquely determine the inputs."""
    return df.groupBy(*keys).agg(
        count("*").alias("weight"),
        avg("label").alias("label"),
        (var_pop("label") * count("*")).alias("scatter"),
    )


def training_set(
    condensed: DataFrame, inputs: Sequence[str], num_labels: int | None = None
) -> TrainingSet:
    """Build a training set from aggregated examples. If ``num_labels`` is set, ``label`` is an array of that length."""
    labels = F.array("label") if num_labels is None else col("label")
    shape = (len(inputs), 1 if num_labels is None else num_labels)
    arrays = (F.array(*inputs), labels, F.array("weight", "scatter"))
    df = condensed.select(
        concat(*(array.cast("array<double>") for array in arrays)).alias("values")
    )

    max_rows = MAX_IN_MEMORY_VALUES // (sum(shape) + 2)
    # Cache to avoid recomputation if the dataset turns out to be too large to collect.
    df.persist()
    try:
        head = df.limit(max_rows + 1).toArrow()
        if head.num_rows > max_rows:
            return DistributedExamples(materialize(df, "training-set"), shape)
    finally:
        df.unpersist()
    # Sort the rows so that floating-point sums, and therefore the trained weights, are reproducible.
    return Examples.from_arrow(
        head.take(np.lexsort(Examples.from_arrow(head, shape).inputs.T)), shape
    )
