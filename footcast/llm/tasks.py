"""Spark task utilities for broadcasting models, aggregating arrays and accessing files."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from footcast.runtime import releasing_shuffles
from footcast.sources.storage import Storage

T = TypeVar("T")

Batches = Iterable[pa.RecordBatch]

_MIN_BLOCK_VALUES = 128
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


class WorkerCachedBroadcast(Generic[T]):
    """A broadcast object of bounded size that is built once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache.pop("recipe"))()
        return cache["built"]

    def close(self) -> None:
        """Destroy the broadcast without waiting for garbage collection. Tasks cannot use it afterwards."""
        self._slot.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes, for rows that contain whole documents.

    Spark's defaults allow 64 MB batches, and a task holds several copies of each, mostly off-heap.
    """
    original_conf = {key: spark.conf.get(key) for key in _SMALL_BATCHES}
    try:
        for key, value in _SMALL_BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def releasing_memory(
    step: Callable[[Batches], Batches],
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Wrap ``step`` to release unused memory when it finishes, so the worker does not retain it in later stages."""

    def wrapper(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        _release_unused_memory()

    return wrapper


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    like: np.ndarray,
) -> np.ndarray:
    """Compute one array per partition, with the shape and dtype of ``like``, and return their element-wise sum.

    Arrays are summed in blocks on the executors, so the driver collects only the total regardless of partition count.
    """
    dtype = like.dtype
    schema = "block bigint, values binary"
    # Aim for about two blocks per reduce task, so its input size does not grow with the cluster.
    block_size = max(
        like.size
        // (2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        _MIN_BLOCK_VALUES,
    )

    def serialize_blocks(
        blocks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for start, values in blocks:
            if values.any():
                yield pa.record_batch(
                    {
                        "block": [start],
                        "values": [values.astype(dtype, copy=False).tobytes()],
                    }
                )

    def compute_partial_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        values = aggregate_partition(batches).ravel()
        return serialize_blocks(
            (start, values[start : start + block_size])
            for start in range(0, len(values), block_size)
        )

    def sum_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[start] += np.frombuffer(values.as_buffer(), dtype).astype(
                    np.float64
                )
        return serialize_blocks(sums.items())

    with releasing_shuffles(df.sparkSession):
        blocks = (
            df.mapInArrow(compute_partial_blocks, schema)
            .repartition("block")
            .mapInArrow(sum_blocks, schema)
            .toArrow()
        )
    total = np.zeros(like.size, dtype)
    for i, start in enumerate(blocks["block"].to_pylist()):
        total[start : start + block_size] = np.frombuffer(
            blocks["values"][i].as_buffer(), dtype
        )
    del blocks
    _release_unused_memory()
    return total.reshape(like.shape)


def get_task_filesystem(spark: SparkSession, folder: str) -> fs.FileSystem:
    """Return a filesystem rooted at ``folder`` (shared mount, HDFS, S3 or GCS) that tasks can access directly."""
    filesystem, root = fs.FileSystem.from_uri(
        Storage(spark).uri(folder).replace("s3a://", "s3://", 1)
    )
    return fs.SubTreeFileSystem(root, filesystem)


def _release_unused_memory() -> None:
    """Release unused memory to the OS from Arrow's default pool and from the system allocator, which NumPy uses."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
