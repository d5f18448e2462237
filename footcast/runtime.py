"""Utilities for running jobs safely on a cluster: shared directories, size checks and balanced partitioning."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footcast.sources.storage import STATIC_OVERWRITE_OPTIONS, Storage

logger = logging.getLogger(__name__)

T = TypeVar("T")

MAX_BROADCAST_ROWS = 1_000_000
MAX_LOOKUP_BYTES = 2**19
MAX_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_WRITER = 250_000
MAX_CONCURRENT_JOBS = 4

# Optional. PySpark records a call site for every expression, which doubles the time it takes to build a plan.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_scratch_scope: ContextVar[ScratchSpace | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footcast-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """Generate a unique default output path for a job, and log it so the output can be found."""
    output_dir = f"{shared_folder(spark)}/footcast/{purpose}-{uuid.uuid4().hex}"
    logger.info("writing %s to %s", purpose, output_dir)
    return output_dir


def save_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and return the stored table."""
    df.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
        path, mode=mode, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a temporary table in the shared directory so it is computed only once.

    The table survives executor loss. It is deleted by an enclosing ``releasing_tables``, or on application exit.
    """
    if scratch := _scratch_scope.get():
        return scratch.table(df, purpose, partition_by)
    scratch_dir = Storage(df.sparkSession).new_scratch_folder(
        f"{shared_folder(df.sparkSession)}/footcast", purpose
    )
    return save_table(df, scratch_dir, mode="append", partition_by=partition_by)


class ScratchSpace(ExitStack):
    """Context manager that stores intermediate tables like ``materialize`` and deletes them on exit."""

    def folder(self, spark: SparkSession, purpose: str) -> str:
        return self.enter_context(
            Storage(spark).temporary_folder(f"{shared_folder(spark)}/footcast", purpose)
        )

    def table(
        self, df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return save_table(
            df,
            self.folder(df.sparkSession, purpose),
            mode="append",
            partition_by=partition_by,
        )


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this context. Results must be saved elsewhere."""
    with ScratchSpace() as scratch:
        token = _scratch_scope.set(scratch)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, including those of executors not yet registered."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local_mode(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the partition count for an in-memory operation so rows per task stay bounded as the data grows."""
    return max(parallelism(spark), -(-num_rows // MAX_ROWS_PER_TASK))


def repartition_for_compute(df: DataFrame, *keys: str, num_rows: int = 0) -> DataFrame:
    """Repartition across the whole cluster before an operation that is expensive per row or explodes rows.

    Spark sizes tasks by input bytes, so it would otherwise run such an operation in too few tasks. The keys are
    hashed first because Spark would skip the shuffle if the data had just been grouped by the same keys.
    """
    return repartition_by_key(df, xxhash64(*keys), num_rows=num_rows)


def repartition_by_key(
    df: DataFrame, *keys: str | Column, num_rows: int = 0
) -> DataFrame:
    """Repartition like ``repartition_for_compute``, but let a join or aggregation on ``keys`` reuse the shuffle.

    ``num_rows`` is the number of rows that operation holds in memory across all tasks; see ``estimate_num_partitions``.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, num_rows), *keys)


def coalesce_for_write(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce partitions, without a shuffle, to avoid writing small files when there are few rows."""
    return df.coalesce(max_rows // MIN_ROWS_PER_WRITER + 1)


def fits_broadcast(max_rows: int) -> bool:
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if the upper bound on its row count allows it; otherwise hint a shuffle join."""
    return broadcast(df) if fits_broadcast(max_rows) else hint_shuffle_join(df)


def broadcast_lookup_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a stored lookup table (e.g. groups) if its files are small; otherwise let Spark plan the join.

    Lookup tables have so few distinct join keys that shuffling the fact table by them would cause skew.
    """
    files = lookup_df.inputFiles()
    storage = Storage(lookup_df.sparkSession)
    cumulative_sizes = accumulate(storage.size(unquote(path)) for path in files)
    return (
        broadcast(lookup_df)
        if files and all(size <= MAX_LOOKUP_BYTES for size in cumulative_sizes)
        else lookup_df
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark greatly underestimates the size of generated or highly compressed data."""
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def get_observed_metrics(
    observation: Observation, defaults: dict[str, T]
) -> dict[str, T]:
    """Return a completed action's observed metrics, or ``defaults`` if Spark pruned the observed plan node as empty."""
    try:
        return observation.get or defaults
    except Py4JJavaError:
        return defaults


def create_local_dataframe(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create an empty or small DataFrame (e.g. loss per epoch) that can be evaluated without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.table(
        columns or dict.fromkeys(spark_schema.names, ()),
        schema=to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
