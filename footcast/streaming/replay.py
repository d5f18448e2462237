"""Replay a stored table through a streaming job, for example to backfill the job's output tables."""

from __future__ import annotations

import math
import time
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from footcast.sources.dated_table import DAILY_BLOCKS, DateBlocks
from footcast.sources.storage import SETTINGS_FILE, STATIC_OVERWRITE_OPTIONS, Storage
from footcast.sources.warehouse import SCHEMAS, Warehouse

MAX_BATCH_BYTES = 64 * 2**30
MIN_BYTES_FOR_DAILY_BLOCKS = 256 * 2**20

_FILES_PER_BATCH = 4


def replay(
    tables: Warehouse,
    name: str,
    work_dir: str,
    batches: int,
    where: Column | None = None,
) -> DataFrame:
    """Read a table as a stream of approximately ``batches`` micro-batches, optionally filtered by ``where``.

    Batches consist of whole files, and large tables use more batches to keep each within ``MAX_BATCH_BYTES``.
    A table stored as a directory is streamed in place, and files added later are picked up by the next run.
    A single-file table is first split into multiple files under ``work_dir``, which later runs reuse.
    """
    if batches < 1:
        raise ValueError(f"a stream needs at least one batch, got {batches}")
    spark = tables.spark
    where = lit(True) if where is None else where
    storage = Storage(spark)
    source_path = tables.path(name)
    size_bytes = storage.size(source_path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if storage.is_folder(source_path):
        num_files = max(len(tables[name].inputFiles()), 1)
    else:
        source_path = f"{work_dir}/replayed_{name}"
        if not storage.is_finished(source_path):
            target_num_files = (
                max(batches, math.ceil(size_bytes / MAX_BATCH_BYTES)) * _FILES_PER_BATCH
            )
            _split_into_files(tables[name].where(where), source_path, target_num_files)
        num_files = len(storage.names(source_path))
    if size_bytes > MAX_BATCH_BYTES:
        reader = reader.option(
            "maxBytesPerTrigger", min(MAX_BATCH_BYTES, math.ceil(size_bytes / batches))
        )
    else:
        reader = reader.option("maxFilesPerTrigger", math.ceil(num_files / batches))
    # By default Spark ignores files over a week older than the newest one, but late data must never be dropped here.
    return reader.option("maxFileAge", "36500d").parquet(source_path).where(where)


def choose_output_partitioning(
    tables: Warehouse, name: str, output_dir: str, block_days: int | None
) -> DateBlocks:
    """Choose the output date partitioning: ``block_days`` if given, else the previous run's setting, else daily.

    Small source tables default to four-week partitions, since daily files would be only a few kilobytes each.
    """
    storage = Storage(tables.spark)
    if days := block_days or storage.read_json(
        f"{output_dir}/{SETTINGS_FILE}", default={}
    ).get("block_days"):
        return DateBlocks(days)
    return (
        DAILY_BLOCKS
        if storage.size(tables.path(name)) >= MIN_BYTES_FOR_DAILY_BLOCKS
        else DateBlocks()
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _split_into_files(df: DataFrame, output_dir: str, num_files: int) -> None:
    """Split rows into files, setting modification times to preserve arrival order, as streams read the oldest first."""
    rows_per_file = math.ceil(df.count() / num_files)
    df.write.options(
        maxRecordsPerFile=rows_per_file, **STATIC_OVERWRITE_OPTIONS
    ).parquet(output_dir, mode="overwrite")
    storage = Storage(df.sparkSession)
    now = time.time()
    for age_seconds, file_name in enumerate(reversed(storage.names(output_dir))):
        storage.set_modified(f"{output_dir}/{file_name}", now - age_seconds)
