"""Read TFRecord shards into a DataFrame of records.

A shard can only be scanned sequentially, but scanning is much cheaper than decoding. Large shards are therefore
scanned first and divided into *splits* at record boundaries. Spark distributes the splits evenly, so verification and
decoding use the whole cluster. A split is described by ``shard_path``, ``offset``, ``size``, ``first_record_no`` and
``closes_shard``, which marks the last split of a shard.

The output has one row per record, with ``shard_path``, a 1-based ``record_no``, ``num_bytes``, ``status`` and the
features. Each shard also gets an end-of-shard row, whose ``status`` is the reason reading stopped and whose
``num_bytes`` is the number of unread bytes.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, element_at, lit

from footcast.functions.numbers import total
from footcast.runtime import create_local_dataframe, parallelism
from footcast.sources.tfrecord.framing import (
    BAD_LENGTH,
    CLEAN,
    CUT_OFF,
    verify_records,
    split_records,
)
from footcast.sources.tfrecord.payloads import decode
from footcast.sources.tfrecord.schema import ExampleSchema, Feature

RECORD_KEY = ["shard_path", "record_no"]
GOOD = "good"
BAD_CHECKSUM = "bad_checksum"
BAD_SCHEMA = "bad_schema"
ENDINGS = (CLEAN, BAD_LENGTH, CUT_OFF)
STATUSES = (GOOD, BAD_CHECKSUM, BAD_SCHEMA, *ENDINGS)

# Splitting a file requires reading it twice, so file splits are large. Table contents are already in memory.
MIN_FILE_PIECE_BYTES = 16 * 2**20
MAX_FILE_PIECE_BYTES = 160 * 2**20
TABLE_PIECE_BYTES = 2**20

_BATCH_BYTES = 2**20
_PIECES = "shard_path string, offset bigint, size bigint, first_record_no bigint, closes_shard boolean"

_Row = dict[str, Any]


def read_table_records(shards: DataFrame, schema: ExampleSchema) -> DataFrame:
    """Read records from a DataFrame containing each shard's ``shard_path`` and full ``content``."""
    split_bytes = TABLE_PIECE_BYTES

    def generate_splits(shard: _Row) -> Iterator[_Row]:
        content = shard["content"]
        for split in _split_shard(
            shard["shard_path"], io.BytesIO(content), len(content), split_bytes
        ):
            yield split | {
                "content": content[split["offset"] : split["offset"] + split["size"]]
            }

    splits = _flat_map(
        shards.select("shard_path", "content"),
        generate_splits,
        f"{_PIECES}, content binary",
    )
    return _read_splits(
        splits.hint("rebalance"), lambda split: io.BytesIO(split["content"]), schema
    )


def read_file_records(
    spark: SparkSession,
    sizes: Mapping[str, int],
    open_file: Callable[[str], BinaryIO],
    schema: ExampleSchema,
) -> DataFrame:
    """Read records from the files in ``sizes``, which maps each path to its size in bytes.

    Tasks stream the files with ``open_file``, so only offsets are shuffled. The target split size is the total size
    divided by the core count, clamped to the split size limits. Only files larger than twice that size are split.
    """
    total_bytes = sum(sizes.values())
    num_cores = parallelism(spark)
    split_bytes = min(
        max(total_bytes // num_cores + 1, MIN_FILE_PIECE_BYTES), MAX_FILE_PIECE_BYTES
    )

    def generate_splits(shard: _Row) -> Iterator[_Row]:
        with open_file(shard["shard_path"]) as stream:
            yield from _split_shard(
                shard["shard_path"], stream, shard["size"], split_bytes
            )

    def open_split(split: _Row) -> BinaryIO:
        stream = open_file(split["shard_path"])
        stream.seek(split["offset"])
        return stream

    files = create_local_dataframe(
        spark,
        "shard_path string, size bigint",
        shard_path=list(sizes),
        size=list(sizes.values()),
    )
    is_large = col("size") > 2 * split_bytes
    splits = files.where(~is_large).selectExpr(
        "shard_path",
        "0L AS offset",
        "size",
        "1L AS first_record_no",
        "true AS closes_shard",
    )
    if any(size > 2 * split_bytes for size in sizes.values()):
        splits = splits.unionByName(
            _flat_map(files.where(is_large), generate_splits, _PIECES)
        )
    num_partitions = max(
        min(len(sizes), num_cores), math.ceil(total_bytes / split_bytes), 1
    )
    return _read_splits(splits.repartition(num_partitions), open_split, schema)


def good_records(records: DataFrame) -> DataFrame:
    """Return the key and feature columns of records with valid checksums and no missing features."""
    return records.where(col("status") == GOOD).drop("status", "num_bytes")


def audit_shards(records: DataFrame) -> DataFrame:
    """Return one row per shard with its size, valid and invalid record counts, and end-of-shard status."""
    status = col("status")
    # Aggregate the status by index, since a string aggregate would force a sort-based aggregation.
    ending_index = array_position(lit(list(ENDINGS)), status).cast("int")
    return records.groupBy("shard_path").agg(
        total("num_bytes").alias("num_bytes"),
        count_if(status == GOOD).alias("good_records"),
        count_if(status == BAD_CHECKSUM).alias("bad_checksum"),
        count_if(status == BAD_SCHEMA).alias("bad_schema"),
        element_at(lit(list(ENDINGS)), F.max(ending_index)).alias("ending"),
        total("num_bytes", ending_index > 0).alias("unread_bytes"),
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions that count records and end-of-shard rows by status."""
    return [count_if(col("status") == name).alias(name) for name in STATUSES]


def count_statuses(records: DataFrame) -> dict[str, int]:
    """Compute ``status_counts`` as a dict.

    The good record count is derived from the end-of-shard rows, so it is correct even if good records were filtered out.
    """
    records_read = total(col("record_no") - 1, col("status").isin(*ENDINGS))
    counts = records.agg(*status_counts(), records_read.alias("read")).first().asDict()
    counts[GOOD] = counts.pop("read") - counts[BAD_CHECKSUM] - counts[BAD_SCHEMA]
    return counts


def _split_shard(
    path: str, stream: BinaryIO, size: int, split_bytes: int
) -> Iterator[_Row]:
    """Yield a shard's splits. Scanning stops once the remainder fits in one split, so small shards skip the scan."""
    split = {
        "shard_path": path,
        "offset": 0,
        "size": 0,
        "first_record_no": 1,
        "closes_shard": False,
    }
    for record_no, (_, num_bytes, end_status) in enumerate(
        split_records(stream, size), start=1
    ):
        if end_status or size - split["offset"] <= split_bytes:
            break
        split["size"] += num_bytes
        if split["size"] >= split_bytes:
            yield split
            split = split | {
                "offset": split["offset"] + split["size"],
                "size": 0,
                "first_record_no": record_no + 1,
            }
    yield split | {"size": size - split["offset"], "closes_shard": True}


def _read_splits(
    splits: DataFrame, open_split: Callable[[_Row], BinaryIO], schema: ExampleSchema
) -> DataFrame:
    features = schema.features

    def scan_split(split: _Row) -> Iterator[tuple]:
        with open_split(split) as stream:
            records = enumerate(
                split_records(stream, split["size"]), split["first_record_no"]
            )
            for record_no, (body, num_bytes, end_status) in records:
                if not end_status or split["closes_shard"]:
                    yield split["shard_path"], record_no, num_bytes, end_status, body

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record for split in _rows(batches) for record in scan_split(split)
        ):
            buffer.append(record)
            buffered_bytes += record[2]
            if buffered_bytes >= _BATCH_BYTES:
                yield _verify_and_decode(buffer, features)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _verify_and_decode(buffer, features)

    output_schema = f"shard_path string, record_no bigint, num_bytes bigint, status string, {schema.ddl}"
    return splits.mapInArrow(read_partition, output_schema)


def _verify_and_decode(
    records: list[tuple], features: tuple[Feature, ...]
) -> pa.RecordBatch:
    paths, record_numbers, sizes, end_statuses, bodies = zip(*records)
    payloads, checksum_ok = verify_records(pa.array(bodies, pa.binary()))
    values = decode(payloads, features)
    has_all_features = reduce(pc.and_, (column.is_valid() for column in values))
    record_status = pc.if_else(
        checksum_ok, pc.if_else(has_all_features, GOOD, BAD_SCHEMA), BAD_CHECKSUM
    )
    status = pc.coalesce(pa.array(end_statuses, pa.string()), record_status)
    columns = {
        "shard_path": paths,
        "record_no": record_numbers,
        "num_bytes": sizes,
        "status": status,
    }
    return pa.record_batch(
        columns | {feature.column: column for feature, column in zip(features, values)}
    )


def _flat_map(
    shards: DataFrame, split_fn: Callable[[_Row], Iterable[_Row]], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [split for shard in _rows([batch]) for split in split_fn(shard)]
            )

    return shards.mapInArrow(map_partition, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_Row]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
