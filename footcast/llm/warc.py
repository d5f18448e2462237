"""Read and write WARC files as DataFrames. Each record has a raw ``header`` string and a content ``block``."""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
)

from footcast.llm.tasks import Batches, get_task_filesystem
from footcast.runtime import save_table, repartition_for_compute

LINE_END = "\r\n"

# Conventional extensions for metadata (WAT) and plain text (WET); all other records go to ".warc.gz".
SUFFIXES = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}

_INDEX = "index"
_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**20
_LENGTH_FIELD = r"(?imd)^Content-Length:.*\n?"
_LENGTH = re.compile(rb"(?im)^Content-Length:\s*(\d{1,18})\s*$")
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "header": pa.string(), "block": pa.binary()}
)


def field(header: Column, name: str) -> Column:
    """Extract the first value of a header field by case-insensitive name, or null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def build_header(fields: dict[str, Column | str]) -> Column:
    """Build a header from the non-null fields, replacing line breaks in values with spaces."""
    lines = [
        concat(lit(f"{name}: "), _replace_line_breaks(lit(value)), lit(LINE_END))
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def digest(content: Column) -> Column:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    chunks = [
        lpad(conv(substring(sha1(content), start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    base32 = translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return concat(lit("sha1:"), base32)


def record_id(name: Column) -> Column:
    """Generate a name-based UUID, so that record IDs are deterministic across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = 2**30
) -> DataFrame:
    """Write each record as a gzip member and return the index of ``file`` names.

    ``output_dir`` must not already contain an index. ``Content-Length`` is computed from the block, and a null header
    or block is treated as empty. Each task attempt writes to unique file names, and only files listed in the index
    are considered committed.
    """
    filesystem = get_task_filesystem(records.sparkSession, output_dir)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            streams: dict[str, pa.NativeFile] = {}
            for batch in batches:
                for warc_type, header, block in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    if (suffix := SUFFIXES.get(warc_type, "warc.gz")) not in streams:
                        path = f"records/{uuid.uuid4().hex}.{suffix}"
                        filesystem.create_dir("records")
                        streams[suffix] = stack.enter_context(
                            filesystem.open_output_stream(path, None, _BATCH_BYTES)
                        )
                        yield pa.record_batch({"file": [path]})
                    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
                        header,
                        len(block),
                        block,
                    )
                    streams[suffix].write(zlib.compress(record, 1, wbits=31))
                    if streams[suffix].tell() >= file_bytes:
                        streams.pop(suffix).close()

    header = regexp_replace(coalesce("header", lit("")), _LENGTH_FIELD, "")
    header = concat(nullif(btrim(header, lit(LINE_END)), lit("")), lit(LINE_END))
    normalized = records.select(
        field(col("header"), "WARC-Type").alias("kind"),
        coalesce(header.cast("binary"), lit(b"")).alias("header"),
        coalesce("block", lit(b"")).alias("block"),
    )
    return save_table(
        normalized.mapInArrow(write_partition, "file string"), f"{output_dir}/{_INDEX}"
    )


def read_warc(
    spark: SparkSession, input_dir: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``header`` and ``block`` columns.

    Paths come from the directory's index, or from the ``file`` column of ``manifest``, relative to ``input_dir`` as in
    published crawl listings. Each file is streamed by a single task. A corrupt or truncated file fails the job with
    an error that names the file.
    """
    filesystem = get_task_filesystem(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            with io.BufferedReader(
                filesystem.open_input_stream(path, None), _BATCH_BYTES
            ) as raw:
                is_gzip = raw.peek(2)[:2] == b"\x1f\x8b"
                stream = (
                    io.BufferedReader(
                        pa.CompressedInputStream(raw, "gzip"), _BATCH_BYTES
                    )
                    if is_gzip
                    else raw
                )
                try:
                    yield from _read_record_batches(path, stream)
                except (ValueError, OSError) as error:
                    raise ValueError(
                        f"{path} is damaged or cannot be read: {error}"
                    ) from error

    manifest = (
        spark.read.schema("file string").parquet(f"{input_dir}/{_INDEX}")
        if manifest is None
        else manifest
    )
    return repartition_for_compute(manifest.select("file").dropna(), "file").mapInArrow(
        read_partition, "file string, header string, block binary"
    )


def _replace_line_breaks(value: Column) -> Column:
    """Replace CR and LF with spaces.

    Uses ``replace``, which scans bytes, because ``translate`` allocates and looks up a string for every character.
    """
    return replace(
        replace(value.cast("string"), lit("\r"), lit(" ")), lit("\n"), lit(" ")
    )


def _read_record_batches(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        header = b""
        while (line := stream.readline(_MAX_HEADER_BYTES)).strip(b"\r\n"):
            header += line
        if not (length := _LENGTH.search(header)) or len(
            block := stream.read(int(length[1]))
        ) < int(length[1]):
            raise ValueError("a record has no length or is cut off")
        rows.append(
            {"file": path, "header": header.decode(errors="replace"), "block": block}
        )
        if (batch_bytes := batch_bytes + len(header) + len(block)) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
