"""Derive a metadata (WAT) record and a plain-text conversion (WET) record from each response in a crawl."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footcast.llm.tasks import Batches
from footcast.llm.warc import (
    digest,
    field,
    build_header,
    read_warc,
    record_id,
    write_warc,
)
from footcast.llm.web_pages import RESPONSE_SCHEMA, parse_response
from footcast.runtime import new_output_dir

# Header fields copied from a response to both derivatives, mapped from source name to derivative name.
INHERITED_FIELDS = {
    "WARC-Record-ID": "WARC-Refers-To",
    "WARC-Target-URI": "WARC-Target-URI",
    "WARC-Date": "WARC-Date",
    "WARC-Block-Digest": "WARC-Source-Block-Digest",
    "WARC-Payload-Digest": "WARC-Source-Payload-Digest",
}

_RESPONSES_PER_BATCH = 512


def derive_records(records: DataFrame) -> DataFrame:
    """Return the ``header`` and ``block`` of the metadata and conversion records for each response.

    Both reference the response's ID and copy its URI, date and digests, omitting missing fields. The metadata is JSON
    containing all WARC and HTTP headers in order, the computed payload digest, the page title and links, and the
    conversion record ID. Responses without text (images, undecodable content or null blocks) produce only metadata.

    Other record types and null headers are skipped. IDs are deterministic, so duplicate responses produce identical
    records. Extra columns are ignored, and empty input produces no records.
    """
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                parsed_rows = [
                    parse_response(block or b"") for block in chunk["block"].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(
                    parsed_rows, arrow_schema
                ).append_column("source", chunk["header"])

    responses = records.select("header", "block").where(
        lower(field(col("header"), "WARC-Type")) == "response"
    )
    source_header = col("source")
    text = col("text")
    parsed = responses.mapInArrow(
        parse_partition, f"{RESPONSE_SCHEMA}, source string"
    ).withColumns(
        {
            "inherited": build_header(
                {
                    new: field(source_header, old)
                    for old, new in INHERITED_FIELDS.items()
                }
            ),
            "conversion_id": when(text.isNotNull(), _derived_id("conversion")),
        }
    )
    derivative_structs = array(
        _build_derivative_struct(
            "metadata", _derived_id("metadata"), "application/json", _metadata()
        ),
        _build_derivative_struct(
            "conversion", col("conversion_id"), "text/plain; charset=utf-8", text
        ),
    )
    block = col("block")
    identity_header = build_header(
        {"WARC-Type": col("kind"), "WARC-Record-ID": col("id")}
    )
    content_header = build_header(
        {
            "WARC-Block-Digest": digest(block),
            "Content-Type": col("media"),
            "Content-Length": length(block),
        }
    )
    derived = parsed.select("inherited", inline(derivative_structs)).where(
        block.isNotNull()
    )
    return derived.select(
        concat(identity_header, "inherited", content_header).alias("header"), block
    )


def build_derivatives(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the derivatives as WARC files, then read them back and flag whether each block digest matches."""
    spark = records.sparkSession
    warc_dir = output_dir or new_output_dir(spark, "warc-derivatives")
    write_warc(derive_records(records), warc_dir)
    header, block = col("header"), col("block")
    return read_warc(spark, warc_dir).select(
        field(header, "WARC-Type").alias("warc_type"),
        field(header, "WARC-Record-ID").alias("record_id"),
        field(header, "WARC-Refers-To").alias("refers_to"),
        field(header, "WARC-Target-URI").alias("target_uri"),
        field(header, "WARC-Source-Payload-Digest").alias("source_payload_digest"),
        (field(header, "WARC-Block-Digest") == digest(block)).alias("digest_holds"),
        block.cast("string").alias("content"),
    )


def _derived_id(warc_type: str) -> Column:
    return record_id(concat_ws("\n", lit(warc_type), "source", "payload_digest"))


def _build_derivative_struct(
    warc_type: str, derivative_id: Column, content_type: str, content: Column
) -> Column:
    return struct(
        lit(warc_type).alias("kind"),
        derivative_id.alias("id"),
        lit(content_type).alias("media"),
        content.cast("binary").alias("block"),
    )


def _metadata() -> Column:
    http = struct(
        "status",
        _parse_header_fields(regexp_replace("http_head", r"\A[^\n]*", "")).alias(
            "headers"
        ),
        "payload_length",
        "payload_digest",
    )
    return to_json(
        struct(
            _parse_header_fields(col("source")).alias("warc_headers"),
            http.alias("http"),
            struct("title", "links").alias("page"),
            col("conversion_id").alias("conversion_record_id"),
            "fault",
        ),
        {"ignoreNullFields": "true"},
    )


def _parse_header_fields(header: Column) -> Column:
    """Parse a header into ordered ``[name, value]`` pairs, including repeated and folded (multi-line) fields."""
    lines = regexp_extract_all(header, lit(r"(?md)^[^:\s]+:.*(?:\n[ \t].*)*+"), 0)

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t\r"))
        return array(substring_index(line, ":", 1), value)

    return transform(lines, parse_field)
