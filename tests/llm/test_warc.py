"""Tests for WARC files and their WAT/WET derivatives. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from footcast.llm.warc import build_header, read_warc, write_warc
from footcast.llm.warc_derivatives import build_derivatives, derive_records
from footcast.llm.web_pages import parse_page, parse_response
from tests.llm.support import assert_same_rows, documents
from tests.support import make_dataframe, collect_sorted_rows

RECORD_SCHEMA = "header string, block binary"
PAGE = """<html><head><title>Tea &amp; cake</title><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Caf&eacute;</h1><p>Open <b>daily</b>,
  1 < 2<br><a title="a > b" HREF='/menu?a=1&amp;b=2'>Menu</a> <a href=/map>Map</a>"""
TEXT = "Tea & cake\nCafé\nOpen daily, 1 < 2\nMenu Map"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(record_number, block, warc_type="response"):
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<urn:test:{record_number}>",
        "warc-target-uri": f"https://example.com/{record_number}",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Block-Digest": sha1(block or b""),
        "WARC-Payload-Digest": "sha1:DECLARED",
        "Content-Length": len(block or b""),
    }
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()), block


def parse_header_fields(header):
    return dict(line.split(": ", 1) for line in header.splitlines())


def test_parse_page_extracts_visible_text_title_and_links():
    assert parse_page(PAGE) == {
        "title": "Tea & cake",
        "text": TEXT,
        "links": ["/menu?a=1&b=2", "/map"],
    }


def test_parse_page_collapses_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert (
            parse_page(f"<p>{space}a{space}b<p>c{space}{space}d{space}")["text"]
            == "a b\nc d"
        )


def test_build_header_prevents_header_injection(spark):
    header = build_header(
        {"First": "a\r\nSecond: b\nc", "Missing": lit(None), "Number": lit(7)}
    )
    assert collect_sorted_rows(spark.range(1).select(header)) == [
        ("First: a  Second: b c\r\nNumber: 7\r\n",)
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a  x=' ", "<!--", "<script>", '<p "', "&", "<a href= "]
)
def test_parse_page_avoids_quadratic_time_on_malformed_html(piece):
    start_time = time.process_time()
    parse_page(piece * 50_000)
    parse_page("<a " + piece.lstrip("<") * 50_000)
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize(
    ("block", "text", "has_fault"),
    [
        (
            http(b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            "café",
            False,
        ),
        (http(b'<meta charset="cp1252">\x80'), "€", False),
        (
            http(b"a <b> \xff", "content-type: TEXT/plain; charset=unheard-of"),
            "a <b> �",
            False,
        ),
        (
            http(b"2\r\n<p\r\n3;x\r\n>hi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "hi",
            False,
        ),
        (http(gzip.compress(b"<p>hi"), "Content-Encoding: gzip"), "hi", False),
        (http(b""), "", False),
        (http(b"\x89PNG", "Content-Type: image/png"), None, False),
        (http(gzip.compress(b"<p>hi")[:-9], "Content-Encoding: gzip"), None, True),
        (http(b"zz", "Transfer-Encoding: chunked"), None, True),
        (b"no response at all", None, True),
    ],
)
def test_parse_response_decodes_body_according_to_headers(block, text, has_fault):
    parsed = parse_response(block)
    assert (parsed.get("text"), "fault" in parsed) == (text, has_fault)


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    source = response(
        1, http(PAGE.encode(), "Content-Type: text/html", "Via: a", "Via: b:80")
    )
    records = collect_sorted_rows(
        derive_records(documents(spark, [source], RECORD_SCHEMA))
    )
    records_by_type = {
        parse_header_fields(header)["WARC-Type"]: (parse_header_fields(header), block)
        for header, block in records
    }
    for fields, block in records_by_type.values():
        assert (
            fields["WARC-Refers-To"] == "<urn:test:1>"
            and fields["WARC-Target-URI"] == "https://example.com/1"
        )
        assert (
            fields["WARC-Date"] == "2024-05-06T07:08:09Z"
            and fields["WARC-Source-Payload-Digest"] == "sha1:DECLARED"
        )
        assert fields["WARC-Source-Block-Digest"] == sha1(source[1])
        assert fields["WARC-Block-Digest"] == sha1(block) and fields[
            "Content-Length"
        ] == str(len(block))
    assert records_by_type["conversion"][1].decode() == TEXT
    assert json.loads(records_by_type["metadata"][1]) == {
        "warc_headers": [list(pair) for pair in parse_header_fields(source[0]).items()],
        "http": {
            "status": 200,
            "headers": [["Content-Type", "text/html"], ["Via", "a"], ["Via", "b:80"]],
            "payload_length": len(PAGE),
            "payload_digest": sha1(PAGE.encode()),
        },
        "page": {"title": "Tea & cake", "links": ["/menu?a=1&b=2", "/map"]},
        "conversion_record_id": records_by_type["conversion"][0]["WARC-Record-ID"],
    }


def test_build_derivatives_handles_edge_case_records(spark, out):
    large_record = response(1, http(b"<p>word " * 200_000))
    edge_cases = [
        response(2, None),
        response(3, b"GET /", "request"),
        (None, b"x"),
        ("WARC-Type: response", http(b"bare")),
    ]
    result_df = build_derivatives(
        documents(spark, [large_record, large_record, *edge_cases], RECORD_SCHEMA), out
    )
    expected_wet_and_wat = [
        (warc_type, source_id)
        for warc_type in ("conversion", "metadata")
        for source_id in (None, "<urn:test:1>", "<urn:test:1>")
    ]
    valid_df = result_df.where("digest_holds").select("warc_type", "refers_to")
    assert_same_rows(valid_df, [*expected_wet_and_wat, ("metadata", "<urn:test:2>")])
    assert result_df.select("record_id").distinct().count() == 5
    assert {"".join(path.suffixes) for path in Path(out, "records").iterdir()} == {
        ".warc.wat.gz",
        ".warc.wet.gz",
    }


def test_records_round_trip_through_standard_warc_files(spark, out):
    records = [
        response(n, bytes(range(256)) * n + b"\r\n\r\nWARC/1.1\r\n") for n in range(6)
    ]
    index_df = write_warc(
        make_dataframe(spark, RECORD_SCHEMA, [*records, (None, None)]).coalesce(1),
        out,
        file_bytes=1,
    )
    assert_same_rows(
        read_warc(spark, out).drop("file"), [*records, ("Content-Length: 0\r\n", b"")]
    )
    file_contents = {
        gzip.decompress(Path(out, name).read_bytes())
        for (name,) in collect_sorted_rows(index_df)
    }
    assert file_contents > {
        b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"
        for header, block in records
    }


def test_read_warc_reads_listed_uncompressed_files_and_reports_truncated_file(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    assert (
        read_warc(
            spark,
            str(tmp_path),
            make_dataframe(spark, "file string", [("whole.warc",)]),
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_warc(
            spark, str(tmp_path), make_dataframe(spark, "file string", [("cut.warc",)])
        ).count()


@pytest.mark.parametrize("ending", [b"", bytes(8)], ids=["cut off", "wrong checksum"])
def test_corrupt_gzip_member_error_includes_file_name(spark, tmp_path, ending):
    member = gzip.compress(b"WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    (tmp_path / "bad.warc.gz").write_bytes(member + member[:-8] + ending)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        read_warc(
            spark,
            str(tmp_path),
            make_dataframe(spark, "file string", [("bad.warc.gz",)]),
        ).count()


def test_empty_input_produces_no_derivatives(spark, out):
    assert build_derivatives(make_dataframe(spark, RECORD_SCHEMA, []), out).isEmpty()
