"""Parse HTTP responses into their headers and the page's title, visible text and links."""

from __future__ import annotations

import base64
import hashlib
import html
import io
import re
import zlib
from typing import Any

MAX_DECOMPRESSED_BYTES = 2**27

RESPONSE_SCHEMA = (
    "status int, http_head string, payload_length bigint, payload_digest string, title string, text string, "
    "links array<string>, fault string"
)

# Media types parsed as HTML, and the elements that start a new line in the extracted text.
MARKUP_TYPES = ("text/html", "application/xhtml+xml")
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
    "section|table|td|th|tr|ul"
)

# No pattern scans past the next "<" unless it is guaranteed to match, so malformed markup is parsed in linear time.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{BLOCK_ELEMENTS})\b{_ATTRIBUTES}", re.I)
_TAG = re.compile(rf"<[/!?a-zA-Z]{_ATTRIBUTES}")
_LINK = re.compile(
    r"""<a(?=\s)(?:[^<>"']|"[^"<]*+"|'[^'<]*+')*?\shref\s*+=\s*+(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>]++))""",
    re.I,
)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


def parse_response(block: bytes) -> dict[str, Any]:
    """Parse an HTTP response into the fields of ``RESPONSE_SCHEMA``.

    ``text`` is omitted for non-text media types and on parse errors, which are reported in ``fault``.
    """
    if not (status_match := _STATUS.match(block)):
        return {"fault": "not an HTTP response"}
    head, body = (*_HEAD_END.split(block, 1), b"")[:2]
    parsed = {"status": int(status_match[1]), "http_head": head.decode("latin-1")}
    lines = (
        line.partition(":") for line in parsed["http_head"].lower().split("\n")[1:]
    )
    headers = {name.strip(): value.strip() for name, _, value in lines}
    content_type = headers.get("content-type", "text/html")
    try:
        payload = (
            _decode_chunked_body(body)
            if "chunked" in headers.get("transfer-encoding", "")
            else body
        )
        parsed["payload_length"] = len(payload)
        parsed["payload_digest"] = (
            "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if not content_type.startswith(("text/", *MARKUP_TYPES)):
            return parsed
        content = _decode_text(
            _decompress_payload(payload, headers.get("content-encoding", "")),
            content_type,
        )
    except (ValueError, zlib.error) as error:
        return parsed | {"fault": str(error)}
    return parsed | (
        parse_page(content)
        if content_type.startswith(MARKUP_TYPES)
        else {"text": content}
    )


def parse_page(markup: str) -> dict[str, Any]:
    """Extract a page's ``title``, ``links`` (href values) and ``text`` (the title, then one line per block element)."""
    parts = _HIDDEN.split(markup)
    titles = [
        content
        for tag, content in zip(parts[1::3], parts[2::3])
        if tag and tag.lower() == "title"
    ]
    title = _normalize_whitespace(html.unescape(titles[0])) if titles else None
    visible_markup = "".join(parts[::3]).replace("\n", " ")
    lines = html.unescape(_TAG.sub("", _BLOCK_TAG.sub("\n", visible_markup))).split(
        "\n"
    )
    return {
        "title": title,
        "text": "\n".join(
            filter(None, [title, *map(_normalize_whitespace, filter(None, lines))])
        ),
        "links": [
            html.unescape("".join(href_groups))
            for href_groups in _LINK.findall(visible_markup)
        ],
    }


def _normalize_whitespace(line: str) -> str:
    """Trim the line and collapse whitespace runs to a single space.

    Space is the only printable whitespace character, so most lines can skip the split.
    """
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError(
            f"the content is cut off or inflates to over {MAX_DECOMPRESSED_BYTES} bytes"
        )
    return content


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode content using the charset from the header, falling back to the page's declaration and then UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    try:
        return content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")
