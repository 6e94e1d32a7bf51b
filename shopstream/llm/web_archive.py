"""Derived WARC records: metadata and plain text for each response of a web archive.

A record is a row with ``headers``, a map of its named fields, and ``block``, its content. For a
response, the block is the HTTP message as it came; chunked and compressed bodies are decoded. Both derived records name the response in
``WARC-Refers-To``, and repeat its address and date. Their own ids are computed from the response's
id, so a task that runs again writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(
    r"(?i)</?(?:p|div|br|hr|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|main|aside"
    r"|blockquote|pre|form|body|html|title|dd|dt|dl)\b[^<>]*>"
)
_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
_TITLE = re.compile(r"(?is)<title\b[^<>]*>(.*?)</title")
_LINK = re.compile(r"""(?i)<a\s[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")

RECORD = "record_id string, warc_type string, refers_to string, headers map<string,string>, block binary"


def digest(data: bytes) -> str:
    """Labelled SHA-1 digest in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible_text(page: str) -> str:
    """Text of an HTML page without hidden parts, one line per block, white space collapsed."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _split_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, fields in order with lower-case names, and body of an HTTP message."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *fields = head.decode("latin-1").split("\r\n")
    pairs = (x.partition(":") for x in fields)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in pairs], body


def _codings(fields: list[tuple[str, str]], name: str) -> list[str]:
    """The codings that a field names, the last applied first."""
    named = ",".join(value for key, value in fields if key == name).lower().split(",")
    return [x.strip().removeprefix("x-") for x in reversed(named)]


def _unchunked(body: bytes) -> bytes:
    """A chunked body in one piece, as far as it goes; a body that does not start with a chunk as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else body


def _inflated(body: bytes, window: int) -> bytes:
    """All members of compressed data, as far as they can be read."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        try:
            # in steps, so that what comes before a broken place stays
            for start in range(0, len(body), 4096):
                parts.append(member.decompress(body[start : start + 4096]))
                if member.eof:
                    body = member.unused_data + body[start + 4096 :]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(parts)


def _uncompressed(body: bytes, coding: str) -> bytes:
    """The body without a content coding; as it is if it does not have that coding after all."""
    if coding == "gzip":
        return _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body
    if coding == "deflate":  # with or without the zlib header
        return _inflated(body, 15) or _inflated(body, -15) or body
    if coding in ("br", "zstd"):
        try:
            with pa.input_stream(pa.BufferReader(body), compression={"br": "brotli"}.get(coding, coding)) as stream:
                return stream.read()
        except OSError:
            return body
    return body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def _derive(headers: dict[str, str], block: bytes) -> Iterator[dict]:
    source = headers.get("WARC-Record-ID") or ""
    status, fields, body = _split_message(block)
    if "chunked" in _codings(fields, "transfer-encoding"):
        body = _unchunked(body)
    content = body
    for coding in [*_codings(fields, "transfer-encoding"), *_codings(fields, "content-encoding")]:
        content = _uncompressed(content, coding)
    page = _decoded(content, next((value for name, value in fields if name == "content-type"), ""))
    title = _TITLE.search(page)
    about = [
        ("http-status", status.split(" ")[1] if " " in status else ""),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        ("source-block-digest", headers.get("WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(body)),
        *((f"http-{name}", " ".join(value.split())) for name, value in fields),
        *(("outlink", " ".join(html.unescape("".join(x)).split())) for x in _LINK.findall(page)),
    ]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in about if value).encode()
    for kind, content_type, made in (
        ("metadata", "application/warc-fields", metadata),
        ("conversion", "text/plain; charset=utf-8", visible_text(page).encode()),
    ):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        named = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source,
            "WARC-Refers-To-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Refers-To-Date": headers.get("WARC-Date"),
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Block-Digest": digest(made),
            "Content-Type": content_type,
            "Content-Length": str(len(made)),
        }
        yield {
            "record_id": record_id,
            "warc_type": kind,
            "refers_to": source,
            "headers": [(name, value) for name, value in named.items() if value],
            "block": made,
        }


def derived_records(records: DataFrame) -> DataFrame:
    """The metadata and the conversion record of each response, two rows per response.

    ``records`` has ``headers`` and ``block``; other columns are left out, and so are records of
    other types. Null headers count as no response. A null block is an empty page, and a block that
    is no HTTP message counts as the page itself. Fields that the response lacks are left out.
    """
    fields = ["record_id", "warc_type", "refers_to", "headers", "block"]
    schema = pa.schema(
        [(x, pa.string()) for x in fields[:3]]
        + [("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
    )

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                part = batch.slice(start, 500)
                for headers, block in zip(*part.columns, strict=True):
                    rows += _derive(dict(headers.as_py()), block.as_py() or b"")
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    responses = records.where(F.col("headers")["WARC-Type"] == "response")
    return responses.select("headers", "block").mapInArrow(derive, RECORD)


def record_bytes(headers: Column, block: Column) -> Column:
    """BINARY of a whole record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(headers), lambda x: F.concat(x["key"], F.lit(": "), x["value"]))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "utf-8"), block, F.encode(F.lit("\r\n\r\n"), "utf-8"))
