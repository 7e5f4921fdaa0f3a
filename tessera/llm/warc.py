"""Derived WARC records: metadata and plain text for every captured response.

For each response, a metadata record keeps the source's HTTP headers and
digest, and a conversion record holds the page as plain text. Both name the
response in WARC-Refers-To and its own address and date.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5
from zlib import MAX_WBITS, decompressobj
from zlib import error as ZlibError

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.batches import slices, text_bytes

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCK = re.compile(r"</?(?:p|div|br|li|tr|h[1-6]|nav|header|footer|article|section|title|table|ul|ol|pre)\b[^<>]*>", re.I)
TAG = re.compile(r"<[^<>]*>")
CHARSET = re.compile(r"charset=\"?([\w.:-]+)", re.I)
RECORD = "record_type string, record_id string, refers_to string, target_uri string, date string, block_digest string, record binary"


def digest(data: bytes) -> str:
    """Labelled SHA-1 in base 32, the usual form in WARC headers."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def parse_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP response.

    A block that does not start like one is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(n.strip(), v.strip()) for n, colon, v in (line.partition(":") for line in lines) if colon], body


def joined_chunks(body: bytes) -> bytes:
    """Content of a body sent in chunks; a broken one keeps all up to the break, other bodies stay as they are."""
    parts, place = [], 0
    while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, place):
        size = int(found[1], 16)
        parts.append(body[found.end() : found.end() + size])
        place = found.end() + size + 2
        if not size:
            break
    return b"".join(parts) if parts else body


def unpacked(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without the transfer and content encodings that the headers name.

    A body cut off while it was captured gives all that can be read.
    """
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = joined_chunks(body)
    encoding = named.get("content-encoding", "")
    forms = [MAX_WBITS | 32] if "gzip" in encoding else [MAX_WBITS, -MAX_WBITS] if "deflate" in encoding else []
    for form in forms:
        try:
            return decompressobj(form).decompress(body)
        except ZlibError:
            continue
    return body


def plain_text(body: bytes, content_type: str) -> str:
    """Visible text of a page, one line for each block; other text stays as it is."""
    charset = CHARSET.search(content_type)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if content_type and "html" not in content_type.lower():
        return text
    text = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", text).replace("\r", " ").replace("\n", " ")))
    lines = (" ".join(line.split()) for line in unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def one_line(value: str) -> str:
    return value.replace("\r", " ").replace("\n", " ")


def warc_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One WARC record; headers without a value are left out."""
    lines = ["WARC/1.0", *(f"{name}: {one_line(value)}" for name, value in headers if value is not None)]
    return ("\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def derived_records(
    response_id: str | None, uri: str | None, date: str | None, payload_digest: str | None, block: bytes
) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = parse_response(block)
    content_type = next((v for n, v in headers if n.lower() == "content-type"), "")
    source = payload_digest or digest(body)
    fields = [("source-status", status), ("source-payload-digest", source), *((f"source-header-{n}", v) for n, v in headers)]
    fields = fields if status else fields[1:]
    metadata = "".join(f"{n}: {one_line(v)}\r\n" for n, v in fields).encode()
    made = []
    for kind, mime, content in (
        ("metadata", "application/warc-fields", metadata),
        ("conversion", "text/plain; charset=utf-8", plain_text(unpacked(headers, body), content_type).encode("utf-8", "replace")),
    ):
        own_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{kind} {response_id} {uri} {date} {source}')}>"
        named = [
            ("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", response_id),
            ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", digest(content)), ("Content-Type", mime),
        ]
        made.append((kind, own_id, response_id, uri, date, digest(content), warc_record(named, content)))
    return made


def derive_records(
    responses: DataFrame,
    id: str = "page_id",
    record_id: str = "record_id",
    uri: str = "target_uri",
    date: str = "date",
    block: str = "block",
    payload_digest: str | None = None,
) -> DataFrame:
    """Build both derived records of every response record.

    ``block`` is the response's content block: HTTP headers and body, which may
    be chunked or compressed. ``payload_digest`` names the column with the
    source's own digests; where there is none, it is computed. Returns
    two rows for each response: its id, the links between the records and
    ``record``, the complete WARC record in bytes, ready to be written in a
    row. A null block is an empty page; null headers are left out. Record ids
    follow from the source, so another run gives the same ones.
    """
    schema = StructType([responses.schema[id], *StructType.fromDDL(RECORD)])
    arrow = to_arrow_schema(schema)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "_block"):
                sources = zip(*(rows.column(c).to_pylist() for c in ("_record", "_uri", "_date", "_digest", "_block")))
                made = [record for source in sources for record in derived_records(*source)]
                twice = pa.array([i // 2 for i in range(len(made))], pa.int64())
                columns = [pa.array(values, field.type) for values, field in zip(zip(*made), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([pc.take(rows.column(0), twice).cast(arrow.field(0).type), *columns], schema=arrow)

    return responses.select(
        id,
        F.col(record_id).cast("string").alias("_record"),
        F.col(uri).cast("string").alias("_uri"),
        F.col(date).cast("string").alias("_date"),
        (F.col(payload_digest) if payload_digest else F.lit(None)).cast("string").alias("_digest"),
        text_bytes(block).alias("_block"),
    ).mapInArrow(derive, schema)
