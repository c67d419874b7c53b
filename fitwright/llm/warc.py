"""Read and write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record and deduplicated payloads."""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, unhex

from fitwright.llm.frames import map_rows, materialize
from fitwright.sources.filesystem import prepare_task_folder, write_from_task

NO_URL = "about:blank"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES, _CHUNK_BYTES = 2**22, 2**14


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated or malformed, or its payload does not match the declared digest."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its payload, excluding any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode characters not allowed in a header or index line: spaces, control characters and non-ASCII."""
    return quote(url, string.punctuation)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**27,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url``, ``html`` and the optional ``fetched_at`` column.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response record and the others as revisit records. Null ids sort last, and ties are broken by earliest timestamp,
    then smallest URL. Duplicate rows are written as identical records. A null ``html`` is treated as empty, a null or
    empty URL becomes ``NO_URL``, a missing timestamp defaults to the Unix epoch, and other columns are ignored. Pages
    are never truncated.

    Returns a materialized manifest with the ``file_name`` and ``n_records`` of each archive. Archives roll over once
    they reach ``archive_bytes``; an empty input produces none. Read only the files in the manifest, because a lost task
    may have left orphaned files.
    """
    target = prepare_task_folder(pages.sparkSession, folder)
    timestamp_expr = (
        "unix_micros(timestamp(fetched_at))"
        if "fetched_at" in pages.columns
        else "NULL"
    )
    capture_expr = f"""struct(
        page_id IS NULL AS unnamed, bigint(page_id) AS page_id, coalesce({timestamp_expr}, 0L) AS micros,
        coalesce(nullif(string(url), ''), '{NO_URL}') AS url
    ) AS capture"""
    captures = pages.selectExpr(capture_expr, "binary(coalesce(html, '')) AS payload")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))

    payload_groups = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicate_payloads = payload_groups.agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    captures_with_originals = captures.join(
        materialize(duplicate_payloads.drop("copies")), "content", "left"
    )

    def write_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        task = TaskContext.get()
        members = (
            zlib.compress(_serialize_record(*row), wbits=_GZIP_WBITS) for row in rows
        )
        for file_index, first_member in enumerate(members):
            file_name = f"pages-{task.partitionId():05d}-{file_index:03d}-{uuid.uuid4().hex[:12]}.warc.gz"
            sizes = []
            write_from_task(
                target,
                file_name,
                _take_until_size(archive_bytes, chain([first_member], members), sizes),
            )
            yield file_name, len(sizes)

    records_df = captures_with_originals.select("capture", "original", "payload")
    return materialize(
        map_rows(records_df, write_partition, "file_name string, n_records bigint")
    )


def _take_until_size(
    limit: int, members: Iterator[bytes], sizes: list[int]
) -> Iterator[bytes]:
    """Yield gzip members until their total size reaches ``limit`` bytes, appending each size to ``sizes``."""
    for member in members:
        yield member
        sizes.append(len(member))
        if (limit := limit - len(member)) <= 0:
            return


def _capture_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, URL and date. The id is deterministic so that revisit records can reference it."""
    date = datetime(1970, 1, 1) + timedelta(microseconds=capture["micros"])
    url = escape_url(capture["url"])
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", url, f"{date.isoformat()}Z"


def _serialize_record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    is_revisit = original not in (None, capture)
    digest = payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {"WARC-Type": "revisit" if is_revisit else "response"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
        _capture_identity(capture, digest),
    )
    if is_revisit:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            **dict(zip(refers_to_fields, _capture_identity(original, digest))),
        }
    if capture["page_id"] is not None:
        fields["Page-ID"] = capture["page_id"]
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse one uncompressed record. A response's payload is validated against its SHA-1 digest, if one is declared."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        raise CorruptArchiveError("a gzip member is not one WARC record")
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    if fields.get("warc-type") == "response":
        declared_digest = fields.get("warc-payload-digest", "")
        actual_digest = f"sha1:{payload_digest(payload)}"
        if (
            declared_digest.startswith("sha1:")
            and len(declared_digest) == len(actual_digest)
            and declared_digest != actual_digest
        ):
            raise CorruptArchiveError("a payload does not match its digest")
        fields["warc-payload-digest"] = actual_digest
    return Record(fields, payload)


def parse_member(member: bytes) -> Record:
    """Decompress and parse one gzip member, as located by the offset and length in an index."""
    return parse_record(gzip.decompress(member))


def read_records(
    archive: BinaryIO, file_name: str
) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, compressed length and content of each record in an archive, or raise ``CorruptArchiveError``."""
    stream = io.BufferedReader(archive, _BUFFER_BYTES)
    offset = 0
    chunk = b""
    try:
        while chunk := chunk or stream.read(_CHUNK_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not chunk:
                    raise CorruptArchiveError("the file is cut off")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk) - len(decompressor.unused_data)
                chunk = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_CHUNK_BYTES)
                )
            yield offset, length, parse_record(b"".join(parts))
            offset += length
    except (zlib.error, CorruptArchiveError) as error:
        raise CorruptArchiveError(f"{file_name} at byte {offset}: {error}") from error
