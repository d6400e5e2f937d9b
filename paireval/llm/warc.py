"""Distributed writer and reader for WARC 1.1 web archives with a capture index.

An archive is a folder containing ``records/*.warc.gz``, with one gzip member per record, and
``index/``. Payloads are deduplicated: pages with a duplicate payload become revisit records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.archive_files import ArchiveFolder, GzipMemberReader, GzipMemberWriter
from paireval.llm.capture_index import (
    BLOCK_LINES,
    find_captures,
    get_record_location,
    target_uri,
    url_key,
    write_index,
)
from paireval.llm.frames import settle
from paireval.operators.basics import Record, aggregate, map_records, project
from paireval.operators.joins import salted_join

FILE_BYTES = 1 << 30

_MAX_RECORDS_PER_FILE = 100_000
# Records in the same 1 MiB range of a file are read by a single task, in offset order.
_OFFSET_RANGE_BITS = 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"

_WRITTEN_RECORDS_SCHEMA = """key STRING, url STRING, digest STRING, filename STRING, offset BIGINT, length BIGINT,
    content BINARY, is_revisit BOOLEAN"""
_PAGES_SCHEMA = """page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload BINARY,
    payload_digest STRING"""


def write_archive(
    pages: DataFrame,
    folder: ArchiveFolder,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per (page_id, url, html) row to an empty folder and build the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    page_id becomes the response record and the others become revisit records. Records are
    timestamped with ``captured_at``, which defaults to the current time.

    Null html is written as an empty payload, and long payloads are not truncated. A null url
    becomes ``about:blank``, and characters that are invalid in a header are percent-encoded. A null
    page_id sorts lowest. Rows that tie for the largest page_id are all responses, and each
    duplicate row gets its own record. Other columns are ignored, and empty input produces an
    archive with no records.
    """
    folder.require_empty()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for first_row in rows:
            writer, captures = GzipMemberWriter(folder), []
            for page in islice(chain([first_row], rows), _MAX_RECORDS_PER_FILE):
                captures.append(_append_record(writer, page, warc_date))
                if writer.size >= file_bytes:
                    break
            filename = writer.finish("records/{}.warc.gz")
            yield from (capture | {"filename": filename} for capture in captures)

    written_df = settle(
        map_records(
            _with_revisit_targets(pages, min_revisit_bytes),
            write_partition,
            _WRITTEN_RECORDS_SCHEMA,
        )
    )
    location_expr = "min(struct(filename, offset, length))"
    payload_locations_df = aggregate(
        written_df.where("NOT is_revisit"), ["content"], place=location_expr
    )
    captures_df = project(
        salted_join(
            written_df, payload_locations_df, ["content"], spread_by="filename, offset"
        ),
        "*",
        original="IF(is_revisit, place, NULL)",
        timestamp=f"'{capture_time:%Y%m%d%H%M%S}'",
    )
    write_index(captures_df, folder, block_lines)


def fetch_pages(urls: DataFrame, folder: ArchiveFolder) -> DataFrame:
    """Look up each ``url`` in the archive index and read the matching records by byte range.

    Returns one row per record: page_id, url, record_type, refers_to (for a revisit, the page_id of
    its response), payload and payload_digest (base32 SHA-1). Revisits are resolved to the payload
    of their response. A payload that does not match its record's digest raises an error.

    URLs are matched on ``url_key``, and a null URL matches pages written without one. Unmatched
    URLs produce no rows.
    """

    def read_partition(captures: Iterator[Record]) -> Iterator[Record]:
        with closing(GzipMemberReader(folder)) as reader:
            for capture in captures:
                yield _read_page(reader, capture)

    # Index rows are far smaller than their records, so Spark must not coalesce partitions by size.
    n_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.shiftright("offset", _OFFSET_RANGE_BITS)
    captures_df = find_captures(urls, folder).repartition(
        n_partitions, "filename", offset_bucket
    )
    return map_records(
        captures_df.sortWithinPartitions("filename", "offset"),
        read_partition,
        _PAGES_SCHEMA,
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page each duplicate revisits. Deduplication shuffles only digests."""
    payload_expr = "CAST(coalesce(string(html), '') AS BINARY)"
    pages = project(
        pages, page_id="bigint(page_id)", url="string(url)", payload=payload_expr
    )
    pages = project(pages, "*", content="unhex(sha2(payload, 256))")
    eligible_df = pages.where(f"length(payload) >= {min_revisit_bytes}")
    digests_df = settle(eligible_df.select("page_id", "url", "content"))
    originals_df = aggregate(
        digests_df, ["content"], original="max(struct(page_id, url))", n="count(*)"
    )
    revisits_df = salted_join(
        digests_df, originals_df.where("n > 1"), ["content"], spread_by="page_id"
    )
    revisits_df = revisits_df.where("NOT page_id <=> original.page_id")

    # Wrapping page_id in a struct makes the join key null-safe.
    join_key_expr = "struct(page_id, content)"
    revisits_df = project(revisits_df, "original", page=join_key_expr).distinct()
    pages = project(pages, ["url", "payload"], page=join_key_expr).join(
        revisits_df, "page", "left"
    )
    copy_number_expr = "row_number() OVER (PARTITION BY page ORDER BY url DESC)"
    return project(pages, "*", copy=copy_number_expr).select(
        "page.*", "url", "payload", "original", "copy"
    )


def _append_record(writer: GzipMemberWriter, page: Record, warc_date: str) -> Record:
    """Append a page's WARC record and return its index metadata."""
    original = page["original"]
    payload = page["payload"]
    digest = _base32_sha1(page["payload"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["content"], page["copy"], warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], page["content"], 1, warc_date
        )
        fields["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = warc_date
    else:
        block += payload
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    offset, length = writer.append(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    )
    return {
        "key": url_key(page["url"]),
        "url": fields["WARC-Target-URI"],
        "digest": digest,
        "offset": offset,
        "length": length,
        "content": page["content"],
        "is_revisit": original is not None,
    }


def _read_page(reader: GzipMemberReader, capture: Record) -> Record:
    fields, payload = _parse_record(reader.read(*get_record_location(capture)))
    original_fields = {}
    if fields["WARC-Type"] == "revisit":
        original_fields, payload = _parse_record(
            reader.read(*get_record_location(capture["original"]))
        )
    digest = _base32_sha1(payload)
    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(original_fields),
        "payload": payload,
        "payload_digest": digest,
    }


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP body."""
    header, _, rest = record.partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return (
        fields,
        rest[: int(fields["Content-Length"])].partition(_HEADER_TERMINATOR)[2],
    )


def _make_record_id(
    page_id: int | None, content_hash: bytes, copy_number: int, warc_date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash.hex()} {copy_number} {warc_date}').urn}>"


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["Page-ID"]) if "Page-ID" in fields else None


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
