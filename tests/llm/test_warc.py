"""Test WARC archives: lossless round trips, format compatibility and selective index reads.

All pages and URLs are synthetic.
"""

import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from paireval.llm.archive_files import ArchiveFolder, GzipMemberReader, GzipMemberWriter
from paireval.llm.capture_index import find_captures, target_uri, url_key
from paireval.llm.warc import fetch_pages, write_archive
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import create_df_with_conflicting_columns, generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HOT_URL = "https://busy.example.org/"


def make_synthetic_pages():
    rng = random.Random(20)
    rows = [
        (n, f"http://h{n % 7}.example.com/{n}", generate_text(rng, 40))
        for n in range(120)
    ]
    rows += [(200 + n, HOT_URL, f"<p>{n % 3}</p>") for n in range(60)]
    rows += [
        (300, None, None),
        (301, "", ""),
        (
            302,
            "http://example.com/a b\r\nWARC-Type: é",
            "\r\n\r\nWARC/1.1\r\n\r\n\x00😀\r\n",
        ),
        (303, "http://[broken", "x" * 3_000_000),
        *[(304, "http://example.com/twice", "same")] * 2,
        *[(-1, "http://example.com/again", "same")] * 2,
        (None, "http://example.com/unnamed", "same"),
        (None, "http://example.com/alone", "alone"),
    ]
    return [dict(zip(("page_id", "url", "html"), row)) for row in rows]


def build_expected_record(page, pages):
    payload = (page["html"] or "").encode()
    same_payload_ids = [
        other["page_id"]
        for other in pages
        if (other["html"] or "") == (page["html"] or "")
    ]
    latest_id = max(
        (page_id for page_id in same_payload_ids if page_id is not None), default=None
    )
    return {
        "page_id": page["page_id"],
        "url": target_uri(page["url"]),
        "record_type": "response" if page["page_id"] == latest_id else "revisit",
        "refers_to": None if page["page_id"] == latest_id else latest_id,
        "payload": payload,
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


def read_warc_sequentially(path):
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
            headers = dict(line.split(": ", 1) for line in lines)
            assert stream.read(int(headers["Content-Length"])).startswith(
                b"HTTP/1.1 200"
            )
            assert stream.read(4) == b"\r\n\r\n"
            yield headers


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = ArchiveFolder.at(spark, f"{tmp_path_factory.mktemp('warc')}/an archive")
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        write_archive(
            create_df_with_conflicting_columns(
                spark, make_synthetic_pages(), PAGES_SCHEMA
            ),
            folder,
            captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
            file_bytes=20_000,
            block_lines=8,
        )
    finally:
        spark.conf.unset(conf_key)
    return folder


def test_page_round_trip_is_lossless(spark, archive):
    pages = make_synthetic_pages()
    fetched_df = fetch_pages(
        create_df_with_conflicting_columns(spark, pages, PAGES_SCHEMA), archive
    )
    assert_same_rows(fetched_df, [build_expected_record(page, pages) for page in pages])


def test_files_are_valid_warc_and_revisits_reference_their_responses(archive):
    files = list(Path(archive.path).glob("records/*.warc.gz"))
    records = {
        r["WARC-Record-ID"]: r for path in files for r in read_warc_sequentially(path)
    }
    assert len(files) > 3 and len(records) == len(make_synthetic_pages())
    for record in records.values():
        assert record["WARC-Date"] == "2024-05-06T07:08:09Z"
        if record["WARC-Type"] == "revisit":
            original = records[record["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == record["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == record["WARC-Refers-To-Target-URI"]


def test_lookup_reads_only_required_index_blocks(spark, archive, tmp_path):
    index_dir = Path(archive.path, "index")
    copy_dir = tmp_path / "index"
    copy_dir.mkdir()
    manifest = json.loads((index_dir / "manifest.json").read_text())
    assert len(manifest) > 1 and [f["key"] for f in manifest] == sorted(
        f["key"] for f in manifest
    )
    for path in index_dir.iterdir():
        # The first block of the whole index is deliberately corrupted in the copy.
        is_first = manifest[0]["filename"].endswith(path.name)
        (copy_dir / path.name).write_bytes(
            bytes(30 * is_first) + path.read_bytes()[30 * is_first :]
        )

    query_urls = [
        HOT_URL,
        "HTTPS://www.H3.example.com:443/10#top",
        "http://zzz.example/",
    ]
    urls_df = create_df_with_conflicting_columns(
        spark, [{"url": url} for url in query_urls], "url STRING"
    )
    captures = collect_rows(
        find_captures(urls_df, ArchiveFolder.at(spark, str(tmp_path)))
    )
    assert sorted(row["url"] for row in captures) == [
        "http://h3.example.com/10",
        *[HOT_URL] * 60,
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        {"page_id": n, "url": HOT_URL, "html": "ab" if n < 2 else "abc"}
        for n in range(4)
    ]
    pages_df = create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA)
    folder = ArchiveFolder.at(spark, str(tmp_path))
    write_archive(pages_df, folder, min_revisit_bytes=3)
    fetched_df = fetch_pages(pages_df, folder).select("page_id", "refers_to")
    assert dict(fetched_df.collect()) == {0: None, 1: None, 2: 3, 3: None}
    with pytest.raises(FileExistsError):
        write_archive(pages_df, folder)


def test_writes_are_idempotent_and_corrupt_reads_raise(spark, tmp_path):
    folder = ArchiveFolder.at(spark, str(tmp_path))
    for _ in range(2):
        writer = GzipMemberWriter(folder)
        _, (offset, length) = writer.append(b"first"), writer.append(b"second")
        filename = writer.finish("records/{}.gz")
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / filename
    ]
    reader = GzipMemberReader(folder)
    assert reader.read(filename, offset, length) == b"second"
    with pytest.raises(ValueError, match="damaged"):
        reader.read(filename, offset + 1, length)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("http://blog.example.com/a?b=1", "com,example,blog)/a?b=1"),
        ("HTTPS://user@WWW2.Example.com:443?z=1&a=2#top", "com,example)/?a=2&z=1"),
        ("http://example.com:8080/é x", "com,example:8080)/%c3%a9%20x"),
        ("http://example.com:port/", "http://example.com:port/"),
        ("no host", "no%20host"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key
