"""A two-level index that maps URLs to record locations in an archive.

The first level has one CDXJ line per capture, sorted by a key that starts with the reversed host,
and compressed in blocks. The second is a sparse index holding the first key and byte range of each
block. A lookup binary-searches the sparse index and reads only the blocks it needs.

Each range partition is written as one file: its blocks, followed by their sparse index. A small
manifest lists those files, so the sparse index never has to be loaded in full either.
"""

import json
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame

from paireval.llm.archive_files import ArchiveFolder, GzipMemberReader, GzipMemberWriter
from paireval.llm.frames import settle
from paireval.operators.basics import Record, collect_bounded, map_records, project

BLOCK_LINES = 1000

# A record's location. For a revisit, ``original`` locates the record that holds the payload.
CAPTURE_SCHEMA = """url STRING, digest STRING, filename STRING, offset BIGINT, length BIGINT,
    original STRUCT<filename STRING, offset BIGINT, length BIGINT>"""

get_record_location = itemgetter("filename", "offset", "length")

_MANIFEST_PATH = "index/manifest.json"
_MAX_INDEX_FILES = 200_000
_RANGE_SCHEMA = "key STRING, filename STRING, offset BIGINT, length BIGINT"
_DEFAULT_PORTS = {"http": 80, "https": 443}


def target_uri(url: str | None) -> str:
    """Percent-encode a URL to printable ASCII without spaces; ``about:blank`` if null or empty."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``com,example,blog)/a?b=1`` for ``http://blog.example.com/a?b=1``.

    Scheme, user, a leading ``www``, a default port, fragment, case and the order of query arguments
    make no difference. Anything without a host is its own key.
    """
    uri = target_uri(url).lower()
    try:
        parts = urlsplit(uri)
        host, port = parts.hostname, parts.port
    except ValueError:
        return uri
    if not host:
        return uri
    key = ",".join(reversed(re.sub(r"\Awww\d*\.", "", host).strip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        key += f":{port}"
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{key}){parts.path or '/'}{query}"


def write_index(
    captures: DataFrame, folder: ArchiveFolder, block_lines: int = BLOCK_LINES
) -> None:
    """Write the index for captures with ``key``, ``timestamp`` and the ``CAPTURE_SCHEMA`` columns.

    Sorting on the whole line avoids skew by spreading a hot host or URL across many files.
    """
    json_expr = "to_json(struct(url, digest, filename, offset, length, original))"
    lines_df = settle(
        project(captures, line=f"concat_ws(' ', key, timestamp, {json_expr})")
    )

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for first_row in rows:
            writer = GzipMemberWriter(folder)
            sparse_index = []
            for block in batched(
                (row["line"] for row in chain([first_row], rows)), block_lines
            ):
                offset, length = writer.append(_encode_lines(block))
                sparse_index.append(f"{_parse_line_key(block[0])} {offset} {length}")
            offset, length = writer.append(_encode_lines(sparse_index))
            filename = writer.finish("index/{}.cdxj.gz")
            yield dict(
                key=_parse_line_key(sparse_index[0]),
                filename=filename,
                offset=offset,
                length=length,
            )

    files = settle(
        map_records(lines_df.orderBy("line"), write_partition, _RANGE_SCHEMA)
    )
    files = project(files, "*", place="spark_partition_id()")
    files = collect_bounded(files, _MAX_INDEX_FILES, "the list of index files").sort_by(
        "place"
    )
    with folder.create(_MANIFEST_PATH) as stream:
        stream.write(
            json.dumps(files.drop_columns("place").to_pylist(), indent=1).encode()
        )


def find_captures(urls: DataFrame, folder: ArchiveFolder) -> DataFrame:
    """Return each capture whose key matches any ``url`` exactly once, as ``CAPTURE_SCHEMA``."""
    with folder.open(_MANIFEST_PATH) as stream:
        files = json.loads(stream.read())
    first_keys = [file["key"] for file in files]

    def compute_url_keys(rows: Iterator[Record]) -> Iterator[Record]:
        return ({"key": url_key(row["url"])} for row in rows)

    def find_candidate_blocks(rows: Iterator[Record]) -> Iterator[Record]:
        with closing(GzipMemberReader(folder)) as reader:

            @lru_cache(maxsize=4)
            def load_sparse_index(file_idx: int) -> list[tuple[str, ...]]:
                lines = _decode_lines(
                    reader.read(*get_record_location(files[file_idx]))
                )
                return list(zip(*(line.split(" ") for line in lines)))

            for key in map(itemgetter("key"), rows):
                for file_idx in _find_candidate_range(first_keys, key):
                    block_keys, offsets, lengths = load_sparse_index(file_idx)
                    for block_idx in _find_candidate_range(block_keys, key):
                        byte_range = {
                            "offset": int(offsets[block_idx]),
                            "length": int(lengths[block_idx]),
                        }
                        yield {
                            "key": key,
                            "filename": files[file_idx]["filename"],
                            **byte_range,
                        }

    def search_blocks(rows: Iterator[Record]) -> Iterator[Record]:
        with closing(GzipMemberReader(folder)) as reader:
            for location, lookups in groupby(rows, get_record_location):
                lines = _decode_lines(reader.read(*location))
                keys = [_parse_line_key(line) for line in lines]
                for key in map(itemgetter("key"), lookups):
                    for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                        yield {"details": line.split(" ", 2)[2]}

    keys_df = map_records(
        project(urls, url="string(url)"), compute_url_keys, "key STRING"
    ).distinct()
    blocks_df = map_records(
        keys_df.orderBy("key"), find_candidate_blocks, _RANGE_SCHEMA
    )
    blocks_df = blocks_df.repartition("filename", "offset").sortWithinPartitions(
        "filename", "offset"
    )
    matches_df = map_records(blocks_df, search_blocks, "details STRING")
    return project(
        matches_df, capture=f"from_json(details, '{CAPTURE_SCHEMA}')"
    ).select("capture.*")


def _find_candidate_range(first_keys: Sequence[str], key: str) -> range:
    """Return the indices of the sorted files or blocks that may contain ``key``."""
    return range(
        max(bisect_left(first_keys, key) - 1, 0), bisect_right(first_keys, key)
    )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _encode_lines(lines: Sequence[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().splitlines()
