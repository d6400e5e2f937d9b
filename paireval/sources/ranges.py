"""Native Spark scans over a list of files, with deterministic byte ranges.

Spark sizes its file splits by the number of available cores, which changes as executors are added
and removed. A job that computes per-range metadata and then rereads the ranges needs fixed splits.
These scans therefore take their configuration from a dedicated session, in which each task reads
exactly one range. They still run in the caller's session, on any file system it can access.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.operators.basics import local_frame, project

RANGE_BYTES = 32 << 20
WHOLE_FILE_RANGE_BYTES = 1 << 60
# Spark keeps a scan's file names on the driver. This limits our file list, which is broadcast.
MAX_FILES = 1_000_000
MAX_CONCURRENT_REQUESTS = 16

_FILE_IDS_SCHEMA = "file_id BIGINT, uri STRING"
# The low bits of this id are the row number within a task, and therefore within a range.
_ROW_IN_RANGE_EXPR = f"monotonically_increasing_id() & {(1 << 33) - 1}L"


class StoredFile(NamedTuple):
    """File metadata, including the full ``path`` and the ``uri`` that a scan reports for it."""

    file_id: int
    path: str
    uri: str
    size: int

    @property
    def extension(self) -> str:
        """The text after the file name's last dot, with case preserved; empty without a dot."""
        _, dot, extension = self.path.rpartition("/")[2].rpartition(".")
        return extension if dot else ""


def resolve_files(spark: SparkSession, paths: Mapping[int, str]) -> list[StoredFile]:
    """Fetch file metadata for the given paths, which are keyed by file id."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        results = pool.map(partial(storage.describe_file, spark), paths.values())
        return [
            StoredFile(file_id, *metadata) for file_id, metadata in zip(paths, results)
        ]


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> Iterator[StoredFile]:
    """Recursively list the data files at the given paths, skipping empty and hidden files."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    listing = listing.select("path", "_metadata.file_path", "length").hint("rebalance")
    return (
        StoredFile(file_id, *metadata)
        for file_id, metadata in enumerate(listing.toLocalIterator())
    )


def as_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class ByteRangeReader:
    """Reads files in ranges of ``range_bytes``. Every row includes its ``file_id``."""

    def __init__(self, spark: SparkSession, range_bytes: int = RANGE_BYTES) -> None:
        if range_bytes < 1:
            raise ValueError("A range must have at least one byte")
        self.spark = spark
        self._reading = spark.newSession()
        settings = {
            **dict(spark.conf.getAll.items() - self._reading.conf.getAll.items()),
            "spark.sql.files.maxPartitionBytes": range_bytes,
            "spark.sql.files.openCostInBytes": range_bytes,
            "spark.sql.files.maxPartitionNum": (1 << 31) - 1,
            "spark.sql.files.ignoreCorruptFiles": "false",
            "spark.sql.caseSensitive": "true",
            "spark.sql.legacy.parquet.nanosAsLong": "true",
        }
        for name, value in settings.items():
            self._reading.conf.set(name, str(value))

    def scan(
        self,
        files: Sequence[StoredFile],
        file_format: str,
        schema: str,
        columns: Mapping[str, str],
        **options: object,
    ) -> DataFrame:
        """Read one or more files and select ``columns``, which are given as SQL expressions."""
        paths = sorted({as_pattern(file.path) for file in files})
        df = self._reading.read.load(paths, file_format, schema, **options)
        df = project(df, uri="_metadata.file_path", **columns)
        file_ids_df = local_frame(
            self.spark, [file._asdict() for file in files], _FILE_IDS_SCHEMA
        )
        # A join runs in the session of its left side, which here is the caller's session.
        return file_ids_df.hint("broadcast").join(df, "uri").drop("uri")

    def pieces(
        self,
        files: Sequence[StoredFile],
        terminator: str,
        max_line_bytes: int,
        count_condition: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Read each terminator-delimited line as ``value``, with its ``range`` and ``line`` number.

        Line numbers are relative to the range. If ``count_condition`` is given, ``place`` numbers
        only the lines in the range that satisfy it.

        The reader drops a leading byte order mark and any line of ``max_line_bytes`` or more, and
        does not report whether the last line had a terminator. ``infer_file_boundaries`` detects
        all three cases.
        """
        columns = {
            "range": "_metadata.file_block_start",
            "line": _ROW_IN_RANGE_EXPR,
            "value": "value",
        }
        if count_condition:
            # The id increments only on rows where it is evaluated.
            columns["place"] = f"IF({count_condition}, {_ROW_IN_RANGE_EXPR}, NULL)"
        options["mapreduce.input.linerecordreader.line.maxlength"] = max_line_bytes
        options["lineSep"] = terminator
        return self.scan(files, "text", "value STRING", columns, **options)


class FileBoundaries(NamedTuple):
    """Whether a file starts with a byte order mark and whether it ends with a terminator."""

    has_byte_order_mark: bool
    is_terminated: bool


def infer_file_boundaries(file_size: int, bytes_read: int) -> FileBoundaries | None:
    """Infer a file's boundaries from its size and the bytes read, counting a terminator per line.

    Return None if the difference shows that lines were dropped.
    """
    flags_by_diff = {
        -1: (False, False),
        0: (False, True),
        2: (True, False),
        3: (True, True),
    }
    return (
        FileBoundaries(*flags_by_diff[file_size - bytes_read])
        if file_size - bytes_read in flags_by_diff
        else None
    )
