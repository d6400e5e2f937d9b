"""Decode files stored as rows of a table, each with its own format and schema.

Spark's readers take paths and a single schema for all files, so they cannot validate uploads
individually. Here each task decodes its own files, and all downstream processing is Spark SQL.
"""

import csv
import io
import json
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from paireval.functions.literals import is_in
from paireval.operators.basics import project

# An upload's format is the lowercased extension of its last path segment.
FILE_FORMAT_EXPR = r"lower(regexp_extract(path, r'\.([^./]*)\z', 1))"

DecodedTable = tuple[list[str], list[list[str | None]]]

# Exceptions that the decoders raise for a malformed file.
DECODE_ERRORS = (
    ValueError,
    OverflowError,
    RecursionError,
    OSError,
    csv.Error,
    pa.ArrowException,
)

# Valid UTF-8 never decodes to a lone surrogate, so one is safe to use as a placeholder.
_SENTINEL_CHAR = "\ud800"
_MAX_FIELD_SIZE = 2**31 - 1
# A batch of decoded files is emitted as soon as it reaches either limit.
_MAX_FILES_PER_BATCH = 256
_MAX_BYTES_PER_BATCH = 1 << 20

_DECODED_TYPE = pa.struct(
    {
        "error": pa.string(),
        "columns": pa.list_(pa.string()),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


def decode_files(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its ``columns`` and ``records``, all values as strings.

    If those are null, ``problem`` is ``unsupported`` (the extension) or ``unreadable`` (the
    content), and ``error`` has the details. A bad file never affects other files.
    """
    files_df = project(
        uploads, ["file_id", "path", "uploaded_at", "content"], format=FILE_FORMAT_EXPR
    )
    decoded_df = files_df.mapInArrow(
        _decode_batches,
        """file_id BIGINT, path STRING, uploaded_at TIMESTAMP, format STRING,
        error STRING, columns ARRAY<STRING>, records ARRAY<ARRAY<STRING>>""",
    )
    problem_expr = f"""CASE
        WHEN NOT {is_supported_format("format")} THEN 'unsupported'
        WHEN error IS NOT NULL THEN 'unreadable'
    END"""
    return project(decoded_df, "*", problem=problem_expr)


def is_supported_format(file_format: str) -> str:
    """Build a SQL predicate that checks whether a format has a decoder."""
    return is_in(file_format, _DECODERS)


def decode(file_format: str, content: bytes | None) -> DecodedTable:
    """Return the column names and records of a file, or raise one of ``DECODE_ERRORS``."""
    if file_format not in _DECODERS:
        raise ValueError(f"the extension is none of {', '.join(_DECODERS)}")
    if not content:
        raise ValueError("the file is empty")
    return _DECODERS[file_format](content)


def decode_arrow_table(table: pa.Table | pa.RecordBatch) -> DecodedTable:
    """Return the column names and records of a flat Arrow table, with all values as strings."""
    records = zip(*(column.to_pylist() for column in table.columns))
    return table.column_names, [
        [_stringify_value(value) for value in record] for record in records
    ]


def explain(error: Exception) -> str:
    """Return an error message escaped to ASCII, since it may quote bytes that are not text."""
    return ascii(str(error))[1:-1]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch.drop_columns("content")
        column_names = [*remaining.column_names, *_DECODED_TYPE.names]
        for decoded in _decode_in_chunks(batch):
            metadata = remaining.slice(0, len(decoded))
            remaining = remaining.slice(len(decoded))
            yield pa.record_batch(
                [*metadata.columns, *decoded.flatten()], names=column_names
            )


def _decode_in_chunks(files: pa.RecordBatch) -> Iterator[pa.StructArray]:
    """Decode files in chunks limited by decoded size, which can far exceed the compressed size."""
    chunk, n_bytes = [], 0
    for file_format, content in zip(files["format"].to_pylist(), files["content"]):
        chunk.append(_decode_file(file_format, content.as_py()))
        n_bytes += chunk[-1].get_total_buffer_size()
        if len(chunk) == _MAX_FILES_PER_BATCH or n_bytes >= _MAX_BYTES_PER_BATCH:
            yield pa.concat_arrays(chunk)
            chunk, n_bytes = [], 0
    if chunk:
        yield pa.concat_arrays(chunk)


def _decode_file(file_format: str, content: bytes | None) -> pa.StructArray:
    try:
        return pa.array([(None, *decode(file_format, content))], _DECODED_TYPE)
    except DECODE_ERRORS as error:
        return pa.array([(explain(error), None, None)], _DECODED_TYPE)


def _decode_delimited(content: bytes, separator: str) -> DecodedTable:
    # Only LF and CRLF end a record. Mask lone CRs, which the csv module also treats as line ends.
    text = (
        content.decode("utf-8-sig")
        .replace("\r", _SENTINEL_CHAR)
        .replace(f"{_SENTINEL_CHAR}\n", "\r\n")
    )
    csv.field_size_limit(_MAX_FIELD_SIZE)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=separator, strict=True)
    lines = [
        [field.replace(_SENTINEL_CHAR, "\r") for field in line]
        for line in reader
        if line
    ]
    if not lines:
        raise ValueError("there is no header")
    header, *records = lines
    if any(len(record) > len(header) for record in records):
        raise ValueError("a record has more fields than the header")
    padded = (record + [""] * (len(header) - len(record)) for record in records)
    return header, [[field or None for field in record] for record in padded]


def _decode_json_lines(content: bytes) -> DecodedTable:
    lines = content.decode("utf-8-sig").split("\n")
    return _tabulate_objects([_parse_json(line) for line in lines if line.strip()])


def _decode_json_array(content: bytes) -> DecodedTable:
    return _tabulate_objects(_parse_json(content.decode("utf-8-sig")))


def _parse_json(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def _tabulate_objects(objects: Any) -> DecodedTable:
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        raise ValueError("the records are not objects")
    columns = list(dict.fromkeys(key for obj in objects for key in obj))
    return columns, [
        [_stringify_value(obj.get(column)) for column in columns] for obj in objects
    ]


def _decode_parquet(content: bytes) -> DecodedTable:
    return decode_arrow_table(
        pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    )


def _stringify_value(value: Any) -> str | None:
    match value:
        case None | str():
            return value
        case bool():
            return json.dumps(value)
        case bytes():
            return value.decode()
        case list() | dict():
            raise ValueError("a value is nested")
    return str(value)


_DECODERS = {
    "csv": partial(_decode_delimited, separator=","),
    "tsv": partial(_decode_delimited, separator="\t"),
    "jsonl": _decode_json_lines,
    "json": _decode_json_array,
    "parquet": _decode_parquet,
}
