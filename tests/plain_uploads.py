"""A simple, unoptimised reference parser for uploads that shares no code with the library."""

import io
import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from tests.odd_tables import read_rows

STANDARD_COLUMNS = ["premise", "hypothesis", "label"]


@dataclass
class ParsedUpload:
    """An uploaded file that was parsed successfully."""

    file_id: int
    path: str
    uploaded_at: datetime
    kind: str
    columns: list[str]
    records: list[list[str | None]]

    def triples(
        self, resolve_alias: Callable[[str], str | None]
    ) -> list[list[str | None]] | None:
        """Return each record's premise, hypothesis and label.

        Return None unless exactly one column resolves to each of the three.
        """
        resolved = [resolve_alias(column) for column in self.columns]
        if any(resolved.count(name) != 1 for name in STANDARD_COLUMNS):
            return None
        return [
            [record[resolved.index(name)] for name in STANDARD_COLUMNS]
            for record in self.records
        ]


def normalise_text(text: str | None) -> str:
    """Apply NFC normalisation, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFC", text or "").split())


def read_valid_uploads(data_dir: str) -> list[ParsedUpload]:
    """Parse the uploaded files, skipping any that are unsupported or malformed."""
    uploads = []
    for upload in read_rows(data_dir, "uploaded_files"):
        content = upload.pop("content")
        file_format = upload["path"].rpartition(".")[2].lower()
        if content and "." in upload["path"]:
            try:
                columns, records = _table(file_format, content)
            except ValueError:
                continue
            uploads.append(
                ParsedUpload(
                    **upload, kind=file_format, columns=columns, records=records
                )
            )
    return uploads


def _table(
    file_format: str, content: bytes
) -> tuple[list[str], list[list[str | None]]]:
    if file_format == "parquet":
        table = pq.read_table(io.BytesIO(content))
        rows = (row.values() for row in table.to_pylist())
        return table.column_names, [
            [None if v is None else str(v) for v in row] for row in rows
        ]
    text = content.decode("utf-8-sig")
    if file_format in ("csv", "tsv"):
        header, *records = _parse_delimited(text, "," if file_format == "csv" else "\t")
        if any(len(record) > len(header) for record in records):
            raise ValueError("too many fields")
        return header, [
            [f or None for f in r] + [None] * (len(header) - len(r)) for r in records
        ]
    if file_format == "jsonl":
        text = f"[{','.join(filter(str.strip, text.split(chr(10))))}]"
    elif file_format != "json":
        raise ValueError("unsupported")
    objects = json.loads(text, parse_int=str, parse_float=str)
    columns = sorted({key for obj in objects for key in obj})
    return columns, [[obj.get(column) for column in columns] for obj in objects]


def _parse_delimited(text: str, separator: str) -> list[list[str]]:
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|(?!")(.*?))({separator}|\r?\n|\Z)'
    )
    records, record, position = [], [], 0
    while position < len(text) or record:
        if not (match := field_pattern.match(text, position)):
            raise ValueError("unclosed quote")
        quoted, unquoted, terminator = match.groups()
        position = match.end()
        if record or unquoted != "" or terminator == separator:
            record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if record and terminator != separator:
            records.append(record)
            record = []
    return records
