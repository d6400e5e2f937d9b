"""Helpers that read job output without Spark, as downstream consumers would."""

import csv
import json
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq


def read_json_documents(folder: Path) -> list[dict[str, Any]]:
    """Read the documents from all JSON part files under a directory."""
    lines = (
        line
        for part in folder.rglob("part-*.json")
        for line in part.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows from all CSV part files under a directory."""
    rows = []
    for part in folder.rglob("part-*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def read_parquet_rows(folder: Path) -> list[dict[str, Any]]:
    """Read the rows from all Parquet part files under a directory, without partition columns."""
    parts = folder.rglob("part-*.parquet")
    return [row for part in parts for row in pq.ParquetFile(part).read().to_pylist()]


def list_part_files(folder: Path) -> set[Path]:
    """List the part files under a directory. Their names change whenever they are rewritten."""
    return set(folder.rglob("part-*"))


def page(folder: Path) -> str:
    """Read the Markdown report from the single part file in a directory."""
    (part,) = folder.glob("part-*")
    return part.read_text(encoding="utf-8")


def read_output_lines(folder: Path) -> list[tuple[Path, bytes]]:
    """Return sorted (subdirectory, line) tuples for all text part files under a directory."""
    return sorted(
        (part.parent.relative_to(folder), line)
        for part in list_part_files(folder)
        for line in part.read_bytes().splitlines()
    )
