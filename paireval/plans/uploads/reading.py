"""Read raw cell values and compute content hashes for uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paireval.functions.literals import is_in
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.joins import salted_join
from paireval.operators.ordered import (
    SortSpec,
    RunningAggregate,
    with_running_aggregates,
)
from paireval.sources import sinks
from paireval.sources.decoding import FILE_FORMAT_EXPR, decode_files
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

# The second bucketing level avoids skewing one task when many uploads share a timestamp.
_ORDER_BY_UPLOAD_TIME = SortSpec(
    ("uploaded_at", "file_id"),
    (
        "floor(unix_seconds(uploaded_at) / 3600)",
        "struct(uploaded_at, shiftright(file_id, 16))",
    ),
)


def read_delimited_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read every CSV and TSV upload as one row per cell, preserving quotes, line breaks and ``NA``.

    Empty and missing fields are null. Unreadable files produce no rows and go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read_delimited_files")
    return _cells(Tables(spark, data_dir), ["csv", "tsv"], output_dir)


def read_json_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read every JSON and JSON Lines upload as one row per record and key used in the file.

    Numbers keep their original text. Unreadable files produce no rows and go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read_json_files")
    return _cells(Tables(spark, data_dir), ["jsonl", "json"], output_dir).drop(
        "column_index"
    )


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's SHA-256, the number of identical uploads, and whether it changed.

    ``changed`` compares with the previous upload of the same path, and is null for the first.
    """
    uploads = Tables(spark, data_dir).read("uploaded_files")
    hashed = checkpoint_dataframe(
        project(
            uploads,
            ["file_id", "path", "uploaded_at"],
            size_bytes="bigint(length(content))",
            sha256="sha2(content, 256)",
        )
    )
    hash_counts = aggregate(hashed, ["sha256"], n_copies="count(*)")
    with_counts = salted_join(
        hashed, hash_counts, ["sha256"], "left", spread_by="file_id"
    )
    latest_upload = RunningAggregate("max", "struct(uploaded_at, file_id, sha256)")
    return project(
        with_running_aggregates(
            checkpoint_dataframe(with_counts),
            ["path"],
            _ORDER_BY_UPLOAD_TIME,
            previous=latest_upload,
        ),
        ["file_id", "path", "size_bytes", "sha256", "n_copies"],
        changed="nvl2(previous, NOT previous.sha256 <=> sha256, NULL)",
    )


def _cells(tables: Tables, formats: Sequence[str], output_dir: str) -> DataFrame:
    uploads = tables.uploads().where(is_in(FILE_FORMAT_EXPR, formats))
    decoded_files = checkpoint_dataframe(decode_files(uploads))
    unreadable_files = decoded_files.where("problem IS NOT NULL")
    quarantine_df = unreadable_files.selectExpr(
        "file_id", "path", "problem AS reason", "error"
    )
    sinks.write(quarantine_df, f"{output_dir}/quarantine", "json")
    records = decoded_files.selectExpr(
        "file_id", "columns", "posexplode(records) AS (idx, cells)"
    )
    return project(
        records.selectExpr("*", "posexplode(cells) AS (column_index, cell)"),
        "file_id",
        idx="bigint(idx)",
        column_index="column_index",
        column_name="columns[column_index]",
        cell="cell",
    )
