"""Load uploaded files as labelled pairs. Each file is accepted or rejected as a whole."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import PAIR_COLUMNS
from paireval.operators.basics import run_concurrently, checkpoint_dataframe
from paireval.operators.conform import (
    ACCEPTED,
    Reading,
    assess_files,
    records_of,
    rejections,
)
from paireval.operators.text import normalise
from paireval.sources import sinks
from paireval.sources.decoding import decode_files
from paireval.sources.keyed_table import (
    KeyedTable,
    hash_partitioning,
    split_into_increments,
)
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_CURRENT_FILES_SCHEMA = """path STRING, uploaded_at TIMESTAMP, file_id BIGINT,
    examples ARRAY<STRUCT<premise: STRING, hypothesis: STRING, label: STRING, gold: INT>>"""


def load_split_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploads with a strict schema: columns premise, hypothesis and label, and labels 0 to 2.

    Column names must match exactly. Writes the normalised records to ``accepted`` and the rejected
    files' reasons to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "load_split_files")
    tables = Tables(spark, data_dir)
    return _load_uploads(tables, Reading.strict(tables.n_classes), output_dir)


def load_native_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load manually created uploads, resolving columns and labels through known aliases only.

    A file is rejected if it has any unknown label, empty text or ambiguous column. Writes the
    normalised records to ``accepted`` and the rejected files' reasons to ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    return _load_uploads(
        tables,
        _lenient_read_options(tables),
        resolve_output_dir(spark, out_dir, "load_native_files"),
    )


def upload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's column mapping and validation status under the lenient loader."""
    tables = Tables(spark, data_dir)
    assessed_files = assess_files(
        decode_files(tables.uploads()), _lenient_read_options(tables)
    )
    mapping_columns = (f"{column}_column" for column in PAIR_COLUMNS)
    return assessed_files.selectExpr(
        "file_id", "status", "n_records", "missing_columns", *mapping_columns
    )


def upsert_native_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_increments: int = 3,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert uploads incrementally, keeping the records of the latest accepted upload per path.

    The ``current_files`` table has one row per path, so even an upload with no records replaces
    older ones. Rejected uploads leave the table unchanged and are listed in ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "upsert_native_files")
    assessed_files = checkpoint_dataframe(
        assess_files(decode_files(tables.uploads()), _lenient_read_options(tables))
    )
    current_files = KeyedTable(
        spark,
        f"{output_dir}/current_files",
        _CURRENT_FILES_SCHEMA,
        keys=["path"],
        version=["uploaded_at", "file_id"],
        folders=hash_partitioning("path", tables.size("uploaded_files"), buckets),
    )

    def merge_increments() -> None:
        for increment in split_into_increments(
            assessed_files.where(ACCEPTED), "file_id", n_increments
        ):
            current_files.merge(increment)

    run_concurrently(
        spark,
        merge_increments,
        lambda: sinks.write(
            rejections(assessed_files), f"{output_dir}/quarantine", "json"
        ),
    )
    records = normalise(records_of(current_files.read(), "path", "file_id"))
    return records.selectExpr("path", "idx", "file_id", *PAIR_COLUMNS)


def _lenient_read_options(tables: Tables) -> Reading:
    return Reading.tolerant(tables.header_aliases, tables.label_aliases)


def _load_uploads(tables: Tables, read_options: Reading, output_dir: str) -> DataFrame:
    assessed_files = checkpoint_dataframe(
        assess_files(decode_files(tables.uploads()), read_options)
    )
    records = normalise(records_of(assessed_files.where(ACCEPTED), "file_id"))
    accepted_records, _ = run_concurrently(
        tables.spark,
        lambda: sinks.write_and_read(records, f"{output_dir}/accepted"),
        lambda: sinks.write(
            rejections(assessed_files), f"{output_dir}/quarantine", "json"
        ),
    )
    return accepted_records
