"""Jobs that ingest files into the data directory, where the other jobs read their tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paireval.domain import BENCHMARK_SPLITS, CORPUS_SPLIT_KEY, NATIVE_TEST, SPLITS
from paireval.functions.labels import parse_integer_label
from paireval.functions.literals import array_literal, literal
from paireval.functions.times import utc_timestamp
from paireval.operators.basics import (
    aggregate,
    with_columns,
    local_frame,
    checkpoint_dataframe,
)
from paireval.sources.files import read_splits
from paireval.sources.ranges import RANGE_BYTES
from paireval.sources.tables import OPTIONAL_COLUMNS, SCHEMAS, Tables

_BATCH_ID_EXPR = "xxhash64(corpus, split)"


def add_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str = "default",
    train: str | None = None,
    validation: str | None = None,
    test: str | None = None,
    native: str | None = None,
    published_sizes: Sequence[int] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Ingest split files as one corpus, and return the number of rows added to each split.

    Supports Parquet, CSV, TSV, JSON and JSON Lines. Rows are stored as is, for the quality gate to
    validate; non-integer benchmark labels become null. ``published_sizes`` holds the expected row
    counts of train, validation and test. Raises ``ValueError`` if the corpus already has one of the
    splits. Native pairs keep their genre, annotator and annotated_at. Timestamps without a time
    zone are read as UTC, and those not in ISO 8601 format become null.
    """
    paths = {
        split: path
        for split, path in zip(SPLITS, (train, validation, test, native))
        if path
    }
    if not paths:
        raise ValueError("Name at least one file to import")
    if published_sizes and len(published_sizes) != len(BENCHMARK_SPLITS):
        raise ValueError(f"Give one published size for each of {BENCHMARK_SPLITS}")
    tables = Tables(spark, data_dir)
    existing = tables.read_if_present("benchmark_pairs").select(
        *CORPUS_SPLIT_KEY, "pair_id"
    )
    existing_native = with_columns(
        tables.read_if_present("native_pairs"), split=literal(NATIVE_TEST)
    )
    existing = existing.union(existing_native.select(*existing.columns))
    existing_splits, first_id = existing.selectExpr(
        f"collect_set(split) FILTER (WHERE corpus = {literal(corpus)})",
        "coalesce(max(pair_id) + 1, 0)",
    ).first()
    if duplicate_splits := sorted(paths.keys() & set(existing_splits)):
        raise ValueError(
            f"The corpus {corpus!r} already has the splits {duplicate_splits}"
        )

    read_options = {
        "also": OPTIONAL_COLUMNS,
        "numbered": True,
        "range_bytes": range_bytes,
    }
    split_index = f"array_position({array_literal(SPLITS)}, split) - 1"
    pairs = checkpoint_dataframe(
        with_columns(
            read_splits(spark, paths, tables.header_aliases, **read_options),
            corpus=literal(corpus),
            pair_id=f"{first_id} + {len(SPLITS)} * idx + {split_index}",
            annotated_at=utc_timestamp("annotated_at"),
        )
    )
    benchmark = pairs.where(f"split <> '{NATIVE_TEST}'")
    manifest_rows = [
        {"corpus": corpus, "split": split, "expected_rows": size}
        for split, size in zip(BENCHMARK_SPLITS, published_sizes)
        if split in paths
    ]
    manifest = local_frame(spark, manifest_rows, SCHEMAS["batch_manifest"])
    _append(
        tables,
        "benchmark_pairs",
        benchmark,
        batch_id=_BATCH_ID_EXPR,
        label=parse_integer_label("label"),
    )
    _append(tables, "batch_manifest", manifest, batch_id=_BATCH_ID_EXPR)
    _append(tables, "native_pairs", pairs.where(f"split = '{NATIVE_TEST}'"))
    return aggregate(pairs, CORPUS_SPLIT_KEY, n_rows="count(*)")


def add_uploads(spark: SparkSession, data_dir: str, *, inbox: str) -> DataFrame:
    """Append new files under ``inbox`` to ``uploaded_files``, and return their metadata.

    A file is skipped if the table already has a row with the same path and modification time.
    """
    tables = Tables(spark, data_dir)
    existing = tables.read_if_present("uploaded_files")
    first_id = existing.selectExpr("coalesce(max(file_id) + 1, 0)").first()[0]
    files = spark.read.load(inbox, "binaryFile", recursiveFileLookup=True)
    uploads = with_columns(
        files,
        uploaded_at="modificationTime",
        file_id=f"{first_id} + monotonically_increasing_id()",
    )
    _append(
        tables,
        "uploaded_files",
        uploads.join(existing, ["path", "uploaded_at"], "left_anti"),
    )
    return tables.read("uploaded_files").where(f"file_id >= {first_id}").drop("content")


def _append(tables: Tables, table_name: str, df: DataFrame, /, **columns: str) -> None:
    conformed = with_columns(df, **columns).to(StructType.fromDDL(SCHEMAS[table_name]))
    conformed.write.parquet(tables.path(table_name), mode="append")
