"""Write results as Parquet, CSV or JSON, and read them back with an explicit schema."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paireval import storage
from paireval.functions.literals import all_equal
from paireval.operators.basics import empty_frame, checkpoint_dataframe

# RFC 4180 quoting. Preserves surrounding whitespace, line breaks and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
    "text": {},
}

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
_CSV_RECORDS_PER_FILE = 500_000
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    by: Sequence[str] = (),
    keep_others: bool = False,
    only: Mapping[str, object] | None = None,
) -> None:
    """Overwrite the output at ``path`` with ``rows``, partitioned by the ``by`` columns.

    JSON is written as JSON Lines. ``keep_others`` enables dynamic partition overwrite: only
    partitions that receive rows are replaced, each once all its files are complete. ``only`` gives
    partition values shared by all rows; matching partitions that receive no rows are truncated.

    Existing output is kept until all new rows have been computed, so bad data or a model failure
    cannot destroy it. A crash while the files are copied into place still can: use a ``Release``
    to guard against that.
    """
    spark = rows.sparkSession
    options = dict(_FORMAT_OPTIONS[file_format])
    options["partitionOverwriteMode"] = "dynamic" if keep_others or only else "static"
    if file_format == "csv":
        options["maxRecordsPerFile"] = _CSV_RECORDS_PER_FILE
    storage.mark_managed_dir(spark, path)
    if not (by and (keep_others or only)) and storage.exists(spark, path):
        # Materialise first, because Spark clears the directory before computing any rows.
        rows = checkpoint_dataframe(rows)
    partition_dirs = _list_partition_dirs(spark, path, by, only) if only else []
    files_before = {
        directory: storage.list_child_names(spark, directory)
        for directory in partition_dirs
    }
    rows.write.save(path, file_format, "overwrite", list(by) or None, **options)
    for directory, file_names in files_before.items():
        # Spark never reuses file names, so an unchanged listing means no rows were written here.
        if storage.list_child_names(spark, directory) == file_names:
            rows.drop(*by).limit(0).write.save(directory, file_format, "overwrite")


def read(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Read the output of ``write``. A missing path yields no rows; a corrupt file is an error."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not storage.exists(spark, path):
        return empty_frame(spark, schema)
    df = spark.read.load(
        path, file_format, schema, mode="FAILFAST", **_FORMAT_OPTIONS[file_format]
    )
    if not by:
        return df
    # Partition paths encode empty strings as null. Partition columns are never null, so restore "".
    return df.fillna("", list(by)).selectExpr(*(f"`{name}`" for name in schema.names))


def write_and_read(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    by: Sequence[str] = (),
    only: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``rows`` and read them back, so that downstream steps use the saved data."""
    write(rows, path, file_format, by=by, only=only)
    saved_df = read(rows.sparkSession, path, rows.schema, file_format, by=by)
    return saved_df.where(all_equal(only)) if only else saved_df


def clear_partition(
    template_df: DataFrame,
    path: str,
    partition_spec: Mapping[str, object],
    file_format: str = "parquet",
) -> None:
    """Truncate one partition, if it exists, using the schema of ``template_df``."""
    storage.mark_managed_dir(template_df.sparkSession, path)
    for directory in _list_partition_dirs(
        template_df.sparkSession, path, list(partition_spec), partition_spec
    ):
        template_df.drop(*partition_spec).limit(0).write.save(
            directory, file_format, "overwrite"
        )


def _list_partition_dirs(
    spark: SparkSession, path: str, by: Sequence[str], wanted: Mapping[str, object]
) -> list[str]:
    """List the leaf partition directories that match the column values in ``wanted``."""

    def matches_partition(column: str, dir_name: str) -> bool:
        if column not in wanted:
            return dir_name.startswith(f"{column}=")
        return (
            unquote(dir_name)
            == f"{column}={str(wanted[column]) or _DEFAULT_PARTITION_NAME}"
        )

    partition_dirs = [path]
    for column in by:
        partition_dirs = [
            f"{parent}/{dir_name}"
            for parent in partition_dirs
            for dir_name in storage.list_child_names(spark, parent)
            if matches_partition(column, dir_name)
        ]
    return partition_dirs
