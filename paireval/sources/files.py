"""Read pairs from files of any size with Spark's built-in readers."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.domain import N_CLASSES, NATIVE_TEST, PAIR_COLUMNS
from paireval.functions.literals import literal
from paireval.functions.text import trim_and_lower
from paireval.functions.times import utc_text
from paireval.operators.basics import run_concurrently, project
from paireval.operators.conform import Reading
from paireval.sources.aliases import HEADER_ALIASES
from paireval.sources.ranges import RANGE_BYTES, resolve_files
from paireval.sources.split_files import SplitFiles
from paireval.sources.tables import require_columns

_DELIMITED_OPTIONS = {"format": "csv", "header": True, "multiLine": True, "escape": '"'}
_JSON_OPTIONS = {"format": "json", "primitivesAsString": True}
_READER_OPTIONS = {
    "parquet": {"format": "parquet"},
    "csv": {**_DELIMITED_OPTIONS, "sep": ","},
    "tsv": {**_DELIMITED_OPTIONS, "sep": "\t"},
    "jsonl": _JSON_OPTIONS,
    "json": {**_JSON_OPTIONS, "multiLine": True},
}
_UNSPLITTABLE_EXTENSIONS = {
    f".{name}" for name, options in _READER_OPTIONS.items() if options.get("multiLine")
}


def read_file(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a file or a folder of part files, inferring the format from the extension by default.

    Values in text formats are read as strings, and a malformed record is an error. Only Parquet and
    JSON Lines are splittable, so large inputs in other formats should come as multiple part files.
    """
    file_format = file_format or PurePosixPath(path).suffix.lower().removeprefix(".")
    if file_format not in _READER_OPTIONS:
        raise ValueError(
            f"{path} is in none of the supported formats: {', '.join(_READER_OPTIONS)}"
        )
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}")
    return spark.read.load(path, mode="FAILFAST", **_READER_OPTIONS[file_format])


def select_pair_columns(
    df: DataFrame,
    source: str,
    aliases: Mapping[str, str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Select premise, hypothesis and label as strings, resolving column aliases if given.

    ``also`` lists optional columns in lowercase, matched ignoring case and surrounding whitespace.
    """
    normalized_names = [name.strip().lower() for name in df.columns]
    resolved_names = (
        [*map(aliases.get, normalized_names, df.columns)] if aliases else df.columns
    )
    require_columns(resolved_names, PAIR_COLUMNS, source)
    if ambiguous := [
        column for column in PAIR_COLUMNS if resolved_names.count(column) > 1
    ]:
        raise ValueError(f"{source} has several columns for {ambiguous}: {df.columns}")
    string_exprs = [
        (
            utc_text(f"unix_micros(column_{i})")
            if dtype == "timestamp"
            else f"string(column_{i})"
        )
        for i, (_, dtype) in enumerate(df.dtypes)
    ]
    return project(
        df.toDF(*(f"column_{position}" for position in range(len(resolved_names)))),
        **{c: string_exprs[resolved_names.index(c)] for c in PAIR_COLUMNS},
        **{
            c: (
                string_exprs[normalized_names.index(c)]
                if c in normalized_names
                else "string(NULL)"
            )
            for c in also
        },
    )


def read_pairs(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] | None = None,
    also: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the columns of ``select_pair_columns``, plus an ``idx`` that is unique once persisted.

    A single CSV, TSV or JSON file, which Spark would assign to one task, is read in parallel byte
    ranges, and ``idx`` is then the record's position in the file. A file that is not a flat,
    well-formed table with the three columns falls back to ``read_file``, which tolerates nested
    values and stray quotes.
    """
    if PurePosixPath(
        path
    ).suffix.lower() in _UNSPLITTABLE_EXTENSIONS and storage.is_file(spark, path):
        read_config = (
            Reading.tolerant(aliases, {}) if aliases else Reading.strict(N_CLASSES)
        )
        stored_files = resolve_files(spark, {0: path})
        reader = SplitFiles(
            spark, stored_files, range_bytes, reading=read_config, keep_others=True
        )
        if valid_file_ids := reader.assess().file_ids("n_bad_records IS NOT NULL"):
            lookup_template = "get(filter(others, cell -> {} = {}), 0).value"
            extra_columns = {
                name: lookup_template.format(trim_and_lower("cell.name"), literal(name))
                for name in also
            }
            return project(
                reader.records(valid_file_ids), PAIR_COLUMNS, **extra_columns, idx="idx"
            )
    pairs = select_pair_columns(read_file(spark, path), path, aliases, also)
    return project(pairs, "*", idx="monotonically_increasing_id()")


def read_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    aliases: Mapping[str, str] = HEADER_ALIASES,
    *,
    also: Sequence[str] = (),
    numbered: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read and union the files of each split. Column aliases apply only to ``native_test``.

    Rows match those of ``read_pairs`` plus a ``split`` column; ``idx`` is kept if ``numbered``.
    """

    def read_split(split: str) -> DataFrame:
        split_aliases = aliases if split == NATIVE_TEST else None
        pairs = read_pairs(spark, paths[split], split_aliases, also, range_bytes)
        return project(
            pairs if numbered else pairs.drop("idx"), "*", split=literal(split)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(read_split, s) for s in paths)),
    )
