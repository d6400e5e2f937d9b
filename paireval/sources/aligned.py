"""A bucketed copy of the logits and their examples, co-located by pair.

Nearly every analysis first selects each pair's latest attempt and then joins it with its example,
which takes three shuffles. The *aligned store* holds both tables bucketed and sorted by split and
pair_id, so both steps run within a bucket. It is stored under ``aligned`` in the data folder.

The store records the path, size and modification time of every source file, and is used only while
those match the data folder. New logits files are appended; any other change creates a new release.
Appending a file twice is harmless, since logits are deduplicated downstream.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.domain import EVALUATION_SPLITS
from paireval.functions.literals import literal, is_in, quote_string
from paireval.operators.basics import (
    run_concurrently,
    collect_bounded,
    checkpoint_dataframe,
    project,
)
from paireval.sources import sinks
from paireval.sources.ranges import MAX_FILES, as_pattern
from paireval.sources.releases import Published, Release
from paireval.sources.tables import COLLECTION_SCHEMA, SCHEMAS, Tables

JOIN_KEYS = ["split", "pair_id"]

_TABLE_SCHEMAS = {"examples": COLLECTION_SCHEMA, "logits": SCHEMAS["model_logits"]}
_SOURCE_TABLES = ("benchmark_pairs", "native_pairs", "model_logits")
_SOURCE_FILES_SCHEMA = (
    "source STRING, path STRING, length BIGINT, modified_at TIMESTAMP"
)
_BUCKET_BYTES = 128 << 20
_MAX_BUCKETS = 100_000


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables of a data folder, using its aligned store if that is up to date."""
    store = AlignedStore(Tables(spark, data_dir), data_dir)
    return AlignedTables(store) if store.is_current() else store.tables


class AlignedStore:
    """Maintains bucketed, sorted copies of the examples and logits under a folder."""

    def __init__(self, tables: Tables, folder: str) -> None:
        self.tables = tables
        self._spark = tables.spark
        self._place = f"{folder}/aligned"
        self._folder = Published(self._spark, self._place).latest_folder

    def is_current(self) -> bool:
        """Return whether the store contains exactly the data folder's current source files."""
        return (
            self._is_sound() and self._sources.subtract(self._noted("held")).isEmpty()
        )

    def refresh(self, n_buckets: int | None = None) -> None:
        """Bring the store up to date. By default each bucket holds about 128 MB of logits."""
        if self._is_sound() and n_buckets in (None, self._n_buckets()):
            new_files = checkpoint_dataframe(
                self._sources.subtract(self._noted("held"))
            )
            if new_files.where("source <> 'model_logits'").isEmpty():
                return self._append(new_files)
        n_cores = self._spark.sparkContext.defaultParallelism
        default_buckets = min(
            max(n_cores, self.tables.size("model_logits") // _BUCKET_BYTES),
            _MAX_BUCKETS,
        )
        with Release(self._spark, self._place) as release:
            self._folder, layout = release.folder, {
                "n_buckets": n_buckets or default_buckets
            }
            storage.write_json_file(self._spark, f"{self._folder}/layout.json", layout)
            with self._taking_in(self._sources):
                run_concurrently(
                    self._spark,
                    lambda: self._insert(
                        "examples", self.tables.collection(EVALUATION_SPLITS)
                    ),
                    lambda: self._insert("logits", self.tables.read("model_logits")),
                )

    def read(self, dataset: str) -> DataFrame:
        """Read ``examples`` (evaluation splits only) or ``logits`` as a bucketed table."""
        with self._declared(dataset) as table_name:
            return self._spark.table(table_name)

    @cached_property
    def _sources(self) -> DataFrame:
        def list_source_files(table_name: str) -> DataFrame:
            files = self._spark.read.load(self.tables.path(table_name), "binaryFile")
            columns = [f"{literal(table_name)} AS source", "path", "length"]
            return project(files, columns, modified_at="modificationTime")

        listings = map(list_source_files, filter(self.tables.has, _SOURCE_TABLES))
        return checkpoint_dataframe(reduce(DataFrame.union, listings))

    def _noted(self, state: str) -> DataFrame:
        return sinks.read(self._spark, f"{self._folder}/{state}", _SOURCE_FILES_SCHEMA)

    def _is_sound(self) -> bool:
        """Return whether the store exists and has no data from a modified or deleted file."""
        return (
            bool(self._folder)
            and self._noted("begun").subtract(self._sources).isEmpty()
        )

    def _n_buckets(self) -> int:
        return storage.read_json_file(self._spark, f"{self._folder}/layout.json")[
            "n_buckets"
        ]

    def _append(self, files: DataFrame) -> None:
        paths = collect_bounded(files, MAX_FILES, "the list of new files")[
            "path"
        ].to_pylist()
        if paths := list(map(as_pattern, paths)):
            with self._taking_in(files):
                self._insert(
                    "logits",
                    self._spark.read.schema(_TABLE_SCHEMAS["logits"]).parquet(*paths),
                )

    @contextmanager
    def _taking_in(self, files: DataFrame) -> Iterator[None]:
        """Log the files before and after ingestion, so that an interrupted run can be detected."""
        files.write.parquet(f"{self._folder}/begun", "append")
        yield
        files.write.parquet(f"{self._folder}/held", "append")

    def _insert(self, dataset: str, df: DataFrame) -> None:
        with self._declared(dataset) as table_name:
            # Repartitioning and bucketing use the same hash, so each task writes a single file.
            df.repartition(self._n_buckets(), *JOIN_KEYS).write.insertInto(table_name)

    @contextmanager
    def _declared(self, dataset: str) -> Iterator[str]:
        """Temporarily register an external table, since Spark tracks bucketing only in its catalog.

        Dropping the table on exit leaves its files in place.
        """
        table_name = f"paireval_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(JOIN_KEYS)
        location = storage.to_qualified_path(self._spark, f"{self._folder}/{dataset}")
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({_TABLE_SCHEMAS[dataset]}) USING parquet
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self._n_buckets()} BUCKETS
            LOCATION {quote_string(location)}"""
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


class AlignedTables(Tables):
    """A data folder whose logits and evaluation examples are read from an aligned store."""

    def __init__(self, store: AlignedStore) -> None:
        super().__init__(store.tables.spark, store.tables.folder)
        self._store = store

    def read(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a required table, using the aligned store for ``model_logits``."""
        if name == "model_logits":
            return self._store.read("logits")
        return super().read(name, spread=spread)

    def collection(self, splits: Sequence[str], *, spread: bool = False) -> DataFrame:
        """Read all columns of the given splits. Bucketing gives parallelism without a shuffle."""
        if set(splits) <= set(EVALUATION_SPLITS):
            return self._store.read("examples").where(is_in("split", splits))
        return super().collection(splits, spread=spread)
