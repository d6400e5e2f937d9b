"""Input table readers. Each table is ``NAME.parquet``, a single file or a directory of part files."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.domain import NATIVE_TEST, SPLITS
from paireval.functions.labels import class_from_alias, class_from_integer
from paireval.functions.literals import all_equal, is_in
from paireval.operators.basics import (
    run_concurrently,
    with_columns,
    empty_frame,
    collect_bounded,
    project,
)
from paireval.operators.text import normalise
from paireval.sources import aliases
from paireval.sources.label_sets import LabelSet

SCHEMAS = {
    "benchmark_pairs": """pair_id BIGINT, batch_id BIGINT, corpus STRING, split STRING,
        premise STRING, hypothesis STRING, label BIGINT""",
    "batch_manifest": "batch_id BIGINT, corpus STRING, split STRING, expected_rows BIGINT",
    "native_pairs": """pair_id BIGINT, corpus STRING, premise STRING, hypothesis STRING,
        label STRING, genre STRING, annotator STRING, annotated_at TIMESTAMP""",
    "uploaded_files": "file_id BIGINT, path STRING, uploaded_at TIMESTAMP, content BINARY",
    "corpus_files": "file_id BIGINT, corpus STRING, split STRING, path STRING",
    "corpus_file_blocks": "file_id BIGINT, block_no BIGINT, content BINARY",
    "training_runs": """run_id BIGINT, corpus STRING, random_state INT, learning_rate DOUBLE,
        weight_decay DOUBLE, batch_size INT, max_epochs INT, patience INT, fp16 BOOLEAN,
        started_at TIMESTAMP""",
    "trainer_log": """entry_id BIGINT, run_id BIGINT, attempt INT, step INT, epoch DOUBLE,
        loss DOUBLE, learning_rate DOUBLE, eval_accuracy DOUBLE, eval_macro_f1 DOUBLE,
        eval_loss DOUBLE, logged_at TIMESTAMP""",
    "checkpoint_files": """run_id BIGINT, step INT, file_name STRING, size_bytes BIGINT,
        modified_at TIMESTAMP""",
    "model_logits": """run_id BIGINT, step INT, split STRING, pair_id BIGINT, attempt INT,
        logits ARRAY<FLOAT>, scored_at TIMESTAMP""",
    "frozen_model": "word STRING, shared_weights ARRAY<DOUBLE>, novel_weights ARRAY<DOUBLE>",
    "subword_vocab": "token_id BIGINT, piece STRING",
    "pretrained_vectors": "piece STRING, vector ARRAY<FLOAT>",
    "label_names": "label_id INT, label_name STRING",
    "label_aliases": "spelling STRING, label INT",
    "header_aliases": "spelling STRING, canonical STRING",
}
# Union of benchmark and native pairs. Labels are numeric (label) or free text (typed_label).
COLLECTION_SCHEMA = """corpus STRING, split STRING, pair_id BIGINT, premise STRING,
    hypothesis STRING, genre STRING, annotator STRING, annotated_at TIMESTAMP, label BIGINT,
    typed_label STRING"""
_PAIR_COLUMNS = ("corpus", "split", "pair_id", "premise", "hypothesis", "genre")
OPTIONAL_COLUMNS = ("genre", "annotator", "annotated_at")

_MAX_ALIASES = 1_000
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = {
    "benchmark_pairs": 512 << 10,
    "native_pairs": 512 << 10,
    "uploaded_files": 128 << 10,
}
_BYTES_PER_TRIGGER = 256 << 30


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(
    actual_columns: Sequence[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the source."""
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; it has {list(actual_columns)}"
        )


class Tables:
    """Reads the tables in a data directory using their declared schemas.

    If ``corpus`` is given, the corpus filter is applied at the scan, because a filter on a job's
    output cannot be pushed down past text normalisation. ``scope`` holds that filter, so that a job
    can overwrite only the results for that corpus.
    """

    def __init__(
        self, spark: SparkSession, folder: str, corpus: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.scope = {} if corpus is None else {"corpus": corpus}

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return storage.exists(self.spark, self.path(name))

    def size(self, name: str) -> int:
        """Return the size of a table in bytes."""
        return storage.size_in_bytes(self.spark, self.path(name))

    def read(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a required table.

        Text costs far more to process than to shuffle, so ``spread`` repartitions by id when the
        table is too small for its scan to use all cores. Larger tables are not repartitioned.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._spread(self.own_rows(df), name) if spread else self.own_rows(df)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the corpus in ``scope``, if one is set and ``df`` has a corpus column."""
        if self.scope and "corpus" in df.columns:
            return df.where(all_equal(self.scope))
        return df

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return (
            self.read(name)
            if self.has(name)
            else empty_frame(self.spark, SCHEMAS[name])
        )

    def stream(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a table as a file stream: existing files first, then new files as they arrive."""
        path = self.path(name)
        if storage.is_file(self.spark, path):
            # The file source needs a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        df = reader.option("maxBytesPerTrigger", _BYTES_PER_TRIGGER).parquet(path)
        return self._spread(df, name) if spread else df

    def check_columns(self, *names: str) -> None:
        """Raise if an existing table is missing a required column, which would read as all null."""

        def check_table(name: str) -> None:
            declared_columns = (field.split()[0] for field in SCHEMAS[name].split(","))
            required_columns = [
                column for column in declared_columns if column not in OPTIONAL_COLUMNS
            ]
            try:
                require_columns(
                    self.spark.read.parquet(self.path(name)).columns,
                    required_columns,
                    name,
                )
            except AnalysisException as error:
                has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
                if not has_no_files_yet:
                    raise

        run_concurrently(
            self.spark,
            *(partial(check_table, name) for name in names if self.has(name)),
        )

    @cached_property
    def label_set(self) -> LabelSet:
        """The classes in ``label_names``, or the three NLI classes if that table is absent."""
        return (
            LabelSet.of(self.read("label_names"))
            if self.has("label_names")
            else LabelSet()
        )

    @property
    def classes(self) -> tuple[str, ...]:
        """The class names, ordered by class id."""
        return self.label_set.names

    @property
    def n_classes(self) -> int:
        """The number of classes, which is also the number of logits per pair."""
        return len(self.label_set)

    @cached_property
    def label_aliases(self) -> Mapping[str, int]:
        """Mapping from label alias to class id, excluding aliases with an invalid class id."""
        return {
            alias: class_id
            for alias, class_id in self._spellings.items()
            if class_id in range(self.n_classes)
        }

    @cached_property
    def _spellings(self) -> Mapping[str, int]:
        has_custom_labels = self.label_set != LabelSet()
        default = (
            self.label_set.spellings() if has_custom_labels else aliases.LABEL_ALIASES
        )
        return self._aliases("label_aliases", default)

    @cached_property
    def header_aliases(self) -> Mapping[str, str]:
        """Mapping from header alias to canonical column name."""
        return self._aliases("header_aliases", aliases.HEADER_ALIASES)

    def pairs(
        self,
        splits: Sequence[str] = SPLITS,
        *,
        normalised: bool = False,
        spread: bool = False,
    ) -> DataFrame:
        """Return the text pairs of the given splits; native pairs are in split ``native_test``.

        Columns: corpus, split, pair_id, premise, hypothesis and genre (native pairs only).
        """
        df = project(
            self.collection(splits, spread=spread or normalised), _PAIR_COLUMNS
        )
        return normalise(df) if normalised else df

    def examples(
        self,
        splits: Sequence[str] = SPLITS,
        *,
        normalised: bool = False,
        spread: bool = False,
    ) -> DataFrame:
        """Return ``pairs`` plus ``gold``: the class id, or null if the label is not a valid class."""
        labelled_df = self.labels_as_given(splits, spread=spread or normalised)
        df = project(
            labelled_df, _PAIR_COLUMNS, gold=class_from_integer("gold", self.n_classes)
        )
        return normalise(df) if normalised else df

    def labels_as_given(
        self, splits: Sequence[str], *, spread: bool = False
    ) -> DataFrame:
        """Return ``pairs`` plus an unvalidated ``gold``: the numeric label or the resolved alias."""
        has_text_labels = NATIVE_TEST in splits and self.has("native_pairs")
        alias_expr = class_from_alias(
            "typed_label", self._spellings if has_text_labels else {}
        )
        df = self.collection(splits, spread=spread)
        return project(df, _PAIR_COLUMNS, gold=f"coalesce(label, {alias_expr})")

    def collection(self, splits: Sequence[str], *, spread: bool = False) -> DataFrame:
        """Union the benchmark and native pairs of the given splits, using ``COLLECTION_SCHEMA``."""
        df = empty_frame(self.spark, COLLECTION_SCHEMA)
        if benchmark_splits := [split for split in splits if split != NATIVE_TEST]:
            source_df = self.read("benchmark_pairs", spread=spread).where(
                is_in("split", benchmark_splits)
            )
            df = df.unionByName(source_df.drop("batch_id"), allowMissingColumns=True)
        if NATIVE_TEST in splits and self.has("native_pairs"):
            source_df = self.read("native_pairs", spread=spread).withColumnRenamed(
                "label", "typed_label"
            )
            df = df.unionByName(
                with_columns(source_df, split=f"'{NATIVE_TEST}'"),
                allowMissingColumns=True,
            )
        return df

    def uploads(self) -> DataFrame:
        """Read the uploaded files, repartitioned if needed for parallel decoding."""
        return self.read("uploaded_files", spread=True)

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        size_bytes = self.size(name)
        n_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_TASK[name],
        )
        n_scan_partitions = size_bytes // _MIN_SPLIT_BYTES + 1
        return (
            df.repartition(n_partitions, df.columns[0])
            if n_partitions > n_scan_partitions
            else df
        )

    def _aliases(self, name: str, default: Mapping) -> Mapping:
        if not self.has(name):
            return default
        max_rows = max(_MAX_ALIASES, 3 * len(default))
        spellings, canonical_values = (
            collect_bounded(self.read(name), max_rows, name).to_pydict().values()
        )
        return dict(zip(spellings, canonical_values))
