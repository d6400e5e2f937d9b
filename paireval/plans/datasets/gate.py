"""The data quality gate that a corpus must pass before training, and its audit reports.

Reports are saved as JSON documents: one per corpus in ``corpora``, and one per input file, with
its SHA-256, in ``input_files``. The layout is the same for any number of files. A single-corpus
run overwrites only that corpus's document and writes its hashes to a separate partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import BENCHMARK_SPLITS, CLASS_NAMES, NATIVE_TEST, SPLITS, TRAIN
from paireval.functions.labels import class_columns
from paireval.functions.literals import literal
from paireval.operators.basics import (
    aggregate,
    run_concurrently,
    checkpoint_dataframe,
    project,
)
from paireval.operators.integrity import profile_splits, run_checks
from paireval.operators.script import passes
from paireval.settings import ScriptRule
from paireval.sources import sinks
from paireval.sources.fingerprints import FINGERPRINTS, fingerprint_files
from paireval.sources.tables import Tables
from paireval.storage import to_path_segment, resolve_output_dir

_VERDICT_SCHEMA = """corpus STRING, corpus_passed BOOLEAN,
    checks ARRAY<STRUCT<check_name: STRING, violations: BIGINT, passed: BOOLEAN>>"""

_STATISTICS_SCHEMA = """
    corpus STRING,
    splits ARRAY<STRUCT<
        split: STRING, n_rows: BIGINT, expected_rows: BIGINT, n_empty: BIGINT, unique_pairs: BIGINT,
        labels: STRUCT<{class_counts}, n_unlabelled: BIGINT>,
        script: STRUCT<mean_ratio: DOUBLE, min_ratio: DOUBLE, pct_pure: DOUBLE, passed: BOOLEAN>,
        shared_with: STRUCT<train: BIGINT, validation: BIGINT, test: BIGINT, native_test: BIGINT>
    >>,
    split_sizes ARRAY<BIGINT>,
    published_sizes ARRAY<BIGINT>,
    leakage STRING,
    n_input_files BIGINT,
    input_files_at STRING
"""


class DocumentSet(NamedTuple):
    """A saved report, with one row per corpus and one row per input file.

    A file's ``run`` is ``all`` for a full run, or ``for-<corpus>`` for a single-corpus run.
    """

    corpora: DataFrame
    input_files: DataFrame


def verify_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
    script: ScriptRule = ScriptRule(),
) -> DataFrame:
    """Check each corpus's labels, empty texts, published sizes, script and leakage.

    Each check runs on all examples and counts its violations. Leakage covers only training pairs
    that also occur in another split of the same corpus. Writes each corpus's check results and the
    SHA-256 of every input file to ``gate``.
    """
    folder = resolve_output_dir(spark, out_dir, "verify_data")
    return DataQualityProfile(
        Tables(spark, data_dir, corpus), folder, script
    ).record_checks()


def dataset_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
    script: ScriptRule = ScriptRule(),
) -> DataFrame:
    """Profile each split's size, labels, distinct pairs, script and overlap with training data.

    Writes one nested JSON document per corpus and the SHA-256 of every input file to
    ``dataset_stats``. Returns one row per corpus and split, read back from that output.
    """
    folder = resolve_output_dir(spark, out_dir, "dataset_stats")
    tables = Tables(spark, data_dir, corpus)
    DataQualityProfile(tables, folder, script).record_statistics()
    saved_df = tables.own_rows(read_statistics(spark, folder, tables.classes).corpora)
    return project(
        saved_df.selectExpr("corpus", "inline(splits)"),
        ["corpus", "split", "n_rows", "expected_rows", "labels.*", "unique_pairs"],
        pairs_in_train=f"shared_with.{TRAIN}",
        mean_ratio="script.mean_ratio",
    )


def read_statistics(
    spark: SparkSession, out_dir: str, classes: Sequence[str] = CLASS_NAMES
) -> DocumentSet:
    """Read the documents that ``dataset_stats`` wrote to ``out_dir``."""
    count_fields = ", ".join(
        f"{column}: BIGINT" for column in class_columns("n", classes)
    )
    schema = _STATISTICS_SCHEMA.format(class_counts=count_fields)
    return _read_documents(spark, f"{out_dir}/dataset_stats", schema)


def read_verdicts(spark: SparkSession, out_dir: str) -> DocumentSet:
    """Read the documents that ``verify_data`` wrote to ``out_dir``."""
    return _read_documents(spark, f"{out_dir}/gate", _VERDICT_SCHEMA)


def read_integrity_results(
    spark: SparkSession, out_dir: str, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Join each corpus's saved statistics and check results into an ``integrity`` struct."""
    statistics = read_statistics(spark, out_dir, classes)
    verdicts = read_verdicts(spark, out_dir)
    joined_df = statistics.corpora.join(verdicts.corpora, "corpus")
    return project(joined_df, "corpus", integrity="struct(*)")


class DataQualityProfile:
    """A single-pass profile of the examples and input files, used for all quality gate outputs."""

    def __init__(
        self,
        tables: Tables,
        folder: str,
        script: ScriptRule,
        splits: Sequence[str] = SPLITS,
    ) -> None:
        self._spark = tables.spark
        self._folder = folder
        self._script = script
        self._scope = tables.scope
        self._classes = tables.classes
        source_tables = ["benchmark_pairs", "batch_manifest"]
        if NATIVE_TEST in splits:
            source_tables += filter(tables.has, ["native_pairs", "label_aliases"])
        tables.check_columns(*source_tables)

        def compute_profile() -> DataFrame:
            examples_df = tables.examples(splits, normalised=True)
            manifest_df = tables.read("batch_manifest")
            return checkpoint_dataframe(
                profile_splits(examples_df, manifest_df, script, tables.classes)
            )

        def compute_fingerprints() -> DataFrame:
            return fingerprint_files(self._spark, list(map(tables.path, source_tables)))

        self.profile, self._input_files = run_concurrently(
            self._spark, compute_profile, compute_fingerprints
        )

    def record_checks(self) -> DataFrame:
        """Write each corpus's check results, and return one row per corpus and check."""
        checks_df = run_checks(self.profile, self._script)
        verdicts_df = aggregate(
            checks_df,
            ["corpus", "corpus_passed"],
            checks="sort_array(collect_list(struct(check_name, violations, passed)))",
        )
        self._write_documents(verdicts_df, "gate")
        return checks_df

    def record_statistics(self) -> None:
        """Write each corpus's statistics."""
        label_counts = ", ".join([*class_columns("n", self._classes), "n_unlabelled"])
        overlap_fields = ", ".join(
            f"IF(split = '{s}', NULL, shared_with_{s}) AS {s}" for s in SPLITS
        )
        script_passed = passes("mean_ratio", self._script)

        def sum_per_split(size_col: str, splits: Sequence[str]) -> str:
            size_exprs = (
                f"coalesce(sum({size_col}) FILTER (WHERE split = '{s}'), 0)"
                for s in splits
            )
            return f"array({', '.join(size_exprs)})"

        has_leakage = f"count_if(split = '{TRAIN}' AND shared_with_any > 0) > 0"
        documents_df = aggregate(
            self.profile,
            ["corpus"],
            splits=f"""sort_array(collect_list(struct(
                split, n_rows, expected_rows, n_empty, unique_pairs,
                struct({label_counts}) AS labels,
                struct(mean_ratio, min_ratio, pct_pure, {script_passed} AS passed) AS script,
                struct({overlap_fields}) AS shared_with
            )) FILTER (WHERE n_rows > 0))""",
            split_sizes=sum_per_split("n_rows", SPLITS),
            published_sizes=sum_per_split("expected_rows", BENCHMARK_SPLITS),
            leakage=f"IF({has_leakage}, 'FAIL', 'PASS')",
        )
        self._write_documents(documents_df.where("size(splits) > 0"), "dataset_stats")

    def _write_documents(self, corpora_df: DataFrame, report_name: str) -> None:
        files_df, folder = self._input_files, f"{self._folder}/{report_name}"
        run_name = (
            f"for-{to_path_segment(*self._scope.values())}" if self._scope else "all"
        )
        hashes_path = literal(
            f"{report_name}/input_files/run={to_path_segment(run_name)}"
        )
        corpora_df = project(
            corpora_df,
            "*",
            n_input_files=f"{files_df.count()}L",
            input_files_at=hashes_path,
        )
        files_df = project(files_df, "*", run=literal(run_name))
        corpus_partitioning = {"by": ["corpus"], "only": self._scope}
        run_partitioning = {"by": ["run"], "only": self._scope and {"run": run_name}}
        run_concurrently(
            self._spark,
            lambda: sinks.write(
                corpora_df, f"{folder}/corpora", "json", **corpus_partitioning
            ),
            lambda: sinks.write(
                files_df, f"{folder}/input_files", "json", **run_partitioning
            ),
        )


def _read_documents(spark: SparkSession, folder: str, schema: str) -> DocumentSet:
    return DocumentSet(
        sinks.read(spark, f"{folder}/corpora", schema, "json", by=["corpus"]),
        sinks.read(
            spark, f"{folder}/input_files", f"{FINGERPRINTS}, run STRING", "json"
        ),
    )
