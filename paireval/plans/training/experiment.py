"""End-to-end experiment pipeline, from the data quality gate to the report."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import NATIVE_TEST, SPLITS, TEST_SPLITS
from paireval.models.linear import WordClassifier
from paireval.operators.basics import (
    aggregate,
    run_concurrently,
    local_frame,
    checkpoint_dataframe,
)
from paireval.operators.joins import broadcast_if_small
from paireval.operators.predictions import pivot_test_results
from paireval.operators.scorecards import build_scorecards, with_training_summary
from paireval.plans.datasets.gate import DataQualityProfile, read_integrity_results
from paireval.plans.scoring.evaluation import Evaluator
from paireval.plans.training.per_corpus import CorpusModels
from paireval.settings import ScriptRule, Target, TrainingConfig
from paireval.sources.markdown import write_reports
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_SIZE_COLUMN_TO_SPLIT = dict(
    zip(("n_train", "n_validation", "n_test", "n_native"), SPLITS)
)
_METRIC_COLUMNS = (
    "best_validation_accuracy AS validation_accuracy",
    "benchmark_accuracy",
    "native_accuracy",
    "difference_from_target",
    "within_tolerance",
    "gap",
)
_SELECTION_SCHEMA = """corpus STRING, best_accuracy DOUBLE, selected_epoch DOUBLE,
    training STRUCT<
        n_train: BIGINT, n_validation: BIGINT, seed: BIGINT, epochs: INT, patience: INT,
        learning_rate: DOUBLE, weight_decay: DOUBLE, batch_size: BIGINT
    >"""


def reproduce_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: TrainingConfig = TrainingConfig(),
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Run the quality gate, then train, select, evaluate and report on one model per corpus.

    A corpus that fails the gate or lacks a benchmark split is skipped, and its metrics are null.
    The stages write ``gate`` and ``dataset_stats``; ``checkpoints`` and ``models``; ``test`` and
    ``native_test``; ``scorecards`` and ``reports``. On a rerun with the same output directory,
    training resumes from the latest checkpoints and all results are overwritten, even if the new
    results are empty. The model of a corpus that no longer passes is kept, but is not evaluated
    or reported.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "reproduce_end_to_end")
    corpora = _run_quality_gate(tables, output_dir, script)
    eligible_corpora = corpora.where(
        "gate_passed AND least(n_train, n_validation, n_test) > 0"
    )
    models = CorpusModels(tables, output_dir, WordClassifier())
    selections = [
        {
            "corpus": corpus,
            "best_accuracy": run.best.eval_accuracy,
            "selected_epoch": run.best.epoch,
            "training": dict(
                asdict(training), n_train=run.n_train, n_validation=run.n_validation
            ),
        }
        for runs in models.train(eligible_corpora, training)
        for corpus, run in runs.items()
    ]

    evaluator = Evaluator(
        tables, models, "the corpus's own, saved in models", script, target
    )
    eligible_keys = broadcast_if_small(eligible_corpora.select("corpus"))

    def evaluate_split(split: str) -> DataFrame:
        examples = tables.examples([split], spread=True).join(
            eligible_keys, "corpus", "left_semi"
        )
        return evaluator.evaluate(examples, f"{output_dir}/{split}")

    benchmark_metrics, native_metrics = run_concurrently(
        spark, *(partial(evaluate_split, split) for split in TEST_SPLITS)
    )
    scorecards = build_scorecards(
        pivot_test_results(benchmark_metrics.union(native_metrics), ["corpus"]), target
    )
    scorecards = with_training_summary(
        scorecards, local_frame(spark, selections, _SELECTION_SCHEMA), "corpus"
    )
    integrity_results = read_integrity_results(spark, output_dir, tables.classes)
    saved_scorecards = write_reports(
        scorecards.join(integrity_results, "corpus"), ["corpus"], output_dir
    )
    return corpora.join(
        saved_scorecards.selectExpr("corpus", *_METRIC_COLUMNS), "corpus", "left"
    )


def _run_quality_gate(tables: Tables, output_dir: str, script: ScriptRule) -> DataFrame:
    """Run the quality checks and return split sizes and ``gate_passed`` per benchmark corpus."""
    profiler = DataQualityProfile(tables, output_dir, script)
    checks, _ = run_concurrently(
        tables.spark, profiler.record_checks, profiler.record_statistics
    )
    split_sizes = aggregate(
        profiler.profile.where("n_rows > 0"),
        ["corpus"],
        in_benchmark=f"bool_or(split <> '{NATIVE_TEST}')",
        **{
            name: f"sum(IF(split = '{split}', n_rows, 0))"
            for name, split in _SIZE_COLUMN_TO_SPLIT.items()
        },
    )
    gate_results = aggregate(checks, ["corpus"], gate_passed="bool_and(passed)")
    return checkpoint_dataframe(
        split_sizes.where("in_benchmark")
        .drop("in_benchmark")
        .join(gate_results, "corpus")
    )
