"""Model evaluation on normalised text. All splits share one code path, so only the data differs."""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import (
    CORPUS_SPLIT_KEY,
    EVALUATION_SPLITS,
    TEST,
    TEST_SPLITS,
    TEXT_COLUMNS,
)
from paireval.functions.labels import example_rejection_reason
from paireval.functions.literals import literal
from paireval.functions.numbers import round_half_even
from paireval.models.frozen import PairModel, predict
from paireval.models.trained import load_model, resolve_model_source
from paireval.operators.basics import (
    aggregate,
    run_concurrently,
    with_columns,
    checkpoint_dataframe,
    project,
)
from paireval.operators.integrity import published_sizes
from paireval.operators.joins import broadcast_if_small
from paireval.operators.metrics import (
    target_comparison_columns,
    to_metrics_documents,
    compute_metrics,
)
from paireval.operators.predictions import to_prediction_details, pivot_test_results
from paireval.operators.scorecards import build_scorecards
from paireval.operators.script import MEAN_RATIO_EXPR, passes, with_script_ratios
from paireval.operators.text import normalise
from paireval.plans.datasets.gate import DataQualityProfile, read_integrity_results
from paireval.settings import ScriptRule, Target
from paireval.sources import sinks
from paireval.sources.markdown import write_reports
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_NORMALISATION_DESCRIPTION = "Unicode NFC, white space collapsed and trimmed, case kept"


@dataclass(frozen=True)
class Evaluator:
    """Evaluates a model on any split with the same rules and records the model's source."""

    tables: Tables
    model: PairModel
    origin: str
    script: ScriptRule
    target: Target

    @classmethod
    def of(
        cls,
        tables: Tables,
        model: PairModel | str | None,
        script: ScriptRule,
        target: Target,
    ) -> Self:
        """Create an evaluator from a model instance, a path, or the data directory's default."""
        return cls(
            tables,
            load_model(tables, model),
            resolve_model_source(tables, model),
            script,
            target,
        )

    def evaluate_split(self, split: str, output_dir: str) -> DataFrame:
        """Evaluate a split, quarantining invalid examples, and write to ``<output_dir>/<split>``."""
        examples = self.tables.examples([split], spread=True)
        return self.evaluate(
            examples, f"{output_dir}/{split}", example_rejection_reason()
        )

    def evaluate(
        self, examples: DataFrame, output_dir: str, rejection_expr: str | None = None
    ) -> DataFrame:
        """Normalise and score a split, write predictions and metrics by corpus, and return the metrics.

        ``rejection_expr`` is a SQL expression giving the reason to quarantine an example, or null
        if it is valid. The text of a quarantined example is never passed to the model.
        """
        flagged = project(examples, "*", reason=rejection_expr or "string(NULL)")
        classes = self.tables.classes
        scored = checkpoint_dataframe(self._scored(flagged))
        documents = self._documents(scored)
        predictions = to_prediction_details(
            scored.where("reason IS NULL"), classes, "corpus", "pair_id"
        )
        write_options = {"by": ["corpus"], "only": self.tables.scope}
        write_tasks = [
            lambda: sinks.write_and_read(
                documents, f"{output_dir}/metrics", "json", **write_options
            ),
            lambda: sinks.write(
                predictions, f"{output_dir}/predictions", "csv", **write_options
            ),
        ]
        if rejection_expr:
            rejected = scored.where("reason IS NOT NULL")
            quarantined = rejected.selectExpr(
                "corpus", "pair_id", "premise", "hypothesis", "reason"
            )
            write_tasks.append(
                lambda: sinks.write(
                    quarantined, f"{output_dir}/quarantine", **write_options
                )
            )
        return run_concurrently(self.tables.spark, *write_tasks)[0]

    def _scored(self, examples: DataFrame) -> DataFrame:
        """Normalise all examples and add script ratios and predictions where ``reason`` is null."""

        def score(pairs: DataFrame) -> DataFrame:
            with_ratios = with_script_ratios(pairs, self.script)
            return predict(self.model, with_ratios, self.tables.n_classes)

        if not getattr(self.model, "accepts_blanks", False):
            valid = normalise(examples.where("reason IS NULL"))
            rejected = normalise(examples.where("reason IS NOT NULL"))
            return score(valid).unionByName(rejected, allowMissingColumns=True)

        # To avoid a second scan, mask rejected texts with empty strings and restore them after scoring.
        backup_columns = {
            f"faulty_{column}": f"IF(reason IS NULL, NULL, {column})"
            for column in TEXT_COLUMNS
        }
        masked_columns = {
            column: f"IF(reason IS NULL, {column}, '')" for column in TEXT_COLUMNS
        }
        model_input = with_columns(
            project(normalise(examples), "*", **backup_columns), **masked_columns
        )
        scored = score(model_input)
        added_columns = (
            name for name in scored.columns if name not in model_input.columns
        )
        return with_columns(
            scored,
            **{
                column: f"coalesce(faulty_{column}, {column})"
                for column in TEXT_COLUMNS
            },
            **{name: f"IF(reason IS NULL, {name}, NULL)" for name in added_columns},
        ).drop(*backup_columns)

    def _documents(self, scored: DataFrame) -> DataFrame:
        aggregations = {"n_rejected": "count(reason)", "mean_ratio": MEAN_RATIO_EXPR}
        test_accuracy_expr = (
            f"IF(split = '{TEST}', {round_half_even('accuracy', 2)}, NULL)"
        )
        length_budget = getattr(self.model, "length_budget", "the model's own")
        return to_metrics_documents(
            compute_metrics(
                scored, CORPUS_SPLIT_KEY, self.tables.classes, **aggregations
            ),
            *CORPUS_SPLIT_KEY,
            n_rejected="n_rejected",
            script=f"struct(mean_ratio, {passes('mean_ratio', self.script)} AS passed)",
            **target_comparison_columns(test_accuracy_expr, self.target),
            model=literal(self.origin),
            source=literal(self.tables.folder),
            preprocessing=literal(
                f"{_NORMALISATION_DESCRIPTION}; length budget: {length_budget}"
            ),
        )


def evaluate_benchmark_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: PairModel | str | None = None,
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Score each test split that passes data quality checks and compare it with the published target.

    ``status`` is the first failure among ``bad_labels``, ``wrong_size`` and ``wrong_script``, or
    ``ok``. Only corpora with status ``ok`` are scored and written to ``predictions`` and ``metrics``.
    """
    tables = Tables(spark, data_dir)
    evaluator = Evaluator.of(tables, model, script, target)
    examples = tables.examples([TEST], spread=True)
    split_stats = aggregate(
        with_script_ratios(normalise(examples), script),
        CORPUS_SPLIT_KEY,
        n_examples="count(*)",
        n_labelled="count(gold)",
        mean_ratio=MEAN_RATIO_EXPR,
    )
    check_results = checkpoint_dataframe(
        project(
            split_stats.join(
                published_sizes(tables.read("batch_manifest")),
                list(CORPUS_SPLIT_KEY),
                "left",
            ),
            ["corpus", "n_examples"],
            status=f"""CASE
                WHEN n_labelled < n_examples THEN 'bad_labels'
                WHEN n_examples <> coalesce(expected_rows, 0) THEN 'wrong_size'
                WHEN NOT {passes("mean_ratio", script)} THEN 'wrong_script'
                ELSE 'ok'
            END""",
        )
    )
    valid_examples = examples.join(
        broadcast_if_small(check_results.where("status = 'ok'")), "corpus", "left_semi"
    )
    output_dir = resolve_output_dir(spark, out_dir, "evaluate_benchmark_test")
    metrics = evaluator.evaluate(valid_examples, output_dir)
    metric_columns = (
        "accuracy",
        "macro_f1",
        "confusion",
        "difference_from_target",
        "within_tolerance",
    )
    return check_results.join(
        metrics.selectExpr("corpus", *metric_columns), "corpus", "left"
    )


def evaluate_all_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
    split: str | None = None,
    model: PairModel | str | None = None,
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Evaluate a model on validation, test and native_test, or only on ``split`` if given.

    Examples without a gold label or with an empty text are rejected. Each split has its own
    directory with ``predictions``, ``metrics`` and ``quarantine``, partitioned by corpus, so
    rerunning one split or corpus leaves the others untouched. Use ``publish_results`` if the output
    must also be safe against a run that fails midway.
    """
    if split not in (None, *EVALUATION_SPLITS):
        raise ValueError(f"The split must be one of {EVALUATION_SPLITS}, not {split!r}")
    evaluator = Evaluator.of(Tables(spark, data_dir, corpus), model, script, target)
    output_dir = resolve_output_dir(spark, out_dir, "evaluate_all_splits")
    splits = [split] if split else EVALUATION_SPLITS
    metrics = run_concurrently(
        spark, *(partial(evaluator.evaluate_split, s, output_dir) for s in splits)
    )
    return project(
        reduce(DataFrame.union, metrics),
        [
            *CORPUS_SPLIT_KEY,
            "n_examples",
            "n_rejected",
            "accuracy",
            "macro_f1",
            "gold_counts",
            "predicted_counts",
        ],
        script_ok="script.passed",
    )


def publish_evidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: PairModel | str | None = None,
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Publish each corpus's test scores with their data quality results and provenance.

    Writes ``gate`` and ``dataset_stats``, plus predictions and metrics under ``test`` and
    ``native_test``. From those files it builds ``scorecards`` and ``reports``, which show actual
    and published split sizes, script and leakage checks, input hashes, model and preprocessing.
    Failed checks are reported but do not fail the job. Returns the saved scorecards.
    """
    tables = Tables(spark, data_dir)
    evaluator = Evaluator.of(tables, model, script, target)
    output_dir = resolve_output_dir(spark, out_dir, "publish_evidence")
    quality_profile = DataQualityProfile(tables, output_dir, script)
    benchmark_metrics, native_metrics, *_ = run_concurrently(
        spark,
        *(
            partial(evaluator.evaluate_split, split, output_dir)
            for split in TEST_SPLITS
        ),
        quality_profile.record_checks,
        quality_profile.record_statistics,
    )
    scorecards = build_scorecards(
        pivot_test_results(benchmark_metrics.union(native_metrics), ["corpus"]), target
    )
    integrity_results = read_integrity_results(spark, output_dir, tables.classes)
    saved_scorecards = write_reports(
        scorecards.join(integrity_results, "corpus"), ["corpus"], output_dir
    )

    def check_passed_expr(check_name: str) -> str:
        return f"exists(integrity.checks, each -> each.check_name = '{check_name}' AND each.passed)"

    return project(
        saved_scorecards,
        ["corpus", "integrity.split_sizes", "integrity.published_sizes"],
        sizes_match=check_passed_expr("size"),
        script_ok=check_passed_expr("script"),
        leakage_free=check_passed_expr("leakage"),
        gate_passed="integrity.corpus_passed",
        n_test_scored="n_test",
        benchmark_accuracy="benchmark_accuracy",
        n_native_scored="coalesce(n_native, 0)",
        native_accuracy="native_accuracy",
        gap="gap",
        model="benchmark.model",
        preprocessing="benchmark.preprocessing",
    )
