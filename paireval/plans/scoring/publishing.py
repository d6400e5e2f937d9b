"""Publish each corpus's predictions, metrics and report as one consistent release.

A release contains ``test`` and ``native_test``, each with ``predictions``, ``metrics`` and
``quarantine``, plus the ``scorecards`` and ``reports`` built from those saved metrics.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CLASS_NAMES, NATIVE_TEST, TEST, TEST_SPLITS
from paireval.functions.labels import example_rejection_reason
from paireval.models.frozen import PairModel
from paireval.operators.basics import aggregate, project
from paireval.operators.joins import broadcast_if_small
from paireval.operators.metrics import METRICS_DOCUMENT_SCHEMA
from paireval.operators.predictions import prediction_details_schema, pivot_test_results
from paireval.operators.scorecards import build_scorecards
from paireval.plans.scoring.evaluation import Evaluator
from paireval.settings import ScriptRule, Target
from paireval.sources.markdown import write_reports
from paireval.sources.releases import Published, Release
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_FAILURE_REASON_EXPR = """CASE
    WHEN native.n_rejected > 0 THEN 'bad_rows'
    WHEN NOT native.script.passed THEN 'wrong_script'
END"""


def publish_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
    without_native: bool = False,
    model: PairModel | str | None = None,
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Publish a new release for every corpus with a test split, or only for ``corpus`` if given.

    A corpus whose native set has an invalid example (bad_rows) or fails the script check
    (wrong_script) stays on its previous release and does not block other corpora.
    ``without_native`` leaves the native results pending. Earlier releases are never modified.
    Returns a summary of the currently published results.
    """
    tables = Tables(spark, data_dir, corpus)
    output_dir = resolve_output_dir(spark, out_dir, "publish_results")
    splits = [TEST] if without_native else TEST_SPLITS
    _evaluate_and_publish(
        Evaluator.of(tables, model, script, target),
        output_dir,
        _get_distinct_corpora(tables, TEST),
        *splits,
    )
    return tables.own_rows(
        summarise_published(Published(spark, output_dir), tables.classes)
    )


def republish_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
    model: PairModel | str | None = None,
    script: ScriptRule = ScriptRule(),
    target: Target = Target(),
) -> DataFrame:
    """Publish the benchmark results first, then republish the corpora that have a native set.

    A corpus whose native set is rejected (see ``publish_results``) therefore still gets its
    benchmark result, with the native result pending. Returns a summary of the published results
    after both releases.
    """
    tables = Tables(spark, data_dir, corpus)
    output_dir = resolve_output_dir(spark, out_dir, "republish_results")
    evaluator = Evaluator.of(tables, model, script, target)
    test_corpora = _get_distinct_corpora(tables, TEST)
    _evaluate_and_publish(evaluator, output_dir, test_corpora, TEST)
    _evaluate_and_publish(
        evaluator,
        output_dir,
        test_corpora.intersect(_get_distinct_corpora(tables, NATIVE_TEST)),
        *TEST_SPLITS,
    )
    return tables.own_rows(
        summarise_published(Published(spark, output_dir), tables.classes)
    )


def read_published_predictions(
    published: Published, split: str, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Read each corpus's current predictions for a test split. ``classes`` sets the schema."""
    schema = f"corpus STRING, pair_id BIGINT, {prediction_details_schema(classes)}"
    return published.read(f"{split}/predictions", schema, "csv")


def read_published_metrics(published: Published, split: str) -> DataFrame:
    """Read each corpus's current metrics for a test split."""
    return published.read(
        f"{split}/metrics", f"corpus STRING, {METRICS_DOCUMENT_SCHEMA}", "json"
    )


def summarise_published(
    published: Published, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Return each corpus's release_no, latest failure, and current counts, accuracies and gap."""
    summary = published.corpora
    for split in TEST_SPLITS:
        predictions = read_published_predictions(published, split, classes)
        row_counts = aggregate(predictions, ["corpus"], n="count(*)")
        split_metrics = read_published_metrics(published, split).join(
            row_counts, "corpus", "left"
        )
        split_metrics = project(
            split_metrics, "corpus", **{split: "struct(n, accuracy)"}
        )
        summary = summary.join(split_metrics, "corpus", "left")
    gaps = published.read("scorecards", "corpus STRING, gap DOUBLE", "json")
    return project(
        summary.join(gaps, "corpus", "left"),
        ["corpus", "release_no", "failure"],
        n_test=f"coalesce({TEST}.n, 0)",
        n_native=f"coalesce({NATIVE_TEST}.n, 0)",
        benchmark_accuracy=f"{TEST}.accuracy",
        native_accuracy=f"{NATIVE_TEST}.accuracy",
        gap="gap",
    )


def _get_distinct_corpora(tables: Tables, split: str) -> DataFrame:
    return tables.pairs([split]).select("corpus").distinct()


def _evaluate_and_publish(
    evaluator: Evaluator, output_dir: str, corpora: DataFrame, *splits: str
) -> None:
    """Evaluate the corpora on each split, then write reports for and publish those that pass."""
    tables = evaluator.tables
    corpora = broadcast_if_small(corpora)
    metrics = []
    with Release(tables.spark, output_dir) as release:
        for split in splits:
            examples = tables.examples([split], spread=True).join(
                corpora, "corpus", "semi"
            )
            split_metrics = evaluator.evaluate(
                examples, f"{release.folder}/{split}", example_rejection_reason()
            )
            metrics.append(split_metrics)
        pivoted_metrics = pivot_test_results(
            reduce(DataFrame.union, metrics), ["corpus"]
        )
        scorecards = build_scorecards(pivoted_metrics, evaluator.target)
        write_reports(
            scorecards.where(f"({_FAILURE_REASON_EXPR}) IS NULL"),
            ["corpus"],
            release.folder,
        )
        release.write_manifest(
            project(scorecards, "corpus", failure=_FAILURE_REASON_EXPR)
        )
