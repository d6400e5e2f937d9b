"""Jobs that save metrics and build scorecards and reports from them."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CHECKPOINT_KEY, EVALUATION_KEY, TEST_SPLITS
from paireval.functions.literals import literal
from paireval.operators.basics import (
    run_concurrently,
    collect_bounded,
    checkpoint_dataframe,
    project,
)
from paireval.operators.history import get_best_validations
from paireval.operators.metrics import METRICS_DOCUMENT_SCHEMA, to_metrics_documents
from paireval.operators.predictions import pivot_test_results
from paireval.operators.scorecards import (
    DISPLAY_COLUMNS,
    build_scorecards,
    with_training_summary,
)
from paireval.plans.results.scored import read_summaries
from paireval.settings import Target
from paireval.sources import sinks
from paireval.sources.aligned import open_tables
from paireval.sources.markdown import write_reports
from paireval.storage import resolve_output_dir

_METRICS_SCHEMA = f"run_id BIGINT, step INT, split STRING, {METRICS_DOCUMENT_SCHEMA}"
# Maximum number of stale partitions to clear one at a time. Above this, use a full refresh.
_MAX_STALE_EVALUATIONS = 10_000


def metrics_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: int | None = None,
    step: int | None = None,
    split: str | None = None,
) -> DataFrame:
    """Save each evaluation's metrics as a nested JSON document and return all saved metrics.

    Without filters, overwrites all of ``metrics``. Filtering by run, step or split overwrites only
    the matching documents and removes those whose evaluation no longer has scored pairs.
    """
    summaries = read_summaries(open_tables(spark, data_dir))
    output_dir = resolve_output_dir(spark, out_dir, "metrics_documents")
    filters = zip(EVALUATION_KEY, (run_id, step, split))
    predicate = " AND ".join(
        f"{key} = {literal(value)}" for key, value in filters if value is not None
    )
    saved_metrics = (
        _save_selected_metrics(summaries, output_dir, predicate)
        if predicate
        else _save_all_metrics(summaries, output_dir)
    )
    return project(
        saved_metrics,
        [*EVALUATION_KEY, "n_examples", "accuracy", "macro_f1"],
        class_f1="class_report.classes.f1",
        confusion="confusion",
    )


def final_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: Target = Target(),
) -> DataFrame:
    """Build each tested checkpoint's scorecard: accuracy, target, gap and best validation.

    Saves results to ``metrics`` and ``training``, then builds the scorecards from those files.
    Missing native or training results are reported as pending. Writes ``scorecards``, Markdown
    ``reports``, and ``without_benchmark``, which lists checkpoints with only a native result. A
    rerun overwrites all of these outputs.
    """
    tables = open_tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "final_report")
    best_validations = get_best_validations(tables.read_if_present("trainer_log"))
    metrics, training = run_concurrently(
        spark,
        lambda: _save_all_metrics(read_summaries(tables, TEST_SPLITS), output_dir),
        lambda: sinks.write_and_read(
            best_validations, f"{output_dir}/training", "json"
        ),
    )
    results = pivot_test_results(metrics, CHECKPOINT_KEY)
    native_only = results.where("benchmark IS NULL AND native IS NOT NULL").select(
        *CHECKPOINT_KEY
    )
    scorecards = with_training_summary(
        build_scorecards(results, target), training, "run_id"
    )
    saved_scorecards, _ = run_concurrently(
        spark,
        lambda: write_reports(scorecards, CHECKPOINT_KEY, output_dir),
        lambda: sinks.write(native_only, f"{output_dir}/without_benchmark", "json"),
    )
    benchmark_columns = [
        "n_test",
        "benchmark_accuracy",
        "difference_from_target",
        "within_tolerance",
    ]
    native_columns = ["n_native", "native_accuracy", "gap"]
    selection_columns = ["best_validation_accuracy", "selected_epoch"]
    return saved_scorecards.selectExpr(
        *CHECKPOINT_KEY, *benchmark_columns, *native_columns, *selection_columns
    )


def scorecard_display(
    spark: SparkSession, data_dir: str, *, target: Target = Target()
) -> DataFrame:
    """Format each tested checkpoint's key metrics as they appear in the report."""
    documents = to_metrics_documents(
        read_summaries(open_tables(spark, data_dir), TEST_SPLITS), *EVALUATION_KEY
    )
    scorecards = build_scorecards(pivot_test_results(documents, CHECKPOINT_KEY), target)
    return project(scorecards, CHECKPOINT_KEY, **DISPLAY_COLUMNS)


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the metrics documents under ``out_dir``, or return an empty DataFrame if none exist."""
    return sinks.read(
        spark, f"{out_dir}/metrics", _METRICS_SCHEMA, "json", by=EVALUATION_KEY
    )


def _save_all_metrics(summaries: DataFrame, output_dir: str) -> DataFrame:
    sinks.write(
        to_metrics_documents(summaries, *EVALUATION_KEY),
        f"{output_dir}/metrics",
        "json",
        by=EVALUATION_KEY,
    )
    return read_metrics(summaries.sparkSession, output_dir)


def _save_selected_metrics(
    summaries: DataFrame, output_dir: str, predicate: str
) -> DataFrame:
    spark = summaries.sparkSession
    path = f"{output_dir}/metrics"
    documents = checkpoint_dataframe(
        to_metrics_documents(summaries.where(predicate), *EVALUATION_KEY)
    )
    existing_keys = (
        read_metrics(spark, output_dir).where(predicate).select(*EVALUATION_KEY)
    )
    stale_keys = existing_keys.join(documents, list(EVALUATION_KEY), "left_anti")
    for partition in collect_bounded(
        stale_keys, _MAX_STALE_EVALUATIONS, "the withdrawals"
    ).to_pylist():
        sinks.clear_partition(documents, path, partition, "json")
    sinks.write(documents, path, "json", by=EVALUATION_KEY, keep_others=True)
    return read_metrics(spark, output_dir)
