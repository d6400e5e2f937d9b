"""Summary metrics for each model. Differences are computed from the rounded accuracies."""

from pyspark.sql import DataFrame

from paireval.functions.literals import literal
from paireval.functions.numbers import format_percent, format_points, round_half_even
from paireval.operators.basics import project
from paireval.operators.metrics import target_comparison_columns
from paireval.settings import Target

PENDING_PLACEHOLDER = "_pending_"

DISPLAY_COLUMNS = {
    "size_text": "format_string('%,d', n_test)",
    "benchmark_text": format_percent("benchmark_accuracy"),
    "difference_text": format_points("difference_from_target"),
    "tolerance_text": "IF(within_tolerance, 'WITHIN', 'OUTSIDE')",
    "native_text": f"coalesce({format_percent('native_accuracy')}, '{PENDING_PLACEHOLDER}')",
    "gap_text": f"coalesce({format_points('gap')}, '{PENDING_PLACEHOLDER}')",
}


def build_scorecards(results: DataFrame, target: Target) -> DataFrame:
    """Add summary metrics derived from the ``benchmark`` and ``native`` metrics structs.

    Models without a benchmark result are dropped. Without a native result, the native metrics
    and ``gap`` are null.
    """
    return project(
        results.where("benchmark IS NOT NULL"),
        "*",
        n_test="benchmark.n_examples",
        benchmark_accuracy="benchmark.accuracy",
        published_target=literal(float(target.accuracy)),
        **target_comparison_columns("benchmark.accuracy", target),
        n_native="native.n_examples",
        native_accuracy="native.accuracy",
        gap=round_half_even("benchmark.accuracy - native.accuracy", 2),
    )


def with_training_summary(
    scorecards_df: DataFrame, training_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join a training summary that has ``best_accuracy`` and ``selected_epoch`` columns."""
    joined_df = scorecards_df.join(training_df, join_key, "left")
    best_accuracy_pct = round_half_even("100 * best_accuracy", 2)
    return project(joined_df, "*", best_validation_accuracy=best_accuracy_pct).drop(
        "best_accuracy"
    )
