"""Jobs that compute metrics, analyses and reports from stored checkpoint logits."""

from paireval.plans.results.any_labels import evaluate_any_labels
from paireval.plans.results.comparisons import compare_checkpoints, run_to_run_variation
from paireval.plans.results.errors import (
    accuracy_by_leakage,
    accuracy_by_slice,
    always_wrong_pairs,
    confident_errors,
    top_confusions,
)
from paireval.plans.results.gaps import (
    bootstrap_gap_interval,
    gap_by_class,
    translationese_gap,
)
from paireval.plans.results.metrics import (
    accuracy_margin,
    class_report,
    confusion_matrix,
    fit_temperature,
    prediction_distribution,
    select_on_validation,
)
from paireval.plans.results.predictions import (
    align_predictions,
    export_native_predictions,
    prediction_table,
    rescoring_consistency,
    store_aligned_predictions,
    upsert_latest_logits,
)
from paireval.plans.results.reports import (
    final_report,
    metrics_documents,
    scorecard_display,
)

__all__ = [
    "accuracy_by_leakage",
    "accuracy_by_slice",
    "accuracy_margin",
    "align_predictions",
    "always_wrong_pairs",
    "bootstrap_gap_interval",
    "class_report",
    "compare_checkpoints",
    "confident_errors",
    "confusion_matrix",
    "evaluate_any_labels",
    "export_native_predictions",
    "final_report",
    "fit_temperature",
    "gap_by_class",
    "metrics_documents",
    "prediction_distribution",
    "prediction_table",
    "rescoring_consistency",
    "run_to_run_variation",
    "scorecard_display",
    "select_on_validation",
    "store_aligned_predictions",
    "top_confusions",
    "translationese_gap",
    "upsert_latest_logits",
]
