"""Jobs that run inference with a frozen model."""

from paireval.plans.scoring.evaluation import (
    evaluate_all_splits,
    evaluate_benchmark_test,
    publish_evidence,
)
from paireval.plans.scoring.pairs import (
    normalisation_effect,
    sampled_accuracy,
    score_pairs,
    score_pairs_by_join,
)
from paireval.plans.scoring.publishing import publish_results, republish_results
from paireval.plans.scoring.submission import (
    evaluate_corpus_files,
    evaluate_native_files,
    predict_both_sets,
)

__all__ = [
    "evaluate_all_splits",
    "evaluate_benchmark_test",
    "evaluate_corpus_files",
    "evaluate_native_files",
    "normalisation_effect",
    "predict_both_sets",
    "publish_evidence",
    "publish_results",
    "republish_results",
    "sampled_accuracy",
    "score_pairs",
    "score_pairs_by_join",
]
