"""Shared readers for the jobs in this package."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.domain import EVALUATION_KEY, EVALUATION_SPLITS
from paireval.functions.literals import is_in
from paireval.functions.numbers import percent
from paireval.operators.basics import aggregate
from paireval.operators.confusions import count_confusion_cells, score_classes
from paireval.operators.metrics import compute_metrics
from paireval.operators.predictions import get_scored_pairs
from paireval.sources.tables import Tables


def read_scored_pairs(
    tables: Tables, splits: Sequence[str] = EVALUATION_SPLITS
) -> DataFrame:
    """Return the predictions used to evaluate the given splits, joined to their examples."""
    logits = tables.read("model_logits").where(is_in("split", splits))
    return get_scored_pairs(logits, tables.examples(splits), tables.n_classes)


def read_summaries(
    tables: Tables, splits: Sequence[str] = EVALUATION_SPLITS
) -> DataFrame:
    """Return the confusion matrix and metrics for each evaluation that has scored pairs."""
    return compute_metrics(
        read_scored_pairs(tables, splits), EVALUATION_KEY, tables.classes
    )


def read_accuracies(
    tables: Tables, splits: Sequence[str] = EVALUATION_SPLITS
) -> DataFrame:
    """Return ``n``, ``n_correct`` and ``accuracy`` (as a percentage) for each evaluation."""
    n = "count(*)"
    n_correct = "count_if(gold = predicted)"
    aggregations = {"n": n, "n_correct": n_correct, "accuracy": percent(n_correct, n)}
    return aggregate(read_scored_pairs(tables, splits), EVALUATION_KEY, **aggregations)


def read_class_scores(
    tables: Tables, splits: Sequence[str] = EVALUATION_SPLITS
) -> DataFrame:
    """Return counts and metrics for each evaluation and each class in the label set."""
    confusion_cells = count_confusion_cells(
        read_scored_pairs(tables, splits), EVALUATION_KEY
    )
    return score_classes(confusion_cells, EVALUATION_KEY, tables.n_classes)
