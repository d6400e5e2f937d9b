"""Derive predictions from stored logits and join them to their gold labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.domain import EVALUATION_KEY, NATIVE_TEST, TEST
from paireval.functions.labels import class_columns, class_name
from paireval.functions.logits import aggregate_logits_by, prediction, softmax
from paireval.operators.basics import aggregate, project


def get_latest_attempts(model_logits: DataFrame, n_classes: int) -> DataFrame:
    """Return ``logits`` and ``predicted`` from the latest attempt for each evaluation and pair.

    ``predicted`` is null if that attempt is invalid. Logits are shuffled only if used downstream.
    """
    return aggregate(
        model_logits,
        [*EVALUATION_KEY, "pair_id"],
        logits=aggregate_logits_by("max_by", "attempt", n_classes),
        predicted=f"max_by({prediction('logits', n_classes)}, attempt)",
    )


def get_scored_pairs(
    model_logits: DataFrame, examples: DataFrame, n_classes: int
) -> DataFrame:
    """Return the predictions eligible for scoring, joined to all columns of their examples.

    A pair is included once per evaluation if its latest attempt is valid and it matches an example
    with a gold label in the same split.
    """
    valid_df = get_latest_attempts(model_logits, n_classes).where(
        "predicted IS NOT NULL"
    )
    return valid_df.join(examples.where("gold IS NOT NULL"), ["split", "pair_id"])


def get_latest_predictions(
    model_logits: DataFrame, examples: DataFrame, prediction_expr: str
) -> DataFrame:
    """Return ``get_scored_pairs`` rows without logits, for classes that are not known in advance.

    ``prediction_expr`` is SQL for an attempt's predicted class, or null if its logits are invalid.
    """
    keys = [*EVALUATION_KEY, "pair_id"]
    latest_df = aggregate(
        model_logits, keys, predicted=f"max_by({prediction_expr}, attempt)"
    )
    valid_df = latest_df.where("predicted IS NOT NULL")
    return valid_df.join(examples.where("gold IS NOT NULL"), ["split", "pair_id"])


def prediction_details_schema(classes: Sequence[str]) -> str:
    """Return the DDL schema of ``to_prediction_details`` output, excluding the leading columns."""
    probability_fields = ", ".join(
        f"{column} DOUBLE" for column in class_columns("prob", classes)
    )
    return f"""premise STRING, hypothesis STRING, gold_label_id INT, gold_label STRING,
        pred_label_id INT, pred_label STRING, correct BOOLEAN, {probability_fields}"""


def to_prediction_details(
    predictions: DataFrame, classes: Sequence[str], *leading_cols: str
) -> DataFrame:
    """Build the per-example table of texts, labels, correctness and class probabilities."""
    return project(
        project(predictions, "*", probabilities=softmax("logits", len(classes))),
        [*leading_cols, "premise", "hypothesis"],
        gold_label_id="gold",
        gold_label=class_name("gold", classes),
        pred_label_id="predicted",
        pred_label=class_name("predicted", classes),
        correct="gold = predicted",
        **{
            name: f"probabilities[{k}]"
            for k, name in enumerate(class_columns("prob", classes))
        },
    )


def pivot_test_results(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot test results into one row per group, with ``benchmark`` and ``native`` structs.

    The input must have one row per group and ``split``. Missing results are null.
    """
    return aggregate(
        project(results, [*keys, "split"], result="struct(*)"),
        keys,
        benchmark=f"first(result) FILTER (WHERE split = '{TEST}')",
        native=f"first(result) FILTER (WHERE split = '{NATIVE_TEST}')",
    )
