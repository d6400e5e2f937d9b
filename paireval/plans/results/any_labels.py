"""Evaluation of classifiers whose label set is not known in advance."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import EVALUATION_KEY, EVALUATION_SPLITS
from paireval.functions.logits import all_finite, argmax
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.confusions import (
    SCORE_COLUMNS,
    count_confusion_cells,
    score_classes,
)
from paireval.operators.predictions import get_latest_predictions
from paireval.sources import sinks
from paireval.sources.aligned import open_tables
from paireval.storage import resolve_output_dir


def evaluate_any_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each evaluation over the classes inferred from its labels and predictions.

    Every benchmark label is a class, even a negative one, and a model may output any number of
    logits. A pair is scored on its latest attempt, provided all of that attempt's logits are
    finite. Returns one row per evaluation and class, with the predicted classes of its examples in
    ``predicted_as``. Writes one JSON document per evaluation to ``results``, containing accuracy,
    the classification report with macro and weighted averages, and the confusion counts.
    """
    tables = open_tables(spark, data_dir)
    prediction_expr = f"IF({all_finite('logits')}, bigint({argmax('logits')}), NULL)"
    labels = tables.labels_as_given(EVALUATION_SPLITS)
    predictions = get_latest_predictions(
        tables.read("model_logits"), labels, prediction_expr
    )
    class_scores = checkpoint_dataframe(
        score_classes(
            count_confusion_cells(predictions, EVALUATION_KEY), EVALUATION_KEY
        )
    )
    output_dir = resolve_output_dir(spark, out_dir, "evaluate_any_labels")
    sinks.write(
        _documents(class_scores), f"{output_dir}/results", "json", by=EVALUATION_KEY
    )
    return project(
        class_scores,
        [*EVALUATION_KEY, "label_id", "support"],
        predicted_as="CAST(confusions.predicted AS ARRAY<INT>)",
        predicted_counts="confusions.n",
        **{f"{score}_score": score for score in SCORE_COLUMNS},
        accuracy="n_correct / n_examples",
        macro_f1="macro_f1",
    )


def _documents(class_scores: DataFrame) -> DataFrame:
    """Build one document per evaluation, listing non-zero confusion cells with their gold class."""

    def average_expr(average_type: str) -> str:
        score_fields = ", ".join(
            f"first({average_type}_{score}) AS {score}" for score in SCORE_COLUMNS
        )
        return f"struct({score_fields}, n_examples AS support) AS {average_type}_avg"

    per_class_expr = f"sort_array(collect_list(struct(label_id, {', '.join(SCORE_COLUMNS)}, support)))"
    cells_expr = "transform(confusions, cell -> struct(label_id AS gold, cell.predicted, cell.n))"
    return aggregate(
        class_scores,
        [*EVALUATION_KEY, "n_examples"],
        accuracy="sum(hits) / n_examples",
        class_report=f"struct({per_class_expr} AS classes, {average_expr('macro')}, {average_expr('weighted')})",
        confusion=f"sort_array(flatten(collect_list({cells_expr})))",
    )
