"""Standard classification metrics for each evaluation."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CHECKPOINT_KEY, EVALUATION_KEY, TEST, VALIDATION
from paireval.functions.literals import literal
from paireval.functions.logits import cross_entropy
from paireval.functions.numbers import (
    margin_of_error_points,
    percent,
    sampling_variance,
)
from paireval.models.calibration import fit_temperatures
from paireval.operators import metrics
from paireval.operators.basics import project
from paireval.operators.confusions import SCORE_COLUMNS, group_window_spec
from paireval.plans.results.scored import (
    read_accuracies,
    read_class_scores,
    read_scored_pairs,
)
from paireval.settings import Target
from paireval.sources.aligned import open_tables


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation's confusion matrix over all classes, with one row per cell.

    ``observed`` flags the cells whose two classes both occur among the labels or predictions.
    """
    is_observed = "support + n_predicted > 0"
    matrix_rows = project(
        read_class_scores(open_tables(spark, data_dir)),
        "*",
        counts="map_from_entries(confusions)",
        occurring=f"collect_list({is_observed}) {group_window_spec(EVALUATION_KEY)}",
    )
    return project(
        project(
            matrix_rows, ["*", "posexplode(occurring) AS (predicted, predicted_occurs)"]
        ),
        EVALUATION_KEY,
        gold_label_id="label_id",
        pred_label_id="predicted",
        n="coalesce(counts[predicted], 0)",
        observed=f"{is_observed} AND predicted_occurs",
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted avgs."""
    tables = open_tables(spark, data_dir)
    class_scores = tables.label_set.named(
        read_class_scores(tables), label_name="label_id"
    )

    def row_expr(*values: str) -> str:
        names = ("row_name", *(f"{score}_score" for score in SCORE_COLUMNS), "support")
        return f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, names))})"

    class_row = row_expr("label_name", *SCORE_COLUMNS, "support")
    summary_rows = [
        row_expr("'accuracy'", "NULL", "NULL", "n_correct / n_examples", "n_examples"),
        row_expr(
            "'macro avg'", *(f"macro_{score}" for score in SCORE_COLUMNS), "n_examples"
        ),
        row_expr(
            "'weighted avg'",
            *(f"weighted_{score}" for score in SCORE_COLUMNS),
            "n_examples",
        ),
    ]
    is_last_class = f"label_id = {tables.n_classes - 1}"
    report_rows = f"IF({is_last_class}, array({class_row}, {', '.join(summary_rows)}), array({class_row}))"
    return class_scores.selectExpr(*EVALUATION_KEY, f"inline({report_rows})")


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and gold class counts, and flag models that collapsed to one class."""
    window = group_window_spec(EVALUATION_KEY)
    return project(
        read_class_scores(open_tables(spark, data_dir)),
        [*EVALUATION_KEY, "label_id", "support AS n_gold", "n_predicted"],
        shift_pts=percent("n_predicted - support", "n_examples"),
        collapsed=f"max(n_predicted) {window} = n_examples AND max(support) {window} < n_examples",
    )


def accuracy_margin(
    spark: SparkSession, data_dir: str, *, target: Target = Target()
) -> DataFrame:
    """Return accuracy, its 95% margin of error and, on test splits, its difference from target."""
    test_accuracy_expr = f"IF(split = '{TEST}', accuracy, NULL)"
    return project(
        read_accuracies(open_tables(spark, data_dir)),
        [*EVALUATION_KEY, "n", "n_correct", "accuracy"],
        margin_pts=margin_of_error_points(sampling_variance("n_correct", "n")),
        difference_pts=f"{test_accuracy_expr} - {literal(target.accuracy)}",
        within_tolerance=metrics.is_within_tolerance(test_accuracy_expr, target),
    )


def select_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best checkpoint by validation accuracy, and report only its test accuracy.

    Ties are broken by lowest step. Scores are fractions, and test results never affect selection.
    """
    tables = open_tables(spark, data_dir)
    split_metrics = metrics.compute_metrics(
        read_scored_pairs(tables, [VALIDATION, TEST]),
        EVALUATION_KEY,
        tables.classes,
        eval_loss=f"avg({cross_entropy('logits', 'gold', tables.n_classes)})",
    )
    test_accuracy_expr = f"IF(split = '{TEST}', n_correct / n, NULL)"
    with_test_accuracy = project(
        split_metrics,
        "*",
        on_test=f"max({test_accuracy_expr}) OVER (PARTITION BY run_id, step)",
    )
    is_best = (
        "row_number() OVER (PARTITION BY run_id ORDER BY n_correct / n DESC, step) = 1"
    )
    return project(
        project(
            with_test_accuracy.where(f"split = '{VALIDATION}'"), "*", selected=is_best
        ),
        [*CHECKPOINT_KEY, "n"],
        eval_accuracy="n_correct / n",
        eval_macro_f1=metrics.macro_average("class_f1"),
        eval_loss="eval_loss",
        selected="selected",
        test_accuracy="IF(selected, on_test, NULL)",
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each checkpoint's calibration temperature, from 0.05 to 20, on the validation split."""
    tables = open_tables(spark, data_dir)
    return fit_temperatures(
        read_scored_pairs(tables, [VALIDATION]), CHECKPOINT_KEY, tables.n_classes
    )
