"""Classification metrics for many evaluations at once, with one row or document per evaluation.

Predictions (rows with ``gold`` and ``predicted`` classes) are reduced to one confusion matrix per
group before the shuffle. All other metrics are SQL expressions over that matrix. Use the
``confusions`` module for label sets whose matrix is too large for a single row.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.domain import MAX_UNROLLED_CLASSES
from paireval.functions.arrays import add_elementwise, bind_once, dense, total
from paireval.functions.literals import array_literal, literal
from paireval.functions.numbers import percent, round_half_even
from paireval.operators.basics import aggregate, project
from paireval.settings import Target

# A dense confusion matrix with this many classes takes 32 MB.
MAX_DENSE_MATRIX_CLASSES = 2_000

_SCORE_COLUMNS = ("precision", "recall", "f1")
_SCORES_TYPE = "precision: DOUBLE, recall: DOUBLE, f1: DOUBLE, support: BIGINT"

METRICS_DOCUMENT_SCHEMA = f"""n_examples BIGINT, accuracy DOUBLE, macro_f1 DOUBLE,
    class_report STRUCT<
        classes: ARRAY<STRUCT<label: STRING, {_SCORES_TYPE}>>,
        macro_avg: STRUCT<{_SCORES_TYPE}>,
        weighted_avg: STRUCT<{_SCORES_TYPE}>
    >,
    confusion ARRAY<ARRAY<BIGINT>>, gold_counts ARRAY<BIGINT>, predicted_counts ARRAY<BIGINT>"""


def class_counts(class_id: str, n_classes: int) -> str:
    """Return a SQL aggregate that counts rows per class, as an array in class order."""
    return (
        f"array({', '.join(f'count_if({class_id} = {k})' for k in range(n_classes))})"
    )


def compute_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    classes: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Return one row per group with ``confusion``, ``class_names``, scores and extra measures.

    Rows with a null gold label or prediction contribute only to the extra measures.
    """
    matrices_df = build_confusion_matrices(
        predictions, keys, len(classes), "1", **measures
    )
    return with_scores(project(matrices_df, "*", class_names=array_literal(classes)))


def build_confusion_matrices(
    predictions: DataFrame,
    keys: Sequence[str],
    n_classes: int,
    weight: str,
    /,
    **measures: str,
) -> DataFrame:
    """Compute each group's measures and ``confusion`` matrix, with one matrix row per gold class.

    Each cell sums the integer expression ``weight``. For large label sets, only observed cells are
    aggregated and shuffled, in the same pass as the measures, and the matrix is densified afterwards.
    """
    if n_classes > MAX_DENSE_MATRIX_CLASSES:
        raise ValueError(
            f"This job keeps whole confusion matrices, of at most {MAX_DENSE_MATRIX_CLASSES:,} classes: "
            "class_report and top_confusions take more"
        )
    if n_classes <= MAX_UNROLLED_CLASSES:
        cell_template = (
            f"coalesce(sum(IF(gold = {{}} AND predicted = {{}}, {weight}, 0)), 0)"
        )
        class_ids = range(n_classes)
        matrix_rows = (
            f"array({', '.join(cell_template.format(g, p) for p in class_ids)})"
            for g in class_ids
        )
        return aggregate(
            predictions, keys, confusion=f"array({', '.join(matrix_rows)})", **measures
        )

    indexed_df = project(predictions, "*", _place=f"gold * {n_classes} + predicted")
    agg_exprs = {
        "_is_whole": "grouping(_place) = 1",
        "_n": f"sum({weight})",
        **measures,
    }
    cells_and_totals_df = indexed_df.groupingSets(
        [[*keys, "_place"], list(keys)], *keys, "_place"
    ).agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
    sparse_cells = "collect_list(struct(_place AS place, _n AS n)) FILTER (WHERE _place IS NOT NULL)"
    passthrough_aggs = {
        name: f"first({name}) FILTER (WHERE _is_whole)" for name in measures
    }
    grouped_df = aggregate(
        cells_and_totals_df,
        keys,
        _cells=f"sort_array({sparse_cells})",
        **passthrough_aggs,
    )
    row_starts = f"sequence(1, {n_classes**2}, {n_classes})"
    matrix_rows = f"transform({row_starts}, start -> slice(flat, start, {n_classes}))"
    matrix = bind_once("flat", dense("_cells", n_classes**2), matrix_rows)
    return project(grouped_df, [*keys, f"{matrix} AS confusion", *measures])


def with_scores(matrices_df: DataFrame) -> DataFrame:
    """Add the metrics derived from the ``confusion`` column.

    Arrays in class order: gold_counts, predicted_counts, hits, class_precision, class_recall and
    class_f1 (0 on division by zero). ``observed`` lists the classes that occur. Totals:
    n, n_correct, and the unrounded percentages accuracy and macro_f1 (null if n is 0).
    """
    add_row = f"(sums, cells) -> {add_elementwise('sums', 'cells')}"
    counts_df = project(
        matrices_df,
        "*",
        gold_counts=f"transform(confusion, cells -> {total('cells', '0L')})",
        predicted_counts=f"aggregate(confusion, array_repeat(0L, size(confusion)), {add_row})",
        hits="transform(confusion, (cells, k) -> cells[k])",
    )
    combined_counts = add_elementwise("gold_counts", "predicted_counts")
    class_scores_df = project(
        counts_df,
        "*",
        n=total("gold_counts", "0L"),
        n_correct=total("hits", "0L"),
        observed=f"filter(transform({combined_counts}, (times, k) -> IF(times > 0, k, -1)), k -> k >= 0)",
        class_precision="zip_with(hits, predicted_counts, (hit, of) -> hit / greatest(of, 1))",
        class_recall="zip_with(hits, gold_counts, (hit, of) -> hit / greatest(of, 1))",
        class_f1=f"zip_with(hits, {combined_counts}, (hit, of) -> 2 * hit / greatest(of, 1))",
    )
    return project(
        class_scores_df,
        "*",
        accuracy=percent("n_correct", "n"),
        macro_f1=f"100 * {macro_average('class_f1')}",
    )


def macro_average(scores: str) -> str:
    """Return SQL for the mean score over observed classes; unobserved classes score 0."""
    return f"try_divide({total(scores)}, size(observed))"


def weighted_average(scores: str) -> str:
    """Return SQL for the support-weighted mean of per-class scores."""
    weighted_scores = (
        f"zip_with({scores}, gold_counts, (score, support) -> score * support)"
    )
    return f"try_divide({total(weighted_scores)}, n)"


def class_report() -> str:
    """Return SQL for a struct of per-class and average precision, recall, F1 and support."""
    class_fields = ", ".join(f"class_{score}[k] AS {score}" for score in _SCORE_COLUMNS)
    macro_fields = ", ".join(
        f"{macro_average(f'class_{score}')} AS {score}" for score in _SCORE_COLUMNS
    )
    weighted_fields = ", ".join(
        f"{weighted_average(f'class_{score}')} AS {score}" for score in _SCORE_COLUMNS
    )
    class_struct = (
        f"struct(class_names[k] AS label, {class_fields}, gold_counts[k] AS support)"
    )
    return f"""struct(
        transform(sequence(0, size(confusion) - 1), k -> {class_struct}) AS classes,
        struct({macro_fields}, n AS support) AS macro_avg,
        struct({weighted_fields}, n AS support) AS weighted_avg
    )"""


def to_metrics_documents(
    summaries: DataFrame, /, *kept: str, **extra_columns: str
) -> DataFrame:
    """Format summaries for saving: ``kept``, ``METRICS_DOCUMENT_SCHEMA`` and extra columns."""
    return project(
        summaries,
        kept,
        n_examples="n",
        accuracy=round_half_even("accuracy", 2),
        macro_f1=round_half_even("macro_f1", 2),
        class_report=class_report(),
        confusion="confusion",
        gold_counts="gold_counts",
        predicted_counts="predicted_counts",
        **extra_columns,
    )


def to_metrics_results(
    summaries: DataFrame, /, *kept: str, **extra_columns: str
) -> DataFrame:
    """Like ``to_metrics_documents``, but unrounded and with a matrix of observed classes only."""
    return project(
        summaries,
        kept,
        n_examples="n",
        accuracy="accuracy",
        class_report=class_report(),
        observed_classes="observed",
        confusion="transform(observed, g -> transform(observed, p -> confusion[g][p]))",
        **extra_columns,
    )


def target_comparison_columns(accuracy: str, target: Target) -> dict[str, str]:
    """Return column expressions comparing an already rounded accuracy with the published target."""
    return {
        "difference_from_target": round_half_even(
            f"{accuracy} - {literal(target.accuracy)}", 2
        ),
        "within_tolerance": is_within_tolerance(accuracy, target),
    }


def is_within_tolerance(accuracy: str, target: Target) -> str:
    """Return a SQL predicate for an accuracy being within the target's tolerance (inclusive)."""
    target_accuracy = Decimal(str(target.accuracy))
    tolerance = Decimal(str(target.tolerance))
    return f"({accuracy} BETWEEN {target_accuracy - tolerance}D AND {target_accuracy + tolerance}D)"
