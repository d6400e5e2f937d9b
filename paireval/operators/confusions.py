"""Classification metrics for any number of classes, computed from a sparse confusion matrix.

Predictions (rows with ``gold`` and ``predicted`` classes) are counted per cell before the shuffle.
Each cell then contributes to two classes, so neither the work nor the plan size is quadratic in the
number of labels. Each window partition holds one group's classes, never its examples or cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.operators.basics import aggregate, with_columns, project

SCORE_COLUMNS = ("precision", "recall", "f1")

_COUNT_COLUMNS = ("support", "n_predicted", "hits")


def count_confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each observed combination of group, ``gold`` and ``predicted``."""
    return aggregate(predictions, [*keys, "gold", "predicted"], n="count(*)")


def score_classes(
    cells: DataFrame, keys: Sequence[str], n_classes: int | None = None
) -> DataFrame:
    """Compute metrics per group and ``label_id``, for observed classes or all ``n_classes`` if set.

    Class-level columns: support, n_predicted, hits, precision, recall and f1 (0 on division by
    zero), and ``confusions``, a sorted array of (``predicted``, ``n``) for the class's examples.
    Group-level columns: n_examples, n_correct, and each score's macro average over the observed
    classes (e.g. macro_f1) and support-weighted average (e.g. weighted_f1).
    """
    unpivoted_df = project(
        cells, ["*", "stack(2, gold, true, predicted, false) AS (label_id, as_gold)"]
    )
    class_counts_df = aggregate(
        unpivoted_df,
        [*keys, "label_id"],
        support="sum(IF(as_gold, n, 0))",
        n_predicted="sum(IF(as_gold, 0, n))",
        hits="sum(IF(as_gold AND gold = predicted, n, 0))",
        confusions="sort_array(collect_list(struct(predicted, n)) FILTER (WHERE as_gold))",
    )
    if n_classes is not None:
        defaults = {**dict.fromkeys(_COUNT_COLUMNS, "0"), "confusions": "array()"}
        class_counts_df = fill_missing_classes(
            class_counts_df, keys, n_classes, **defaults
        )
    scored_df = project(
        class_counts_df,
        "*",
        precision="hits / greatest(n_predicted, 1)",
        recall="hits / greatest(support, 1)",
        f1="2 * hits / greatest(support + n_predicted, 1)",
    )
    window = group_window_spec(keys)
    n_observed = f"count_if(support + n_predicted > 0) {window}"
    n_examples = f"sum(support) {window}"
    return project(
        scored_df,
        "*",
        n_examples=n_examples,
        n_correct=f"sum(hits) {window}",
        **{f"macro_{s}": f"sum({s}) {window} / {n_observed}" for s in SCORE_COLUMNS},
        **{
            f"weighted_{s}": f"sum({s} * support) {window} / {n_examples}"
            for s in SCORE_COLUMNS
        },
    )


def fill_missing_classes(
    df: DataFrame, keys: Sequence[str], n_classes: int, /, **defaults: str
) -> DataFrame:
    """Add rows so that each group has every ``label_id`` below ``n_classes``.

    Each row is exploded to fill the gap after it, and the first row also fills the gap before it.
    New rows copy its other columns, except those given a SQL expression in ``defaults``.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY label_id)"
    first_id = f"nvl2(lag(label_id) {window}, label_id, 0)"
    last_id = f"coalesce(lead(label_id) {window}, {n_classes}) - 1"
    spans_df = project(df, "*", _span=f"sequence({first_id}, {last_id})")
    fill_exprs = {
        name: f"IF(_id = label_id, {name}, {default})"
        for name, default in defaults.items()
    }
    filled_df = with_columns(
        project(spans_df, "*", _id="explode(_span)"), **fill_exprs, label_id="_id"
    )
    return filled_df.drop("_span", "_id")


def group_window_spec(keys: Sequence[str]) -> str:
    """Return the ``OVER`` clause covering a group's classes, ordered so sums are deterministic."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY label_id {frame})"
