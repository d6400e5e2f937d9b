"""Write scorecards as machine-readable JSON and as Markdown reports."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.domain import SPLITS
from paireval.operators.basics import project
from paireval.operators.scorecards import DISPLAY_COLUMNS, PENDING_PLACEHOLDER
from paireval.sources import sinks

Scorecard = Mapping[str, Any]

_PROVENANCE_FIELDS = ("model", "source", "preprocessing")
# A wider confusion matrix is rendered as a list of misclassifications.
_MAX_MATRIX_WIDTH = 12


def write_reports(
    scorecards: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the scorecards to ``scorecards`` as JSON and return the saved rows.

    Each scorecard is also rendered as one Markdown text file in ``reports``, partitioned by
    ``keys``. Validation, training, provenance and integrity sections are included when available.
    """

    @F.arrow_udf("STRING")
    def render_page(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_render_report(card, keys) for card in batch.to_pylist()], pa.string()
        )

    saved_df = sinks.write_and_read(scorecards, f"{output_dir}/scorecards", "json")
    pages_df = project(saved_df, "*", **DISPLAY_COLUMNS).select(
        *keys, render_page(F.struct("*")).alias("page")
    )
    sinks.write(pages_df, f"{output_dir}/reports", "text", by=keys)
    return saved_df


def _render_report(card: Scorecard, keys: Sequence[str]) -> str:
    native_size = f"{card['n_native']:,}" if card["n_native"] else PENDING_PLACEHOLDER
    benchmark = card["benchmark_text"] or PENDING_PLACEHOLDER
    target = f"{card['published_target']}%"
    comparison = (
        [card["difference_text"], card["tolerance_text"]]
        if card["n_test"]
        else ["", ""]
    )
    headline_rows = [
        ["Benchmark test", card["size_text"], benchmark, target, *comparison],
        ["Native test", native_size, card["native_text"], "", "", ""],
    ]
    gap_rows = [[benchmark, card["native_text"], f"**{card['gap_text']}**"]]
    blocks = [
        f"# Results for {', '.join(f'{key} {card[key]}' for key in keys)}",
        "## Headline",
        _table(
            ["Set", "Examples", "Accuracy", "Target", "Difference", "Tolerance"],
            headline_rows,
        ),
        "## Translationese gap",
        _table(["Benchmark", "Native", "Benchmark minus native"], gap_rows),
    ]
    if "integrity" in card:
        blocks += ["## Integrity of the data", *_render_integrity(card["integrity"])]
    if "best_validation_accuracy" in card:
        blocks += ["## Selection on validation", _render_selection(card)]
    blocks += [
        "## Benchmark test by class",
        *_render_class_breakdown(card["benchmark"]),
    ]
    blocks += ["## Native test by class", *_render_class_breakdown(card["native"])]
    if "model" in card["benchmark"]:
        provenance_rows = (
            [name, card["benchmark"][name]] for name in _PROVENANCE_FIELDS
        )
        blocks += [
            "## What produced the scores",
            _table(["Item", "Value"], provenance_rows),
        ]
    if "training" in card:
        setting_rows = ([name, str(value)] for name, value in card["training"].items())
        blocks += ["## Training", _table(["Setting", "Value"], setting_rows)]
    return "\n\n".join(blocks)


def _render_integrity(integrity: Scorecard) -> list[str]:
    check_rows = (
        [
            check["check_name"],
            f"{check['violations']:,}",
            _format_verdict(check["passed"]),
        ]
        for check in integrity["checks"]
    )
    script_cells = {
        stats["split"]: [
            f"{stats['script']['mean_ratio']:.4f}",
            _format_verdict(stats["script"]["passed"]),
        ]
        for stats in integrity["splits"]
    }
    published_sizes = (f"{size:,}" for size in integrity["published_sizes"])
    split_rows = (
        [split, f"{size:,}", expected or "", *script_cells.get(split, ["", ""])]
        for split, size, expected in zip_longest(
            SPLITS, integrity["split_sizes"], published_sizes
        )
    )
    return [
        f"Gate: **{_format_verdict(integrity['corpus_passed'])}**",
        _table(["Check", "Violations", "Verdict"], check_rows),
        _table(
            ["Split", "Examples", "Published size", "Mean script ratio", "Script"],
            split_rows,
        ),
        f"Leakage of training pairs into other splits: **{integrity['leakage']}**",
        f"The SHA-256 of all {integrity['n_input_files']:,} input files are in "
        f"`{integrity['input_files_at']}`, beside `reports`.",
    ]


def _render_selection(card: Scorecard) -> str:
    accuracy = card["best_validation_accuracy"]
    epoch = card["selected_epoch"]
    if accuracy is None:
        return PENDING_PLACEHOLDER
    cells = [f"{accuracy:.2f}%", "not logged" if epoch is None else f"{epoch:g}"]
    return _table(["Best accuracy", "Epoch"], [cells])


def _render_class_breakdown(result: Scorecard | None) -> list[str]:
    if result is None or not result["n_examples"]:
        return [PENDING_PLACEHOLDER]
    classes = result["class_report"]["classes"]
    class_names = [
        " ".join(row["label"].split()).replace("|", r"\|") for row in classes
    ]
    metric_rows = (
        [
            name,
            *(f"{row[metric]:.2%}" for metric in ("precision", "recall", "f1")),
            f"{row['support']:,}",
        ]
        for name, row in zip(class_names, classes)
    )
    header = ["Class", "Precision", "Recall", "F1", "Support"]
    return [
        _table(header, metric_rows),
        *_render_confusion_matrix(class_names, result["confusion"]),
    ]


def _render_confusion_matrix(
    class_names: Sequence[str], matrix: Sequence[Sequence[int]]
) -> list[str]:
    if len(class_names) <= _MAX_MATRIX_WIDTH:
        count_rows = (
            [name, *(f"{n:,}" for n in row)] for name, row in zip(class_names, matrix)
        )
        return [
            "Confusion matrix, with gold classes in rows and predicted classes in columns:",
            _table(["Gold", *class_names], count_rows),
        ]
    error_cells = (
        (-n, g, p)
        for g, row in enumerate(matrix)
        for p, n in enumerate(row)
        if n and g != p
    )
    error_rows = (
        [class_names[gold], class_names[pred], f"{-n:,}"]
        for n, gold, pred in sorted(error_cells)
    )
    return [
        "All mistakes, the commonest first:",
        _table(["Gold", "Predicted", "Pairs"], error_rows),
    ]


def _format_verdict(passed: bool) -> str:
    return "PASS" if passed else "FAIL"


def _table(header: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    return "\n".join(
        f"| {' | '.join(row)} |" for row in (header, ["---"] * len(header), *rows)
    )
