"""Test metrics and reports on evaluations with known confusion matrices."""

import numpy as np
import pytest

from paireval.plans import results, runs
from paireval.plans.results.reports import read_metrics
from tests.comparing import query, collect_rows
from tests.odd_tables import START_TIME, write_tables
from tests.outputs import read_csv_rows, read_json_documents, page, list_part_files

CONFUSION_MATRICES = {
    (1, 18405, "test"): [[1141, 348, 181], [161, 1311, 198], [70, 284, 1316]],
    (1, 18405, "native_test"): [[62, 21, 5], [2, 84, 2], [8, 2, 78]],
    # Boundary cases: exactly on target, at each tolerance limit, and two rounding ties.
    (2, 1, "test"): [[363, 137]],
    (2, 1, "native_test"): [[726, 274]],
    (2, 2, "test"): [[353, 147]],
    (2, 3, "test"): [[373, 127]],
    (2, 4, "test"): [[577, 223]],
    (2, 5, "test"): [[579, 221]],
    (3, 1, "native_test"): [[1]],
}
VALIDATION_SCORES_BY_STEP = {
    6135: 0.7261,
    12270: 0.7337,
    18405: 0.7470,
    24540: 0.7594,
    30675: 0.7679,
}


@pytest.fixture(scope="module")
def known_dir(tmp_path_factory):
    benchmark, native, logits = [], [], []
    for (run_id, step, split), matrix in CONFUSION_MATRICES.items():
        for (gold, predicted), count in np.ndenumerate(matrix):
            for _ in range(count):
                row = {
                    "run_id": run_id,
                    "step": step,
                    "split": split,
                    "pair_id": len(logits),
                }
                scores = [float(k == predicted) for k in range(3)]
                logits.append(
                    {**row, "attempt": 1, "logits": scores, "scored_at": START_TIME}
                )
                if split == "test":
                    benchmark.append({**row, "corpus": "c", "label": gold})
                else:
                    native.append({**row, "corpus": "c", "label": str(gold)})
    return write_tables(
        tmp_path_factory.mktemp("known"),
        benchmark_pairs=benchmark,
        native_pairs=native,
        model_logits=logits,
        trainer_log=[
            {
                "entry_id": step,
                "run_id": 1,
                "step": step,
                "epoch": step / 12270,
                "eval_accuracy": score,
            }
            for step, score in VALIDATION_SCORES_BY_STEP.items()
        ],
        checkpoint_files=[
            {
                "run_id": 1,
                "step": step,
                "file_name": "model.safetensors",
                "size_bytes": 1,
            }
            for step in list(VALIDATION_SCORES_BY_STEP)[:3]
        ],
    )


def test_class_report_of_known_matrices(spark, known_dir):
    report = results.class_report(spark, known_dir).where("run_id = 1").collect()
    scores = {(r.split, r.row_name): [x and round(x, 4) for x in r[4:]] for r in report}
    assert scores == {
        ("test", "entailment"): [0.8316, 0.6832, 0.7502, 1670],
        ("test", "neutral"): [0.6747, 0.7850, 0.7257, 1670],
        ("test", "contradiction"): [0.7764, 0.7880, 0.7822, 1670],
        ("test", "accuracy"): [None, None, 0.7521, 5010],
        ("test", "macro avg"): [0.7609, 0.7521, 0.7527, 5010],
        ("test", "weighted avg"): [0.7609, 0.7521, 0.7527, 5010],
        ("native_test", "entailment"): [0.8611, 0.7045, 0.7750, 88],
        ("native_test", "neutral"): [0.7850, 0.9545, 0.8615, 88],
        ("native_test", "contradiction"): [0.9176, 0.8864, 0.9017, 88],
        ("native_test", "accuracy"): [None, None, 0.8485, 264],
        ("native_test", "macro avg"): [0.8546, 0.8485, 0.8461, 264],
        ("native_test", "weighted avg"): [0.8546, 0.8485, 0.8461, 264],
    }


def test_gap_and_margins_of_known_matrices(spark, known_dir):
    gap = results.translationese_gap(spark, known_dir).where("run_id = 1").first()
    assert gap[2:5] == pytest.approx(
        (75.20958083832335, 84.84848484848484, -9.638904010161497)
    )
    margins = {
        row[:3]: row for row in results.accuracy_margin(spark, known_dir).collect()
    }
    assert margins[1, 18405, "test"].difference_pts == pytest.approx(2.609580838323353)
    assert round(margins[1, 18405, "native_test"].margin_pts, 2) == 4.33
    assert (
        margins[2, 2, "test"].within_tolerance
        and margins[2, 3, "test"].within_tolerance
    )


def test_top_confusions_of_known_matrices(spark, known_dir):
    confusions = (
        results.top_confusions(spark, known_dir)
        .where("split = 'native_test'")
        .collect()
    )
    assert sorted((row.run_id, *row[3:]) for row in confusions) == [
        (1, 1, "entailment", "neutral", 21, 88, 21 / 88),
        (1, 2, "contradiction", "entailment", 8, 88, 8 / 88),
        (1, 3, "entailment", "contradiction", 5, 88, 5 / 88),
        (2, 1, "entailment", "neutral", 274, 1000, 0.274),
    ]


def test_confusion_matrix_of_known_evaluation(spark, known_dir):
    matrix_df = results.confusion_matrix(spark, known_dir).where(
        "run_id = 1 AND split = 'native_test'"
    )
    assert [cell.n for cell in sorted(matrix_df.collect())] == [
        62,
        21,
        5,
        2,
        84,
        2,
        8,
        2,
        78,
    ]


def test_falls_back_when_best_checkpoint_weights_are_missing(spark, known_dir):
    selection = runs.recover_best_checkpoint(spark, known_dir).first()
    assert (selection.best_step, selection.chosen_step) == (30675, 18405)
    assert selection.points_lost == pytest.approx(2.09)


def test_display_rounds_half_to_even_and_shows_sign_on_zero(spark, known_dir):
    assert sorted(
        map(tuple, results.scorecard_display(spark, known_dir).collect())
    ) == [
        (1, 18405, "5,010", "75.21%", "+2.61 pts", "OUTSIDE", "84.85%", "-9.64 pts"),
        (2, 1, "500", "72.60%", "+0.00 pts", "WITHIN", "72.60%", "+0.00 pts"),
        (2, 2, "500", "70.60%", "-2.00 pts", "WITHIN", "_pending_", "_pending_"),
        (2, 3, "500", "74.60%", "+2.00 pts", "WITHIN", "_pending_", "_pending_"),
        (2, 4, "800", "72.12%", "-0.48 pts", "WITHIN", "_pending_", "_pending_"),
        (2, 5, "800", "72.38%", "-0.22 pts", "WITHIN", "_pending_", "_pending_"),
    ]


def test_report_shows_completed_and_pending_results(spark, known_dir, out):
    scorecard = results.final_report(spark, known_dir, out).where("run_id = 1").first()
    assert tuple(scorecard) == (
        1,
        18405,
        5010,
        75.21,
        2.61,
        False,
        264,
        84.85,
        -9.64,
        76.79,
        2.5,
    )
    report = page(out / "reports" / "run_id=1" / "step=18405")
    assert "| Benchmark test | 5,010 | 75.21% | 72.6% | +2.61 pts | OUTSIDE |" in report
    assert "| 75.21% | 84.85% | **-9.64 pts** |" in report
    assert "| entailment | 83.16% | 68.32% | 75.02% | 1,670 |" in report
    assert "| entailment | 62 | 21 | 5 |" in report
    assert "_pending_" not in report
    assert "_pending_" in page(out / "reports" / "run_id=2" / "step=2")
    assert read_json_documents(out / "without_benchmark") == [{"run_id": 3, "step": 1}]
    assert len(read_json_documents(out / "scorecards")) == 6


def test_rerun_removes_stale_reports(spark, known_dir, out):
    results.final_report(spark, known_dir, out)
    (out / "reports" / "run_id=9").mkdir()
    (out / "reports" / "run_id=9" / "part-0.txt").write_text("outdated")
    results.final_report(spark, known_dir, out)
    assert len(list_part_files(out / "reports")) == len(
        read_json_documents(out / "scorecards")
    )


def test_overwriting_one_metrics_document_preserves_others(spark, known_dir, out):
    assert read_metrics(spark, str(out)).count() == 0
    results.metrics_documents(spark, known_dir, out)
    files_before = list_part_files(out)
    assert results.metrics_documents(spark, known_dir, out, run_id=3).count() == len(
        CONFUSION_MATRICES
    )
    assert (
        len(files_before) == len(CONFUSION_MATRICES)
        and len(files_before - list_part_files(out)) == 1
    )


def test_exported_csv_round_trips_outside_spark(spark, odd_dir, out):
    exported = collect_rows(results.export_native_predictions(spark, odd_dir, out))
    text_columns = ("premise", "hypothesis", "label", "annotator")
    assert sorted(
        [row[name] for name in text_columns] for row in read_csv_rows(out)
    ) == sorted([row[name] or "" for name in text_columns] for row in exported)


def test_bootstrap_intervals_are_deterministic_and_match_normal_approximation(
    spark, known_dir
):
    intervals = sorted(results.bootstrap_gap_interval(spark, known_dir).collect())
    gaps = sorted(results.translationese_gap(spark, known_dir).dropna().collect())
    assert len(intervals) == len(gaps) == 2
    for interval, gap in zip(intervals, gaps):
        normal_interval = gap.gap, gap.gap - gap.gap_margin, gap.gap + gap.gap_margin
        assert interval[2:] == pytest.approx(normal_interval, abs=0.2 * gap.gap_margin)
    assert (
        sorted(results.bootstrap_gap_interval(spark, known_dir).collect()) == intervals
    )


def test_fitted_temperatures_match_ternary_search(spark, data_dir):
    validation_sets = query(
        """SELECT run_id, step, list(logits) AS logits, list(gold) AS gold
        FROM scored WHERE split = 'validation' GROUP BY ALL ORDER BY run_id, step""",
        data_dir,
    )
    fits = sorted(results.fit_temperature(spark, data_dir).collect())
    assert len(fits) == len(validation_sets)
    for fit, scored in zip(fits, validation_sets):
        logits = np.array(scored["logits"])
        margins = logits - logits[np.arange(len(logits)), scored["gold"], None]

        def compute_loss(temperature, margins=margins):
            return np.logaddexp.reduce(margins / temperature, axis=1).mean()

        low, high = 0.05, 20
        for _ in range(80):
            left, right = np.linspace(low, high, 4)[1:3]
            low, high = (
                (low, right)
                if compute_loss(left) <= compute_loss(right)
                else (left, high)
            )
        assert fit.n == len(logits) and 0.05 <= fit.temperature <= 20
        assert fit.loss_before == pytest.approx(compute_loss(1), abs=1e-9)
        assert fit.loss_after == pytest.approx(compute_loss(low), abs=1e-9)
        assert fit.loss_after == pytest.approx(compute_loss(fit.temperature), abs=1e-9)
