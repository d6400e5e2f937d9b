"""Test jobs against hand-computed results on small inputs, including ties and nulls."""

import hashlib
import math
from datetime import timedelta

import pytest

from paireval.plans import datasets, results, runs, uploads
from tests.comparing import assert_same_rows
from tests.odd_tables import START_TIME, write_tables

NAN = math.nan


def table(names, *rows):
    return [dict(zip(names.split(), row, strict=True)) for row in rows]


def assert_df_rows(df, *expected_rows):
    assert_same_rows(df, table(" ".join(df.columns), *expected_rows))


@pytest.fixture(scope="module")
def logs_dir(tmp_path_factory):
    """Write trainer logs for four runs.

    Run 1 improves at every evaluation. Run 2 ties its best accuracy, regresses, then
    recovers. Run 3 restarts with a second attempt. Run 4 has no validation results.
    """
    log = table(
        "run_id attempt step eval_accuracy minute",
        (1, 1, 6135, 0.7261, 0),
        (1, 1, 12270, 0.7337, 30),
        (1, 1, 18405, 0.7470, 60),
        (1, 1, 24540, 0.7594, 90),
        (1, 1, 30675, 0.7679, 120),
        (2, 1, 10, 0.5, 0),
        (2, 1, 20, 0.5, 1),
        (2, 1, 25, NAN, 2),
        (2, 1, 30, 0.25, 3),
        (2, 1, 40, 0.75, 4),
        (3, 1, 10, 0.75, 0),
        (3, 1, 20, 1.0, 5),
        (3, 1, 30, None, 6),
        (3, 2, 20, 0.25, 100),
        (3, 2, 21, None, 101.5),
        (4, 1, 10, None, 7),
    )
    for entry_id, entry in enumerate(log):
        epoch = entry["step"] / (12270 if entry["run_id"] == 1 else 10)
        entry.update(entry_id=entry_id, epoch=epoch)
        entry["logged_at"] = START_TIME + timedelta(minutes=entry["minute"])
    required_files = ("model.safetensors", "optimizer.pt", "trainer_state.json")
    return write_tables(
        tmp_path_factory.mktemp("logs"),
        trainer_log=[*log[::-1], log[6]],
        training_runs=table(
            "run_id corpus learning_rate batch_size max_epochs patience",
            (1, "c", 0.1, 32, 5, 1),
            (2, "c", None, 10, 4, 0),
            (3, "c", None, 10, None, 1),
            (4, "c", 0.1, 2, 2, None),
            (5, None, 0.1, 2, 2, None),
        ),
        checkpoint_files=table(
            "run_id step file_name size_bytes",
            *((2, 10, name, 1) for name in required_files * 2),
            (2, 20, "model.safetensors", 1),
            *(
                (2, 30, name, 0 if name == required_files[0] else 1)
                for name in required_files
            ),
            (2, 40, "model.safetensors.tmp", 1),
            (3, 10, "model.safetensors", None),
        ),
        benchmark_pairs=[
            {"pair_id": n, "corpus": "c", "split": "train"} for n in range(100)
        ],
        model_logits=table(
            "run_id step split", (2, 10, "test"), (2, 20, "test"), (2, 40, "test")
        ),
    )


def test_early_stop(spark, logs_dir):
    assert_df_rows(
        runs.early_stop(spark, logs_dir),
        (1, 1, None, 30675, 0.7679, 0, False),
        (2, 2, 30, 10, 0.5, 10, True),
        (3, 1, 20, 10, 0.75, 0, False),
    )


def test_validation_trajectory(spark, logs_dir):
    trajectory_df = runs.validation_trajectory(spark, logs_dir)
    assert_df_rows(
        trajectory_df.select(
            "run_id", "step", "epoch", "accuracy_change", "best_so_far", "improved"
        ),
        (1, 6135, 0.5, None, 0.7261, True),
        (1, 12270, 1.0, 0.0076, 0.7337, True),
        (1, 18405, 1.5, 0.0133, 0.7470, True),
        (1, 24540, 2.0, 0.0124, 0.7594, True),
        (1, 30675, 2.5, 0.0085, 0.7679, True),
        (2, 10, 1.0, None, 0.5, True),
        (2, 20, 2.0, 0.0, 0.5, False),
        (2, 30, 3.0, -0.25, 0.5, False),
        (2, 40, 4.0, 0.5, 0.75, True),
        (3, 10, 1.0, None, 0.75, True),
        (3, 20, 2.0, -0.5, 0.75, False),
    )


def test_stage_stats(spark, logs_dir):
    assert_df_rows(
        runs.stage_stats(spark, logs_dir).where("run_id > 1"),
        (2, [10, 20, 30, 40], [0.5, 0.5, 0.25, 0.75], 40, 4.0, 0.75, 4.0),
        (3, [10, 20], [0.75, 0.25], 10, 1.0, 0.75, 7.5),
        (4, [], [], None, None, None, 0.0),
    )


def test_merge_resumed_logs(spark, logs_dir):
    merged_df = runs.merge_resumed_logs(spark, logs_dir).where("run_id IN (2, 3)")
    assert_df_rows(
        merged_df.select("run_id", "attempt", "step", "idx"),
        *((2, 1, step, idx) for idx, step in enumerate([10, 20, 25, 30, 40])),
        (3, 1, 10, 0),
        (3, 2, 20, 1),
        (3, 2, 21, 2),
    )


def test_resume_points(spark, logs_dir):
    assert_df_rows(
        runs.resume_points(spark, logs_dir),
        (2, 4, 40, [30, 40], 10, 30),
        (3, 1, 10, [10], None, 10),
    )


def test_settings_leaderboard(spark, logs_dir):
    assert_df_rows(
        runs.settings_leaderboard(spark, logs_dir),
        ("c", 0.1, None, 32, None, 1, 0, 0.7679, 0.7679, 1, 1),
        ("c", None, None, 10, None, 2, 1, 0.75, 0.75, 2, 2),
    )


def test_schedule_audit(spark, logs_dir):
    assert_df_rows(
        runs.schedule_audit(spark, logs_dir),
        (1, "c", 100, 2.5, 392_640.0, "inconsistent", None, 0.5),
        (2, "c", 100, 4.0, 100.0, "full", 1.0, 1.0),
        (3, "c", 100, 2.1, 100.0, "full", 1.0, None),
        (4, "c", 100, 1.0, 20.0, "smoke", 0.2, 0.5),
        (5, None, None, None, None, "unknown", None, None),
    )


def test_checkpoint_provenance(spark, logs_dir):
    provenance_df = runs.checkpoint_provenance(spark, logs_dir)
    assert_df_rows(
        provenance_df.select(
            "step", "epoch", "eval_accuracy", "has_weights", "best_surviving"
        ),
        (10, 1.0, 0.5, True, True),
        (20, 2.0, 0.5, True, False),
        (40, 4.0, 0.75, False, False),
    )
    expected_missing = {"random_state", "learning_rate", "weight_decay", "fp16"}
    assert set(provenance_df.first().missing_settings) == expected_missing


@pytest.fixture(scope="module")
def scores_dir(tmp_path_factory):
    """Write logits for two checkpoints of one run.

    Step 1 has tied logits for pair 1, a NaN logit for pair 3 and a score for an unknown
    pair. Step 2 has valid logits for every benchmark pair.
    """
    return write_tables(
        tmp_path_factory.mktemp("scores"),
        benchmark_pairs=table(
            "pair_id corpus split premise hypothesis label",
            (1, "c", "test", " a  b", None, 0),
            (2, "c", "test", "p", "h", 7),
            (3, "c", "test", "p", "g", 1),
            (4, "c", "test", "e\u0301", "h", 1),
            (5, "c", "validation", "v", "h", 2),
        ),
        native_pairs=table(
            "pair_id corpus premise hypothesis label",
            (11, "c", "a b", "", " Neutral "),
            (12, "c", "p", "other", "1"),
            (13, "c", "p", "other", "unsure"),
            (14, "elsewhere", "p", "h", None),
        ),
        training_runs=table("run_id corpus", (1, "c")),
        model_logits=table(
            "run_id step split pair_id attempt logits",
            (1, 1, "test", 1, 1, [1000, 1000, -1000]),
            (1, 1, "test", 3, 1, [0, 1, 0]),
            (1, 1, "test", 3, 2, [0, NAN, 0]),
            (1, 1, "test", 4, 1, [0, 0, 0]),
            (1, 1, "test", 4, 1, [0, 0, 0]),
            (1, 1, "test", 99, 1, [0, 0, 1]),
            *((1, 2, "test", pair_id, 1, [0, 1000, 0]) for pair_id in (2, 3, 4)),
            (1, 2, "test", 1, 1, [1000, 0, 0]),
            (1, 1, "validation", 5, 1, [0, 0, 0]),
            (1, 2, "validation", 5, 1, [1000, 0, 0]),
        ),
        uploaded_files=[
            {
                "file_id": file_id,
                "path": path,
                "uploaded_at": START_TIME,
                "content": content,
            }
            for file_id, (path, content) in enumerate(
                [
                    ("a", b"x"),
                    ("a", b"x"),
                    ("a", None),
                    ("a", None),
                    ("b", b"x"),
                    ("b", b""),
                ]
            )
        ],
    )


def test_prediction_table(spark, scores_dir):
    predictions_df = results.prediction_table(spark, scores_dir).where(
        "step = 1 AND split = 'test'"
    )
    assert_df_rows(
        predictions_df.drop("run_id", "step", "split"),
        (1, 0, "a b", "", 0, "entailment", 0, "entailment", True, 0.5, 0.5, 0.0),
        (4, 1, "\xe9", "h", 1, "neutral", 0, "entailment", False, 1 / 3, 1 / 3, 1 / 3),
    )


def test_confusion_matrix(spark, scores_dir):
    matrix_df = results.confusion_matrix(spark, scores_dir).where(
        "step = 1 AND split = 'test'"
    )
    assert_df_rows(
        matrix_df.drop("run_id", "step", "split"),
        *((0, 0, 1, True), (0, 1, 0, True), (0, 2, 0, False)),
        *((1, 0, 1, True), (1, 1, 0, True), (1, 2, 0, False)),
        *((2, 0, 0, False), (2, 1, 0, False), (2, 2, 0, False)),
    )


def test_top_confusions_break_ties_by_class(spark, tmp_path):
    labels_and_predictions = [(2, 1), (2, 0), (1, 2), (0, 2), (0, 0)]
    base_row = {"run_id": 1, "step": 1, "split": "test", "corpus": "c", "attempt": 1}
    rows = [
        {
            **base_row,
            "pair_id": n,
            "label": label,
            "logits": [int(k == predicted) for k in range(3)],
        }
        for n, (label, predicted) in enumerate(labels_and_predictions)
    ]
    data_dir = write_tables(tmp_path, benchmark_pairs=rows, model_logits=rows)
    assert_df_rows(
        results.top_confusions(spark, data_dir).drop("run_id", "step", "split"),
        (1, "entailment", "contradiction", 1, 2, 0.5),
        (2, "neutral", "contradiction", 1, 1, 1.0),
        (3, "contradiction", "entailment", 1, 2, 0.5),
    )


def test_align_predictions(spark, scores_dir):
    assert_df_rows(
        results.align_predictions(spark, scores_dir).where("split = 'test'"),
        (1, 1, "test", 4, 4, 1, 1, 1, False),
        (1, 2, "test", 4, 4, 0, 0, 0, True),
    )


def test_compare_checkpoints(spark, scores_dir):
    assert_df_rows(
        results.compare_checkpoints(spark, scores_dir),
        ("test", 1, 1, 1, 2, 2, 1, 0, 1, -50.0, 1.0),
        ("validation", 1, 1, 1, 2, 1, 1, 0, 0, 0.0, None),
    )


def test_select_on_validation(spark, scores_dir):
    assert_df_rows(
        results.select_on_validation(spark, scores_dir),
        (1, 1, 1, 0.0, 0.0, math.log(3), True, 0.5),
        (1, 2, 1, 0.0, 0.0, 1000.0, False, None),
    )


def test_native_overlap(spark, scores_dir):
    assert_df_rows(
        datasets.native_overlap(spark, scores_dir),
        *(
            ("c", "train", 3, 0, 0),
            ("c", "validation", 3, 0, 0),
            ("c", "test", 3, 3, 1),
        ),
        *(("elsewhere", split, 1, 0, 0) for split in ("train", "validation", "test")),
    )


def test_label_distribution(spark, scores_dir):
    distribution_df = datasets.label_distribution(spark, scores_dir).where(
        "label_name = 'neutral'"
    )
    assert_df_rows(
        distribution_df.drop("label_name"),
        ("c", "test", 1, 2, 2 / 3),
        ("c", "validation", 1, 0, 0.0),
        ("c", "native_test", 1, 2, 1.0),
        ("elsewhere", "native_test", 1, 0, None),
    )


def test_file_fingerprints(spark, scores_dir):
    x_digest, empty_digest = (
        hashlib.sha256(content).hexdigest() for content in (b"x", b"")
    )
    assert_df_rows(
        uploads.file_fingerprints(spark, scores_dir),
        (0, "a", 1, x_digest, 3, None),
        (1, "a", 1, x_digest, 3, False),
        (2, "a", None, None, None, True),
        (3, "a", None, None, None, False),
        (4, "b", 1, x_digest, 3, None),
        (5, "b", 0, empty_digest, 1, True),
    )
