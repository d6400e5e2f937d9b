"""Test that training jobs generalise to held-out data and write the expected artifacts."""

import hashlib
import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from paireval.models.trained import TrainedModel
from paireval.plans import datasets, datasets, runs, scoring, training
from paireval.plans.training import per_corpus
from paireval.settings import TrainingConfig
from tests.comparing import query, collect_rows, run_reference_sql
from tests.odd_tables import read_rows
from tests.outputs import read_csv_rows, read_json_documents, page

pytestmark = pytest.mark.slow

# The sample data has balanced classes, so the random baseline accuracy is 1/3.
MIN_TRAINED_SCORE = 0.6


def accuracy(rows, label_col, prediction_col):
    return np.mean(
        [
            row[label_col] == row[prediction_col]
            for row in rows
            if row[label_col] in (0, 1, 2)
        ]
    )


def read_valid_labels(data_dir, split):
    pairs = read_rows(data_dir, "benchmark_pairs")
    return {
        p["pair_id"]: p["label"]
        for p in pairs
        if p["split"] == split and p["label"] in (0, 1, 2)
    }


def test_end_to_end_trains_only_on_corpora_that_pass_validation(spark, sample_dir, out):
    corpus_rows = training.reproduce_end_to_end(spark, sample_dir, out).collect()
    passed_by_corpus = {
        r["corpus"]: r["corpus_passed"]
        for r in run_reference_sql(datasets.verify_data, sample_dir)
    }
    assert {row.corpus: row.gate_passed for row in corpus_rows} == passed_by_corpus
    assert set(passed_by_corpus.values()) == {True, False}
    for row in corpus_rows:
        assert (out / "reports" / f"corpus={row.corpus}").exists() == row.gate_passed
        assert (out / "models" / row.corpus).exists() == row.gate_passed
        if not row.gate_passed:
            assert set(row[6:]) == {None}
            continue
        assert row.benchmark_accuracy > 100 * MIN_TRAINED_SCORE
        assert row.difference_from_target == round(row.benchmark_accuracy - 72.6, 2)
        assert (
            len(read_csv_rows(out / "test" / "predictions" / f"corpus={row.corpus}"))
            == row.n_test
        )
        expected_gap = (
            round(row.benchmark_accuracy - row.native_accuracy, 2)
            if row.n_native
            else None
        )
        assert row.gap == expected_gap
        report = page(out / "reports" / f"corpus={row.corpus}")
        assert f"| n_train | {row.n_train} |" in report and "| seed | 42 |" in report
        assert f"| train | {row.n_train:,} | {row.n_train:,} | 0.9" in report
        assert (
            "| script | 0 | PASS |" in report
            and "into other splits: **PASS**" in report
        )
        assert (
            "dataset_stats/input_files" in report
            and "| preprocessing | Unicode NFC" in report
        )


def test_recorded_runs_are_consistent_with_run_analyses(spark, sample_dir, out):
    log = sorted(training.record_training_runs(spark, sample_dir, out).collect())
    corpora = {pair["corpus"] for pair in read_rows(sample_dir, "benchmark_pairs")}
    runs_by_corpus = {run["corpus"]: run for run in read_rows(out, "training_runs")}
    assert runs_by_corpus.keys() == corpora and len(
        {row.entry_id for row in log}
    ) == len(log)
    stage_stats, early_stops = (
        {row["run_id"]: row for row in read_json_documents(out / name)}
        for name in ("stage_stats", "early_stop")
    )
    for corpus, run in runs_by_corpus.items():
        run_log = [row for row in log if row.corpus == corpus]
        train_log, eval_log = run_log[0::2], run_log[1::2]
        assert {row.run_id for row in run_log} == {run["run_id"]}
        assert [(row.epoch, row.step) for row in train_log] == [
            (r.epoch, r.step) for r in eval_log
        ]
        assert [row.step for row in train_log] == [
            4 * epoch for epoch in range(1, len(train_log) + 1)
        ]
        assert run_log == sorted(run_log, key=lambda row: (row.logged_at, row.entry_id))
        assert train_log[-1].loss < train_log[0].loss < np.log(3) + 0.1
        assert (
            {row.eval_loss for row in train_log}
            == {row.loss for row in eval_log}
            == {None}
        )

        best = max(eval_log, key=lambda row: row.eval_accuracy)
        assert [row for row in run_log if row.selected] == [best]
        assert stage_stats[best.run_id]["selected_step"] == best.step
        assert early_stops[best.run_id]["kept_step"] == best.step
        assert best.eval_accuracy > MIN_TRAINED_SCORE or train_log[0].n_rows < 2_000
        assert (out / "models" / corpus / "model" / "weights.npz").exists()


def test_zero_shot_transfer_scores_all_corpus_pairs_across_model_batches(
    spark, sample_dir, out, monkeypatch
):
    monkeypatch.setattr(per_corpus, "MODELS_PER_WAVE", 4)
    rows = collect_rows(
        training.zero_shot_transfer(
            spark, sample_dir, out, training=TrainingConfig(epochs=2)
        )
    )
    labels = read_valid_labels(sample_dir, "test")
    sources = {pair["corpus"] for pair in read_rows(sample_dir, "benchmark_pairs")}
    assert len(sources) > 4 and len(rows) == len(sources) * len(labels)
    assert all(
        row["zero_shot"] == (row["source_corpus"] != row["corpus"]) for row in rows
    )

    largest_source_rows = [row for row in rows if row["source_corpus"] == "amber"]
    assert {row["pair_id"]: row["label"] for row in largest_source_rows} == labels
    assert accuracy(largest_source_rows, "label", "predicted_label") > MIN_TRAINED_SCORE
    rescored_df = scoring.score_pairs(
        spark, sample_dir, model=str(out / "models" / "amber" / "model")
    )
    predictions = dict(rescored_df.select("pair_id", "predicted_label").collect())
    assert all(
        row["predicted_label"] == predictions[row["pair_id"]]
        for row in largest_source_rows
    )

    transfer_matrix = {
        (row["source_corpus"], row["corpus"]): row
        for row in read_json_documents(out / "transfer")
    }
    assert len(transfer_matrix) == len(sources) ** 2
    for (source, corpus), cell in transfer_matrix.items():
        test_rows = [
            row
            for row in rows
            if (row["source_corpus"], row["corpus"]) == (source, corpus)
        ]
        score = 100 * accuracy(test_rows, "label", "predicted_label")
        assert cell["protocol"] == ("same_corpus" if source == corpus else "zero_shot")
        assert cell["difference_from_target"] == pytest.approx(score - 72.6)
        same_corpus_score = transfer_matrix[corpus, corpus]["accuracy"]
        assert cell["difference_from_own_model"] == pytest.approx(
            score - same_corpus_score, abs=1e-9
        )
