"""Test every stage against a reference computation on a task with custom classes."""

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pytest

from paireval.cli import JOBS
from paireval.functions.labels import class_columns
from paireval.models.batches import log_softmax
from paireval.plans import scoring, training
from paireval.settings import ScriptRule
from paireval.sources.label_sets import LabelSet
from tests.odd_tables import START_TIME, write_tables
from tests.outputs import read_csv_rows, page

LATIN_SCRIPT_RULE = ScriptRule(0x41, 0x7A)
BENCHMARK_SPLITS = ("train", "validation", "test")


@dataclass
class SyntheticTask:
    """Synthetic pairs whose hypothesis is a cue for one class, always the gold class in train.

    Each cue has two words, since a single word could have a hash collision with another class's cue.
    """

    names: list[str]
    folder: Path

    @cached_property
    def pairs(self):
        rng = random.Random(0)
        n = len(self.names)
        pairs = []
        for split in (*BENCHMARK_SPLITS, "native_test"):
            for gold in [*range(n)] * max(2, 40 // n):
                cue = (
                    gold if split == "train" or rng.random() < 0.7 else rng.randrange(n)
                )
                texts = {
                    "premise": f"premise p{len(pairs)}",
                    "hypothesis": f"cue{cue} hint{cue}",
                }
                keys = {"pair_id": len(pairs), "corpus": "c", "split": split}
                pairs.append({**keys, **texts, "gold": gold, "cue": cue})
        return pairs

    def of(self, split):
        return [pair for pair in self.pairs if pair["split"] == split]

    def logits(self, predicted, boost=4.0):
        return [boost * (k == predicted) + k % 3 / 4 for k in range(len(self.names))]

    def matrix(self, split):
        counts = Counter((p["gold"], p["cue"]) for p in self.of(split))
        classes = self.names
        return [
            [counts[g, p] for p in range(len(classes))] for g in range(len(classes))
        ]

    def accuracy(self, split):
        return 100 * np.trace(self.matrix(split)) / len(self.of(split))

    def f1(self, split):
        matrix = np.array(self.matrix(split))
        return 2 * matrix.diagonal() / (matrix.sum(axis=0) + matrix.sum(axis=1))

    @cached_property
    def data(self):
        """Write the input tables and return their directory.

        Run 1 predicts the cued class on its second attempt; run 2 always predicts the last class.
        """
        last_class, attempts = len(self.names) - 1, []
        for pair in self.pairs[len(self.of("train")) :]:
            for run_id, attempt, predicted in (
                (1, 1, 0),
                (1, 2, pair["cue"]),
                (2, 1, last_class),
            ):
                scored = {
                    "attempt": attempt,
                    "logits": self.logits(predicted),
                    "scored_at": START_TIME,
                }
                attempts.append({**pair, "run_id": run_id, "step": 1, **scored})
        raw_labels = [
            f" {name.upper()}" if k % 2 else f"{k}.0"
            for k, name in enumerate(self.names)
        ]
        files = [
            f"premise,hypothesis,label\na,b,{label}\n"
            for label in (last_class, last_class + 1, "01")
        ]
        files.append(
            f"sentence1,sentence2,gold_label\na,cue{last_class},{self.names[last_class]}\n"
        )
        return write_tables(
            self.folder / "data",
            label_names=[
                {"label_id": k, "label_name": name} for k, name in enumerate(self.names)
            ],
            benchmark_pairs=[
                {**p, "label": p["gold"]} for s in BENCHMARK_SPLITS for p in self.of(s)
            ],
            native_pairs=[
                {**p, "label": raw_labels[p["gold"]]} for p in self.of("native_test")
            ],
            batch_manifest=[
                {
                    "batch_id": n,
                    "corpus": "c",
                    "split": split,
                    "expected_rows": len(self.of(split)),
                }
                for n, split in enumerate(BENCHMARK_SPLITS)
            ],
            uploaded_files=[
                {
                    "file_id": n,
                    "path": f"{n}.csv",
                    "uploaded_at": START_TIME,
                    "content": text.encode(),
                }
                for n, text in enumerate(files)
            ],
            frozen_model=[
                {
                    "word": f"cue{k}",
                    "shared_weights": self.logits(0),
                    "novel_weights": weights,
                }
                for k, weights in enumerate(map(self.logits, range(last_class + 1)))
            ],
            model_logits=attempts,
            label_aliases=None,
        )

    def run(self, spark, *jobs, **options):
        """Run the jobs concurrently and return the collected rows of each."""
        data_dir = self.data
        with ThreadPoolExecutor(4) as pool:
            return list(
                pool.map(
                    lambda job: JOBS[job](spark, data_dir, **options).collect(), jobs
                )
            )


@pytest.fixture(scope="module", params=[2, 200])
def task(request, tmp_path_factory):
    names = (
        ["same", "other"]
        if request.param == 2
        else [f"topic | {k}" for k in range(200)]
    )
    return SyntheticTask(names, tmp_path_factory.mktemp("task"))


def filter_first_run(rows, split="test"):
    return [row for row in rows if row.run_id == 1 and row.split == split]


def test_batch_and_streaming_metrics_include_full_confusion_matrix(spark, task):
    jobs = "metrics_documents", "stream_running_metrics", "final_report", "gap_by_class"
    documents, running_metrics, scorecards, gaps = task.run(spark, *jobs)
    for split in ("validation", "test", "native_test"):
        (document,), (streamed,) = filter_first_run(documents, split), filter_first_run(
            running_metrics, split
        )
        assert document.confusion == streamed.confusion == task.matrix(split)
        assert document.class_f1 == pytest.approx(task.f1(split))
    gap = task.accuracy("test") - task.accuracy("native_test")
    assert min(scorecards).gap == pytest.approx(gap, abs=0.01)
    by_class = sorted(row for row in gaps if row.run_id == 1)
    assert sum(row.gap_contribution for row in by_class) == pytest.approx(gap)
    f1_gaps = task.f1("test") - task.f1("native_test")
    assert [row.f1_gap for row in by_class] == pytest.approx(f1_gaps)


def test_probabilities_losses_and_temperature(spark, task):
    def compute_loss(temperature):
        pairs = task.of("validation")
        logits = np.array([task.logits(pair["cue"]) for pair in pairs]) / temperature
        return -log_softmax(logits)[
            range(len(pairs)), [pair["gold"] for pair in pairs]
        ].mean()

    jobs = (
        "prediction_table",
        "select_on_validation",
        "fit_temperature",
        "stream_score_pairs",
    )
    predictions, selection, temperatures, streamed = task.run(spark, *jobs)
    probabilities = np.exp(
        log_softmax(np.array([task.logits(pair["cue"]) for pair in task.pairs]))
    )
    for row, pair in zip(
        sorted(filter_first_run(predictions)), task.of("test"), strict=True
    ):
        assert [row.gold_label, row.pred_label] == [
            task.names[pair[k]] for k in ("gold", "cue")
        ]
        assert np.allclose(row[-len(task.names) :], probabilities[row.pair_id])
    assert len(streamed) == len(task.of("native_test"))
    assert all(
        np.allclose(row.probabilities, probabilities[row.pair_id]) for row in streamed
    )
    assert min(selection).eval_loss == pytest.approx(compute_loss(1))
    assert min(selection).eval_macro_f1 == pytest.approx(task.f1("validation").mean())
    fitted = min(temperatures)
    assert fitted.loss_after == pytest.approx(compute_loss(fitted.temperature))
    assert fitted.loss_after <= min(map(compute_loss, np.geomspace(0.05, 20, 30)))


def test_comparisons_between_attempts_and_runs(spark, task):
    jobs = (
        "rescoring_consistency",
        "compare_checkpoints",
        "align_predictions",
        "confident_errors",
    )
    rescored, compared, aligned, errors = task.run(spark, *jobs)
    cue_counts = Counter(pair["cue"] for pair in task.of("test"))
    last_class = len(task.names) - 1
    n_changed = cue_counts.total() - cue_counts[0]
    assert filter_first_run(rescored)[0][3:] == (
        cue_counts.total(),
        n_changed,
        n_changed,
        4.0,
    )
    (comparison,) = (row for row in compared if row.split == "test")
    assert (comparison.n_shared, comparison.n_agree) == (
        cue_counts.total(),
        cue_counts[last_class],
    )
    assert [row.n_unusable for row in aligned] == [0] * 6
    margins = sorted(
        (
            task.logits(p["cue"])[p["gold"]] - task.logits(p["cue"])[p["cue"]],
            p["pair_id"],
        )
        for p in task.of("test")
        if p["cue"] != p["gold"]
    )
    assert [
        (-row.logit_margin, row.pair_id) for row in sorted(filter_first_run(errors))
    ] == margins[:20]


def test_frozen_model_scores_pairs_and_files(spark, task):
    jobs = (
        "score_pairs",
        "score_pairs_by_join",
        "load_split_files",
        "evaluate_native_files",
    )
    broadcast, joined, loaded, (upload,) = task.run(spark, *jobs)
    expected = {pair["pair_id"]: task.logits(pair["cue"]) for pair in task.pairs}
    assert {row.pair_id: row.logits for row in broadcast} == expected
    assert sorted(joined) == sorted(broadcast)
    assert [(row.file_id, row.label) for row in loaded] == [(0, len(task.names) - 1)]
    assert upload.gap == pytest.approx(task.accuracy("test") - 100)


def test_dataset_stats_and_published_results(spark, task):
    statistics, (published,) = task.run(
        spark, "dataset_stats", "publish_results", script=LATIN_SCRIPT_RULE
    )
    rows_per_class = len(task.of("test")) // len(task.names)
    counts = {
        row[column] for row in statistics for column in class_columns("n", task.names)
    }
    assert (len(statistics), counts) == (4, {rows_per_class})
    assert (published.failure, published.n_native) == (
        None,
        len(task.of("native_test")),
    )
    assert published.native_accuracy == pytest.approx(task.accuracy("native_test"))


@pytest.mark.slow
def test_end_to_end_training_learns_cue_words(spark, task, odd_dir, out):
    (result,) = training.reproduce_end_to_end(
        spark, task.data, out, script=LATIN_SCRIPT_RULE
    ).collect()
    assert result.gate_passed
    assert result.benchmark_accuracy == pytest.approx(task.accuracy("test"))
    assert result.native_accuracy == pytest.approx(task.accuracy("native_test"))
    predictions = {
        int(row["pair_id"]): row["pred_label"]
        for row in read_csv_rows(out / "test/predictions")
    }
    assert predictions == {
        pair["pair_id"]: task.names[pair["cue"]] for pair in task.of("test")
    }
    assert f"| {task.names[-1].replace('|', r'\|')} |" in page(out / "reports/corpus=c")
    with pytest.raises(ValueError, match="trained for other classes"):
        scoring.score_pairs(spark, odd_dir, model=out / "models/c/model")


def test_class_columns_fall_back_to_ids_unless_all_names_are_valid():
    assert class_columns("n", ["Yes", "no_2"]) == ["n_Yes", "n_no_2"]
    for names in (["yes", "YES"], ["a b", "c"], ["rows", "columns"], ["", "x"]):
        assert class_columns("n", names) == ["n_0", "n_1"]


def test_default_aliases_prefer_names_and_omit_ambiguous_ones():
    aliases = LabelSet(("1", "Up", "UP ")).spellings()
    assert aliases == {"0": 0, "0.0": 0, "1": 0, "1.0": 1, "2": 2, "2.0": 2}
