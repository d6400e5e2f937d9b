"""Test that metrics match plain Python counts for any number of classes."""

import random
from collections import Counter

import pytest

from paireval.plans import datasets, results, scoring
from tests.comparing import assert_same_rows
from tests.odd_tables import START_TIME, write_tables
from tests.outputs import read_json_documents

EVALUATION_KEY = {"run_id": 1, "step": 5, "split": "test"}
SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def write_evaluation_tables(path, examples, label_names=()):
    """Write the input tables for one evaluation from (label, logits) examples."""
    pairs = [
        {"pair_id": n, "corpus": "c", "split": "test", "label": label}
        for n, (label, _) in enumerate(examples)
    ]
    logit_rows = [
        {
            **EVALUATION_KEY,
            "pair_id": n,
            "attempt": 1,
            "logits": logits,
            "scored_at": START_TIME,
        }
        for n, (_, logits) in enumerate(examples)
    ]
    label_names = [
        {"label_id": label_id, "label_name": name} for label_id, name in label_names
    ]
    return write_tables(
        path, benchmark_pairs=pairs, model_logits=logit_rows, label_names=label_names
    )


def compute_expected_scores(confusion, label):
    tp = confusion[label, label]
    support, n_predicted = (
        sum(n for cell, n in confusion.items() if cell[k] == label) for k in (0, 1)
    )
    precision, recall = (tp / total if tp else 0.0 for total in (n_predicted, support))
    f1 = 2 * precision * recall / (precision + recall) if tp else 0.0
    return {**dict(zip(SCORE_COLUMNS, (precision, recall, f1))), "support": support}


@pytest.mark.parametrize("n_classes", [2, 200])
def test_metrics_with_declared_label_set(spark, tmp_path, n_classes):
    rng = random.Random(n_classes)
    classes = range(n_classes)
    observed = classes[3:-4:2] or classes
    gold_labels = rng.choices(observed, k=900)
    label_pairs = [
        (gold, gold if rng.random() < 0.6 else rng.choice(observed))
        for gold in gold_labels
    ]
    valid = [(gold, [float(k >= pred) for k in classes]) for gold, pred in label_pairs]
    invalid = [
        (n_classes, [0.0] * n_classes),
        (None, [0.0] * n_classes),
        (0, [1.0, 0.0, 0.0]),
    ]
    data_dir = write_evaluation_tables(
        tmp_path, valid + invalid, [(k, f"class {k}") for k in classes]
    )

    confusion = Counter(label_pairs)
    report = {f"class {k}": compute_expected_scores(confusion, k) for k in classes}
    scores = list(report.values())
    n = len(label_pairs)
    accuracy = sum(confusion[k, k] for k in classes) / n
    report["accuracy"] = dict(zip(SCORE_COLUMNS, (None, None, accuracy)))
    report["macro avg"] = {
        s: sum(row[s] for row in scores) / len(observed) for s in SCORE_COLUMNS
    }
    report["weighted avg"] = {
        s: sum(row[s] * row["support"] for row in scores) / n for s in SCORE_COLUMNS
    }
    assert_same_rows(
        results.class_report(spark, data_dir),
        (
            {
                **EVALUATION_KEY,
                "row_name": name,
                **row,
                "support": row.get("support", n),
            }
            for name, row in report.items()
        ),
    )
    matrix = results.confusion_matrix(spark, data_dir).drop(*EVALUATION_KEY).collect()
    assert sorted(map(tuple, matrix)) == [
        (gold, pred, confusion[gold, pred], gold in observed and pred in observed)
        for gold in classes
        for pred in classes
    ]
    n_gold = Counter(gold_labels)
    n_predicted = Counter(pred for _, pred in label_pairs)
    distribution = results.prediction_distribution(spark, data_dir).collect()
    assert sorted(row[3:6] for row in distribution) == [
        (k, n_gold[k], n_predicted[k]) for k in classes
    ]
    (gold, pred), *_ = sorted(
        (c for c in confusion if c[0] != c[1]), key=lambda c: (-confusion[c], c)
    )
    (top,) = results.top_confusions(spark, data_dir, top=1).collect()
    assert top[4:8] == (
        f"class {gold}",
        f"class {pred}",
        confusion[gold, pred],
        n_gold[gold],
    )
    gap = results.translationese_gap(spark, data_dir).first()
    assert gap.benchmark_accuracy == pytest.approx(100 * accuracy)

    (check,) = datasets.bad_labels(spark, data_dir).collect()
    assert (check.n_null, check.n_out_of_range, check.bad_values) == (1, 1, [n_classes])
    names = [
        row.label_name
        for row in datasets.combine_splits(spark, data_dir).sort("idx").collect()
    ]
    assert names == [*(f"class {gold}" for gold in gold_labels), None, None, "class 0"]
    label_counts = (
        datasets.label_distribution(spark, data_dir).select("label_name", "n").collect()
    )
    assert dict(label_counts) == {f"class {k}": n_gold[k] + (k == 0) for k in classes}


def test_infers_classes_from_data(spark, tmp_path, out):
    nan, large_id = float("nan"), 2**40
    valid = [
        (0, [5.0]),
        (0, [1.0, 1.0]),
        (0, [0.0] * 7 + [1.0]),
        (-1, [0.0, 2.0]),
        (large_id, [3.0]),
    ]
    invalid = [
        (1, []),
        (1, None),
        (1, [0.0, nan]),
        (1, [0.0, None]),
        (1, [-1e999]),
        (None, [1.0]),
    ]
    metrics_df = results.evaluate_any_labels(
        spark, write_evaluation_tables(tmp_path / "in", valid + invalid), out
    )
    overall_metrics = (2 / 5, 2 / 3 / 5)
    assert sorted(row[3:] for row in metrics_df.collect()) == [
        (-1, 1, [1], [1], 0.0, 0.0, 0.0, *overall_metrics),
        (0, 3, [0, 7], [2, 1], 2 / 3, 2 / 3, 2 / 3, *overall_metrics),
        (1, 0, [], [], 0.0, 0.0, 0.0, *overall_metrics),
        (7, 0, [], [], 0.0, 0.0, 0.0, *overall_metrics),
        (large_id, 1, [0], [1], 0.0, 0.0, 0.0, *overall_metrics),
    ]
    (saved,) = read_json_documents(
        out / "results" / "run_id=1" / "step=5" / "split=test"
    )
    cells = [
        (cell["gold"], cell["predicted"], cell["n"]) for cell in saved["confusion"]
    ]
    assert (saved["accuracy"], cells) == (
        0.4,
        [(-1, 1, 1), (0, 0, 2), (0, 7, 1), (large_id, 0, 1)],
    )
    weighted_avg = {"precision": 0.4, "recall": 0.4, "f1": 0.4, "support": 5}
    assert saved["class_report"]["weighted_avg"] == pytest.approx(weighted_avg)


def test_rejects_unsupported_label_sets(spark, tmp_path):
    with pytest.raises(ValueError, match="from 0, each once"):
        results.class_report(
            spark,
            write_evaluation_tables(tmp_path / "gap", [], [(0, "no"), (2, "yes")]),
        )
    with pytest.raises(ValueError, match="2 weights in a list, one per class"):
        scoring.evaluate_all_splits(
            spark,
            write_evaluation_tables(tmp_path / "two", [], [(0, "no"), (1, "yes")]),
        )
    oversized_dir = write_evaluation_tables(
        tmp_path / "vast", [], [(k, f"c{k}") for k in range(2_001)]
    )
    with pytest.raises(ValueError, match="at most 2,000 classes"):
        results.metrics_documents(spark, oversized_dir)
