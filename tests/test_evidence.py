"""Tests that scores are published with supporting evidence and reruns remove stale results."""

import json

from paireval.models.frozen import WordWeightsModel
from paireval.plans import datasets, results, scoring, training
from paireval.settings import TrainingConfig
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql
from tests.odd_tables import (
    START_TIME,
    append_rows,
    make_edge_case_tables,
    write_tables,
)
from tests.outputs import (
    read_csv_rows,
    read_json_documents,
    page,
    read_parquet_rows,
    read_output_lines,
)


def test_published_evidence_matches_quality_checks_and_evaluation(spark, odd_dir, out):
    published = collect_rows(scoring.publish_evidence(spark, odd_dir, out))
    checks = {
        (r["corpus"], r["check_name"]): r
        for r in run_reference_sql(datasets.verify_data, odd_dir)
    }
    stats, sizes, scores = (
        {(row["corpus"], row["split"]): row for row in run_reference_sql(job, odd_dir)}
        for job in (
            datasets.dataset_stats,
            datasets.split_size_check,
            scoring.evaluate_all_splits,
        )
    )
    splits = ("train", "validation", "test", "native_test")

    def build_expected_row(corpus):
        test_scores, native_scores = (
            scores.get((corpus, split), {}) for split in splits[2:]
        )
        accuracies = test_scores["accuracy"], native_scores.get("accuracy")
        manifest = (sizes.get((corpus, split), {}) for split in splits[:3])
        return {
            "corpus": corpus,
            "split_sizes": [
                stats.get((corpus, split), {}).get("n_rows", 0) for split in splits
            ],
            "published_sizes": [size.get("expected_rows") or 0 for size in manifest],
            "sizes_match": checks[corpus, "size"]["passed"],
            "script_ok": checks[corpus, "script"]["passed"],
            "leakage_free": checks[corpus, "leakage"]["passed"],
            "gate_passed": checks[corpus, "size"]["corpus_passed"],
            "n_test_scored": test_scores["n_examples"],
            "benchmark_accuracy": accuracies[0],
            "n_native_scored": native_scores.get("n_examples", 0),
            "native_accuracy": accuracies[1],
            "gap": (
                None if None in accuracies else round(accuracies[0] - accuracies[1], 2)
            ),
            "model": f"{odd_dir}/frozen_model.parquet",
            "preprocessing": published[0]["preprocessing"],
        }

    assert_same_rows(
        published,
        [build_expected_row(corpus) for corpus, split in stats if split == "test"],
    )
    for document in read_json_documents(out / "test" / "metrics"):
        assert "NFC" in document["preprocessing"] and "128" in document["preprocessing"]
        assert (document["model"], document["source"]) == (
            published[0]["model"],
            odd_dir,
        )
    assert len(read_csv_rows(out / "native_test")) == sum(
        row["n_native_scored"] for row in published
    )


def test_report_shows_failed_checks_and_pending_scores(spark, odd_dir, tmp_path, out):
    pair = {
        "batch_id": 0,
        "corpus": "leaky",
        "premise": "latin",
        "hypothesis": "h",
        "label": 0,
    }
    data_dir = write_tables(
        tmp_path / "data",
        benchmark_pairs=[
            {**pair, "pair_id": 1, "split": "train"},
            {**pair, "pair_id": 2, "split": "test"},
            {
                **pair,
                "pair_id": 3,
                "split": "test",
                "corpus": "unlabelled",
                "label": None,
            },
        ],
        batch_manifest=[{**pair, "split": "validation", "expected_rows": 2_490}],
    )
    scoring.publish_evidence(spark, odd_dir, out)
    assert scoring.publish_evidence(spark, data_dir, out).count() == 2
    assert not list(out.rglob("corpus=sound"))

    report = page(out / "reports" / "corpus=leaky")
    for expected_text in (
        "| Benchmark test | 1 | 100.00% | 72.6% | +27.40 pts | OUTSIDE |",
        "| Native test | _pending_ | _pending_ |",
        "Gate: **FAIL**",
        "| labels | 0 | PASS |",
        "| test | 1 | 0 | 0.0000 | FAIL |",
        "| validation | 0 | 2,490 |",
        "into other splits: **FAIL**",
        "all 4 input files are in `dataset_stats/input_files/run=all`",
        f"| model | {data_dir}/frozen_model.parquet |",
        "length budget: 128 words",
    ):
        assert expected_text in report
    assert "| Benchmark test | 0 | _pending_ |" in page(
        out / "reports" / "corpus=unlabelled"
    )


def test_rerun_removes_invalidated_score(spark, tmp_path):
    row = {"run_id": 1, "split": "test", "pair_id": 5, "scored_at": START_TIME}
    data_dir = write_tables(
        tmp_path / "data",
        benchmark_pairs=[{**row, "corpus": "c", "label": 0}],
        model_logits=[
            {**row, "step": step, "attempt": 1, "logits": [1, 0, 0]} for step in (1, 2)
        ],
    )
    jobs = {"report": results.final_report, "all": results.metrics_documents}
    for name, job in {**jobs, "named": results.metrics_documents}.items():
        assert job(spark, data_dir, tmp_path / name).count() == 2

    append_rows(data_dir, "model_logits", [{**row, "step": 2, "attempt": 2}])
    for name, job in jobs.items():
        expected = collect_rows(job(spark, data_dir, tmp_path / f"fresh {name}"))
        assert [result["step"] for result in expected] == [1]
        assert_same_rows(job(spark, data_dir, tmp_path / name), expected)
        assert read_output_lines(tmp_path / name) == read_output_lines(
            tmp_path / f"fresh {name}"
        )
    assert_same_rows(
        results.metrics_documents(spark, data_dir, tmp_path / "named", step=2), expected
    )
    assert read_output_lines(tmp_path / "named") == read_output_lines(
        tmp_path / "fresh all"
    )


def test_rerun_removes_stale_results_when_quality_gate_fails(spark, tmp_path, out):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)

    def run_experiment(out_dir):
        config = TrainingConfig(epochs=1, min_updates_per_epoch=1)
        return collect_rows(
            training.reproduce_end_to_end(spark, data_dir, out_dir, training=config)
        )

    assert [
        row["corpus"]
        for row in run_experiment(out)
        if row["benchmark_accuracy"] is not None
    ] == ["sound"]
    assert "Gate: **PASS**" in page(out / "reports" / "corpus=sound")
    assert json.loads((out / "models" / "sound" / "model" / "model.json").read_text())

    valid_pair = next(
        pair for pair in tables["benchmark_pairs"] if pair["corpus"] == "sound"
    )
    append_rows(
        data_dir, "benchmark_pairs", [{**valid_pair, "pair_id": 10**9, "label": 7}]
    )
    assert_same_rows(run_experiment(out), run_experiment(tmp_path / "fresh"))
    assert read_output_lines(out) == read_output_lines(tmp_path / "fresh")
    assert not (out / "reports" / "corpus=sound").exists()


def test_invalid_examples_give_same_output_regardless_of_accepts_blanks(
    spark, tmp_path, monkeypatch
):
    pair = {
        "batch_id": 0,
        "corpus": "c",
        "split": "test",
        "premise": "କ",
        "hypothesis": "h",
    }
    pairs = [
        {**pair, "pair_id": 1, "label": 0},
        {**pair, "pair_id": None, "label": 1},
        {**pair, "pair_id": 2, "label": None, "premise": " not  labelled "},
        {**pair, "pair_id": 3, "label": 0, "premise": None},
        {**pair, "pair_id": 4, "label": 0, "hypothesis": " ", "corpus": "all faulty"},
        {**pair, "pair_id": 5, "label": 2, "corpus": None},
    ]
    data_dir = write_tables(tmp_path / "data", benchmark_pairs=pairs * 2)
    blanks_dir = tmp_path / "blanks"
    filtered_dir = tmp_path / "apart"
    scoring.evaluate_all_splits(spark, data_dir, blanks_dir, split="test")
    monkeypatch.setattr(WordWeightsModel, "accepts_blanks", False)
    scoring.evaluate_all_splits(spark, data_dir, filtered_dir, split="test")

    for name in ("test/metrics", "test/predictions"):
        assert (
            read_output_lines(blanks_dir / name)
            == read_output_lines(filtered_dir / name)
            != []
        )
    rejected = [
        {
            "pair_id": 2,
            "premise": "not labelled",
            "hypothesis": "h",
            "reason": "bad_label",
        },
        {"pair_id": 3, "premise": "", "hypothesis": "h", "reason": "empty_text"},
        {"pair_id": 4, "premise": "କ", "hypothesis": "", "reason": "empty_text"},
    ]
    for out_dir in (blanks_dir, filtered_dir):
        assert_same_rows(read_parquet_rows(out_dir / "test/quarantine"), rejected * 2)
