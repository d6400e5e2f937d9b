"""Test that publishing is atomic and that rerunning one corpus leaves the others unchanged."""

import json

import pytest

from paireval import storage
from paireval.cli import main
from paireval.plans import datasets, results, scoring
from paireval.plans.results.reports import read_metrics
from paireval.plans.scoring.publishing import (
    read_published_predictions,
    summarise_published,
)
from paireval.sources import sinks
from paireval.sources.releases import Published, Release
from tests.odd_tables import ODIA_WORDS, write_tables
from tests.outputs import page, read_parquet_rows, read_output_lines

YES, NO = ODIA_WORDS[:2]
# This model predicts class 0 for the hypothesis YES and class 2 for NO.
MODEL_ROWS = [
    {"word": word, "shared_weights": weights, "novel_weights": weights}
    for word, weights in ((YES, [1.0, 0.0, 0.0]), (NO, [0.0, 0.0, 1.0]))
]


def data(data_dir, benchmark, native=()):
    """Write input tables from (corpus, split, hypothesis, label) tuples; native tuples omit split."""

    def build_rows(columns, records, first_id):
        pairs = enumerate((dict(zip(columns, row)) for row in records), first_id)
        return [{**row, "pair_id": pair_id, "premise": YES} for pair_id, row in pairs]

    return write_tables(
        data_dir,
        benchmark_pairs=build_rows(
            ["corpus", "split", "hypothesis", "label"], benchmark, 0
        ),
        native_pairs=build_rows(["corpus", "hypothesis", "label"], native, 1000),
        label_aliases=[{"spelling": "e", "label": 0}, {"spelling": "c", "label": 2}],
        frozen_model=MODEL_ROWS,
    )


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def found(spark, out_dir):
    return sorted(
        map(tuple, summarise_published(Published(spark, str(out_dir))).collect())
    )


def test_rejected_native_set_keeps_first_release_until_fixed(spark, tmp_path, out):
    corpora = ["bad", "good", "latin", "none"]
    benchmark = [
        (corpus, "test", hypothesis, 0)
        for corpus in corpora
        for hypothesis in (YES, NO)
    ]
    native = [
        ("good", NO, "c"),
        ("bad", YES, "e"),
        ("latin", "word", "e"),
        ("untested", YES, "e"),
    ]
    benchmark.append(("none", "test", YES, 9))
    initial_dir = data(tmp_path / "first", benchmark, [*native, ("bad", "word", "?")])
    expected = [
        ("bad", 1, "bad_rows", 2, 0, 50.0, None, None),
        ("good", 2, None, 2, 1, 50.0, 100.0, -50.0),
        ("latin", 1, "wrong_script", 2, 0, 50.0, None, None),
        ("none", 1, None, 2, 0, 50.0, None, None),
    ]
    assert (
        sorted(map(tuple, scoring.republish_results(spark, initial_dir, out).collect()))
        == expected
    )
    first_release, second_release = sorted((out / "releases").iterdir())
    assert "_pending_" in page(first_release / "reports" / "corpus=bad")
    assert "**-50.00 pts**" in page(second_release / "reports" / "corpus=good")
    assert (second_release / "test" / "predictions" / "corpus=bad").exists()

    files_before = read_file_contents(out / "releases")
    earlier_reader = Published(spark, str(out))
    rerun_args = ["publish_results", "--out-dir", str(out), "--corpus"]
    assert main([*rerun_args, "latin", initial_dir]) == 1
    assert (
        main([*rerun_args, "bad", data(tmp_path / "mended", benchmark[1:], native)])
        == 0
    )
    assert found(spark, out) == [
        ("bad", 4, None, 1, 1, 0.0, 100.0, -100.0),
        *expected[1:],
    ]
    assert files_before.items() < read_file_contents(out / "releases").items()
    assert (
        read_published_predictions(earlier_reader, "test")
        .where("corpus = 'bad'")
        .count()
        == 2
    )
    failures = Published(spark, str(out)).history().dropna().drop("release").collect()
    assert sorted(failures) == [
        ("bad", "bad_rows", 2),
        ("latin", "wrong_script", 2),
        ("latin", "wrong_script", 3),
    ]


def test_failed_run_publishes_no_partial_output(spark, tmp_path, out, monkeypatch):
    old_dir = data(tmp_path / "old", [("c", "test", YES, 0)], [("c", YES, "c")])
    new_dir = data(tmp_path / "new", [("c", "test", NO, 0)] * 2, [("c", YES, "e")] * 3)
    scoring.publish_results(spark, old_dir, out)
    original_write_bytes = storage.write_bytes
    failure_points = ["native_test/.predictions", ".reports", "/published/"]
    for failure_point in failure_points:

        def failing_write_bytes(spark, path, content):
            if failure_point in path:
                raise OSError(f"stopped at {failure_point}")
            original_write_bytes(spark, path, content)

        monkeypatch.setattr(storage, "write_bytes", failing_write_bytes)
        with pytest.raises(OSError, match="stopped"):
            scoring.publish_results(spark, new_dir, out)
    monkeypatch.undo()
    assert found(spark, out) == [("c", 1, None, 1, 1, 100.0, 0.0, 100.0)]
    failures = (
        json.loads(path.read_text()) for path in sorted(out.glob("*/*/failure.json"))
    )
    assert [failure["message"] for failure in failures] == [
        f"stopped at {point}" for point in failure_points
    ]
    (summary,) = scoring.publish_results(spark, new_dir, out).collect()
    assert summary == ("c", 5, None, 2, 3, 0.0, 100.0, -100.0)


def test_any_job_can_run_as_release(spark, odd_dir, out, monkeypatch):
    assert Published(spark, str(out)).latest_folder is None
    assert main(["final_report", odd_dir, "--out-dir", str(out), "--as-release"]) == 0
    first_release = Published(spark, str(out)).latest_folder
    original_write = sinks.write

    def fail_on_reports(df, path, *args, **kwargs):
        if path.endswith("reports"):
            raise OSError("stopped")
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(sinks, "write", fail_on_reports)
    with pytest.raises(OSError, match="stopped"), Release(spark, out) as release:
        results.final_report(spark, odd_dir, release.folder)
    assert (
        Published(spark, str(out)).latest_folder == first_release
        and read_metrics(spark, first_release).count()
    )
    assert {"invocation.json", "reports", "scorecards"} < set(
        storage.list_child_names(spark, first_release)
    )


@pytest.mark.parametrize(
    ("job", "corpus"),
    [
        (scoring.evaluate_all_splits, "a/b=c"),
        (datasets.verify_data, "007"),
        (datasets.dataset_stats, "a"),
        (datasets.decontaminate_train, ""),
    ],
)
def test_corpus_rerun_preserves_other_partitions_and_removes_stale_output(
    spark, tmp_path, job, corpus
):
    rows = [
        ("train", YES, 0),
        ("train", NO, 2),
        ("test", YES, 0),
        ("validation", NO, 7),
    ]
    before_dir = data(
        tmp_path / "before", [(c, *row) for c in ("other", corpus) for row in rows]
    )
    after_dir = data(
        tmp_path / "after", [(corpus, "train", YES, 0), (corpus, "test", NO, 0)]
    )
    out = tmp_path / "out"
    fresh_out = tmp_path / "fresh"

    def read_other_partitions():
        return {
            path: content
            for path, content in read_file_contents(out).items()
            if "corpus=other" in path.parts
        }

    def read_target_partitions(out_dir):
        partitions = (
            path for path in out_dir.rglob("corpus=*") if path.name != "corpus=other"
        )
        contents = {
            p: (
                read_parquet_rows(p)
                if any(p.glob("*.parquet"))
                else read_output_lines(p)
            )
            for p in partitions
        }
        return {
            path.relative_to(out_dir): records
            for path, records in contents.items()
            if records
        }

    job(spark, before_dir, out)
    other_files = read_other_partitions()
    hashes = read_file_contents(out / "gate" / "input_files")
    rerun_rows = job(spark, after_dir, out, corpus=corpus).collect()
    assert sorted(rerun_rows) == sorted(
        job(spark, after_dir, fresh_out, corpus=corpus).collect()
    )
    assert (
        other_files
        and read_other_partitions() == other_files
        and read_target_partitions(out) == read_target_partitions(fresh_out)
    )
    assert hashes.items() <= read_file_contents(out).items()


@pytest.mark.parametrize("by", [[], ["part"]])
def test_failed_write_preserves_previous_output(spark, out, by):
    def write(expression):
        sinks.write(
            spark.range(9).selectExpr(expression, "id % 2 AS part"),
            str(out),
            "json",
            by=by,
        )

    write("id")
    previous_output = read_output_lines(out)
    with pytest.raises(Exception, match="a bad row"):
        write("IF(id = 7, raise_error('a bad row'), -id) AS id")
    assert read_output_lines(out) == previous_output
    write("0 AS id")
    assert [json.loads(line)["id"] for _, line in read_output_lines(out)] == [0] * 9
