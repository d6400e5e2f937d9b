"""Tests for the CLI, including file imports and exit codes."""

import json
import random
from pathlib import Path

import pytest

from paireval.cli import JOBS, main
from tests.odd_tables import ODIA_WORDS, encode_file, read_rows
from tests.outputs import read_parquet_rows

EXAMPLE_CONFIG = str(Path(__file__).parents[1] / "examples" / "experiment.yaml")

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def imported(tmp_path):
    rng = random.Random(5)
    flags = []
    formats = {
        "train": "parquet",
        "validation": "tsv",
        "test": "jsonl",
        "native": "csv",
    }
    for split, file_format in formats.items():
        header = ["premise", "hypothesis", "gold" if split == "native" else "label"]
        records = [
            [*(" ".join(rng.sample(ODIA_WORDS, 5)) for _ in "ph"), n % 3]
            for n in range(6)
        ]
        path = tmp_path / f"{split}.{file_format}"
        path.write_bytes(encode_file(file_format, header, records))
        flags += [f"--{split}", str(path)]
    data_dir = str(tmp_path / "data")
    assert (
        main(["add_corpus", data_dir, *flags, "--published-sizes", "6", "6", "6"]) == 0
    )
    return data_dir


def test_verify_data_exit_code_reflects_check_results(imported):
    assert main(["verify_data", imported, "--config", EXAMPLE_CONFIG]) == 0
    latin_flags = ["--script.first-code-point", "0", "--script.last-code-point", "127"]
    assert (
        main(["verify_data", imported, "--config", EXAMPLE_CONFIG, *latin_flags]) == 1
    )


def test_reimport_requires_new_corpus_and_assigns_unique_ids(
    imported, tmp_path, capsys
):
    reimport_args = ["add_corpus", imported, "--test", str(tmp_path / "test.jsonl")]
    assert main(reimport_args) == 2
    assert "already has the splits ['test']" in capsys.readouterr().err
    assert main([*reimport_args, "--corpus", "second"]) == 0
    pairs = read_rows(imported, "benchmark_pairs") + read_rows(imported, "native_pairs")
    assert len({pair["pair_id"] for pair in pairs}) == len(pairs) == 30


def test_add_uploads_skips_already_imported_files(tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    inbox.mkdir()
    for name in ("first.csv", "second.csv"):
        (inbox / name).write_text("sent1,sent2,gold\na,b,e\n")
        assert main(["add_uploads", data_dir, "--inbox", str(inbox)]) == 0
    assert (
        main(["upload_verdicts", data_dir, "--save-result", str(tmp_path / "verdicts")])
        == 0
    )
    verdicts = read_parquet_rows(tmp_path / "verdicts")
    assert [row["status"] for row in verdicts] == ["ok", "ok"]
    assert len({row["file_id"] for row in verdicts}) == 2


def test_stream_starts_with_empty_source_directory(tmp_path):
    (tmp_path / "native_pairs.parquet").mkdir()
    assert main(["stream_native_intake", str(tmp_path)]) == 0


def test_evaluation_fails_on_rejected_examples(odd_dir, out):
    assert (
        main(["evaluate_all_splits", odd_dir, "--split", "test", "--out-dir", str(out)])
        == 1
    )
    assert [path.name for path in out.iterdir() if path.is_dir()] == ["test"]
    invocation = json.loads((out / "invocation.json").read_text())
    assert (invocation["split"], invocation["target"]["accuracy"]) == ("test", 72.6)


def test_rejects_unknown_config_key(odd_dir, tmp_path, capsys):
    config = tmp_path / "config.json"
    config.write_text('{"target": {"acuracy": 70}}')
    assert main(["accuracy_margin", odd_dir, "--config", str(config)]) == 2
    assert "target.acuracy" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
