"""Tests for dataset job output files and for the sampling and approximation jobs."""

import hashlib
from collections import Counter, defaultdict
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paireval.operators.sampling import sample_per_group
from paireval.plans import datasets
from paireval.plans.datasets.gate import read_statistics
from paireval.sources.tables import MissingColumnsError
from tests.comparing import assert_same_rows, query, collect_rows, run_reference_sql
from tests.odd_tables import append_rows, make_edge_case_tables, read_rows, write_tables
from tests.outputs import read_json_documents, read_parquet_rows


def index_by_split(rows):
    return {(row["corpus"], row["split"]): row for row in rows}


def pair(pair_id, split, label=0):
    texts = {"premise": f"p{pair_id}", "hypothesis": "h"}
    return {
        "pair_id": pair_id,
        "batch_id": 0,
        "corpus": "a:b",
        "split": split,
        **texts,
        "label": label,
    }


def test_verify_data_writes_check_results_and_input_checksums(spark, odd_dir, out):
    datasets.verify_data(spark, odd_dir, out)
    (result,) = read_json_documents(out / "gate" / "corpora" / "corpus=sound")
    assert result["corpus_passed"] and len(result["checks"]) == 5
    tables = ["benchmark_pairs", "native_pairs", "batch_manifest", "label_aliases"]
    files = [Path(odd_dir, f"{table}.parquet", "part-0.parquet") for table in tables]
    assert {
        entry["sha256"] for entry in read_json_documents(out / "gate" / "input_files")
    } == {hashlib.sha256(file.read_bytes()).hexdigest() for file in files}


@pytest.mark.parametrize("job", [datasets.verify_data, datasets.combine_splits])
def test_schema_error_lists_missing_columns(spark, tmp_path, job):
    row = {
        name: value
        for name, value in pair(1, "test").items()
        if name not in ("premise", "label")
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "benchmark_pairs.parquet")
    with pytest.raises(MissingColumnsError, match=r"\['premise', 'label'\]"):
        job(spark, str(tmp_path))


def test_rerun_overwrites_statistics(spark, odd_dir, tmp_path, out):
    datasets.dataset_stats(spark, odd_dir, out)
    small_dir = write_tables(tmp_path / "data", benchmark_pairs=[pair(1, "test")])
    assert datasets.dataset_stats(spark, small_dir, out).count() == 1
    (document,) = read_json_documents(out / "dataset_stats" / "corpora")
    assert document["leakage"] == "PASS"
    assert (
        len(read_json_documents(out / document["input_files_at"]))
        == document["n_input_files"]
        == 4
    )


def test_saves_all_checksums_for_many_files_on_viewfs(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "data")
    for pair_id in range(150):
        append_rows(data_dir, "benchmark_pairs", [pair(pair_id, "test")])
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.hashed.link./data", Path(data_dir).as_uri())
    assert (
        datasets.dataset_stats(spark, "viewfs://hashed/data", out).first().n_rows == 150
    )
    tables = ["benchmark_pairs", "native_pairs", "batch_manifest", "label_aliases"]
    files = [
        file
        for table in tables
        for file in Path(data_dir, f"{table}.parquet").iterdir()
    ]
    saved = read_statistics(spark, str(out)).input_files.collect()
    assert sorted(row.sha256 for row in saved) == sorted(
        hashlib.sha256(file.read_bytes()).hexdigest() for file in files
    )


def test_distinct_estimates_are_independent_of_duplicates_and_partitioning(
    spark, tmp_path
):
    pairs = [pair(pair_id, "train") for pair_id in range(25_000)]
    unique_dir = write_tables(tmp_path / "once", benchmark_pairs=pairs)
    duplicated_dir = write_tables(tmp_path / "twice", benchmark_pairs=pairs[::-1])
    for start in range(7):
        duplicates = (
            {**row, "pair_id": -1 - row["pair_id"]} for row in pairs[start::7]
        )
        append_rows(duplicated_dir, "benchmark_pairs", duplicates)
    estimates = collect_rows(datasets.approx_unique_pairs(spark, unique_dir))
    assert all(
        row["unique_pairs"] == pytest.approx(25_000, rel=0.03) for row in estimates
    )
    expected = [{**row, "n_rows": 50_000} for row in estimates]
    assert_same_rows(datasets.approx_unique_pairs(spark, duplicated_dir), expected)


def test_model_batches_are_padded_and_contain_all_labelled_examples(
    spark, odd_dir, tmp_path, out
):
    def export_batches(data_dir, **options):
        sizes = {"train_batch_size": 8, "evaluation_batch_size": 5}
        rows = collect_rows(
            datasets.export_model_batches(spark, data_dir, out, **sizes, **options)
        )
        return sorted(rows, key=itemgetter("corpus", "split", "batch_no", "position"))

    def get_train_order(rows):
        return [row["pair_id"] for row in rows if row["split"] == "train"]

    reseeded_rows = export_batches(odd_dir, seed=7)
    rows = export_batches(odd_dir)
    examples = {row["pair_id"]: row for row in query("FROM examples", odd_dir)}
    encodings = {
        row["pair_id"]: row
        for row in collect_rows(datasets.encode_pairs(spark, odd_dir))
    }
    gold = {
        pair_id: row["gold"]
        for pair_id, row in examples.items()
        if row["gold"] is not None
    }
    assert sorted((row["pair_id"], row["label"]) for row in rows) == sorted(
        gold.items()
    )
    assert len(read_parquet_rows(out / "quarantine")) == len(examples) - len(gold)

    n_batches, (pad_token_id, *_) = 0, (
        row["token_id"] for row in read_rows(odd_dir, "subword_vocab")
    )
    for (_, split), split_rows in groupby(rows, itemgetter("corpus", "split")):
        split_rows = list(split_rows)
        ids = [row["pair_id"] for row in split_rows]
        assert (ids == sorted(ids)) == (split != "train" or len(ids) == 1)
        for batch_no, batch in enumerate(
            batched(split_rows, 8 if split == "train" else 5)
        ):
            n_batches = n_batches + 1
            max_length = max(row["n_tokens"] for row in batch)
            for position, row in enumerate(batch):
                tokens, first_segment = itemgetter("token_ids", "first_segment")(
                    encodings[row["pair_id"]]
                )
                padding = [0] * (max_length - len(tokens))
                assert (row["batch_no"], row["position"]) == (batch_no, position)
                assert row["input_ids"] == tokens + [pad_token_id] * len(padding)
                assert row["attention_mask"] == [1] * row["n_tokens"] + padding
                assert (
                    row["token_type_ids"]
                    == [0] * first_segment
                    + [1] * (len(tokens) - first_segment)
                    + padding
                )
    assert len(read_parquet_rows(out / "batches")) == n_batches

    reversed_tables = {
        name: table[::-1] for name, table in make_edge_case_tables().items()
    }
    assert (
        export_batches(write_tables(tmp_path / "reversed", **reversed_tables)) == rows
    )
    assert get_train_order(reseeded_rows) != get_train_order(rows)


def test_export_quarantines_invalid_rows_and_overwrites_on_rerun(spark, tmp_path, out):
    initial_pairs = [pair(1, "train"), pair(2, "test"), pair(3, "test", label=None)]
    datasets.export_splits(
        spark, write_tables(tmp_path / "first", benchmark_pairs=initial_pairs), out
    )
    assert len(read_parquet_rows(out / "splits")) == 2
    (rejected,) = read_parquet_rows(out / "quarantine")
    assert (rejected["pair_id"], rejected["reason"]) == (3, "bad_label")

    rerun_dir = write_tables(
        tmp_path / "second", benchmark_pairs=[pair(4, "train"), pair(5, "test", 9)]
    )
    assert datasets.export_splits(spark, rerun_dir, out).count() == 1
    assert read_parquet_rows(out / "splits") == [
        {"premise": "p4", "hypothesis": "h", "label": 0}
    ]


def test_export_writes_nothing_when_split_limit_is_exceeded(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("paireval.plans.datasets.splits.MAX_EXPORTED_SPLITS", 1)
    data_dir = write_tables(
        tmp_path / "data", benchmark_pairs=[pair(1, "train"), pair(2, "test")]
    )
    with pytest.raises(ValueError, match="the list of splits"):
        datasets.export_splits(spark, data_dir, out)
    assert not out.exists()


def test_decontaminated_training_data_passes_leakage_check(
    spark, odd_dir, tmp_path, out
):
    pairs = read_rows(odd_dir, "benchmark_pairs")
    retained_ids = {
        row.pair_id
        for row in datasets.decontaminate_train(spark, odd_dir, out).collect()
    }
    removed_ids = {
        row["pair_id"] for row in read_parquet_rows(out / "train" / "outcome=removed")
    }
    assert removed_ids and retained_ids ^ removed_ids == {
        p["pair_id"] for p in pairs if p["split"] == "train"
    }
    cleaned_dir = write_tables(
        tmp_path / "cleaned",
        benchmark_pairs=[p for p in pairs if p["pair_id"] not in removed_ids],
        native_pairs=read_rows(odd_dir, "native_pairs"),
    )
    assert {
        row.verdict for row in datasets.pair_overlap(spark, cleaned_dir).collect()
    } == {"PASS"}


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    def sample_ids(n_partitions, seed):
        df = spark.range(30_000).selectExpr("id AS pair_id", "id < 50 AS small")
        sample_df = sample_per_group(
            df.repartition(n_partitions), ["small"], 1000, seed
        )
        return sorted(row.pair_id for row in sample_df.collect())

    ids = sample_ids(1, seed=42)
    assert len(set(ids)) == len(ids) == 1050 and ids[:50] == list(range(50))
    assert all(
        60 < n < 140 for n in Counter(pair_id // 3000 for pair_id in ids[50:]).values()
    )
    assert sample_ids(7, seed=42) == ids
    assert len(set(sample_ids(1, seed=43)) & set(ids)) < 150


def test_sampled_rows_match_source_rows(spark, odd_dir):
    source = {row["pair_id"]: row for row in read_rows(odd_dir, "benchmark_pairs")}
    sampled_rows = collect_rows(datasets.seeded_sample(spark, odd_dir, size=40))
    assert all(row.items() <= source[row["pair_id"]].items() for row in sampled_rows)
    sizes = Counter((row["corpus"], row["split"]) for row in source.values())
    assert Counter((row["corpus"], row["split"]) for row in sampled_rows) == {
        split: min(size, 40) for split, size in sizes.items()
    }


def test_sampled_script_check_is_within_tolerance_and_exact_on_small_splits(
    spark, sample_dir
):
    exact = index_by_split(run_reference_sql(datasets.script_stats, sample_dir))
    sampled = index_by_split(
        collect_rows(datasets.sampled_script_gate(spark, sample_dir, size=800))
    )
    assert sampled.keys() == exact.keys()
    for split, row in sampled.items():
        assert row["sampled_rows"] == min(800, exact[split]["n_rows"])
        assert row["mean_ratio"] == pytest.approx(exact[split]["mean_ratio"], abs=0.04)
        assert row["pct_above"] == pytest.approx(exact[split]["pct_above"], abs=4)
        if row["sampled_rows"] < 800:
            assert list(row.values()) == list(exact[split].values())


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    counts_sql = """count(*) AS n_rows, count(DISTINCT (premise, hypothesis)) AS unique_pairs,
        count(DISTINCT premise) AS unique_premises"""
    scopes_sql = "SELECT * REPLACE (unnest([split, 'all']) AS split) FROM examples"
    exact = index_by_split(
        query(
            f"SELECT corpus, split, {counts_sql} FROM ({scopes_sql}) GROUP BY ALL",
            data_dir,
        )
    )
    estimated = index_by_split(
        collect_rows(datasets.approx_unique_pairs(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for split, row in estimated.items():
        assert row["n_rows"] == exact[split]["n_rows"]
        for column in ("unique_pairs", "unique_premises"):
            assert row[column] == pytest.approx(exact[split][column], rel=0.02, abs=1)


def test_approx_length_percentiles_are_within_rank_tolerance(spark, data_dir):
    lengths = defaultdict(list)
    for row in query(
        "SELECT corpus, split, n_premise + n_hypothesis AS n FROM examples", data_dir
    ):
        lengths[row["corpus"], row["split"]].append(row["n"])
    estimated = index_by_split(
        collect_rows(datasets.approx_length_percentiles(spark, data_dir))
    )
    assert estimated.keys() == lengths.keys()
    for split, row in estimated.items():
        for quantile, value in [
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ]:
            assert value in lengths[split]
            assert (
                sum(n < value for n in lengths[split])
                <= (quantile + 0.005) * row["n_rows"]
            )
            assert (
                sum(n <= value for n in lengths[split])
                >= (quantile - 0.005) * row["n_rows"]
            )


def test_leakage_screen_finds_all_leaks_using_only_saved_summary(
    spark, data_dir, tmp_path, out
):
    screened_rows = collect_rows(datasets.approx_leakage_screen(spark, data_dir, out))
    flagged_ids = {row["pair_id"] for row in screened_rows if row["suspect"]}
    leaked_ids = {
        row["pair_id"]
        for row in run_reference_sql(datasets.contaminated_rows, data_dir)
    }
    assert leaked_ids <= flagged_ids and len(flagged_ids - leaked_ids) <= 3

    no_train_dir = write_tables(
        tmp_path / "data",
        benchmark_pairs=[
            p for p in read_rows(data_dir, "benchmark_pairs") if p["split"] != "train"
        ],
        native_pairs=read_rows(data_dir, "native_pairs"),
    )
    summary_path = str(out / "train_summary")
    assert_same_rows(
        datasets.approx_leakage_screen(spark, no_train_dir, summary=summary_path),
        screened_rows,
    )
