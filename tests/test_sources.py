"""Test upserts, compaction, file readers and the shared storage directory."""

import codecs
import gzip
import hashlib
from types import SimpleNamespace

import pytest

from paireval import storage
from paireval.operators.basics import local_frame
from paireval.sources import keyed_table, sinks
from paireval.sources.files import read_file, read_splits
from paireval.sources.keyed_table import KeyedTable, hash_partitioning
from tests.comparing import assert_same_rows
from tests.odd_tables import encode_file
from tests.outputs import read_parquet_rows, list_part_files

SCHEMA = "shelf STRING, item INT, version INT"


@pytest.fixture
def table(spark, out):
    return KeyedTable(
        spark, str(out), SCHEMA, ["shelf", "item"], ["version"], {"shelf": "shelf"}
    )


def merge(table, *rows):
    records = [dict(zip(table.schema.names, row)) for row in rows]
    table.merge(local_frame(table.spark, records, SCHEMA))
    return sorted(map(tuple, table.read().collect()))


def test_upsert_keeps_highest_version_without_rewriting_files(table, out):
    merge(table, ("a", 1, 2), ("a", 1, 1), ("b", 1, 1))
    initial_files = list_part_files(out)
    partition_b_files = list_part_files(out / "shelf=b")
    expected = [("a", 1, 2), ("a", 2, 1), ("b", 1, 1)]
    assert merge(table, ("a", 1, 1), ("a", 2, 1)) == expected
    assert merge(table, ("a", 1, 1), ("a", 2, 1)) == expected
    assert merge(table) == expected
    assert list_part_files(
        out / "shelf=b"
    ) == partition_b_files and initial_files < list_part_files(out)
    assert len(read_parquet_rows(out)) == 6


def test_compacts_only_bloated_partitions(table, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGES_PER_COMPACTION", 3)
    partition_b_rows = [("b", item, 1) for item in range(20)]
    merge(table, ("a", 1, 1), *partition_b_rows)
    merge(table, ("a", 1, 2), ("b", 0, 1))
    partition_b_files = list_part_files(out / "shelf=b")
    assert merge(table, ("a", 1, 3)) == [("a", 1, 3), *partition_b_rows]
    assert read_parquet_rows(out / "shelf=a") == [{"item": 1, "version": 3}]
    assert list_part_files(out / "shelf=b") == partition_b_files


def test_crash_during_partition_overwrite_loses_no_data(table, out, monkeypatch):
    def delete_files_and_fail(self, df):
        for file in list_part_files(out / "shelf=a"):
            file.unlink()
        raise OSError("power cut")

    merge(table, ("a", 1, 1), ("a", 2, 1))
    merge(table, ("a", 1, 1), ("a", 2, 2))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "_publish", delete_files_and_fail)
        table.compact()
    expected = [("a", 1, 1), ("a", 2, 2), ("b", 1, 1)]
    assert merge(table, ("b", 1, 1)) == expected
    table.compact()
    restored_files = list_part_files(out / "shelf=a")
    table.compact()
    assert (
        restored_files
        and list_part_files(out / "shelf=a") == restored_files
        and merge(table) == expected
    )


def test_existing_table_keeps_its_partitioning(spark, table):
    merge(table, ("a", 1, 1))
    reopened = KeyedTable(
        spark,
        table.path,
        SCHEMA,
        table.keys,
        table.version,
        hash_partitioning("item", 10**12),
    )
    assert merge(reopened, ("a", 1, 2)) == [("a", 1, 2)]


@pytest.mark.parametrize("file_format", ["csv", "tsv", "jsonl", "json", "parquet"])
def test_split_files_round_trip(spark, tmp_path, file_format):
    texts = [
        ' "quoted", and\\ ',
        "two\nlines\tand a tab",
        "NA",
        "# \u0b21\u0b3c ",
        None,
    ]
    records = [[index, text, "h", "extra"] for index, text in enumerate(texts)]
    headers = {
        "test": ["label", "premise", "hypothesis", "a.b"],
        "native_test": ["Gold", " sent1", "TEXT_B", "`"],
    }
    paths = {split: tmp_path / f"{split}.{file_format.upper()}" for split in headers}
    for split, path in paths.items():
        path.write_bytes(encode_file(file_format, headers[split], records))
    expected = [
        {"premise": text, "hypothesis": "h", "label": str(index), "split": split}
        for split in headers
        for index, text in enumerate(texts)
    ]
    assert_same_rows(
        read_splits(spark, {s: str(path) for s, path in paths.items()}), expected
    )


@pytest.mark.parametrize(
    "header, complaint",
    [
        ("sent1,label", r"lacks the columns \['hypothesis'\]"),
        ("sent1,sent2,gold,class", "several"),
    ],
)
def test_rejects_missing_or_ambiguous_columns(spark, tmp_path, header, complaint):
    (tmp_path / "native.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=complaint):
        read_splits(spark, {"native_test": str(tmp_path / "native.csv")})


def test_rejects_unsupported_formats_and_missing_files(spark, tmp_path):
    with pytest.raises(ValueError, match="supported formats"):
        read_file(spark, str(tmp_path / "pairs.xlsx"))
    with pytest.raises(FileNotFoundError):
        read_file(spark, str(tmp_path / "pairs.csv"))


def test_does_not_overwrite_unmanaged_directory(spark, out):
    (out / "train").mkdir(parents=True)
    (out / "train" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        sinks.write(spark.range(1), str(out / "train"))
    assert (out / "train" / "notes.txt").read_text() == "mine"


def test_checkpoint_dir_config_sets_checkpoint_and_default_output_dirs():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: "/old/1", setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    output_dirs = {storage.resolve_output_dir(session, None, "job") for _ in range(2)}
    assert len(output_dirs) == 2 and all(
        path.startswith("hdfs:///shared/") for path in output_dirs
    )
    assert set(checkpoint_dirs) == {"hdfs:///shared"}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_path_segments_are_unique_and_safe():
    segments = {
        storage.to_path_segment(value)
        for value in ["", "%", "..", "%..", "_a", "a", "a/b"]
    }
    assert len(segments) == 7
    assert not any("/" in segment or segment[0] in "._" for segment in segments)
