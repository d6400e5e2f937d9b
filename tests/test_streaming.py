"""Test that streaming jobs match the batch result regardless of micro-batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from paireval import streaming
from paireval.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows, run_reference_sql
from tests.odd_tables import (
    START_TIME,
    append_rows,
    make_edge_case_tables,
    read_rows,
    write_tables,
)
from tests.outputs import read_parquet_rows

SOURCE_TABLE_BY_STREAM = {
    streaming.stream_native_intake: "native_pairs",
    streaming.stream_score_pairs: "native_pairs",
    streaming.stream_split_gate: "benchmark_pairs",
    streaming.stream_leakage_watch: "benchmark_pairs",
    streaming.stream_running_metrics: "model_logits",
    streaming.stream_scoring_health: "model_logits",
    streaming.stream_training_monitor: "trainer_log",
}


@pytest.mark.slow
@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_out_of_order_input_with_restarts_and_replayed_batch(spark, tmp_path, out, job):
    tables = make_edge_case_tables(seed=2)
    rows = tables[SOURCE_TABLE_BY_STREAM[job]]
    data_dir = write_tables(
        tmp_path / "data", **{**tables, SOURCE_TABLE_BY_STREAM[job]: rows[::3]}
    )
    job(spark, data_dir, out)
    append_rows(data_dir, SOURCE_TABLE_BY_STREAM[job], rows[1::3])
    job(spark, data_dir, out)
    # Simulate a crash after the second batch is written but before it is committed.
    commits = list(out.glob("progress/*/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    append_rows(data_dir, SOURCE_TABLE_BY_STREAM[job], rows[2::3])
    assert_same_rows(job(spark, data_dir, out), run_reference_sql(job, data_dir))


def test_invalid_retry_retracts_only_prediction(spark, tmp_path, out):
    row = {
        "run_id": 1,
        "step": 1,
        "split": "test",
        "pair_id": 5,
        "scored_at": START_TIME,
    }
    data_dir = write_tables(
        tmp_path / "data",
        benchmark_pairs=[{**row, "corpus": "c", "label": 0}],
        model_logits=[{**row, "attempt": 1, "logits": [1, 0, 0]}],
    )
    assert (
        streaming.stream_running_metrics(spark, data_dir, out).first().accuracy == 100
    )
    append_rows(data_dir, "model_logits", [{**row, "attempt": 2}])
    assert streaming.stream_running_metrics(spark, data_dir, out).count() == 0


def test_quarantine_preserves_raw_values(spark, odd_dir, out):
    streaming.stream_native_intake(spark, odd_dir, out)
    source_by_id = {row["pair_id"]: row for row in read_rows(odd_dir, "native_pairs")}
    quarantined = read_parquet_rows(out / "quarantine")
    assert {row["status"] for row in quarantined} == {"bad_label", "empty_text"}
    for row in quarantined:
        for column in ("premise", "hypothesis", "label", "genre"):
            assert row["raw"][column] == source_by_id[row["pair_id"]][column]


def test_sink_failure_stops_running_stream_cleanly(spark, odd_dir, out, monkeypatch):
    def failing_merge(table, df):
        raise OSError("disk full")

    monkeypatch.setattr(KeyedTable, "merge", failing_merge)
    with pytest.raises(StreamingQueryException, match="disk full"):
        streaming.stream_leakage_watch(spark, odd_dir, out, every="1 second")
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
