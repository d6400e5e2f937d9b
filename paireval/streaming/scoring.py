"""Streaming jobs that monitor evaluation logits as they are written."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paireval.domain import EVALUATION_KEY, EVALUATION_SPLITS
from paireval.functions.arrays import add_elementwise
from paireval.functions.literals import is_in
from paireval.functions.logits import prediction
from paireval.functions.times import utc_date, utc_hour
from paireval.operators.basics import (
    aggregate,
    with_columns,
    checkpoint_dataframe,
    project,
)
from paireval.operators.metrics import (
    class_counts,
    build_confusion_matrices,
    with_scores,
)
from paireval.sources.keyed_table import KeyedTable, range_partitioning
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir
from paireval.streaming.runner import (
    run_streams,
    deduplicate_locally,
    build_update_writer,
    versioned_table,
)

_ATTEMPT_KEYS = (*EVALUATION_KEY, "pair_id", "attempt")

# One state row covers 16,384 consecutive pair ids of one evaluation, which bounds its size.
_RANGE_BITS = 14
_INVALID_PREDICTION = -1

_CHANGES_SCHEMA = (
    "run_id BIGINT, step INT, split STRING, pair_id BIGINT, predicted INT, change INT"
)
_METRICS_SCHEMA = """run_id BIGINT, step INT, split STRING, n BIGINT, accuracy DOUBLE,
    confusion ARRAY<ARRAY<BIGINT>>, batch_id BIGINT"""


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each evaluation's accuracy and confusion matrix into ``running_metrics``.

    The state stores each pair's highest attempt in seven bytes, or ten with more than 128 classes.
    A higher attempt retracts the pair's previous prediction; lower or duplicate attempts are
    ignored. Each micro-batch reads only the labels in its own range of pair ids.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_running_metrics")
    attempts_df = project(
        _read_attempts_stream(tables),
        [*EVALUATION_KEY, "attempt"],
        id_range=f"shiftright(pair_id, {_RANGE_BITS})",
        offset=f"pmod(pair_id, {1 << _RANGE_BITS})",
        predicted=f"coalesce(predicted, {_INVALID_PREDICTION})",
    )
    class_id_dtype = "i1" if tables.n_classes <= 128 else "<i4"
    record_dtype = np.dtype(
        [("offset", "<u2"), ("attempt", "<i4"), ("predicted", class_id_dtype)]
    )
    emit_changes = partial(_emit_prediction_changes, record_dtype)
    changes_df = attempts_df.groupBy(
        *EVALUATION_KEY, "id_range"
    ).applyInPandasWithState(
        emit_changes,
        _CHANGES_SCHEMA,
        "latest BINARY",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    path = f"{output_dir}/running_metrics"
    metrics_table = KeyedTable(
        spark,
        path,
        _METRICS_SCHEMA,
        EVALUATION_KEY,
        ["batch_id"],
        range_partitioning("run_id"),
    )

    def upsert_metrics(batch_df: DataFrame) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        labelled_df = batch_df.join(
            read_labels_in_id_range(tables, batch_df), ["split", "pair_id"]
        )
        metrics_table.merge(
            _apply_metric_changes(
                metrics_table.read_folders_of(batch_df), labelled_df, tables.n_classes
            )
        )

    run_streams(
        spark,
        output_dir,
        every,
        running_metrics=build_update_writer(changes_df, upsert_metrics),
    )
    return metrics_table.read().where("n > 0").drop("batch_id")


def read_labels_in_id_range(tables: Tables, pairs_df: DataFrame) -> DataFrame:
    """Read the gold labels between the min and max ``pair_id`` of each split in ``pairs_df``."""
    eval_pairs_df = pairs_df.where(is_in("split", EVALUATION_SPLITS))
    id_ranges = aggregate(
        eval_pairs_df, ["split"], low="min(pair_id)", high="max(pair_id)"
    ).collect()
    predicates = (
        f"split = '{r.split}' AND pair_id BETWEEN {r.low} AND {r.high}"
        for r in id_ranges
    )
    labels_df = tables.examples(EVALUATION_SPLITS).where(
        " OR ".join(predicates) or "false"
    )
    return labels_df.where("gold IS NOT NULL").select("split", "pair_id", "gold")


def stream_scoring_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each run's hourly row, invalid output and prediction counts into ``hourly_health``.

    No labels are required. Rows are deduplicated and grouped by event time, so a late row counts
    towards the hour in which it was scored.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_scoring_health")
    tables = Tables(spark, data_dir)
    hourly_df = aggregate(
        _read_attempts_stream(tables).dropDuplicates(list(_ATTEMPT_KEYS)),
        ["run_id", f"{utc_hour('scored_at')} AS hour_start"],
        n_rows="count(*)",
        n_unusable="count_if(predicted IS NULL)",
        predicted_counts=class_counts("predicted", tables.n_classes),
    )
    partitioning = {"week": f"trunc({utc_date('hour_start')}, 'week')"}
    health_table = versioned_table(
        hourly_df, f"{output_dir}/hourly_health", ["run_id", "hour_start"], partitioning
    )
    run_streams(
        spark,
        output_dir,
        every,
        hourly_health=build_update_writer(hourly_df, health_table.merge),
    )
    return health_table.read().drop("batch_id")


def _read_attempts_stream(tables: Tables) -> DataFrame:
    logits_df = tables.stream("model_logits")
    prediction_expr = prediction("logits", tables.n_classes)
    attempts_df = project(
        logits_df, [*_ATTEMPT_KEYS, "scored_at"], predicted=prediction_expr
    )
    return deduplicate_locally(attempts_df, _ATTEMPT_KEYS)


def _emit_prediction_changes(
    record: np.dtype, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the highest attempt per pair in an id range; emit -1 per retraction and 1 per insert."""
    previous = latest = np.frombuffer(state.get[0] if state.exists else b"", record)
    for pdf in arrivals:
        incoming = np.rec.fromarrays([pdf[name] for name in record.names], dtype=record)
        combined = np.concatenate([latest, incoming])
        combined = combined[np.argsort(combined["attempt"])[::-1]]
        latest = combined[np.unique(combined["offset"], return_index=True)[1]]
    state.update((latest.tobytes(),))

    def pack_keys(attempts: np.ndarray) -> np.ndarray:
        return attempts["attempt"].astype(np.int64) << _RANGE_BITS | attempts["offset"]

    *evaluation_key, id_range = key
    for delta, records, excluded in ((-1, previous, latest), (1, latest, previous)):
        records = records[
            ~np.isin(pack_keys(records), pack_keys(excluded))
            & (records["predicted"] != _INVALID_PREDICTION)
        ]
        pair_ids = records["offset"].astype(np.int64) + (int(id_range) << _RANGE_BITS)
        change_columns = {
            "pair_id": pair_ids,
            "predicted": records["predicted"].astype(int),
            "change": delta,
        }
        yield pd.DataFrame(dict(zip(EVALUATION_KEY, evaluation_key)) | change_columns)


def _apply_metric_changes(
    current_df: DataFrame, changes_df: DataFrame, n_classes: int
) -> DataFrame:
    """Add a batch's deltas to the confusion matrices, skipping any it was already applied to."""
    previous_df = project(
        current_df, EVALUATION_KEY, earlier="confusion", applied="batch_id"
    )
    deltas_df = build_confusion_matrices(
        changes_df, [*EVALUATION_KEY, "batch_id"], n_classes, "change"
    )
    deltas_df = deltas_df.join(previous_df, list(EVALUATION_KEY), "left").where(
        "(applied >= batch_id) IS NOT TRUE"
    )
    matrix_sum_expr = (
        f"zip_with(earlier, confusion, (old, new) -> {add_elementwise('old', 'new')})"
    )
    return with_scores(
        with_columns(deltas_df, confusion=f"coalesce({matrix_sum_expr}, confusion)")
    )
