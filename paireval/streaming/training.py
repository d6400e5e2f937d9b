"""Streaming job that monitors the logs of active training runs."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CHECKPOINT_KEY
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.history import (
    BEST_VALIDATION_EXPR,
    IS_VALIDATION,
    PATIENCE_EXPR,
)
from paireval.operators.joins import salted_join
from paireval.sources.keyed_table import KeyedTable, range_partitioning
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir
from paireval.streaming.runner import run_streams, build_update_writer, versioned_table

_STATUS_SCHEMA = """run_id BIGINT, last_step INT, last_attempt INT, n_validations BIGINT,
    best_step INT, best_accuracy DOUBLE, since_best BIGINT, out_of_patience BOOLEAN,
    saw_nan BOOLEAN, batch_id BIGINT"""


def stream_training_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each run's progress, best checkpoint and early stopping status into ``run_status``.

    A restart can lower the accuracy of any earlier step, so the state holds one row per validation
    step, plus one per run for all other log entries. These rows are upserted into ``run_steps``,
    from which the status of each run in a micro-batch is recomputed.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_training_monitor")
    log_df = tables.stream("trainer_log").withColumnRenamed("step", "logged_step")
    step_stats_df = aggregate(
        log_df,
        ["run_id", f"IF({IS_VALIDATION}, logged_step, NULL) AS step"],
        epoch="max_by(epoch, entry_id)",
        eval_accuracy=f"max_by(IF({IS_VALIDATION}, eval_accuracy, NULL), entry_id)",
        last_entry="max(entry_id)",
        last_step="max_by(logged_step, entry_id)",
        last_attempt="max_by(attempt, entry_id)",
        saw_nan="bool_or(isnan(loss) OR isnan(eval_loss))",
    )
    partitioning = range_partitioning("run_id")
    steps_table = versioned_table(
        step_stats_df, f"{output_dir}/run_steps", CHECKPOINT_KEY, partitioning
    )
    status_table = KeyedTable(
        spark,
        f"{output_dir}/run_status",
        _STATUS_SCHEMA,
        ["run_id"],
        ["batch_id"],
        partitioning,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        steps_table.merge(batch_df)
        run_ids_df = batch_df.select("run_id").distinct()
        status_table.merge(
            _compute_run_status(
                steps_table.read_folders_of(run_ids_df),
                run_ids_df,
                tables.read("training_runs"),
            )
        )

    run_streams(
        spark,
        output_dir,
        every,
        run_status=build_update_writer(step_stats_df, upsert_batch),
    )
    return status_table.read().drop("batch_id")


def _compute_run_status(
    steps_df: DataFrame, run_ids_df: DataFrame, training_runs_df: DataFrame
) -> DataFrame:
    run_summary_df = aggregate(
        steps_df,
        ["run_id"],
        last_step="max_by(last_step, last_entry)",
        last_attempt="max_by(last_attempt, last_entry)",
        n_validations="count(step)",
        best=BEST_VALIDATION_EXPR,
        saw_nan="bool_or(saw_nan)",
        batch_id="max(batch_id)",
    ).join(run_ids_df, "run_id", "left_semi")
    best_steps_df = project(run_summary_df, "run_id", best_step="best.step")
    since_best_df = aggregate(
        salted_join(
            steps_df.select(*CHECKPOINT_KEY),
            best_steps_df,
            ["run_id"],
            spread_by="step",
        ),
        ["run_id", "best_step"],
        since_best="count_if(step > best_step)",
    )
    return project(
        run_summary_df.join(since_best_df, "run_id").join(
            training_runs_df, "run_id", "left"
        ),
        "*",
        best_accuracy="best.eval_accuracy",
        out_of_patience=f"since_best >= {PATIENCE_EXPR}",
    )
