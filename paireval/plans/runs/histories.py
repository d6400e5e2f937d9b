"""Jobs that reconstruct each run's training history from the trainer log."""

from pyspark.sql import DataFrame, SparkSession

from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.history import (
    BEST_VALIDATION_EXPR,
    validations,
    with_validation_progress,
)
from paireval.operators.joins import salted_join
from paireval.operators.ordered import (
    SortSpec,
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
)
from paireval.sources import sinks
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_ORDER_BY_ATTEMPT_DESC = SortSpec(
    ("-bigint(attempt)",), ("shiftright(-bigint(attempt), 16)",)
)
_ORDER_BY_STEP_AND_ENTRY = SortSpec(
    ("step", "entry_id"),
    ("shiftright(step, 12)", "struct(step, shiftright(entry_id, 16))"),
)


def stage_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each run's validation history, selected epoch, best accuracy and runtime.

    Runtime is the total duration of all attempts, excluding the gaps between them. Writes one JSON
    document per run to ``stage_stats``, including the metrics of every validation.
    """
    log = Tables(spark, data_dir).read("trainer_log")
    attempt_durations = aggregate(
        log,
        ["run_id", "attempt"],
        microseconds="unix_micros(max(logged_at)) - unix_micros(min(logged_at))",
    )
    runtimes = aggregate(
        attempt_durations, ["run_id"], runtime_minutes="sum(microseconds) / 60e6"
    )
    metrics_struct = "struct(step, epoch, eval_accuracy, eval_macro_f1, eval_loss)"
    histories = aggregate(
        validations(log),
        ["run_id"],
        history=f"sort_array(collect_list({metrics_struct}))",
        best=BEST_VALIDATION_EXPR,
    )
    documents = project(
        runtimes.join(histories, "run_id", "left"),
        "run_id",
        selected_step="best.step",
        selected_epoch="best.epoch",
        best_accuracy="best.eval_accuracy",
        runtime_minutes="runtime_minutes",
        validations="coalesce(history, array())",
    )
    path = f"{resolve_output_dir(spark, out_dir, 'stage_stats')}/stage_stats"
    return sinks.write_and_read(documents, path, "json").selectExpr(
        "run_id",
        "validations.step AS eval_steps",
        "validations.eval_accuracy AS eval_accuracies",
        "selected_step",
        "selected_epoch",
        "best_accuracy",
        "runtime_minutes",
    )


def validation_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's validations with the change in accuracy and the best accuracy so far."""
    log = Tables(spark, data_dir).read("trainer_log")
    return with_validation_progress(validations(log)).drop("position")


def merge_resumed_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the logs of each run's attempts into one history, dropping superseded entries.

    A restart supersedes everything that earlier attempts logged at or after its first step. ``idx``
    is the row index of the remaining entries within each run. Writes the ``merged_log`` table.
    """
    columns = ["entry_id", "run_id", "attempt", "step", "loss", "eval_accuracy"]
    log = Tables(spark, data_dir).read("trainer_log").selectExpr(*columns)
    first_steps = aggregate(log, ["run_id", "attempt"], first_step="min(step)")
    cutoffs = with_running_aggregates(
        first_steps,
        ["run_id"],
        _ORDER_BY_ATTEMPT_DESC,
        abandoned_from=RunningAggregate("min", "first_step"),
    )
    entries = salted_join(log, cutoffs, ["run_id", "attempt"], spread_by="entry_id")
    valid_entries = entries.where(
        "abandoned_from IS NULL OR step < abandoned_from"
    ).selectExpr(*columns)
    deduplicated = checkpoint_dataframe(valid_entries.dropDuplicates(["entry_id"]))
    indexed = with_row_index(
        deduplicated, ["run_id"], _ORDER_BY_STEP_AND_ENTRY
    ).selectExpr(*columns, "idx")
    output_dir = resolve_output_dir(spark, out_dir, "merge_resumed_logs")
    return sinks.write_and_read(indexed, f"{output_dir}/merged_log")
