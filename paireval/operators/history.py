"""Validation histories from training logs, and summaries of checkpoint files."""

from pyspark.sql import DataFrame

from paireval.domain import CHECKPOINT_KEY
from paireval.functions.numbers import is_finite
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.ordered import (
    ORDER_BY_STEP,
    ROWS,
    RunningAggregate,
    with_running_aggregates,
)

IS_VALIDATION = is_finite("eval_accuracy")

# Aggregate that returns the most accurate validation as a struct, breaking ties by lowest step.
# Rows with a null accuracy are ignored.
BEST_VALIDATION_EXPR = """max(nvl2(
    eval_accuracy, struct(eval_accuracy, -bigint(step) AS earliness, step, epoch), NULL
))"""

# The run's registered early stopping patience, defaulting to 2 if it is null or below 1.
PATIENCE_EXPR = "IF(patience >= 1, patience, 2)"

# Checkpoint files: the model weights, and the additional state needed to resume training.
_WEIGHTS_FILE = "model.safetensors"
_TRAINER_FILES = ("optimizer.pt", "trainer_state.json")

_METRIC_COLUMNS = ("epoch", "eval_accuracy", "eval_macro_f1", "eval_loss")


def validations(trainer_log: DataFrame) -> DataFrame:
    """Return the latest validation entry per run and step, deduplicating entries from restarts."""
    latest_metrics = {
        metric: f"max_by({metric}, entry_id)" for metric in _METRIC_COLUMNS
    }
    return aggregate(trainer_log.where(IS_VALIDATION), CHECKPOINT_KEY, **latest_metrics)


def get_best_validations(trainer_log: DataFrame) -> DataFrame:
    """Return ``selected_step``, ``selected_epoch`` and ``best_accuracy`` for each validated run."""
    return project(
        aggregate(validations(trainer_log), ["run_id"], best=BEST_VALIDATION_EXPR),
        "run_id",
        selected_step="best.step",
        selected_epoch="best.epoch",
        best_accuracy="best.eval_accuracy",
    )


def with_validation_progress(validations_df: DataFrame) -> DataFrame:
    """Add ``position`` (zero-based), ``accuracy_change``, ``best_so_far`` and ``improved``."""
    running_aggs_df = with_running_aggregates(
        checkpoint_dataframe(validations_df),
        ["run_id"],
        ORDER_BY_STEP,
        position=ROWS,
        best_before=RunningAggregate("max", "eval_accuracy"),
        previous=RunningAggregate("max", "struct(step, eval_accuracy)"),
    )
    return project(
        running_aggs_df,
        [*validations_df.columns, "position"],
        accuracy_change="eval_accuracy - previous.eval_accuracy",
        best_so_far="greatest(eval_accuracy, best_before)",
        improved="coalesce(eval_accuracy > best_before, true)",
    )


def summarise_checkpoint_files(checkpoint_files: DataFrame) -> DataFrame:
    """Return ``has_weights`` and ``resumable`` per checkpoint. Empty files count as missing."""

    def has_file(file_name: str) -> str:
        return f"count_if(file_name = '{file_name}' AND size_bytes > 0) > 0"

    return aggregate(
        checkpoint_files,
        CHECKPOINT_KEY,
        has_weights=has_file(_WEIGHTS_FILE),
        resumable=" AND ".join(map(has_file, (_WEIGHTS_FILE, *_TRAINER_FILES))),
    )
