"""Checkpoint and hyperparameter selection by validation accuracy. Ties go to the lowest step."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CHECKPOINT_KEY
from paireval.functions.literals import literal
from paireval.operators.basics import (
    aggregate,
    with_columns,
    checkpoint_dataframe,
    project,
)
from paireval.operators.history import (
    BEST_VALIDATION_EXPR,
    PATIENCE_EXPR,
    summarise_checkpoint_files,
    validations,
    with_validation_progress,
)
from paireval.operators.ordered import (
    ORDER_BY_STEP,
    SortSpec,
    RunningAggregate,
    with_row_index,
    with_running_aggregates,
)
from paireval.sources.tables import Tables

_ORDER_BY_SCORE_DESC = SortSpec(
    ("-best_score", "best_run_id"), ("floor(-best_score * 65536)",)
)


def early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping for each run.

    A run stops after ``patience`` consecutive validations without a new best accuracy. Returns the
    stopping step, the selected checkpoint, the steps saved and whether a better one was missed.
    """
    tables = Tables(spark, data_dir)
    validation_steps = validations(tables.read("trainer_log")).drop(
        "eval_macro_f1", "eval_loss"
    )
    runs = tables.read("training_runs").selectExpr("run_id", "patience")
    progress = with_running_aggregates(
        with_validation_progress(validation_steps),
        ["run_id"],
        ORDER_BY_STEP,
        last_gain=RunningAggregate(
            "max", "IF(improved, struct(position, step, eval_accuracy), NULL)"
        ),
    )
    stop_condition = "NOT improved AND position - last_gain.position = patience"
    outcomes = aggregate(
        with_columns(progress.join(runs, "run_id", "left"), patience=PATIENCE_EXPR),
        ["run_id", "patience"],
        stop=f"min(struct(step, last_gain)) FILTER (WHERE {stop_condition})",
        best=BEST_VALIDATION_EXPR,
        last_step="max(step)",
    )
    return project(
        outcomes,
        ["run_id", "patience"],
        stop_step="stop.step",
        kept_step="coalesce(stop.last_gain.step, best.step)",
        kept_accuracy="coalesce(stop.last_gain.eval_accuracy, best.eval_accuracy)",
        steps_saved="coalesce(last_step - stop.step, 0)",
        missed_better="coalesce(best.step > stop.step, false)",
    )


def recover_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best checkpoint with weights and report its accuracy gap to the best overall."""
    tables = Tables(spark, data_dir)
    checkpoints = summarise_checkpoint_files(tables.read("checkpoint_files"))
    best_checkpoints = aggregate(
        validations(tables.read("trainer_log")).join(
            checkpoints, list(CHECKPOINT_KEY), "left"
        ),
        ["run_id"],
        best=BEST_VALIDATION_EXPR,
        chosen=f"{BEST_VALIDATION_EXPR} FILTER (WHERE has_weights)",
        n_surviving="count_if(has_weights)",
    )
    return project(
        best_checkpoints,
        "run_id",
        best_step="best.step",
        best_accuracy="best.eval_accuracy",
        chosen_step="chosen.step",
        chosen_accuracy="chosen.eval_accuracy",
        n_surviving="n_surviving",
        points_lost="100 * (best.eval_accuracy - chosen.eval_accuracy)",
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's checkpoints with missing weights and its latest resumable step."""
    runs = aggregate(
        summarise_checkpoint_files(Tables(spark, data_dir).read("checkpoint_files")),
        ["run_id"],
        n_checkpoints="count(*)",
        last_step="max(step)",
        lost_steps="sort_array(collect_list(step) FILTER (WHERE NOT has_weights))",
        resume_step="max(step) FILTER (WHERE resumable)",
    )
    return project(runs, "*", steps_to_redo="last_step - coalesce(resume_step, 0)")


def settings_leaderboard(
    spark: SparkSession, data_dir: str, *, collapsed_below: float = 0.40
) -> DataFrame:
    """Rank each corpus's hyperparameter settings by their best run and count collapsed runs.

    A run's score is its best validation accuracy. It has collapsed to chance level if its final
    validation accuracy is below ``collapsed_below``.
    """
    tables = Tables(spark, data_dir)
    run_scores = aggregate(
        validations(tables.read("trainer_log")),
        ["run_id"],
        score="max(eval_accuracy)",
        collapsed=f"max_by(eval_accuracy, step) < {literal(collapsed_below)}",
    )
    leaderboard = aggregate(
        run_scores.join(tables.read("training_runs"), "run_id"),
        ["corpus", "learning_rate", "weight_decay", "batch_size", "fp16"],
        n_runs="count(*)",
        n_collapsed="count_if(collapsed)",
        mean_score="avg(score)",
        best_score="max(score)",
        best_run_id="min(struct(-score, run_id)).run_id",
    )
    # Wrap the corpus in an array to make the key null-safe, so runs without a corpus are ranked too.
    keyed = checkpoint_dataframe(project(leaderboard, "*", league="array(corpus)"))
    ranked = with_row_index(keyed, ["league"], _ORDER_BY_SCORE_DESC)
    return project(ranked, leaderboard.columns, place="int(idx + 1)")
