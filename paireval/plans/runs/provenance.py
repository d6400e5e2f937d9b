"""Jobs that audit the training provenance of reported scores."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CHECKPOINT_KEY, TEST_SPLITS, TRAIN
from paireval.functions.literals import is_in
from paireval.functions.numbers import is_finite
from paireval.operators.basics import aggregate, project
from paireval.operators.history import (
    BEST_VALIDATION_EXPR,
    summarise_checkpoint_files,
    validations,
)
from paireval.operators.joins import broadcast_if_small
from paireval.sources import sinks
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

_SETTING_COLUMNS = (
    "corpus",
    "random_state",
    "learning_rate",
    "weight_decay",
    "batch_size",
    "max_epochs",
    "patience",
    "fp16",
)


def checkpoint_provenance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the provenance of each checkpoint scored on a test set and flag missing metadata.

    Returns the settings missing from the checkpoint's run, its logged epoch and validation
    accuracy, whether its weights still exist, and whether it has the best validation accuracy among
    the run's checkpoints with weights, as expected. Writes these fields and the run's settings to
    ``provenance``, one JSON document per checkpoint.
    """
    tables = Tables(spark, data_dir)
    tested = tables.read("model_logits").where(is_in("split", TEST_SPLITS))
    tested = broadcast_if_small(tested.selectExpr(*CHECKPOINT_KEY).distinct())

    def read_for_tested_runs(table_name: str) -> DataFrame:
        return tables.read(table_name).join(tested, "run_id", "left_semi")

    checkpoints = validations(read_for_tested_runs("trainer_log")).join(
        summarise_checkpoint_files(read_for_tested_runs("checkpoint_files")),
        list(CHECKPOINT_KEY),
        "full",
    )
    best_available = aggregate(
        checkpoints,
        ["run_id"],
        chosen=f"{BEST_VALIDATION_EXPR} FILTER (WHERE has_weights)",
    )
    missing_setting_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in _SETTING_COLUMNS
    )
    documents = project(
        tested.join(checkpoints, list(CHECKPOINT_KEY), "left")
        .join(best_available, "run_id", "left")
        .join(read_for_tested_runs("training_runs"), "run_id", "left"),
        CHECKPOINT_KEY,
        settings=f"struct({', '.join(_SETTING_COLUMNS)})",
        missing_settings=f"array_compact(array({missing_setting_exprs}))",
        epoch="epoch",
        eval_accuracy="eval_accuracy",
        has_weights="coalesce(has_weights, false)",
        best_surviving="step <=> chosen.step",
    )
    path = f"{resolve_output_dir(spark, out_dir, 'checkpoint_provenance')}/provenance"
    return sinks.write_and_read(documents, path, "json").drop("settings")


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from step counts whether each run trained on the full training split for all epochs.

    Steps per epoch come from the last logged step and epoch; multiplying by the batch size gives
    rows per epoch. ``status`` compares that with the split size: ``smoke`` below 90%, ``full`` up
    to 110% plus one batch, ``inconsistent`` above that (the run cannot have trained on this split
    as recorded), and ``unknown`` if the required metadata is missing. ``share_of_split`` is set
    only for ``smoke`` and ``full``. ``share_of_epochs`` below 1 means the run ended early.
    """
    tables = Tables(spark, data_dir)
    entries = tables.read("trainer_log").where(f"epoch > 0 AND {is_finite('epoch')}")
    progress = aggregate(
        entries,
        ["run_id"],
        epochs_run="max_by(epoch, entry_id)",
        steps_per_epoch="max_by(step / epoch, entry_id)",
    )
    train_sizes = broadcast_if_small(
        aggregate(tables.pairs([TRAIN]), ["corpus"], n_train="count(*)")
    )
    runs = tables.read("training_runs").join(train_sizes, "corpus", "left")
    runs = runs.join(progress, "run_id", "left")
    status_expr = """CASE
        WHEN rows_per_epoch IS NULL OR n_train IS NULL THEN 'unknown'
        WHEN rows_per_epoch <= 0 OR rows_per_epoch > 1.1 * n_train + batch_size THEN 'inconsistent'
        WHEN rows_per_epoch < 0.9 * n_train THEN 'smoke'
        ELSE 'full'
    END"""
    runs = project(runs, "*", rows_per_epoch="steps_per_epoch * batch_size")
    return project(
        project(runs, "*", status=status_expr),
        ["run_id", "corpus", "n_train", "epochs_run", "rows_per_epoch", "status"],
        share_of_split="IF(status IN ('smoke', 'full'), least(rows_per_epoch / n_train, 1), NULL)",
        share_of_epochs="try_divide(epochs_run, max_epochs)",
    )
