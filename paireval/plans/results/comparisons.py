"""Statistical comparison of checkpoints and training runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from paireval.domain import TEST_SPLITS
from paireval.functions.numbers import percent
from paireval.operators.basics import aggregate, project
from paireval.plans.results.scored import read_accuracies, read_scored_pairs
from paireval.sources.aligned import open_tables

_AGREEMENT_SCHEMA = """split STRING, run_a BIGINT, step_a INT, run_b BIGINT, step_b INT,
    n_shared BIGINT, n_agree BIGINT, only_a_right BIGINT, only_b_right BIGINT"""


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a split's evaluations pairwise on the examples both scored, with McNemar's statistic.

    To avoid a self-join, predictions are grouped into one row per example with one entry per
    evaluation. The counts for all evaluations are then computed per batch as matrix products.
    """
    predictions_by_pair = aggregate(
        read_scored_pairs(open_tables(spark, data_dir)),
        ["split", "pair_id"],
        answers="collect_list(struct(run_id, step, predicted, predicted = gold AS correct))",
    )
    comparison_key = ["split", "run_a", "step_a", "run_b", "step_b"]
    partial_counts = predictions_by_pair.drop("pair_id").mapInArrow(
        _count_agreements, _AGREEMENT_SCHEMA
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in partial_counts.columns
        if name not in comparison_key
    }
    counts = aggregate(partial_counts, comparison_key, **sum_exprs)
    return project(
        counts,
        "*",
        difference_pts=percent("only_a_right - only_b_right", "n_shared"),
        mcnemar="try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)",
    )


def run_to_run_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variation in test accuracy across runs with the same hyperparameters.

    Uses each run's last evaluated step. The seed is not part of the grouping key.
    """
    tables = open_tables(spark, data_dir)
    final_accuracies = aggregate(
        read_accuracies(tables, TEST_SPLITS),
        ["run_id", "split"],
        accuracy="max_by(accuracy, step)",
    )
    config_columns = ["corpus", "learning_rate", "weight_decay", "batch_size"]
    stat_exprs = {
        "n_runs": "count(*)",
        "mean_accuracy": "avg(accuracy)",
        "min_accuracy": "min(accuracy)",
        "max_accuracy": "max(accuracy)",
        "stddev_accuracy": "stddev_samp(accuracy)",
    }
    config_stats = aggregate(
        final_accuracies.join(tables.read("training_runs"), "run_id"),
        ["split", *config_columns],
        first_run_id="min(run_id)",
        **stat_exprs,
    )
    return config_stats.selectExpr(
        "split", "first_run_id", *config_columns, *stat_exprs
    )


def _count_agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch["split"].unique():
            counts = _compute_agreement_counts(
                batch["answers"].filter(pc.equal(batch["split"], split))
            )
            yield pa.record_batch(
                {"split": pa.repeat(split, len(counts["run_a"])), **counts}
            )


def _compute_agreement_counts(
    predictions_by_pair: pa.ListArray,
) -> dict[str, np.ndarray]:
    runs, steps, predicted, is_correct = (
        field.to_numpy(zero_copy_only=False)
        for field in predictions_by_pair.flatten().flatten()
    )
    checkpoint_keys = (np.unique(runs, return_inverse=True)[1] << 32) + steps
    _, first_idx, col_idx = np.unique(
        checkpoint_keys, return_index=True, return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(predictions_by_pair)), predictions_by_pair.value_lengths()
    )

    def build_indicator_matrix(mask: np.ndarray | bool) -> np.ndarray:
        """Build a pair-by-checkpoint matrix with 1 for each prediction selected by ``mask``."""
        matrix = np.zeros((len(predictions_by_pair), len(first_idx)), np.float32)
        matrix[row_idx, col_idx] = mask
        return matrix

    # Dense-rank each pair's predictions from 0 so the cost does not grow with the class count.
    ranks = np.unique((row_idx << 32) + predicted, return_inverse=True)[1]
    ranks -= np.minimum.reduceat(ranks, np.unique(row_idx, return_index=True)[1])[
        row_idx
    ]
    scored = build_indicator_matrix(True)
    correct = build_indicator_matrix(is_correct)
    incorrect = build_indicator_matrix(~is_correct)
    rank_masks = (ranks == rank for rank in np.unique(ranks))
    count_matrices = {
        "n_shared": scored.T @ scored,
        "n_agree": sum(
            indicator.T @ indicator
            for indicator in map(build_indicator_matrix, rank_masks)
        ),
        "only_a_right": correct.T @ incorrect,
        "only_b_right": incorrect.T @ correct,
    }
    a, b = np.nonzero(np.triu(count_matrices["n_shared"], 1))
    return {
        "run_a": runs[first_idx[a]],
        "step_a": steps[first_idx[a]],
        "run_b": runs[first_idx[b]],
        "step_b": steps[first_idx[b]],
        **{
            name: counts[a, b].astype(np.int64)
            for name, counts in count_matrices.items()
        },
    }
