"""The translationese gap: accuracy on the translated benchmark minus accuracy on native pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.domain import CHECKPOINT_KEY, TEST_SPLITS
from paireval.functions.numbers import (
    margin_of_error_points,
    percent,
    sampling_variance,
)
from paireval.operators.basics import project
from paireval.operators.predictions import pivot_test_results
from paireval.plans.results.scored import read_accuracies, read_class_scores
from paireval.sources.aligned import open_tables

_ACCURACY_GAP_EXPR = "benchmark.accuracy - native.accuracy"


def translationese_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tested checkpoint's gap, and flag whether it exceeds its 95% margin of error.

    A negative gap means that the native set is easier. The gap is null without native results.
    """
    variances = (
        sampling_variance(f"{test_set}.n_correct", f"{test_set}.n")
        for test_set in ("benchmark", "native")
    )
    gaps = project(
        _pivot_benchmarked_checkpoints(
            read_accuracies(open_tables(spark, data_dir), TEST_SPLITS)
        ),
        CHECKPOINT_KEY,
        benchmark_accuracy="benchmark.accuracy",
        native_accuracy="native.accuracy",
        gap=_ACCURACY_GAP_EXPR,
        gap_margin=margin_of_error_points(" + ".join(variances)),
    )
    return project(gaps, "*", beyond_margin="abs(gap) > gap_margin")


def gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each checkpoint's gap into per-class contributions that sum to the gap."""
    class_scores = read_class_scores(open_tables(spark, data_dir), TEST_SPLITS)
    class_scores = class_scores.select(
        *CHECKPOINT_KEY, "split", "label_id", "f1", "hits", "n_examples"
    )
    pivoted = pivot_test_results(class_scores, [*CHECKPOINT_KEY, "label_id"])
    contributions = (
        percent(f"{test_set}.hits", f"{test_set}.n_examples")
        for test_set in ("benchmark", "native")
    )
    return project(
        pivoted.where("benchmark IS NOT NULL AND native IS NOT NULL"),
        [*CHECKPOINT_KEY, "label_id"],
        benchmark_f1="benchmark.f1",
        native_f1="native.f1",
        f1_gap="benchmark.f1 - native.f1",
        gap_contribution=" - ".join(contributions),
    )


def bootstrap_gap_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each checkpoint's gap.

    The number of correct predictions in a resample with replacement is exactly binomial, so
    resamples are drawn from the aggregated counts, at a cost independent of the dataset size.
    """
    accuracies = read_accuracies(open_tables(spark, data_dir), TEST_SPLITS)
    pivoted = _pivot_benchmarked_checkpoints(accuracies).where("native IS NOT NULL")
    params_expr = f"""struct(
        shiftrightunsigned(xxhash64({seed}L, run_id, step), 1) AS seed,
        {resamples} AS resamples,
        array(benchmark.n, native.n) AS n,
        array(benchmark.n_correct, native.n_correct) AS n_correct
    )"""
    with_bounds = pivoted.withColumn(
        "bounds", F.arrow_udf(_compute_intervals, "array<double>")(F.expr(params_expr))
    )
    return project(
        with_bounds,
        CHECKPOINT_KEY,
        gap=_ACCURACY_GAP_EXPR,
        gap_low="bounds[0]",
        gap_high="bounds[1]",
    )


def _pivot_benchmarked_checkpoints(results: DataFrame) -> DataFrame:
    return pivot_test_results(results, CHECKPOINT_KEY).where("benchmark IS NOT NULL")


def _compute_intervals(checkpoints: pa.Array) -> pa.Array:
    intervals = []
    for params in checkpoints.to_pylist():
        n = np.array(params["n"])
        rng = np.random.default_rng(params["seed"])
        n_correct = rng.binomial(n, params["n_correct"] / n, (params["resamples"], 2))
        benchmark_accuracy, native_accuracy = (100 * n_correct / n).T
        intervals.append(
            np.percentile(benchmark_accuracy - native_accuracy, [2.5, 97.5])
        )
    return pa.array(intervals, pa.list_(pa.float64()))
