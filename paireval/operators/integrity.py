"""Per-split profiling and the data quality checks used by the integrity gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.domain import (
    CORPUS_SPLIT_KEY,
    MAX_UNROLLED_CLASSES,
    NATIVE_TEST,
    SPLITS,
    TRAIN,
)
from paireval.functions.labels import class_columns
from paireval.functions.literals import array_literal, literal
from paireval.functions.numbers import percent
from paireval.operators.basics import aggregate, project
from paireval.operators.overlap import (
    PAIR_DIGEST_EXPR,
    SPLIT_MASK_EXPR,
    mask_contains_splits,
)
from paireval.operators.script import MEAN_RATIO_EXPR, passes, with_script_ratios
from paireval.settings import ScriptRule


def published_sizes(manifest: DataFrame) -> DataFrame:
    """Sum the manifest's ``expected_rows`` over all batches of each corpus and split."""
    return aggregate(manifest, CORPUS_SPLIT_KEY, expected_rows="sum(expected_rows)")


def profile_splits(
    examples: DataFrame,
    manifest: DataFrame,
    script_rule: ScriptRule,
    classes: Sequence[str],
) -> DataFrame:
    """Profile each split's size, labels, script and overlap in one pass over normalised examples.

    ``shared_with_<split>`` counts the distinct pairs that also appear in that split of the corpus,
    and ``shared_with_any`` those that appear in any other split. Splits found only in the manifest
    have null for every statistic except ``expected_rows``. Large label sets are counted in a
    separate aggregation over the labels, to avoid shuffling a count per class for every distinct pair.
    """
    count_columns = list(enumerate(class_columns("n", classes)))
    has_few_classes = len(classes) <= MAX_UNROLLED_CLASSES
    purity_threshold = literal(script_rule.pure_above)
    n_pure = f"count_if(premise_ratio > {purity_threshold}) + count_if(hypothesis_ratio > {purity_threshold})"
    row_aggs = {
        "n_rows": "count(*)",
        **{
            name: f"count_if(gold = {k})"
            for k, name in count_columns
            if has_few_classes
        },
        "n_unlabelled": "count_if(gold IS NULL)",
        "n_empty": "count_if(is_empty)",
        "mean_ratio": MEAN_RATIO_EXPR,
        "min_ratio": "min(least(premise_ratio, hypothesis_ratio))",
        "pct_pure": percent(n_pure, "2 * count(*)"),
    }
    distinct_pair_aggs = {
        "unique_pairs": "count(key)",
        "shared_with_any": "count(key) FILTER (WHERE bit_count(seen) > 1)",
        **{
            f"shared_with_{s}": f"count(key) FILTER (WHERE {mask_contains_splits('seen', s)})"
            for s in SPLITS
        },
    }
    row_stats_df = project(
        with_script_ratios(examples, script_rule),
        [*CORPUS_SPLIT_KEY, "gold", "premise_ratio", "hypothesis_ratio"],
        is_empty="premise = '' OR hypothesis = ''",
        key=PAIR_DIGEST_EXPR,
    )
    # One shuffle yields a row per split (null key) and a row per distinct pair (null split).
    grouped_df = row_stats_df.groupingSets(
        [CORPUS_SPLIT_KEY, ("corpus", "key")], *CORPUS_SPLIT_KEY, "key"
    ).agg(
        *(
            F.expr(f"{sql} AS {name}")
            for name, sql in {"seen": SPLIT_MASK_EXPR, **row_aggs}.items()
        )
    )
    exploded_df = project(
        grouped_df.drop("split"),
        "*",
        split=f"explode(filter({array_literal(SPLITS)}, (name, bit) -> getbit(seen, bit) = 1))",
    )
    passthrough_aggs = {
        name: f"max({name}) FILTER (WHERE key IS NULL)" for name in row_aggs
    }
    profile = aggregate(
        exploded_df, CORPUS_SPLIT_KEY, **passthrough_aggs, **distinct_pair_aggs
    )
    if not has_few_classes:
        class_counts_df = aggregate(examples, [*CORPUS_SPLIT_KEY, "gold"], n="count(*)")
        pivot_aggs = {name: f"sum(IF(gold = {k}, n, 0))" for k, name in count_columns}
        profile = profile.join(
            aggregate(class_counts_df, CORPUS_SPLIT_KEY, **pivot_aggs),
            list(CORPUS_SPLIT_KEY),
        )
    return profile.join(published_sizes(manifest), list(CORPUS_SPLIT_KEY), "full")


def run_checks(profile: DataFrame, script_rule: ScriptRule) -> DataFrame:
    """Return the violation count and pass/fail status of five checks for each non-empty corpus."""
    size_mismatch = "coalesce(n_rows, 0) <> coalesce(expected_rows, 0)"
    violation_aggs = {
        "labels": "sum(n_unlabelled)",
        "empty_text": "sum(n_empty)",
        "size": f"count_if(split <> '{NATIVE_TEST}' AND {size_mismatch})",
        "script": f"count_if(NOT {passes('mean_ratio', script_rule)})",
        "leakage": f"coalesce(sum(shared_with_any) FILTER (WHERE split = '{TRAIN}'), 0)",
    }
    violations_df = aggregate(
        profile, ["corpus"], n_examples="sum(n_rows)", **violation_aggs
    )
    stack_args = ", ".join(f"'{check}', {check}" for check in violation_aggs)
    unpivoted_df = violations_df.where("n_examples > 0").selectExpr(
        "corpus",
        f"stack({len(violation_aggs)}, {stack_args}) AS (check_name, violations)",
        f"greatest({', '.join(violation_aggs)}) = 0 AS corpus_passed",
    )
    return unpivoted_df.selectExpr(
        "corpus",
        "check_name",
        "violations",
        "violations = 0 AS passed",
        "corpus_passed",
    )
