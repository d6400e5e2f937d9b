"""Check that pairs are written in the expected script (writing system)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.functions.literals import literal
from paireval.functions.numbers import percent, round_half_even
from paireval.functions.text import script_ratio
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.ordered import (
    SortSpec,
    RunningAggregate,
    with_running_aggregates,
)
from paireval.settings import ScriptRule

# Mean script ratio across all premises and hypotheses.
MEAN_RATIO_EXPR = "avg((premise_ratio + hypothesis_ratio) / 2)"

_ORDER_BY_RATIO = SortSpec(("ratio",), ("floor(ratio * 4096)",))


def with_script_ratios(pairs: DataFrame, script: ScriptRule) -> DataFrame:
    """Add ``premise_ratio`` and ``hypothesis_ratio``."""
    return project(
        pairs,
        "*",
        premise_ratio=script_ratio("premise", script),
        hypothesis_ratio=script_ratio("hypothesis", script),
    )


def is_pure(script: ScriptRule) -> str:
    """Return a SQL predicate testing whether both texts exceed the script purity threshold."""
    return f"least(premise_ratio, hypothesis_ratio) > {literal(script.pure_above)}"


def passes(mean_ratio: str, script: ScriptRule) -> str:
    """Return a SQL predicate testing whether a mean ratio meets the required minimum.

    The ratio is first rounded to four decimals to match the reported value.
    """
    return f"({round_half_even(mean_ratio, 4)} >= {literal(script.min_mean_ratio)})"


def compute_script_statistics(
    pairs: DataFrame, keys: Sequence[str], script: ScriptRule
) -> DataFrame:
    """Compute each group's mean, exact median and minimum script ratio, and its pass/fail result.

    Each pair contributes two ratios. The median is derived from the count of each distinct ratio.
    """
    ratios_df = project(
        with_script_ratios(pairs, script),
        keys,
        ratio="explode(array(premise_ratio, hypothesis_ratio))",
    )
    counts_df = checkpoint_dataframe(
        aggregate(ratios_df, [*keys, "ratio"], n="count(*)")
    )
    group_sizes_df = aggregate(counts_df, keys, n_rows="sum(n) DIV 2")
    cumulative_df = with_running_aggregates(
        counts_df, keys, _ORDER_BY_RATIO, n_lower=RunningAggregate("sum", "n")
    )
    # With 2 * n_rows sorted ratios, the median is the mean of ranks n_rows and n_rows + 1.
    median_condition = "n_rows BETWEEN n_lower AND n_lower + n"
    mean_expr = "sum(ratio * n) / sum(n)"
    n_pure_expr = f"sum(IF(ratio > {literal(script.pure_above)}, n, 0))"
    return aggregate(
        cumulative_df.join(group_sizes_df, list(keys)),
        [*keys, "n_rows"],
        mean_ratio=round_half_even(mean_expr, 4),
        median_ratio=round_half_even(
            f"avg(ratio) FILTER (WHERE {median_condition})", 4
        ),
        min_ratio=round_half_even("min(ratio)", 4),
        pct_above=round_half_even(percent(n_pure_expr, "sum(n)"), 2),
        passed=passes(mean_expr, script),
    )
