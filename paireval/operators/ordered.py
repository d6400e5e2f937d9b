"""Running aggregates, row indexes and top-N selection for arbitrarily large groups.

A plain window sorts each group in a single task. These operators split each group into blocks of
consecutive rows, run a window within each block, and join in the aggregates of preceding blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from paireval.operators.basics import aggregate, with_columns, project
from paireval.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class SortSpec:
    """A total ascending sort order and the expressions that range-partition it into blocks.

    ``blocks`` lists expressions from coarsest to finest. They must be non-null and sort
    consistently with ``columns``. Each window is bounded by a block's row or sub-block count.
    """

    columns: tuple[str, ...]
    blocks: tuple[str, ...]


class RunningAggregate(NamedTuple):
    """An aggregate function with mergeable partial results, and its SQL input expression."""

    function: Literal["sum", "min", "max"]
    value: str


# A block has at most 65,536 rows, provided the sort values are unique within their group.
ORDER_BY_PAIR_ID = SortSpec(
    ("pair_id",), ("shiftright(pair_id, 40)", "shiftright(pair_id, 16)")
)
ORDER_BY_STEP = SortSpec(("step",), ("shiftright(step, 16)",))

ROWS = RunningAggregate("sum", "1L")

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    sort_spec: SortSpec,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    On a group's first row, sum is 0 and min and max are null. Keys must not be null. The input
    is scanned more than once, so it should be materialised or cheap to recompute.
    """
    blocked_df, block_cols = _with_block_columns(rows, sort_spec)
    return _prefix_scan(
        blocked_df, keys, block_cols, sort_spec.columns, aggregates
    ).drop(*block_cols)


def with_row_index(
    rows: DataFrame, keys: Sequence[str], sort_spec: SortSpec
) -> DataFrame:
    """Add ``idx``, a consecutive zero-based row index within each group."""
    return with_running_aggregates(rows, keys, sort_spec, idx=ROWS)


def with_row_index_for_wide_rows(
    rows: DataFrame, keys: Sequence[str], sort_spec: SortSpec
) -> DataFrame:
    """Add ``idx`` like ``with_row_index``, optimised for rows that are expensive to compute.

    Block sizes are computed eagerly from only the required columns. The returned plan then
    computes and shuffles the full rows only once.
    """
    return _index_and_filter_rows(rows, keys, sort_spec, wanted="true")


def first_n_per_group(
    rows: DataFrame, keys: Sequence[str], sort_spec: SortSpec, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row index ``idx``.

    Per-block counts identify the blocks containing those rows, so the rest are dropped at the scan.
    """
    return _index_and_filter_rows(rows, keys, sort_spec, wanted=f"idx < {limit}")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their one-based rank in ``place``.

    For limits up to 1,000, Spark reduces each partition to ``limit`` rows per group before the
    shuffle. Use ``first_n_per_group`` for larger limits.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return project(rows, "*", place=rank_expr).where(f"place <= {limit}")


def _index_and_filter_rows(
    rows: DataFrame, keys: Sequence[str], sort_spec: SortSpec, wanted: str
) -> DataFrame:
    blocked_df, block_cols = _with_block_columns(rows, sort_spec)
    aggregates = {"idx": ROWS}
    offsets_df = _compute_block_offsets(blocked_df, keys, block_cols, aggregates).where(
        wanted
    )
    candidates_df = blocked_df.join(
        broadcast_if_small(offsets_df), [*keys, *block_cols]
    )
    indexed_df = _accumulate_within_blocks(
        candidates_df, [*keys, *block_cols], sort_spec.columns, aggregates
    )
    return indexed_df.where(wanted).drop(*block_cols)


def _with_block_columns(
    rows: DataFrame, sort_spec: SortSpec
) -> tuple[DataFrame, list[str]]:
    block_exprs = {f"_block_{level}": sql for level, sql in enumerate(sort_spec.blocks)}
    # Apply the joins' implied not-null filter up front so the plan branches match and share a shuffle.
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in block_exprs)
    return project(rows, "*", **block_exprs).where(not_null), list(block_exprs)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    if block_cols:
        # The window already shuffles by block, so joining on the same keys moves no extra rows.
        offsets_df = _compute_block_offsets(rows, keys, block_cols, aggregates).hint(
            "shuffle_hash"
        )
        rows = rows.join(offsets_df, [*keys, *block_cols])
    else:
        rows = project(rows, "*", **dict.fromkeys(aggregates, "NULL"))
    return _accumulate_within_blocks(rows, [*keys, *block_cols], order_by, aggregates)


def _compute_block_offsets(
    rows: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per finest-level block, with aggregates over its group's preceding blocks."""
    partial_aggs = {
        f"_{name}": f"{function}({value})"
        for name, (function, value) in aggregates.items()
    }
    merge_aggs = {
        name: RunningAggregate(function, f"_{name}")
        for name, (function, _) in aggregates.items()
    }
    per_block_df = aggregate(rows, [*keys, *block_cols], **partial_aggs)
    return _prefix_scan(
        per_block_df, keys, block_cols[:-1], block_cols[-1:], merge_aggs
    ).drop(*partial_aggs)


def _accumulate_within_blocks(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge each row's block offsets with the aggregates over the preceding rows in its block."""
    window_spec = f"""OVER (PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(order_by)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    merged_exprs = {
        name: _MERGE_TEMPLATES[function].format(
            name, f"{function}({value}) {window_spec}"
        )
        for name, (function, value) in aggregates.items()
    }
    return with_columns(rows, **merged_exprs)
