"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paireval.operators import bloom, joins
from paireval.operators.basics import checkpoint_dataframe, project
from paireval.operators.ordered import (
    SortSpec,
    RunningAggregate,
    with_running_aggregates,
)

# Distinguishes duplicate rows. Stable across passes only on a checkpointed DataFrame (``settle``).
ROW_POSITION = "monotonically_increasing_id()"

_SAMPLE_HASH_RANGE = 1 << 62
_MAX_TASKS = 100_000


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and delete its shuffle files.

    Spark would otherwise keep those files until its next garbage collection, so a multi-step job
    would need enough disk space for all of them at once.
    """
    checkpointed_df = checkpoint_dataframe(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def group_by_partition_id(
    df: DataFrame, group_column: str, n_groups: int
) -> GroupedData:
    """Group by a zero-based INT column, with one partition per group.

    Hash partitioning would put several groups in some partitions and tie the partition count to a
    session setting. If there are more than ``_MAX_TASKS`` groups, they are distributed evenly.
    """
    return df.repartitionById(min(n_groups, _MAX_TASKS), group_column).groupBy(
        group_column
    )


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join ``documents`` with ``labels`` on doc_id and checkpoint the result.

    Unmatched documents are filtered out as they are read: by a broadcast join if the labels are
    small enough, otherwise by a Bloom filter of bounded size. Only documents that pass the filter
    are shuffled.
    """
    labels = settle(labels)
    if (n_labels := labels.count()) <= joins.BROADCAST_ROWS:
        return settle(documents.join(labels.hint("broadcast"), "doc_id"))
    n_blocks = min(bloom.estimate_num_blocks(n_labels), joins.BROADCAST_ROWS + 1)
    bloom_filter = bloom.build_filter(project(labels, key="xxhash64(doc_id)"), n_blocks)
    filtered_df = bloom.screen(
        project(documents, "*", key="xxhash64(doc_id)"), bloom_filter, n_blocks
    )
    return settle(filtered_df.drop("key").join(labels, "doc_id"))


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes. Scans the input twice."""
    hash_expr = f"pmod(xxhash64({seed}, {key}), {_SAMPLE_HASH_RANGE})"
    # Pre-filter, or every partition would send ``limit`` rows to the final top-k task.
    oversample_size = limit + 10 * math.isqrt(limit) + 50
    threshold = min(
        _SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * oversample_size // max(df.count(), 1)
    )
    return (
        df.where(f"{hash_expr} < {threshold}")
        .orderBy(F.expr(hash_expr), key)
        .limit(limit)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], /, **value_exprs: str
) -> DataFrame:
    """Range-partition by ``order_by`` and add each expression's sum over all preceding rows."""
    partitioned_df = df.repartitionByRange(*map(F.expr, order_by))
    partitioned_df = settle(
        project(partitioned_df, "*", _all="0", _range="spark_partition_id()")
    )
    running_sums = {
        name: RunningAggregate("sum", expr) for name, expr in value_exprs.items()
    }
    totals_df = with_running_aggregates(
        partitioned_df, ["_all"], SortSpec(tuple(order_by), ("_range",)), **running_sums
    )
    return totals_df.drop("_all", "_range")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
