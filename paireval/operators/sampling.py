"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.operators.ordered import SortSpec, first_n_per_group


def sample_per_group(
    pairs: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per group without replacement, or all rows of a smaller group.

    Selects the rows with the lowest hash of ``seed`` and ``pair_id``, so the sample is independent
    of input order and partitioning, and stable across task retries. Block ranges double in width,
    so only about twice the sample size is sorted.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed}L, pair_id), 1)"
    sort_spec = SortSpec((hash_expr, "pair_id"), (f"floor(log2({hash_expr} + 1D))",))
    return first_n_per_group(pairs, keys, sort_spec, size).drop("idx")
