"""Join helpers that handle unexpectedly large inputs and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paireval.functions.literals import is_in
from paireval.operators.basics import aggregate, checkpoint_dataframe, project

# Maximum row count for a broadcast, and minimum row count for a key to be treated as hot.
BROADCAST_ROWS = 500_000
HOT_ROWS = 10_000

_SAMPLED_SHARE = 0.01
_MAX_HOT_KEYS = 1_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    rows = checkpoint_dataframe(rows)
    return rows.hint("broadcast") if rows.count() <= BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a narrow lookup table by broadcast if it is small, otherwise with ``salted_join``."""
    lookup = checkpoint_dataframe(lookup)
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(lookup.hint("broadcast"), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys to mitigate skew.

    Rows with a hot key are distributed across all shuffle partitions by hashing ``spread_by``, and
    the matching lookup row is replicated for each salt. Adaptive query execution cannot handle this
    skew when the lookup is aggregated on the join keys. Hot keys are detected by sampling, which
    affects partition balance but never the result; any key outside the 1,000 most frequent accounts
    for under 0.1% of the rows. ``rows`` is read twice, so it should be cheap to compute or
    materialised. ``how`` must be inner, left, left_semi or left_anti.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_counts_df = aggregate(
        rows.sample(_SAMPLED_SHARE, seed=0), [f"{key_hash} AS key"], n="count(*)"
    )
    hot_keys_df = sample_counts_df.where(f"n >= {HOT_ROWS * _SAMPLED_SHARE}").orderBy(
        "n", ascending=False
    )
    hot_keys = [row.key for row in hot_keys_df.take(_MAX_HOT_KEYS)]
    if not hot_keys:
        return rows.join(lookup, list(keys), how)

    n_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = is_in(key_hash, hot_keys)
    salted_df = project(
        rows, "*", _salt=f"IF({is_hot}, pmod(hash({spread_by}), {n_salts}), 0)"
    )
    replicated_df = project(
        lookup, "*", _salt=f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
