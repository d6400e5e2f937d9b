"""Detect pairs and premises that overlap between the splits of a corpus.

Inputs must be normalised pairs. Only digests are shuffled, and they are aggregated before any
join, so even a heavily duplicated sentence contributes only one row per task.
"""

from pyspark.sql import DataFrame

from paireval.domain import SPLITS
from paireval.functions.text import digest
from paireval.operators import bloom, joins
from paireval.operators.basics import aggregate, checkpoint_dataframe, project

PAIR_DIGEST_EXPR = digest("premise", "hypothesis")
PREMISE_DIGEST_EXPR = digest("premise")

# Encode a set of splits as a bitmask so it aggregates in constant space.
SPLIT_BITS = {split: 1 << position for position, split in enumerate(SPLITS)}
_SPLIT_BIT_CASES = " ".join(
    f"WHEN '{split}' THEN {bit}" for split, bit in SPLIT_BITS.items()
)
SPLIT_MASK_EXPR = f"bit_or(CASE split {_SPLIT_BIT_CASES} END)"


def mask_contains_splits(mask: str, *splits: str) -> str:
    """Return a SQL predicate testing whether a ``SPLIT_MASK_EXPR`` mask contains all ``splits``."""
    bits = sum(SPLIT_BITS[split] for split in set(splits))
    return f"(({mask} & {bits}) = {bits})"


def with_digests(pairs: DataFrame) -> DataFrame:
    """Add ``pair_digest`` and ``premise_digest``."""
    return project(
        pairs, "*", pair_digest=PAIR_DIGEST_EXPR, premise_digest=PREMISE_DIGEST_EXPR
    )


def unpivot_digests(digests_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each pair into two rows of ``level`` (``pair`` or ``premise``) and digest ``key``."""
    stack_expr = (
        "stack(2, 'pair', pair_digest, 'premise', premise_digest) AS (level, key)"
    )
    return digests_df.selectExpr("corpus", *extra_cols, stack_expr)


def find_matching_pairs(probe_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the probe rows whose text pair also occurs in ``reference_df`` for the same corpus.

    Columns: corpus, split, pair_id, ``n_matches`` and ``first_match_id``, the lowest ``pair_id``
    among the matches.
    """
    keyed_df = checkpoint_dataframe(
        project(probe_df, ["corpus", "split", "pair_id"], key=PAIR_DIGEST_EXPR)
    )
    matches_df = aggregate(
        project(reference_df, ["corpus", "pair_id"], key=PAIR_DIGEST_EXPR),
        ["corpus", "key"],
        n_matches="count(*)",
        first_match_id="min(pair_id)",
    )
    return joins.salted_join(
        keyed_df, matches_df, ["corpus", "key"], spread_by="pair_id"
    ).drop("key")


def find_overlapping_ids(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Return each ``pair_id`` in ``large_df`` whose corpus and texts also occur in ``small_df``.

    The large side is filtered at the scan, using the small side's digests if they can be broadcast
    and a broadcast Bloom filter otherwise. Only rows that pass are checkpointed and joined.
    """
    digest_expr = digest("corpus", "premise", "hypothesis")
    digests_df = checkpoint_dataframe(
        project(small_df, identity=digest_expr).distinct()
    )
    probe_df = project(large_df, "pair_id", identity=digest_expr)
    if (n_digests := digests_df.count()) <= joins.BROADCAST_ROWS:
        return probe_df.join(
            digests_df.hint("broadcast"), "identity", "left_semi"
        ).select("pair_id")
    n_blocks = min(bloom.estimate_num_blocks(n_digests), joins.BROADCAST_ROWS + 1)
    bloom_filter = bloom.build_filter(
        project(digests_df, key="xxhash64(identity)"), n_blocks
    )
    candidates_df = bloom.screen(
        project(probe_df, "*", key="xxhash64(identity)"), bloom_filter, n_blocks
    )
    candidates_df = checkpoint_dataframe(candidates_df.drop("key"))
    matched_df = joins.salted_join(
        candidates_df, digests_df, ["identity"], "left_semi", spread_by="pair_id"
    )
    return matched_df.select("pair_id")
