"""A split-block Bloom filter stored as a DataFrame, so that it can scale beyond one machine.

Each key maps to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with an
aggregation and probed with a join. Both expect a 64-bit hash in the ``key`` column.
"""

from pyspark.sql import DataFrame

from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.joins import salted_join

# About 21 bits per key, for a false positive rate of roughly 3 in 10,000.
_KEYS_PER_BLOCK = 24

_BIT_MASK_EXPRS = {
    f"word_{word}": f"shiftleft(1L, int(shiftright(xxhash64(key), {6 * word}) & 63))"
    for word in range(8)
}
_ALL_BITS_SET_EXPR = " AND ".join(
    f"({word} & {mask}) <> 0" for word, mask in _BIT_MASK_EXPRS.items()
)


def estimate_num_blocks(n_keys: int) -> int:
    """Return the number of blocks needed for up to ``n_keys`` distinct keys."""
    return n_keys // _KEYS_PER_BLOCK + 1


def build_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build the Bloom filter, with one row per non-empty block."""
    word_aggs = {word: f"bit_or({mask})" for word, mask in _BIT_MASK_EXPRS.items()}
    return aggregate(keys, [f"pmod(key, {n_blocks}L) AS block"], **word_aggs)


def probe_filter(pairs: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``maybe_present``, which is true for every key in the filter (no false negatives)."""
    probe_df = checkpoint_dataframe(
        project(pairs, "*", block=f"pmod(key, {n_blocks}L)")
    )
    joined_df = salted_join(probe_df, blocks, ["block"], "left", spread_by="pair_id")
    return project(
        joined_df, pairs.columns, maybe_present=f"coalesce({_ALL_BITS_SET_EXPR}, false)"
    )


def screen(rows: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Keep rows that may be in the filter, without a shuffle. ``blocks`` must fit a broadcast."""
    probe_df = project(rows, "*", block=f"pmod(key, {n_blocks}L)")
    return (
        probe_df.join(blocks.hint("broadcast"), "block")
        .where(_ALL_BITS_SET_EXPR)
        .select(rows.columns)
    )
