"""Code lengths of texts under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, and each of the 255 possible decisions has a tree
whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node holds a Krichevsky-Trofimov
estimate, weighted against its children by the likelihood of the training texts under each:
``weighted = (own + product of the children's weighted) / 2``. This mixes all prunings of the tree.

The weights depend only on counts, not on the order of the texts. Spark therefore counts n-grams (a
byte with its context), and the trees are built from the counts in two tiers. A *branch* is the
subtree below a context of ``depth - 2`` bytes; branch weights are computed on the executors. The
levels above form the *trunk*, which is computed on the driver. Regardless of corpus size, the
alphabet limits a branch to 2 ** 24 n-grams and the trunk to 2 ** 24 leaves.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import group_by_partition_id, settle
from paireval.llm.tally import (
    LARGE_BLOCK_BYTES,
    CountModel,
    FittedCountModel,
    score_jointly,
)
from paireval.llm.texts import (
    ODD_MULTIPLIER,
    Ragged,
    sizes_to_bounds,
    eight_byte_windows,
    encode_utf8,
    run_starts,
)
from paireval.operators.basics import aggregate, collect_bounded, project

MAX_DEPTH = 5

# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
_BOUNDARY_MARKER = b"\xff"
_BRANCH_LEVELS = 3
_MAX_TRUNK_LEAVES = 1 << 24
_GRAMS_PER_TASK = 100_000
_LOG_GAMMA_OF_HALVES = np.array([math.lgamma(n / 2) for n in range(1, 4097)])

_TRUNK_LEAF_SCHEMA = "node BIGINT, zeros BIGINT, ones BIGINT, below DOUBLE"


class _Nodes(NamedTuple):
    """The nodes at one depth. A key packs the decision byte, then context bytes, most recent first.

    ``below`` is the log of the product of the children's weighted probabilities, or None for leaves.
    """

    keys: np.ndarray
    counts: np.ndarray
    below: np.ndarray | None


# One tree level: node keys, probability estimates for each bit value, and mixture weights.
_Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_code_lengths(
    documents: DataFrame,
    *,
    learn_from: str = "true",
    depth: int = MAX_DEPTH,
    beside: Sequence[CountModel] = (),
    block_bytes: int = LARGE_BLOCK_BYTES,
) -> DataFrame:
    """Train on rows matching the SQL predicate ``learn_from``; score all with the frozen model.

    Each text is encoded as UTF-8, with A to Z lowercased and an end marker appended. Returns for
    every row: doc_id, n_bytes (including the end marker), bits, bits_per_byte and score (log10
    probability). Additional models in ``beside``, such as a baseline, share the same passes over
    the texts and add their own columns.

    A null text is treated as empty and costs only its end marker; long texts are not truncated.
    Without training data, each byte costs eight bits. Duplicate rows and rows with a null doc_id
    are each counted and each produce an output row. A null predicate is treated as false. Other
    columns are ignored, and empty input yields empty output.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 1 to {MAX_DEPTH} bytes, not {depth}")

    def fit(ngrams_df: DataFrame) -> FittedCountModel:
        return FittedCountModel(
            _compute_ngram_costs(ngrams_df, depth),
            _sum_costs,
            "n_bytes BIGINT, bits DOUBLE",
        )

    models = [*beside, CountModel(partial(_encode_ngram_keys, depth=depth), fit)]
    scored_df = score_jointly(
        documents, models, learn_from=learn_from, block_bytes=block_bytes
    )
    return project(
        scored_df, "*", bits_per_byte="bits / n_bytes", score="-bits * log10(2)"
    )


def _sum_costs(costs: Ragged) -> dict:
    return {
        "n_bytes": costs.sizes(),
        "bits": np.add.reduceat(costs.values, costs.bounds[:-1]),
    }


def _compute_ngram_costs(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram ``key``'s code length, as ``value``, from the training counts ``n``."""
    n_branch_levels = min(_BRANCH_LEVELS, depth)
    n_trunk_levels = depth + 1 - n_branch_levels

    @F.arrow_udf("BIGINT")
    def get_branch_id(keys: pa.Array) -> pa.Array:
        contexts = _decode_ngram_keys(keys.to_numpy()) % (1 << 8 * depth)
        return pa.array(contexts >> 8 * (n_branch_levels - 1))

    def compute_trunk_leaves(table: pa.Table) -> pa.Table:
        trunk_leaves = [
            _compute_level_weights(leaves, n_branch_levels)[1]
            for *_, leaves in _iter_bit_decisions(table, depth)
        ]
        keys, counts, below = map(np.concatenate, zip(*trunk_leaves))
        return pa.table(
            {"node": keys, "zeros": counts[:, 0], "ones": counts[:, 1], "below": below}
        )

    n_tasks = ngrams_df.count() // _GRAMS_PER_TASK + 1
    ngrams_df = ngrams_df.withColumn(
        "task", F.pmod(F.hash(get_branch_id("key")), n_tasks)
    )
    branches = group_by_partition_id(ngrams_df, "task", n_tasks)
    trunk_leaves = branches.applyInArrow(compute_trunk_leaves, _TRUNK_LEAF_SCHEMA)
    trunk_leaves = aggregate(
        trunk_leaves, ["node"], zeros="sum(zeros)", ones="sum(ones)", below="sum(below)"
    )
    trunk_leaves = collect_bounded(
        trunk_leaves, _MAX_TRUNK_LEAVES, "the trunk of the context trees"
    ).sort_by("node")
    keys, zeros, ones, below = (column.to_numpy() for column in trunk_leaves.columns)
    trunk, _ = _compute_level_weights(
        _Nodes(keys, np.stack([zeros, ones], axis=1), below), n_trunk_levels
    )
    trunk_broadcast = ngrams_df.sparkSession.sparkContext.broadcast(trunk)

    def compute_branch_costs(table: pa.Table) -> pa.Table:
        costs = np.zeros(len(table))
        for row_indices, paths, bits, leaves in _iter_bit_decisions(table, depth):
            levels, _ = _compute_level_weights(leaves, n_branch_levels)
            costs[row_indices] -= np.log2(
                _mixture_probabilities([*levels, *trunk_broadcast.value], paths, bits)
            )
        return pa.table({"key": table["key"], "value": costs})

    return settle(
        branches.applyInArrow(compute_branch_costs, "key BIGINT, value DOUBLE")
    )


def _encode_ngram_keys(texts: pa.Array, depth: int) -> Ragged:
    """Pack each byte and its context into a key, hashed multiplicatively to spread keys evenly."""
    encoded = [text.lower() for text in encode_utf8(texts)]
    data = np.frombuffer(
        (_BOUNDARY_MARKER * depth).join([b"", *encoded, _BOUNDARY_MARKER * 8]), np.uint8
    )
    windows = eight_byte_windows(data)
    starts = sizes_to_bounds([len(text) + depth for text in encoded])
    keys = np.concatenate(
        [windows[start : start + len(text) + 1] for start, text in zip(starts, encoded)]
    )
    keys &= np.uint64((1 << 8 * (depth + 1)) - 1)
    keys *= np.uint64((ODD_MULTIPLIER << 16) % (1 << 64))
    return Ragged(keys, sizes_to_bounds([len(text) + 1 for text in encoded]))


def _decode_ngram_keys(keys: np.ndarray) -> np.ndarray:
    """Invert the hash. From high to low, an n-gram is its byte, then its context, latest first."""
    inverse = np.uint64(pow(ODD_MULTIPLIER, -1, 1 << 64))
    return (keys.view(np.uint64) * inverse >> 16).view(np.int64)


def _iter_bit_decisions(
    table: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _Nodes]]:
    """Yield (row indices, leaf keys, bit values, leaf nodes) per bit position, in key order."""
    symbols, contexts = np.divmod(
        _decode_ngram_keys(table["key"].to_numpy()), 1 << 8 * depth
    )
    counts = table["n"].to_numpy()
    for bit_position in range(8):
        decisions = (symbols + 256) >> (bit_position + 1)
        paths = decisions << 8 * depth | contexts
        row_indices = np.argsort(paths)
        paths = paths[row_indices]
        bits = symbols[row_indices] >> bit_position & 1
        bit_counts = np.stack([1 - bits, bits], axis=1) * counts[row_indices, None]
        starts = run_starts(paths)
        yield row_indices, paths, bits, _Nodes(
            paths[starts], np.add.reduceat(bit_counts, starts), None
        )


def _compute_level_weights(nodes: _Nodes, n_levels: int) -> tuple[list[_Level], _Nodes]:
    """Compute weights for ``n_levels`` levels bottom-up. Also return the next level's nodes."""
    levels = []
    for _ in range(n_levels):
        keys, counts, log_children = nodes
        log_kt = _log_block_probability(*counts.T)
        if log_children is None:
            log_weighted, weights = log_kt, np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            log_weighted, weights = log_total - math.log(2), np.exp(log_kt - log_total)
        estimates = (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)
        levels.append((keys, estimates, weights))
        starts = run_starts(keys >> 8)
        sums = (np.add.reduceat(values, starts) for values in (counts, log_weighted))
        nodes = _Nodes(keys[starts] >> 8, *sums)
    return levels, nodes


def _mixture_probabilities(
    levels: Sequence[_Level], paths: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return each bit's probability, mixed over the nodes on the path from its leaf to the root."""
    probabilities = np.zeros(len(paths))
    for keys, estimates, weights in levels:
        node_indices = np.searchsorted(keys, paths)
        probabilities = (
            weights[node_indices] * estimates[node_indices, bits]
            + (1 - weights[node_indices]) * probabilities
        )
        paths = paths >> 8
    return probabilities


def _log_block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these bit counts."""
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator - _log_gamma_of_half(2 * (zeros + ones + 1)) - math.log(math.pi)
    )


def _log_gamma_of_half(numbers: np.ndarray) -> np.ndarray:
    values = _LOG_GAMMA_OF_HALVES.take(numbers - 1, mode="clip")
    exceeds_table = numbers > len(_LOG_GAMMA_OF_HALVES)
    values[exceeds_table] = [
        math.lgamma(number / 2) for number in numbers[exceeds_table].tolist()
    ]
    return values
