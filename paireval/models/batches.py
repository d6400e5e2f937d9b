"""NumPy views of the Arrow batches that tasks receive."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class FeatureBags(NamedTuple):
    """The feature ids of ``size`` examples, flattened, and the example that each belongs to."""

    ids: np.ndarray
    rows: np.ndarray
    size: int


class TokenizedTexts(NamedTuple):
    """The words of some texts, flattened; the text of each; and where each text starts and ends."""

    values: pa.Array
    rows: np.ndarray
    offsets: np.ndarray


class SparseGradient(NamedTuple):
    """The weight ``rows`` that some examples touch, the ``slopes`` there, and the summed loss."""

    rows: np.ndarray
    slopes: np.ndarray
    loss: float


def to_feature_bags(features: pa.ListArray) -> FeatureBags:
    """Flatten a column of feature ids."""
    return FeatureBags(
        features.flatten().to_numpy(), _list_parent_indices(features), len(features)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at Unicode white space, which is far cheaper than receiving lists of words."""
    parts = pc.utf8_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(parts.flatten(), "")
    rows = _list_parent_indices(parts)[is_word.to_numpy(zero_copy_only=False)]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return TokenizedTexts(parts.flatten().filter(is_word), rows, offsets)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists of doubles."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.astype(np.float64).ravel())
    )


def segment_sum(groups: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of the vectors in each group."""
    width = vectors.shape[1]
    cells = (groups[:, None] * width + np.arange(width)).ravel()
    sums = np.bincount(cells, vectors.ravel(), n_groups * width)
    return sums.astype(np.float64, copy=False).reshape(n_groups, width)


def gather_segment_sum(
    groups: np.ndarray, vectors: np.ndarray, picks: np.ndarray, n_groups: int
) -> np.ndarray:
    """As ``sum_by`` over ``vectors[picks]``, a column at a time, which stays in the CPU's cache."""
    picks = picks.astype(np.intp, copy=False)
    sums = [np.bincount(groups, column.take(picks), n_groups) for column in vectors.T]
    return np.array(sums, np.float64).T


def unique_with_inverse(
    ids: np.ndarray, n_possible: int
) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.unique`` with the inverse, for ids below a known bound, without sorting them."""
    ids = ids.astype(np.intp, copy=False)
    occurs = np.zeros(n_possible, bool)
    position_of = np.empty(n_possible, np.intp)
    occurs[ids] = True
    found = np.flatnonzero(occurs)
    position_of[found] = np.arange(len(found))
    return found, position_of.take(ids)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """The logarithms of each row's class probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def cross_entropy_with_gradient(
    logits: np.ndarray, gold: np.ndarray
) -> tuple[float, np.ndarray]:
    """The summed cross-entropy, and its gradient with respect to each row's logits."""
    logarithms = log_softmax(logits)
    is_gold = np.eye(logits.shape[1], dtype=bool)[gold]
    return -logarithms[is_gold].sum(), np.exp(logarithms) - is_gold


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
