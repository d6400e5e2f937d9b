"""A small encoder over pretrained subword embeddings, with a classification head.

The encoder is a deep averaging network (Iyyer et al., 2015). It pools the embeddings of three
token groups: premise tokens, tokens shared by both texts, and tokens found only in the hypothesis.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from paireval.domain import CLASS_NAMES
from paireval.models.batches import (
    FeatureBags,
    SparseGradient,
    unique_with_inverse,
    cross_entropy_with_gradient,
    gather_segment_sum,
)
from paireval.models.subwords import with_tokens
from paireval.operators.basics import project

_TOKEN_GROUP_EXPRS = (
    "array_distinct(premise_tokens)",
    "array_intersect(hypothesis_tokens, premise_tokens)",
    "array_except(hypothesis_tokens, premise_tokens)",
)


@dataclass(frozen=True)
class SubwordEncoder:
    """A classifier whose embeddings, hidden layer and output layer are stacked in one matrix.

    ``origin`` records the source of the initial embeddings.
    """

    pieces: tuple[str, ...]
    width: int
    class_names: tuple[str, ...] = CLASS_NAMES
    origin: str = "random values"
    token_budget: int | None = None

    @property
    def length_budget(self) -> str:
        """The maximum input length per pair, as a display string."""
        return f"{self.token_budget} tokens" if self.token_budget else "none"

    @property
    def vocabulary(self) -> dict[str, int]:
        """The mapping from subword piece to embedding row index."""
        return {piece: index for index, piece in enumerate(self.pieces)}

    def with_features(self, pairs: DataFrame) -> DataFrame:
        """Add ``features``, an array of ids that each encode a token and its group."""
        group_exprs = ", ".join(
            f"transform({tokens_expr}, token -> int(token * {len(_TOKEN_GROUP_EXPRS)} + {group_id}))"
            for group_id, tokens_expr in enumerate(_TOKEN_GROUP_EXPRS)
        )
        tokenized_df = with_tokens(pairs, self.vocabulary, self.token_budget)
        return project(tokenized_df, pairs.columns, features=f"concat({group_exprs})")

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialise the weights with small random values."""
        n_inputs = len(_TOKEN_GROUP_EXPRS) * self.width + 2
        shape = (len(self.pieces) + n_inputs + len(self.class_names), self.width)
        return np.random.default_rng(seed).normal(0, n_inputs**-0.5, shape)

    def pretrained_weights(
        self, vectors: Mapping[str, Sequence[float]], seed: int
    ) -> np.ndarray:
        """Initialise embeddings from ``vectors``; the head and any missing pieces are random."""
        index_by_piece = {
            piece: index for piece, index in self.vocabulary.items() if piece in vectors
        }
        if not index_by_piece:
            raise ValueError(
                f"{self.origin} has a vector for no piece of the vocabulary"
            )
        weights = self.initial_weights(seed)
        weights[list(index_by_piece.values())] = [
            vectors[piece] for piece in index_by_piece
        ]
        return weights

    def vector_shift(self, weights: np.ndarray, initial_weights: np.ndarray) -> float:
        """Return the mean Euclidean distance between the current and initial token embeddings."""
        deltas = self._layers(weights - initial_weights.astype(weights.dtype))[0]
        return float(np.linalg.norm(deltas, axis=1).mean())

    def logits(self, weights: np.ndarray, bags: FeatureBags) -> np.ndarray:
        """Compute the logits for each example."""
        *_, hidden = self._encode(weights, bags)
        return hidden @ self._layers(weights)[2].T

    def gradient(
        self, weights: np.ndarray, bags: FeatureBags, labels: np.ndarray
    ) -> SparseGradient:
        """Compute the total loss and its gradient for a batch."""
        _, hidden_layer, output_layer = self._layers(weights)
        token_ids, pool_ids, scales, inputs, hidden = self._encode(weights, bags)
        loss, grad_logits = cross_entropy_with_gradient(hidden @ output_layer.T, labels)
        grad_hidden = (grad_logits @ output_layer) * (1 - hidden**2)
        grad_pools = (grad_hidden @ hidden_layer[:-2].T).reshape(
            -1, self.width
        ) * scales
        unique_ids, inverse = unique_with_inverse(token_ids, len(self.pieces))
        grad_embeddings = gather_segment_sum(
            inverse, grad_pools, pool_ids, len(unique_ids)
        )
        return SparseGradient(
            np.concatenate([unique_ids, np.arange(len(self.pieces), len(weights))]),
            np.concatenate(
                [grad_embeddings, inputs.T @ grad_hidden, grad_logits.T @ hidden]
            ),
            loss,
        )

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, [len(self.pieces), -len(self.class_names)])

    def _encode(self, weights: np.ndarray, bags: FeatureBags) -> tuple[np.ndarray, ...]:
        embeddings, hidden_layer, _ = self._layers(weights)
        token_ids, group_ids = np.divmod(
            bags.ids.astype(np.intp), len(_TOKEN_GROUP_EXPRS)
        )
        pool_ids = bags.rows * len(_TOKEN_GROUP_EXPRS) + group_ids
        pool_sizes = np.bincount(
            pool_ids, minlength=bags.size * len(_TOKEN_GROUP_EXPRS)
        )
        scales = np.maximum(pool_sizes, 1)[:, None] ** -0.5
        sums = gather_segment_sum(pool_ids, embeddings, token_ids, len(pool_sizes))
        pooled = (sums * scales).reshape(bags.size, -1)
        _, n_shared, n_novel = pool_sizes.reshape(bags.size, -1).T
        novel_ratio = n_novel / np.maximum(n_shared + n_novel, 1)
        inputs = np.column_stack([pooled, novel_ratio, np.ones(bags.size)])
        return token_ids, pool_ids, scales, inputs, np.tanh(inputs @ hidden_layer)
