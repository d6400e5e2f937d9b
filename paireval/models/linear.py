"""Softmax regression over hashed word features, the classifier used by most training jobs."""

from dataclasses import dataclass, replace
from typing import Literal, Self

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
from paireval.operators.basics import project
from paireval.operators.text import with_words

NOVEL_WORDS_EXPR = "array_except(hypothesis_words, premise_words)"

# Every task holds the weights and their gradient in memory, 24 MB each at this limit.
_MAX_WEIGHTS = 3 << 20

_WORD_SET_EXPRS = {
    "shared": "array_intersect(hypothesis_words, premise_words)",
    "novel": "novel_words",
    "in_hypothesis": "array_distinct(hypothesis_words)",
    "in_either": "array_union(premise_words, hypothesis_words)",
}
# Counts are bucketed on a log scale, with three buckets per doubling.
_NUMERIC_FEATURE_EXPRS = {
    "premise_length": "int(3 * log2(1 + size(premise_words)))",
    "hypothesis_length": "int(3 * log2(1 + size(hypothesis_words)))",
    "novel_count": "int(3 * log2(1 + size(novel_words)))",
    "novel_tenths": "10 * size(novel_words) DIV greatest(size(hypothesis_words), 1)",
}
# The word sets and numeric features used by each view. Every word and every numeric value is
# hashed to one feature.
_FEATURE_VIEWS = {
    "pair": (["shared", "novel"], ["novel_count", "novel_tenths", "hypothesis_length"]),
    "hypothesis": (["in_hypothesis"], ["hypothesis_length"]),
    "style": (["in_either"], ["premise_length", "hypothesis_length"]),
}


@dataclass(frozen=True)
class WordClassifier:
    """A linear classifier with one weight per class and hashed feature, so its size is fixed.

    The ``pair`` view distinguishes hypothesis words that occur in the premise from those that do
    not, ``hypothesis`` ignores the premise, and ``style`` uses the words and lengths of both texts
    but not their overlap. Texts are not truncated unless ``word_budget`` is set.
    """

    view: Literal["pair", "hypothesis", "style"] = "pair"
    word_budget: int | None = None
    class_names: tuple[str, ...] = CLASS_NAMES
    n_features: int = 1 << 18

    def for_classes(self, class_names: tuple[str, ...]) -> Self:
        """Return a copy for the given classes, with fewer hash buckets if there are many classes."""
        n_features = min(self.n_features, _MAX_WEIGHTS // len(class_names))
        return replace(self, class_names=class_names, n_features=n_features)

    @property
    def length_budget(self) -> str:
        """The maximum input length per pair, as a display string."""
        return f"{self.word_budget} words" if self.word_budget else "none"

    def with_terms(self, pairs: DataFrame) -> DataFrame:
        """Add ``terms``, the 32-bit hashes of each pair's word and numeric features."""
        tokenized_df = project(
            with_words(pairs, self.word_budget), "*", novel_words=NOVEL_WORDS_EXPR
        )
        terms_expr = f"concat({', '.join(feature_hash_exprs(self.view))})"
        return project(tokenized_df, pairs.drop("terms").columns, terms=terms_expr)

    def with_measures_apart(self, df: DataFrame) -> DataFrame:
        """Keep the word hashes in ``terms`` and move the trailing numeric ones to ``measures``."""
        n_numeric = len(_FEATURE_VIEWS[self.view][1])
        words_expr = f"slice(terms, 1, size(terms) - {n_numeric})"
        numeric_expr = f"slice(terms, -{n_numeric}, {n_numeric})"
        return project(
            df, df.drop("terms").columns, terms=words_expr, measures=numeric_expr
        )

    def with_features(self, pairs: DataFrame) -> DataFrame:
        """Add ``features``, the weight row index of each term, matching ``HashingTF`` indices."""
        features_expr = f"transform(terms, term -> pmod(hash(term), {self.n_features}))"
        return project(self.with_terms(pairs), pairs.columns, features=features_expr)

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return zero weights. The problem is convex, so random initialisation is unnecessary."""
        return np.zeros((self.n_features, len(self.class_names)))

    def logits(self, weights: np.ndarray, bags: FeatureBags) -> np.ndarray:
        """Compute each example's logits by summing the weight rows of its features."""
        return gather_segment_sum(bags.rows, weights, bags.ids, bags.size)

    def gradient(
        self, weights: np.ndarray, bags: FeatureBags, labels: np.ndarray
    ) -> SparseGradient:
        """Compute the total loss and its gradient for a batch."""
        loss, grad_logits = cross_entropy_with_gradient(
            self.logits(weights, bags), labels
        )
        unique_ids, inverse = unique_with_inverse(bags.ids, len(weights))
        return SparseGradient(
            unique_ids,
            gather_segment_sum(inverse, grad_logits, bags.rows, len(unique_ids)),
            loss,
        )


def feature_hash_exprs(view: str) -> tuple[str, str]:
    """Return the SQL expressions that hash a view's word features and numeric features."""
    word_sets, numeric_features = _FEATURE_VIEWS[view]
    word_exprs = (
        f"transform({_WORD_SET_EXPRS[name]}, w -> hash('{name}', w))"
        for name in word_sets
    )
    numeric_exprs = (
        f"hash('{name}', {_NUMERIC_FEATURE_EXPRS[name]})" for name in numeric_features
    )
    return f"concat({', '.join(word_exprs)})", f"array({', '.join(numeric_exprs)})"
