"""Inference-only models. Scoring needs a shuffle only if the model is too large to broadcast."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paireval.domain import LENGTH_BUDGET, N_CLASSES, TEXT_COLUMNS
from paireval.functions.arrays import add_elementwise
from paireval.functions.logits import prediction
from paireval.models.batches import (
    TokenizedTexts,
    to_list_array,
    split_words,
    segment_sum,
)
from paireval.operators.basics import (
    aggregate,
    with_columns,
    collect_bounded,
    checkpoint_dataframe,
    project,
)
from paireval.operators.joins import salted_join
from paireval.operators.text import with_words

# Broadcast vocabulary limit, scaled down proportionally for more than N_CLASSES classes.
_MAX_WORDS = 2_000_000


class PairModel(Protocol):
    """Interface for scoring text pairs. Jobs that take a ``model`` accept any implementation.

    An optional ``length_budget`` string is recorded in saved metrics. A model may also set
    ``accepts_blanks`` if scoring a pair of empty texts is very cheap and cannot fail. Evaluation
    then substitutes an empty pair for each invalid example, so it scans the input only once.
    """

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``, one double per class, from ``premise`` and ``hypothesis``."""


def predict(
    model: PairModel, pairs: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Add ``logits`` and the ``predicted`` class. Also supports streaming DataFrames.

    Invalid logits raise an error, because dropping those pairs would inflate the model's metrics.
    """
    error_expr = "raise_error('The model must give one finite logit per class')"
    predicted_expr = f"coalesce({prediction('logits', n_classes)}, {error_expr})"
    return project(model.with_logits(pairs), "*", predicted=predicted_expr)


class WordWeightsModel:
    """A model with two weights per class and word.

    Each hypothesis word within the length budget contributes its ``shared_weights`` if it also
    occurs in the premise, and its ``novel_weights`` otherwise. Out-of-vocabulary words are ignored.
    The weights table is broadcast, and ``TooManyRowsError`` is raised if it is too large.
    """

    accepts_blanks = True

    def __init__(
        self,
        weights: DataFrame,
        budget: int = LENGTH_BUDGET,
        n_classes: int = N_CLASSES,
    ) -> None:
        max_words = _MAX_WORDS * N_CLASSES // max(n_classes, N_CLASSES)
        table = collect_bounded(weights, max_words, "the model")
        weight_columns = [table["novel_weights"], table["shared_weights"]]
        if any(
            (pc.list_value_length(column).to_numpy() != n_classes).any()
            for column in weight_columns
        ):
            raise ValueError(
                f"The model must have {n_classes} weights in a list, one per class"
            )
        matrices = [
            pc.list_flatten(column).to_numpy().reshape(-1, n_classes)
            for column in weight_columns
        ]
        sc = weights.sparkSession.sparkContext
        self._table = sc.broadcast((table["word"].combine_chunks(), np.stack(matrices)))
        self._budget = budget
        self.length_budget = f"{budget} words"

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``."""
        broadcast_table = self._table
        budget = self._budget

        @F.arrow_udf(ArrayType(DoubleType()))
        def word_logits(premises: pa.Array, hypotheses: pa.Array) -> pa.Array:
            words = split_words(premises), split_words(hypotheses)
            return to_list_array(
                _sum_word_weights(*broadcast_table.value, *words, budget)
            )

        return pairs.withColumn("logits", word_logits(*TEXT_COLUMNS))


class JoinedWeightsModel:
    """A variant of ``WordWeightsModel`` that keeps the weights distributed, so any size works.

    Hypothesis words are joined to their weights, with frequent words salted to mitigate skew. Each
    pair's weights are summed in word order, so the logits are bit-identical to the broadcast model.
    """

    def __init__(
        self,
        weights: DataFrame,
        budget: int = LENGTH_BUDGET,
        n_classes: int = N_CLASSES,
    ) -> None:
        self._weights = weights
        self._budget = budget
        self.length_budget = f"{budget} words"
        self._n_classes = n_classes

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``. The pairs are checkpointed to the shared directory for stable row ids."""
        if pairs.isStreaming:
            raise ValueError(
                "A model that is too large to broadcast cannot score a stream"
            )
        indexed_df = checkpoint_dataframe(
            project(pairs, "*", _row="monotonically_increasing_id()")
        )
        words_df = with_words(indexed_df.select("_row", *TEXT_COLUMNS), self._budget)
        words_df = project(
            words_df, ["*", "posexplode_outer(hypothesis_words) AS (place, word)"]
        )
        is_shared_expr = "array_contains(premise_words, word)"
        words_df = project(
            words_df,
            ["_row", "place", "coalesce(word, '') AS word"],
            is_shared=is_shared_expr,
        )
        weighted_df = salted_join(
            words_df, self._weights.where("word <> ''"), ["word"], spread_by="_row"
        )

        zeros_expr = f"array_repeat(0D, {self._n_classes})"
        word_weights_expr = (
            "struct(place, IF(is_shared, shared_weights, novel_weights) AS weights)"
        )
        merge_expr = f"(so_far, next) -> {add_elementwise('so_far', 'next')}"
        sorted_weights_expr = f"sort_array(collect_list({word_weights_expr})).weights"
        sums_df = aggregate(
            weighted_df,
            ["_row"],
            _sums=f"aggregate({sorted_weights_expr}, {zeros_expr}, {merge_expr})",
        )
        scored_df = indexed_df.join(sums_df, "_row", "left")
        return with_columns(scored_df, logits=f"coalesce(_sums, {zeros_expr})").drop(
            "_row", "_sums"
        )


@dataclass(frozen=True)
class BatchModel:
    """Adapter for batch inference with any Python text model.

    ``load`` runs once per worker. It returns a function that takes arrays of premises and
    hypotheses and returns a matrix with one row of logits per pair.
    """

    load: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]
    batch_size: int = 128

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``. Null texts are passed to the model as empty strings."""
        logits_udf = predict_batch_udf(
            self.load, return_type=ArrayType(DoubleType()), batch_size=self.batch_size
        )
        text_columns = [F.expr(f"coalesce({column}, '')") for column in TEXT_COLUMNS]
        return pairs.withColumn("logits", logits_udf(*text_columns))


def _sum_word_weights(
    vocabulary: pa.Array,
    weights: np.ndarray,
    premises: TokenizedTexts,
    hypotheses: TokenizedTexts,
    budget: int,
) -> np.ndarray:
    premise_lengths = np.diff(premises.offsets)
    hypothesis_lengths = np.diff(hypotheses.offsets)
    half_budget = np.where(
        premise_lengths <= hypothesis_lengths, budget // 2, budget - budget // 2
    )
    premise_limits = np.minimum(
        premise_lengths, np.maximum(budget - hypothesis_lengths, half_budget)
    )

    def encode_word_keys(words: TokenizedTexts, limits: np.ndarray) -> np.ndarray:
        """Encode each in-vocabulary word within its text's limit as a (row, word id) integer key."""
        word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
        positions = np.arange(len(word_ids)) - words.offsets[words.rows]
        return (words.rows * len(vocabulary) + word_ids)[
            (word_ids >= 0) & (positions < limits[words.rows])
        ]

    hypothesis_keys = encode_word_keys(hypotheses, budget - premise_limits)
    premise_keys = pa.array(encode_word_keys(premises, premise_limits))
    is_shared = pc.is_in(hypothesis_keys, premise_keys).cast(pa.int8()).to_numpy()
    row_indices, word_ids = np.divmod(hypothesis_keys, len(vocabulary))
    return segment_sum(
        row_indices, weights[is_shared, word_ids], len(hypothesis_lengths)
    )
