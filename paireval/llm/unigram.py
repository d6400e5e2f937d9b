"""Unigram language model, used as a baseline for models that use context.

Each text is tokenized into ASCII-lowercased words followed by an end token; an empty text has only
the end token. With ``N`` training tokens and a vocabulary of size ``V``, a token seen ``c`` times
has the smoothed probability ``(c + 0.5) / (N + 0.5 * (V + 1))``.

Pass ``UNIGRAM_MODEL`` to ``score_jointly`` to use it. The output columns are n_tokens, n_known
(in-vocabulary tokens), train_tokens (``N``) and base_score (log10 probability of the text).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.llm.tally import CountModel, FittedCountModel
from paireval.llm.texts import ODD_MULTIPLIER, Ragged, hash_words
from paireval.operators.basics import project

_END_TOKEN = np.uint64(ODD_MULTIPLIER)
_SCORE_SCHEMA = (
    "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE"
)


def _tokens(texts: pa.Array) -> Ragged:
    words, bounds = hash_words(texts)
    return Ragged(
        np.insert(words, bounds[1:], _END_TOKEN), bounds + np.arange(len(bounds))
    )


def _fit(totals: DataFrame) -> FittedCountModel:
    vocab_df = totals.where("n > 0")
    vocab_size, n_tokens = vocab_df.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    log_total = math.log10(n_tokens + 0.5 * (vocab_size + 1))

    def score(counts: Ragged) -> dict:
        starts = counts.bounds[:-1]
        return {
            "n_tokens": counts.sizes(),
            "n_known": np.add.reduceat(counts.values > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), n_tokens),
            "base_score": np.add.reduceat(
                np.log10(counts.values + 0.5) - log_total, starts
            ),
        }

    return FittedCountModel(project(vocab_df, "key", value="n"), score, _SCORE_SCHEMA)


UNIGRAM_MODEL = CountModel(_tokens, _fit)
