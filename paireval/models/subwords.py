"""Subword tokenisation of text pairs with greedy longest-match WordPiece (Wu et al., 2016)."""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.domain import TEXT_COLUMNS
from paireval.models.batches import split_words
from paireval.operators.basics import collect_bounded, project
from paireval.operators.text import truncate_to_budget

PADDING = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
SEPARATOR = "[SEP]"

_CONTINUATION_PREFIX = "##"
_MAX_WORD_LENGTH = 100
_SPECIAL_TOKENS_PER_PAIR = 3
_MAX_PIECES = 1_000_000
_WORD_CACHE_SIZE = 200_000


def load_vocabulary(subword_vocab: DataFrame) -> dict[str, int]:
    """Collect the vocabulary to the driver as a mapping from subword to token id."""
    table = collect_bounded(subword_vocab, _MAX_PIECES, "the vocabulary")
    return dict(zip(table["piece"].to_pylist(), table["token_id"].to_pylist()))


def load_vectors(pretrained_vectors: DataFrame) -> dict[str, np.ndarray]:
    """Collect the pretrained embeddings to the driver as a mapping from subword to vector."""
    table = collect_bounded(
        pretrained_vectors.select("piece", "vector"), _MAX_PIECES, "the vectors"
    )
    return dict(zip(table["piece"].to_pylist(), table["vector"].to_numpy()))


def with_tokens(
    pairs: DataFrame, vocabulary: Mapping[str, int], token_budget: int | None
) -> DataFrame:
    """Add the token id arrays ``premise_tokens`` and ``hypothesis_tokens``.

    If ``token_budget`` is set, the arrays are truncated to fit it, leaving room for one ``[CLS]``
    and two ``[SEP]`` tokens. ``n_tokens`` and ``n_unknown`` are counted before truncation.
    """
    broadcast_vocabulary = pairs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    @F.arrow_udf("premise ARRAY<BIGINT>, hypothesis ARRAY<BIGINT>")
    def tokenise(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenize_word = lru_cache(_WORD_CACHE_SIZE)(
            partial(_tokenize_word, broadcast_vocabulary.value)
        )
        for batch in batches:
            yield pa.StructArray.from_arrays(
                [_tokenize_texts(texts, tokenize_word) for texts in batch], TEXT_COLUMNS
            )

    all_tokens = "concat(tokens.premise, tokens.hypothesis)"
    tokenized_df = project(
        pairs.withColumn("tokens", tokenise(*TEXT_COLUMNS)),
        pairs.columns,
        premise_tokens="tokens.premise",
        hypothesis_tokens="tokens.hypothesis",
        n_tokens=f"size({all_tokens})",
        n_unknown=f"size({all_tokens}) - size(array_remove({all_tokens}, {vocabulary[UNKNOWN]}L))",
    )
    if token_budget is None:
        return tokenized_df
    return truncate_to_budget(
        tokenized_df,
        "premise_tokens",
        "hypothesis_tokens",
        token_budget - _SPECIAL_TOKENS_PER_PAIR,
    )


def with_encoding(
    pairs: DataFrame, vocabulary: Mapping[str, int], token_budget: int
) -> DataFrame:
    """Add ``token_ids``, the unpadded ids of ``[CLS] premise [SEP] hypothesis [SEP]``.

    Also adds ``first_segment`` (the number of tokens up to and including the first separator),
    ``n_unknown`` and ``truncated``.
    """
    start = f"array({vocabulary[START]}L)"
    separator = f"array({vocabulary[SEPARATOR]}L)"
    return project(
        with_tokens(pairs, vocabulary, token_budget),
        pairs.columns,
        token_ids=f"concat({start}, premise_tokens, {separator}, hypothesis_tokens, {separator})",
        first_segment="size(premise_tokens) + 2",
        n_unknown="n_unknown",
        truncated="n_tokens > size(premise_tokens) + size(hypothesis_tokens)",
    )


def _tokenize_texts(
    texts: pa.Array, tokenize_word: Callable[[str], list[int]]
) -> pa.ListArray:
    """Convert texts to lists of token ids, tokenising each distinct word only once."""
    words = split_words(texts)
    encoded_words = words.values.dictionary_encode()
    distinct_word_tokens = pa.array(
        [tokenize_word(word) for word in encoded_words.dictionary.to_pylist()],
        pa.list_(pa.int64()),
    )
    word_tokens = distinct_word_tokens.take(encoded_words.indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(words.offsets), word_tokens.values
    )


def _tokenize_word(vocabulary: Mapping[str, int], word: str) -> list[int]:
    if len(word) > _MAX_WORD_LENGTH:
        return [vocabulary[UNKNOWN]]
    token_ids: list[int] = []
    while word:
        prefix = _CONTINUATION_PREFIX if token_ids else ""
        length = len(word)
        while length and prefix + word[:length] not in vocabulary:
            length -= 1
        if not length:
            return [vocabulary[UNKNOWN]]
        token_ids.append(vocabulary[prefix + word[:length]])
        word = word[length:]
    return token_ids
