"""Text preprocessing shared by training and all test sets."""

from pyspark.sql import DataFrame

from paireval.domain import TEXT_COLUMNS
from paireval.functions.text import (
    normalise_text,
    collapse_whitespace,
    word_count,
    words,
)
from paireval.operators.basics import with_columns, project


def normalise(pairs: DataFrame) -> DataFrame:
    """Normalise both text columns so that equivalent sentences have identical code points."""
    return with_columns(
        pairs, **{column: normalise_text(column) for column in TEXT_COLUMNS}
    )


def normalise_whitespace(pairs: DataFrame) -> DataFrame:
    """Normalise only the whitespace in both text columns."""
    return with_columns(
        pairs, **{column: collapse_whitespace(column) for column in TEXT_COLUMNS}
    )


def with_word_counts(normalised_pairs: DataFrame) -> DataFrame:
    """Add word counts ``n_premise`` and ``n_hypothesis``. Whitespace must already be normalised."""
    return project(
        normalised_pairs,
        "*",
        **{f"n_{column}": word_count(column) for column in TEXT_COLUMNS},
    )


def with_words(pairs: DataFrame, budget: int | None = None) -> DataFrame:
    """Add ``premise_words`` and ``hypothesis_words`` arrays, truncated to ``budget`` if given."""
    pairs = project(
        pairs, "*", **{f"{column}_words": words(column) for column in TEXT_COLUMNS}
    )
    if budget is None:
        return pairs
    return truncate_to_budget(pairs, "premise_words", "hypothesis_words", budget)


def truncate_to_budget(
    pairs: DataFrame, first_col: str, second_col: str, budget: int
) -> DataFrame:
    """Truncate two array columns to a combined length of at most ``budget``."""
    max_lengths = truncated_length_exprs(
        f"size({first_col})", f"size({second_col})", budget
    )
    return with_columns(
        pairs,
        **{
            c: f"slice({c}, 1, {n})"
            for c, n in zip((first_col, second_col), max_lengths)
        },
    )


def truncated_length_exprs(n_first: str, n_second: str, budget: int) -> tuple[str, str]:
    """Return SQL expressions for two sequences' maximum lengths, truncating the longer first.

    If their combined length exceeds the budget, the shorter sequence (the first on a tie) keeps at
    most ``budget // 2`` elements and the other gets the remainder.
    """
    half_budget = f"IF({n_first} <= {n_second}, {budget // 2}, {budget - budget // 2})"
    first_length = f"least({n_first}, greatest({budget} - {n_second}, {half_budget}))"
    return first_length, f"{budget} - {first_length}"
