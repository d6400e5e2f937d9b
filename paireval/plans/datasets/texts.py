"""Text normalisation, truncation, encoding and length statistics."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, LENGTH_BUDGET, TEXT_COLUMNS
from paireval.models.subwords import load_vocabulary, with_encoding
from paireval.operators.basics import aggregate, project
from paireval.operators.text import (
    truncated_length_exprs,
    normalise,
    normalise_whitespace,
    with_word_counts,
)
from paireval.sources.tables import Tables


def normalise_text(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Normalise texts to NFC and collapse whitespace, so that equivalent sentences compare equal.

    Case and zero-width characters are preserved, and nulls become empty strings. ``changed`` flags
    the pairs that differ from their source.
    """
    pairs = Tables(spark, data_dir, corpus).pairs(spread=True)
    return project(
        normalise(
            project(pairs, "*", raw_premise="premise", raw_hypothesis="hypothesis")
        ),
        ["split", "pair_id", *TEXT_COLUMNS],
        changed="NOT (premise <=> raw_premise AND hypothesis <=> raw_hypothesis)",
    )


def truncate_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    budget: int = LENGTH_BUDGET,
) -> DataFrame:
    """Truncate each pair to at most ``budget`` words, trimming the longer text first.

    The reported word counts are measured before truncation.
    """
    premise_length, hypothesis_length = truncated_length_exprs(
        "n_premise", "n_hypothesis", budget
    )
    return project(
        with_word_counts(Tables(spark, data_dir, corpus).pairs(normalised=True)),
        ["split", "pair_id"],
        premise=f"substring_index(premise, ' ', {premise_length})",
        hypothesis=f"substring_index(hypothesis, ' ', {hypothesis_length})",
        premise_words="n_premise",
        hypothesis_words="n_hypothesis",
        truncated=f"n_premise + n_hypothesis > {budget}",
    )


def encode_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    budget: int = LENGTH_BUDGET,
) -> DataFrame:
    """Encode each pair as the subword ids of ``[CLS] premise [SEP] hypothesis [SEP]``.

    Sequences are unpadded and at most ``budget`` ids long; the first ``first_segment`` ids belong
    to the premise. All splits use the same encoding.
    """
    tables = Tables(spark, data_dir, corpus)
    vocabulary = load_vocabulary(tables.read("subword_vocab"))
    encoded = with_encoding(tables.pairs(normalised=True), vocabulary, budget)
    return encoded.drop("corpus", "genre", *TEXT_COLUMNS)


def token_budget_stats(
    spark: SparkSession, data_dir: str, *, budget: int = LENGTH_BUDGET
) -> DataFrame:
    """Summarise word counts per split, including the words lost by truncating to ``budget``."""
    return aggregate(
        _lengths(Tables(spark, data_dir)),
        CORPUS_SPLIT_KEY,
        n_rows="count(*)",
        mean_premise_words="avg(n_premise)",
        mean_hypothesis_words="avg(n_hypothesis)",
        max_pair_words="max(pair_words)",
        n_truncated=f"count_if(pair_words > {budget})",
        share_truncated=f"count_if(pair_words > {budget}) / count(*)",
        words_lost=f"sum(greatest(pair_words - {budget}, 0))",
    )


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's median, 90th and 99th percentile of words per pair.

    Pairs have few distinct lengths, so a histogram is both exact and smaller than a quantile
    sketch. Each percentile is the smallest length whose cumulative frequency reaches that level.
    """
    lengths = _lengths(Tables(spark, data_dir))
    histogram = aggregate(lengths, [*CORPUS_SPLIT_KEY, "pair_words"], n="count(*)")
    cumulative_counts = project(
        histogram,
        "*",
        n_rows="sum(n) OVER (PARTITION BY corpus, split)",
        n_covered="sum(n) OVER (PARTITION BY corpus, split ORDER BY pair_words)",
    )
    percentile_exprs = {
        f"p{percentile}": f"min(pair_words) FILTER (WHERE 100 * n_covered >= {percentile} * n_rows)"
        for percentile in (50, 90, 99)
    }
    return aggregate(
        cumulative_counts, [*CORPUS_SPLIT_KEY, "n_rows"], **percentile_exprs
    )


def _lengths(tables: Tables) -> DataFrame:
    word_counts = with_word_counts(normalise_whitespace(tables.pairs()))
    return project(word_counts, "*", pair_words="n_premise + n_hypothesis")
