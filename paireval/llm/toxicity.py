"""Toxicity classification using character n-grams scaled by naive Bayes log-count ratios.

Following Wang and Manning (2012), each n-gram is scaled by the log ratio of its rates in toxic and
clean documents, and a linear model is fitted on those features. Up to three occurrences are
counted, since abusive terms tend to repeat while harmless lookalikes usually appear once. N-grams
are limited to a single word and its surrounding spaces, and are represented as 64-bit hashes.

Only n-grams strongly associated with toxicity become features, and weights are non-negative. As a
result, no amount of harmless text can lower a score, and long texts accumulate little noise.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import bounded_sample, join_labels, settle
from paireval.llm.logistic import (
    SparseIndicatorMatrix,
    LinearModel,
    fit_logistic,
    sigmoid,
)
from paireval.llm.tables import select_id_and_text, get_valid_labels
from paireval.llm.tally import BlockKeyCounts
from paireval.llm.texts import (
    ODD_MULTIPLIER,
    Ragged,
    sizes_to_bounds,
    map_slices,
    unique_counts,
    distinct,
    encode_utf8,
    make_translation_table,
    iter_slices,
)
from paireval.operators import joins
from paireval.operators.basics import aggregate, collect_bounded, project

NGRAM_LENGTHS = (2, 4, 6, 8)

# Whitespace and punctuation delimit words, except symbols like $ and * that may replace letters.
_WORD_BOUNDARY_TRANSLATION = make_translation_table(b'\t\n\v\f\r.,;:!?"()')
_MAX_OCCURRENCES = 3
_SMOOTHING = 1.0
# Feature selection thresholds: G-test significance of about p = 1e-4 and a rate ratio of e^2.
_MIN_EVIDENCE = 15.0
_MIN_LOG_RATIO = 2.0
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram features and their log-count ratios."""

    lengths: Sequence[int]
    hashes: np.ndarray
    log_ratios: np.ndarray

    def features(self, texts: pa.Array) -> SparseIndicatorMatrix:
        """Build a matrix with one row per text, holding capped n-gram counts times log ratios."""
        vocabulary, entries = pa.array(self.hashes), []
        for hashes, bounds in _hash_ngrams(texts, self.lengths):
            columns = pc.index_in(hashes, vocabulary)
            rows = (
                np.searchsorted(bounds, np.flatnonzero(columns.is_valid()), "right") - 1
            )
            entries.append(rows << 32 | columns.drop_null().to_numpy())
        entries, counts = unique_counts(np.concatenate(entries))
        rows, columns = np.divmod(
            np.repeat(entries, np.minimum(counts, _MAX_OCCURRENCES)), 1 << 32
        )
        return SparseIndicatorMatrix(rows, columns, len(texts), self.log_ratios)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Scores depend only on the text."""

    ngrams: NgramFeatures
    linear: LinearModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, score (0 to 1) and predicted (1 if score >= 0.5) for each row.

        Texts are not truncated. Null or empty texts get the model's minimum score. Duplicate rows
        and rows with a null doc_id are preserved. Other columns are ignored. Empty input produces
        empty output.
        """
        scores_df = select_id_and_text(documents).select(
            "doc_id", self._scores().alias("score")
        )
        return project(scores_df, "*", predicted="int(score >= 0.5)")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(self._scores() < threshold)

    def _scores(self) -> Column:
        @F.arrow_udf("DOUBLE")
        def toxicity(texts: pa.Array) -> pa.Array:
            log_odds = map_slices(
                texts, lambda text_slice: self.linear(self.ngrams.features(text_slice))
            )
            return pa.array(sigmoid(log_odds))

        return toxicity(F.expr("string(text)"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    ngram_lengths: Sequence[int] = NGRAM_LENGTHS,
    miss_cost: float = 3.0,
    max_fit_rows: int = 50_000,
    max_fit_entries: int = 3_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a classifier on documents joined by doc_id to toxic (1) or clean (0) ``labels``.

    Log-count ratios are computed over all labelled documents. Weights are fitted on a seeded sample
    of at most ``max_fit_rows`` rows, reduced if the feature matrix could exceed ``max_fit_entries``
    entries. ``miss_cost`` is the cost of a false negative relative to a false positive.

    Every n-gram that meets the selection thresholds is a feature. Features absent from the sample
    would get a weight of exactly 0, so dropping them leaves scores unchanged and bounds the model
    size by the sample. If there are too many features to broadcast, a semi join selects those
    present in the sample.

    Null, conflicting and unmatched labels are ignored. If there are too few labels to select any
    toxic n-gram, the model returns a constant score below 0.5.
    """
    labelled_df = join_labels(
        select_id_and_text(documents), get_valid_labels(labels, label_column)
    )
    n_clean, n_toxic = labelled_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    toxic_ngrams = _select_toxic_ngrams(
        _count_ngrams(labelled_df, ngram_lengths), n_clean, n_toxic
    )
    toxic_ngrams = settle(toxic_ngrams)
    n_features, total_doc_freq = toxic_ngrams.selectExpr(
        "count(*)", "sum(clean + toxic)"
    ).first()
    if not n_features:
        empty_features = NgramFeatures(
            ngram_lengths, np.zeros(0, np.uint64), np.zeros(0)
        )
        return ToxicityModel(
            empty_features,
            LinearModel(np.zeros(0), -math.log(2 + n_clean / (n_toxic + 1))),
        )

    sample_size = (
        max_fit_entries * (n_clean + n_toxic) // (_MAX_OCCURRENCES * total_doc_freq)
    )
    sample_size = min(max_fit_rows, sample_size)
    sample_ids_df = bounded_sample(
        labelled_df.select("doc_id").distinct(), "doc_id", sample_size, seed
    )
    sample_df = labelled_df.join(sample_ids_df.hint("broadcast"), "doc_id")
    if n_features > joins.BROADCAST_ROWS:
        toxic_ngrams = toxic_ngrams.join(
            _count_ngrams(sample_df, ngram_lengths), "ngram", "left_semi"
        )
    toxic_ngrams = collect_bounded(
        toxic_ngrams, max(max_fit_entries, joins.BROADCAST_ROWS), "the n-grams"
    )
    toxic_ngrams = toxic_ngrams.sort_by("ngram")
    hashes = toxic_ngrams["ngram"].to_numpy().view(np.uint64)
    ngrams = NgramFeatures(ngram_lengths, hashes, toxic_ngrams["log_ratio"].to_numpy())
    features, targets = _collect_features(sample_df, ngrams, sample_size)
    used_columns, columns = np.unique(features.columns, return_inverse=True)
    ngrams = NgramFeatures(
        ngram_lengths, ngrams.hashes[used_columns], ngrams.log_ratios[used_columns]
    )
    features = SparseIndicatorMatrix(
        features.rows, columns, len(targets), ngrams.log_ratios
    )
    sample_weights = np.where(targets, miss_cost, 1.0)
    linear = fit_logistic(
        features,
        targets,
        importance=sample_weights,
        penalty=_L2_PENALTY,
        non_negative=True,
    )
    return ToxicityModel(ngrams, linear)


def _count_ngrams(labelled_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each ``ngram``."""

    def count_labelled_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        by_text = zip(
            *(ngrams.lists() for ngrams in _hash_ngrams(batch["text"], lengths))
        )
        ngram_sets = (distinct(np.concatenate(by_length)) for by_length in by_text)
        labels = batch["label"].to_pylist()
        return unique_counts(
            np.concatenate(
                [hashes | label for hashes, label in zip(ngram_sets, labels)]
            )
        )

    totals_df = BlockKeyCounts.of(labelled_df, count_labelled_ngrams).totals(at_least=1)
    toxic_expr = "sum(n * (key & 1))"
    return aggregate(
        totals_df,
        ["key & -2 AS ngram"],
        clean=f"sum(n) - {toxic_expr}",
        toxic=toxic_expr,
    )


def _select_toxic_ngrams(counts_df: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Select the n-grams significantly associated with toxicity, along with their ``log_ratio``."""

    def log_rate(count_expr: str, total: int) -> str:
        return f"ln(({count_expr} + {_SMOOTHING}D) / {total + 2 * _SMOOTHING}D)"

    def log_likelihood(count_expr: str, total: int) -> str:
        outcome_counts = (f"({count_expr})", f"({total} - ({count_expr}))")
        return " + ".join(
            f"IF({n} > 0, {n} * ln({n} / {max(total, 1)}), 0)" for n in outcome_counts
        )

    per_class_expr = (
        f"{log_likelihood('clean', n_clean)} + {log_likelihood('toxic', n_toxic)}"
    )
    scored_df = project(
        counts_df.where("toxic > 1"),
        "*",
        log_ratio=f"{log_rate('toxic', n_toxic)} - {log_rate('clean', n_clean)}",
        evidence=f"2 * ({per_class_expr} - ({log_likelihood('clean + toxic', n_clean + n_toxic)}))",
    )
    return scored_df.where(
        f"log_ratio >= {_MIN_LOG_RATIO} AND evidence >= {_MIN_EVIDENCE}"
    )


def _collect_features(
    sample_df: DataFrame, ngrams: NgramFeatures, limit: int
) -> tuple[SparseIndicatorMatrix, np.ndarray]:
    """Collect a sample's feature matrix and labels to the driver, deduplicated by doc_id."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            matrix = ngrams.features(batch["text"])
            bounds = np.searchsorted(matrix.rows, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            feature_indices = pa.ListArray.from_arrays(
                bounds, matrix.columns.astype(np.int32)
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "held", feature_indices
            )

    features_df = sample_df.mapInArrow(
        extract_features, "doc_id BIGINT, label INT, held ARRAY<INT>"
    )
    features_df = aggregate(features_df, ["doc_id", "label"], held="max(held)")
    table = collect_bounded(features_df, limit, "the sample").sort_by("doc_id")
    feature_indices = table["held"].combine_chunks()
    rows = pc.list_parent_indices(feature_indices).to_numpy()
    columns = feature_indices.flatten().to_numpy()
    features = SparseIndicatorMatrix(
        rows, columns.astype(np.int64), len(table), ngrams.log_ratios
    )
    return features, table["label"].to_numpy()


def _hash_ngrams(texts: pa.Array, lengths: Sequence[int]) -> Iterator[Ragged]:
    """Yield the n-gram hashes of the lowercased texts for each length. The low bit is always 0."""
    normalized = (
        text.translate(_WORD_BOUNDARY_TRANSLATION) for text in encode_utf8(texts)
    )
    lowercased = [text.decode(errors="replace").lower() for text in normalized]
    bounds = sizes_to_bounds([len(text) + 1 for text in lowercased])
    joined = " ".join(["", *lowercased, " " * max(lengths)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    doubled = 2 * code_points.astype(np.uint64)
    hashes = np.full(bounds[-1], 2, np.uint64)
    is_valid_ngram = np.ones(bounds[-1], bool)
    for length in range(1, max(lengths) + 1):
        last_chars = slice(length - 1, length - 1 + len(hashes))
        hashes += doubled[last_chars]
        hashes *= np.uint64(ODD_MULTIPLIER)
        if length in lengths:
            starts = np.flatnonzero(is_valid_ngram)
            yield Ragged(hashes[starts], np.searchsorted(starts, bounds))
        if length > 1:
            is_valid_ngram &= in_word[last_chars]
