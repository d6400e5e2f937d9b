"""Document quality classification using co-training (Blum and Mitchell, 1998).

Two classifiers are trained on separate views of a document. The *content* view uses character and
word frequencies and repetition statistics. The *metadata* view uses only page attributes, such as
source, language, size and line layout. In each round, both classifiers score all unlabelled
documents, and each passes a sample of its confident predictions to the other as pseudo-labels.
Confidence is a calibrated probability, so an uninformative view produces few pseudo-labels.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.functions.literals import literal
from paireval.llm.frames import bounded_sample, settle
from paireval.llm.logistic import (
    Features,
    SparseIndicatorMatrix,
    LinearModel,
    fit_logistic,
    sigmoid,
)
from paireval.llm.tables import select_id_and_text, get_valid_labels
from paireval.llm.texts import (
    ODD_MULTIPLIER,
    map_slices,
    distinct,
    encode_utf8,
    hash_words,
)
from paireval.operators.basics import aggregate, collect_bounded, project
from paireval.operators.joins import broadcast_if_small

VIEWS = ("content", "metadata")

_N_LINES = r"(octet_length(text) - octet_length(replace(text, '\n')) + 1)"
# All metadata features are categorical; sizes are bucketed on a log scale.
PAGE_METADATA = (
    "source",
    "lang",
    "floor(2 * log2(n_chars))",
    f"floor(2 * log2({_N_LINES}))",
    f"floor(3 * log2(octet_length(text) / {_N_LINES}))",
)

_WORD_BUCKETS = 64
# 128 ASCII characters, one bucket for all other bytes, hashed words, and five summary statistics.
_CONTENT_WIDTH = 129 + _WORD_BUCKETS + 5
_METADATA_BUCKETS = 1 << 14
# Frequencies vary far less than indicator features, so scale them up to use the same L2 penalty.
_CONTENT_SCALE = 10.0
_L2_PENALTY = 3.0
_PSEUDO_LABEL_WEIGHT = 0.3
_CALIBRATION_MODULUS = 4
_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class ViewClassifier:
    """A classifier for one view. Calling it returns the calibrated log-odds of good quality."""

    view: str
    linear: LinearModel

    def __call__(self, encoded_features: pa.Array) -> np.ndarray:
        return self.linear(_build_feature_matrix(self.view, encoded_features))


@dataclass(frozen=True)
class QualityModel:
    """The two view classifiers, their combiner, and each view's pseudo-label count per round."""

    classifiers: Sequence[ViewClassifier]
    combined: LinearModel
    metadata: Sequence[str]
    taught: Sequence[Mapping[str, int]]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, content_score, metadata_score, score and kept (score >= 0.5) per row.

        Texts are not truncated, and a null text is treated as empty. A null metadata value is a
        separate category. Duplicate rows and rows with a null doc_id are all scored. Other columns
        are ignored, and empty input produces empty output.
        """
        scores_df = documents.select(
            F.expr("bigint(doc_id) AS doc_id"), self._scores().alias("by")
        )
        return project(scores_df.select("doc_id", "by.*"), "*", kept="score >= 0.5")

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, keeping all columns."""
        return documents.where(self._scores()["score"] >= threshold)

    def _scores(self) -> Column:
        field_names = ["content_score", "metadata_score", "score"]

        @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in field_names))
        def score_quality(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            content_model, metadata_model = self.classifiers
            view_log_odds = [
                content_model(_encode_content_features(texts)),
                metadata_model(metadata_features),
            ]
            log_odds = [*view_log_odds, self.combined(np.stack(view_log_odds, axis=1))]
            return pa.StructArray.from_arrays(
                [sigmoid(x) for x in log_odds], field_names
            )

        return score_quality(
            F.expr("string(text)"), F.expr(_metadata_features_expr(self.metadata))
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    metadata: Sequence[str] = PAGE_METADATA,
    rounds: int = 3,
    confidence: float = 0.95,
    labels_per_round: int = 1_000,
    max_fit_rows: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Co-train a quality model, given ``labels`` that mark some doc_ids as good (1) or bad (0).

    ``metadata`` lists SQL expressions over the documents. Training uses a seeded sample of at most
    ``max_fit_rows`` labelled rows, a quarter of which is held out to calibrate and combine the
    views. In round ``n``, each view resamples about ``n * labels_per_round`` pseudo-labels from all
    unlabelled documents for which it predicts either class with probability >= ``confidence``.

    Null labels, conflicting labels and labels with no matching document are ignored. If there are
    no labels, every document scores 0.5 and is kept.
    """
    features_df = select_id_and_text(
        documents, metadata=_metadata_features_expr(metadata)
    )
    content_col = F.arrow_udf(_encode_content_features, "BINARY")("text")
    features_df = features_df.select("doc_id", content_col.alias("content"), "metadata")
    labels = broadcast_if_small(get_valid_labels(labels, label_column))
    features_df = settle(features_df.join(labels, "doc_id", "left"))

    labelled = bounded_sample(
        features_df.where("label IS NOT NULL"), "doc_id", max_fit_rows, seed
    )
    labelled = project(
        labelled,
        "*",
        calibrates=f"pmod(hash({seed}, doc_id), {_CALIBRATION_MODULUS}) = 0",
    )
    labelled = collect_bounded(labelled, max_fit_rows, "the sample").sort_by("doc_id")
    train = labelled.filter(~pc.field("calibrates"))
    holdout = labelled.filter(pc.field("calibrates"))

    classifiers = [_fit_view(view, train, train[:0], holdout) for view in VIEWS]
    unlabelled_df = features_df.where("label IS NULL").drop("label")
    pseudo_label_counts = []
    for round_num in range(1, rounds + 1):
        pseudo_labels = _sample_pseudo_labels(
            unlabelled_df, classifiers, confidence, round_num * labels_per_round, seed
        )
        labels_by_teacher = [
            pseudo_labels.filter(pc.field("teacher") == view) for view in VIEWS
        ]
        pseudo_label_counts.append(
            {view: len(table) for view, table in zip(VIEWS, labels_by_teacher)}
        )
        classifiers = [
            _fit_view(view, train, other_view_labels, holdout)
            for view, other_view_labels in zip(VIEWS, reversed(labels_by_teacher))
        ]
    return QualityModel(
        classifiers, _fit_combiner(classifiers, holdout), metadata, pseudo_label_counts
    )


def _fit_view(
    view: str, train: pa.Table, pseudo_labels: pa.Table, holdout: pa.Table
) -> ViewClassifier:
    """Fit on true labels and pseudo-labels, then apply Platt scaling using held-out true labels."""
    encoded_features = pa.concat_arrays(
        [table[view].combine_chunks() for table in (train, pseudo_labels)]
    )
    labels = np.concatenate(
        [table["label"].to_numpy() for table in (train, pseudo_labels)]
    )
    sample_weights = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(train), len(pseudo_labels)]
    )
    features = _build_feature_matrix(view, encoded_features)
    feature_means = np.zeros(features.shape[1])
    if isinstance(features, np.ndarray) and len(features):
        feature_means = features.mean(axis=0)
        features -= feature_means
    fitted = fit_logistic(
        features, labels, importance=sample_weights, penalty=_L2_PENALTY
    )
    uncalibrated = LinearModel(
        fitted.weights, fitted.intercept - feature_means @ fitted.weights
    )

    log_odds = uncalibrated(_build_feature_matrix(view, holdout[view].combine_chunks()))
    calibration = _fit_correction(
        LinearModel(np.ones(1), 0.0), log_odds[:, None], holdout
    )
    slope = calibration.weights[0]
    shift = calibration.intercept
    return ViewClassifier(
        view,
        LinearModel(
            slope * uncalibrated.weights, slope * uncalibrated.intercept + shift
        ),
    )


def _fit_combiner(
    classifiers: Sequence[ViewClassifier], holdout: pa.Table
) -> LinearModel:
    """Fit the combiner from a baseline of independent views: summed log-odds minus the prior."""
    n_positive = int(holdout["label"].to_numpy().sum())
    prior_log_odds = math.log((n_positive + 1) / (len(holdout) - n_positive + 1))
    log_odds = [
        classifier(holdout[classifier.view].combine_chunks())
        for classifier in classifiers
    ]
    return _fit_correction(
        LinearModel(np.ones(len(log_odds)), -prior_log_odds),
        np.stack(log_odds, axis=1),
        holdout,
    )


def _fit_correction(
    baseline: LinearModel, log_odds: np.ndarray, holdout: pa.Table
) -> LinearModel:
    """Fit a logistic model on the held-out labels, regularised towards ``baseline``."""
    labels = holdout["label"].to_numpy()
    delta = fit_logistic(
        log_odds, labels, offsets=baseline(log_odds), intercept_penalty=1.0
    )
    return LinearModel(
        baseline.weights + delta.weights, baseline.intercept + delta.intercept
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: Sequence[ViewClassifier],
    confidence: float,
    sample_size: int,
    seed: int,
) -> pa.Table:
    """Sample each view's confident predictions as ``label``, recording the view in ``teacher``.

    Documents on which both views are confident but disagree are excluded.
    """

    @F.arrow_udf(", ".join(f"{view} DOUBLE" for view in VIEWS))
    def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds = [
            classifier(features)
            for classifier, features in zip(classifiers, (content, metadata))
        ]
        return pa.StructArray.from_arrays([sigmoid(x) for x in log_odds], VIEWS)

    stack_args = ", ".join(f"'{view}', belief.{view}" for view in VIEWS)
    scored_df = unlabelled_df.withColumn("belief", predict_proba(*VIEWS))
    high = literal(float(confidence))
    low = literal(1.0 - confidence)
    proba_columns = ", ".join(f"belief.{view}" for view in VIEWS)
    scored_df = scored_df.where(
        f"greatest({proba_columns}) < {high} OR least({proba_columns}) > {low}"
    )
    scored_df = scored_df.selectExpr("*", f"stack(2, {stack_args}) AS (teacher, p)")
    confident_df = scored_df.where(f"p >= {high} OR p <= {low}")
    counts_df = aggregate(
        confident_df, [], **{view: f"count_if(teacher = '{view}')" for view in VIEWS}
    )
    cutoffs = [
        min(_SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * sample_size // max(n, 1))
        for n in counts_df.first()
    ]
    hash_expr = (
        f"pmod(xxhash64({seed}, teacher, doc_id, content), {_SAMPLE_HASH_RANGE})"
    )
    sample_df = project(
        confident_df,
        ["doc_id", *VIEWS, "teacher"],
        label="int(p >= 0.5)",
        draw=hash_expr,
    )
    sample_df = sample_df.where(
        f"draw < IF(teacher = '{VIEWS[0]}', {cutoffs[0]}, {cutoffs[1]})"
    )
    return sample_df.orderBy("draw").limit(len(VIEWS) * sample_size).toArrow()


def _build_feature_matrix(view: str, encoded_features: pa.Array) -> Features:
    if view == "content":
        quantised = np.frombuffer(b"".join(encoded_features.to_pylist()), np.uint8)
        return quantised.reshape(-1, _CONTENT_WIDTH) * (_CONTENT_SCALE / 255)
    rows = pc.list_parent_indices(encoded_features).to_numpy()
    buckets = encoded_features.flatten().to_numpy()
    return SparseIndicatorMatrix(
        rows, buckets, len(encoded_features), np.ones(_METADATA_BUCKETS)
    )


def _metadata_features_expr(metadata: Sequence[str]) -> str:
    bucket_exprs = (
        f"pmod(xxhash64({i}, {expr}), {_METADATA_BUCKETS})"
        for i, expr in enumerate(metadata)
    )
    return f"array({', '.join(bucket_exprs)})"


def _encode_content_features(texts: pa.Array) -> pa.Array:
    """Quantise each content feature to one byte, so a corpus's features are small enough to store."""
    quantised = map_slices(
        texts,
        lambda batch: np.rint(255 * _compute_content_features(batch)).astype(np.uint8),
    )
    return pa.array([row.tobytes() for row in quantised], pa.binary())


def _compute_content_features(texts: pa.Array) -> np.ndarray:
    """Compute features in [0, 1], taking square roots of frequencies to stabilise their variance."""
    n_texts = len(texts)
    byte_arrays = (np.frombuffer(text, np.uint8) for text in encode_utf8(texts))
    byte_counts = np.stack([np.bincount(text, minlength=256) for text in byte_arrays])
    char_counts = np.column_stack(
        [byte_counts[:, :128], byte_counts[:, 128:].sum(axis=1)]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)

    words = hash_words(texts)
    hashes = words.values
    word_rows = words.owners()
    n_words = np.maximum(words.sizes(), 1)
    buckets = word_rows * _WORD_BUCKETS + (hashes & (_WORD_BUCKETS - 1)).astype(
        np.int64
    )
    bucket_counts = np.bincount(buckets, minlength=n_texts * _WORD_BUCKETS).reshape(
        n_texts, -1
    )

    def count_duplicates(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        distinct_value_rows = (
            distinct(rows << 40 | (values >> 24).astype(np.int64)) >> 40
        )
        return np.bincount(rows, minlength=n_texts) - np.bincount(
            distinct_value_rows, minlength=n_texts
        )

    bigram_starts = np.flatnonzero(word_rows[1:] == word_rows[:-1])
    first = hashes[bigram_starts]
    second = hashes[bigram_starts + 1]
    bigram_rows = word_rows[bigram_starts]
    return np.column_stack(
        [
            np.sqrt(char_counts / n_bytes[:, None]),
            np.sqrt(bucket_counts / n_words[:, None]),
            count_duplicates(hashes, word_rows) / n_words,
            count_duplicates(first * np.uint64(ODD_MULTIPLIER) + second, bigram_rows)
            / n_words,
            np.bincount(bigram_rows[first == second], minlength=n_texts) / n_words,
            words.sizes() / n_bytes,
            1 / np.sqrt(n_words),
        ]
    )
