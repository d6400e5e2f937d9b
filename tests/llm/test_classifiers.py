"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from paireval.llm import quality as co_training
from paireval.llm.frames import join_labels
from paireval.llm.logistic import (
    SparseIndicatorMatrix,
    LinearModel,
    fit_logistic,
    sigmoid,
)
from paireval.llm.quality import fit_quality_model
from paireval.llm.toxicity import fit_toxicity_model
from paireval.operators import bloom, joins
from paireval.operators.basics import project
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    document,
    create_df_with_conflicting_columns,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_text,
    split_words,
)

# Labels that are null, out of range, conflicting, duplicated or have no matching document.
EDGE_CASE_LABELS = [
    {"doc_id": doc_id, "quality": label, "toxic": label}
    for doc_id, label in [
        (None, 1),
        (10_000, None),
        (10_001, 7),
        (10_003, 0),
        (10_003, 1),
        (-9, 1),
    ]
] + [{"doc_id": 10_020, "quality": 1, "toxic": 0}] * 2


def index_by_doc_id(rows, column):
    return {row["doc_id"]: row[column] for row in rows}


def test_toxicity_model_detects_toxic_text_despite_benign_padding(spark):
    rows, labels = make_labelled_corpus(600)
    padding = generate_text(random.Random(12), 200_000)
    padded_toxic_text = f"{padding}\n{TOXIC_WORDS[0].upper()} {TOXIC_WORDS[1]}"
    rows += [
        *make_edge_case_documents(),
        document(20_000, padding),
        document(20_001, padded_toxic_text),
    ]
    documents_df = create_df_with_conflicting_columns(spark, rows)
    model = fit_toxicity_model(
        documents_df,
        create_df_with_conflicting_columns(
            spark, labels[:400] + EDGE_CASE_LABELS, LABELS_SCHEMA
        ),
    )

    scores = collect_rows(model.score(documents_df))
    assert [row["doc_id"] for row in scores] == [row["doc_id"] for row in rows]
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]} | {20_001}
    assert {row["doc_id"] for row in scores if row["predicted"]} == toxic_ids
    assert all(
        r["predicted"] == (r["score"] >= 0.5) and 0 < r["score"] <= 1 for r in scores
    )
    score_by_id = index_by_doc_id(scores, "score")
    assert score_by_id[10_000] == score_by_id[10_001] == min(score_by_id.values())

    non_toxic_df = model.drop_toxic(documents_df)
    assert non_toxic_df.columns == documents_df.columns and non_toxic_df.count() == len(
        rows
    ) - len(toxic_ids)

    # No clean document contains a toxic word's n-gram. The duplicate row is labelled and counts twice.
    n_toxic = sum(label["toxic"] for label in labels[:400])
    doc_freq = sum(TOXIC_WORDS[0] in row["text"] for row in rows[:400])
    log_ratio = np.log((doc_freq + 1) / (n_toxic + 2) * (402 - n_toxic + 2))
    features = model.ngrams.features(pa.array([TOXIC_WORDS[0][:5]]))
    assert len(features.columns) and features.scale[features.columns] == pytest.approx(
        log_ratio
    )


def test_toxicity_features_match_reference_ngram_counts(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.lower().replace("!", "").split()]
        return Counter(
            w[i : i + n] for w in padded for n in (4, 6) for i in range(len(w) - n + 1)
        )

    rows, labels = make_labelled_corpus(300)
    class_sizes = Counter(label["toxic"] for label in labels)
    doc_freqs = [Counter(), Counter()]
    for row, label in zip(rows, labels):
        doc_freqs[label["toxic"]].update(set(count_ngrams(row["text"])))
    log_ratios = {}
    for ngram in doc_freqs[1]:
        counts, doc_fraction = [freqs[ngram] for freqs in doc_freqs], sum(
            freqs[ngram] for freqs in doc_freqs
        ) / 300
        cells = [(counts[k], doc_fraction * class_sizes[k]) for k in (0, 1)]
        cells += [
            (class_sizes[k] - counts[k], (1 - doc_fraction) * class_sizes[k])
            for k in (0, 1)
        ]
        log_ratio = math.log(
            (counts[1] + 1)
            / (class_sizes[1] + 2)
            * (class_sizes[0] + 2)
            / (counts[0] + 1)
        )
        if (
            log_ratio >= 2
            and 2 * sum(n * math.log(n / expected) for n, expected in cells if n) >= 15
        ):
            log_ratios[ngram] = log_ratio

    model = fit_toxicity_model(
        create_df_with_conflicting_columns(spark, rows),
        create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA),
        ngram_lengths=(4, 6),
    )
    assert sorted(model.ngrams.log_ratios) == pytest.approx(sorted(log_ratios.values()))
    texts = [row["text"] for row in rows] + [f"{TOXIC_WORDS[0]} " * 5]
    expected_sums = [
        sum(min(n, 3) * log_ratios.get(g, 0) for g, n in count_ngrams(text).items())
        for text in texts
    ]
    assert model.ngrams.features(pa.array(texts)) @ np.ones(
        len(log_ratios)
    ) == pytest.approx(expected_sums)

    zero_weight_model = replace(
        model, linear=LinearModel(np.zeros(len(log_ratios)), 0.0)
    )
    assert zero_weight_model.score(
        create_df_with_conflicting_columns(spark, rows[:1])
    ).collect() == [(0, 0.5, 1)]
    assert zero_weight_model.drop_toxic(
        create_df_with_conflicting_columns(spark, rows[:1])
    ).isEmpty()


def test_scores_are_unchanged_when_features_exceed_broadcast_threshold(
    spark, monkeypatch
):
    rows, labels = make_labelled_corpus(300)
    documents_df = create_df_with_conflicting_columns(spark, rows)
    labels = create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA)
    broadcast_model = fit_toxicity_model(documents_df, labels, max_fit_rows=10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 8)
    shuffle_model = fit_toxicity_model(documents_df, labels, max_fit_rows=10)
    assert 8 < len(shuffle_model.ngrams.hashes) == len(broadcast_model.ngrams.hashes)
    assert_same_rows(
        shuffle_model.score(documents_df),
        collect_rows(broadcast_model.score(documents_df)),
    )


def test_toxicity_requires_repeated_stem_and_ignores_punctuation(spark):
    # The stem is synthetic. One document in thirty is clean but has a benign word containing it.
    rng, stem = random.Random(14), "grubnix"

    def make_text(n_stems):
        return " ".join(
            [
                generate_text(rng, 40),
                *(stem + generate_text(rng, 1) for _ in range(n_stems)),
            ]
        )

    stem_counts = [
        3 if doc_id % 6 == 0 else int(doc_id % 30 == 1) for doc_id in range(600)
    ]
    rows = [document(doc_id, make_text(n)) for doc_id, n in enumerate(stem_counts)]
    labels = [
        {"doc_id": doc_id, "toxic": int(n > 1)} for doc_id, n in enumerate(stem_counts)
    ]
    model = fit_toxicity_model(
        create_df_with_conflicting_columns(spark, rows),
        create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA),
    )

    texts = [
        make_text(1),
        make_text(3),
        f"{stem} " * 3,
        f'"{stem}",({stem})\n{stem}?!' * 50,
    ]
    single_logit, repeated_logit, plain_logit, punctuated_logit = model.linear(
        model.ngrams.features(pa.array(texts))
    )
    assert single_logit < 0 < repeated_logit and punctuated_logit == pytest.approx(
        plain_logit
    )


def test_join_labels_bloom_filters_documents_above_broadcast_threshold(
    spark, monkeypatch
):
    original_screen, filtered_dfs = bloom.screen, []

    def screen_spy(*args):
        filtered_dfs.append(original_screen(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(bloom, "screen", screen_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)
    documents_df = project(
        spark.range(20_000), doc_id="nullif(id div 2, 0)", text="string(id)"
    )
    labels_df = project(spark.range(0, 30_000, 100), doc_id="id", label="1")
    labelled = sorted(
        int(row["text"]) for row in collect_rows(join_labels(documents_df, labels_df))
    )
    assert labelled == [
        2 * doc_id + offset for doc_id in range(100, 10_000, 100) for offset in (0, 1)
    ]
    assert filtered_dfs[0].count() < 2 * len(labelled)


def test_co_training_classifies_quality_and_improves_metadata_view(spark):
    rows, labels = make_labelled_corpus(1_500)
    documents_df = create_df_with_conflicting_columns(
        spark, rows + make_edge_case_documents()
    )
    seed_labels_df = create_df_with_conflicting_columns(
        spark, labels[:120] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    model = fit_quality_model(
        documents_df, seed_labels_df, rounds=2, confidence=0.85, labels_per_round=400
    )
    assert all(
        round_counts["content"] > 0 and round_counts["metadata"] > 0
        for round_counts in model.taught
    )

    scores = collect_rows(model.score(documents_df))
    assert len(scores) == documents_df.count()
    assert all(0 <= row[name] <= 1 for row in scores for name in list(row)[1:])
    kept_by_id = index_by_doc_id(scores, "kept")
    assert all(kept_by_id[label["doc_id"]] == label["quality"] for label in labels)
    high_quality_df = model.keep_good(documents_df)
    assert (
        high_quality_df.columns == documents_df.columns
        and high_quality_df.count() == sum(r["kept"] for r in scores)
    )

    def compute_metadata_mse(scored_rows):
        score_by_id = index_by_doc_id(scored_rows, "metadata_score")
        return np.mean(
            [
                (score_by_id[label["doc_id"]] - label["quality"]) ** 2
                for label in labels[120:]
            ]
        )

    baseline_scores = collect_rows(
        fit_quality_model(documents_df, seed_labels_df, rounds=0).score(documents_df)
    )
    assert compute_metadata_mse(scores) < compute_metadata_mse(baseline_scores)


def test_co_training_round_pseudo_labels_only_confident_predictions(spark):
    rows, labels = make_labelled_corpus(500)
    documents_df = create_df_with_conflicting_columns(spark, rows)
    seed_labels_df = create_df_with_conflicting_columns(
        spark, labels[:120], LABELS_SCHEMA
    )
    baseline_model = fit_quality_model(documents_df, seed_labels_df, rounds=0)
    expected = Counter()
    for row in collect_rows(baseline_model.score(documents_df))[120:]:
        probabilities = {view: row[f"{view}_score"] for view in co_training.VIEWS}
        log_odds = np.array([[math.log(p / (1 - p)) for p in probabilities.values()]])
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-baseline_model.combined(log_odds)[0]))
        )
        confident_labels = {
            view: p > 0.5 for view, p in probabilities.items() if max(p, 1 - p) >= 0.85
        }
        if len(set(confident_labels.values())) == 1:
            expected.update(confident_labels.keys())
    assert fit_quality_model(
        documents_df, seed_labels_df, rounds=1, confidence=0.85
    ).taught == [expected]


def test_content_features_match_reference_byte_and_word_counts():
    texts = [
        row["text"] for row in make_labelled_corpus(20)[0] + make_edge_case_documents()
    ]
    for text, features in zip(
        texts, co_training._compute_content_features(pa.array(texts)), strict=True
    ):
        text_bytes, words = (text or "").encode(), split_words(text)
        byte_counts, bigrams = Counter(min(byte, 128) for byte in text_bytes), list(
            pairwise(words)
        )
        n_bytes, n_words = max(len(text_bytes), 1), max(len(words), 1)
        repeat_counts = [len(items) - len(set(items)) for items in (words, bigrams)]
        repeat_counts.append(sum(first == second for first, second in bigrams))
        expected_stats = [
            *(n / n_words for n in repeat_counts),
            len(words) / n_bytes,
            n_words**-0.5,
        ]
        assert features[:129] ** 2 == pytest.approx(
            [byte_counts[byte] / n_bytes for byte in range(129)]
        )
        assert sum(features[129:-5] ** 2) == pytest.approx(len(words) / n_words)
        assert features[-5:] == pytest.approx(expected_stats)


def test_models_keep_all_documents_when_labels_are_empty(spark):
    documents_df = create_df_with_conflicting_columns(spark, make_edge_case_documents())
    labels_df = create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA)
    quality_df = fit_quality_model(documents_df, labels_df, rounds=1).score(
        documents_df
    )
    assert {(row["score"], row["kept"]) for row in collect_rows(quality_df)} == {
        (0.5, True)
    }
    toxicity_df = fit_toxicity_model(documents_df, labels_df).score(documents_df)
    assert {row["predicted"] for row in collect_rows(toxicity_df)} == {0}


def test_fit_logistic_recovers_coefficients_from_dense_and_sparse_features():
    rng = np.random.default_rng(13)
    indicators = rng.random((20_000, 3)) < 0.4
    scale = np.array([1.0, 2.0, 0.5])
    dense = indicators * scale
    sparse = SparseIndicatorMatrix(*np.nonzero(indicators), len(indicators), scale)
    labels = rng.random(len(dense)) < sigmoid(dense @ [1.5, -0.5, 2.0] - 1)
    for features in (dense, sparse):
        model = fit_logistic(features, labels)
        assert [*model.weights, model.intercept] == pytest.approx(
            [1.5, -0.5, 2, -1], abs=0.15
        )
    assert fit_logistic(sparse, labels, non_negative=True).weights[1] == 0
