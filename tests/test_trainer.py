"""Test gradients, batching, the learning rate schedule, Spark ML fitting and broadcast limits."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from paireval.models import trained
from paireval.models.batches import to_feature_bags, log_softmax
from paireval.models.encoder import SubwordEncoder
from paireval.models.linear import WordClassifier
from paireval.settings import TrainingConfig
from paireval.sources.tables import Tables

SMALL_CLASSIFIER = WordClassifier(n_features=512)


@pytest.mark.parametrize(
    "network", [WordClassifier(n_features=12), SubwordEncoder(tuple("abcd"), 3)]
)
def test_gradients_match_finite_differences(network):
    bags = to_feature_bags(pa.array([[0, 4, 5, 5], [], [7, 2]]))
    labels = np.array([2, 0, 1])
    weights = np.random.default_rng(0).normal(size=network.initial_weights(0).shape)

    def compute_loss(params):
        return -log_softmax(network.logits(params, bags))[np.arange(3), labels].sum()

    analytic = np.zeros_like(weights)
    row_indices, gradient, total_loss = network.gradient(weights, bags, labels)
    assert total_loss == pytest.approx(compute_loss(weights))
    analytic[row_indices] = gradient
    for index in np.ndindex(weights.shape):
        delta = np.zeros_like(weights)
        delta[index] = 1e-6
        numeric = (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        assert analytic[index] == pytest.approx(numeric, abs=1e-6)


def read_saved_history_lengths(checkpoint_dir):
    progress_paths = checkpoint_dir.glob("*/progress.json")
    return {
        path.parent.name: len(json.loads(path.read_text())["history"])
        for path in progress_paths
    }


def test_batching_and_learning_rate_schedule():
    config = TrainingConfig(epochs=2, batch_size=32, learning_rate=1.8, warm_up=0.2)
    batch_sizes_and_counts = [
        config.batching(n_rows)[1:3] for n_rows in (10, 129, 10**9)
    ]
    assert batch_sizes_and_counts == [(3, 4), (32, 5), (32, 31_250_000)]
    assert replace(config, validations_per_epoch=2).batching(129)[1:] == (22, 6, 3)
    learning_rates = [config.rate_at(step, 129) for step in range(1, 12)]
    assert learning_rates == pytest.approx(
        [0.9, 1.8, 1.6, 1.4, 1.2, 1, 0.8, 0.6, 0.4, 0.2, 0]
    )


def test_spark_ml_weights_minimise_regularised_classifier_loss(spark, odd_dir):
    train_df = Tables(spark, odd_dir).examples(["train"]).where("gold IS NOT NULL")
    weights = trained.fit_regression(
        SMALL_CLASSIFIER.with_terms(train_df), SMALL_CLASSIFIER, penalty=50.0
    ).weights
    arrow_table = SMALL_CLASSIFIER.with_features(train_df).toArrow()
    bags = to_feature_bags(arrow_table["features"].combine_chunks())
    labels = arrow_table["gold"].to_numpy()
    row_indices, gradient, _ = SMALL_CLASSIFIER.gradient(weights, bags, labels)
    assert (
        np.abs(gradient).max() > 1
        and np.abs(gradient + 50 * weights[row_indices]).max() < 0.1
    )


def test_rejects_models_over_broadcast_size_limit(spark, monkeypatch):
    monkeypatch.setattr(trained, "_MOST_BYTES_SHARED", 1_000)
    with pytest.raises(ValueError, match="too many"):
        trained.broadcast_weights(
            spark, {"dense": trained.TrainedModel(SMALL_CLASSIFIER, np.ones((512, 3)))}
        )
